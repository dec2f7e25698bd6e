"""Builders for small test tables. All people, tax IDs and malformed strings are synthetic."""

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feewright.schema import SHEET_COLUMNS
from feewright.sources.tables import TABLE_SCHEMAS, table_schema

RUN_DATE = dt.date(2023, 5, 2)

EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    "NA",
    "007",
    "=SUM(A1)",
    "a, b",
    '<c r="A1"></row>&amp;\'',
    "tab\tline\nreturn\r",
    "nul\x00bell\x07del\x7f",
    "_x0041_ _x005F_ _x0041\x01",
    "\ufffe\uffffx0041_",
    "100% a+b/c\\d",
    "😀 ｚ",
    "Zoë",
    "Zoë",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}


def create_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in TABLE_SCHEMAS[table_name].items()
            }
        ),
    )


def create_df(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), table_schema(table_name)
    )


def write_tables(data_dir, **rows):
    """Write every table to `data_dir` as Parquet. Tables that are not provided are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, rows.get(table_name, [])),
            Path(data_dir, f"{table_name}.parquet"),
        )
    return str(data_dir)


def read_table_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def make_visit(row_id, **overrides):
    """Build a ledger row with billable defaults, applying any field `overrides`."""
    row = {
        "row_id": row_id,
        "payee": "Ana Souza",
        "site": "Norte",
        "study": "EST-1",
        "service_type": "Consulta",
        "performed_on": dt.date(2023, 3, 1),
        "participant_id": "P01",
        "visit_label": "V1",
        "fee": "150.00",
        "sent": "NAO",
        "confirmed": "SIM",
        "entered_at": dt.datetime(2023, 3, 2, 9),
        **overrides,
    }
    return {**row, "fee": None if row["fee"] is None else Decimal(row["fee"])}


def make_edit(edit_id, row_id, day, kind="update", **overrides):
    return {
        **make_visit(row_id, **overrides),
        "edit_id": edit_id,
        "edited_at": dt.datetime(2023, 5, day),
        "edit_kind": kind,
    }


def make_example_ledger():
    """Build a ledger small enough to verify results by hand."""
    celia = {"payee": "Célia Rocha", "site": "Sul"}
    bruno = {"payee": "Bruno Lima"}
    return [
        make_visit(0, **bruno, sent="SIM"),
        make_visit(
            1,
            **celia,
            performed_on=dt.date(2023, 3, 31),
            participant_id="P02",
            visit_label="V2",
        ),
        make_visit(2, **bruno, participant_id="P03"),
        make_visit(3, **celia),
        make_visit(4, **celia),
        make_visit(5, **celia, participant_id="P04", fee="80.10"),
        make_visit(
            6,
            **celia,
            performed_on=dt.date(2023, 4, 1),
            participant_id="P02",
            visit_label="V3",
        ),
        make_visit(7, **bruno, site=None, fee="500.00"),
        make_visit(8, **bruno, confirmed="NAO"),
        make_visit(9, **bruno, sent="NÃO"),
        make_visit(10, **bruno, sent=None),
        make_visit(11, study="EST-2", performed_on=dt.date(2022, 3, 20), fee="320.55"),
        make_visit(12, payee="Davi Melo", performed_on=None),
    ]


def generate_edge_case_tables(seed=7, size=700):
    """Generate tables with nulls, ties, duplicates, edge-case text and key skew (about a third of rows share a key)."""
    rng = random.Random(seed)

    def choice_or_null(values):
        return None if rng.random() < 0.07 else rng.choice(values)

    payees = [
        "Ana",
        "ana",
        "ANA ",
        "Ána",
        "Bia  Luz",
        "Bia Luz",
        "A/B\\C%2F+",
        "paga R$9.00\nMedico: x",
        "",
        "😀",
        "ｚ",
    ]
    dates = [
        dt.date(2022, 12, 20) + dt.timedelta(days=n)
        for n in (0, 1, 7, 8, 14, 15, 42, 43, 102, 103, 133, 134)
    ]
    dates += [
        dt.date(2000, 1, 1),
        dt.date(2022, 5, 1),
        dt.date(2022, 5, 2),
        dt.date(2022, 9, 11),
        dt.date(2099, 12, 31),
    ]

    def make_random_visit(row_id):
        visit_date = rng.choice(dates)
        entry_delay = dt.timedelta(
            days=rng.choice([-1, 0, 0, 0, 30, 31, 400]),
            minutes=rng.choice([0, 30, 60, 91, 1439]),
        )
        return make_visit(
            row_id,
            payee=choice_or_null(payees),
            site=choice_or_null(["Norte", "Norte", "NA", ""]),
            study=choice_or_null(["EST-1", "EST-1", "EST-1 "]),
            service_type=choice_or_null(["Consulta", "Consulta", "Ávaliação"]),
            performed_on=choice_or_null([visit_date]),
            participant_id=choice_or_null(["P01", "P01", "007", ""]),
            visit_label=choice_or_null(["V1"] * 20 + EDGE_CASE_TEXTS),
            fee=choice_or_null(
                ["150.00"] * 6 + ["80.10", "0.00", "-20.00", "2500.00", "12000.01"]
            ),
            sent=choice_or_null(["NAO"] * 6 + ["SIM"] * 4 + ["Não ", "nao", "N", ""]),
            confirmed=choice_or_null(["SIM"] * 8 + ["NAO"] * 2 + ["\tsim", "S"]),
            entered_at=choice_or_null(
                [
                    dt.datetime.combine(
                        visit_date, dt.time(microsecond=rng.choice([0, 0, 1]))
                    )
                    + entry_delay
                ]
            ),
        )

    row_ids = rng.sample(range(-(2**62), 2**62, 2**40), size // 2) + list(
        range(1, size // 2)
    )
    ledger = [
        (
            make_visit(n, visit_label=choice_or_null(["V1", "V2"]))
            if rng.random() < 1 / 3
            else make_random_visit(n)
        )
        for n in row_ids
    ]
    ledger += [
        make_visit(-1, payee="Sem Linhas", site=None),
        make_visit(-2, payee="Retirado"),
    ]

    edits = [
        make_edit(-1, -2, 1, "delete"),
        make_edit(-2, -3, 1, "insert", payee="Novo"),
    ]
    for edit_id in rng.sample(range(10 * size), size // 2):
        row = make_random_visit(
            1 if rng.random() < 1 / 3 else rng.choice([*row_ids[::3], 10**6, 10**6 + 1])
        )
        kind = rng.choice(["update", "update", "insert", "delete"])
        edited_at = dt.datetime.combine(
            rng.choice(dates[:12]), dt.time()
        ) + dt.timedelta(days=rng.choice([0, 60]))
        null_fields = (
            dict.fromkeys(SHEET_COLUMNS)
            if kind == "delete" and rng.random() < 0.5
            else {}
        )
        edits += [
            {
                **row,
                **null_fields,
                "edit_id": edit_id,
                "edited_at": edited_at,
                "edit_kind": kind,
            }
        ] * rng.choice([1, 1, 2])
    rng.shuffle(edits)

    tax_ids = [
        "529.982.247-25",
        "52998224725",
        "191",
        "00000000000",
        "111.111.111-11",
        "n/a",
        "",
        "１２３",
        "1" * 15,
    ]
    registry = [
        {
            "registry_row": 5 * n - 20,
            "payee": choice_or_null(
                [
                    *payees[2:],
                    "Ana Souza",
                    "Ana Souza",
                    *(f"Ocioso {n}" for _ in range(12)),
                ]
            ),
            "person_tax_id": choice_or_null(
                [*tax_ids, *(str(rng.randrange(200)) for _ in range(30))]
            ),
            "company_name": choice_or_null(["Clínica A", "Clínica B"]),
            "company_tax_id": choice_or_null(["11.222.333/0001-81"] * 3 + tax_ids[3:]),
            "registered_on": choice_or_null(dates),
        }
        for n in range(40)
    ]

    raw_dates = [
        "2023-03-04",
        "2023-02-29",
        "2024-02-29T23:59:59",
        "2023-03-04 24:00:00",
        "2023-3-4",
        "1899-12-31",
        "",
    ]
    raw_dates += [
        "03/04/2023",
        " 3/4/2023 ",
        "13/04/2023",
        "4/13/2023",
        "31/02/2023",
        "1/1/0999",
        "2023-03-04\n",
        "  ",
    ]
    raw_fees = [
        "150",
        "99.995",
        "-0.005",
        " 80.10000000000001 ",
        "150,00",
        "1e3",
        ".5",
        "5.",
        "+5",
        "9" * 15,
        "9" * 16,
        "",
    ]
    raw_visits = [
        {
            **make_random_visit(n),
            "date_text": choice_or_null(raw_dates),
            "fee_text": choice_or_null(raw_fees),
        }
        for n in range(size // 2)
    ]
    return {
        "visit_ledger": ledger,
        "ledger_edits": edits,
        "doctor_registry": registry,
        "raw_visits": raw_visits,
    }
