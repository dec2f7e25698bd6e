"""Compare the workbook upload queries against pure Python reference implementations."""

import itertools
import random
from collections import Counter
from decimal import Decimal

import pytest

from feewright.conventions import VISIT_HEADERS
from feewright.operators import workbooks
from feewright.operators.workbooks import find_overlaps
from feewright.queries import payment_runs, registry, streams, uploads
from feewright.schema import TAX_IDENTITY_COLUMNS, VISIT_KEY_COLUMNS
from tests.support.compare import assert_rows_equal
from tests.support.tables import (
    generate_edge_case_tables,
    read_table_rows,
    write_tables,
)
from tests.support.workbooks import generate_edge_case_uploads, parse_date, read_upload


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("medium_data")
    registrations = generate_edge_case_tables()["doctor_registry"]
    folder = tmp_path_factory.mktemp("uploads")
    return write_tables(
        folder,
        ledger_workbooks=generate_edge_case_uploads(),
        doctor_registry=registrations,
    )


@pytest.fixture(scope="module")
def files(data_dir):
    return sorted(
        map(read_upload, read_table_rows(data_dir, "ledger_workbooks")),
        key=lambda file: file["workbook_id"],
    )


def versions(files):
    by_path = {}
    for file in files:
        if file["status"] == "ok":
            by_path.setdefault(file["path"], []).append(file)
    return by_path


def get_latest_versions(files):
    return sorted(
        (file_versions[-1] for file_versions in versions(files).values()),
        key=lambda file: file["workbook_id"],
    )


def get_payable_rows(rows):
    payable_rows = [
        row for row in rows if (row["sent"], row["confirmed"]) == ("NAO", "SIM")
    ]
    return [{**row, "day": parse_date(row["date_text"])} for row in payable_rows]


def sum_fees(rows):
    return sum((row["fee"] for row in rows if row["fee"]), Decimal("0.00"))


def reference_statements(rows):
    """Yield (payee, member_no, detail_rows, line_count, amount_due) from payable rows, in first-seen payee order."""
    for member_no, payee in enumerate(
        dict.fromkeys(row["payee"] for row in rows), start=1
    ):
        payee_rows = [row for row in rows if row["payee"] == payee]
        billable_rows = [
            row
            for row in payee_rows
            if None not in map(row.get, ("site", "study", "day", "service_type", "fee"))
        ]
        line_keys = {
            (
                row["site"],
                row["study"],
                f"{row['day']:%Y-%m}",
                row["service_type"],
                row["fee"],
            )
            for row in billable_rows
        }
        yield payee, member_no, len(payee_rows), len(line_keys), sum_fees(billable_rows)


def reference_outcome(file):
    rows = get_payable_rows(file["visits"])
    errors = [("bad_date", row["row_no"]) for row in rows if row["day"] == "unreadable"]
    errors += [("no_payee", row["row_no"]) for row in rows if row["payee"] is None]
    return (
        (file["status"], None)
        if file["status"] != "ok"
        else errors[0] if errors else ("done", None)
    )


def find_overlapping_pairs(rows):
    keys_by_workbook = {}
    for row in rows:
        visit_key = (
            *(row[column] for column in VISIT_KEY_COLUMNS[:-1]),
            parse_date(row["date_text"]),
        )
        if None not in visit_key and visit_key[-1] != "unreadable":
            keys_by_workbook.setdefault(row["workbook_id"], set()).add(visit_key)
    pairs = itertools.combinations(sorted(keys_by_workbook.items()), 2)
    return [
        (a, b, len(x), len(y), len(x & y))
        for (a, x), (b, y) in pairs
        if 2 * len(x & y) >= min(len(x), len(y))
    ]


def test_workbook_validation(spark, data_dir, files):
    latest_ids = {file["workbook_id"] for file in get_latest_versions(files)}
    expected = [
        (
            f["workbook_id"],
            f["path"],
            f["status"],
            f["first_missing"],
            len(f["content"]),
            f["workbook_id"] in latest_ids,
        )
        for f in files
    ]
    assert_rows_equal(uploads.workbook_validation(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "sheet"),
    [(uploads.ingested_visits, "visits"), (uploads.ingested_payees, "payees")],
)
def test_ingested_rows(spark, data_dir, files, query, sheet):
    assert_rows_equal(
        query(spark, data_dir), [row.values() for file in files for row in file[sheet]]
    )


def test_payment_run(spark, data_dir, files, tiny_slices):
    payable_rows = get_payable_rows(
        row for file in get_latest_versions(files) for row in file["visits"]
    )
    valid_rows = [
        row for row in payable_rows if row["payee"] and row["day"] != "unreadable"
    ]
    assert_rows_equal(
        payment_runs.payment_run(spark, data_dir).drop("file_name"),
        reference_statements(valid_rows),
    )


def test_payment_run_per_upload(spark, data_dir, files):
    expected = []
    for file in files:
        totals = (None, None, None)
        if reference_outcome(file)[0] == "done":
            statements = list(reference_statements(get_payable_rows(file["visits"])))
            totals = (
                len(statements) + 1,
                sum(row[2] for row in statements),
                sum((row[4] for row in statements), Decimal("0.00")),
            )
        expected.append((file["workbook_id"], *reference_outcome(file), *totals))
    assert_rows_equal(payment_runs.payment_run_per_upload(spark, data_dir), expected)


def test_stream_upload_runs(spark, data_dir, files):
    expected = [
        (file["workbook_id"], payee, member_no, detail_rows, amount_due)
        for file in files
        if reference_outcome(file)[0] == "done"
        for payee, member_no, detail_rows, _, amount_due in reference_statements(
            get_payable_rows(file["visits"])
        )
    ]
    assert_rows_equal(streams.stream_upload_runs(spark, data_dir), expected)


def test_workbook_landing(spark, data_dir, files):
    expected = []
    for path, (*older, latest) in versions(files).items():
        payable_rows = get_payable_rows(latest["visits"])
        expected.append(
            (
                path,
                latest["workbook_id"],
                len(older) + 1,
                len(latest["visits"]),
                len(payable_rows),
                sum_fees(payable_rows),
            )
        )
    assert_rows_equal(uploads.workbook_landing(spark, data_dir), expected)


def test_workbook_version_diff(spark, data_dir, files, tiny_slices):
    def count_row_occurrences(file):
        return Counter(
            tuple(row[name] for name in VISIT_HEADERS.values())
            for row in file["visits"]
        )

    expected = []
    for path, file_versions in versions(files).items():
        for older, newer in itertools.pairwise(file_versions):
            before, after = count_row_occurrences(older), count_row_occurrences(newer)
            counts = [
                rows.total()
                for rows in (before & after, after - before, before - after)
            ]
            amount_delta = sum_fees(get_payable_rows(newer["visits"])) - sum_fees(
                get_payable_rows(older["visits"])
            )
            expected.append(
                (
                    newer["workbook_id"],
                    older["workbook_id"],
                    path,
                    *counts,
                    amount_delta,
                )
            )
    assert_rows_equal(uploads.workbook_version_diff(spark, data_dir), expected)


def test_registry_upsert(spark, data_dir, files):
    def get_latest_by_payee(rows):
        rows_with_payee = [row for row in rows if row["payee"] is not None]
        return {
            row["payee"]: tuple(map(row.get, (*TAX_IDENTITY_COLUMNS, "workbook_id")))
            for row in rows_with_payee
        }

    before = get_latest_by_payee(
        sorted(
            read_table_rows(data_dir, "doctor_registry"),
            key=lambda row: row["registry_row"],
        )
    )
    after = before | get_latest_by_payee(
        row for file in files for row in file["payees"]
    )
    expected = [
        (
            payee,
            *record,
            (
                "inserted"
                if payee not in before
                else "unchanged" if record[:3] == before[payee][:3] else "updated"
            ),
        )
        for payee, record in after.items()
    ]
    assert_rows_equal(registry.registry_upsert(spark, data_dir), expected)


def test_overlapping_workbooks(spark, data_dir, files):
    expected = find_overlapping_pairs(
        row for file in get_latest_versions(files) for row in file["visits"]
    )
    assert_rows_equal(uploads.overlapping_workbooks(spark, data_dir), expected)


def test_find_overlaps_handles_duplicate_workbooks_and_hot_key(spark):
    rng = random.Random(3)
    workbook_visits = [
        [0, *rng.choices(range(25), k=rng.randrange(9))] for _ in range(50)
    ]
    workbook_visits += [workbook_visits[7]] * 25
    columns = ["workbook_id", *VISIT_KEY_COLUMNS[:-1], "date_text"]
    rows = [
        (
            workbook_id,
            "E",
            f"P{n}",
            "V",
            None if n == 24 else "S",
            rng.choice(["2023-03-04", "3/4/2023"]),
        )
        for workbook_id, visit_ids in enumerate(workbook_visits)
        for n in visit_ids
    ]
    assert_rows_equal(
        find_overlaps(spark.createDataFrame(rows, columns)),
        find_overlapping_pairs(dict(zip(columns, row)) for row in rows),
    )


def test_find_overlaps_does_not_broadcast_visits(spark, tmp_path, monkeypatch, capsys):
    def explain_and_delegate(visits, original_fn=workbooks._shared_halves):
        visits.explain()
        return original_fn(visits)

    monkeypatch.setattr(workbooks, "_shared_halves", explain_and_delegate)
    key_exprs = [f"string(id % 300) AS {name}" for name in VISIT_KEY_COLUMNS[:-1]]
    visits_df = spark.range(400).selectExpr(
        "id DIV 100 AS workbook_id", *key_exprs, "'2023-03-04' AS date_text"
    )
    visits_df.write.parquet(str(tmp_path / "rows"))
    assert_rows_equal(
        find_overlaps(spark.read.parquet(str(tmp_path / "rows"))),
        [(0, 3, 100, 100, 100)],
    )
    plan = capsys.readouterr().out
    assert "explode" in plan and "Broadcast" not in plan
