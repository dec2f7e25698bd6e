"""Readers for the Parquet tables in a data directory, using explicit schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feewright.schema import LEDGER_COLUMNS, SHEET_COLUMNS, TAX_IDENTITY_COLUMNS

_RAW_TEXT_COLUMNS = {"performed_on": "date_text", "fee": "fee_text"}

TABLE_SCHEMAS = {
    "visit_ledger": {**LEDGER_COLUMNS, "entered_at": "timestamp_ntz", "note": "string"},
    "doctor_registry": {
        "registry_row": "bigint",
        **dict.fromkeys(("payee", *TAX_IDENTITY_COLUMNS, "specialty"), "string"),
        "registered_on": "date",
    },
    "ledger_workbooks": {
        "workbook_id": "bigint",
        "path": "string",
        "uploaded_at": "timestamp_ntz",
        "content": "binary",
    },
    "raw_visits": {
        "row_id": "bigint",
        **{_RAW_TEXT_COLUMNS.get(name, name): "string" for name in SHEET_COLUMNS},
    },
    "ledger_edits": {
        "edit_id": "bigint",
        "row_id": "bigint",
        "edited_at": "timestamp_ntz",
        "edit_kind": "string",
        **SHEET_COLUMNS,
    },
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table_schema(name: str, columns: Sequence[str] = ()) -> str:
    """Return a table's schema as a DDL string, optionally limited to `columns`."""
    return ", ".join(
        f"{column} {TABLE_SCHEMAS[name][column]}"
        for column in columns or TABLE_SCHEMAS[name]
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(table_schema(name)).parquet(table_path(data_dir, name))


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the visit ledger, one row per service performed. Ascending `row_id` defines ledger order."""
    return read_table(spark, data_dir, "visit_ledger")


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the doctor registry, one row per tax identity registration. A higher `registry_row` was added later."""
    return read_table(spark, data_dir, "doctor_registry")


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploads, one row per file. For a given path, a higher `workbook_id` is a newer version."""
    return read_table(spark, data_dir, "ledger_workbooks")


def read_raw_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ledger rows with the date and fee as unparsed strings."""
    return read_table(spark, data_dir, "raw_visits")


def read_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ledger inserts, updates and deletes. An edit may be delivered more than once."""
    return read_table(spark, data_dir, "ledger_edits")
