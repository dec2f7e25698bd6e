"""Payment run jobs: turn visits into an archive with one statement per payee and the payment notice.

A run never modifies its input, so a rerun bills the same visits and overwrites the archive. Use
`plans.payment_book.PaymentBook` to mark them as sent. Payees need not be in the registry to be paid.

In addition to the archives, the output folder contains these tables where applicable: `quarantine` (payable rows
that cannot be included in a statement), `repairs` (rows paid with a repaired value, along with the raw text),
`rejected` and `unread_fees` (see `plans.ingest`), `manifest` and `run_log`.
"""

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feewright.conventions import ARCHIVE_FILE
from feewright.functions.flags import is_payable, is_unsent
from feewright.limits import Limits
from feewright.operators.ledger import (
    payable_visits,
    parse_dates,
    parse_raw_visits,
    parse_error_reason,
)
from feewright.operators.paging import assign_single_run
from feewright.operators.repair import repair_values
from feewright.plans.documents import build_archive_members
from feewright.plans.ingest import write_rejected_files, write_unparsed_fees
from feewright.schema import DETAIL_COLUMNS, LEDGER_COLUMNS, require_columns
from feewright.sinks.archives import (
    read_archive_version,
    generate_version_id,
    write_archives,
    write_single_volume_archives,
)
from feewright.sources.archives import list_archive_volumes
from feewright.sources.uploads import OK, read_current_visits, read_folder, read_visits
from feewright.storage import filesystem
from feewright.storage.table import Table
from feewright.storage.workspace import (
    prepare_skew_join_lookup,
    new_temp_folder,
    pin,
    materialize_to_parquet,
)

DONE = "done"

_ARCHIVES_PER_FOLDER = 10_000
_SHEET_LINEAGE_COLUMNS = [
    "workbook_id",
    "shown_id AS row_no",
    "date_text",
    "unread_fee AS fee_text",
]


@dataclass(frozen=True)
class RunOptions:
    # Fail before writing any output if a row would be quarantined.
    strict: bool = False
    # Pay only confirmed visits.
    require_confirmed: bool = True
    # Text parsing: read 03/04/2023 as 3 April, extra Spark date patterns to try, and cell values to treat as null.
    day_first: bool = False
    date_formats: tuple[str, ...] = ()
    null_values: tuple[str, ...] = ()
    # Also pay visits whose free-form date or fee can be parsed by `operators.repair.repair_values`.
    repair: bool = False
    # Legacy layout: every statement's total is on the same row, offset by the row count of the whole run.
    aligned_footers: bool = False
    limits: Limits = Limits()


class QuarantineError(ValueError):
    """Raised in strict mode when a payable row has a missing payee or an unparseable date."""


def pay_ledger(
    ledger: DataFrame,
    output_dir: str,
    run_date: dt.date | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Run payments for a ledger table. Return the published archive, for `sources.archives.read_members`."""
    require_columns(ledger, LEDGER_COLUMNS)
    # Materialize once so that the whole run sees a consistent snapshot of the visits.
    return pay_visits(
        materialize_to_parquet(payable_visits(ledger, options.require_confirmed)),
        output_dir,
        run_date,
        options,
    )


def pay_visits(
    visits: DataFrame,
    output_dir: str,
    run_date: dt.date | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Run payments for materialized rows from `ledger.payable_visits` and return the archive."""
    _write_quarantine(_find_missing_payee_rows(visits), output_dir, options)
    valid_visits = assign_single_run(visits.filter("payee IS NOT NULL"))
    return _publish_archives(
        valid_visits,
        _build_single_archive_df(visits.sparkSession),
        output_dir,
        run_date or dt.date.today(),
        options,
    )


def pay_raw_visits(
    raw_visits: DataFrame,
    output_dir: str,
    run_date: dt.date | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Run payments for ledger rows with unparsed `date_text` and `fee_text` columns and return the archive."""
    parsed = parse_raw_visits(raw_visits, options.day_first, options.date_formats)
    text_columns = ["date_text", "fee_text"]
    reason = F.coalesce(parse_error_reason(), F.when(F.isnull("payee"), "no_payee"))
    parsed = _apply_repairs(parsed, "fee_text", options).withColumn("reason", reason)
    visits = materialize_to_parquet(
        payable_visits(
            parsed,
            options.require_confirmed,
            [*text_columns, "performed_on", "repaired", "reason"],
        )
    )
    invalid_rows = visits.filter("reason IS NOT NULL").select(
        "row_id", "reason", *text_columns, *DETAIL_COLUMNS[1:]
    )
    _write_quarantine(invalid_rows, output_dir, options)
    get_repair_log(raw_visits.sparkSession, output_dir).replace(
        _build_repair_log(visits, ["row_id", *text_columns])
    )
    valid_visits = assign_single_run(
        visits.filter("reason IS NULL").select(*DETAIL_COLUMNS)
    )
    return _publish_archives(
        valid_visits,
        _build_single_archive_df(raw_visits.sparkSession),
        output_dir,
        run_date or dt.date.today(),
        options,
    )


def pay_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: dt.date | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Process the latest valid version of each workbook in a folder as one payment run and return the archive."""
    run_date = run_date or dt.date.today()
    # This is a standalone run, so assign new file IDs in a temporary index instead of persisting one.
    uploads = read_folder(spark, input_dir, index=new_temp_folder(spark, "upload-ids"))
    row_filter = (
        is_payable() if options.require_confirmed else is_unsent()
    ) | F.isnotnull("unread_fee")
    parsed = read_current_visits(uploads, options.null_values, where=row_filter)
    visits = pin(_extract_payable_visits(parsed.rows, F.lit(0).cast("long"), options))
    invalid_rows = visits.filter("reason IS NOT NULL").join(parsed.files, "workbook_id")
    lineage_columns = ["workbook_id", "path", "shown_id AS row_no"]
    _write_quarantine(
        invalid_rows.selectExpr(
            *lineage_columns, "reason", "date_text", *DETAIL_COLUMNS[1:]
        ),
        output_dir,
        options,
    )
    write_rejected_files(parsed.files, output_dir)
    write_unparsed_fees(parsed.rows, output_dir)
    if options.repair:
        get_repair_log(spark, output_dir).replace(
            _build_repair_log(visits, _SHEET_LINEAGE_COLUMNS)
        )
    return _publish_archives(
        visits.filter("reason IS NULL"),
        _build_single_archive_df(spark),
        output_dir,
        run_date,
        options,
    )


def pay_each_upload(
    uploads: DataFrame,
    output_dir: str,
    run_date: dt.date | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Process each upload as a separate strict run. A failed upload gets no archive and does not block the others.

    Returns the new `run_log` entries: `status`, the first `failed_row`, and the archive's `location`.
    """
    run_date = run_date or dt.date.today()
    parsed = read_visits(uploads, options.null_values)
    visits = pin(_extract_payable_visits(parsed.rows, F.col("workbook_id"), options))
    # Reasons sort alphabetically, so an unparseable date takes precedence over a missing payee.
    first_error = F.min(F.struct("reason", "shown_id")).alias("fault")
    errors = prepare_skew_join_lookup(
        visits.filter("reason IS NOT NULL").groupBy("workbook_id").agg(first_error)
    )
    upload_statuses = pin(
        parsed.files.join(errors, "workbook_id", "left").selectExpr(
            "workbook_id",
            "workbook_id AS run_id",
            "path",
            f"coalesce(nullif(status, '{OK}'), fault.reason, '{DONE}') AS status",
            "fault.shown_id AS failed_row",
        )
    )
    archive_name_expr = f"concat('archives/', run_id DIV {_ARCHIVES_PER_FOLDER}, '/upload_', run_id, '.zip') AS archive_name"
    archives = upload_statuses.filter(F.col("status") == DONE).selectExpr(
        "run_id", archive_name_expr
    )
    valid_visits = visits.join(errors, "workbook_id", "left_anti")
    published = _publish_archives(valid_visits, archives, output_dir, run_date, options)
    if options.repair:
        Table(uploads.sparkSession, f"{output_dir}/repairs", key=["workbook_id"]).write(
            _build_repair_log(valid_visits, _SHEET_LINEAGE_COLUMNS)
        )
    log_entries = upload_statuses.join(published, "run_id", "left").withColumn(
        "run_date", F.lit(run_date)
    )
    run_log(uploads.sparkSession, output_dir).write(log_entries)
    return log_entries


def pay_in_shards(
    ledger: DataFrame,
    output_dir: str,
    run_date: dt.date,
    num_shards: int = 16,
    at_most: int | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Publish a ledger's payments as independent archives, each with its own notice, and return the `manifest`.

    Each archive is a single ZIP file regardless of size, and payees are hash-partitioned by name. The first call
    snapshots the payable visits in the output folder, so later ledger changes do not affect the run. Each call
    writes only the missing archives, up to `at_most` of them, so an interrupted run can be resumed by calling
    again with the same date.
    """
    spark = ledger.sparkSession
    output_dir = filesystem.qualify_path(spark, output_dir)
    version_id, visits = _get_or_create_snapshot(
        ledger, output_dir, run_date, num_shards, options
    )
    locations = [
        f"{output_dir}/{ARCHIVE_FILE.replace('.', f'_{shard:02d}.')}"
        for shard in range(num_shards)
    ]

    def build_runs_df(shard_ids: list[int]) -> DataFrame:
        return (
            spark.range(num_shards, numPartitions=1)
            .toDF("run_id")
            .filter(F.col("run_id").isin(shard_ids))
        )

    # The files are the source of truth: a run may stop after writing an archive but before updating the manifest.
    completed_shards = [
        shard
        for shard in range(num_shards)
        if read_archive_version(locations[shard]) == version_id
    ]
    if pending_shards := sorted(set(range(num_shards)) - set(completed_shards))[
        :at_most
    ]:
        pending_visits = visits.filter(F.col("run_id").isin(pending_shards))
        members = build_archive_members(
            pending_visits,
            build_runs_df(pending_shards),
            run_date,
            options.limits,
            options.aligned_footers,
        )
        write_single_volume_archives(
            members, {shard: locations[shard] for shard in pending_shards}, version_id
        )
    location = F.get(F.lit(locations), F.col("run_id").cast("int"))
    manifest_columns = {
        "location": location,
        "run_date": F.lit(run_date),
        "shards": F.lit(num_shards),
    }
    manifest = Table(spark, f"{output_dir}/manifest")
    manifest.replace(
        build_runs_df(completed_shards + pending_shards).withColumns(manifest_columns)
    )
    return manifest.read()


def read_published_archive(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the archive a previous run published to `output_dir`, in the same form that run returned it."""
    location = f"{filesystem.qualify_path(spark, output_dir)}/{ARCHIVE_FILE}"
    volume_count = F.lit(len(list_archive_volumes(location))).cast("long")
    return _build_single_archive_df(spark).select(
        "run_id", volume_count.alias("volumes"), F.lit(location).alias("location")
    )


def get_repair_log(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of rows that the latest run in `output_dir` paid with a repaired date or fee."""
    return Table(spark, f"{output_dir}/repairs")


def run_log(spark: SparkSession, output_dir: str) -> Table:
    """Return the table in `output_dir` with the latest status of each upload processed by `pay_each_upload`."""
    return Table(spark, f"{output_dir}/run_log", key=["workbook_id"])


def _publish_archives(
    visits: DataFrame,
    archives: DataFrame,
    output_dir: str,
    run_date: dt.date,
    options: RunOptions,
) -> DataFrame:
    members = build_archive_members(
        visits, archives, run_date, options.limits, options.aligned_footers
    )
    return write_archives(members, archives, output_dir)


def _build_single_archive_df(spark: SparkSession) -> DataFrame:
    return (
        spark.range(1, numPartitions=1)
        .toDF("run_id")
        .withColumn("archive_name", F.lit(ARCHIVE_FILE))
    )


def _get_or_create_snapshot(
    ledger: DataFrame,
    output_dir: str,
    run_date: dt.date,
    num_shards: int,
    options: RunOptions,
) -> tuple[str, DataFrame]:
    """Return a run's archive version ID and visit snapshot, which the first call writes partitioned by shard."""
    require_columns(ledger, LEDGER_COLUMNS)
    visits = assign_single_run(payable_visits(ledger, options.require_confirmed))
    reader = ledger.sparkSession.read.schema(visits.schema)
    snapshot_dir = f"{output_dir}/snapshots/{run_date}"
    if not filesystem.exists(f"{snapshot_dir}/run.json"):
        version_id = generate_version_id()
        shard = F.pmod(F.xxhash64("payee"), F.lit(num_shards))
        if options.strict:
            _raise_on_first_invalid(_find_missing_payee_rows(visits))
        visits.withColumn("run_id", shard).write.parquet(
            f"{snapshot_dir}/{version_id}", partitionBy="run_id"
        )
        _write_quarantine(
            _find_missing_payee_rows(reader.parquet(f"{snapshot_dir}/{version_id}")),
            output_dir,
            options,
        )
        filesystem.write_file(
            f"{snapshot_dir}/run.json",
            [json.dumps({"edition": version_id, "shards": num_shards}).encode()],
        )
    metadata = json.loads(filesystem.read_file(f"{snapshot_dir}/run.json"))
    if metadata["shards"] != num_shards:
        raise ValueError(
            f"the run of {run_date} was started with {metadata['shards']} shards, not {num_shards}"
        )
    return metadata["edition"], reader.parquet(
        f"{snapshot_dir}/{metadata['edition']}"
    ).filter("payee IS NOT NULL")


def _find_missing_payee_rows(visits: DataFrame) -> DataFrame:
    return visits.filter("payee IS NULL").selectExpr(
        "row_id", "'no_payee' AS reason", *DETAIL_COLUMNS[1:]
    )


def _apply_repairs(
    df: DataFrame, fee_text_column: str, options: RunOptions
) -> DataFrame:
    if options.repair:
        return repair_values(df, fee_text_column, options.day_first)
    return df.withColumn("repaired", F.lit("none"))


def _build_repair_log(visits: DataFrame, lineage_columns: list[str]) -> DataFrame:
    repaired_visits = visits.filter("reason IS NULL AND repaired != 'none'")
    return repaired_visits.selectExpr(
        *lineage_columns, "repaired", "performed_on", "fee"
    )


def _extract_payable_visits(
    df: DataFrame, run_id: Column, options: RunOptions
) -> DataFrame:
    """Return the payable rows of visit sheets, with IDs in upload order and a `reason` if they fail validation."""
    parsed = parse_dates(df, options.day_first, formats=options.date_formats)
    has_invalid_date = F.expr("reading = 'unreadable' AND performed_on IS NULL")
    df = _apply_repairs(parsed, "unread_fee", options).withColumns(
        {
            "run_id": run_id,
            # Encode (workbook_id, row_no) as a single numeric sort key that cannot overflow.
            "row_id": F.expr(
                "CAST(workbook_id AS decimal(19,0)) * 10000000000BD + row_no"
            ),
            "shown_id": F.col("row_no"),
            "reason": F.when(has_invalid_date, "bad_date").when(
                F.isnull("payee"), "no_payee"
            ),
        }
    )
    extra_columns = [
        "run_id",
        "workbook_id",
        "shown_id",
        "date_text",
        "unread_fee",
        "performed_on",
        "repaired",
        "reason",
    ]
    return payable_visits(df, options.require_confirmed, extra_columns)


def _write_quarantine(
    invalid_rows: DataFrame, output_dir: str, options: RunOptions
) -> None:
    if options.strict:
        _raise_on_first_invalid(invalid_rows)
    Table(invalid_rows.sparkSession, f"{output_dir}/quarantine").replace(invalid_rows)


def _raise_on_first_invalid(invalid_rows: DataFrame) -> None:
    """Raise `QuarantineError` for the first invalid row, if any. The columns before `reason` identify its source."""
    lineage_columns = invalid_rows.columns[: invalid_rows.columns.index("reason")]
    if first_row := invalid_rows.orderBy(lineage_columns).first():
        raise QuarantineError(
            f"{first_row.reason} at "
            + ", ".join(f"{name} {first_row[name]}" for name in lineage_columns)
        )
