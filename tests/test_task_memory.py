"""Tests that a task's Python memory usage does not grow with workbook size or file count."""

import random
import tracemalloc
import zipfile
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from feewright.limits import Limits
from feewright.operators.rendering import _encode_workbooks
from feewright.sinks import archives as archive_sink
from feewright.sinks.cells import COLUMN_LETTERS
from feewright.sinks.xlsx import DETAIL, SUMMARY
from feewright.sources import uploads
from feewright.sources.archives import _inspect_member
from feewright.sources.cells import decode_sheets

ROWS, TEXT_CHARS = 200, 300_000
SMALL_BATCH_BYTES = 4 << 20


def generate_long_row_batches(sheet, text_chars, num_rows):
    """Yield row batches for one statement, filled with random text that compresses poorly."""
    rng = random.Random(7)
    constants = {
        "payee": "Ana",
        "run_id": 0,
        "part": 0,
        "sheet": sheet,
        "is_sequel": False,
        "merges": False,
        "numbers": 0,
    }
    for _ in range(num_rows // 2):
        cells = dict.fromkeys(COLUMN_LETTERS, ["x"] * 2) | {
            "I": [rng.randbytes(text_chars // 2).hex() for _ in range(2)]
        }
        columns = {name: [value] * 2 for name, value in constants.items()} | {
            "fixed_row": pa.nulls(2, pa.int64())
        }
        yield pa.record_batch(columns | cells)


def encode_workbook_chunks(batches):
    return (
        chunk["content"]
        for chunk in _encode_workbooks(Limits().cell_chars, (), batches)
    )


@pytest.fixture(scope="module")
def large_workbook():
    return b"".join(
        encode_workbook_chunks(generate_long_row_batches(SUMMARY, TEXT_CHARS, ROWS))
    )


@contextmanager
def holding_at_most(megabytes):
    tracemalloc.start()
    try:
        yield
        assert tracemalloc.get_traced_memory()[1] < megabytes << 20
    finally:
        tracemalloc.stop()


def test_overflow_text_is_decoded_in_small_batches(large_workbook):
    batches = decode_sheets([("file", large_workbook)], SUMMARY)
    expected_texts = (
        text
        for batch in generate_long_row_batches(SUMMARY, TEXT_CHARS, ROWS)
        for text in batch["I"]
    )
    with holding_at_most(24):
        for batch in batches:
            assert batch.nbytes < SMALL_BATCH_BYTES
            assert all(
                pc.equal(text, next(expected_texts)).as_py() for text in batch["I"]
            )
    assert next(expected_texts, None) is None


def test_large_archive_member_is_inspected_with_bounded_memory(
    large_workbook, tmp_path
):
    with zipfile.ZipFile(
        tmp_path / "run.zip", "w", zipfile.ZIP_DEFLATED, compresslevel=0
    ) as volume:
        volume.writestr("whole.xlsx", large_workbook)
        # Simulate corruption by dropping the workbook's leading bytes.
        volume.writestr("headless.xlsx", large_workbook[100_000:])
    with zipfile.ZipFile(tmp_path / "run.zip") as volume, holding_at_most(20):
        (valid_result,), (corrupt_result,) = (
            list(_inspect_member(volume, member, False)) for member in volume.infolist()
        )
    assert valid_result["line_count"] == ROWS
    assert corrupt_result == {"fault": "unreadable_statement"}


def test_archives_are_packed_from_small_batches(spark, tmp_path, monkeypatch):
    def pack_with_size_check(
        staging_dir, edition, batches, max_bytes=SMALL_BATCH_BYTES
    ):
        batches = list(batches)
        assert all(batch.nbytes < max_bytes for batch in batches)
        return archive_sink._pack_volumes(staging_dir, edition, batches)

    # The patch applies only on the driver; Python workers still import the original function.
    monkeypatch.setattr(archive_sink, "_pack_volumes", pack_with_size_check)
    zero_exprs = [f"0L AS {name}" for name in ("run_id", "volume", "part", "chunk_no")]
    file_exprs = [
        "id AS member_no",
        "id || '.xlsx' AS file_name",
        "binary(repeat('x', 100000)) AS content",
    ]
    archive_names_df = spark.sql("SELECT 0L AS run_id, 'run.zip' AS archive_name")
    archive_sink.write_archives(
        spark.range(200).selectExpr(*zero_exprs, *file_exprs),
        archive_names_df,
        str(tmp_path),
    )
    with zipfile.ZipFile(tmp_path / "run.zip") as volume:
        assert [member.file_size for member in volume.infolist()] == [100_000] * 200


def test_large_detail_sheet_is_written_with_bounded_memory(tmp_path):
    with (tmp_path / "large.xlsx").open("wb") as output_file, holding_at_most(10):
        output_file.writelines(
            encode_workbook_chunks(generate_long_row_batches(DETAIL, 30_000, 600))
        )
    decoded = pa.Table.from_batches(
        decode_sheets([("file", (tmp_path / "large.xlsx").read_bytes())], DETAIL)
    )
    assert decoded["I"].equals(
        pa.Table.from_batches(generate_long_row_batches(DETAIL, 30_000, 600))["I"]
    )


def test_uploads_are_parsed_from_small_batches(spark, monkeypatch):
    def report_sizes(sheet, only_first, batches):
        return (
            {"status": "ok", "workbook_id": batch.num_rows, "size_bytes": batch.nbytes}
            for batch in batches
        )

    monkeypatch.setattr(uploads, "_parse_files", report_sizes)
    monkeypatch.setattr(uploads, "heavy_task_count", lambda _: 1)
    files_df = spark.range(200).selectExpr(
        "id AS workbook_id", "'a' AS path", "binary(repeat('x', 100000)) AS content"
    )
    row_counts, byte_sizes = zip(
        *uploads.read_visits(files_df)
        .files.select("workbook_id", "size_bytes")
        .collect()
    )
    assert sum(row_counts) == 200 and max(byte_sizes) < SMALL_BATCH_BYTES
