from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from feewright.session import session_settings
from feewright.sinks.files import write_files
from feewright.storage import filesystem, sieve, table
from feewright.storage.table import Table
from feewright.storage.workspace import (
    new_temp_folder,
    scratch_folder,
    get_shared_folder,
)
from tests.support.compare import assert_rows_equal
from tests.support.faults import stopped_before_commit


@pytest.fixture
def rows(spark):
    return lambda *values: spark.sql(
        f"SELECT string(k), v FROM VALUES {', '.join(values)} AS t(k, v)"
    )


def test_upsert_replaces_all_rows_with_matching_keys(spark, rows, tmp_path):
    target = Table(spark, str(tmp_path), key=["k"])
    target.write(rows("('a', 1)", "('a', 2)", "('b', 3)", "(NULL, 4)", "('c', 5)"))
    snapshot_df = target.read()
    target.write(rows("('a', 6)", "(NULL, 7)"), remove=rows("('a', 0)", "('b', 0)"))
    assert_rows_equal(target.read(), [("a", 6), (None, 7), ("c", 5)])
    assert snapshot_df.count() == 5


def test_failure_before_commit_leaves_table_unchanged(spark, rows, tmp_path):
    target = Table(spark, str(tmp_path / "numbers"))
    target.write(rows("('a', 1)"))
    with stopped_before_commit("numbers"):
        target.write(rows("('b', 2)"), tag="second")
    assert_rows_equal(target.read(), [("a", 1)])
    assert len(target.unused_segments()) == 1

    for _ in range(2):
        target.write(rows("('b', 2)"), tag="second")
    assert_rows_equal(target.read(), [("a", 1), ("b", 2)])


def test_compaction_does_not_restore_deleted_rows(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(table, "FOLD", 2)
    target = Table(spark, str(tmp_path), key=["k"])
    target.write(rows("('a', 1)", "('b', 1)", "('c', 1)"))
    target.write(rows("('c', 2)"), remove=rows("('a', 0)", "('b', 0)"))
    target.write(rows("('b', 3)"))
    assert_rows_equal(target.read(), [("b", 3), ("c", 2)])
    target.write(rows("('d', 4)"), remove=rows("('c', 0)"))
    assert_rows_equal(Table(spark, str(tmp_path)).read(), [("b", 3), ("d", 4)])


@pytest.mark.parametrize("fold", [3, table.FOLD])
def test_read_since_returns_current_rows_written_after_bookmark(
    spark, rows, tmp_path, monkeypatch, fold
):
    monkeypatch.setattr(table, "FOLD", fold)
    target = Table(spark, str(tmp_path), key=["k"])
    target.write(rows("('a', 1)", "('b', 1)"))
    bookmark = target.bookmark()
    assert_rows_equal(target.read_since(bookmark), [])
    target.write(rows("('b', 2)", "('c', 2)", "(NULL, 2)"))
    target.write(rows("(NULL, 3)"), remove=rows("('c', 0)"))
    assert_rows_equal(target.read_since(bookmark), [("b", 2), (None, 3)])


@pytest.mark.parametrize("bits", [2, sieve.SIEVE_BITS])
def test_bitmap_hash_collisions_do_not_affect_results(
    spark, rows, tmp_path, monkeypatch, bits
):
    monkeypatch.setattr(table, "SIFT_BYTES", 0)
    monkeypatch.setattr(table, "FOLD", 4)
    monkeypatch.setattr(sieve, "SIEVE_BITS", bits)
    target = Table(spark, str(tmp_path), key=["k"])
    target.write(
        rows("('a', 1)", "('a', 2)", "('b', 3)", "(NULL, 4)", "('c', 5)", "('c', 5)")
    )
    target.write(rows("('a', 6)", "(NULL, 7)", "('d', 8)"), remove=rows("('b', 0)"))
    target.write(rows("('a', 9)"))
    assert_rows_equal(
        target.read(), [("a", 9), (None, 7), ("c", 5), ("c", 5), ("d", 8)]
    )
    filtered_df = target.read(
        needed=rows("('a', 0)", "('b', 0)", "('c', 0)", "(NULL, 0)")
    )
    assert_rows_equal(
        filtered_df.filter("NOT k <=> 'd'"), [("a", 9), (None, 7), ("c", 5), ("c", 5)]
    )
    target.write(rows("('d', 10)"))
    assert_rows_equal(
        target.read(), [("a", 9), (None, 7), ("c", 5), ("c", 5), ("d", 10)]
    )


@pytest.mark.parametrize(("kind", "most"), [("int", 2**31 - 1), ("bigint", 2**63 - 1)])
@pytest.mark.parametrize("start", [0, 1])
def test_exact_bitmap_distinguishes_adjacent_ids(spark, kind, most, start):
    def create_ids_df(values):
        return spark.createDataFrame([(value,) for value in values], f"k {kind}")

    values = [None, *range(1100), *range(-1100, 0), most, most - 1, -most, -most - 1]
    matched_df, unmatched_df = sieve.split_by_exact_bitmap(
        create_ids_df(values * 2), create_ids_df(values[start::2] * 2), ["k"]
    )
    assert_rows_equal(matched_df, [(value,) for value in values[start::2] * 2])
    assert_rows_equal(unmatched_df, [(value,) for value in values[1 - start :: 2] * 2])


def test_exact_bitmap_requires_single_integer_key_within_block_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "ID_BLOCKS", 10)
    keys_df = spark.range(100).selectExpr(
        "id", "id * 1024 AS scattered", "string(id) AS text"
    )
    assert sieve.split_by_exact_bitmap(keys_df, keys_df, ["id"])
    assert not any(
        sieve.split_by_exact_bitmap(keys_df, keys_df, key)
        for key in (["scattered"], ["text"], ["id", "scattered"])
    )


@pytest.mark.parametrize("blocks", [0, 100])
def test_integer_key_upserts_match_with_hashed_and_exact_bitmaps(
    spark, rows, tmp_path, monkeypatch, blocks
):
    def create_bigint_df(*values):
        return rows(*values).selectExpr("bigint(k) AS k", "v")

    monkeypatch.setattr(table, "SIFT_BYTES", 0)
    monkeypatch.setattr(table, "FOLD", 4)
    monkeypatch.setattr(sieve, "ID_BLOCKS", blocks)
    target = Table(spark, str(tmp_path), key=["k"])
    target.write(
        create_bigint_df("(1, 1)", "(1, 2)", "(-2, 3)", "(NULL, 4)", "(0, 5)", "(0, 5)")
    )
    target.write(
        create_bigint_df("(1, 6)", "(NULL, 7)", "(1024, 8)"),
        remove=create_bigint_df("(-2, 0)"),
    )
    assert_rows_equal(target.read(), [(1, 6), (None, 7), (0, 5), (0, 5), (1024, 8)])
    target.write(create_bigint_df("(1, 9)"))
    assert_rows_equal(target.read(), [(1, 9), (None, 7), (0, 5), (0, 5), (1024, 8)])
    target.write(create_bigint_df("(1024, 10)"))
    target.write(create_bigint_df("(-2, 11)"))
    assert_rows_equal(
        target.read(), [(1, 9), (None, 7), (0, 5), (0, 5), (1024, 10), (-2, 11)]
    )


def test_compaction_rewrites_each_row_once_per_generation(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(table, "FOLD", 3)
    target = Table(spark, str(tmp_path))
    for n in range(14):
        target.write(rows(f"('k', {n})"), tag=f"write-{n}")
    assert_rows_equal(target.read(), [("k", n) for n in range(14)])
    assert all(target.has(f"write-{n}") for n in range(14)) and not target.has(
        "write-14"
    )
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 14 + 12 + 9
    )


def test_publish_is_idempotent_on_task_retry(spark, tmp_path):
    folder = filesystem.qualify_path(spark, tmp_path)
    filesystem.write_file(f"{folder}/draft", [b"a", b"b"])
    for _ in range(2):
        filesystem.publish(f"{folder}/draft", f"{folder}/new/final")
    assert filesystem.read_file(f"{folder}/new/final") == b"ab"
    with pytest.raises(FileNotFoundError):
        filesystem.publish(f"{folder}/draft", f"{folder}/other")


def test_files_are_complete_after_tasks_fail_mid_write_and_retry(spark, tmp_path):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                raise OSError("stopped by the test")
            yield batch

    chunks_df = spark.range(200, numPartitions=2).selectExpr(
        "string(id DIV 25) AS file_name", "id || ',' AS content"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        files_df = write_files(
            chunks_df.mapInArrow(fail_first_attempt, chunks_df.schema), str(tmp_path)
        )
    assert_rows_equal(files_df.select("file_name"), "01234567")
    assert "".join((tmp_path / name).read_text() for name in "01234567") == "".join(
        f"{n}," for n in range(200)
    )


def test_scratch_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "kept").write_text("kept")
    with scratch_folder(filesystem.qualify_path(spark, tmp_path)) as scratch_dir:
        filesystem.write_file(f"{scratch_dir}/draft", [b"x"])
    assert [entry.name for entry in tmp_path.iterdir()] == ["kept"]


@pytest.mark.parametrize("location", ["file:/a b/100%", "file:///a b/100%"])
def test_locations_are_not_percent_encoded(location):
    assert filesystem.resolve(location)[1] == "/a b/100%"


def test_temp_folder_uses_configured_checkpoint_dir(spark):
    assert new_temp_folder(spark, "x").startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
