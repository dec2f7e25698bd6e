"""A Parquet table with atomic commits.

Each write creates a new folder of Parquet files (a segment), followed by a small commit file that lists
the active segments. Readers use the latest commit, so a job that fails mid-write leaves the table
unchanged. Files are never overwritten, so previously read DataFrames stay valid. Concurrent writes to
a table are not supported.
"""

import bisect
import itertools
import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feewright.storage import filesystem
from feewright.storage.sieve import split_by_bloom_filter, split_by_exact_bitmap

# Number of segments at one level that are compacted into one at the next. Over n writes, a row is rewritten log n times.
FOLD = 8
# Spark broadcasts the keys of changes below this size, so pre-filtering the rows would not save a shuffle.
SIFT_BYTES = 1 << 20

_REMOVED = "_removed"
_VERSION = "_version"
_PART = "partition_no"


class Table:
    """A versioned table. With a `key`, writes are upserts that replace all existing rows for the incoming keys.

    `partition` is an integer expression derived from the key, with bounded cardinality, such as a month.
    A write reads and rewrites only the partitions that it has rows for.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition: Column | None = None,
    ):
        self.spark = spark
        self.location = filesystem.qualify_path(spark, path)
        self.key = list(key)
        self.partition = partition

    def exists(self) -> bool:
        return filesystem.exists(self._commit_file(1))

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return self.exists() and (
            self._state()["tag"] == tag
            or filesystem.exists(f"{self.location}/_tags/{tag}")
        )

    def read(
        self,
        partitions: Callable[[int], bool] | None = None,
        needed: DataFrame | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, optionally pruning partitions with the `partitions` predicate.

        If `needed` is given, rows whose keys are not in it may be omitted.
        """
        if not self.exists():
            raise FileNotFoundError(f"nothing has been committed to {self.location}")
        state = self._state()
        selected = [
            segments
            for part, segments in state["segments"].items()
            if partitions is None or partitions(int(part))
        ]
        return (
            self._combine(state, selected, needed)
            .filter(f"{_REMOVED} IS NULL")
            .drop(_REMOVED, _VERSION)
        )

    def bookmark(self) -> int:
        """Return the latest commit version, for later use with `read_since`."""
        return self._version()

    def read_since(self, bookmark: int, needed: DataFrame | None = None) -> DataFrame:
        """Like `read`, but return only rows written after version `bookmark`. A bookmark of 0 returns all rows."""
        if not bookmark:
            return self.read(needed=needed)
        # Each commit adds at most one segment per partition, so only the last `num_commits` can contain newer rows.
        state = self._state()
        num_commits = max(self._version() - bookmark, 1)
        recent = self._combine(
            state,
            [segments[-num_commits:] for segments in state["segments"].values()],
            needed,
        )
        return recent.filter(f"{_REMOVED} IS NULL AND {_VERSION} > {bookmark}").drop(
            _REMOVED, _VERSION
        )

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that `rows` would be written to."""
        return self.read(
            set(rows.agg(F.collect_set(self.partition)).first()[0]).__contains__
        )

    def replace(self, rows: DataFrame, tag: str = "") -> None:
        """Overwrite the table with `rows`. No-op if `tag` has already been committed."""
        if not (tag and self.has(tag)):
            self._add(
                {
                    "schema": rows.schema.toNullable().jsonValue(),
                    "key": self.key,
                    "segments": {},
                },
                rows,
                tag,
            )

    def write(
        self, rows: DataFrame, remove: DataFrame | None = None, tag: str = ""
    ) -> None:
        """Append `rows`, or upsert them if the table has a key. The cost depends only on the size of the change.

        Existing rows for the keys in `remove` are deleted. The write is skipped if `tag` has already been
        committed, so a restarted job can safely replay its last step.
        """
        if not self.exists():
            self.replace(rows, tag)
        elif not (tag and self.has(tag)):
            state = self._state()
            schema = StructType.fromJson(state["schema"])
            rows = rows.select(schema.names).to(schema)
            if remove is not None:
                rows = rows.unionByName(
                    remove.select(*self.key, F.lit(True).alias(_REMOVED)),
                    allowMissingColumns=True,
                )
            self._add(state, rows, tag)

    def unused_segments(self) -> list[str]:
        """Return the segment folders not referenced by the latest commit, for a retention job to delete."""
        segment_lists = self._state()["segments"].values() if self.exists() else ()
        active = {
            folder.partition("/")[0]
            for segments in segment_lists
            for folder, _ in segments
        }
        names = (entry.base_name for entry in filesystem.list_folder(self.location))
        return [
            f"{self.location}/{name}"
            for name in names
            if name.startswith("rows-") and name not in active
        ]

    def _add(self, state: dict, rows: DataFrame, tag: str) -> None:
        """Commit `rows` on top of `state`, which lists [folder, compaction level] per partition, oldest first."""
        version = self._version() + 1
        segments_by_part = state["segments"]
        level = 0
        rows = rows.withColumn(_VERSION, F.lit(version).cast("long"))
        while rows is not None:
            to_compact = []
            for part, folder in self._write_segment(rows).items():
                segments_by_part[part] = segments = [
                    *segments_by_part.get(part, []),
                    [folder, level],
                ]
                if len(segments) >= FOLD and segments[-FOLD][1] == level:
                    to_compact.append(segments[-FOLD:])
                    del segments[-FOLD:]
            rows = self._combine(state, to_compact) if to_compact else None
            level = level + 1
        if version > 1 and (last_tag := self._state()["tag"]):
            filesystem.write_file(f"{self.location}/_tags/{last_tag}", [])
        filesystem.write_file(
            self._commit_file(version), [json.dumps(state | {"tag": tag}).encode()]
        )

    def _combine(
        self, state: dict, partitions: list[list], needed: DataFrame | None = None
    ) -> DataFrame:
        schema = (
            StructType.fromJson(state["schema"])
            .add(_REMOVED, "boolean")
            .add(_VERSION, "long")
        )
        key = state["key"]

        def get_paths(segment_range: slice) -> list[str]:
            return [
                f"{self.location}/{folder}"
                for segments in partitions
                for folder, _ in segments[segment_range]
            ]

        def scan(segment_range: slice) -> DataFrame:
            return self.spark.read.schema(schema).parquet(*get_paths(segment_range))

        if not key or all(len(segments) == 1 for segments in partitions):
            return scan(slice(None))
        old, changes, retained = (
            scan(slice(-1)),
            scan(slice(1, None)),
            scan(slice(-1, None)),
        )
        sizes = (
            file.size or 0
            for folder in get_paths(slice(1, None))
            for file in filesystem.list_folder(folder)
        )
        if any(size > SIFT_BYTES for size in itertools.accumulate(sizes)):
            if needed is None:
                # All changes are newer than the base segment, so a key match alone means a base row is superseded.
                if len(partitions) == 1 and (
                    base_split := split_by_exact_bitmap(scan(slice(1)), changes, key)
                ):
                    retained = retained.unionByName(base_split[1])
                    if not get_paths(slice(1, -1)):
                        return retained
                    old = scan(slice(1, -1))
                old, unchanged = split_by_bloom_filter(old, changes, key)
                retained = retained.unionByName(unchanged)
            else:
                old, changes = (
                    split_by_bloom_filter(rows, needed, key)[0]
                    for rows in (old, changes)
                )
        latest_versions = changes.groupBy(key).agg(F.max(_VERSION).alias("_newest"))
        is_stale = " AND ".join(
            [*(f"old.{name} <=> new.{name}" for name in key), f"{_VERSION} < _newest"]
        )
        return (
            old.alias("old")
            .join(latest_versions.alias("new"), F.expr(is_stale), "left_anti")
            .unionByName(retained)
        )

    def _write_segment(self, rows: DataFrame) -> dict[str, str]:
        """Write `rows` as a new segment and return the output folder for each partition."""
        name = f"rows-{uuid.uuid4().hex}"
        if self.partition is None:
            rows.write.parquet(f"{self.location}/{name}")
            return {"0": name}
        rows = rows.withColumn(_PART, self.partition).hint("rebalance", _PART)
        rows.write.parquet(f"{self.location}/{name}", partitionBy=_PART)
        folders = (
            entry.base_name
            for entry in filesystem.list_folder(f"{self.location}/{name}")
        )
        return {
            folder.partition("=")[2]: f"{name}/{folder}"
            for folder in folders
            if folder.startswith(f"{_PART}=")
        }

    def _version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous from 1, so no listing is needed."""
        upper_bound = 1
        while filesystem.exists(self._commit_file(upper_bound)):
            upper_bound *= 2
        return bisect.bisect(
            range(1, upper_bound),
            False,
            key=lambda n: not filesystem.exists(self._commit_file(n)),
        )

    def _state(self) -> dict:
        return json.loads(filesystem.read_file(self._commit_file(self._version())))

    def _commit_file(self, version: int) -> str:
        return f"{self.location}/_commits/{version:010d}.json"
