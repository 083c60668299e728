"""Transactional ``foreachBatch`` sink that commits writes to a job's Parquet tables atomically.

Spark's file sink can only append to a single table. Upserts and multiple outputs require
``foreachBatch``, which may retry a batch or fail between writes. Each batch therefore writes all
its tables to one staging folder and commits it with a single rename::

    <folder>/commits/<number>/<table>/*.parquet
    <folder>/commits/<number>/_manifest.json

An append-only table is simply ``commits/*/<table>``, which any Parquet reader or file stream
can consume. Upsert tables are merge-on-read: each commit adds one *segment* containing only the changed
rows, the manifest lists the live segments, and readers take the latest record for each key.
Keys are hashed into *buckets* (the ``_part`` column), and segment files are clustered by bucket, so that
a small lookup reads only the row groups and pages of the matching buckets.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.keyed import latest_per_group, semi_join, anti_join
from millrace.schemas import SchemaError, Table
from millrace.storage.paths import SharedPath
from millrace.storage.scratch import scratch_scope

MAX_SEGMENTS = 8
# Superseded segments are retained for this many commits, so that in-flight queries can finish.
GRACE_COMMITS = 100
_PARALLEL_WRITES = 8
_NUM_BUCKETS = 65_536
# A lookup that spans more buckets than this falls back to a full scan.
_MAX_LISTED_BUCKETS = 128
_SEGMENT_COLUMNS = "_deleted boolean, _commit_no bigint, _part int"


@dataclass
class Manifest:
    """Store metadata as of one commit.

    ``appended`` holds the first and last commit of each append-only table, and ``segments`` the commits with live
    segments for every other table. ``marks`` holds small job-defined values, such as the last batch id.
    """

    commit_no: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    appended: dict[str, list[int]] = field(default_factory=dict)
    segments: dict[str, list[int]] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> Manifest:
        fields = json.loads(text)
        tables = {
            name: Table(name, table["ddl"], tuple(table["key"]))
            for name, table in fields["tables"].items()
        }
        return cls(**{**fields, "tables": tables})


class Store:
    """The tables stored in ``folder``. Supports a single writer and multiple readers."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        self._own_segments: set[tuple[str, int]] = set()
        self._superseded: dict[int, set[tuple[str, int]]] = {}

    def commit_folder(self, commit_no: int) -> SharedPath:
        return self.folder / f"commits/{commit_no:010d}"

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest commit."""
        return Snapshot(self, self._newest_manifest())

    def read(self, table: Table | str) -> DataFrame:
        return self.snapshot().read(table)

    def follow(self, table: Table) -> DataFrame:
        """Stream the rows appended to ``table``, for use by a downstream job."""
        return self.spark.readStream.schema(table.ddl).parquet(
            self.appended_files(table), recursiveFileLookup=True
        )

    def appended_files(self, table: Table, before: int | None = None) -> str:
        """Return a glob matching the table's folders in all commits, or only in commits earlier than ``before``."""
        commit_glob = "*"
        if before is not None:
            digits = self.commit_folder(before).name
            patterns = (
                f"{digits[:i]}[0-{int(digit) - 1}]*"
                for i, digit in enumerate(digits)
                if digit != "0"
            )
            commit_glob = "{" + ",".join(patterns) + "}"
        return f"{self.folder.pattern}/commits/{commit_glob}/{table.name}"

    def superseded(self) -> list[str]:
        """List the folders of segments that are no longer in use.

        A run deletes only the segments it wrote, so those from earlier runs must be cleaned up separately.
        """
        manifest = self._newest_manifest()
        folders = (
            self.commit_folder(commit_no) / name
            for name, live_segments in manifest.segments.items()
            for commit_no in range(1, manifest.commit_no)
            if commit_no not in live_segments
        )
        return [str(folder) for folder in folders if folder.exists()]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block atomically, or roll them back if it raises."""
        with scratch_scope(), ExitStack() as cleanup, ThreadPoolExecutor(
            _PARALLEL_WRITES
        ) as pool:
            transaction = Transaction(self, self._newest_manifest(), pool, cleanup)
            yield transaction
            transaction.commit()
        self._drop_superseded(transaction.manifest)

    def _newest_manifest(self) -> Manifest:
        """Load the latest manifest. Commit numbers are contiguous, so a binary search avoids listing them all."""
        low, high = 0, 1
        while self.commit_folder(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self.commit_folder(mid).exists() else (low, mid)
        return (
            Manifest.from_json((self.commit_folder(low) / "_manifest.json").read_text())
            if low
            else Manifest()
        )

    def _drop_superseded(self, manifest: Manifest) -> None:
        """Delete segments written by this instance once they have been superseded for ``GRACE_COMMITS`` commits."""
        live_segments = {
            (name, commit_no)
            for name, commits in manifest.segments.items()
            for commit_no in commits
        }
        self._own_segments |= {
            (name, commit_no)
            for name, commit_no in live_segments
            if commit_no == manifest.commit_no
        }
        self._superseded[manifest.commit_no] = self._own_segments - live_segments
        self._own_segments &= live_segments
        for name, commit_no in self._superseded.pop(
            manifest.commit_no - GRACE_COMMITS, ()
        ):
            (self.commit_folder(commit_no) / name).remove()


class Snapshot:
    """Read access to the tables listed in one manifest."""

    def __init__(self, store: Store, manifest: Manifest) -> None:
        self._store = store
        self.manifest = manifest

    @property
    def marks(self) -> dict[str, Any]:
        return self.manifest.marks

    def holds(self, table: Table) -> bool:
        """Return whether ``table`` has ever been written to."""
        return table.name in self.manifest.tables

    def read(self, table: Table | str) -> DataFrame:
        """Read an existing table by name, or a declared table, which is empty until first written."""
        spark = self._store.spark
        if isinstance(table, str):
            table = self.manifest.tables[table]
        if not self.holds(table):
            return table.empty(spark)
        if segments := self.manifest.segments.get(table.name):
            return (
                self._newest_rows(table, segments)
                .where("NOT _deleted")
                .select(*table.columns)
            )
        first_commit, last_commit = self.manifest.appended[table.name]
        earlier_paths = (
            [self._store.appended_files(table, before=last_commit)]
            if first_commit < last_commit
            else []
        )
        latest_path = self._segment_folder(table, last_commit).pattern
        return spark.read.schema(table.ddl).parquet(
            *earlier_paths, latest_path, recursiveFileLookup=True
        )

    def lookup(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the rows of an upsert table whose key appears in ``keys_df``."""
        if not self.holds(table):
            return self.read(table)
        df = self._newest_rows(table, self.manifest.segments[table.name]).where(
            "NOT _deleted"
        )
        buckets = [
            bucket
            for bucket, in keys_df.select(_hash_bucket(table))
            .distinct()
            .limit(_MAX_LISTED_BUCKETS + 1)
            .collect()
        ]
        if len(buckets) <= _MAX_LISTED_BUCKETS:
            # Use equality predicates: Parquet skips pages per value for these, but only by min/max for an IN list.
            df = df.where(
                " OR ".join(
                    ["_part IS NULL", *(f"_part = {bucket}" for bucket in buckets)]
                )
            )
        return semi_join(df.select(*table.columns), keys_df, table.key)

    def _newest_rows(self, table: Table, segments: list[int]) -> DataFrame:
        """Return the latest record for each key. The base segment holds most rows, so it is filtered, not sorted."""
        if len(segments) == 1 or not table.key:
            return self._read_segments(table, segments)
        base_df = self._read_segments(table, segments[:1])
        changes_df = self._read_segments(table, segments[1:])
        return anti_join(base_df, changes_df, table.key).unionByName(
            _get_latest_records(table, changes_df)
        )

    def _read_segments(self, table: Table, segments: list[int]) -> DataFrame:
        paths = [
            self._segment_folder(table, commit_no).pattern for commit_no in segments
        ]
        return self._store.spark.read.schema(
            f"{table.ddl}, {_SEGMENT_COLUMNS}"
        ).parquet(*paths)

    def _segment_folder(self, table: Table, commit_no: int) -> SharedPath:
        return self._store.commit_folder(commit_no) / table.name


class Transaction(Snapshot):
    """The writes in one commit, at most one per table. They run concurrently as separate Spark jobs.

    Reads see this transaction's uncommitted upserts and overwrites, but not its appends.
    """

    def __init__(
        self,
        store: Store,
        manifest: Manifest,
        pool: ThreadPoolExecutor,
        cleanup: ExitStack,
    ) -> None:
        super().__init__(store, manifest)
        manifest.commit_no += 1
        self._staging = store.folder / f"_staging/{uuid4().hex}"
        self._writers = pool
        self._writes: dict[str, Future] = {}
        self._appended: list[Table] = []
        self._cleanup = cleanup
        cleanup.callback(self._staging.remove)

    def cache(self, rows: DataFrame) -> DataFrame:
        """Persist a DataFrame shared by several writes until the transaction ends.

        It is materialized eagerly, so that writes do not race to compute it and joins get accurate size statistics.
        """
        self._cleanup.callback(rows.unpersist)
        rows.persist().select().write.format("noop").mode("append").save()
        return rows

    def append(
        self, table: Table, rows: DataFrame, files_by: str | None = None
    ) -> None:
        """Add rows to an append-only table, optionally partitioned by the ``files_by`` column."""
        rows = table.conform(rows)
        if files_by:
            self._write(
                table,
                rows.withColumn(f"for_{files_by}", F.col(files_by)),
                partitionBy=f"for_{files_by}",
            )
        else:
            self._write(table, rows)
        self._appended.append(table)

    def append_missing(self, table: Table, rows: DataFrame) -> None:
        """Append only the rows whose key is not already in the table."""
        self.append(
            table,
            anti_join(rows, self.read(table), table.key) if self.holds(table) else rows,
        )

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._add_segment(table, self._as_segment(table, rows, F.lit(False)), kept=[])

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        delete_where: Column | None = None,
        looked_up: bool = True,
    ) -> None:
        """Insert or update one row per key, and delete the keys of rows that match ``delete_where``.

        For a table without a key, rows are only inserted. Unlike appended rows, they can be overwritten later.
        Pass ``looked_up=False`` for tables that serve no lookups, to skip the shuffle that clusters rows by bucket.
        """
        segments = self.manifest.segments.get(table.name, [])
        retained_segments = self._segments_to_keep(table, segments)
        changes_df = self._as_segment(
            table, rows, F.lit(False) if delete_where is None else delete_where
        )
        if to_compact := segments[len(retained_segments) :]:
            changes_df = _get_latest_records(
                table, changes_df.unionByName(self._read_segments(table, to_compact))
            )
        segment_df = (
            changes_df if retained_segments else changes_df.where("NOT _deleted")
        )
        if table.key and looked_up:
            segment_df = segment_df.repartition("_part").sortWithinPartitions("_part")
        self._add_segment(table, segment_df, retained_segments)

    def written(self, table: Table) -> DataFrame:
        """Read back the rows that this transaction appended to ``table``, without recomputing them."""
        folder = self._segment_folder(table, self.manifest.commit_no)
        return self._store.spark.read.schema(table.ddl).parquet(folder.pattern)

    def commit(self) -> None:
        for future in self._writes.values():
            future.result()
        for table in self._appended:
            first_commit, *_ = self.manifest.appended.get(
                table.name, [self.manifest.commit_no]
            )
            self.manifest.appended[table.name] = [first_commit, self.manifest.commit_no]
            self.manifest.tables[table.name] = table
        (self._staging / "_manifest.json").write_text(json.dumps(asdict(self.manifest)))
        (self._store.folder / "commits").make_folder()
        self._staging.move_to(self._store.commit_folder(self.manifest.commit_no))

    def _segments_to_keep(self, table: Table, segments: list[int]) -> list[int]:
        """Return the segments to retain. To keep reads fast, recent ones are compacted, stopping at a much larger one."""
        if len(segments) < MAX_SEGMENTS:
            return segments
        sizes = [
            self._segment_folder(table, commit_no).size() for commit_no in segments
        ]
        compacted_size = sizes.pop()
        while sizes and sizes[-1] <= 4 * compacted_size:
            compacted_size += sizes.pop()
        return segments[: len(sizes)]

    def _as_segment(
        self, table: Table, rows: DataFrame, is_deleted: Column
    ) -> DataFrame:
        metadata = {
            "_deleted": F.coalesce(is_deleted, F.lit(False)),
            "_commit_no": F.lit(self.manifest.commit_no),
        }
        segment_df = rows.withColumns({**metadata, "_part": _hash_bucket(table)})
        return Table(table.name, f"{table.ddl}, {_SEGMENT_COLUMNS}").conform(segment_df)

    def _add_segment(
        self, table: Table, segment_df: DataFrame, kept: list[int]
    ) -> None:
        self._write(table, segment_df)
        self.manifest.tables[table.name] = table
        self.manifest.segments[table.name] = [*kept, self.manifest.commit_no]

    def _write(self, table: Table, rows: DataFrame, **options: str) -> None:
        if table.name in self._writes:
            raise ValueError(f"{table.name} was already written in this transaction")
        if (
            stored_table := self.manifest.tables.get(table.name, table)
        ).types != table.types:
            raise SchemaError(
                f"{table.name} in {self._store.folder} has other columns: {stored_table.ddl}"
            )
        write = inheritable_thread_target(rows.sparkSession)(rows.write.parquet)
        self._writes[table.name] = self._writers.submit(
            write, str(self._staging / table.name), **options
        )

    def _segment_folder(self, table: Table, commit_no: int) -> SharedPath:
        if commit_no != self.manifest.commit_no:
            return super()._segment_folder(table, commit_no)
        self._writes[table.name].result()
        return self._staging / table.name


def _hash_bucket(table: Table) -> Column:
    key_exprs = (f"CAST(`{column}` AS {table.types[column]})" for column in table.key)
    return F.expr(f"pmod(hash({', '.join(['0', *key_exprs])}), {_NUM_BUCKETS})")


def _get_latest_records(table: Table, changes_df: DataFrame) -> DataFrame:
    return (
        latest_per_group(changes_df, table.key, ["_commit_no"])
        if table.key
        else changes_df
    )
