"""Exact deduplication against a persistent index of text digests, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.frames import sha256_digest, deduplicate_selected, text_or_empty
from millrace.operators.keyed import lookup_join
from millrace.session import get_shuffle_parallelism
from millrace.storage.paths import SharedPath
from millrace.storage.scratch import materialize, create_scratch_folder

_INDEX_SCHEMA = "digest binary, keep_id bigint"


class DigestIndex:
    """Maps the SHA-256 ``digest`` of every text seen so far to the ``keep_id`` of its canonical document.

    The index is a directory of Parquet files, bucketed and sorted by digest. New data is repartitioned to match
    the buckets and sort-merge joined, so the index itself is never shuffled. The number of ``buckets`` is fixed
    on first use and defaults to the shuffle parallelism. Only one writer may append at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        if buckets is not None and buckets < 1:
            raise ValueError("an index needs at least one bucket")
        self._spark = spark
        self._folder = SharedPath(spark, path)
        bucket_count_file = self._folder / "_buckets"
        if not bucket_count_file.exists():
            bucket_count_file.write_text(str(buckets or get_shuffle_parallelism(spark)))
        self.buckets = int(bucket_count_file.read_text())
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"the index at {path} has {self.buckets} buckets, not {buckets}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> DigestIndex:
        """Create an empty index in the shared scratch space, for a corpus processed in a single batch."""
        return cls(spark, str(create_scratch_folder(spark)))

    def entries(self) -> DataFrame:
        """Return the current contents of the index."""
        with self._table() as table:
            return self._spark.table(table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a sort-merge anti-join."""
        return df.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", "left_anti"
        )

    def add(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Append new digests to the index and return a deduplication decision for every row of ``docs``.

        The output columns are ``doc_id``, ``keep_id``, ``group_size`` (number of rows in ``docs`` with this text),
        ``kept`` and ``digest``. An indexed text keeps its canonical document; for a new text, the document with the
        largest ID is kept. This is idempotent: retrying the same rows appends nothing and returns the same decisions.

        Texts are compared in full without normalization, and null is treated as empty. A null ID sorts lowest.
        Rows with the same ID and text are all counted and get the same decision. Other columns are ignored.
        """
        digests = materialize(docs.select(*_id_and_digest_columns(id_col, text_col)))
        # Materialize the aggregate, or Catalyst pushes the anti-join below it and sends all copies of a text to one task.
        groups = materialize(
            digests.groupBy("digest").agg(
                F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
            )
        )
        with self._table() as table:
            self.unseen(groups.select("digest", "keep_id")).write.insertInto(table)
        group_sizes = groups.select("digest", "group_size").repartition(
            self.buckets, "digest"
        )
        decisions = lookup_join(
            digests,
            group_sizes.join(self.entries().hint("merge"), "digest"),
            ["digest"],
        )
        is_canonical = F.col("doc_id").eqNullSafe(F.col("keep_id"))
        return decisions.select(
            "doc_id", "keep_id", "group_size", is_canonical.alias("kept"), "digest"
        )

    def drop_copies(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Index ``docs`` with :meth:`add` and return one row per canonical document, with all its columns."""
        canonical_keys = (
            self.add(docs, id_col, text_col)
            .where("kept")
            .select(F.struct("doc_id", "digest"))
        )
        return deduplicate_selected(
            docs,
            F.struct(*_id_and_digest_columns(id_col, text_col)),
            canonical_keys,
            preference=F.isnull(text_col),
        )

    def compacted(self, path: str, buckets: int | None = None) -> DigestIndex:
        """Copy the index to a new ``path`` with one sorted file per bucket, optionally changing the bucket count.

        Each batch adds a file to every bucket, and a growing index eventually needs more buckets.
        The source index is not modified.
        """
        target = DigestIndex(
            self._spark, path, self.buckets if buckets is None else buckets
        )
        if not target.entries().isEmpty():
            raise ValueError(f"{path} already holds an index")
        with target._table() as table:
            # Read as plain Parquet. Otherwise Spark drops the shuffle for a bucketed scan, then does not scan by bucket.
            source_df = self._spark.read.schema(_INDEX_SCHEMA).parquet(
                self._folder.pattern
            )
            source_df.repartition(target.buckets, "digest").write.insertInto(table)
        return target

    @contextmanager
    def _table(self) -> Iterator[str]:
        """Temporarily register the directory as an external table, since Spark tracks bucketing only in its catalog."""
        table_name = f"millrace_digests_{uuid4().hex}"
        location = self._folder.qualified.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_INDEX_SCHEMA}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def _id_and_digest_columns(id_col: str, text_col: str) -> list[Column]:
    return [
        F.col(id_col).cast("long").alias("doc_id"),
        sha256_digest(text_or_empty(text_col)).alias("digest"),
    ]
