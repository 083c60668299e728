"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.bpe import load_tokenizer
from millrace.llm.digest_index import DigestIndex
from millrace.llm.frames import sha256_digest, text_or_empty
from millrace.llm.licenses import scan_licenses
from millrace.llm.multi_index import MultiIndex
from millrace.llm.packing import pack, word_count
from millrace.llm.quality import document_statistics, fit_quality
from millrace.llm.sharding import assign_shards
from millrace.llm.simhash import near_duplicates
from millrace.llm.toxicity import fit_toxicity
from millrace.llm.wrappers import extract_main_text
from millrace.storage.paths import SharedPath
from millrace.storage.scratch import materialize

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SHARDS = 8
THRESHOLD = 0.5

_ROW_GROUP_BYTES = 32 << 20


class Target(NamedTuple):
    """A target column of the ``labels`` table and the fold of documents held out from training."""

    column: str
    folds: int
    held_fold: int

    @property
    def held_out(self) -> Column:
        return (F.crc32(F.col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.held_fold
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels = read_table(spark, data_dir, "labels").where(~self.held_out)
        return labels.select("doc_id", F.col(self.column).alias("label"))


TOXIC = Target("toxic", folds=5, held_fold=0)
QUALITY = Target("quality", folds=3, held_fold=1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(_path(spark, data_dir, name).pattern)


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning a single small file to use all cores instead of one task."""
    df = read_table(spark, data_dir, name)
    path = _path(spark, data_dir, name)
    is_small_file = path.is_file() and path.size() <= _ROW_GROUP_BYTES
    return (
        materialize(df.repartition(spark.sparkContext.defaultParallelism))
        if is_small_file
        else df
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect full licence texts and licence notices in each document."""
    return scan_licenses(read_repartitioned(spark, data_dir, "documents"))


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the words of all documents into padded sequences, batched by token budget."""
    return pack(read_repartitioned(spark, data_dir, "documents"), word_count())


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id among its near duplicates."""
    components = near_duplicates(read_repartitioned(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return MultiIndex.build(vectors).search(vectors.where("vec_id % 100 = 0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on four of five folds."""
    docs = read_repartitioned(spark, data_dir, "documents")
    return _with_predictions(
        docs, fit_toxicity(docs, TOXIC.training_labels(spark, data_dir)).score(), TOXIC
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on two of three folds."""
    docs = read_repartitioned(spark, data_dir, "documents")
    features = materialize(
        docs.select("doc_id", document_statistics().alias("statistics"))
    )
    model = fit_quality(
        features.join(QUALITY.training_labels(spark, data_dir), "doc_id")
    )
    return _with_predictions(features, model.score(F.col("statistics")), QUALITY)


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenizer = load_tokenizer(VOCABULARY)
    encoded = read_repartitioned(spark, data_dir, "documents").select(
        "doc_id", tokenizer.encode(F.col("text")).alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, with its length in characters."""
    return extract_main_text(read_repartitioned(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to eight shards of near-equal byte size, co-locating identical texts."""
    text = text_or_empty("text")
    doc_metadata = read_repartitioned(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        sha256_digest(text).alias("digest"),
    )
    assigned = assign_shards(
        materialize(doc_metadata), F.col("digest"), F.col("size"), SHARDS
    )
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the largest id among the documents with identical text."""
    dedup_results = DigestIndex.scratch(spark).add(
        read_table(spark, data_dir, "documents")
    )
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def _with_predictions(df: DataFrame, score: Column, target: Target) -> DataFrame:
    scored = df.select(
        "doc_id", target.held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def _path(spark: SparkSession, data_dir: str, name: str) -> SharedPath:
    return SharedPath(spark, data_dir) / f"{name}.parquet"
