"""Build training batches from raw documents: filter by toxicity and quality, deduplicate, and pack.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables folder> <output folder>

Each stage consumes the output of the previous one. All stages except the last preserve the input schema, regardless
of column names, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.digest_index import DigestIndex
from millrace.llm.packing import pack, word_count
from millrace.llm.quality import document_statistics, fit_quality
from millrace.llm.queries import QUALITY, THRESHOLD, TOXIC, read_repartitioned
from millrace.llm.simhash import drop_near_duplicates
from millrace.llm.toxicity import fit_toxicity
from millrace.session import build_session
from millrace.storage.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a toxic sentence. Null and empty texts are kept; duplicates get the same result."""
    model = fit_toxicity(docs, TOXIC.training_labels(spark, sf_dir))
    return docs.where(model.score() < THRESHOLD)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below the quality threshold. Ties are kept, and null text is scored as empty."""
    stats_df = docs.select("doc_id", document_statistics().alias("statistics"))
    model = fit_quality(
        materialize(stats_df).join(QUALITY.training_labels(spark, sf_dir), "doc_id")
    )
    return docs.where(model.score(document_statistics()) >= THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null text is treated as empty."""
    return DigestIndex.scratch(spark).drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to batch positions. Long documents span several rows; those with no words get a padding row."""
    return pack(docs, word_count())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch space."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the batches")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
