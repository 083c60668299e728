"""Skew tests on synthetic tables where one text, host or bucket has a third of the rows, with broadcasts disabled."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.digest_index import DigestIndex
from millrace.llm.licenses import scan_licenses
from millrace.llm.packing import pack, word_count
from millrace.llm.sharding import assign_shards
from millrace.llm.simhash import near_duplicates
from millrace.llm.wrappers import extract_main_text
from tests.support.session import settings

NUM_ROWS = 9000
# Lower Spark's size thresholds so that it plans for these small tables as it would for very large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def to_pages_df(docs_df: DataFrame) -> DataFrame:
    url_expr = "concat('https://host', IF(doc_id % 3 = 0, 0, doc_id % 300), '.example/') AS url"
    return docs_df.selectExpr(
        "doc_id AS page_id", url_expr, "concat('<p>', text, doc_id) AS html"
    )


OPERATORS = {
    "exact dedup": lambda docs_df: DigestIndex.scratch(docs_df.sparkSession).add(
        docs_df
    ),
    "near dedup": near_duplicates,
    "licences": scan_licenses,
    "packing": lambda docs_df: pack(docs_df, word_count()),
    "sharding": lambda docs_df: assign_shards(
        docs_df, F.col("text"), F.length("text"), shards=2
    ),
    "extraction": lambda docs_df: extract_main_text(to_pages_df(docs_df)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_key_is_split_across_output_partitions(spark, name):
    docs_df = spark.range(NUM_ROWS).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'the same text', md5(string(id))) AS text"
    )
    with settings(spark, LARGE_SCALE_CONF):
        result = (
            OPERATORS[name](docs_df)
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    rows_per_partition = Counter(result["task"].to_pylist())
    assert (
        rows_per_partition.total() == NUM_ROWS
        and max(rows_per_partition.values()) < NUM_ROWS / 5
    )
