import re

from pyspark.sql import functions as F

from millrace.llm.frames import bounded_sample, deduplicate_selected, number_rows
from millrace.storage.scratch import materialize
from tests.support.session import get_formatted_plan, settings
from tests.support.tables import assert_same_rows, collect_rows

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_deduplicate_selected_shuffles_rows_once(spark):
    df = spark.range(20).selectExpr("id % 10 AS id", "id AS place")
    dedup_key = F.struct("id", F.isnull("id"))
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        selected_keys_df = materialize(
            df.where("id < 2").select(dedup_key.alias("identity"))
        )
        deduplicated_df = deduplicate_selected(
            df, dedup_key, selected_keys_df, F.desc("place")
        )
        assert (
            len(re.findall(r"\(\d+\) Exchange", get_formatted_plan(deduplicated_df)))
            == 2
        )
    assert_same_rows(deduplicated_df, [(0, 10), (1, 11)])


def test_number_rows_distributes_single_group_across_all_partitions(spark):
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        numbered_df = number_rows(
            spark.range(4000).withColumn("family", F.lit(1)), "family", ["id"], "number"
        )
        rows = collect_rows(numbered_df.select("number", F.spark_partition_id()))
    assert sorted(row_number for row_number, _ in rows) == list(range(4000))
    assert len({partition_id for _, partition_id in rows}) == 8


def test_bounded_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    sample = collect_rows(bounded_sample(spark.range(5000), ["id"], 5000, 100))
    assert len(sample) == 100
    assert (
        collect_rows(
            bounded_sample(spark.range(5000).repartition(3), ["id"], 5000, 100)
        )
        == sample
    )
