from pyspark.sql import functions as F

from millrace.operators.changelog import change_rows, materialize_changelog
from millrace.operators.keyed import latest_per_group, lookup_join, semi_join, anti_join
from tests.support.session import get_formatted_plan, settings
from tests.support.tables import assert_same_rows, frame, collect_rows


def test_latest_per_group_returns_full_row_and_reduces_before_shuffle(spark):
    df = frame(
        spark,
        "id bigint, version int, name string",
        [(1, 1, "old"), (1, 2, None), (None, 1, "keyless")],
    )
    latest_df = latest_per_group(df, ["id"], ["version"])
    assert "row_number(), 1, Partial" in get_formatted_plan(latest_df)
    assert_same_rows(latest_df, [(1, 2, None), (None, 1, "keyless")])


def test_null_keys_match_in_semi_and_anti_joins_but_not_in_lookup_join(spark):
    df = frame(spark, "id bigint", [(1,), (2,), (None,)])
    keys_df = frame(spark, "id bigint", [(1,), (None,)])
    assert_same_rows(semi_join(df, keys_df, ["id"]), [(1,), (None,)])
    assert_same_rows(anti_join(df, keys_df, ["id"]), [(2,)])
    assert_same_rows(lookup_join(df, keys_df, ["id"]), [(1,)])


def test_lookup_join_uses_skew_join_when_too_large_to_broadcast(spark):
    facts = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with settings(spark, skew_join_conf):
        joined = lookup_join(facts, facts.groupBy("key").count(), ["key"])
        assert len(collect_rows(joined)) == 90_000
    assert "skew=true" in get_formatted_plan(joined)


def test_materialize_changelog_reconstructs_table(spark):
    df = frame(
        spark,
        "id int, old int, new int",
        [(1, None, 3), (1, 3, 3), (1, 3, 2), (2, None, 1), (2, 1, None)],
    )
    before, after = (
        F.when(F.col(name).isNotNull(), F.struct(F.col(name).alias("units")))
        for name in ("old", "new")
    )
    changes = change_rows(df, ["id"], before, after)
    assert_same_rows(
        changes, [(1, "+I", 3), (1, "-U", 3), (1, "+U", 2), (2, "+I", 1), (2, "-D", 1)]
    )
    assert_same_rows(materialize_changelog(changes, ["id", "units"]), [(1, 2)])
