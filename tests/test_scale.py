"""Test behaviour that matters only at scale: hot keys, large lookup tables and query plans."""

import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, override_spark_conf
from tests.test_queries_match_sql import REFERENCE_SQL
from tillwatch.operators import joins, staging
from tillwatch.operators.ranking import with_global_rank
from tillwatch.plans import behaviour, graphs, rules, serving, streams, traffic

NO_AQE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large input by disabling broadcast joins and lowering the hot-key threshold."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 4)
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        behaviour.activity_after_listing,
        graphs.account_rings,
        graphs.lockstep_order_pairs,
        graphs.similar_buyers,
        streams.stream_blacklist_hits,
        streams.stream_sessions,
        streams.stream_user_profile,
        traffic.province_traffic_rollup,
    ],
)
def test_salted_joins_match_reference_sql(odd, as_if_large, query):
    odd.assert_equal(odd.run(query), REFERENCE_SQL[query])


def test_skewed_join_key_is_spread_across_partitions(spark, as_if_large):
    skewed_key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("key")
    with override_spark_conf(spark, NO_AQE_CONF):
        staged = staging.Staged(spark.range(30_000).select(skewed_key, "id"))
        joined_df = staged.join(spark.range(30_000).toDF("key"), "key")
        rows_per_partition = row_multiset(joined_df.select(F.spark_partition_id()))
    assert rows_per_partition.total() == 30_000
    assert max(rows_per_partition.values()) < 2 * 30_000 / 16


def test_every_hot_key_gets_salts_proportional_to_row_count(spark, as_if_large):
    keys_df = spark.range(1_500 * 5).select((F.col("id") % 1_500).alias("key"))
    hottest_key_df = spark.range(20).select(F.lit(-1).cast("long").alias("key"))
    salts_df = joins.hot_keys(keys_df.union(hottest_key_df), ["key"]).toDF(
        "key_hash", "salts"
    )
    assert row_multiset(salts_df.select("salts")) == {(2,): 1_500, (5,): 1}


def test_lookup_is_broadcast_only_below_size_threshold(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)

    def get_join_plan(text_bytes: int) -> str:
        lookup_df = spark.range(10).withColumn("text", F.repeat(F.lit("x"), text_bytes))
        return get_query_plan(
            joins.lookup_join(spark.range(100), lookup_df, ["id"]), capsys
        )

    assert "Broadcast" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(1_000)


def test_global_rank_is_contiguous_across_range_partitions(spark):
    with override_spark_conf(spark, NO_AQE_CONF):
        ranked_df = with_global_rank(spark.range(500), F.desc("id"))
        assert row_multiset(ranked_df) == row_multiset((n, 500 - n) for n in range(500))


def test_scans_use_predicate_pushdown_and_column_pruning(odd, capsys):
    plan = get_query_plan(odd.run(rules.login_sprays), capsys)
    assert "EqualTo(event_type,login)" in plan
    assert "device_id" not in plan


@pytest.mark.parametrize(
    ("query", "operator"),
    [
        (serving.latest_alerts, "TakeOrderedAndProject"),
        (serving.review_sample, "WindowGroupLimit"),
        (rules.top_targeted_items, "WindowGroupLimit"),
    ],
)
def test_top_n_limit_is_applied_before_shuffle(odd, capsys, query, operator):
    assert operator in get_query_plan(odd.run(query), capsys)
