"""Tests for JDBC and Parquet serving exports, dashboard edge cases and review sampling.

The JDBC target is an embedded, in-memory database using the Derby library bundled with Spark.
"""

import uuid

import pytest
from pyspark.sql import functions as F

from tests.support import DAY_1, DAY_2, DAY_3, alert, at, row_multiset
from tillwatch.jobs.layers import export_days, republish_days
from tillwatch.operators.blacklist import sample_for_review
from tillwatch.plans import serving
from tillwatch.schema import BURST_RISK, SERVED_ALERT_SCHEMA
from tillwatch.sources.serving import JdbcServingTable, ParquetServingTable

ALERTS = [alert("a"), alert("b", BURST_RISK, 0.25), alert("c", dt=DAY_3)]
EXPORTED_ROWS = [
    ("a", "ip_switch", at(0), DAY_1),
    ("b", BURST_RISK, f"{at(0)}.25", DAY_1),
]
SERVED = [*[("a", "ip_switch", "outdated", DAY_1)] * 2, ("b", None, None, DAY_1)]
OTHER_DAY_ROWS = [("z", "manual", None, DAY_2)] * 2


@pytest.fixture
def url() -> str:
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def relational(spark, url):
    table = JdbcServingTable(spark, url, "served", connections=2)
    table.execute(
        f"CREATE TABLE served ({SERVED_ALERT_SCHEMA.replace('string', 'VARCHAR(30)')})"
    )
    values = ", ".join(map(repr, SERVED + OTHER_DAY_ROWS)).replace("None", "NULL")
    table.execute(f"INSERT INTO served VALUES {values}")
    return table


@pytest.fixture
def in_files(spark, folder):
    table = ParquetServingTable(folder)
    table.load(spark.createDataFrame(SERVED + OTHER_DAY_ROWS, SERVED_ALERT_SCHEMA))
    return table


@pytest.fixture(params=["relational", "in_files"])
def target(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def alerts(make_tables):
    return make_tables(alert_history=ALERTS).read("alert_history")


def test_export_appends_missing_rows_idempotently(target, alerts):
    assert export_days(alerts, target, [DAY_1]) == (2, 1)
    assert export_days(alerts, target, [DAY_1]) == (2, 0)
    assert row_multiset(target.read()) == row_multiset(
        SERVED + OTHER_DAY_ROWS + EXPORTED_ROWS[1:]
    )


def test_republish_overwrites_days_even_when_source_is_empty(target, alerts):
    for _ in range(2):
        assert republish_days(alerts, target, [DAY_1]) == 2
    assert row_multiset(target.read()) == row_multiset(EXPORTED_ROWS + OTHER_DAY_ROWS)
    assert republish_days(alerts, target, [DAY_2]) == 0
    assert row_multiset(target.read()) == row_multiset(EXPORTED_ROWS)


def test_rejected_row_fails_job_and_preserves_existing_rows(
    spark, url, relational, alerts
):
    oversized_id_df = alerts.withColumn("user_id", F.repeat("user_id", 31))
    with pytest.raises(Exception, match="truncation"):
        republish_days(oversized_id_df, relational, [DAY_1])
    assert row_multiset(relational.read()) == row_multiset(SERVED + OTHER_DAY_ROWS)
    tables_df = spark.read.jdbc(
        url, "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t"
    )
    assert row_multiset(tables_df) == row_multiset([["SERVED"]])


def test_replace_days_deduplicates_rows_from_task_retries(spark, relational):
    duplicated_df = spark.createDataFrame(EXPORTED_ROWS * 2, SERVED_ALERT_SCHEMA)
    assert relational.replace_days(duplicated_df, [DAY_1]) == 2


def test_partitioned_jdbc_read_returns_each_row_once(relational):
    assert relational.read().rdd.getNumPartitions() > 1
    assert row_multiset(relational.read()) == row_multiset(SERVED + OTHER_DAY_ROWS)
    assert row_multiset(relational.read([DAY_1])) == row_multiset(
        r for r in SERVED + OTHER_DAY_ROWS if r[-1] == DAY_1
    )


def test_dashboard_summary_returns_one_row_of_zeros_for_empty_tables(make_tables):
    assert row_multiset(make_tables().run(serving.dashboard_summary)) == row_multiset(
        [(*[0] * 7, "--:--:--")]
    )


def test_sample_weights_sum_to_stratum_size(odd):
    sample_df = odd.run(serving.review_sample)
    assert row_multiset(sample_df.select("user_id", "risk_type", "dt")) <= row_multiset(
        odd.rows("SELECT user_id, risk_type, dt FROM alert_history")
    )
    strata_df = sample_df.groupBy("dt", "risk_type", "stratum_size").agg(
        F.count("*"), F.sum("weight")
    )
    sizes = odd.rows("SELECT dt, risk_type, count(*) FROM alert_history GROUP BY ALL")
    assert row_multiset(strata_df) == row_multiset(
        (*stratum, n, min(n, 5), n) for *stratum, n in sizes
    )


def test_sampling_is_deterministic_per_seed_and_uniform_across_ids(make_tables):
    rows = [
        alert(f"u{n}", f"type{stratum}") for stratum in range(400) for n in range(10)
    ]
    forward_df, reversed_df = (
        make_tables(alert_history=ordered_rows).read("alert_history")
        for ordered_rows in (rows, rows[::-1])
    )
    sample_df = sample_for_review(forward_df, seed=1)
    assert row_multiset(sample_df) == row_multiset(
        sample_for_review(reversed_df, seed=1)
    )
    assert row_multiset(sample_df) != row_multiset(
        sample_for_review(forward_df, seed=2)
    )
    assert list(row_multiset(sample_df.select("user_id")).values()) == pytest.approx(
        [200] * 10, abs=40
    )
