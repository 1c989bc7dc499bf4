"""Tests that full-log sort and hash stages scale with input size without changing results."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tests.support import (
    DAY_1,
    DAY_2,
    Tables,
    row_multiset,
    make_clicks,
    event,
    list_data_files,
    override_spark_conf,
)
from tests.test_queries_match_sql import REFERENCE_SQL
from tillwatch.functions.times import DAY
from tillwatch.jobs import layers
from tillwatch.operators import joins, sizing
from tillwatch.plans import (
    audits,
    behaviour,
    estimates,
    learning,
    learning_sql,
    merges,
    rules,
    rules_sql,
    warehouse,
    warehouse_sql,
)
from tillwatch.sources.scratch import get_shared_folder
from tillwatch.sources.warehouse import Warehouse

# Exceeds both the session's core count and its shuffle partition count.
TASKS = 7

# High enough that even two tasks combined read far less than one core's share of the input.
SCAN_TASKS = 20

MIN_SCAN_TASKS = "spark.sql.files.minPartitionNum"


@contextmanager
def expect_stage_task_counts(
    tables: Tables, stages: int, table: str = "behavior_log"
) -> Iterator[None]:
    """Size ``table`` for TASKS tasks and assert that at least ``stages`` stages reach that count."""
    sc = tables.spark.sparkContext
    job_group = uuid.uuid4().hex
    task_bytes = Path(tables.folder, f"{table}.parquet").stat().st_size // TASKS + 1
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with patch.object(sizing, "TASK_BYTES", task_bytes), override_spark_conf(
            tables.spark, no_coalesce_conf
        ):
            yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    task_counts = [tracker.getStageInfo(max(job.stageIds)).numTasks for job in jobs]
    assert sum(num_tasks >= TASKS for num_tasks in task_counts) >= stages, task_counts


def assert_query_parallelism(tables: Tables, query, stages: int) -> None:
    with expect_stage_task_counts(tables, stages):
        tables.assert_equal(tables.run(query), REFERENCE_SQL[query])


@pytest.fixture
def busy_day(make_tables) -> Tables:
    """Build a skewed two-day log where one user on the first day has nearly all the events."""
    crawler_events = make_clicks("crawler", *range(2800))
    resent_events = [{**row, "dt": DAY_2} for row in crawler_events[:20]]
    other_events = [
        *make_clicks("bot", *[DAY] * 5),
        event(None),
        event("", event_time=None, item=None),
    ]
    return make_tables(
        behavior_log=crawler_events
        + crawler_events[::9]
        + resent_events
        + other_events * 2
    )


def assert_balanced_output_files(tables: Tables, query) -> None:
    """Assert that log rows are spread roughly evenly across output files, and hence write tasks."""
    shared_folder = get_shared_folder(tables.spark)
    existing_files = list_data_files(shared_folder)
    assert_query_parallelism(tables, query, stages=1)
    file_metadata = map(
        pq.read_metadata, list_data_files(shared_folder) - existing_files
    )
    row_counts = [
        meta.num_rows for meta in file_metadata if "item_id" in meta.schema.names
    ]
    assert max(row_counts) <= 1.5 * sum(row_counts) / TASKS, row_counts
    assert len(row_counts) <= TASKS + 1, row_counts


@pytest.fixture
def long_log(busy_day, monkeypatch) -> Iterator[Tables]:
    """Rewrite the skewed log into many row groups and size it for SCAN_TASKS tasks."""
    log_path = Path(busy_day.folder, "behavior_log.parquet")
    pq.write_table(pq.read_table(log_path), log_path, row_group_size=50)
    monkeypatch.setattr(sizing, "TASK_BYTES", log_path.stat().st_size // SCAN_TASKS + 1)
    with override_spark_conf(busy_day.spark, {"spark.sql.files.openCostInBytes": "1"}):
        yield busy_day


def track_scan_tasks(df: DataFrame, observation: Observation) -> DataFrame:
    """Record each row's scan partition ID in ``observation``."""
    df = df.withColumn("task", F.spark_partition_id())
    return df.observe(observation, F.collect_list("task").alias("tasks")).drop("task")


def assert_read_in_small_splits(observation: Observation) -> None:
    rows_per_task = Counter(observation.get["tasks"])
    assert (
        max(rows_per_task.values()) <= 2 * rows_per_task.total() / SCAN_TASKS
    ), rows_per_task


def test_partition_count_scales_with_input_bytes(spark, tmp_path, monkeypatch):
    folder = tmp_path / "50% of a+b"
    spark.range(100, numPartitions=1).write.parquet(str(folder))
    content = next(folder.glob("part-*")).read_bytes()
    monkeypatch.setattr(sizing, "TASK_BYTES", len(content))
    small_df = spark.read.parquet(str(folder))
    assert sizing.repartition_by_keys(small_df, "id") is small_df
    for num_files in (10, 100):
        for i in range(1, num_files):
            (folder / f"copy-{i}.parquet").write_bytes(content)
        assert (
            sizing.repartition_by_keys(
                spark.read.parquet(str(folder)), "id"
            ).rdd.getNumPartitions()
            == num_files
        )


@pytest.mark.parametrize("own", [None, "2", str(SCAN_TASKS), "500"])
def test_scan_parallelism_restores_conf_on_failure(long_log, own):
    spark = long_log.spark
    with override_spark_conf(spark, {MIN_SCAN_TASKS: own} if own else {}):
        with pytest.raises(OSError), sizing.scan_parallelism(
            long_log.read("behavior_log")
        ):
            assert int(spark.conf.get(MIN_SCAN_TASKS)) == max(SCAN_TASKS, int(own or 0))
            raise OSError("the write failed")
        assert spark.conf.get(MIN_SCAN_TASKS, None) == own


def test_scan_parallelism_applies_until_last_overlapping_job_ends(long_log):
    conf = long_log.spark.conf
    log_df = long_log.read("behavior_log")
    with ExitStack() as first_job:
        first_job.enter_context(sizing.scan_parallelism(log_df))
        with sizing.scan_parallelism(log_df):
            first_job.close()
            assert conf.get(MIN_SCAN_TASKS) == str(SCAN_TASKS)
    assert conf.get(MIN_SCAN_TASKS, None) is None


def test_steady_rhythm_runs_parallelism(odd):
    assert_query_parallelism(odd, rules.steady_rhythm_runs, stages=3)


def test_frequent_action_patterns_parallelism(odd):
    assert_query_parallelism(odd, behaviour.frequent_action_patterns, stages=3)


def test_lookup_join_parallelism_above_broadcast_threshold(odd, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    lookup_df = odd.read("alert_history").select("user_id").distinct()
    with expect_stage_task_counts(odd, 1):
        odd.assert_equal(
            joins.lookup_join(odd.read("behavior_log"), lookup_df, ["user_id"]),
            "SELECT * FROM behavior_log WHERE user_id IN (SELECT user_id FROM alert_history)",
        )


def test_ingest_json_log_parallelism(odd):
    with expect_stage_task_counts(odd, 1, "log_lines"):
        events_df = odd.run(warehouse.ingest_json_log)
    odd.assert_equal(events_df, REFERENCE_SQL[warehouse.ingest_json_log])


def test_approx_user_ip_counts_parallelism(odd):
    columns = "dt, user_id, total_actions, unique_ip_count AS unique_ip_estimate"
    exact_counts_sql = f"SELECT {columns} FROM ({warehouse_sql.DAILY_PROFILES})"
    with expect_stage_task_counts(odd, 2):
        odd.assert_equal(odd.run(estimates.approx_user_ip_counts), exact_counts_sql)


def test_burst_blacklist_parallelism(odd):
    with expect_stage_task_counts(odd, 3):
        alerts = row_multiset(
            odd.run(warehouse.burst_blacklist).select("dt", "user_id")
        )
    assert alerts == row_multiset(
        odd.rows(f"SELECT DISTINCT dt, user_id FROM ({rules_sql.BURST_HITS})")
    )


def test_clean_log_parallelism(odd):
    assert_query_parallelism(odd, warehouse.clean_log, stages=1)


def test_clean_log_balances_files_for_skewed_input(busy_day):
    assert_balanced_output_files(busy_day, warehouse.clean_log)


@pytest.mark.parametrize("days", [[DAY_1], [DAY_1, DAY_2]])
def test_clean_days_reads_small_splits(long_log, folder, days):
    clean_table = Warehouse(folder).clean
    observation = Observation()
    layers.clean_days(
        track_scan_tasks(long_log.read("behavior_log"), observation), clean_table, days
    )
    assert_read_in_small_splits(observation)
    expected_sql = f"SELECT * FROM ({warehouse_sql.CLEAN_LOG}) WHERE dt <= '{days[-1]}'"
    long_log.assert_equal(clean_table.read(), expected_sql)


def test_rescore_days_parallelism(odd):
    assert_query_parallelism(odd, warehouse.rescore_days, stages=3)


def test_rescore_days_balances_files_for_skewed_input(busy_day):
    assert_balanced_output_files(busy_day, warehouse.rescore_days)


def test_score_days_reads_small_splits(long_log, folder, monkeypatch):
    tables = Warehouse(folder)
    days = [DAY_1, DAY_2]
    observation = Observation()
    layers.clean_days(long_log.read("behavior_log"), tables.clean, days)
    stored_bytes = sum(
        file.stat().st_size for file in list_data_files(tables.clean.folder.uri)
    )
    monkeypatch.setattr(sizing, "TASK_BYTES", stored_bytes // SCAN_TASKS + 1)
    with patch.object(
        tables.clean,
        "read",
        return_value=track_scan_tasks(tables.clean.read(days), observation),
    ):
        layers.score_days(tables.clean, tables.alerts, days)
    assert_read_in_small_splits(observation)
    assert row_multiset(tables.alerts.read().select("dt", "user_id")) == row_multiset(
        [(DAY_2, "bot")]
    )


def test_user_daily_profile_parallelism(odd):
    assert_query_parallelism(odd, warehouse.user_daily_profile, stages=2)


def test_event_day_rebuild_parallelism(odd):
    assert_query_parallelism(odd, merges.event_day_rebuild, stages=1)


def test_event_day_rebuild_balances_files_for_skewed_input(busy_day):
    assert_balanced_output_files(busy_day, merges.event_day_rebuild)


def test_blacklist_merge_parallelism(odd):
    assert_query_parallelism(odd, merges.blacklist_merge, stages=2)


def test_burst_hits_parallelism(odd):
    assert_query_parallelism(odd, rules.burst_hits, stages=3)


def test_burst_episodes_parallelism(odd):
    assert_query_parallelism(odd, rules.burst_episodes, stages=2)


def test_burst_threshold_sweep_parallelism(odd):
    assert_query_parallelism(odd, rules.burst_threshold_sweep, stages=2)


def test_action_velocity_parallelism(odd):
    assert_query_parallelism(odd, behaviour.action_velocity, stages=2)


def test_log_quality_report_parallelism(odd):
    assert_query_parallelism(odd, audits.log_quality_report, stages=1)


def test_purchase_funnel_parallelism(odd):
    assert_query_parallelism(odd, behaviour.purchase_funnel, stages=3)


def test_behavior_segments_parallelism(odd):
    with expect_stage_task_counts(odd, 2):
        segments_df = odd.run(learning.behavior_segments)
    expected_sql = f"SELECT user_id, actions FROM ({learning_sql.BEHAVIOUR_POINTS})"
    odd.assert_equal(segments_df.drop("segment"), expected_sql)
    assert set(row_multiset(segments_df.select("segment"))) == {
        (segment,) for segment in range(6)
    }


def test_scorecard_bins_parallelism(odd):
    assert_query_parallelism(odd, learning.scorecard_bins, stages=2)
