"""End-to-end CLI tests, from landing files and archived messages to the dashboard."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import DAY_1, DAY_2, as_json, make_clicks, timestamp_at
from tillwatch import cli
from tillwatch.cli import main
from tillwatch.functions.times import DAY
from tillwatch.jobs.merges import Blacklist
from tillwatch.schema import MESSAGE_SCHEMA
from tillwatch.sources.files import Location


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> list:
        main(list(map(str, args)), spark)
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.fixture
def archive_of(make_tables):
    """Provide a function that writes events as archived messages and returns the table path."""

    def write_archive(events: list[dict]) -> str:
        metadata = {"msg_partition": 0, "msg_time": timestamp_at(0)}
        rows = [
            {"msg_offset": n, "msg_value": as_json(e), **metadata}
            for n, e in enumerate(events)
        ]
        return f"{make_tables(topic_messages=rows).folder}/topic_messages.parquet"

    return write_archive


def test_dashboard_combines_batch_and_streaming_results(
    spark, run, tmp_path, archive_of
):
    lines = [as_json(row) for row in make_clicks("bot", *[0] * 5)]
    (tmp_path / "landing" / f"dt={DAY_1}").mkdir(parents=True)
    (tmp_path / "landing" / f"dt={DAY_1}" / "events.log").write_text("\n".join(lines))
    landing_args = ["--landing", tmp_path / "landing", "--database", "cli"]
    warehouse_args = ["--warehouse", tmp_path / "warehouse"]
    counters_dir = tmp_path / "counters"

    run("compact", "--day", DAY_1, *landing_args, "--target", tmp_path / "compacted")
    (report,) = run("nightly", "--day", DAY_1, *landing_args, *warehouse_args)
    assert (report["status"], report["exported_rows"]) == ("done", 1)
    assert spark.sql("SELECT user_id, dt FROM cli.alerts").collect() == [("bot", DAY_1)]
    assert run("republish", "--day", DAY_1, *warehouse_args) == [{"alerts": 1}]
    run("accumulate", "--day", DAY_1, *landing_args, *warehouse_args)
    blacklist = Blacklist(Location(spark, str(tmp_path / "warehouse" / "blacklist")))
    assert blacklist.read().collect() == [("bot", DAY_1, DAY_1, 1, "new")]

    archive_path = archive_of(make_clicks("bot", *[0] * 5))
    run("stream", "counters", "--folder", counters_dir, "--archive", archive_path)
    run(
        "stream",
        "counters",
        "--folder",
        counters_dir,
        "--export",
        tmp_path / "exported",
    )
    assert spark.read.parquet(str(tmp_path / "exported")).first().event_count == 5

    (dashboard,) = run("dashboard", *warehouse_args, "--counters", counters_dir)
    assert (
        dashboard["summary"]["view_count"],
        dashboard["summary"]["total_alerts"],
    ) == (5, 1)
    assert [alert["user_id"] for alert in dashboard["latest_alerts"]] == ["bot"]
    with pytest.raises(SystemExit, match=f"no input for {DAY_2}"):
        run("nightly", "--day", DAY_2, *landing_args, *warehouse_args)
    with pytest.raises(SystemExit, match=f"not been scored: {DAY_2}"):
        run("republish", "--day", DAY_2, *warehouse_args)


def test_nightly_job_ingests_topic_and_layers_run_independently(
    run, tmp_path, archive_of, make_tables
):
    day_args = ["--day", DAY_1]
    landing_args = ["--landing", tmp_path / "landing", "--database", "topic"]
    warehouse_args = ["--warehouse", tmp_path / "warehouse"]
    for total_events, expected_alerts in ((3, 0), (5, 1), (5, 1)):
        archive_path = archive_of(make_clicks("bot", *[0] * total_events))
        (report,) = run(
            "nightly",
            *day_args,
            *landing_args,
            *warehouse_args,
            "--archive",
            archive_path,
        )
        assert (report["raw_rows"], report["exported_rows"]) == (
            total_events,
            expected_alerts,
        )

    clean_output = run(
        "layer", "clean", *day_args, *landing_args, "--from-topic", *warehouse_args
    )
    assert clean_output == [{"read": 5, "written": 5}]
    assert run("layer", "profile", *day_args, *warehouse_args) == [{"written": 1}]
    assert run("rescore", *day_args, *warehouse_args, "--min-actions", 6) == [
        {"withdrawn": 1}
    ]
    assert run("layer", "alerts", *day_args, *warehouse_args) == [
        {"dt": DAY_1, "written": 1}
    ]
    assert run("layer", "export", *day_args, *warehouse_args) == [
        {"read": 1, "written": 1}
    ]
    with pytest.raises(SystemExit, match=f"no clean events: {DAY_2}"):
        run("layer", "alerts", "--day", DAY_2, *warehouse_args)

    review = {
        "review_id": 1,
        "user_id": "bot",
        "reviewed_at": timestamp_at(99_999 * DAY),
        "is_fraud": 0,
    }
    reviews_dir = make_tables(case_reviews=[review]).folder
    assert run("release", *warehouse_args, "--data", reviews_dir) == [
        {"in_force": 0, "released": 1}
    ]


def test_initial_counter_values_are_applied_only_once(
    run, tmp_path, archive_of, make_tables, monkeypatch
):
    def make_fake_redis_client(url: str):
        return nullcontext(
            SimpleNamespace(mset=lambda values: Path(url).write_text(str(values)))
        )

    monkeypatch.setattr(
        cli, "resolve_name", {"redis:from_url": make_fake_redis_client}.get
    )
    counter = {"metric_key": "realtime:count:view_product", "metric_value": "100"}
    initial_counters_path = (
        f"{make_tables(counter_store=[counter]).folder}/counter_store.parquet"
    )
    store_args = ["--store", tmp_path / "store"]
    mirror_path = tmp_path / "mirror.txt"
    job_args = ["dashboard", "--folder", tmp_path / "job", *store_args]
    job_args += ["--opening", initial_counters_path, "--mirror", mirror_path]
    for total_events in (2, 3):
        (metrics,) = run(
            "stream",
            *job_args,
            "--archive",
            archive_of(make_clicks("a", *range(total_events))),
        )
        assert metrics["view_count"] == metrics["total_traffic"] == 100 + total_events
    assert mirror_path.read_text() == str({"realtime:count:view_product": "103"})
    (dashboard,) = run("dashboard", "--warehouse", tmp_path / "warehouse", *store_args)
    assert dashboard["summary"]["view_count"] == 103


def test_kafka_stream_runs_until_stopped(
    spark, run, tmp_path_factory, folder, monkeypatch
):
    empty_stream_df = spark.readStream.schema(MESSAGE_SCHEMA).parquet(
        str(tmp_path_factory.mktemp("in"))
    )
    monkeypatch.setattr(cli, "kafka_messages", lambda *_: empty_stream_df)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            run, "stream", "rates", "--folder", folder.uri, "--kafka", "b", "t"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            with pytest.raises(TimeoutError):
                future.result(timeout=2)
        finally:
            query.stop()
        assert future.result(timeout=60) == []


def test_query_without_output_path_prints_preview(spark, odd, capsys):
    main(["query", "latest_alerts", "--data", odd.folder], spark)
    assert "only showing top 20 rows" in capsys.readouterr().out


def test_query_writes_result_to_output_path(spark, run, odd, folder):
    run("query", "latest_alerts", "--data", odd.folder, "--output", folder.uri)
    assert spark.read.parquet(folder.uri).count() == 50


@pytest.mark.parametrize("day", [[], ["--day", "2025-02-30"]])
def test_day_argument_is_required_and_validated(run, tmp_path, day):
    with pytest.raises(SystemExit, match="2"):
        run("nightly", *day, "--landing", tmp_path, "--warehouse", tmp_path)
