"""CLI for the nightly batch, streaming jobs, dashboard metrics and predefined queries."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from tillwatch import plans
from tillwatch.days import validate_day, day_range
from tillwatch.jobs import layers
from tillwatch.jobs.compaction import compact_days
from tillwatch.jobs.merges import Blacklist, LifetimeProfiles, RingTable
from tillwatch.jobs.nightly import NightlyBatch, is_scored, record_step
from tillwatch.jobs.releases import ReviewedAlerts
from tillwatch.jobs.rescoring import rescore
from tillwatch.models.fraud import FraudModel, train_daily_model
from tillwatch.operators import dashboard
from tillwatch.operators.bursts import DEFAULT_RULE, BurstRule
from tillwatch.operators.staging import Staged
from tillwatch.schema import MESSAGE_SCHEMA, MONITORED_TYPES, SERVED_ALERT_SCHEMA
from tillwatch.session import build_session, build_local_session
from tillwatch.sources.counters import ConnectionFactory, CounterStore
from tillwatch.sources.files import Location
from tillwatch.sources.inputs import INPUT_SCHEMAS, create_empty_df, read_input
from tillwatch.sources.raw_table import LandedPartitions, RawTable
from tillwatch.sources.serving import (
    JdbcServingTable,
    ParquetServingTable,
    ServingTable,
)
from tillwatch.sources.topic import kafka_messages, replay_new_messages
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.alerts import (
    BlacklistHits,
    BurstAlerts,
    CouponSurges,
    NetworkSwitchAlerts,
)
from tillwatch.streaming.base import TimeoutStreamJob, StreamJob
from tillwatch.streaming.intake import EventParser, RawIngestJob, StreamCleaner
from tillwatch.streaming.monitors import (
    DashboardFeed,
    EventCounters,
    RateMonitor,
    VisitorMonitor,
)
from tillwatch.streaming.orders import UnpaidOrders
from tillwatch.streaming.profiles import LiveProfiles
from tillwatch.streaming.scores import LiveScores
from tillwatch.streaming.sessions import SessionTracker

STREAM_JOBS = {
    "counters": EventCounters,
    "dashboard": DashboardFeed,
    "rates": RateMonitor,
    "visitors": VisitorMonitor,
    "land": RawIngestJob,
    "parse": EventParser,
    "clean": StreamCleaner,
    "profiles": LiveProfiles,
    "sessions": SessionTracker,
    "bursts": BurstAlerts,
    "network-switches": NetworkSwitchAlerts,
    "coupon-surges": CouponSurges,
    "unpaid-orders": UnpaidOrders,
    "blacklist-hits": BlacklistHits,
    "scores": LiveScores,
}


def _get_requested_days(args: argparse.Namespace) -> list[str]:
    return day_range(args.day, args.through or args.day)


def _require_scored_days(warehouse: Warehouse, args: argparse.Namespace) -> list[str]:
    """Return the requested days. Exit on unscored days, which would appear to have no alerts."""
    unscored = [
        day for day in _get_requested_days(args) if not is_scored(warehouse, day)
    ]
    if unscored:
        raise SystemExit(f"these days have not been scored: {', '.join(unscored)}")
    return _get_requested_days(args)


def _require_cleaned_days(warehouse: Warehouse, args: argparse.Namespace) -> list[str]:
    """Return the requested days. Exit on uncleaned days, which would appear to have no events."""
    missing = sorted(set(_get_requested_days(args)).difference(warehouse.clean.days()))
    if missing:
        raise SystemExit(f"these days have no clean events: {', '.join(missing)}")
    return _get_requested_days(args)


def _build_burst_rule(args: argparse.Namespace) -> BurstRule:
    return BurstRule(args.min_actions, args.max_seconds)


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(Location(spark, args.warehouse))


def _build_raw_table(spark: SparkSession, args: argparse.Namespace) -> RawTable:
    return RawTable(Location(spark, args.landing), f"{args.database}.raw_events")


def _build_landing_source(
    spark: SparkSession, args: argparse.Namespace
) -> LandedPartitions:
    if args.from_topic:
        return RawIngestJob(Location(spark, args.landing)).landed
    return _build_raw_table(spark, args)


def _build_serving_table(spark: SparkSession, args: argparse.Namespace) -> ServingTable:
    if not args.jdbc_url:
        return ParquetServingTable(
            _build_warehouse(spark, args).folder / "served_alerts"
        )
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    return JdbcServingTable(spark, args.jdbc_url, args.jdbc_table, properties)


def _build_mirror_connector(args: argparse.Namespace) -> ConnectionFactory | None:
    return (
        partial(resolve_name(args.mirror_client), args.mirror) if args.mirror else None
    )


def _build_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    job_cls, job_kwargs = STREAM_JOBS[args.job], {}
    if job_cls in (EventCounters, DashboardFeed):
        job_kwargs["mirror"] = _build_mirror_connector(args)
    if job_cls is DashboardFeed:
        job_kwargs["store"] = CounterStore(Location(spark, args.store))
    if job_cls is BlacklistHits:
        job_kwargs["read_alerts"] = _build_warehouse(spark, args).alerts.read
    if job_cls is LiveScores:
        job_kwargs["model"] = FraudModel.load(Location(spark, args.model))
    if issubclass(job_cls, TimeoutStreamJob):
        job_kwargs["patience"] = args.patience
    if args.kafka:
        job_kwargs["trigger"] = args.trigger
    return job_cls(Location(spark, args.folder), **job_kwargs)


def _run_stream_job(job: StreamJob, args: argparse.Namespace) -> None:
    """Replay an archive through a job, or consume a Kafka topic until the query terminates."""
    spark = job.folder.spark
    if args.archive:
        archive_df = spark.read.schema(MESSAGE_SCHEMA).parquet(args.archive)
        replay_new_messages(archive_df, job.folder, job.start)
    else:
        job.start(
            kafka_messages(spark, *args.kafka, args.starting_offsets)
        ).awaitTermination()


def _print_json(value: object) -> None:
    print(json.dumps(value, ensure_ascii=False))


def _collect_records(rows: DataFrame) -> list[dict]:
    return [row.asDict() for row in rows.collect()]


def _nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load, clean, profile, score and export the requested days. Fail if any day has no input."""
    if args.kafka or args.archive:
        args.from_topic = True
        trigger = None if args.kafka else RawIngestJob.trigger
        _run_stream_job(
            RawIngestJob(Location(spark, args.landing), trigger=trigger), args
        )
    warehouse = _build_warehouse(spark, args)
    raw = _build_landing_source(spark, args)
    batch = NightlyBatch(
        raw,
        warehouse,
        _build_serving_table(spark, args),
        _build_burst_rule(args),
        args.all_rules,
    )
    reports = batch.run_days(_get_requested_days(args), args.resume)
    for report in reports:
        _print_json(asdict(report))
    missing = [report.dt for report in reports if report.status == "missing"]
    if len(missing) < len(reports):
        warehouse.declare(args.database)
    if missing:
        raise SystemExit(f"no input for {', '.join(missing)}")


def _clean_layer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild daily partitions of the clean table from the raw input."""
    raw = _build_landing_source(spark, args)
    days = _get_requested_days(args)
    raw.load(days)
    _print_json(
        layers.clean_days(
            raw.events(days), _build_warehouse(spark, args).clean, days
        )._asdict()
    )


def _profile_layer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild daily partitions of the profiles table from the clean table."""
    warehouse = _build_warehouse(spark, args)
    days = _require_cleaned_days(warehouse, args)
    _print_json(
        {"written": layers.profile_days(warehouse.clean, warehouse.profiles, days)}
    )


def _alert_layer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the requested days from the clean table, overwriting their existing alerts."""
    warehouse = _build_warehouse(spark, args)
    for day in _require_cleaned_days(warehouse, args):
        alert_count = layers.score_days(
            warehouse.clean, warehouse.alerts, [day], _build_burst_rule(args)
        )
        record_step(warehouse, day, "score", {"alert_rows": alert_count})
        _print_json({"dt": day, "written": alert_count})


def _export_layer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the requested days' alerts to the serving table, skipping those already exported."""
    warehouse = _build_warehouse(spark, args)
    days = _require_scored_days(warehouse, args)
    counts = layers.export_days(
        warehouse.alerts.read(days), _build_serving_table(spark, args), days
    )
    _print_json(counts._asdict())


def _rescore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rescore the requested days with new settings, republish them and print counts by outcome."""
    warehouse = _build_warehouse(spark, args)
    report_df = rescore(
        warehouse,
        _build_serving_table(spark, args),
        _require_cleaned_days(warehouse, args),
        _build_burst_rule(args),
    )
    if args.output:
        report_df.write.parquet(args.output)
    _print_json(dict(report_df.groupBy("outcome").count().collect()))


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split alerts into active and released based on analyst reviews."""
    warehouse = _build_warehouse(spark, args)
    reviewed = ReviewedAlerts(warehouse.folder / "reviewed_alerts")
    reviewed.refresh(
        warehouse.alerts.read(), read_input(spark, args.data, "case_reviews")
    )
    _print_json(
        {
            "in_force": reviewed.in_force().count(),
            "released": reviewed.released().count(),
        }
    )


def _republish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite all alerts for the rescored days in the serving table."""
    warehouse = _build_warehouse(spark, args)
    days = _require_scored_days(warehouse, args)
    alerts_df = warehouse.alerts.read(days)
    _print_json(
        {
            "alerts": layers.republish_days(
                alerts_df, _build_serving_table(spark, args), days
            )
        }
    )


def _accumulate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge scored days into the lifetime profiles, the blacklist and the account rings."""
    warehouse = _build_warehouse(spark, args)
    raw = _build_landing_source(spark, args)
    days = _require_scored_days(warehouse, args)
    raw.load(days)
    LifetimeProfiles(warehouse.folder / "lifetime_profiles").merge(
        warehouse.clean.read(days), days
    )
    Blacklist(warehouse.folder / "blacklist").merge(warehouse.alerts.read(days))
    RingTable(warehouse.folder / "rings").merge(raw.events(days), days)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the requested days' small files and point the raw table at the compacted output."""
    raw = _build_raw_table(spark, args)
    raw.declare()
    compact_days(raw, Location(spark, args.target), _get_requested_days(args))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on a Kafka topic or a message archive, or export its output table."""
    job = _build_stream_job(spark, args)
    if args.export:
        job.read().write.parquet(args.export)
        return
    has_counter_store = isinstance(job, EventCounters | DashboardFeed)
    if has_counter_store and args.opening and not job.has_started:
        job.store.load(
            spark.read.schema(INPUT_SCHEMAS["counter_store"]).parquet(args.opening)
        )
    _run_stream_job(job, args)
    if isinstance(job, DashboardFeed):
        summary_df = dashboard.summary(
            job.store.read(), create_empty_df(spark, SERVED_ALERT_SCHEMA)
        )
        _print_json(
            _collect_records(
                summary_df.select(*MONITORED_TYPES.values(), "total_traffic")
            )[0]
        )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and save the model the 'scores' stream uses to score each user's daily activity."""
    history_df, reviews_df = (
        read_input(spark, args.data, name) for name in ("behavior_log", "case_reviews")
    )
    train_daily_model(history_df, reviews_df, Location(spark, args.model))


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print all dashboard data as a single JSON object."""
    if args.store:
        store = CounterStore(Location(spark, args.store))
    else:
        store = EventCounters(Location(spark, args.counters)).store
    with Staged(_build_serving_table(spark, args).read()) as served_alerts:
        risk_types_df = dashboard.compute_risk_type_distribution(
            served_alerts.rows
        ).limit(dashboard.ALERT_DISPLAY_LIMIT)
        _print_json(
            {
                "summary": _collect_records(
                    dashboard.summary(store.read(), served_alerts.rows)
                )[0],
                "risk_types": _collect_records(risk_types_df),
                "latest_alerts": _collect_records(
                    dashboard.latest_alerts(served_alerts.rows)
                ),
            }
        )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a directory of input tables and save or preview the result."""
    result_df = plans.catalog()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _add_topic_options(
    parser: argparse.ArgumentParser, starting_offsets: str, required: bool
):
    parser.add_argument(
        "--starting-offsets", default=starting_offsets, help="on the first start"
    )
    source_group = parser.add_mutually_exclusive_group(required=required)
    source_group.add_argument("--kafka", nargs=2, metavar=("BROKERS", "TOPIC"))
    source_group.add_argument("--archive", help="a Parquet table of messages to replay")
    return source_group


def _add_stream_jobs(parser: argparse.ArgumentParser) -> None:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--folder", required=True, help="for the job's checkpoint and tables"
    )
    common_parser.add_argument(
        "--trigger", default="10 seconds", help="the time between live batches"
    )
    source_group = _add_topic_options(common_parser, "latest", required=True)
    source_group.add_argument(
        "--export", help="a new folder for the rows published so far"
    )

    subparsers = parser.add_subparsers(dest="job", required=True)
    job_parsers = {
        job_cls: subparsers.add_parser(name, parents=[common_parser])
        for name, job_cls in STREAM_JOBS.items()
    }
    for job_cls in (EventCounters, DashboardFeed):
        job_parsers[job_cls].add_argument(
            "--opening", help="a Parquet table of counters to carry on from"
        )
        job_parsers[job_cls].add_argument(
            "--mirror", metavar="URL", help="a key-value server to copy them to"
        )
        job_parsers[job_cls].add_argument(
            "--mirror-client", default="redis:from_url", help="opens that URL"
        )
    for job_cls in (SessionTracker, UnpaidOrders):
        job_parsers[job_cls].add_argument(
            "--patience", type=int, default=job_cls.patience, metavar="SECONDS"
        )
    job_parsers[DashboardFeed].add_argument(
        "--store", required=True, help="the counter store's folder"
    )
    job_parsers[BlacklistHits].add_argument(
        "--warehouse", required=True, help="where the alerts are"
    )
    job_parsers[LiveScores].add_argument(
        "--model", required=True, help="the folder that 'train' wrote"
    )


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = [argparse.ArgumentParser(add_help=False) for _ in range(7)]
    days, landing, from_topic, warehouse, serving, rule, data = parent_parsers
    days.add_argument("--day", required=True, type=validate_day, help="yyyy-MM-dd")
    days.add_argument(
        "--through", type=validate_day, help="the last day, to run several"
    )
    landing.add_argument(
        "--landing", required=True, help="the folder that holds dt=<day> folders"
    )
    landing.add_argument(
        "--database", default="tillwatch", help="where tables are declared"
    )
    from_topic.add_argument(
        "--from-topic",
        action="store_true",
        help="--landing is the folder of 'stream land'",
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )
    serving.add_argument(
        "--jdbc-url", help="serve alerts from a database, not from the warehouse"
    )
    serving.add_argument("--jdbc-table", default="served_alerts")
    serving.add_argument(
        "--jdbc-properties", type=Path, help="a JSON file with the credentials"
    )
    rule.add_argument("--min-actions", type=int, default=DEFAULT_RULE.min_actions)
    rule.add_argument("--max-seconds", type=int, default=DEFAULT_RULE.max_seconds)
    data.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )

    parser = argparse.ArgumentParser(prog="tillwatch", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name, handler, *parents, subparsers=commands
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    nightly_parser = add_command(
        "nightly", _nightly, days, landing, from_topic, warehouse, serving, rule
    )
    nightly_parser.add_argument(
        "--resume", action="store_true", help="skip steps that have finished"
    )
    nightly_parser.add_argument(
        "--all-rules", action="store_true", help="not only the burst rule"
    )
    _add_topic_options(nightly_parser, "earliest", required=False)
    layer_parser = commands.add_parser(
        "layer", help="Run one step of the nightly batch alone."
    )
    layer_commands = layer_parser.add_subparsers(dest="layer", required=True)
    add_command(
        "clean",
        _clean_layer,
        days,
        landing,
        from_topic,
        warehouse,
        subparsers=layer_commands,
    )
    add_command("profile", _profile_layer, days, warehouse, subparsers=layer_commands)
    add_command(
        "alerts", _alert_layer, days, warehouse, rule, subparsers=layer_commands
    )
    add_command(
        "export", _export_layer, days, warehouse, serving, subparsers=layer_commands
    )
    rescore_parser = add_command("rescore", _rescore, days, warehouse, serving, rule)
    rescore_parser.add_argument(
        "--output", help="a new folder for each alert's outcome"
    )
    add_command("republish", _republish, days, warehouse, serving)
    add_command("release", _release, warehouse, data)
    add_command("accumulate", _accumulate, days, landing, from_topic, warehouse)
    add_command("compact", _compact, days, landing).add_argument(
        "--target", required=True
    )
    add_command("train", _train, data).add_argument(
        "--model", required=True, help="a new folder"
    )
    dashboard_parser = add_command("dashboard", _dashboard, warehouse, serving)
    counters_group = dashboard_parser.add_mutually_exclusive_group(required=True)
    counters_group.add_argument(
        "--counters", help="the folder of the 'counters' stream"
    )
    counters_group.add_argument(
        "--store", help="the counter store of the 'dashboard' stream"
    )
    query_parser = add_command("query", _query, data)
    query_parser.add_argument(
        "name", choices=plans.catalog(), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument("--output", help="a new folder for the result")
    _add_stream_jobs(add_command("stream", _stream))
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a SparkSession if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    if spark is None:
        app_name = f"tillwatch-{args.command}"
        spark = (
            build_local_session(app_name, args.local)
            if args.local
            else build_session(app_name)
        )
    args.run(spark, args)
