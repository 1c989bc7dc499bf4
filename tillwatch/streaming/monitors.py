"""Live traffic metrics: counters per event type, rates per minute and visitors per hour."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.columns import is_non_empty, sum_if
from tillwatch.functions.payloads import parse_event
from tillwatch.functions.times import HOUR, MINUTE, floor_to, format_epoch_time
from tillwatch.operators.cleaning import parse_event_payloads
from tillwatch.operators.sketches import distinct_sketch
from tillwatch.operators.traffic import count_by_type
from tillwatch.schema import COUNTER_PREFIX, LIVE_FIELDS, MONITORED_TYPES
from tillwatch.sources.batch_table import BatchTable, aggregate_by_key
from tillwatch.sources.counters import ConnectionFactory, CounterStore
from tillwatch.streaming.base import StreamJob, get_timely_events


def _get_payloads_with_hour(messages: DataFrame) -> DataFrame:
    return messages.select(
        "msg_value", floor_to(F.unix_seconds("msg_time"), HOUR).alias("hour")
    )


@dataclass
class EventCounters(StreamJob):
    """Maintains one counter per event type in a store, counting each message exactly once.

    If ``mirror`` is set, the counters are also copied to that key-value server after every batch.
    """

    mirror: ConnectionFactory | None = None

    @cached_property
    def store(self) -> CounterStore:
        """The store that backs the dashboard. Load existing counters before the first start."""
        return CounterStore(self.folder / "store")

    def start(self, messages: DataFrame) -> StreamingQuery:
        return self._start_upserts(count_by_type(messages), self._write)

    def _write(self, totals: DataFrame, _batch_id: int) -> None:
        self.store.set_totals(totals)
        if self.mirror:
            self.store.copy_to(self.mirror)

    def read(self) -> DataFrame:
        return self.store.counts()


@dataclass
class DashboardFeed(StreamJob):
    """Adds the topic's event counts to existing counters in ``store`` and records hourly metrics.

    The store's values at the job's first start are the baseline. Its other keys are left
    unchanged. If ``mirror`` is set, the counters are also copied to that key-value server.
    """

    store: CounterStore
    mirror: ConnectionFactory | None = None

    @cached_property
    def _hours(self) -> BatchTable:
        return BatchTable(
            self.folder / "table",
            "hour bigint, metric_key string, count bigint",
            aggregate_by_key(["hour", "metric_key"], count=F.sum("count")),
        )

    def start(self, messages: DataFrame) -> StreamingQuery:
        if not self.has_started:
            self.store.load(self.store.read())
        events = _get_payloads_with_hour(messages).withColumn(
            "event", parse_event("msg_value", ["event_type"])
        )
        event_type = F.col("event.event_type")
        key = F.when(
            is_non_empty(event_type), F.concat(F.lit(COUNTER_PREFIX), event_type)
        )
        return self._start_upserts(
            events.select("hour", key.alias("metric_key")), self._write
        )

    def _write(self, messages: DataFrame, batch_id: int) -> None:
        self._hours.write(messages.groupBy("hour", "metric_key").count(), batch_id)
        counters = self._hours.history().dropna().groupBy("metric_key")
        self.store.set_totals(counters.agg(F.sum("count").alias("total")))
        if self.mirror:
            self.store.copy_to(self.mirror)

    def read(self) -> DataFrame:
        """Read the monitored counters' running totals at the end of each hour with messages."""
        key = F.col("metric_key")
        filters = {
            name: key == COUNTER_PREFIX + event_type
            for event_type, name in MONITORED_TYPES.items()
        }
        baseline = self.store.counts().select(
            "metric_key", F.col("opening_count").alias("count")
        )
        by_hour = self._hours.history().unionByName(baseline, True).groupBy("hour")
        # The unpartitioned window sorts one row per hour in a single task. The baseline has a null
        # hour, so it sorts first.
        cumulative_window = Window.orderBy("hour")
        return (
            by_hour.agg(
                *(
                    sum_if(condition, "count").alias(name)
                    for name, condition in filters.items()
                )
            )
            .withColumns(
                {name: F.sum(name).over(cumulative_window) for name in filters}
            )
            .filter("hour is not null")
            .select(format_epoch_time("hour").alias("hour_start"), *filters)
            .withColumn("total_traffic", sum(map(F.col, filters)))
        )


class RateMonitor(StreamJob):
    """Counts timely events per type and minute, incrementing the counts with each batch."""

    @cached_property
    def _table(self) -> BatchTable:
        return BatchTable(
            self.folder / "table",
            "minute bigint, event_type string, count bigint",
            aggregate_by_key(["minute", "event_type"], count=F.sum("count")),
        )

    def start(self, messages: DataFrame) -> StreamingQuery:
        events = get_timely_events(messages, LIVE_FIELDS).filter(
            is_non_empty("event_type")
        )
        minute = floor_to("second", MINUTE).alias("minute")
        return self._start_upserts(events.select(minute, "event_type"), self._write)

    def _write(self, events: DataFrame, batch_id: int) -> None:
        self._table.write(events.groupBy("minute", "event_type").count(), batch_id)

    def read(self) -> DataFrame:
        return self._table.read().select(
            format_epoch_time("minute").alias("minute_start"),
            "event_type",
            F.col("count").alias("events"),
            (F.col("count") / MINUTE).alias("per_second"),
        )


class VisitorMonitor(StreamJob):
    """Counts events and estimates unique visitors per arrival hour from per-batch HLL sketches."""

    @cached_property
    def _table(self) -> BatchTable:
        return BatchTable(
            self.folder / "table",
            "hour bigint, events bigint, visitors binary",
            aggregate_by_key(
                ["hour"], events=F.sum("events"), visitors=F.hll_union_agg("visitors")
            ),
        )

    def start(self, messages: DataFrame) -> StreamingQuery:
        events = parse_event_payloads(
            _get_payloads_with_hour(messages), "msg_value", ["user_id"]
        )
        return self._start_upserts(events, self._write)

    def _write(self, events: DataFrame, batch_id: int) -> None:
        hourly_metrics = events.groupBy("hour").agg(
            F.count("*").alias("events"),
            distinct_sketch(F.col("user_id")).alias("visitors"),
        )
        self._table.write(hourly_metrics, batch_id)

    def read(self) -> DataFrame:
        return self._table.read().select(
            format_epoch_time("hour").alias("hour_start"),
            "events",
            F.hll_sketch_estimate("visitors").alias("visitor_estimate"),
        )
