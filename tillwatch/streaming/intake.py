"""Ingestion jobs that store the stream in raw, parsed or cleaned form."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.times import utc_day
from tillwatch.operators.cleaning import deduplicate_events, drop_null_users
from tillwatch.operators.staging import Staged
from tillwatch.schema import (
    ACTION_DETAIL_COLUMNS,
    ACTION_KEY,
    EVENT_COLUMNS,
    LIVE_FIELDS,
    MESSAGE_SCHEMA,
)
from tillwatch.sources.batch_table import BatchTable
from tillwatch.sources.raw_table import LandedPayloads
from tillwatch.streaming.base import TIMELY_ACTION_KEY, StreamJob, parse_messages
from tillwatch.streaming.evidence import (
    EventBatch,
    EventStateStore,
    collect_distinct_minutes,
)


class RawIngestJob(StreamJob):
    """Writes every raw payload exactly once, partitioned by the UTC date of its message."""

    def start(self, messages: DataFrame) -> StreamingQuery:
        payloads = messages.filter(F.col("msg_value").isNotNull())
        return self._start_appends(payloads.withColumn("dt", utc_day("msg_time")), "dt")

    def read(self) -> DataFrame:
        return self._read_appends(f"{MESSAGE_SCHEMA}, dt string")

    @property
    def landed(self) -> LandedPayloads:
        """The ingested daily partitions, as a source for the nightly batch."""
        return LandedPayloads(self.folder / "table")

    def inventory(self) -> DataFrame:
        """Count the ingested messages and bytes per day and topic partition."""
        return (
            self.read()
            .groupBy("dt", "msg_partition")
            .agg(
                F.count("*").alias("messages"),
                F.sum(F.octet_length("msg_value")).alias("payload_bytes"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
            )
        )


class EventParser(StreamJob):
    """Parses every message into a typed row. Malformed messages are kept and flagged."""

    _SCHEMA = (
        "msg_partition bigint, msg_offset bigint, readable boolean, user_id string, "
        "event_type string, event_time string, event_epoch bigint, dt string"
    )

    def start(self, messages: DataFrame) -> StreamingQuery:
        parsed = parse_messages(messages, LIVE_FIELDS).select(
            "msg_partition",
            "msg_offset",
            "readable",
            *LIVE_FIELDS,
            F.col("second").alias("event_epoch"),
            utc_day("msg_time").alias("dt"),
        )
        return self._start_appends(parsed, "dt")

    def read(self) -> DataFrame:
        return self._read_appends(self._SCHEMA).drop("dt")


class StreamCleaner(StreamJob):
    """Deduplicates timely user actions and quarantines malformed and untimely messages.

    The output table doubles as deduplication state: each batch is checked against the stored rows
    for the minutes that it covers.
    """

    @cached_property
    def _clean(self) -> EventStateStore:
        return EventStateStore(self.folder / "table", EVENT_COLUMNS)

    @cached_property
    def _quarantine(self) -> BatchTable:
        schema = f"{MESSAGE_SCHEMA}, verdict string, dt string"
        return BatchTable(self.folder / "quarantine", schema)

    def start(self, messages: DataFrame) -> StreamingQuery:
        is_timely = F.col("timely")
        parsed = parse_messages(messages).withColumns(
            {
                "msg_value": F.when(~is_timely, F.col("msg_value")),
                "second": F.when(is_timely, F.col("second")),
            }
        )
        return self._start_upserts(parsed, self._write)

    def _write(self, messages: DataFrame, batch_id: int) -> None:
        reject_reason = F.when(F.col("readable"), "untimely").otherwise("unreadable")
        with Staged(messages, minutes=collect_distinct_minutes()) as staged:
            rejected = staged.rows.filter("not timely").withColumn(
                "verdict", reject_reason
            )
            self._quarantine.write(
                rejected.withColumn("dt", utc_day("msg_time")), batch_id
            )

            events = drop_null_users(staged.rows.filter("timely"))
            key = F.struct(*TIMELY_ACTION_KEY)
            batch = EventBatch(batch_id, events, staged.count, staged.totals["minutes"])
            seen_keys = self._clean.near(batch, TIMELY_ACTION_KEY).select(
                key.alias("passed")
            )
            new_events = deduplicate_events(events, "second").join(
                seen_keys, key == F.col("passed"), "anti"
            )
            self._clean.write(new_events, batch_id)

    def read(self) -> DataFrame:
        return self._clean.read().select(*ACTION_KEY, *ACTION_DETAIL_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Read the quarantined messages, with the rejection reason in ``verdict``."""
        return self._quarantine.read()
