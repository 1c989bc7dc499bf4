"""Shared code for streaming jobs: directory layout, checkpointing and event timeliness filters."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.functions.columns import prevent_inlining
from tillwatch.functions.payloads import parse_event
from tillwatch.functions.times import (
    CLOCK_TOLERANCE,
    MINUTE,
    epoch_second,
    is_within_clock_tolerance,
)
from tillwatch.operators.cleaning import drop_null_users
from tillwatch.schema import ACTION_KEY, EVENT_FIELDS
from tillwatch.sources.files import Location

TIMELY_ACTION_KEY = ["user_id", "second", "item_id"]


def parse_messages(
    messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Add the parsed event fields, epoch ``second``, and ``readable`` and ``timely`` flags."""
    parsed = messages.withColumn("event", parse_event("msg_value", fields))
    parsed = parsed.withColumn(
        "second", prevent_inlining(epoch_second("event.event_time"))
    )
    return parsed.select(
        *messages.columns,
        "event.*",
        "second",
        F.col("event").isNotNull().alias("readable"),
        is_within_clock_tolerance("second", "msg_time").alias("timely"),
    )


def get_timely_events(
    messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Return events within clock tolerance of broker time, with event time as epoch ``second``."""
    return parse_messages(messages, fields).filter("timely").select(*fields, "second")


def get_timely_actions(messages: DataFrame) -> DataFrame:
    """Return the TIMELY_ACTION_KEY columns of timely events with a user, keeping duplicates."""
    return drop_null_users(get_timely_events(messages, ACTION_KEY)).select(
        *TIMELY_ACTION_KEY
    )


@dataclass
class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint and tables under ``folder``.

    Jobs use no watermark, so data from a lagging topic partition is never dropped. ``trigger`` is
    the processing-time interval; if None, the job processes all available data and then stops.
    """

    folder: Location
    trigger: str | None = field(default="0 seconds", kw_only=True)

    @abstractmethod
    def start(self, messages: DataFrame) -> StreamingQuery:
        """Start or resume the job on a stream of topic messages."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output the job has published so far."""

    @property
    def has_started(self) -> bool:
        """Whether the job has a checkpoint to resume from."""
        return (self.folder / "checkpoint").exists()

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.option(
            "checkpointLocation", (self.folder / "checkpoint").uri
        )
        if self.trigger is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.trigger)

    def _start_upserts(
        self, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each batch's new or updated rows to ``write_batch``, which must be idempotent."""
        return self._writer(df).outputMode("update").foreachBatch(write_batch).start()

    def _start_appends(self, df: DataFrame, *partition_cols: str) -> StreamingQuery:
        """Append rows to the job's table. The file sink's metadata log makes this exactly-once."""
        writer = self._writer(df).format("parquet").partitionBy(*partition_cols)
        return writer.start((self.folder / "table").uri)

    def _read_appends(self, schema: str) -> DataFrame:
        return self.folder.spark.read.schema(schema).parquet(
            (self.folder / "table").uri
        )


@dataclass
class TimeoutStreamJob(StreamJob):
    """A streaming job that reports the absence of an event after a timeout.

    ``patience`` is the grace period, in seconds, for a topic partition that lags behind the others.
    Events that arrive after it revise the reported results.
    """

    patience: int = field(default=10 * MINUTE, kw_only=True)

    @property
    def _waiting_time(self) -> int:
        """Timely events are expected to lag the latest event by less than this many seconds."""
        # Two device clocks can each be skewed by the full tolerance, in opposite directions.
        return 2 * CLOCK_TOLERANCE + self.patience + 1
