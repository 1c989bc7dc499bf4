"""Streaming sources for the event topic: live from Kafka or replayed from an archive."""

import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.schema import MESSAGE_SCHEMA
from tillwatch.session import get_shuffle_partitions
from tillwatch.sources.files import Location
from tillwatch.sources.scratch import ScratchFolder

# Approximate maximum micro-batch size when processing a backlog or an archive.
MAX_BATCH_MESSAGES = 200_000_000

# Lower bound on maxRecordsPerFile, to avoid small files.
_MIN_FILE_MESSAGES = 5_000

_INBOX = "inbox"


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the message schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("timestamp").alias("msg_time"),
        F.col("value").alias("msg_value"),
    )


def kafka_messages(
    spark: SparkSession,
    brokers: str,
    topic: str,
    starting_offsets: str = "latest",
    **options: str,
) -> DataFrame:
    """Subscribe to a topic. Requires Spark's Kafka connector on the classpath.

    ``starting_offsets`` applies only to a job's first run; restarts resume from the checkpoint.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
    reader = reader.option("maxOffsetsPerTrigger", MAX_BATCH_MESSAGES)
    records = reader.options(
        subscribe=topic, startingOffsets=starting_offsets, **options
    ).load()
    return from_kafka_records(records)


def _time_bucket(messages: DataFrame, num_buckets: int) -> Column:
    """Return each message's time bucket index, using quantiles to get similarly sized buckets."""
    msg_micros = F.unix_micros("msg_time")
    quantiles = [n / num_buckets for n in range(num_buckets)]
    lower_bounds = messages.agg(
        F.percentile_approx(msg_micros, quantiles, 30 * num_buckets)
    ).first()[0] or [0]
    split_points = F.lit(lower_bounds[1:]).cast("array<bigint>")
    return F.size(F.filter(split_points, lambda split_point: msg_micros > split_point))


class TopicReplay:
    """Replays archived messages to a streaming job in ``msg_time`` order.

    Use it to backfill a job or test one on historical traffic. The archive is split, without a
    shuffle, into ``batches`` time buckets of similar size, or more if they would exceed
    MAX_BATCH_MESSAGES. Each is delivered as one micro-batch by renaming its directory.
    Use it as a context manager, which deletes the copy of the archive on exit unless it is
    persisted under ``home``.
    """

    def __init__(
        self, messages: DataFrame, batches: int = 3, home: Location | None = None
    ):
        self._spark = messages.sparkSession
        self._run = uuid.uuid4().hex
        self._folder = ScratchFolder(self._spark, "replay")
        home = home or self._folder
        self._waiting = home / "waiting" / self._run
        self._inbox = home / _INBOX
        message_count = messages.count()
        batches = max(batches, math.ceil(message_count / MAX_BATCH_MESSAGES))
        messages_per_task = math.ceil(
            message_count / batches / get_shuffle_partitions(self._spark)
        )
        writer = messages.withColumn("period", _time_bucket(messages, batches)).write
        writer = writer.option(
            "maxRecordsPerFile", max(messages_per_task, _MIN_FILE_MESSAGES)
        )
        writer.partitionBy("period").parquet(self._waiting.uri)
        self._inbox.make_folder()
        self._periods = sorted(map(int, self._waiting.names("period=")))

    def __enter__(self) -> "TopicReplay":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.discard()

    @property
    def unread_batches(self) -> int:
        """The number of batches not yet delivered."""
        return len(self._periods)

    def feed(
        self, start: Callable[[DataFrame], StreamingQuery], leave: int = 0
    ) -> None:
        """Start a job, process all but the last ``leave`` batches, and stop it.

        The first batch is delivered before the job starts. Calling this again restarts the job.
        """
        self._deliver(leave)
        reader = self._spark.readStream.schema(MESSAGE_SCHEMA)
        query = start(
            reader.option("recursiveFileLookup", True).parquet(self._inbox.uri)
        )
        try:
            query.processAllAvailable()
            while self._deliver(leave):
                query.processAllAvailable()
        finally:
            query.stop()

    def _deliver(self, leave: int) -> bool:
        if len(self._periods) <= leave:
            return False
        bucket = self._periods.pop(0)
        (self._waiting / f"period={bucket}").move_to(
            self._inbox / f"{self._run}-{bucket}"
        )
        return True


def replay_new_messages(
    archive: DataFrame, home: Location, start: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Replay the archived messages not delivered by an earlier replay with the same ``home``.

    This makes replays idempotent: no message is counted twice, even after the archive has grown.
    """
    if (home / _INBOX).exists():
        reader = home.spark.read.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        delivered = reader.parquet((home / _INBOX).uri)
        archive = archive.join(delivered, ["msg_offset", "msg_partition"], "anti")
    with TopicReplay(archive, home=home) as replay:
        replay.feed(start)
