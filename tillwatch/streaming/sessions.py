"""Streaming sessionization of user activity."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.times import MINUTE, floor_to, format_epoch_time
from tillwatch.operators.activity import SESSION_GAP
from tillwatch.operators.timeline import merge_spans
from tillwatch.sources.batch_table import keep_latest_by_key
from tillwatch.streaming.base import (
    TIMELY_ACTION_KEY,
    TimeoutStreamJob,
    get_timely_actions,
)
from tillwatch.streaming.evidence import EventStateStore

_SESSION_KEY = ["user_id", "second"]


@dataclass
class SessionTracker(TimeoutStreamJob):
    """Publishes a session once its user has been inactive for more than ``max_gap`` seconds.

    A late-arriving action can still extend or merge sessions that are already published.
    """

    max_gap: int = SESSION_GAP

    @cached_property
    def _actions(self) -> EventStateStore:
        return EventStateStore(
            self.folder / "actions", "user_id string, item_id string"
        )

    @cached_property
    def _visits(self) -> EventStateStore:
        """Sessions indexed by end time. A null ``start`` is a tombstone for a merged session."""
        schema = "user_id string, start bigint, actions bigint"
        return EventStateStore(
            self.folder / "table", schema, keep_latest_by_key(_SESSION_KEY)
        )

    def start(self, messages: DataFrame) -> StreamingQuery:
        return self._start_upserts(get_timely_actions(messages), self._write)

    def _write(self, actions: DataFrame, batch_id: int) -> None:
        batch = self._actions.add(actions.distinct(), batch_id)
        if not batch.count:
            return
        new_spans = (
            self._actions.first_seen(batch, TIMELY_ACTION_KEY)
            .groupBy("user_id", floor_to("second", self.max_gap + 1).alias("slot"))
            .agg(F.min("second"), F.max("second"), F.count("*"))
            .drop("slot")
            .toDF("user_id", "start", "end", "actions")
        )
        range_start = min(batch.minutes) - self.max_gap
        range_end = max(batch.minutes) + MINUTE + self.max_gap
        candidates = self._visits.history_in([(range_start, self._actions.clock())])
        user_sessions = candidates.join(
            batch.rows.select("user_id").distinct(), "user_id", "semi"
        )
        existing = keep_latest_by_key(_SESSION_KEY)(user_sessions).filter(
            F.col("start") <= range_end
        )

        all_spans = new_spans.union(
            existing.select("user_id", "start", "second", "actions")
        )
        merged = merge_spans(all_spans, ["user_id"], self.max_gap, ["actions"])
        sessions = merged.withColumnRenamed("end", "second").unionByName(
            existing.select(*_SESSION_KEY), True
        )
        changes = sessions.groupBy(*_SESSION_KEY).agg(
            *(F.max(c).alias(c) for c in ("start", "actions"))
        )
        self._visits.write(changes, batch_id)

    def _described(self, finished: bool) -> DataFrame:
        is_closed = (
            F.col("second") < self._actions.clock() - self._waiting_time - self.max_gap
        )
        sessions = self._visits.read().filter(
            (F.col("actions") > 0) & (is_closed == finished)
        )
        return sessions.select(
            "user_id",
            format_epoch_time("start").alias("start_time"),
            format_epoch_time("second").alias("end_time"),
            "actions",
        )

    def read(self) -> DataFrame:
        return self._described(finished=True)

    def still_open(self) -> DataFrame:
        """Read the open sessions, which have not been published yet."""
        return self._described(finished=False)
