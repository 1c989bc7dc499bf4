"""Streaming fraud scoring of users with a model trained on historical batch data."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.models.fraud import FraudModel, build_daily_features
from tillwatch.operators.cleaning import drop_null_users
from tillwatch.operators.staging import Staged
from tillwatch.operators.traffic import topic_events
from tillwatch.schema import ACTION_KEY, USER_DAY_KEY
from tillwatch.sources.batch_table import BatchTable, MergeFunction, aggregate_by_key
from tillwatch.streaming.base import StreamJob
from tillwatch.streaming.evidence import EventStateStore, add_index_second

_DAILY_ACTION_KEY = [*ACTION_KEY, "dt"]


def _merge_by_user_day() -> MergeFunction:
    scored_batch_id = F.when(F.col("fraud_score").isNotNull(), F.col("batch_id"))
    latest_score = F.max_by("fraud_score", scored_batch_id)
    return aggregate_by_key(
        USER_DAY_KEY, actions=F.sum("actions"), fraud_score=latest_score
    )


@dataclass
class LiveScores(StreamJob):
    """Scores each user's day-to-date activity with a ``model`` trained on user-days.

    The features are running aggregates in Spark's state: one fixed-size row per user-day, never
    evicted so that a message counts however late it is read. Actions are stored on disk, and each
    batch deduplicates against only the minutes that it covers.
    """

    model: FraudModel

    @cached_property
    def _actions(self) -> EventStateStore:
        schema = "user_id string, event_time string, item_id string, dt string"
        return EventStateStore(self.folder / "actions", schema)

    @cached_property
    def _table(self) -> BatchTable:
        schema = "dt string, user_id string, actions bigint, fraud_score double"
        return BatchTable(self.folder / "table", schema, _merge_by_user_day())

    def start(self, messages: DataFrame) -> StreamingQuery:
        # Both sides of the union read all columns of this shuffle, so Spark reuses the exchange and
        # parses only once. Salting by hour spreads a skewed user across many tasks.
        hour = F.substring_index("event_time", ":", 1)
        events = drop_null_users(topic_events(messages)).repartition(
            *USER_DAY_KEY, hour
        )
        scores = self.model.score(build_daily_features(events))
        return self._start_upserts(scores.unionByName(events, True), self._write)

    def _write(self, scores_and_events: DataFrame, batch_id: int) -> None:
        with Staged(
            add_index_second(
                scores_and_events.select(*_DAILY_ACTION_KEY, "fraud_score")
            )
        ) as staged:
            scores = staged.rows.filter("fraud_score is not null").select(
                *USER_DAY_KEY, "fraud_score"
            )
            actions = staged.rows.filter("fraud_score is null").drop("fraud_score")
            batch = self._actions.add(actions, batch_id)
            new_actions = self._actions.first_seen(batch, _DAILY_ACTION_KEY).withColumn(
                "actions", F.lit(1)
            )
            changes = scores.unionByName(new_actions, True).withColumn(
                "batch_id", F.lit(batch_id)
            )
            self._table.write(_merge_by_user_day()(changes), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()
