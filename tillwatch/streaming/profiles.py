"""Daily user profiles, updated incrementally from the stream."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.cleaning import deduplicate_events, drop_null_users
from tillwatch.operators.traffic import topic_events
from tillwatch.schema import (
    ACTION_DETAIL_COLUMNS,
    ACTION_KEY,
    EVENT_SCHEMA,
    USER_DAY_KEY,
)
from tillwatch.sources.batch_table import BatchTable, MergeFunction, aggregate_by_key
from tillwatch.streaming.base import StreamJob
from tillwatch.streaming.evidence import EventStateStore, add_index_second

_DAILY_ACTION_KEY = [*ACTION_KEY, "dt"]


def _merge_by_ip_address() -> MergeFunction:
    key = [*USER_DAY_KEY, "ip_address"]
    return aggregate_by_key(
        key, actions=F.sum("actions"), first=F.min("first"), last=F.max("last")
    )


class LiveProfiles(StreamJob):
    """Maintains one profile per user and arrival date, matching the nightly batch's output.

    A later duplicate of an action can replace the record already counted and so remove an IP
    address. Profiles are therefore stored as action counts per IP address. Each batch looks up
    earlier duplicates of its actions, then applies +1 for each newly retained record and -1 for
    each replaced one.
    """

    @cached_property
    def _copies(self) -> EventStateStore:
        return EventStateStore(self.folder / "actions", EVENT_SCHEMA)

    @cached_property
    def _table(self) -> BatchTable:
        return BatchTable(
            self.folder / "table",
            "user_id string, dt string, ip_address string, actions bigint, "
            "first string, last string",
            _merge_by_ip_address(),
        )

    def start(self, messages: DataFrame) -> StreamingQuery:
        return self._start_upserts(drop_null_users(topic_events(messages)), self._write)

    def _write(self, events: DataFrame, batch_id: int) -> None:
        batch = self._copies.add(add_index_second(deduplicate_events(events)), batch_id)
        details = F.struct(*ACTION_DETAIL_COLUMNS)
        changes = (
            self._copies.near(batch, _DAILY_ACTION_KEY)
            .groupBy(*_DAILY_ACTION_KEY)
            .agg(
                F.min(details).alias("now"),
                F.min(F.when(~F.col("new"), details)).alias("before"),
            )
            .filter("not now <=> before")
            .selectExpr("*", "stack(2, now, 1L, before, -1L) as (survivor, actions)")
            .filter("survivor is not null")
            .select(
                *USER_DAY_KEY,
                "survivor.ip_address",
                "actions",
                F.col("event_time").alias("first")
            )
            .withColumns({"last": F.col("first"), "batch_id": F.lit(batch_id)})
        )
        self._table.write(_merge_by_ip_address()(changes), batch_id)

    def read(self) -> DataFrame:
        is_active_ip = F.col("ip_address").isNotNull() & (F.col("actions") > 0)
        return (
            self._table.read()
            .groupBy(*USER_DAY_KEY)
            .agg(
                F.sum("actions").alias("total_actions"),
                F.count_if(is_active_ip).alias("unique_ip_count"),
                F.min("first").alias("first_active_time"),
                F.max("last").alias("last_active_time"),
            )
        )
