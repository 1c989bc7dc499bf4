"""Streaming job that matches orders to payments and reports unpaid orders."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.columns import is_non_empty, is_event_type
from tillwatch.functions.times import format_epoch_time
from tillwatch.operators.orders import PAYMENT_TIMEOUT_SECONDS, enrich_orders
from tillwatch.schema import ORDER, PAY
from tillwatch.sources.batch_table import BatchTable, keep_latest_by_key
from tillwatch.streaming.base import TimeoutStreamJob, get_timely_events
from tillwatch.streaming.evidence import EventStateStore


@dataclass
class UnpaidOrders(TimeoutStreamJob):
    """Reports an order once a timely payment within ``pay_within`` seconds is no longer expected.

    A stream-stream join would pair every order of a product with every payment for it. Instead,
    each batch stores its orders and payments and evaluates the orders that have timed out. If a
    payment is read later than ``patience`` allows, the report is retracted.
    """

    pay_within: int = PAYMENT_TIMEOUT_SECONDS

    @cached_property
    def _events(self) -> EventStateStore:
        return EventStateStore(
            self.folder / "events", "user_id string, item_id string, event_type string"
        )

    @cached_property
    def _table(self) -> BatchTable:
        return BatchTable(
            self.folder / "table",
            "user_id string, item_id string, second bigint, paid boolean",
            keep_latest_by_key(["user_id", "item_id", "second"]),
        )

    def start(self, messages: DataFrame) -> StreamingQuery:
        is_relevant = (
            is_event_type(ORDER, PAY)
            & F.col("user_id").isNotNull()
            & is_non_empty("item_id")
        )
        # Keep only the timestamp of other events, since they also advance event time.
        masked_columns = (
            F.when(is_relevant, F.col(c)).alias(c)
            for c in ("user_id", "item_id", "event_type")
        )
        return self._start_upserts(
            get_timely_events(messages).select(*masked_columns, "second"), self._settle
        )

    def read(self) -> DataFrame:
        return self._unpaid(self._table.read())

    def still_open(self) -> DataFrame:
        """Read the unpaid orders that have not timed out yet."""
        max_event_time = self._events.clock()
        return self._unpaid(
            self._orders(self._settled_until(max_event_time) + 1, max_event_time)
        )

    def _settled_until(self, max_event_time: int) -> int:
        """Return the latest order time for which a timely payment is no longer expected."""
        return max_event_time - self._waiting_time - self.pay_within

    def _orders(self, start_time: int, end_time: int) -> DataFrame:
        events = self._events.history_in([(start_time, end_time + self.pay_within)])
        return enrich_orders(events.dropna(), self.pay_within).filter(
            F.col("second") <= end_time
        )

    def _settle(self, events: DataFrame, batch_id: int) -> None:
        batch = self._events.add(events.distinct(), batch_id)
        if not batch.count:
            return
        prev_cutoff = self._settled_until(self._events.clock(before=batch_id))
        start_time = min(prev_cutoff + 1, min(batch.minutes) - self.pay_within)
        orders = self._orders(start_time, self._settled_until(self._events.clock()))
        self._table.write(
            orders.filter(~F.col("paid") | (F.col("second") <= prev_cutoff)), batch_id
        )

    def _unpaid(self, orders: DataFrame) -> DataFrame:
        return orders.filter(~F.col("paid")).select(
            "user_id",
            "item_id",
            format_epoch_time("second").alias("order_time"),
            format_epoch_time(F.col("second") + self.pay_within).alias("due_time"),
        )
