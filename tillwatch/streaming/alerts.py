"""Streaming rules that raise alerts in real time instead of in the next day's batch."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.columns import is_non_empty, is_event_type
from tillwatch.functions.times import (
    MINUTE,
    format_epoch_day,
    floor_to,
    format_epoch_time,
)
from tillwatch.operators.blacklist import build_listing_periods
from tillwatch.operators.bursts import DEFAULT_RULE, BurstRule
from tillwatch.operators.cleaning import parse_event_payloads
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.networks import (
    SWITCH_SECONDS,
    extract_network_events,
    network_switches,
)
from tillwatch.operators.staging import Staged
from tillwatch.operators.timeline import block_window, assign_time_blocks, trailing_sum
from tillwatch.schema import BURST_RISK, COUPON, LOGIN, ORDER, PAY, USER_DAY_KEY
from tillwatch.sources.batch_table import (
    BatchTable,
    keep_latest_by_key,
    aggregate_by_key,
)
from tillwatch.streaming.base import (
    TIMELY_ACTION_KEY,
    StreamJob,
    get_timely_actions,
    get_timely_events,
)
from tillwatch.streaming.evidence import EventStateStore


@dataclass
class BurstAlerts(StreamJob):
    """Flags a user-day in the micro-batch that completes a burst, regardless of arrival order."""

    rule: BurstRule = DEFAULT_RULE

    @cached_property
    def _actions(self) -> EventStateStore:
        return EventStateStore(
            self.folder / "actions", "user_id string, item_id string"
        )

    @cached_property
    def _table(self) -> BatchTable:
        return BatchTable(
            self.folder / "table",
            "user_id string, dt string, risk_type string, first_burst_time string",
            aggregate_by_key(
                [*USER_DAY_KEY, "risk_type"], first_burst_time=F.min("first_burst_time")
            ),
        )

    def start(self, messages: DataFrame) -> StreamingQuery:
        return self._start_upserts(get_timely_actions(messages), self._write)

    def _write(self, actions: DataFrame, batch_id: int) -> None:
        new_actions = self._actions.add(actions.distinct(), batch_id)
        window_seconds = self.rule.max_seconds
        nearby_actions = (
            self._actions.near(new_actions, ["user_id"], window_seconds)
            .select(*TIMELY_ACTION_KEY)
            .distinct()
        )
        alerts = (
            assign_time_blocks(
                nearby_actions.groupBy("user_id", "second").count(), window_seconds
            )
            .withColumn(
                "actions",
                trailing_sum("count", block_window(["user_id"]), window_seconds),
            )
            .filter(F.col("actions") >= self.rule.min_actions)
            .groupBy("user_id", format_epoch_day("second").alias("dt"))
            .agg(
                F.lit(BURST_RISK).alias("risk_type"),
                format_epoch_time(F.min("second")).alias("first_burst_time"),
            )
        )
        self._table.write(alerts, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


@dataclass
class CouponSurges(StreamJob):
    """Flags IP addresses where at least ``min_users`` accounts claim coupons in a sliding window.

    A window starts every ``slide`` seconds and lasts ``slides * slide`` seconds.
    """

    min_users: int = 5
    slide: int = 5 * MINUTE
    slides: int = 2

    @cached_property
    def _claims(self) -> EventStateStore:
        return EventStateStore(
            self.folder / "claims", "ip_address string, user_id string"
        )

    @cached_property
    def _table(self) -> BatchTable:
        return BatchTable(
            self.folder / "table",
            "period_start string, ip_address string, users bigint",
            keep_latest_by_key(["period_start", "ip_address"]),
        )

    def start(self, messages: DataFrame) -> StreamingQuery:
        is_claim = (
            is_event_type(COUPON) & is_non_empty("user_id") & is_non_empty("ip_address")
        )
        slide_start = floor_to("second", self.slide).alias("second")
        claims = get_timely_events(messages).filter(is_claim)
        return self._start_upserts(
            claims.select("ip_address", "user_id", slide_start), self._write
        )

    def _write(self, claims: DataFrame, batch_id: int) -> None:
        new_claims = self._claims.add(claims.distinct(), batch_id)
        overlap_seconds = (self.slides - 1) * self.slide
        window_starts = F.sequence(
            F.col("second") - overlap_seconds, "second", F.lit(self.slide)
        )
        surges = (
            self._claims.near(new_claims, ["ip_address"], overlap_seconds)
            .withColumn("start", F.explode(window_starts))
            .groupBy("start", "ip_address")
            .agg(
                F.count_distinct("user_id").alias("users"),
                F.bool_or("new").alias("changed"),
            )
            .filter(F.col("changed") & (F.col("users") >= self.min_users))
        )
        self._table.write(
            surges.withColumn("period_start", format_epoch_time("start")), batch_id
        )

    def read(self) -> DataFrame:
        return self._table.read()


@dataclass
class NetworkSwitchAlerts(StreamJob):
    """Flags logins and payments at most ``within`` seconds after an event on another network.

    A stream-stream self-join would produce every pair of a crawler's events. Instead, each
    micro-batch stores its network events and applies the batch rule to the surrounding time range.
    """

    within: int = SWITCH_SECONDS

    @cached_property
    def _sightings(self) -> EventStateStore:
        return EventStateStore(
            self.folder / "sightings", "user_id string, network string, risky boolean"
        )

    @cached_property
    def _table(self) -> BatchTable:
        return BatchTable(
            self.folder / "table",
            "user_id string, event_time string, network string, other_time string, "
            "other_network string",
            keep_latest_by_key(["user_id", "event_time", "network"]),
        )

    def start(self, messages: DataFrame) -> StreamingQuery:
        network_events = extract_network_events(get_timely_events(messages))
        return self._start_upserts(
            network_events.withColumn("risky", is_event_type(LOGIN, PAY)), self._write
        )

    def _write(self, network_events: DataFrame, batch_id: int) -> None:
        distinct_events = network_events.select(
            "user_id", "second", "network", "risky"
        ).distinct()
        new_events = self._sightings.add(distinct_events, batch_id)
        join_keys = ["user_id", "second", "network"]
        # Only these events' alerts can change, and each needs its own lookback window.
        affected_events = self._sightings.near(
            new_events, ["user_id"], self.within
        ).filter("risky")
        nearby_events = self._sightings.near(new_events, ["user_id"], 2 * self.within)
        alerts = (
            network_switches(nearby_events, ["user_id"], self.within)
            .join(affected_events.select(*join_keys).distinct(), join_keys)
            .withColumn("event_time", format_epoch_time("second"))
            .withColumn("other_time", format_epoch_time("other_second"))
        )
        self._table.write(alerts, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


@dataclass
class BlacklistHits(StreamJob):
    """Reports coupon claims, orders and payments by users with an active alert at message time.

    Each micro-batch reloads the alerts with ``read_alerts`` and filters them to the batch's users
    before any shuffle.
    """

    read_alerts: Callable[[], DataFrame]

    @cached_property
    def _table(self) -> BatchTable:
        return BatchTable(
            self.folder / "table",
            "msg_partition bigint, msg_offset bigint, user_id string, event_type string, "
            "alerts bigint, last_alert_dt string",
        )

    def start(self, messages: DataFrame) -> StreamingQuery:
        events = parse_event_payloads(messages, "msg_value", ["user_id", "event_type"])
        return self._start_upserts(
            events.filter(is_event_type(COUPON, ORDER, PAY)), self._write
        )

    def _write(self, events: DataFrame, batch_id: int) -> None:
        msg_time = F.col("msg_time")
        is_expired = (msg_time >= F.col("valid_to")).eqNullSafe(True)
        is_active = (msg_time >= F.col("valid_from")) & ~is_expired
        with Staged(events) as staged_events:
            users = staged_events.rows.select("user_id").distinct()
            alerts = lookup_join(self.read_alerts(), users, ["user_id"], "semi")
            with Staged(build_listing_periods(alerts)) as periods:
                hits = lookup_join(
                    staged_events.rows, periods.rows, ["user_id"], where=is_active
                )
                self._table.write(hits, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()
