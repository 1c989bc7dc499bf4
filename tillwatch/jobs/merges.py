"""Tables maintained by incremental merges rather than full rebuilds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.days import validate_days
from tillwatch.functions.columns import zero_if_null
from tillwatch.graph.rings import find_connected_users
from tillwatch.operators.cleaning import (
    compute_clean_upserts,
    clean_events,
    exclude_matching_actions,
)
from tillwatch.operators.devices import get_user_device_pairs
from tillwatch.operators.joins import hot_key_join, lookup_join
from tillwatch.operators.staging import Staged
from tillwatch.sources.batch_table import BatchTable, aggregate_by_key
from tillwatch.sources.files import Location
from tillwatch.sources.tables import DayPartitionedTable


def merge_late_events(clean: DayPartitionedTable, late_events: DataFrame) -> DataFrame:
    """Upsert raw events into the clean table and return the rows that were inserted or updated.

    Reads only the partitions that have late events and rewrites only those that change.
    """
    incoming = Staged(late_events, days=F.collect_set("dt"))
    existing_df = clean.read(incoming.totals["days"])
    upserts = Staged(
        compute_clean_upserts(existing_df, incoming.rows), days=F.collect_set("dt")
    )
    incoming.discard()
    days = upserts.totals["days"]
    if days:
        unchanged_df = exclude_matching_actions(clean.read(days), upserts.rows)
        clean.replace(unchanged_df.unionByName(upserts.rows.drop("merge_action")), days)
    return upserts.rows


class LifetimeProfiles:
    """One profile per user, aggregated over all merged days.

    Each merge writes deltas only for the users in its batch, which are aggregated with the stored
    metrics. A separate table holds each user's IP addresses, partitioned by the day that added
    them, to keep the distinct count exact. A day is considered merged once it is recorded in the
    profile table's metadata.
    """

    def __init__(self, folder: Location):
        count_cols = ("active_days", "total_actions", "unique_ip_count")
        self._figures = {
            "first_dt": F.min("first_dt"),
            "last_dt": F.max("last_dt"),
            **{name: zero_if_null(F.sum(name)) for name in count_cols},
        }
        self._profiles = BatchTable(
            folder / "profiles",
            "user_id string, first_dt string, last_dt string, active_days bigint, "
            "total_actions bigint, unique_ip_count bigint",
            aggregate_by_key(["user_id"], **self._figures),
        )
        self._addresses = DayPartitionedTable(
            folder / "addresses", "user_id string, ip_address string, dt string"
        )

    def read(self) -> DataFrame:
        """Read the current profiles."""
        return self._profiles.read()

    def merge(self, raw: DataFrame, days: Sequence[str]) -> list[str]:
        """Merge and return the unmerged ``days``. Days must be complete but may be out of order."""
        metadata = self._profiles.note()
        merged_days = metadata["totals"].get("days", [])
        days = [day for day in validate_days(days) if day not in merged_days]
        if not days:
            return days
        clean_df = clean_events(raw.filter(F.col("dt").isin(days)))
        action_counts = Staged(clean_df.groupBy("user_id", "ip_address", "dt").count())
        join_keys = ["user_id", "ip_address"]
        user_ips = (
            action_counts.rows.dropna().groupBy(*join_keys).agg(F.min("dt").alias("dt"))
        )
        self._addresses.replace(
            user_ips.join(self._addresses.read(merged_days), join_keys, "anti"), days
        )

        daily_df = action_counts.rows.groupBy(
            "user_id", F.col("dt").alias("first_dt")
        ).agg(F.sum("count").alias("total_actions"))
        daily_df = daily_df.withColumns(
            {"last_dt": F.col("first_dt"), "active_days": F.lit(1)}
        )
        new_ips = self._addresses.read(days).select(
            "user_id", F.lit(1).alias("unique_ip_count")
        )
        by_user = daily_df.unionByName(new_ips, True).groupBy("user_id")
        deltas = by_user.agg(
            *(expr.alias(name) for name, expr in self._figures.items())
        )
        with action_counts:
            self._profiles.write(
                deltas, metadata["batch_id"] + 1, days=F.lit(sorted(merged_days + days))
            )
        return days


class Blacklist:
    """One row per user who has ever had an alert. Users are never removed.

    Each row stores the user's distinct alert dates, so merging the same alerts is idempotent.
    Each merge writes only the users in its batch.
    """

    def __init__(self, folder: Location):
        self._table = BatchTable(
            folder,
            "user_id string, days array<string>, in_history boolean, in_merges boolean",
            aggregate_by_key(
                ["user_id"],
                days=F.array_distinct(F.flatten(F.collect_list("days"))),
                in_history=F.bool_or("in_history"),
                in_merges=F.bool_or("in_merges"),
            ),
        )

    def load_history(self, alerts: DataFrame) -> None:
        """Backfill alerts that predate the blacklist."""
        self._upsert(alerts, history=True)

    def merge(self, alerts: DataFrame) -> None:
        """Upsert new alerts, given as rows with ``user_id`` and ``dt``."""
        self._upsert(alerts, history=False)

    def read(self) -> DataFrame:
        """Read each user's alert date range, alert day count and new/repeat/dormant status."""
        status = F.when(~F.col("in_history"), "new").when(F.col("in_merges"), "repeat")
        return self._table.read().select(
            "user_id",
            F.array_min("days").alias("first_dt"),
            F.array_max("days").alias("last_dt"),
            F.size("days").cast("bigint").alias("alert_days"),
            status.otherwise("dormant").alias("status"),
        )

    def _upsert(self, alerts: DataFrame, history: bool) -> None:
        users = alerts.groupBy("user_id").agg(F.collect_set("dt").alias("days"))
        users = users.withColumns(
            {"in_history": F.lit(history), "in_merges": F.lit(not history)}
        )
        self._table.write(users, self._table.note()["batch_id"] + 1)


class RingTable:
    """Ring membership of every known user and device. A ring's ID is its smallest user ID.

    Each user or device is written once, with its ring's ID at that time as its ``label``. When
    rings merge, only the new label-to-``ring_id`` mappings are written. A merge contracts each
    stored ring to a single node, so the connected components search runs only on the new edges.
    """

    def __init__(self, folder: Location):
        self._table = BatchTable(
            folder, "user_id string, device_id string, label string, ring_id string"
        )

    def _members(self, key: str) -> DataFrame:
        return (
            self._table.history()
            .filter(F.col(key).isNotNull())
            .select(key, "label", "batch_id")
        )

    def _names(self, batch_id: int) -> DataFrame:
        """Return the ``ring_id`` of each superseded label as of the given batch."""
        remaps = self._table.history().filter(
            f"ring_id is not null and batch_id <= {batch_id}"
        )
        return remaps.groupBy("label").agg(F.min("ring_id").alias("ring_id"))

    def _named(
        self, members: DataFrame, batch_id: int, ring_col: str = "ring_id"
    ) -> DataFrame:
        joined_df = lookup_join(
            members, self._names(batch_id).toDF("label", ring_col), ["label"], "left"
        )
        return joined_df.withColumn(ring_col, F.coalesce(ring_col, "label"))

    def read(self) -> DataFrame:
        """Read the current ring ID of each linked user."""
        users = self._named(self._members("user_id"), self._table.note()["batch_id"])
        return users.select("user_id", "ring_id")

    def changes(self) -> DataFrame:
        """Return users whose ring ID the latest merge set or changed, with the new ring size."""
        latest_batch = self._table.note()["batch_id"]
        users = self._named(
            self._named(self._members("user_id"), latest_batch - 1, "before"),
            latest_batch,
        )
        previous_ring_id = F.when(F.col("batch_id") < latest_batch, F.col("before"))
        is_changed = ~F.col("ring_id").eqNullSafe(previous_ring_id)
        ring_sizes = users.groupBy("ring_id").agg(
            F.count("*").alias("ring_users"), F.bool_or(is_changed).alias("changed")
        )
        ring_sizes = Staged(ring_sizes.filter("changed")).rows
        return lookup_join(users.filter(is_changed), ring_sizes, ["ring_id"]).select(
            "user_id",
            previous_ring_id.alias("previous_ring_id"),
            "ring_id",
            "ring_users",
        )

    def _placed(self, edges: Staged, batch_id: int) -> Staged:
        """Add the stored ``user_ring`` and ``device_ring`` to each edge (null for new members)."""
        df = edges.rows
        for key, ring_col in {
            "user_id": "user_ring",
            "device_id": "device_ring",
        }.items():
            matched_members = self._members(key).join(
                edges.rows.select(key).distinct(), key, "semi"
            )
            ring_lookup = self._named(matched_members, batch_id, ring_col).select(
                key, ring_col
            )
            df = hot_key_join(df, ring_lookup, key, edges.hot_keys(key), "left")
        return edges.succeeded_by(
            df.withColumn("label", F.coalesce("user_ring", "user_id"))
        )

    def merge(self, raw: DataFrame, days: Sequence[str]) -> list[str]:
        """Merge user-device edges from new ``days`` and return those days. Days must be complete."""
        metadata = self._table.note()
        merged_days = metadata["totals"].get("days", [])
        days = [day for day in validate_days(days) if day not in merged_days]
        if not days:
            return days
        edges = Staged(get_user_device_pairs(raw.filter(F.col("dt").isin(days))))
        edges = self._placed(edges, metadata["batch_id"])

        endpoints = F.explode(F.array("label", "device_ring")).alias("user_id")
        contracted_edges = Staged(
            edges.rows.select(endpoints, "device_id").dropna().distinct()
        )
        components = find_connected_users(contracted_edges)
        ring_ids = components.rows.groupBy("root").agg(
            F.min("user_id").alias("ring_id")
        )
        remaps = components.join(ring_ids, "root").filter("user_id != ring_id")
        remaps = components.succeeded_by(
            remaps.select(F.col("user_id").alias("label"), "ring_id")
        )

        def get_new_members(key: str, ring_col: str) -> DataFrame:
            unmatched_df = edges.rows.filter(F.col(ring_col).isNull())
            return unmatched_df.groupBy(key).agg(F.min("label").alias("label"))

        prior_remaps = self._names(metadata["batch_id"]).toDF("older", "label")
        transitive_remaps = lookup_join(prior_remaps, remaps.rows, ["label"]).select(
            "older", "ring_id"
        )
        batch_df = (
            remaps.rows.union(transitive_remaps)
            .unionByName(get_new_members("user_id", "user_ring"), True)
            .unionByName(get_new_members("device_id", "device_ring"), True)
        )
        with edges, contracted_edges, remaps:
            self._table.write(
                batch_df,
                metadata["batch_id"] + 1,
                days=F.lit(sorted(merged_days + days)),
            )
        return days
