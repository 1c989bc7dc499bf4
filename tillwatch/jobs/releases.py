"""Release accounts from the blacklist once analysts have cleared them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.models.labels import get_latest_labelled_reviews
from tillwatch.schema import ALERT_SCHEMA
from tillwatch.sources.files import Location
from tillwatch.sources.tables import SnapshotTable


class ReviewedAlerts:
    """Alert history partitioned into active and released alerts.

    An alert is released if its user's latest verdict is 'honest' and is no older than the alert.
    Both partitions are published atomically, so every alert is in exactly one. Each refresh
    recomputes them from the unmodified history, so a later fraud verdict reverses a release.
    """

    def __init__(self, folder: Location):
        schema = f"{ALERT_SCHEMA}, review_id bigint, is_fraud int, status string"
        self._table = SnapshotTable(folder, schema, partition_by=["status"])

    def refresh(self, alerts: DataFrame, reviews: DataFrame) -> None:
        """Recompute each alert's status from its user's latest labelled review."""
        is_cleared = (F.col("is_fraud") == 0) & (
            F.col("reviewed_at") >= F.col("check_time")
        )
        status = F.when(is_cleared, "released").otherwise("in_force")
        joined_df = alerts.join(get_latest_labelled_reviews(reviews), "user_id", "left")
        self._table.publish(joined_df.withColumn("status", status))

    def in_force(self) -> DataFrame:
        """Read the active alerts."""
        alerts = self._table.read().filter("status = 'in_force'")
        return alerts.drop("review_id", "is_fraud", "status")

    def released(self) -> DataFrame:
        """Read the released alerts, each with the ``review_id`` that released it."""
        return (
            self._table.read().filter("status = 'released'").drop("is_fraud", "status")
        )

    def standing(self) -> DataFrame:
        """Return each user's latest labelled review, alert counts and whether any alert is active."""
        is_active = F.col("status") == "in_force"
        return (
            self._table.read()
            .groupBy("user_id", "review_id", "is_fraud")
            .agg(
                F.count_if(~is_active).alias("released_alerts"),
                F.count_if(is_active).alias("active_alerts"),
                F.bool_or(is_active).alias("listed"),
            )
        )
