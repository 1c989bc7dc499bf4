"""Feature binning and weight of evidence (WoE) for a fraud scorecard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import is_event_type
from tillwatch.operators.sizing import rebalance_by_keys
from tillwatch.schema import COUPON


def build_scorecard_bins(
    clean_df: DataFrame, labels: DataFrame, num_bins: int = 5
) -> DataFrame:
    """Split each feature into roughly equal-frequency bins of labelled users and compute WoE.

    Equal values share a bin. Users are ranked using a histogram of their counts, which has fewer
    than sqrt(2 * n) entries for a log of n rows.
    """
    per_user = rebalance_by_keys(clean_df, "user_id").groupBy("user_id")
    user_features = per_user.agg(
        F.count("*").alias("actions"),
        F.count_if(is_event_type(COUPON)).alias("coupon_claims"),
        F.count_distinct("ip_address").alias("addresses"),
    )
    histogram = (
        user_features.join(labels, "user_id")
        .unpivot("label", user_features.columns[1:], "feature", "value")
        .groupBy("feature", "value")
        .agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good"))
    )
    feature_window = Window.partitionBy("feature")
    user_count = F.col("bad") + F.col("good")
    preceding_count = (
        F.sum(user_count).over(feature_window.orderBy("value")) - user_count
    )
    bin_index = 1 + F.floor(
        num_bins * preceding_count / F.sum(user_count).over(feature_window)
    )
    bins = (
        histogram.withColumn("band", bin_index.cast("int"))
        .groupBy("feature", "band")
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("bad").alias("bad"),
            F.sum("good").alias("good"),
        )
    )
    bad_share, good_share = (
        (F.col(name) + 0.5) / (F.sum(name).over(feature_window) + 0.5)
        for name in ("bad", "good")
    )
    return bins.withColumn("evidence", F.log(bad_share / good_share))
