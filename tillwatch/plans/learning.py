"""Machine learning queries based on the behaviour log and analyst labels."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models import forecast, fraud, lookalikes, outliers, scorecard, segments
from tillwatch.models.labels import get_user_labels
from tillwatch.operators.cleaning import clean_events
from tillwatch.sources.inputs import read_input
from tillwatch.sources.scratch import ScratchFolder


def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fraud classifier, score every account, and log evaluation metrics.

    The last week's labels are held out, so the model is evaluated on cases more recent than its
    training data.
    """
    return fraud.score_accounts(
        read_input(spark, data_dir, "behavior_log"),
        read_input(spark, data_dir, "case_reviews"),
        ScratchFolder(spark, "fraud-classifier"),
    )


def scorecard_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scorecard bins and the weight of evidence (WoE) of each.

    Labelled users are split into five bins for each of the action, coupon claim and IP counts.
    Positive WoE is an interpretable indicator of abuse.
    """
    events = clean_events(read_input(spark, data_dir, "behavior_log"))
    return scorecard.build_scorecard_bins(
        events, get_user_labels(read_input(spark, data_dir, "case_reviews"))
    )


def behavior_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into six behaviour segments.

    Separates coupon abusers and bots from ordinary shoppers without requiring labels.
    """
    return segments.cluster_users(
        clean_events(read_input(spark, data_dir, "behavior_log"))
    )


def profile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user-day by its deviation from the typical daily profile.

    Scoring is unsupervised, so it can surface abuse patterns that no rule covers yet.
    """
    return outliers.score_profile_outliers(
        clean_events(read_input(spark, data_dir, "behavior_log"))
    )


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in user activity against the first week's baseline.

    Returns one row per day after the baseline. Sustained drift means that thresholds and models
    should be refitted.
    """
    return outliers.compute_activity_drift(read_input(spark, data_dir, "behavior_log"))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week's hourly traffic for the monitored event types from earlier weeks.

    Each row includes the actual count, to assess whether the forecast is accurate enough for
    monitoring.
    """
    return forecast.forecast_last_week(read_input(spark, data_dir, "behavior_log"))


def lookalike_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each blacklisted account's five nearest non-blacklisted neighbours by item similarity.

    Blacklisted users tend to return with new accounts and target the same offers.
    """
    embeddings = lookalikes.build_account_embeddings(
        read_input(spark, data_dir, "behavior_log")
    )
    return lookalikes.find_nearest_unlisted(
        embeddings, read_input(spark, data_dir, "alert_history")
    )
