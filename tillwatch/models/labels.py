"""Labels derived from analyst reviews: 1 for fraud, 0 for a legitimate account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import DAY, WEEK_DAYS, floor_to

TRAIN = "train"
HOLDOUT = "holdout"
UNLABELLED = "unlabelled"


def get_latest_labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Return each user's latest review with a non-null ``is_fraud``."""
    latest = F.max(F.struct("reviewed_at", "review_id", "is_fraud")).alias("latest")
    labelled_reviews = reviews.filter(F.col("is_fraud").isNotNull())
    return labelled_reviews.groupBy("user_id").agg(latest).select("user_id", "latest.*")


def get_user_labels(reviews: DataFrame) -> DataFrame:
    """Return each user's latest ``label`` and its ``reviewed_at`` timestamp."""
    return get_latest_labelled_reviews(reviews).selectExpr(
        "user_id", "is_fraud as label", "reviewed_at"
    )


def assign_label_folds(reviews: DataFrame, holdout_days: int = WEEK_DAYS) -> DataFrame:
    """Assign each label a ``fold``, holding out the latest days since models score future data."""
    last_day = reviews.agg(floor_to(F.unix_seconds(F.max("reviewed_at")), DAY)).scalar()
    is_holdout = F.unix_seconds("reviewed_at") >= last_day - (holdout_days - 1) * DAY
    fold = F.when(is_holdout, HOLDOUT).otherwise(TRAIN).alias("fold")
    return get_user_labels(reviews).select("user_id", "label", fold)
