"""Outlier detection for user-day profiles and drift detection for daily activity."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import is_event_type
from tillwatch.functions.times import WEEK_DAYS
from tillwatch.operators.cleaning import get_distinct_action_keys
from tillwatch.operators.staging import Staged
from tillwatch.schema import COUPON, USER_DAY_KEY

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
OUTLIER_THRESHOLD = 18.47

# Inclusive lower bounds of the bins for daily action counts.
ACTIVITY_BANDS = (1, 2, 4, 8, 16, 32)

# Correlation matrix eigenvalues below this are rounding noise and are treated as zero.
_SINGULARITY_TOLERANCE = 1e-10


def _compute_whitening_matrix(covariance: np.ndarray) -> np.ndarray | None:
    """Return the whitening matrix for centred data, or None if the covariance is singular."""
    stddevs = np.sqrt(np.diag(covariance))
    if (
        np.linalg.eigvalsh(covariance / np.outer(stddevs, stddevs))[0]
        < _SINGULARITY_TOLERANCE
    ):
        return None
    return np.linalg.inv(np.linalg.cholesky(covariance))


def score_profile_outliers(
    clean_df: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Score user-days by squared Mahalanobis distance from the mean of log-transformed counts.

    Moments are computed while the profiles are written. Scores are null if the covariance is
    singular, because the distance is then undefined.
    """
    counts = {
        "actions": F.count("*"),
        "addresses": F.count_distinct("ip_address"),
        "devices": F.count_distinct("device_id"),
        "coupons": F.count_if(is_event_type(COUPON)),
    }
    profiles = Staged(
        clean_df.groupBy(*USER_DAY_KEY).agg(
            *(F.log1p(n).alias(name) for name, n in counts.items())
        ),
        means=F.array(*map(F.avg, counts)),
        covariance=F.array(
            *(F.covar_pop(row, column) for row in counts for column in counts)
        ),
        # Merging moments across tasks can give a constant feature a tiny nonzero variance.
        varying=F.array(*(F.min(name) < F.max(name) for name in counts)),
    )
    covariance = np.array(profiles.totals["covariance"], dtype=float).reshape(
        len(counts), -1
    )
    whitening = (
        _compute_whitening_matrix(covariance)
        if all(profiles.totals["varying"])
        else None
    )
    score = F.lit(None).cast("double")
    if whitening is not None:
        means = profiles.totals["means"]
        centred = [F.col(name) - mean for name, mean in zip(counts, means, strict=True)]
        whitened = (
            sum(x * w for x, w in zip(centred, row, strict=True))
            for row in whitening.tolist()
        )
        score = sum(F.pow(component, 2) for component in whitened)
    scored = profiles.rows.select("dt", "user_id", score.alias("outlier_score"))
    return scored.withColumn(
        "is_outlier", (F.col("outlier_score") > threshold).eqNullSafe(True)
    )


def compute_activity_drift(
    raw_df: DataFrame, bins: Sequence[int] = ACTIVITY_BANDS
) -> DataFrame:
    """Compute the population stability index (PSI) of daily activity against the log's first week.

    A rising PSI indicates that rule thresholds and models were fitted on a different population.
    """
    bin_index = sum(
        (F.col("count") >= lower_bound).cast("int") for lower_bound in bins[1:]
    )

    def count_daily_actions(date_filter: Column) -> DataFrame:
        return (
            get_distinct_action_keys(raw_df.filter(date_filter))
            .groupBy(*USER_DAY_KEY)
            .count()
        )

    shares = F.array(
        *(
            (F.count_if(bin_index == n) + 1) / (F.count("*") + len(bins))
            for n in range(len(bins))
        )
    )
    baseline_end = raw_df.agg(
        F.date_add(F.min("dt").cast("date"), WEEK_DAYS).cast("string")
    ).first()[0]
    is_baseline = F.col("dt") < F.lit(baseline_end)
    baseline = count_daily_actions(is_baseline).agg(shares).scalar()
    daily_shares = (
        count_daily_actions(~is_baseline)
        .groupBy("dt")
        .agg(F.count("*"), shares)
        .toDF("dt", "users", "now")
    )
    terms = F.zip_with(
        "now",
        "then",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    drift = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    return daily_shares.withColumn("then", baseline).select(
        "dt", "users", drift.alias("drift")
    )
