"""Test the models on holdout accuracy, brute-force reference results and degenerate input."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    alert,
    row_multiset,
    make_clicks,
    event,
    timestamp_at,
    override_spark_conf,
)
from tillwatch.functions.times import DAY, HOUR
from tillwatch.models import fraud, lookalikes
from tillwatch.models.forecast import forecast_last_week
from tillwatch.models.outliers import score_profile_outliers
from tillwatch.models.segments import cluster_users
from tillwatch.operators.cleaning import drop_null_users
from tillwatch.operators.traffic import topic_events
from tillwatch.plans import learning, learning_sql, streams, streams_sql, traffic_sql
from tillwatch.schema import USER_DAY_KEY
from tillwatch.sources.topic import TopicReplay
from tillwatch.streaming.scores import LiveScores


def area_under_curve(scores: pd.DataFrame) -> float:
    positives, negatives = (
        scores.fraud_score[scores.label == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_classifier_meets_holdout_auc_threshold(sample):
    scores = sample.run(learning.fraud_classifier)
    sample.assert_equal(scores.drop("fraud_score"), learning_sql.USER_FOLDS)
    scores = scores.toPandas()
    assert scores.fraud_score.between(0, 1).all()
    assert area_under_curve(scores[scores.fold == "holdout"]) >= 0.75


def test_holdout_labels_do_not_leak_into_scores(odd, folder):
    log = odd.read("behavior_log")
    reviews = odd.read("case_reviews")
    holdout_users = [
        user for user, _, fold in odd.rows(learning_sql.USER_FOLDS) if fold == "holdout"
    ]
    flip_mask = F.col("user_id").isin(holdout_users).cast("int")
    flipped_reviews = reviews.withColumn(
        "is_fraud", F.col("is_fraud").bitwiseXOR(flip_mask)
    )
    before, after = (
        row_multiset(fraud.score_accounts(log, labels, folder / name).drop("label"))
        for name, labels in (("before", reviews), ("after", flipped_reviews))
    )
    assert before == after
    aucs = [
        (folder / name / "holdout.json").read_note()["auc"]
        for name in ("before", "after")
    ]
    assert sum(aucs) == pytest.approx(1)


def test_single_class_training_set_gives_neutral_scores(make_tables):
    reviews = [
        {
            "review_id": n,
            "user_id": user,
            "reviewed_at": timestamp_at(n * 9 * DAY),
            "is_fraud": n,
        }
        for n, user in enumerate("ab")
    ]
    tables = make_tables(
        behavior_log=[event(user) for user in "abc"], case_reviews=reviews
    )
    expected = [
        ("a", 0, "train", 0.5),
        ("b", 1, "holdout", 0.5),
        ("c", None, "unlabelled", 0.5),
    ]
    assert row_multiset(tables.run(learning.fraud_classifier)) == row_multiset(expected)


def test_streaming_scores_meet_holdout_auc_threshold(sample):
    scores = sample.run(streams.stream_model_scoring)
    actions_sql = f"SELECT dt, user_id, total_actions AS actions FROM ({streams_sql.LIVE_PROFILES})"
    sample.assert_equal(scores.drop("fraud_score"), actions_sql)
    scores = scores.toPandas().merge(sample.frame(learning_sql.USER_FOLDS))
    assert area_under_curve(scores[scores.fold == "holdout"]) >= 0.65


def test_streaming_scores_match_daily_batch_scores(odd, folder):
    fraud.train_daily_model(
        odd.read("behavior_log"), odd.read("case_reviews"), folder / "model"
    )
    job = LiveScores(folder, fraud.FraudModel.load(folder / "model"))
    with TopicReplay(odd.read("topic_messages")) as replay:
        replay.feed(job.start)
    daily_features = fraud.build_daily_features(
        drop_null_users(topic_events(odd.read("topic_messages")))
    )
    assert row_multiset(
        job.read().select(*USER_DAY_KEY, "fraud_score")
    ) == row_multiset(job.model.score(daily_features))


def test_loading_missing_model_raises(folder):
    with pytest.raises(FileNotFoundError):
        fraud.FraudModel.load(folder)


@pytest.mark.parametrize("dataset", ["odd", "sample"])
def test_segments_have_low_within_cluster_variance(request, dataset):
    tables = request.getfixturevalue(dataset)
    expected = tables.frame(learning_sql.BEHAVIOUR_POINTS)
    users = expected.merge(tables.run(learning.behavior_segments).toPandas())
    assert len(users) == len(expected)
    assert set(users.segment) == set(range(6))
    features = users[["volume", "addresses", "coupons", "orders"]]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(users.segment).mean().to_numpy()
    squared_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert squared_distances[users.index, users.segment].sum() <= 0.6 * features.size


def test_users_with_identical_features_share_segment(make_log):
    log = make_log(
        make_clicks("a", 0) + make_clicks("b", 0) + make_clicks("c", 0, 1, 2)
    )
    assert row_multiset(cluster_users(log)) == row_multiset(
        [("a", 1, 0), ("b", 1, 0), ("c", 3, 1)]
    )


def test_outlier_scores_match_squared_mahalanobis_distances(odd):
    expected = odd.frame(learning_sql.DAILY_COUNTS)
    user_days = expected.merge(odd.run(learning.profile_outliers).toPandas())
    assert len(user_days) == len(expected)
    features = np.log1p(
        user_days[["actions", "addresses", "devices", "coupons"]].to_numpy()
    )
    centred = features - features.mean(axis=0)
    scores = (centred @ np.linalg.inv(np.cov(features.T, ddof=0)) * centred).sum(axis=1)
    assert user_days.outlier_score.to_numpy() == pytest.approx(scores)
    assert (user_days.is_outlier == (scores > 18.47)).all()


def test_outlier_scores_are_null_with_constant_feature(make_log):
    log = make_log(
        [row for n in range(1, 9) for row in make_clicks(f"u{n}", *range(n))]
    )
    assert set(
        row_multiset(score_profile_outliers(log).select("outlier_score", "is_outlier"))
    ) == {(None, False)}


@pytest.mark.parametrize("users", [97, 211, 323, 500, 1009])
def test_outlier_scores_are_null_with_single_constant_nonzero_feature(
    spark, make_log, users
):
    log = make_log(
        [
            event(
                f"u{n}",
                k,
                "get_coupon" if k < n % 3 else "pay",
                device_id=f"d{k % (1 + n % 4)}",
            )
            for n in range(users)
            for k in range(3 + n % 7)
        ]
    )
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        actual = score_profile_outliers(log).select("outlier_score", "is_outlier")
    assert row_multiset(actual) == {(None, False): users}


def test_forecast_is_no_worse_than_seasonal_naive_baseline(sample):
    forecasts = sample.run(learning.traffic_forecast).toPandas()
    counts = (
        sample.frame(traffic_sql.HOURLY_RATES)
        .set_index(["hour_start", "event_type"])
        .events
    )

    def get_lagged_counts(lag_days: int) -> np.ndarray:
        hours = (
            pd.to_datetime(forecasts.hour_start) - pd.Timedelta(days=lag_days)
        ).astype(str)
        return np.array(
            [
                counts.get(key, 0)
                for key in zip(hours, forecasts.event_type, strict=True)
            ]
        )

    assert len(forecasts) == 672
    assert (forecasts.actual == get_lagged_counts(0)).all()
    assert (
        abs(forecasts.forecast - forecasts.actual).mean()
        <= abs(get_lagged_counts(7) - forecasts.actual).mean()
    )


def test_forecast_ignores_one_off_spike_and_holdout_data(make_log):
    logins_by_day = {10: 90, **dict.fromkeys(range(14, 21), 40)}
    days = (day for day in range(21) for _ in range(logins_by_day.get(day, 3)))
    forecasts = forecast_last_week(
        make_log([event("a", day * DAY + HOUR, "login") for day in days])
    )
    assert row_multiset(forecasts.select("actual", "forecast")) == {
        (40, 3.0): 7,
        (0, 0.0): 665,
    }


def test_lookalikes_belong_to_same_group_as_blacklisted_account(make_tables):
    rng = np.random.default_rng(0)
    log = [
        event(f"{group}{n}", item=item)
        for group in "abcdef"
        for n in range(8)
        for item in ["bestseller", "", None, *(f"{group}{k}" for k in rng.choice(9, 6))]
    ]
    alerts = [alert(user) for user in ("a0", "a1", "d0", "closed")]
    actual = make_tables(behavior_log=log, alert_history=alerts).run(
        learning.lookalike_accounts
    )
    actual = actual.toPandas()
    ranks_by_user = actual.groupby("listed_user_id").place.agg(sorted).to_dict()
    assert ranks_by_user == dict.fromkeys(["a0", "a1", "d0"], [1, 2, 3, 4, 5])
    assert (actual.listed_user_id.str[0] == actual.lookalike_user_id.str[0]).all()
    assert not actual.lookalike_user_id.isin(ranks_by_user).any()


@pytest.mark.parametrize(
    ("accounts", "block"),
    [
        (1_000, lookalikes.BLOCK_ACCOUNTS),
        (30_000, lookalikes.BLOCK_ACCOUNTS),
        (2_000, 30),
    ],
)
def test_vector_search_matches_brute_force(spark, monkeypatch, accounts, block):
    monkeypatch.setattr(lookalikes, "BLOCK_ACCOUNTS", block)
    rng = np.random.default_rng(0)
    noise = rng.choice([0.2, 1, 5], (accounts, 1)) * rng.normal(size=(accounts, 64))
    points = rng.normal(size=(40, 64))[rng.integers(40, size=accounts)] + noise
    points[::3] = points[0]
    points = (127 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(int)
    users = [f"u{n:05}" for n in range(len(points))]
    num_blacklisted = 60
    rows = list(zip(users, points.tolist(), strict=True))
    vectors = spark.createDataFrame(rows, "user_id string, vector array<tinyint>")
    alerts = vectors.where(F.col("user_id") < users[num_blacklisted])
    actual = lookalikes.find_nearest_unlisted(vectors, alerts)

    similarity = (
        points[:num_blacklisted]
        @ points[num_blacklisted:].T
        / np.linalg.norm(points[num_blacklisted:], axis=1)
    )
    nearest = np.argsort(-similarity, kind="stable")[:, :5] + num_blacklisted
    expected = row_multiset(
        (users[n], users[neighbour])
        for n in range(num_blacklisted)
        for neighbour in nearest[n]
    )
    assert (
        row_multiset(actual.select("listed_user_id", "lookalike_user_id")) == expected
    )


def test_blacklisted_vectors_are_replicated_per_cell_group_not_per_cell(
    spark, monkeypatch
):
    original_in_blocks = lookalikes._in_blocks
    replica_counts = []

    def spy_in_blocks(df):
        replica_counts.append(df.where("listed").count())
        return original_in_blocks(df)

    monkeypatch.setattr(lookalikes, "_in_blocks", spy_in_blocks)
    # The vectors are unclustered, so the bounds cannot prune any of the roughly 45 cells.
    points = np.random.default_rng(0).integers(-25, 26, (2_000, 64))
    num_blacklisted = 50
    rows = [(f"u{n:04}", point) for n, point in enumerate(points.tolist())]
    vectors = spark.createDataFrame(rows, "user_id string, vector array<tinyint>")
    actual = lookalikes.find_nearest_unlisted(
        vectors, vectors.where(F.col("user_id") < rows[num_blacklisted][0])
    )
    assert actual.count() == 5 * num_blacklisted
    assert max(replica_counts) <= 4 * num_blacklisted


def test_unit_vectors_aggregate_across_arrow_batches(spark):
    rng = np.random.default_rng(0)
    keys = np.repeat(list("abcd"), [1, 30, 2, 7])
    weights = rng.random(40)
    points = rng.normal(size=(40, 64)).astype("f4")
    rows = list(zip(keys.tolist(), weights.tolist(), points.tolist(), strict=True))
    rows = spark.createDataFrame(rows, "key string, weight double, vector array<float>")
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        actual = lookalikes._aggregate_unit_vectors(rows, "key", "vector").collect()
    assert sorted(key for key, _ in actual) == list("abcd")
    for key, vector in actual:
        weighted_sum = weights[keys == key] @ points[keys == key]
        assert np.allclose(
            vector, weighted_sum / np.linalg.norm(weighted_sum), atol=1e-7
        )
