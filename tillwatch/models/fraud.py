"""A fraud classifier trained on behavioural features and analyst labels."""

import logging

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import is_event_type, zero_if_null
from tillwatch.models.labels import HOLDOUT, TRAIN, UNLABELLED, assign_label_folds
from tillwatch.operators.cleaning import drop_null_users
from tillwatch.operators.devices import get_user_device_pairs
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.staging import Staged
from tillwatch.schema import EVENT_TYPES, USER_DAY_KEY
from tillwatch.session import get_shuffle_partitions
from tillwatch.sources.files import Location
from tillwatch.sources.tables import SnapshotTable

log = logging.getLogger(__name__)

FALLBACK_SCORE = 0.5
SCORE_SCHEMA = "user_id string, label int, fold string, fraud_score double"


def behaviour_features() -> Column:
    """Aggregate events into a ``features`` array of volume, type shares, cardinality and rate.

    Each feature uses counts or fixed-size sketches, so it is order-independent and can be
    maintained as streaming state.
    """
    event_count = F.count("*")

    def approx_distinct(column: Column | str) -> Column:
        return F.approx_count_distinct(column, rsd=0.1)

    return F.array(
        event_count,
        *(
            F.count_if(is_event_type(event_type)) / event_count
            for event_type in EVENT_TYPES
        ),
        approx_distinct("ip_address"),
        approx_distinct("device_id"),
        approx_distinct("item_id") / event_count,
        approx_distinct("event_time") / event_count,
        approx_distinct(F.substring_index("event_time", ":", 2)) / event_count,
    ).alias("features")


def build_daily_features(events: DataFrame) -> DataFrame:
    """Compute :func:`behaviour_features` per user-day from batch or streaming raw events."""
    return events.groupBy(*USER_DAY_KEY).agg(behaviour_features())


def build_account_features(raw_df: DataFrame) -> DataFrame:
    """Compute each user's all-time behaviour features and maximum accounts per device."""
    user_devices = Staged(get_user_device_pairs(raw_df))
    account_counts = user_devices.join(
        user_devices.rows.groupBy("device_id").count(), "device_id"
    )
    max_account_counts = account_counts.groupBy("user_id").agg(
        F.max("count").alias("crowd")
    )
    behaviour = (
        drop_null_users(raw_df).distinct().groupBy("user_id").agg(behaviour_features())
    )
    accounts = behaviour.join(max_account_counts, "user_id", "left")
    features = F.array_append("features", zero_if_null("crowd").cast("double"))
    return accounts.select("user_id", features.alias("features"))


class FraudModel:
    """A random forest classifier over a ``features`` array.

    With fewer than two training classes, it stays unfitted and always returns FALLBACK_SCORE.
    """

    def __init__(self, forest: RandomForestClassificationModel | None):
        self._forest = forest

    @classmethod
    def fit(
        cls, train_df: DataFrame, num_trees: int = 40, max_depth: int = 5, seed: int = 0
    ):
        """Fit on a materialized DataFrame with ``user_id``, ``features`` and ``label``."""
        if train_df.select("label").distinct().count() < 2:
            return cls(None)
        # The forest samples rows by position, so a deterministic order makes it reproducible.
        sorted_df = train_df.repartition(
            get_shuffle_partitions(train_df.sparkSession), "user_id"
        )
        sorted_df = sorted_df.sortWithinPartitions("user_id", "features")
        forest = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=seed
        )
        return cls(
            forest.fit(sorted_df.withColumn("features", array_to_vector("features")))
        )

    def save(self, model_dir: Location) -> None:
        """Save the model to a directory that does not already contain one."""
        if self._forest:
            self._forest.save((model_dir / "forest").uri)
        (model_dir / "model.json").write_note({"fitted": self._forest is not None})

    @classmethod
    def load(cls, model_dir: Location):
        """Load a model written by a completed call to :meth:`save`."""
        metadata = (model_dir / "model.json").read_note()
        if metadata is None:
            raise FileNotFoundError(f"no model in {model_dir.uri}")
        path = (model_dir / "forest").uri
        return cls(
            RandomForestClassificationModel.load(path) if metadata["fitted"] else None
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with a ``fraud_score`` from 0 to 1."""
        other_cols = df.drop("features").columns
        if self._forest is None:
            return df.select(*other_cols, F.lit(FALLBACK_SCORE).alias("fraud_score"))
        scored = self._forest.transform(
            df.withColumn("features", array_to_vector("features"))
        )
        return scored.select(
            *other_cols, vector_to_array("probability")[1].alias("fraud_score")
        )


def evaluate_holdout(scores: DataFrame) -> dict:
    """Return holdout user counts per label and ROC ``auc`` (None unless both labels occur)."""
    holdout = scores.filter(F.col("fold") == HOLDOUT)
    label_counts = dict(holdout.groupBy("label").count().collect())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="fraud_score")
    auc = evaluator.evaluate(holdout) if len(label_counts) == 2 else None
    return {
        "abusive": label_counts.get(1, 0),
        "honest": label_counts.get(0, 0),
        "auc": auc,
    }


def score_accounts(
    raw_df: DataFrame, reviews: DataFrame, output_dir: Location
) -> DataFrame:
    """Fit a model on the training fold and score every account with it.

    The model, scores table and holdout metrics are written to ``output_dir``, which must be new.
    Scoring uses the reloaded model to verify that the saved copy works.
    """
    accounts = build_account_features(raw_df).join(
        assign_label_folds(reviews), "user_id", "left"
    )
    accounts = Staged(accounts.fillna({"fold": UNLABELLED}))
    FraudModel.fit(accounts.rows.filter(F.col("fold") == TRAIN)).save(
        output_dir / "model"
    )
    scores = SnapshotTable(output_dir / "scores", SCORE_SCHEMA)
    scores.publish(FraudModel.load(output_dir / "model").score(accounts.rows))
    accounts.discard()
    metrics = evaluate_holdout(scores.read())
    (output_dir / "holdout.json").write_note(metrics)
    log.info("holdout quality: %s", metrics)
    return scores.read()


def train_daily_model(
    raw_df: DataFrame, reviews: DataFrame, model_dir: Location
) -> None:
    """Fit and save a user-day model using the daily features of users in the training fold."""
    with Staged(assign_label_folds(reviews).filter(F.col("fold") == TRAIN)) as labels:
        events = lookup_join(raw_df, labels.rows.select("user_id"), ["user_id"], "semi")
        with Staged(
            build_daily_features(events).join(labels.rows, "user_id")
        ) as daily_features:
            FraudModel.fit(daily_features.rows).save(model_dir)
