"""Score documents for toxicity with a text CNN and filter them by per-language thresholds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import quoted_col, zero_if_null, sum_if
from tillwatch.llm.minhash import ShingleSets
from tillwatch.llm.text_cnn import CnnSettings, TextCnn
from tillwatch.llm.workers import release_memory, make_text_udf
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.staging import Staged

# Per-row overhead added to a text's byte length when counting it against the sample size limit.
_ROW_BYTES = 64

# Thresholds are multiples of 0.01.
_STEPS = 100


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for model training and threshold calibration.

    The model is trained on a random sample of at most ``sample_bytes`` each of toxic and clean
    text. The remaining labelled rows, at least ``calibration_share`` of the total, are held out to
    calibrate the thresholds. A language with fewer than ``min_examples`` held-out rows of either
    class uses ``default_threshold``.
    """

    sample_bytes: int = 12 * 2**20
    calibration_share: float = 0.15
    min_examples: int = 20
    default_threshold: float = 0.7
    network: CnnSettings = CnnSettings()


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash, which near-duplicates are very likely to share."""
    shingles = ShingleSets.of(texts, 5)
    min_hashes = np.append(shingles.hashes, np.uint64(0))[shingles.offsets[:-1]]
    return pa.array(np.where(shingles.sizes > 0, min_hashes.view(np.int64), 0))


def _build_examples(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Join texts to their labels and add ``lot``, a sampling key from 0 to 1.

    The key keeps near-duplicates on the same side of the training/calibration split.
    """
    doc_labels_df = labels_df.groupBy("doc_id").agg(
        (F.max(F.col("toxic").cast("int")) > 0).alias("toxic")
    )
    texts_df = docs_df.select("doc_id", F.col("text").cast("string"), "lang")
    return (
        lookup_join(texts_df, doc_labels_df.filter("toxic is not null"), ["doc_id"])
        .withColumn("family", make_text_udf(_min_shingle_hash, "long")("text"))
        .withColumn("lot", F.pmod(F.xxhash64("family"), F.lit(2**50)) / 2**50)
        .withColumn("bytes", zero_if_null(F.octet_length("text")) + _ROW_BYTES)
        .drop("doc_id")
    )


def _collect_sample(examples_df: DataFrame, max_bytes: int) -> list[str | None]:
    """Collect the shortest text per near-duplicate group in ``lot`` order, up to ``max_bytes``."""
    shortest_df = examples_df.groupBy("lot", "family").agg(
        F.min(F.struct("bytes", "text")).alias("one")
    )
    texts = []
    for size, text in (
        shortest_df.orderBy("lot", "family").select("one.*").toLocalIterator(True)
    ):
        if size <= max_bytes:
            texts.append(text)
            max_bytes -= size
    return texts


def calibrate(
    scored: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Compute a ``threshold`` per language from (``lang``, ``toxic``, ``score``, ``weight``) rows.

    Selects the threshold with the lowest weighted error, breaking ties by distance to the default.
    Only a histogram of scores per language is shuffled.
    """
    toxic = F.col("toxic")
    histogram_df = scored.groupBy(
        "lang", F.floor(F.col("score") * _STEPS).alias("bin"), toxic
    ).agg(F.count("*").alias("rows"), F.sum("weight").alias("weight"))
    candidates_df = (
        histogram_df.withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.lit(_STEPS - 1)))
        )
        .groupBy("lang", (F.col("step") / _STEPS).alias("threshold"))
        .agg(
            F.round(
                sum_if((F.col("bin") >= F.col("step")) != toxic, "weight"), 3
            ).alias("errors"),
            F.least(sum_if(toxic, "rows"), sum_if(~toxic, "rows")).alias("examples"),
        )
        .filter(F.col("examples") >= settings.min_examples)
    )
    distance = F.abs(F.col("threshold") - settings.default_threshold)
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy("errors", distance, "threshold")
    )
    return (
        candidates_df.withColumn("best", rank)
        .filter("best = 1")
        .select("lang", "threshold")
    )


class ToxicityFilter:
    """Trains on documents (``doc_id``, ``text``, ``lang``) and labels (``doc_id``, ``toxic``).

    Null labels and labels without a matching document are ignored. Conflicting labels resolve to
    toxic. If there are no labels, nothing is rejected.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        labels_df: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ):
        self._default_threshold = settings.default_threshold
        toxic = F.col("toxic")
        examples = Staged(
            _build_examples(docs_df, labels_df),
            toxic=sum_if(toxic, "bytes"),
            clean=sum_if(~toxic, "bytes"),
        )
        toxic_fraction, clean_fraction = (
            min(
                1 - settings.calibration_share,
                settings.sample_bytes / (examples.totals[label] + 1),
            )
            for label in ("toxic", "clean")
        )
        fraction = F.when(toxic, toxic_fraction).otherwise(clean_fraction)
        train_df = examples.rows.filter(F.col("lot") < fraction)
        clean_texts = _collect_sample(train_df.filter(~toxic), settings.sample_bytes)
        toxic_texts = _collect_sample(train_df.filter(toxic), settings.sample_bytes)
        is_toxic = np.repeat([0, 1], [len(clean_texts), len(toxic_texts)])
        network = TextCnn(
            pa.array(clean_texts + toxic_texts, pa.string()), is_toxic, settings.network
        )
        self._network = docs_df.sparkSession.sparkContext.broadcast(network)
        release_memory()

        # Reweight the held-out rows to correct for the different sampling fraction of each class.
        holdout_df = examples.rows.filter(F.col("lot") >= fraction).select(
            "lang",
            "toxic",
            self._score().alias("score"),
            (1 / (1 - fraction)).alias("weight"),
        )
        self.thresholds: DataFrame = examples.succeeded_by(
            calibrate(holdout_df, settings)
        ).rows

    def _score(self) -> Column:
        network = self._network
        score_udf = make_text_udf(
            lambda texts: pa.array(network.value.scores(texts)), "double"
        )
        return score_udf(F.col("text").cast("string"))

    def judge(self, docs_df: DataFrame) -> DataFrame:
        """Add ``score`` (based only on the text), the language's ``threshold``, and ``rejected``.

        Null texts are scored as empty, and long texts are not truncated. Null or unknown languages
        use the default threshold. Duplicate rows are each scored. Existing columns with these three
        names are replaced and all others preserved. Empty input produces empty output.
        """
        docs_df = docs_df.drop("score", "threshold", "rejected")
        threshold = F.coalesce("threshold", F.lit(self._default_threshold)).alias(
            "threshold"
        )
        return (
            lookup_join(docs_df, self.thresholds, ["lang"], "left")
            .select(
                *map(quoted_col, docs_df.columns),
                self._score().alias("score"),
                threshold
            )
            .withColumn("rejected", F.col("score") >= F.col("threshold"))
        )

    def drop_rejected(self, docs_df: DataFrame) -> DataFrame:
        """Filter out the rows that :meth:`judge` rejects and return the rest unchanged."""
        records_df = docs_df.select(
            "text", "lang", F.struct(*map(quoted_col, docs_df.columns)).alias("record")
        )
        return self.judge(records_df).filter("not rejected").select("record.*")
