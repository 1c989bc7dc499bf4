"""Predefined corpus queries that take a SparkSession and a data directory and return a DataFrame.

Each query applies one operator to a whole table with production settings.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.columns import zero_if_null
from tillwatch.llm import packing, sharding, token_files, url_filters
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.embedding_duplicates import embedding_duplicate_groups
from tillwatch.llm.language_model import NgramModel
from tillwatch.llm.near_duplicates import near_duplicate_groups
from tillwatch.llm.style_tree import extract_main_text
from tillwatch.llm.tokenizing import DocumentEncoder
from tillwatch.llm.toxicity import ToxicityFilter
from tillwatch.llm.url_filters import (
    ALLOW,
    BLOCK,
    build_host_keyword_rule,
    build_site_rule,
)
from tillwatch.sources.scratch import ScratchFolder

SHARDS = 8

# The fold held out from each model's training data, as (fold, num_folds).
_LANGUAGE_MODEL_TEST_FOLD = 2, 7
_TOXICITY_TEST_FOLD = 1, 3

SITE_RULES = (
    build_site_rule(ALLOW, "com"),
    build_site_rule(BLOCK, "example.com", "/en/"),
    build_site_rule(ALLOW, "www.example.com", "/en/"),
    build_site_rule(BLOCK, "net", "/es/"),
    build_site_rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check fold membership by the CRC-32 of ``doc_id`` as a string. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a 0.75 similarity threshold on five-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into eight shards and read back each one's shard and position."""
    folder = ScratchFolder(spark, "shards")
    sharding.write_shards(read_table(spark, data_dir, "documents"), folder, SHARDS)
    return sharding.read_shards(folder).select(
        "record.doc_id",
        (zero_if_null(F.octet_length("record.text")).cast("long") + 1).alias("size"),
        zero_if_null(F.crc32("record.text")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.assign_shard(F.col("record.doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position after best-fit packing into 2,048-token sequences."""
    docs_df = read_table(spark, data_dir, "documents")
    chunks_df = packing.split_into_chunks(docs_df, DocumentEncoder.load(spark))
    checksums_df = chunks_df.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return packing.assign_slots(checksums_df)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the items matched."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on six of seven folds."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(*_LANGUAGE_MODEL_TEST_FOLD)
    model = NgramModel(docs_df.filter(~is_held_out))
    return model.score(docs_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.training_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing site boilerplate, adverts and comments."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to Arrow token files, then read back and checksum their token ids."""
    docs_df = read_table(spark, data_dir, "documents")
    folder = ScratchFolder(spark, "tokens")
    token_files.write_token_files(docs_df, folder, DocumentEncoder.load(spark))
    tokens_df = token_files.read_token_files(folder)
    return tokens_df.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label at a cosine similarity threshold of 0.93."""
    return embedding_duplicate_groups(read_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify URLs by the longest matching site rule, falling back to a host keyword blocklist."""
    keyword_rules = (
        build_host_keyword_rule(BLOCK, keyword)
        for keyword in url_filters.BLOCKED_HOST_KEYWORDS
    )
    pages_df = read_table(spark, data_dir, "pages")
    classified_df = url_filters.classify_urls(pages_df, [*SITE_RULES, *keyword_rules])
    is_site_rule = F.col("rule").isin([rule.name for rule in SITE_RULES])
    return classified_df.select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("host_word"),
    )


def trained_toxicity_filter(spark: SparkSession, data_dir: str) -> ToxicityFilter:
    """Train a toxicity filter on the labels from two of three folds."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return ToxicityFilter(docs_df, labels_df.filter(~in_fold(*_TOXICITY_TEST_FOLD)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity, predict a class at 0.7, and apply per-language rejection thresholds."""
    docs_df = read_table(spark, data_dir, "documents")
    scored_df = trained_toxicity_filter(spark, data_dir).judge(docs_df)
    return scored_df.select(
        "doc_id",
        in_fold(*_TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )
