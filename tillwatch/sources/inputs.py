"""Readers for the input tables, each stored as ``<name>.parquet`` in one directory."""

import json
import posixpath
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.schema import (
    ALERT_SCHEMA,
    EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    SERVED_ALERT_SCHEMA,
)

INPUT_SCHEMAS = {
    "behavior_log": EVENT_SCHEMA,
    "log_lines": (
        "line_id bigint, dt string, file_name string, landed_at timestamp, line_text string"
    ),
    "topic_messages": MESSAGE_SCHEMA,
    "alert_history": ALERT_SCHEMA,
    "served_alerts": SERVED_ALERT_SCHEMA,
    "case_reviews": "review_id bigint, user_id string, reviewed_at timestamp, is_fraud int",
    "ip_ranges": (
        "range_id bigint, ip_from bigint, ip_to bigint, province string, city string, "
        "latitude double, longitude double, net_kind string"
    ),
    "counter_store": "metric_key string, metric_value string",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = posixpath.join(data_dir, f"{name}.parquet")
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few dicts, such as a job report, without using Python workers."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return create_literal_df(spark, [], schema).limit(0)
