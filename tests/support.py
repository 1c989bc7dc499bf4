"""Test helpers for building synthetic input rows and comparing results."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.schema import EVENT_FIELDS
from tillwatch.sources.inputs import INPUT_SCHEMAS, read_input

START = datetime(2025, 3, 1, tzinfo=UTC)
DAY_1 = "2025-03-01"
DAY_2 = "2025-03-02"
DAY_3 = "2025-03-03"


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def at(seconds: int) -> str:
    """Return the event time string for an offset in seconds from the start of DAY_1."""
    return timestamp_at(seconds).strftime("%Y-%m-%d %H:%M:%S")


def event(user, seconds=0, kind="view_product", item="sku_1", **overrides) -> dict:
    """Build a raw event whose ingestion date (``dt``) defaults to its event date."""
    values = (user, at(seconds), kind, "10.1.0.1", "phone", item)
    return {
        **dict(zip(EVENT_FIELDS, values, strict=True)),
        "dt": at(seconds)[:10],
        **overrides,
    }


def make_clicks(user, *seconds: int) -> list[dict]:
    """Build one product view per time offset, each for a distinct item."""
    return [event(user, second, item=f"sku_{n}") for n, second in enumerate(seconds)]


def alert(user, risk_type="ip_switch", seconds=0.0, dt=DAY_1) -> dict:
    return {
        "user_id": user,
        "risk_type": risk_type,
        "check_time": timestamp_at(seconds),
        "dt": dt,
    }


def as_json(row: Mapping) -> str:
    return json.dumps({name: row[name] for name in EVENT_FIELDS})


def row_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return a multiset of rows for order-independent comparison, with floats rounded."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(value, 7) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def list_data_files(folder: str) -> set[Path]:
    """List data files under a directory recursively. Spark gives each written file a unique name."""
    return set(Path(folder).rglob("part-*"))


@contextmanager
def override_spark_conf(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Override session config within a ``with`` block and restore it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Tables:
    """A directory of Parquet input tables, queryable from both Spark and DuckDB."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = str(folder)
        self._duck = duckdb.connect()
        for name in INPUT_SCHEMAS:
            self._duck.read_parquet(f"{folder}/{name}.parquet").create_view(name)

    @classmethod
    def write(
        cls, spark: SparkSession, folder: Path, rows_by_table: Mapping[str, list[dict]]
    ) -> "Tables":
        for name, ddl in INPUT_SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            table = pa.Table.from_pylist(list(rows_by_table.get(name, ())), schema)
            pq.write_table(table, folder / f"{name}.parquet")
        return cls(spark, folder)

    def read(self, name: str) -> DataFrame:
        return read_input(self.spark, self.folder, name)

    def run(self, query: Callable[..., DataFrame], **parameters) -> DataFrame:
        return query(self.spark, self.folder, **parameters)

    def rows(self, sql: str) -> list[tuple]:
        return self._duck.sql(sql).fetchall()

    def frame(self, sql: str) -> pd.DataFrame:
        return self._duck.sql(sql).df()

    def assert_equal(self, result_df: DataFrame, sql: str) -> None:
        """Assert that columns and rows match a DuckDB reference query, which must return rows."""
        expected = self._duck.sql(sql)
        assert (
            result_df.columns == expected.columns
        ), f"{result_df.columns} != {expected.columns}"
        actual_rows = row_multiset(result_df)
        expected_rows = row_multiset(expected.fetchall())
        assert expected_rows, "the input does not exercise the query"
        extra = list(actual_rows - expected_rows)[:5]
        missing = list(expected_rows - actual_rows)[:5]
        assert actual_rows == expected_rows, f"unexpected: {extra}; missing: {missing}"
