"""The dashboard's alert serving table, backed by a relational database or Parquet files."""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.days import validate_days
from tillwatch.schema import ALERT_KEY, SERVED_ALERT_SCHEMA
from tillwatch.sources.catalog import validate_table_name
from tillwatch.sources.files import Location
from tillwatch.sources.tables import DayPartitionedTable

_COLUMNS = ("user_id", "risk_type", "check_time", "dt")
_DAY_LAYOUT = r"\A\d{4}-\d\d-\d\d\z"


class ServingTable(Protocol):
    """Interface for export targets. ``alerts`` must be unique by key and fall within ``days``."""

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the rows for the given days, or all rows by default."""

    def add_missing(self, alerts: DataFrame, days: Sequence[str]) -> int:
        """Insert the alerts whose key is not in the table and return the inserted row count."""

    def replace_days(self, alerts: DataFrame, days: Sequence[str]) -> int:
        """Overwrite ``days`` with the alerts and return the number of rows written."""


class ParquetServingTable:
    """A serving table on shared storage, partitioned by day."""

    def __init__(self, folder: Location):
        # Staff enter rows manually, so dt may be any string and is unsafe as a partition column.
        self._table = DayPartitionedTable(
            folder, f"{SERVED_ALERT_SCHEMA}, day string", day_column="day"
        )

    @staticmethod
    def _filed(df: DataFrame) -> DataFrame:
        day = F.when(F.col("dt").rlike(_DAY_LAYOUT), F.col("dt")).otherwise("undated")
        return df.withColumn("day", day)

    def load(self, df: DataFrame) -> None:
        """Import the rows of an existing serving table, including duplicates and nulls."""
        self._table.append(self._filed(df))

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the rows for the given days, or all rows by default."""
        return self._table.read(days).drop("day")

    def add_missing(self, alerts: DataFrame, days: Sequence[str]) -> int:
        """Insert the alerts whose key is not in the table and return the inserted row count."""
        existing_keys = self._table.read(days).select(*ALERT_KEY).distinct()
        return self._table.append(
            self._filed(alerts.join(existing_keys, list(ALERT_KEY), "anti"))
        )

    def replace_days(self, alerts: DataFrame, days: Sequence[str]) -> int:
        """Overwrite ``days`` with the alerts and return the number of rows written."""
        return self._table.replace(self._filed(alerts), days)


class JdbcServingTable:
    """An existing relational table with the four text columns of a served alert.

    A task retried after committing inserts duplicate rows. Executors therefore write only to a
    staging table, and a single transaction copies its distinct rows to the target table.
    ``properties`` are the JDBC connection properties, including credentials. ``text_type`` is the
    SQL type of the staging columns; it should match the target table's width and collation.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
        text_type: str = "VARCHAR(255)",
    ):
        self._spark = spark
        self._url = url
        self._table = validate_table_name(table)
        self._properties = dict(properties or {})
        self._connections = connections
        self._text_type = text_type

    def _query(self, table: str, **options) -> DataFrame:
        return self._spark.read.jdbc(
            self._url, table, properties=self._properties, **options
        )

    def _day_ranges(self) -> list[str]:
        """Build predicates that partition the table into at most one date range per connection."""
        days_query = (
            f"(SELECT DISTINCT dt FROM {self._table} WHERE dt LIKE '____-__-__') dated"
        )
        days = self._query(days_query).toDF("dt").filter(F.col("dt").rlike(_DAY_LAYOUT))
        days = sorted(row.dt for row in days.collect())
        stride = max(1, math.ceil(len(days) / self._connections))
        bounds = days[stride::stride]
        lower_bounds = ["1 = 1", *(f"dt >= '{day}'" for day in bounds)]
        upper_bounds = [*(f"dt < '{day}'" for day in bounds), "1 = 1"]
        ranges = [
            f"{low} AND {high}"
            for low, high in zip(lower_bounds, upper_bounds, strict=True)
        ]
        return [f"{ranges[0]} OR dt IS NULL", *ranges[1:]]

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the rows for the given days, or all rows by default, over parallel connections."""
        predicates = (
            self._day_ranges()
            if days is None
            else [f"dt = '{d}'" for d in validate_days(days)]
        )
        df = self._query(self._table, predicates=predicates or ["1 = 0"])
        return df.select(*(F.col(name).cast("string").alias(name) for name in _COLUMNS))

    def add_missing(self, alerts: DataFrame, days: Sequence[str]) -> int:
        """Insert the alerts whose key is not in the table and return the inserted row count."""
        if not days:
            return 0
        key_condition = " AND ".join(
            f"served.{name} = staged.{name}" for name in ALERT_KEY
        )
        not_exists = (
            f"NOT EXISTS (SELECT 1 FROM {self._table} served WHERE {key_condition})"
        )
        with self._staged(alerts) as insert_sql:
            return self.execute(f"{insert_sql} WHERE {not_exists}")

    def replace_days(self, alerts: DataFrame, days: Sequence[str]) -> int:
        """Overwrite ``days`` with the alerts and return the number of rows written."""
        if not days:
            return 0
        days_sql = ", ".join(f"'{day}'" for day in validate_days(days))
        with self._staged(alerts) as insert_sql:
            return self.execute(
                f"DELETE FROM {self._table} WHERE dt IN ({days_sql})", insert_sql
            )

    def execute(self, *statements: str) -> int:
        """Run statements in one transaction and return the last one's affected row count."""
        connection = self._connect()
        try:
            connection.setAutoCommit(False)
            row_counts = [
                connection.createStatement().executeUpdate(sql) for sql in statements
            ]
            connection.commit()
            return row_counts[-1]
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _connect(self):
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        return java.sql.DriverManager.getConnection(self._url, properties)

    @contextmanager
    def _staged(self, alerts: DataFrame) -> Iterator[str]:
        """Write alerts to a temporary staging table and yield the INSERT for the target table."""
        # Resolving the table fails fast if it is missing, and loads a connector passed via --jars.
        columns = ", ".join(self.read([]).columns)
        staging_table = f"{self._table}_{uuid.uuid4().hex[:12]}"
        column_defs = ", ".join(f"{name} {self._text_type}" for name in _COLUMNS)
        self.execute(f"CREATE TABLE {staging_table} ({column_defs})")
        try:
            writer = alerts.select(*_COLUMNS).repartition(self._connections).write
            writer.jdbc(self._url, staging_table, "append", self._properties)
            yield (
                f"INSERT INTO {self._table} ({columns}) "
                f"SELECT DISTINCT {columns} FROM {staging_table} staged"
            )
        finally:
            self.execute(f"DROP TABLE {staging_table}")
