"""Parquet tables that are updated by daily partition or as full snapshots."""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.sources.catalog import create_external_table
from tillwatch.sources.files import Location
from tillwatch.sources.inputs import create_empty_df


class DayPartitionedTable:
    """A table partitioned by day. The explicit schema keeps the partition column a string."""

    def __init__(self, folder: Location, schema: str, day_column: str = "dt"):
        self.folder = folder
        self.schema = schema
        self.day_column = day_column
        self.columns = StructType.fromDDL(schema).names

    def _day_folder(self, day: str) -> Location:
        return self.folder / f"{self.day_column}={day}"

    def days(self) -> list[str]:
        """List the days that have a partition directory."""
        return self.folder.names(f"{self.day_column}=")

    def declare(self, name: str) -> None:
        """Register the table and its existing partitions in the catalog as ``name``."""
        self.folder.make_folder()
        create_external_table(
            name, self.folder, self.schema, "parquet", by=self.day_column
        )
        self.folder.spark.catalog.recoverPartitions(name)

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the given days, or all by default, without listing files in other partitions."""
        spark = self.folder.spark
        if days is None:
            paths = [self.folder.uri] if self.folder.exists() else []
        else:
            paths = [
                self._day_folder(day).uri
                for day in sorted(set(days) & set(self.days()))
            ]
        if not paths:
            return create_empty_df(spark, self.schema)
        reader = spark.read.schema(self.schema).option("basePath", self.folder.uri)
        return reader.parquet(*paths).select(*self.columns)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by day so the file count scales with data size rather than tasks times days.

        Adaptive query execution splits large days across tasks and coalesces small ones.
        """
        return df.hint("rebalance", self.day_column)

    def append(self, df: DataFrame) -> int:
        """Append rows to their daily partitions and return the number of rows written."""
        observation = Observation()
        df = self._gathered(df.select(*self.columns))
        df = df.observe(observation, F.count("*").alias("rows"))
        # With Hadoop's default attempt ID, a commit would also publish files left by a killed job.
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.mode("append").partitionBy(self.day_column).parquet(self.folder.uri)
        return observation.get["rows"]

    def replace(
        self,
        df: DataFrame,
        days: Sequence[str],
        final_transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        in_day_order: bool = False,
    ) -> int:
        """Overwrite the partitions present in ``df`` and return the number of rows written.

        Partitions in ``days`` that receive no rows are truncated. Other partitions are untouched,
        and a failed job leaves the old files in place. ``final_transform`` runs in the write stage.
        Set ``in_day_order`` to skip rebalancing when rows are ordered by day across partitions.
        """
        existing_days = sorted(set(self.days()).intersection(days))
        existing_day_col = F.when(
            F.col(self.day_column).isin(existing_days), F.col(self.day_column)
        )
        df = df if in_day_order or len(days) == 1 else self._gathered(df)
        df = final_transform(df)
        observation = Observation()
        df = df.select(*self.columns).observe(
            observation,
            F.count("*").alias("rows"),
            F.collect_set(existing_day_col).alias("days"),
        )
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.day_column).parquet(self.folder.uri)
        for day in set(existing_days).difference(observation.get["days"]):
            empty_df = create_empty_df(self.folder.spark, self.schema).drop(
                self.day_column
            )
            empty_df.write.mode("overwrite").parquet(self._day_folder(day).uri)
        return observation.get["rows"]


class SnapshotTable:
    """A single-writer table that is fully rewritten on each update.

    Versions rotate through a fixed set of directories and are committed by writing a metadata
    file. An update can therefore read the version it replaces, and neither readers nor restarted
    jobs see a partial write.
    """

    KEPT_VERSIONS = 4
    _NOTE = "_published.json"

    def __init__(self, folder: Location, schema: str, partition_by: Sequence[str] = ()):
        self._partition_by = list(partition_by)
        self.folder = folder
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def _slot(self, version: int) -> Location:
        return self.folder / f"slot-{version % self.KEPT_VERSIONS}"

    def note(self) -> dict:
        """Return the latest commit metadata. Its ``version`` is 0 before the first update."""
        commits = (
            (self._slot(n) / self._NOTE).read_note() for n in range(self.KEPT_VERSIONS)
        )
        return max(
            filter(None, commits), key=lambda c: c["version"], default={"version": 0}
        )

    def read(self) -> DataFrame:
        """Read the current version, which stays readable until its directory is reused."""
        version = self.note()["version"]
        if not version:
            return create_empty_df(self.folder.spark, self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(
            self._slot(version).uri
        )

    def publish(self, df: DataFrame, **metadata) -> None:
        """Commit ``df`` as the current version, with metadata describing what it covers."""
        version = self.note()["version"] + 1
        writer = df.select(*self.columns).write.mode("overwrite")
        writer.partitionBy(*self._partition_by).parquet(self._slot(version).uri)
        (self._slot(version) / self._NOTE).write_note({**metadata, "version": version})
