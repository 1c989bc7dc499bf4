"""Raw events partitioned by day: JSON Lines files or payloads ingested from the topic."""

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.days import validate_day, validate_days
from tillwatch.functions.payloads import parse_event, parse_event_sql
from tillwatch.operators.cleaning import parse_event_payloads
from tillwatch.operators.sizing import repartition_by_day_range
from tillwatch.operators.staging import Staged
from tillwatch.schema import LINE_SCHEMA, MESSAGE_SCHEMA
from tillwatch.sources.catalog import (
    validate_table_name,
    create_external_table,
    location_literal,
)
from tillwatch.sources.files import Location


class MissingDayError(FileNotFoundError):
    """Raised when a day's input directory does not exist."""


class ParsedLines(Staged):
    """Lines parsed once and staged, for jobs that read the events or rejected lines repeatedly."""

    def __init__(self, lines: DataFrame):
        parsed = lines.withColumn("event", parse_event("line_text"))
        is_rejected = F.col("event").isNull()
        rejected_line = F.when(is_rejected, F.col("line_text")).alias("line_text")
        super().__init__(
            parsed.select("event.*", "dt", is_rejected.alias("rejected"), rejected_line)
        )

    def events(self) -> DataFrame:
        """Return one event for each line that contains a single JSON object."""
        return self.rows.filter("not rejected").drop("rejected", "line_text")

    def rejected_lines(self) -> DataFrame:
        """Return the lines that could not be parsed as an event."""
        return self.rows.filter("rejected").select("line_text", "dt")


class LandedPartitions(ABC):
    """Raw records under ``<folder>/dt=<day>``, each expected to contain one JSON event."""

    def __init__(self, folder: Location):
        self.folder = folder

    def day_folder(self, day: str) -> Location:
        """Return the partition directory for a day."""
        return self.folder / f"dt={validate_day(day)}"

    def landed_days(self) -> list[str]:
        """List the days that have a partition directory, registered in the catalog or not."""
        return self.folder.names("dt=")

    def require(self, days: Sequence[str]) -> None:
        """Raise MissingDayError if any of the days has no partition directory."""
        for day in validate_days(days):
            partition_dir = self.day_folder(day)
            if not partition_dir.exists():
                raise MissingDayError(
                    f"no input for {day}: {partition_dir.uri} does not exist"
                )

    def load(self, days: Sequence[str]) -> None:
        """Prepare the given days' partitions for reading."""
        self.require(days)

    @abstractmethod
    def lines(self, days: Sequence[str]) -> DataFrame:
        """Return all records for the given loaded days as ``line_text`` and ``dt``."""

    def events(self, days: Sequence[str]) -> DataFrame:
        """Return one event per record of the given loaded days that is a single JSON object."""
        return parse_event_payloads(self.lines(days), "line_text")

    def parse(self, days: Sequence[str]) -> ParsedLines:
        """Split the given loaded days' records into events and rejected lines in one pass."""
        return ParsedLines(self.lines(days))


class LandedPayloads(LandedPartitions):
    """The landing stream's output table, read in place to avoid introducing duplicates."""

    def lines(self, days: Sequence[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(f"{MESSAGE_SCHEMA}, dt string")
        messages = reader.parquet(self.folder.uri).filter(
            F.col("dt").isin(validate_days(days))
        )
        return messages.select(
            F.col("msg_value").cast("string").alias("line_text"), "dt"
        )


class RawTable(LandedPartitions):
    """An external table over ``<folder>/dt=<day>``. Dropping it leaves the data files intact.

    It has two catalog entries: ``<name>_lines`` is the partitioned table of raw lines, and the
    view ``<name>`` parses them into the event schema's six string columns. Spark's JSON source
    is not used because it skips blank lines and explodes arrays, so rejected lines could be
    neither counted nor quarantined.
    """

    def __init__(self, folder: Location, name: str = "raw_events"):
        super().__init__(folder)
        self.name = validate_table_name(name)
        self._lines_name = f"{name}_lines"
        self._spark = folder.spark

    def land(self, lines: DataFrame) -> None:
        """Append archived ``line_text`` rows, unchanged, to their ``dt`` partitions."""
        lines = repartition_by_day_range(lines.select("line_text", "dt"))
        lines.write.mode("append").partitionBy("dt").text(self.folder.uri)

    def declare(self) -> None:
        """Create the database, table and view unless they already exist for this location."""
        create_external_table(
            self._lines_name, self.folder, LINE_SCHEMA, "text", by="dt"
        )
        self._spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.name} AS SELECT event.*, dt "
            f"FROM (SELECT {parse_event_sql('line_text')} AS event, dt FROM {self._lines_name}) "
            "WHERE event IS NOT NULL"
        )

    def drop(self) -> None:
        """Drop the view, table and partition metadata, keeping the data files."""
        self._spark.sql(f"DROP VIEW IF EXISTS {self.name}")
        self._spark.sql(f"DROP TABLE IF EXISTS {self._lines_name}")

    def redefine(self, days: Sequence[str]) -> None:
        """Drop and recreate the table, registering only the partitions for ``days``."""
        self.require(days)
        self.drop()
        self.declare()
        self.register(days)

    def register(self, days: Sequence[str]) -> None:
        """Add the given days' partitions to the catalog, skipping those already registered."""
        self.require(days)
        partition_specs = " ".join(
            f"PARTITION (dt = '{day}') LOCATION {location_literal(self.day_folder(day))}"
            for day in validate_days(days)
        )
        if partition_specs:
            self._spark.sql(
                f"ALTER TABLE {self._lines_name} ADD IF NOT EXISTS {partition_specs}"
            )

    def load(self, days: Sequence[str]) -> None:
        """Create the table if needed and register the given days' partitions."""
        self.require(days)
        self.declare()
        self.register(days)

    def landed_files(self, day: str) -> list[str]:
        """List a day's file names, excluding the hidden and in-progress files that Spark skips."""
        names = self.day_folder(day).names()
        return [
            n
            for n in names
            if not n.startswith(("_", ".")) and not n.endswith("._COPYING_")
        ]

    def file_lines(self, day: str, files: Sequence[Location]) -> DataFrame:
        """Read lines from the given files, adding ``dt`` and the source ``file`` and ``split``."""
        escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", file.uri) for file in files]
        lines = self._spark.read.schema("line_text string").text(escaped_paths)
        return lines.select(
            "line_text", F.lit(day).alias("dt"), *_source_metadata_columns()
        )

    def _compaction_note(self, day: str) -> Location:
        return self.folder / "_compactions" / f"{validate_day(day)}.json"

    def substitute(
        self, day: str, files: Sequence[str], compacted_dir: Location
    ) -> None:
        """Write a manifest that redirects reads of a day's ``files`` to ``compacted_dir``."""
        self._compaction_note(day).write_note(
            {"folder": compacted_dir.full_uri(), "files": files}
        )

    def traced_lines(self, days: Sequence[str]) -> DataFrame:
        """Return :meth:`lines` with each line's source ``file`` and ``split``.

        A compacted day is read from its compacted directory plus any files that arrived later.
        The catalog still points at the original files, so plain SQL returns the same lines.
        """
        manifests = {
            day: self._compaction_note(day).read_note() for day in validate_days(days)
        }
        is_uncompacted = F.col("dt").isin(
            [day for day, manifest in manifests.items() if not manifest]
        )
        lines = (
            self._spark.table(self._lines_name)
            .filter(is_uncompacted)
            .select("*", *_source_metadata_columns())
        )
        for day, manifest in manifests.items():
            if manifest:
                new_file_names = sorted(
                    set(self.landed_files(day)).difference(manifest["files"])
                )
                new_files = [self.day_folder(day) / name for name in new_file_names]
                compacted_dir = Location(self._spark, manifest["folder"])
                lines = lines.union(self.file_lines(day, [compacted_dir, *new_files]))
        return lines

    def lines(self, days: Sequence[str]) -> DataFrame:
        return self.traced_lines(days).select("line_text", "dt")


def _source_metadata_columns() -> list[Column]:
    return [
        F.expr("_metadata.file_path as file"),
        F.expr("_metadata.file_block_start as split"),
    ]
