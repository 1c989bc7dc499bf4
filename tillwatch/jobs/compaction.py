"""Compact the collector's small files into a few large files per day partition."""

import logging
import math
import uuid
from collections.abc import Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.days import validate_days
from tillwatch.functions.columns import count_distinct_by_hash
from tillwatch.schema import LINE_SCHEMA
from tillwatch.sources.files import Location
from tillwatch.sources.inputs import create_literal_df
from tillwatch.sources.raw_table import RawTable

log = logging.getLogger(__name__)

FILE_BYTES = 128 * 2**20


class CompactionError(RuntimeError):
    """Raised when the compacted line count does not match the source line count."""


def compact_days(
    raw: RawTable, target: Location, days: Sequence[str], file_bytes: int = FILE_BYTES
) -> None:
    """Compact landed days into a new folder under ``target`` and point the raw table at it.

    Each day is committed with a single metadata write, after its line count is verified. Source
    files are never modified, so an interrupted run loses no data. The metadata lists the source
    files it covers, so late-arriving files are read alongside the compacted ones.
    """
    days = validate_days(days)
    raw.register(days)
    spark = target.spark
    files_by_day = {day: names for day in days if (names := raw.landed_files(day))}
    if not files_by_day:
        return
    paths = {
        day: [raw.day_folder(day) / name for name in files_by_day[day]]
        for day in files_by_day
    }
    lines = reduce(DataFrame.union, starmap(raw.file_lines, paths.items()))
    day_stats = (
        lines.groupBy("dt")
        .agg(F.count("*"), F.sum(F.octet_length("line_text")))
        .collect()
    )

    layout, num_files = [], 0
    for day, _, text_bytes in day_stats:
        num_day_files = max(1, math.ceil(text_bytes / file_bytes))
        layout.append({"dt": day, "first_file": num_files, "files": num_day_files})
        num_files += num_day_files
    # Partition by input split rather than content, so heavily duplicated lines do not cause skew.
    split_hash = F.xxhash64("file", "split")
    file_id = F.col("first_file") + F.pmod("split", F.col("files")).cast("int")
    layout_df = F.broadcast(
        create_literal_df(spark, layout, "dt string, first_file int, files int")
    )
    output_df = (
        lines.withColumn("split", split_hash)
        .join(layout_df, "dt")
        .repartitionById(num_files or 1, file_id)
    )
    run_dir = target / f"run-{uuid.uuid4().hex}"
    output_df.select("line_text", "dt").write.partitionBy("dt").text(run_dir.uri)

    written = dict(
        spark.read.schema(LINE_SCHEMA).text(run_dir.uri).groupBy("dt").count().collect()
    )
    for day, line_count, _ in day_stats:
        if written.get(day) != line_count:
            raise CompactionError(
                f"{day}: read {line_count} lines but wrote {written.get(day, 0)}"
            )
        raw.substitute(day, files_by_day[day], run_dir / f"dt={day}")
        log.info("compacted %s: %d lines", day, line_count)


def file_inventory(raw: RawTable, days: Sequence[str]) -> DataFrame:
    """Return the raw table's line counts, text size and file count for each day."""
    by_day = raw.traced_lines(days).groupBy("dt")
    line_stats = by_day.agg(
        F.count("*").alias("line_count"),
        count_distinct_by_hash("line_text").alias("distinct_lines"),
        F.sum(F.octet_length("line_text")).alias("text_bytes"),
    )
    return line_stats.join(by_day.agg(F.count_distinct("file").alias("files")), "dt")
