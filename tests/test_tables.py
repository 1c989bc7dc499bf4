"""Tests for table storage: overwrite semantics and table state after failed writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import DAY_1, DAY_2, DAY_3, row_multiset, list_data_files
from tillwatch.sources import batch_table
from tillwatch.sources.batch_table import (
    BatchTable,
    keep_latest_by_key,
    aggregate_by_key,
)
from tillwatch.sources.scratch import ScratchFolder, get_shared_folder
from tillwatch.sources.tables import DayPartitionedTable, SnapshotTable

SCHEMA = "name string, n int, dt string"


@pytest.fixture
def rows(spark):
    def make_df(*values: tuple):
        return spark.sql(
            f"FROM VALUES {', '.join(map(repr, values))} t (name, n, dt) SELECT *"
        )

    return make_df


def make_failing_df(spark):
    """Return a DataFrame whose last task raises an error, simulating a partial write."""
    name_col = F.when(F.col("id") < 3, "new").otherwise(F.raise_error("disk on fire"))
    return (
        spark.range(4).select(name_col, F.lit(0), F.lit(DAY_1)).toDF("name", "n", "dt")
    )


def test_replace_clears_target_partitions_without_rows_and_preserves_others(
    folder, rows
):
    table = DayPartitionedTable(folder, SCHEMA)
    assert table.read().count() == 0
    table.replace(
        rows(("a", 1, DAY_1), ("b", 2, DAY_2), ("c", 3, DAY_3)), [DAY_1, DAY_2, DAY_3]
    )
    original_files = list_data_files(f"{folder.uri}/dt={DAY_1}")
    assert table.replace(rows(("d", 4, DAY_2)), [DAY_2, DAY_3]) == 1
    assert row_multiset(table.read()) == row_multiset(
        [("a", 1, DAY_1), ("d", 4, DAY_2)]
    )
    assert list_data_files(f"{folder.uri}/dt={DAY_1}") == original_files
    assert all(DAY_2 in path for path in table.read([DAY_2, "2030-01-01"]).inputFiles())


def test_failed_replace_preserves_existing_partition(spark, folder, rows):
    table = DayPartitionedTable(folder, SCHEMA)
    table.replace(rows(("old", 1, DAY_1)), [DAY_1])
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(make_failing_df(spark), [DAY_1])
    assert row_multiset(table.read()) == row_multiset([("old", 1, DAY_1)])


def test_append_does_not_commit_temporary_files_from_killed_job(folder, rows):
    stale_task_dir = folder / "_temporary/0/task_202503010000000000_0001_m_000000"
    rows(("a", 1, DAY_1)).write.partitionBy("dt").parquet(stale_task_dir.uri)
    table = DayPartitionedTable(folder, SCHEMA)
    table.append(rows(("a", 1, DAY_1)))
    assert row_multiset(table.read()) == row_multiset([("a", 1, DAY_1)])


def test_snapshot_builds_on_previous_version_and_survives_failed_publish(
    spark, folder, rows
):
    table = SnapshotTable(folder, SCHEMA)
    table.publish(rows(("a", 0, DAY_1)))
    for step in range(table.KEPT_VERSIONS):
        table.publish(table.read().withColumn("n", F.col("n") + 1), step=step)
    with pytest.raises(Exception, match="disk on fire"):
        table.publish(make_failing_df(spark), step="failed")
    assert row_multiset(table.read()) == row_multiset([("a", 4, DAY_1)])
    assert table.note() == {"step": 3, "version": 5}


def test_writes_one_file_per_day_regardless_of_input_partitions(spark, folder):
    dt_col = F.concat(F.lit("2025-03-0"), F.col("id") % 7 + 1).alias("dt")
    ids_df = spark.range(700, numPartitions=16)
    week_df = ids_df.select(F.lit("a").alias("name"), F.lit(1).alias("n"), dt_col)
    assert DayPartitionedTable(folder, SCHEMA).replace(week_df, []) == 700
    assert len(list_data_files(folder.uri)) == 7


def test_batch_write_is_idempotent_and_keeps_latest_row_per_key(folder, rows):
    table = BatchTable(folder, SCHEMA, keep_latest_by_key(["name", "dt"]))
    table.write(rows(("a", 1, DAY_1), ("b", 1, DAY_1)), 9)
    for _ in range(2):
        table.write(rows(("a", 2, DAY_1)), 10)
    assert row_multiset(table.read()) == row_multiset(
        [("a", 2, DAY_1), ("b", 1, DAY_1)]
    )
    assert table.history().count() == 3
    with pytest.raises(ValueError, match="already holds"):
        table.write(rows(("a", 3, DAY_1)), 0)


def test_old_batches_are_compacted_and_folders_reused(spark, folder, monkeypatch):
    monkeypatch.setattr(batch_table, "FOLDED_AT_ONCE", 2)
    table = BatchTable(
        folder,
        "id bigint, n bigint",
        aggregate_by_key(["id"], n=F.sum("n")),
        index="id",
    )
    for batch_id in range(34):
        table.write(
            spark.range(batch_id, batch_id + 2).withColumn("n", F.expr("1L")), batch_id
        )
    assert row_multiset(table.read()) == row_multiset(
        [(0, 1), *((n, 2) for n in range(1, 34)), (34, 1)]
    )
    assert len(table.note()["folders"]) <= 11
    assert len(list(Path(folder.uri).glob("level-0/*"))) == 8
    assert {
        Path(file).parent.parent.name
        for file in table.history_in([(0, 0)]).inputFiles()
    } == {"level-3"}


def test_truncated_metadata_file_is_treated_as_missing(folder):
    (folder / "note.json").write_note({"done": True})
    assert (folder / "note.json").read_note() == {"done": True}
    Path(folder.uri, "torn.json").write_text('{"do')
    assert (folder / "torn.json").read_note() is None


def test_scratch_folders_are_under_checkpoint_dir(spark):
    assert ScratchFolder(spark, "x").uri.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=mock_sc, conf={}))
