"""Test that the external shuffle is lossless, deterministic, uniform and Fisher-Yates per bucket."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import make_edge_case_documents, with_conflicting_columns
from tests.support import row_multiset, override_spark_conf
from tillwatch.llm import queries, sharding
from tillwatch.llm.records import with_distribution_key
from tillwatch.llm.sharding import read_shards, write_shards


def assert_contiguous_slots(sharded_df) -> None:
    for slots in sharded_df.groupBy("shard").agg(F.collect_list("slot")).collect():
        assert sorted(slots[1]) == list(range(len(slots[1])))


def places(spark, buckets: int, size: int):
    """Return the swap index and shuffled position of each record, grouped by bucket."""
    bucket = F.floor(F.col("id") / size)
    position = (F.col("id") % size).cast("int")
    new_position = sharding.shuffled_position(bucket, position, F.lit(size), seed=3)
    rows = spark.range(buckets * size).select(
        sharding.swap_index(bucket, position, seed=3), new_position
    )
    rows = rows.collect()
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def test_shuffled_positions_match_in_place_fisher_yates(spark):
    for bucket in places(spark, buckets=5, size=60):
        records = list(range(len(bucket)))
        for step, (swap_index, _) in enumerate(bucket):
            records[step], records[swap_index] = records[swap_index], records[step]
        assert [records[position] for _, position in bucket] == list(range(len(bucket)))


def test_bucket_permutations_are_uniformly_distributed(spark):
    permutation_counts = Counter(
        tuple(row[1] for row in bucket) for bucket in places(spark, 12_000, size=4)
    )
    assert len(permutation_counts) == 24
    assert (
        420 < min(permutation_counts.values()) <= max(permutation_counts.values()) < 580
    )


def test_edge_case_rows_round_trip(table, folder):
    docs = with_conflicting_columns(table(make_edge_case_documents()))
    write_shards(docs, folder, shards=3, bucket_rows=2)
    actual = read_shards(folder)
    assert row_multiset(actual.select(F.to_json("record"))) == row_multiset(
        docs.select(F.to_json(F.struct("*")))
    )
    assert_contiguous_slots(actual)


def test_order_depends_on_seed_not_partitioning(spark, table, folder):
    docs = table([(n, f"text {n}") for n in range(600)])

    def shuffle_and_collect(name: str, df, seed: int):
        write_shards(df, folder / name, shards=2, seed=seed, bucket_rows=20)
        return sorted(
            read_shards(folder / name)
            .select("shard", "slot", "record.doc_id")
            .collect()
        )

    baseline = shuffle_and_collect("first", docs, seed=1)
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert shuffle_and_collect("again", docs.repartition(5), seed=1) == baseline
    assert shuffle_and_collect("other", docs, seed=2) != baseline
    files = sorted(Path(folder.uri, "again").glob("shard=*/part-*"))
    stored_ids = [
        row["record"]["doc_id"]
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert stored_ids == [row.doc_id for row in baseline]


def test_heavily_duplicated_row_does_not_cause_skew(table, folder):
    rows = [(None, "flood")] * 5_000 + [(n, "") for n in range(10_000)]
    docs = with_conflicting_columns(table(rows))
    assert with_distribution_key(docs).select("lot").distinct().count() == 15_000
    write_shards(docs, folder, bucket_rows=50)
    assert row_multiset(read_shards(folder).select("record.text")) == {
        ("flood",): 5_000,
        ("",): 10_000,
    }
    assert_contiguous_slots(read_shards(folder))


def test_shards_are_balanced_and_rows_move_only_to_added_shard(
    spark, corpus, corpus_dir
):
    actual = queries.shuffled_shards(spark, corpus_dir)
    expected_sizes = [
        (n, len(text.encode()) + 1) for n, text in corpus("documents", "doc_id", "text")
    ]
    assert row_multiset(actual.select("doc_id", "size")) == row_multiset(expected_sizes)
    assert_contiguous_slots(actual)
    assert not actual.filter("grown_shard not in (shard, 8)").collect()
    assert all(
        70 < count < 155
        for count in row_multiset(actual.select("grown_shard")).values()
    )


def test_missing_shards_and_empty_input(table, folder):
    with pytest.raises(FileNotFoundError):
        read_shards(folder)
    write_shards(table([]), folder)
    assert not read_shards(folder).collect()
