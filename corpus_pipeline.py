"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes a SparkSession, the output of the previous stage and the input table directory.
Run as a script to write the final sequences: ``corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.decontamination import drop_contaminated
from tillwatch.llm.near_duplicates import drop_near_duplicates
from tillwatch.llm.packing import assemble_sequences, assign_slots, split_into_chunks
from tillwatch.llm.queries import read_table, trained_toxicity_filter
from tillwatch.llm.tokenizing import DocumentEncoder
from tillwatch.operators.staging import Staged
from tillwatch.session import build_session


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that score at or above the toxicity threshold for their language."""
    return trained_toxicity_filter(spark, sf_dir).drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def filter_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token IDs, checksum and position in a sequence."""
    chunks = assign_slots(split_into_chunks(docs, DocumentEncoder.load(spark)))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", filter_contaminated_documents),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    staged = None
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        staged = staged.succeeded_by(result) if staged else Staged(result)
        docs = staged.rows
    return docs


def main() -> None:
    """Run the pipeline and store one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session("corpus"), args.tables)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
