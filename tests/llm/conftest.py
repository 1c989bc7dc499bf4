"""Fixtures for the corpus tests."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tests.llm.support import DOCUMENT_SCHEMA
from tillwatch.llm.tokenizing import DEFAULT_TOKENIZER, DocumentEncoder


@pytest.fixture
def table(spark, tmp_path_factory):
    """Return a factory for Parquet-backed DataFrames, using the document schema by default."""

    def create_table(rows, schema_ddl: str = DOCUMENT_SCHEMA):
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
        path = tmp_path_factory.mktemp("table") / "rows.parquet"
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(pa.Table.from_pylist(records, schema), path)
        return spark.read.schema(schema_ddl).parquet(str(path))

    return create_table


@pytest.fixture(scope="session")
def corpus_dir(data_dir) -> str:
    """Return the sample corpus path: 1,000 documents, labels, benchmark, pages and embeddings."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return a function that reads selected columns of a sample corpus table as tuples."""

    def read_rows(name: str, *columns: str) -> list[tuple]:
        arrow_table = pq.read_table(f"{corpus_dir}/{name}.parquet")
        return list(zip(*(arrow_table[column].to_pylist() for column in columns)))

    return read_rows


@pytest.fixture(scope="session")
def encoder(spark) -> DocumentEncoder:
    return DocumentEncoder.load(spark)


@pytest.fixture(scope="session")
def ids_of():
    """Return a reference encoder that tokenizes the whole text and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
