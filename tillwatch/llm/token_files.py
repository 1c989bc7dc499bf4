"""Store token ids as Arrow stream files of fixed-length sequences for zero-copy loading.

Documents are packed contiguously within a file and may span sequences. Each row is one sequence:

- ``input_ids``: a fixed-size list of uint16, or of uint32 if the vocabulary needs it;
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of the file;
- ``doc_ids``, ``doc_ends``: the documents ending in this sequence and their exclusive end offsets.

The Parquet table ``manifest`` lists the files in order. Each task attempt writes to a unique file
and Spark commits one manifest row per task, so orphaned files from lost executors are never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillwatch.llm.records import with_distribution_key
from tillwatch.llm.tokenizing import DocumentEncoder
from tillwatch.llm.workers import (
    to_binary_array,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    split_by_text_bytes,
)
from tillwatch.session import get_shuffle_partitions
from tillwatch.sources.files import Location
from tillwatch.sources.inputs import create_literal_df

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "part int, file string, documents long, tokens long, sequences long"


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _file_schema(vocabulary_size: int, sequence_length: int) -> pa.Schema:
    id_type = pa.uint16() if vocabulary_size <= 2**16 else pa.uint32()
    return pa.schema(
        {
            "input_ids": pa.list_(id_type, sequence_length),
            "attention_mask": pa.list_(pa.bool_(), sequence_length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_ends": pa.list_(pa.int32()),
        }
    )


class _SequenceWriter:
    """Packs a stream of documents into sequences, buffering at most one partial sequence."""

    def __init__(self, stream: pa.ipc.RecordBatchStreamWriter, schema: pa.Schema):
        self._stream, self._schema = stream, schema
        list_type = schema.field("input_ids").type
        self._length = list_type.list_size
        self._ids = np.empty(0, list_type.value_type.to_pandas_dtype())
        self._doc_ids = pa.array([], pa.int64())
        self._ends = np.empty(0, np.int64)
        self.totals = {"documents": 0, "tokens": 0, "sequences": 0}

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append documents and write all complete sequences as one batch."""
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ends = np.concatenate([self._ends, offsets[1:] + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids.astype(self._ids.dtype)])
        self._write(len(self._ids) // self._length * self._length)

    def finish(self) -> None:
        """Flush any buffered tokens as a padded sequence."""
        self._write(len(self._ids))

    def _write(self, num_tokens: int) -> None:
        if not num_tokens:
            return
        ids = np.pad(self._ids[:num_tokens], (0, -num_tokens % self._length))
        mask = np.pad(np.ones(num_tokens, bool), (0, len(ids) - num_tokens))
        doc_offsets = np.searchsorted(
            self._ends, np.arange(0, len(ids) + 1, self._length), "right"
        )
        num_docs = int(doc_offsets[-1])
        doc_ends = (self._ends[:num_docs] - 1) % self._length + 1
        columns = [
            pa.FixedSizeListArray.from_arrays(ids, self._length),
            pa.FixedSizeListArray.from_arrays(mask, self._length),
            to_list_array(self._doc_ids[:num_docs], doc_offsets),
            to_list_array(doc_ends.astype(np.int32), doc_offsets),
        ]
        self._stream.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._ends = (
            self._ids[num_tokens:],
            self._ends[num_docs:] - num_tokens,
        )
        self._doc_ids = self._doc_ids[num_docs:]
        for name, count in zip(
            self.totals, (num_docs, num_tokens, len(doc_offsets) - 1)
        ):
            self.totals[name] += count


def write_token_files(
    docs_df: DataFrame,
    folder: Location,
    encoder: DocumentEncoder,
    sequence_length: int = 2048,
) -> None:
    """Tokenize (``doc_id``, ``text``) rows and write them to a new folder in ascending id order.

    Writes at most one file per shuffle partition. The folder must be accessible to Arrow from the
    executors, for example on a mounted disk, HDFS or S3.

    A null or empty text produces only the end token, and a very long one spans many sequences.
    Null ids sort first. Rows with duplicate ids are all written, ordered by a hash of their text.
    Other columns are ignored, and empty input produces no token files.
    """
    if folder.exists():
        raise FileExistsError(folder.uri)
    folder.make_folder()
    uri = folder.full_uri()
    schema = _file_schema(encoder.vocabulary_size, sequence_length)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"part-{partition_id:06d}-{uuid.uuid4().hex}.arrows"
        filesystem, path = _resolve_file_system(f"{uri}/{file_name}")
        with filesystem.open_output_stream(path) as file, pa.ipc.new_stream(
            file, schema
        ) as stream:
            writer = _SequenceWriter(stream, schema)
            for batch in chain([first_batch], batches):
                for start, end in split_by_text_bytes(batch["text"]):
                    doc_ids, texts = batch[start:end].columns
                    writer.add(doc_ids, *encoder.encode(texts))
            writer.finish()
        row = {
            "part": pa.scalar(partition_id, pa.int32()),
            "file": file_name,
            **writer.totals,
        }
        yield pa.RecordBatch.from_pylist([row])

    sorted_df = (
        with_distribution_key(
            docs_df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        )
        .select("record.*", "lot")
        .repartitionByRange(
            get_shuffle_partitions(docs_df.sparkSession), "doc_id", "lot"
        )
        .sortWithinPartitions("doc_id", "lot")
        .drop("lot")
    )
    map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        (folder / _MANIFEST).uri
    )


def list_token_files(folder: Location) -> list[Row]:
    """Return the folder's files in order, with their document, token and sequence counts."""
    manifest_df = folder.spark.read.schema(_MANIFEST_SCHEMA).parquet(
        (folder / _MANIFEST).uri
    )
    return sorted(manifest_df.collect())


def _reassemble_documents(
    batches: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble one file's documents. ``start`` is the token count of all preceding files."""
    pending: list[np.ndarray] = []
    for batch in batches:
        ids, mask, doc_ids, doc_ends = batch.columns
        rows = doc_ends.value_parent_indices().to_numpy()
        ends = (
            sum(map(len, pending))
            + rows * ids.type.list_size
            + doc_ends.flatten().to_numpy()
        )
        pending.append(ids.flatten().filter(mask.flatten()).to_numpy())
        if len(ends):
            token_ids = np.concatenate(pending, dtype="<u4")
            offsets = np.concatenate([[0], ends])
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.flatten(),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": to_binary_array(token_ids, offsets),
                }
            )
            pending = [token_ids[ends[-1] :]]
            start = start + ends[-1]


def read_token_files(folder: Location) -> DataFrame:
    """Read the tokenized documents, using one task per file.

    Returns ``doc_id``, ``start`` (the token count of all preceding documents, excluding padding),
    ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit integers).
    """
    uri = folder.full_uri()
    files = list_token_files(folder)
    starts = accumulate((file.tokens for file in files), initial=0)
    tasks = [
        {"task": task_id, "file": file.file, "start": start}
        for task_id, (file, start) in enumerate(zip(files, starts))
    ]

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in chain.from_iterable(batch.to_pylist() for batch in batches):
            filesystem, path = _resolve_file_system(f"{uri}/{task['file']}")
            with filesystem.open_input_stream(path) as file:
                yield from _reassemble_documents(
                    pa.ipc.open_stream(file), task["start"]
                )

    tasks_df = create_literal_df(
        folder.spark, tasks, "task int, file string, start long"
    )
    partitioned_df = tasks_df.repartitionById(max(1, len(tasks)), F.col("task"))
    return map_batches(
        partitioned_df,
        read_partition,
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


class TokenFile:
    """Zero-copy random access to a memory-mapped token file on a mounted disk."""

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(path)))
        self._starts = lengths_to_offsets([len(batch) for batch in self._batches])

    def __len__(self) -> int:
        return int(self._starts[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views into the file."""
        index = range(len(self))[index]
        batch_index = np.searchsorted(self._starts, index, "right") - 1
        row = self._batches[batch_index].slice(index - self._starts[batch_index], 1)
        return row["input_ids"].flatten().to_numpy(), row["attention_mask"].flatten()
