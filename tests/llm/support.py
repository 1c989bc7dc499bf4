"""Helpers for the corpus tests. All test text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "record",
    "size",
    "count",
    "bucket",
    "shard",
    "slot",
    "score",
    "rule",
    "host",
    "overlap",
    "piece",
    "start",
    "length",
    "lot",
    "digest",
    "vector",
    "kept",
    "tree",
    "row",
    "a.b",
    "c`d",
)


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return documents with nulls, blanks, long text, unusual characters and duplicate rows/IDs."""
    rng = random.Random(0)
    duplicate_text = random_text(rng, 30)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One"),
        (5, "Ünïcödé\u00a0ÉTÉ 漢字\u3000🙂 it's  12,50 € <|endoftext|>!\n\nEnd \x00 "),
        (6, random_text(rng, 60_000)),
        (7, "x" * 3_000),
        (8, duplicate_text),
        (8, duplicate_text),
        (9, random_text(rng, 20)),
        (9, random_text(rng, 25)),
        (None, random_text(rng, 10)),
        (None, None),
        (-(2**63), random_text(rng, 8)),
        (2**63 - 1, random_text(rng, 9)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(
        {**extra_columns, "tags": F.create_map(F.lit("key"), F.lit(1))}
    )


def extract_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component using union-find."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
