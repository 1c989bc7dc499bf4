"""Test suffix-automaton decontamination against a brute-force search. All text is synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from tests.llm.support import (
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
    extract_words,
)
from tests.support import row_multiset
from tillwatch.llm import queries
from tillwatch.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tillwatch.llm.suffix_automaton import SuffixAutomaton

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id long, text string"


def brute_force_contamination(
    docs: list[tuple], items: list[tuple], window: int = 13
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = extract_words(text, WORD_PATTERN)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    report = []
    for doc_id, text in docs:
        words = extract_words(text, WORD_PATTERN)
        hits = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    hits.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        item_ids = tuple(sorted(map(str, matched_ids)))
        report.append(
            (doc_id, len(words), len(hits), item_ids, 0 < len(words) <= 20 * len(hits))
        )
    return report


def collect_contamination_report(report_df) -> list[tuple]:
    rows = report_df.collect()
    return [
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated) for r in rows
    ]


@pytest.mark.parametrize("seed", range(20))
def test_automaton_finds_longest_match_across_items(seed):
    rng = random.Random(seed)
    items = [bytes(rng.choices(range(3), k=rng.randrange(1, 15))) for _ in range(5)]
    text = bytes(rng.choices(range(4), [9, 9, 9, 1], k=100))
    expected_lengths = [
        max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in item for item in items)
        )
        for end in range(1, len(text) + 1)
    ]
    automaton = SuffixAutomaton(list(enumerate(items)), window=4)
    assert [length for _, length in automaton.matches(text)] == expected_lengths


@pytest.mark.parametrize("block_words", [60, 10_000])
def test_short_and_overlapping_items_and_edge_cases_match_brute_force(
    table, block_words
):
    rng = random.Random(0)
    rule = ContaminationRule(window=6)
    items = [
        (n % 25, random_text(rng, rng.randrange(3, 12), vocabulary=4))
        for n in range(30)
    ]
    items += [
        (40, "ONE!"),
        (41, None),
        (42, "..."),
        (None, "ÉtÉ 漢字"),
        (43, make_edge_case_documents()[7][1]),
    ]
    docs = [
        (n, random_text(rng, rng.randrange(40), vocabulary=5)) for n in range(100, 400)
    ]
    docs += make_edge_case_documents()
    benchmark = with_conflicting_columns(table(items, ITEM_SCHEMA))
    actual = find_contamination(
        with_conflicting_columns(table(docs)), benchmark, rule, block_words
    )
    assert row_multiset(collect_contamination_report(actual)) == row_multiset(
        brute_force_contamination(docs, items, rule.window)
    )


def test_sample_corpus_matches_brute_force(spark, corpus, corpus_dir):
    docs = corpus("documents", "doc_id", "text")
    items = corpus("benchmark", "item_id", "text")
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, ids, contaminated in brute_force_contamination(docs, items)
    ]
    assert any(row[-1] for row in expected)
    assert row_multiset(
        queries.benchmark_contamination(spark, corpus_dir)
    ) == row_multiset(expected)


def test_removes_spans_that_meet_length_or_coverage_threshold(table):
    rng = random.Random(0)
    short = random_text(rng, 13)
    long = random_text(rng, 51)
    filler = "é " * 247
    benchmark = table([(1, short), (2, long)], ITEM_SCHEMA)
    cases = {
        f"{filler}({short.upper()})": f"{filler}()",
        f"{filler}{short} more": f"{filler}{short} more",
        f"{filler * 6}{long}. {filler}{short}": f"{filler * 6}. {filler}{short}",
        short: "",
        None: None,
    }
    docs = with_conflicting_columns(table(enumerate(cases)))
    cleaned_df = remove_contaminated_spans(docs, benchmark)
    filtered_df = drop_contaminated(docs, benchmark)
    assert cleaned_df.dtypes == filtered_df.dtypes == docs.dtypes
    assert row_multiset(cleaned_df.select("doc_id", "text")) == row_multiset(
        enumerate(cases.values())
    )
    assert row_multiset(filtered_df.select("doc_id", "text")) == row_multiset(
        (n, list(cases)[n]) for n in (1, 2, 4)
    )


def test_empty_benchmark_or_documents(table):
    assert collect_contamination_report(
        find_contamination(table([(1, "a b")]), table([], ITEM_SCHEMA))
    ) == [(1, 2, 0, (), False)]
    assert not find_contamination(table([]), table([(1, "a")], ITEM_SCHEMA)).collect()
