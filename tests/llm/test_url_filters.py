"""Tests for the glob automaton against a regex reference, and for rules on synthetic URLs."""

import random
import re

import pyarrow as pa
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import row_multiset
from tillwatch.llm import queries, url_filters
from tillwatch.llm.url_filters import (
    ALLOW,
    BLOCK,
    GlobAutomaton,
    build_host_keyword_rule,
    classify_urls,
)

WILDCARDS = {"**": ".*", "*": "[^/]*", "?": "[^/]"}


def glob_to_regex(glob: str) -> re.Pattern:
    tokens = re.findall(r"\\.|\*\*|.", glob)
    return re.compile(
        "".join(WILDCARDS.get(token) or re.escape(token[-1]) for token in tokens)
    )


@pytest.mark.parametrize("seed", range(10))
def test_first_matching_glob_agrees_with_regex_reference(seed):
    rng = random.Random(seed)
    tokens = [*"aab/é漢?*", "**", r"\*"]
    globs = ["".join(rng.choices(tokens, k=rng.randrange(4, 12))) for _ in range(150)]
    globs = [
        "a" * 70 + "*" + "b" * 70,
        "",
        *(glob for glob in globs if glob.count("*") < 5),
    ]
    texts = ["".join(rng.choices("aab/é漢*", k=rng.randrange(10))) for _ in range(500)]
    texts += ["a" * 80 + "b" * 70, "a" * 69 + "b" * 80]
    patterns = list(map(glob_to_regex, globs))
    expected = [
        next((i for i, p in enumerate(patterns) if p.fullmatch(t)), -1) for t in texts
    ]
    assert len(set(expected)) > 10
    assert GlobAutomaton(globs).first_matches(pa.array(texts)).tolist() == expected


def test_longest_matching_rule_applies_to_edge_case_urls(table):
    long_path = "/es/" + "x" * 20_000
    cases = {
        "x://WWW.Example.com/en/a?x#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        "x://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?/en/": ("example.com", "", None, ALLOW),
        "http://net/fr/\n": ("net", "/fr/\n", "net/fr/", BLOCK),
        f"http://É.net{long_path}": ("É.net", long_path, "net/es/", BLOCK),
        "http://a.org/b.net/es/?u=http://net/es/": ("a.org", "/b.net/es/", None, ALLOW),
        "http://best-casino.org": ("best-casino.org", "", "casino", BLOCK),
        "http://casino.com/": ("casino.com", "/", "com/", ALLOW),
        "http://occasinos.org/casino.html": (
            "occasinos.org",
            "/casino.html",
            None,
            ALLOW,
        ),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = with_conflicting_columns(
        table([(url,) for url in cases] * 2, "url string")
    )
    result_df = classify_urls(
        pages_df, [build_host_keyword_rule(BLOCK, "casino"), *queries.SITE_RULES]
    )
    assert set(result_df.columns) == {*pages_df.columns, "path", "verdict"}
    expected = [(url, *outcome) for url, outcome in cases.items()]
    assert row_multiset(
        result_df.select("url", "host", "path", "rule", "verdict")
    ) == row_multiset(expected * 2)


def test_url_verdicts_match_reference_on_sample_pages(spark, corpus_dir):
    for page in queries.url_verdicts(spark, corpus_dir).collect():
        matching_rules = [
            (len(rule.name), rule.name, rule.verdict)
            for rule in queries.SITE_RULES
            for host, _, path in [rule.name.partition("/")]
            if f".{page.host}".endswith(f".{host}") and page.path.startswith(f"/{path}")
        ]
        fallback = (0, None, BLOCK if page.host_word else ALLOW)
        assert (page.rule, page.verdict) == max(matching_rules, default=fallback)[1:]


def test_empty_rules_empty_input_and_state_limit(table, monkeypatch):
    assert (
        classify_urls(table([("a://b",)], "url string"), [], BLOCK).first().verdict
        == BLOCK
    )
    assert not classify_urls(table([], "url string"), queries.SITE_RULES).collect()
    monkeypatch.setattr(url_filters, "MAX_STATES", 5)
    with pytest.raises(ValueError, match="several sets"):
        GlobAutomaton(["example"])
