"""Allow or block URLs using glob rules, all matched at once by a bit-parallel automaton.

A URL's canonical form is its host, with A-Z lowercased, followed by its path. In a glob, ``?``
matches one character other than ``/``, ``*`` matches any run of those, ``**`` also matches across
``/``, and a backslash escapes the next character. A glob must match the whole canonical form.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.words import text_bytes
from tillwatch.llm.workers import to_struct_array, make_text_udf

ALLOW, BLOCK = "allow", "block"

# Each state (about one per glob byte) needs 64 bytes of masks, so this caps the masks at 256 MB.
MAX_STATES = 2**22

# Number of 64-bit state words processed per batch, summed over all its URLs.
_WORDS_PER_BATCH = 2**16

_ONE, _TOP = np.uint64(1), np.uint64(63)
_ANY_BYTE = np.arange(256)
_NO_SLASH = _ANY_BYTE[_ANY_BYTE != ord("/")]
_UTF8_CONTINUATION_BYTES = np.arange(0x80, 0xC0)
_UTF8_LEAD_BYTES = np.setdiff1d(_NO_SLASH, _UTF8_CONTINUATION_BYTES)


class GlobAutomaton:
    """A Shift-And matcher with the states of all globs packed into an array of 64-bit words.

    A glob has a start state and one state per byte that it must consume. Each byte value has two
    masks: one for transitions from the preceding state and one for self-loops. No transition leads
    into a start state from its predecessor, so a match cannot carry over into the next glob.
    """

    def __init__(self, globs: Sequence[str]):
        num_states = sum(len(glob.encode()) + 1 for glob in globs)
        if num_states > MAX_STATES:
            raise ValueError(
                f"{num_states} states exceed {MAX_STATES}; apply rules in several sets"
            )
        self._enters, self._stays = np.zeros((2, 256, num_states // 64 + 1), np.uint64)
        self._starts, self._ends = np.zeros((2, num_states // 64 + 1), np.uint64)
        self._end_states = np.empty(len(globs), np.int64)
        state = -1
        for index, glob in enumerate(globs):
            state = self._end_states[index] = self._add(glob, state + 1)

    @staticmethod
    def _mark(masks: np.ndarray, state: int, byte_values=...) -> None:
        masks[byte_values, state // 64] |= _ONE << np.uint64(state % 64)

    def _add(self, glob: str, state: int) -> int:
        self._mark(self._starts, state)
        for token in re.findall(r"\\.|\*\*|.", glob, re.DOTALL):
            if token in ("*", "**"):
                self._mark(self._stays, state, _NO_SLASH if token == "*" else _ANY_BYTE)
            elif token == "?":
                state += 1
                self._mark(self._enters, state, _UTF8_LEAD_BYTES)
                self._mark(self._stays, state, _UTF8_CONTINUATION_BYTES)
            else:
                for byte in token[-1].encode():
                    state += 1
                    self._mark(self._enters, state, byte)
        self._mark(self._ends, state)
        return state

    def _final_states(
        self, content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ):
        """Run the automaton to the end of each text. Texts must be sorted by ascending length."""
        states = np.tile(self._starts, (len(starts), 1))
        for step, num_done in enumerate(
            np.searchsorted(lengths, np.arange(lengths[-1]), "right")
        ):
            active = states[num_done:]
            input_bytes = content[starts[num_done:] + step]
            shifted = active << _ONE
            shifted[:, 1:] |= active[:, :-1] >> _TOP
            active &= self._stays[input_bytes]
            active |= shifted & self._enters[input_bytes]
        return states

    def first_matches(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching glob for each text, or -1 if none matches."""
        content, offsets = text_bytes(texts)
        lengths = np.diff(offsets)
        matches = np.full(len(texts), -1)
        sort_order = np.argsort(lengths)
        batch_size = max(1, _WORDS_PER_BATCH // len(self._starts))
        for batch_start in range(0, len(texts), batch_size):
            rows = sort_order[batch_start : batch_start + batch_size]
            accepting = (
                self._final_states(content, offsets[rows], lengths[rows]) & self._ends
            )
            has_match = accepting.any(axis=1)
            word_indices = (accepting[has_match] != 0).argmax(axis=1)
            bits = accepting[has_match, word_indices]
            lowest_states = 64 * word_indices + np.bitwise_count(~bits & (bits - _ONE))
            matches[rows[has_match]] = np.searchsorted(self._end_states, lowest_states)
        return matches


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs that match any of the globs. The highest-ranked matching rule applies."""

    name: str
    globs: tuple[str, ...]
    verdict: str
    rank: int = 0


def _escape_glob(text: str) -> str:
    return re.sub(r"[\\*?]", r"\\\g<0>", text)


def build_site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """Build a rule for a path prefix on a host and its subdomains. Longer rules take precedence."""
    glob = f"{_escape_glob(host.encode().lower().decode() + path)}**"
    return UrlRule(host + path, (glob, f"*.{glob}"), verdict, len(host + path))


def build_host_keyword_rule(verdict: str, keyword: str) -> UrlRule:
    """Build a rule for hosts with a keyword before a dot or hyphen. Site rules take precedence."""
    globs = (
        f"{prefix}{_escape_glob(keyword)}{suffix}**"
        for prefix in ("", "*.", "*-")
        for suffix in ".-"
    )
    return UrlRule(keyword, tuple(globs), verdict)


# Host keywords that identify gambling, adult, pill-selling, spam and tracking sites.
BLOCKED_HOST_KEYWORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "spam",
    "ads",
    "adserver",
)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the canonical host and path after the first ``://``, dropping query and fragment."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def classify_urls(
    pages_df: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and ``verdict`` based on each row's ``url``.

    Ties in rank go to the rule listed first. If no rule matches, ``rule`` is null and ``verdict``
    is ``default``. No shuffle is required.

    A null URL, or one without ``://``, has an empty host and path. Long URLs are not truncated,
    and duplicate rows are each classified. Existing columns with these four names are replaced and
    all others preserved. Empty input produces empty output.
    """
    ranked_globs = [
        (glob, r) for r in sorted(rules, key=lambda r: -r.rank) for glob in r.globs
    ]
    outcomes = to_struct_array(
        rule=pa.array([None, *(rule.name for _, rule in ranked_globs)], pa.string()),
        verdict=pa.array([default, *(rule.verdict for _, rule in ranked_globs)]),
    )
    automaton = GlobAutomaton([glob for glob, _ in ranked_globs])
    broadcast_rules = pages_df.sparkSession.sparkContext.broadcast(
        (automaton, outcomes)
    )

    def classify_batch(urls: pa.Array) -> pa.Array:
        return broadcast_rules.value[1].take(
            broadcast_rules.value[0].first_matches(urls) + 1
        )

    host, path = parse_host_and_path(F.col("url"))
    outcome = make_text_udf(classify_batch, "rule string, verdict string")(
        F.concat("host", "path")
    )
    return pages_df.withColumns({"host": host, "path": path}).withColumns(
        {"rule": outcome["rule"], "verdict": outcome["verdict"]}
    )
