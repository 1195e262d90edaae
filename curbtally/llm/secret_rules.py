"""High-confidence secret detection rules, and broader patterns that produce candidates for a model to score.

Python's regex engine tries a pattern without a literal prefix at every position. Substring search is much faster, so
it is used to find the few possible start positions, and the pattern is only tried at those.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbtally.llm.char_network import AFTER, BEFORE, Finding

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]+")
_HEX_DIGITS = string.digits + "abcdef"
_KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_.-"
_CANDIDATE = re.compile(
    "[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{10,}[A-Za-z0-9+/_-](?:==?(?![A-Za-z0-9\"']))?"
)
_CUE = r"""(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth(?:orization)?)["']?[ \t]*(?:=>|:=|[:=])"""
_SCHEME = r"(?:bearer|basic)[ \t]+"
# A value ends at its closing quote, or else at the next whitespace, excluding one trailing ".", "," or ";".
_VALUE = r"""(?:"([^"\n]+)"|'([^'\n]+)'|["']?([^\s"']\S*?)[.,;]?(?!\S))"""
_CUED_VALUE = re.compile(
    rf"(?:{_CUE}[ \t]*(?:{_SCHEME})?|bearer[ \t]+){_VALUE}", re.ASCII | re.IGNORECASE
)
# Every match of _ASSIGNMENT or _CUE starts with one of the corresponding keywords (case-insensitive).
_ASSIGNMENT_WORDS = (b"passw", b"secret", b"token", b"api")
_CUE_WORDS = (b"pass", b"pwd", b"secret", b"token", b"key", b"credential", b"auth")
# Any text that contains a rule match or a candidate also matches this pattern.
_PREFILTER_PATTERN = "[:=]|(?i:bearer)|[A-Za-z0-9+/_.-]{12}"


class Span(NamedTuple):
    """A range of code point offsets in a text; ``end`` is exclusive."""

    kind: str
    start: int
    end: int

    def finding(self, text: str) -> Finding:
        before = text[max(0, self.start - BEFORE) : self.start]
        after = text[self.end : self.end + AFTER]
        return Finding(before, text[self.start : self.end], after)


def prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Return ``(index, text)`` pairs for the texts that may contain a rule match or a candidate."""
    indices = np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN))
    return zip(indices.tolist(), texts.take(indices).to_pylist())


def find_rule_spans(text: str, whole_matches: bool = False) -> list[Span]:
    """Return each rule's leftmost matches that meet its minimum length, sorted by start offset and then rule order.

    An assignment span covers only the value, or starts at the name if ``whole_matches`` is set.
    """
    assignments = (
        _find_keyword_matches(_ASSIGNMENT_WORDS, _ASSIGNMENT, text)
        if _has_assignment_operator(text)
        else ()
    )
    spans = [
        Span("assign", *match.span(0 if whole_matches else 2))
        for match in assignments
        if len(match[2]) >= 6
    ]
    spans += [
        Span("access", *match.span())
        for match in _ACCESS_KEY.finditer(text)
        if len(match[0]) >= 20
    ]
    spans += [Span("hex", *run) for run in _runs(text, _HEX_DIGITS, 24)]
    return sorted(spans, key=lambda span: span.start)


def find_candidate_spans(text: str, known_spans: Sequence[Span]) -> list[Span]:
    """Return runs of 12+ key characters and values after a credential cue, unless fully covered by ``known_spans``."""
    uncovered_mask = bytearray(b"\1") * len(text)
    for span in known_spans:
        uncovered_mask[span.start : span.end] = bytes(span.end - span.start)
    # A run contains at most one candidate. The next three characters determine whether it has padding.
    run_matches = (
        _CANDIDATE.search(text, start, end + 3)
        for start, end in _runs(text, _KEY_CHARACTERS, 12)
    )
    ranges = {match.span() for match in run_matches if match}
    cues = _CUE_WORDS if _has_assignment_operator(text) else ()
    ranges |= {
        match.span(match.lastindex)
        for match in _find_keyword_matches((*cues, b"bearer"), _CUED_VALUE, text)
    }
    return [
        Span("learned", start, end)
        for start, end in sorted(ranges)
        if uncovered_mask.find(1, start, end) >= 0
    ]


def _has_assignment_operator(text: str) -> bool:
    return ":" in text or "=" in text


def _find_keyword_matches(
    words: Sequence[bytes], pattern: re.Pattern, text: str
) -> Iterator[re.Match]:
    """Yield the same matches as ``pattern.finditer(text)`` if each starts with one of ``words`` (case-insensitive)."""
    lowered, starts = _encode_latin1(text).lower(), []
    for word in words:
        start = -1
        while (start := lowered.find(word, start + 1)) >= 0:
            starts.append(start)
    last_end = 0
    for start in sorted(starts):
        if start >= last_end and (match := pattern.match(text, start)):
            last_end = match.end()
            yield match


def _runs(text: str, alphabet: str, least: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for each maximal run of ``least`` or more characters from an ASCII ``alphabet``."""
    mask = _encode_latin1(text).translate(_build_membership_table(alphabet)) + b"\0"
    min_run, end = b"\1" * least, 0
    while (start := mask.find(min_run, end)) >= 0:
        end = mask.find(0, start)
        yield start, end


@cache
def _build_membership_table(alphabet: str) -> bytes:
    return bytes(chr(code) in alphabet for code in range(256))


def _encode_latin1(text: str) -> bytes:
    """Encode as Latin-1, replacing unsupported characters with ``?`` so that byte offsets match text offsets."""
    return text.encode("latin-1", "replace")
