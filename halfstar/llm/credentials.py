"""Detect credentials in text by linking their components.

A credential has up to three components: an identifier, a secret and an endpoint. Strong matches
are identifiable by format alone. Weak matches, such as a user name, a host or a short password,
are common in harmless text, so they are reported only if an interval join finds a complementary
component nearby in the same scope. Scopes never cross documents, so the join needs no shuffle.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from halfstar.llm.columns import map_texts

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 200


class CredentialKind(NamedTuple):
    """A detection rule. The value is the pattern's capture group, if any, or else the full match."""

    name: str
    role: str
    is_strong: bool
    pattern: str
    min_length: int = 1
    mixes: tuple[str, ...] = ()


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""([^\s"',;]+)"""
_HOST_PATTERN = r"([A-Za-z0-9][A-Za-z0-9.-]*(?::[0-9]+)?)"

# Detection rules. Their order breaks ties between spans with the same start offset.
CREDENTIAL_KINDS = (
    CredentialKind(
        "assign",
        SECRET,
        True,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        min_length=6,
    ),
    CredentialKind("access", IDENTIFIER, True, r"AKIA[A-Z0-9]{16,}"),
    CredentialKind("hex", SECRET, True, r"[0-9a-f]{24,}"),
    CredentialKind(
        "password",
        SECRET,
        False,
        rf"(?i:password|passwd|passphrase|\bpass|\bpwd){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    # Random keys mix lowercase, uppercase and digits; long words and most paths don't.
    CredentialKind(
        "key",
        SECRET,
        False,
        r"[A-Za-z0-9+/]{40,}={0,2}",
        mixes=("[a-z]", "[A-Z]", "[0-9]"),
    ),
    CredentialKind("userinfo", SECRET, False, r"://([^\s:/@]*:[^\s/@]+)@"),
    CredentialKind(
        "user",
        IDENTIFIER,
        False,
        rf"(?i:user(?:_?name|_?id)?|login|client_?id){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    CredentialKind(
        "url",
        ENDPOINT,
        False,
        rf"\b[a-z][a-z0-9+]{{1,20}}://(?:[^\s/@]+@)?{_HOST_PATTERN}",
    ),
    CredentialKind(
        "host",
        ENDPOINT,
        False,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}{_HOST_PATTERN}",
    ),
)
STRONG_KINDS = tuple(kind.name for kind in CREDENTIAL_KINDS if kind.is_strong)
# A scope ends at a blank line, a section header such as [default], or a separator such as ---.
SCOPE_BREAK = r"\n[ \t\r]*(?:\n|\[[\w .-]+\]|---)"
SPANS_TYPE = "array<struct<kind: string, start: long, end: long, linked: boolean>>"


class Span(NamedTuple):
    """A detected credential component. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    linked: bool


def credential_spans(
    text: Column | str, reach: int = MAX_LINK_DISTANCE, *, with_names: bool = False
) -> Column:
    """Return an array of ``Span`` structs, sorted by start and then by ``CREDENTIAL_KINDS`` order.

    Matches of the same kind are leftmost and non-overlapping. An assignment's span covers only its
    value; ``with_names`` extends a strong assignment's span to the full match, including the name.
    Strong matches are always reported. A weak secret requires an identifier or endpoint within
    ``reach`` characters in the same scope, and a weak identifier or endpoint likewise requires a
    secret; ``linked`` indicates whether such a match exists. Null or empty text returns an empty
    array, and text is never truncated. Duplicate rows get the same result, other columns are
    ignored, and an empty DataFrame stays empty.
    """
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "linked": pa.bool_(),
        }
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans: list[list[Span]] = [[]] * len(texts)
        for row_index in pc.indices_nonzero(_prefilter_texts(texts)).to_pylist():
            spans[row_index] = _find_spans(texts[row_index].as_py(), reach, with_names)
        return pa.array(spans, pa.list_(span_type))

    return map_texts(text, scan_batch, SPANS_TYPE)


def redacted(
    text: Column | str, replacement: str = "[REDACTED]", reach: int = MAX_LINK_DISTANCE
) -> Column:
    """Replace the spans found by ``credential_spans`` with ``replacement``.

    Null becomes an empty string, and text is never truncated. Adjacent or overlapping spans are
    merged and replaced once. Duplicate rows get the same result, and an empty DataFrame stays empty.
    """

    def redact_text(text: str) -> str:
        segments, offset = [], 0
        for span in _find_spans(text, reach):
            if span.start > offset or not segments:
                segments.append(text[offset : span.start])
            offset = max(offset, span.end)
        return replacement.join([*segments, text[offset:]])

    def redact_batch(texts: pa.Array) -> pa.Array:
        candidate_mask = _prefilter_texts(texts)
        redacted_texts = pa.array(
            map(redact_text, texts.filter(candidate_mask).to_pylist()), texts.type
        )
        return pc.replace_with_mask(texts, candidate_mask, redacted_texts)

    return map_texts(text, redact_batch, "string")


def starred_out(data: bytes, reach: int = MAX_LINK_DISTANCE) -> bytes:
    """Mask each byte of the ``credential_spans`` in UTF-8 data with ``*``, preserving byte offsets."""
    if not _prefilter_texts(pa.array([data.decode(errors="replace")]))[0].as_py():
        return data
    text = data.decode(errors="surrogateescape")
    segments = []
    offset = 0
    for span in _find_spans(text, reach):
        start = max(span.start, offset)
        end = max(span.end, offset)
        segments += text[offset:start], "*" * len(
            text[start:end].encode(errors="surrogateescape")
        )
        offset = end
    return "".join([*segments, text[offset:]]).encode(errors="surrogateescape")


def _prefilter_texts(texts: pa.Array) -> pa.BooleanArray:
    """Flag texts that may contain a strong match or a secret, in one linear-time regex pass."""
    patterns = (
        kind.pattern
        for kind in CREDENTIAL_KINDS
        if kind.is_strong or kind.role == SECRET
    )
    return pc.match_substring_regex(texts, "|".join(patterns))


def _find_spans(text: str, reach: int, with_names: bool = False) -> list[Span]:
    matches = sorted(
        (start, kind_index, end, match_start)
        for kind_index, kind in enumerate(CREDENTIAL_KINDS)
        for match_start, start, end in _find(kind, text)
    )
    starts, kind_indices, ends, match_starts = (
        np.array(matches, np.int64).reshape(-1, 4).T
    )
    is_strong = np.array([kind.is_strong for kind in CREDENTIAL_KINDS])[kind_indices]
    is_secret = np.array([kind.role == SECRET for kind in CREDENTIAL_KINDS])[
        kind_indices
    ]

    # Offset each scope by more than `reach` so the interval join cannot match across scopes.
    scope_breaks = [match.start() for match in re.finditer(SCOPE_BREAK, text)]
    scope_offsets = np.searchsorted(scope_breaks, starts) * (reach + 1)
    shifted_starts = starts + scope_offsets
    shifted_ends = ends + scope_offsets
    is_linked = np.zeros(len(matches), bool)
    for mask in (is_secret, ~is_secret):
        max_ends = _max_interval_end(
            shifted_starts[~mask], shifted_ends[~mask], shifted_ends[mask] + reach
        )
        is_linked[mask] = max_ends >= shifted_starts[mask] - reach

    is_uncovered = _max_interval_end(starts[is_strong], ends[is_strong], starts) < ends
    is_reported = is_strong | (is_linked & is_uncovered)
    fields = (
        np.where(is_strong & with_names, match_starts, starts),
        kind_indices,
        ends,
        is_linked,
    )
    records = sorted(zip(*(field[is_reported].tolist() for field in fields)))
    return [
        Span(CREDENTIAL_KINDS[kind_index].name, start, end, linked)
        for start, kind_index, end, linked in records
    ]


def _find(kind: CredentialKind, text: str) -> Iterator[tuple[int, int, int]]:
    """Yield ``(match_start, value_start, value_end)`` for each valid match of ``kind``."""
    for match in re.finditer(kind.pattern, text, re.ASCII):
        value = match[match.re.groups]
        if len(value) >= kind.min_length and all(
            re.search(char_class, value) for char_class in kind.mixes
        ):
            yield match.start(), *match.span(match.re.groups)


def _max_interval_end(
    starts: np.ndarray, ends: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the maximum end among the intervals that start at or before each limit.

    This is a sort-merge interval join, so the intervals must be sorted by start.
    """
    running_max = np.maximum.accumulate(np.append(np.iinfo(np.int64).min, ends))
    return running_max[np.searchsorted(starts, limits, side="right")]
