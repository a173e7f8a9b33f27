"""Detect secrets in text and link related credential parts by proximity.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are always reported.
Weak matches, such as a user name or a short password, are reported only if a complementary part is nearby: a secret
requires an identifier or an endpoint, and an identifier or endpoint requires a secret.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stayrisk.llm.arrays import Batches
from stayrisk.llm.corpus import document_id, text_or_empty


class Detector(NamedTuple):
    """A regex whose last group captures the value. Values shorter than ``min_length`` are ignored."""

    kind: str
    role: str
    pattern: str
    min_length: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"([A-Za-z0-9+/_.=-]+)"

# Patterns must be valid in both RE2 (batch prefiltering) and Python's re (match offsets).
STRONG_DETECTORS = (
    Detector(
        "assign",
        "secret",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        min_length=8,
    ),
    Detector("access", "identifier", r"(AKIA[A-Z0-9]{12,})"),
    Detector("hex", "secret", r"([0-9a-f]{32,})"),
)
WEAK_DETECTORS = (
    Detector(
        "account",
        "identifier",
        rf"(?:\b|_)(?i:user(?:_?name|_?id)?|uid|login|(?:client|account|app|key)_?s?id){_ASSIGNMENT_PATTERN}([\w.@+-]+)",
    ),
    Detector(
        "weak_secret",
        "secret",
        rf"""(?:\b|_)(?i:pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|access|secret)_?key){_ASSIGNMENT_PATTERN}([^\s"',;&]+)""",
        min_length=4,
    ),
    Detector("opaque", "secret", r"""(?:^|[\s\v"'=:,])([A-Za-z0-9+/]{40,}={0,2})"""),
    Detector("url_account", "identifier", r"://([^\s/:@]+):[^\s/@]+@"),
    Detector("url_password", "secret", r"://[^\s/:@]*:([^\s/@]+)@"),
    Detector("url_host", "endpoint", r"://(?:[^\s/@]*@)?([A-Za-z0-9.-]+(?::[0-9]+)?)"),
    Detector(
        "host",
        "endpoint",
        rf"(?:\b|_)(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}((?:localhost|[\w-]+\.[\w.-]+)(?::[0-9]+)?)",
    ),
)

_SCOPE_BREAK = re.compile(r"\n[ \t\r]*(?=\n|\[[^\]\n]*\][ \t\r]*\n|---[ \t\r]*\n)")
_SPANS_SCHEMA = "array<struct<kind string, role string, start long, value_start long, end long, weak boolean, linked boolean>>"


class Span(NamedTuple):
    kind: str
    role: str
    start: int
    value_start: int
    end: int
    weak: bool
    linked: bool = False


def scan_secrets(
    docs: DataFrame, reach: int = 256, mask: str | None = None
) -> DataFrame:
    """Return ``doc_id, spans`` for every row of ``docs``, plus the redacted ``text`` if ``mask`` is given.

    A strong span covers the full regex match, with the value beginning at ``value_start``; a weak span covers only
    the value. Offsets are in code points and end-exclusive. Spans are ordered by start, then by detector, and spans
    of different kinds may overlap. ``linked`` is true if a complementary part is within ``reach`` characters in the
    same scope. Scopes are delimited by blank lines, ``[section]`` lines and ``---``. They never cross documents, so
    no shuffle is needed.

    Texts are never truncated. Null and empty texts have no spans; duplicate rows and null ids are preserved.
    Other columns are ignored, and empty input produces empty output.
    """
    spans_type = to_arrow_type(DataType.fromDDL(_SPANS_SCHEMA))
    prefilter_pattern = "|".join(
        detector.pattern
        for detector in STRONG_DETECTORS + WEAK_DETECTORS
        if _is_prefilter_detector(detector)
    )

    def scan_batches(batches: Batches) -> Batches:
        for batch in batches:
            texts, spans = batch["text"], [[] for _ in range(batch.num_rows)]
            for row_idx in pc.indices_nonzero(
                pc.match_substring_regex(texts, prefilter_pattern)
            ).to_pylist():
                spans[row_idx] = find_spans(texts[row_idx].as_py(), reach)
            columns = {"doc_id": batch["doc_id"], "spans": pa.array(spans, spans_type)}
            if mask is not None:
                masked = (
                    _mask_spans(text.as_py(), text_spans, mask)
                    for text, text_spans in zip(texts, spans, strict=True)
                )
                columns["text"] = pa.array(masked, pa.string())
            yield pa.record_batch(columns)

    schema = f"doc_id long, spans {_SPANS_SCHEMA}" + (
        "" if mask is None else ", text string"
    )
    return docs.select(document_id(), text_or_empty()).mapInArrow(scan_batches, schema)


def _is_prefilter_detector(detector: Detector) -> bool:
    """Return whether the prefilter needs this detector. Weak identifiers and endpoints never count without a secret."""
    return detector in STRONG_DETECTORS or detector.role == "secret"


def find_spans(text: str, reach: int) -> list[Span]:
    """Return all strong spans in ``text``, plus the weak spans that have a complementary part nearby."""
    strong = _find_matches(text, STRONG_DETECTORS, weak=False)
    weak = _find_matches(text, WEAK_DETECTORS, weak=True)
    span_by_range = {
        (span.value_start, span.end): span for span in reversed(strong + weak)
    }
    candidates = strong + [
        span for span in weak if span_by_range[span.start, span.end] is span
    ]
    if not candidates:
        return []
    candidates.sort(key=lambda span: span.start)

    # Shift consecutive scopes more than `reach` apart so the interval join cannot match across scopes.
    intervals = np.array([(span.start, span.end) for span in candidates])
    scope_ids = np.searchsorted(
        [match.start() for match in _SCOPE_BREAK.finditer(text)], intervals[:, 0]
    )
    intervals += (scope_ids * (reach + 1))[:, None]
    is_secret = np.array([span.role == "secret" for span in candidates])
    linked = np.empty(len(candidates), bool)
    for role_mask in (is_secret, ~is_secret):
        linked[role_mask] = _has_nearby_interval(
            intervals[role_mask], intervals[~role_mask], reach
        )
    spans = (
        span._replace(linked=is_linked)
        for span, is_linked in zip(candidates, linked.tolist(), strict=True)
    )
    return [span for span in spans if span.linked or not span.weak]


def _find_matches(text: str, detectors: Sequence[Detector], weak: bool) -> list[Span]:
    spans = []
    for kind, role, pattern, min_length in detectors:
        for match in re.finditer(pattern, text, re.ASCII):
            value_start, end = match.span(match.lastindex)
            if end - value_start >= min_length:
                spans.append(
                    Span(
                        kind,
                        role,
                        value_start if weak else match.start(),
                        value_start,
                        end,
                        weak,
                    )
                )
    return spans


def _has_nearby_interval(
    intervals: np.ndarray, other_intervals: np.ndarray, reach: int
) -> np.ndarray:
    """Compute an interval semi-join mask without enumerating pairs. ``other_intervals`` must be sorted by start."""
    running_max_end = np.append(-np.inf, np.maximum.accumulate(other_intervals[:, 1]))
    num_started = np.searchsorted(
        other_intervals[:, 0], intervals[:, 1] + reach, side="right"
    )
    return running_max_end[num_started] >= intervals[:, 0] - reach


def _mask_spans(text: str, spans: Sequence[Span], mask: str) -> str:
    segments, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= cursor:
            segments += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join(segments) + text[cursor:]
