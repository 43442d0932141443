"""Secret detection and redaction using regex patterns, plus a CRF tagger for what they miss.

Both scan each text in full, in a single pass without a shuffle. Span offsets are in code points and
the end is exclusive. Null and empty texts have no spans. Rows with null or duplicate ids are scanned
like any other, and empty input produces empty output.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.llm import crf
from stratolake.llm.batches import (
    Ragged,
    to_ragged_bytes,
    apply_text_udf,
    sanitize_text,
)
from stratolake.llm.frames import sample_training_rows
from stratolake.llm.secret_examples import generate_examples
from stratolake.llm.secret_features import FEATURE_COUNT, extract_features
from stratolake.llm.words import is_continuation

# Maps each kind to (regex whose last group captures the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
CRF_KIND = "crf"
SPAN_KINDS = (*PATTERNS, CRF_KIND)

PASSAGE_CHARS = 100
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """The offsets of a secret in its text, and the detector (regex or CRF) that found it."""

    kind: str
    start: int
    end: int


def train_tagger(docs: DataFrame, max_examples: int = 3000, seed: int = 0) -> crf.Crf:
    """Train the tagger on ``max_examples`` synthetic examples built from passages of ``docs``.

    Up to ``max_examples`` passages of ``PASSAGE_CHARS`` characters are sampled by hash and collected
    to the driver. They give the tagger examples of ordinary text in this corpus.
    """
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    position = 1 + F.pmod(
        doc_hash, F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1))
    ).cast("int")
    passage = sanitize_text(F.substr("text", position, F.lit(PASSAGE_CHARS)))
    sampled = sample_training_rows(
        docs.select("doc_id", passage.alias("passage")), max_examples
    )
    examples = list(
        generate_examples(
            [row.passage for row in sampled.collect()], max_examples, seed
        )
    )

    texts = to_ragged_bytes(pa.array([text for text, _ in examples]))
    tokens, features = extract_features(texts)
    tags = np.full(len(tokens.starts), crf.OUTSIDE)
    for (text, spans), text_offset in zip(examples, texts.bounds):
        for span in spans:
            byte_offsets = [
                text_offset + len(text[:char_offset].encode()) for char_offset in span
            ]
            start, stop = np.searchsorted(tokens.starts, byte_offsets)
            tags[start], tags[start + 1 : stop] = crf.BEGIN, crf.INSIDE
    return crf.fit(features, Ragged(tags, tokens.bounds), FEATURE_COUNT)


def scan_secrets(
    docs: DataFrame, tagger: crf.Crf, whole_matches: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of ``(kind, start, end)`` structs.

    Spans are sorted by start, then in ``SPAN_KINDS`` order. All regex spans are included, even if
    they overlap; a CRF span is dropped if a regex span covers it. An assignment's span covers only
    its value; with ``whole_matches`` it starts at the name, such as ``password``.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_secret_spans(texts, tagger, whole_matches)
        return pa.array([spans_by_row[row] for row in range(len(texts))], SPANS_TYPE)

    spans = apply_text_udf(
        scan_batch, "array<struct<kind: string, start: long, end: long>>"
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact(
    docs: DataFrame,
    tagger: crf.Crf,
    marker: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace the spans that ``scan_secrets`` reports in ``text`` with ``marker``.

    Overlapping or adjacent spans are merged. If given, ``length_column`` is updated for redacted
    rows. All other rows are returned unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, spans in _find_secret_spans(texts, tagger).items():
            text, parts, cursor = texts[row].as_py(), [], 0
            for span in spans:
                if span.start > cursor or not parts:
                    parts += [text[cursor : span.start], marker]
                cursor = max(cursor, span.end)
            redacted[row] = "".join(parts) + text[cursor:]
        return pa.array(redacted, pa.string())

    redacted_text = apply_text_udf(redact_batch, "string")
    updates = {"text": F.coalesce(redacted_text, "text")}
    if length_column:
        updates[length_column] = F.coalesce(F.length(redacted_text), length_column)
    return docs.withColumns(updates)


def _find_secret_spans(
    texts: pa.Array, tagger: crf.Crf, whole_matches: bool = False
) -> dict[int, list[Span]]:
    """Return secret spans keyed by row index in ``texts``, omitting rows that have none."""
    spans_by_row = defaultdict(list)
    for row, span in (
        *_find_regex_spans(texts, whole_matches),
        *_find_crf_spans(to_ragged_bytes(texts), tagger),
    ):
        spans_by_row[row].append(span)
    for spans in spans_by_row.values():
        spans[:] = _drop_covered_crf_spans(
            sorted(spans, key=lambda span: (span.start, SPAN_KINDS.index(span.kind)))
        )
    return spans_by_row


def _drop_covered_crf_spans(spans: list[Span]) -> Iterator[Span]:
    max_end = 0
    for span in spans:
        if span.kind != CRF_KIND or span.end > max_end:
            max_end = max(max_end, span.end)
            yield span


def _find_regex_spans(
    texts: pa.Array, whole_matches: bool
) -> Iterator[tuple[int, Span]]:
    for kind, (pattern, min_length) in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                start, end = match.span(match.lastindex)
                if end - start >= min_length:
                    yield row, Span(
                        kind, match.start() if whole_matches else start, end
                    )


def _find_crf_spans(texts: Ragged, tagger: crf.Crf) -> Iterator[tuple[int, Span]]:
    tokens, features = extract_features(texts)
    tags = tagger.decode(features, tokens.bounds)
    starts = tokens.starts[tags == crf.BEGIN]
    ends = tokens.ends[(tags != crf.OUTSIDE) & (np.roll(tags, -1) != crf.INSIDE)]
    rows = np.searchsorted(texts.bounds, starts, "right") - 1

    offsets = np.stack([texts.bounds[rows], starts, ends])
    offsets -= np.searchsorted(np.flatnonzero(is_continuation(texts.values)), offsets)
    for row, start, end in zip(rows.tolist(), *(offsets[1:] - offsets[0]).tolist()):
        yield row, Span(CRF_KIND, start, end)
