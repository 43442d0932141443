"""Tokenization and feature extraction for the secret tagger.

A token is a run of letters and digits. Punctuation forms the gaps between tokens, so a key such as
``prefix_part-part`` is tagged as one BEGIN token followed by two INSIDE tokens.
"""

import math

import numpy as np
import pyarrow as pa

from stratolake.llm import words
from stratolake.llm.batches import Ragged, to_ragged_bytes, count_by_row

# Cue words that help classify neighbouring tokens, grouped by category.
CUES = {
    "password": "password passwd pwd pass passphrase pw",
    "key": "secret token key apikey credential credentials auth signature",
    "scheme": "bearer basic",
    "prefix": "ghp gho ghs glpat xoxb xoxp sk rk hf npm pypi",
    "public": "commit revision checksum sha md5 id uuid version order invoice file name user",
    "link": "is was to",
    "placeholder": "none null true false your os env process self config required redacted",
}
SECRET_CUES = ("password", "key")

CHARACTER_CLASSES = {
    "hex_lower": "abcdef",
    "lower": "ghijklmnopqrstuvwxyz",
    "hex_upper": "ABCDEF",
    "upper": "GHIJKLMNOPQRSTUVWXYZ",
    "digit": "0123456789",
    "beyond_ascii": "".join(map(chr, range(128, 256))),
    "space": " \t",
    "newline": "\n\r",
    "equals": "=",
    "colon": ":",
    "quote": "\"'`",
    "joiner": "_-",
    "dot": ".",
    "slash": "/+",
    "at": "@",
}
CLASS_BITS = {
    name: 1 << position for position, name in enumerate([*CHARACTER_CLASSES, "other"])
}
TOKEN_BITS = 6

# A gap matches the first kind whose classes are all present. The last kind marks a text boundary.
GAP_KINDS = (
    ("newline", "other"),
    ("newline", "space"),
    ("newline",),
    ("equals", "quote"),
    ("colon", "quote"),
    ("equals",),
    ("colon", "slash"),
    ("colon", "space"),
    ("colon",),
    ("quote",),
    ("space", "dot"),
    ("space", "other"),
    ("space",),
    ("at",),
    ("other",),
    ("dot",),
    ("slash",),
    ("joiner",),
    (),
)
LENGTH_BIN_EDGES = (3, 5, 8, 12, 16, 20, 32)
TRANSITION_BIN_EDGES = (1, 2, 3, 5, 9)
NUM_FILE_KINDS = 4

# Cardinality of each token attribute. "gap" refers to the gap after the token.
ATTRIBUTE_SIZES = {
    "letters": 1 << TOKEN_BITS,
    "length": len(LENGTH_BIN_EDGES) + 1,
    "switches": 2 * (len(TRANSITION_BIN_EDGES) + 1),
    "gap": len(GAP_KINDS),
    "cue": len(CUES) + 1,
    "file": NUM_FILE_KINDS,
}
# Each template is a feature cross of (attribute, relative token offset) pairs.
FEATURE_TEMPLATES = (
    (("letters", 0), ("length", 0)),
    (("switches", 0), ("length", 0)),
    (("gap", -1), ("gap", 0)),
    (("gap", -2), ("gap", -1), ("cue", -2)),
    (("gap", -1), ("switches", -1)),
    (("gap", 0), ("switches", 1)),
    (("cue", 0), ("gap", 0)),
    (("cue", -1), ("gap", -1)),
    (("cue", -1), ("switches", 0)),
    (("cue", -1), ("length", 0)),
    (("cue", -2), ("cue", -1), ("switches", 0)),
    (("file", 0), ("switches", 0)),
)
TEMPLATE_SIZES = [
    math.prod(ATTRIBUTE_SIZES[name] for name, _ in template)
    for template in FEATURE_TEMPLATES
]
FEATURE_COUNT = sum(TEMPLATE_SIZES)


def _build_class_table() -> np.ndarray:
    table = np.full(256, CLASS_BITS["other"], np.uint16)
    for name, characters in CHARACTER_CLASSES.items():
        table[list(characters.encode("latin-1"))] = CLASS_BITS[name]
    return table


def _build_gap_table() -> np.ndarray:
    """Map each gap class bitmask to its kind, numbered in reverse so that a text boundary is 0."""
    kind_masks = [
        sum(CLASS_BITS[name] for name in kind) >> TOKEN_BITS for kind in GAP_KINDS
    ]
    matches = [
        [gap_mask & mask == mask for mask in kind_masks]
        for gap_mask in range(1 << 16 - TOKEN_BITS)
    ]
    return (len(kind_masks) - 1 - np.argmax(matches, axis=1)).astype(np.uint8)


def _build_cue_table() -> tuple[np.ndarray, np.ndarray]:
    cues = {
        word: kind
        for kind, group in enumerate(CUES.values(), 1)
        for word in group.split()
    }
    data, bounds = to_ragged_bytes(pa.array(list(cues)))
    hashes = words.hash_spans(data, bounds[:-1], bounds[1:])
    order = np.argsort(hashes)
    return hashes[order], np.array(list(cues.values()), np.uint8)[order]


CLASS_OF_BYTE, KIND_OF_GAP, (CUE_HASHES, CUE_KINDS) = (
    _build_class_table(),
    _build_gap_table(),
    _build_cue_table(),
)


def extract_features(texts: Ragged) -> tuple[words.Spans, np.ndarray]:
    """Return token spans and ``features[template, token]``. Features never cross text boundaries."""
    tokens = words.find_runs(words.is_alphanumeric(texts.values), texts.bounds)
    attributes = _compute_token_attributes(texts, tokens)
    shifted = {
        term: _shift_within_text(attributes[term[0]], term[1], tokens)
        for term in set().union(*FEATURE_TEMPLATES)
    }
    features = np.zeros((len(FEATURE_TEMPLATES), len(tokens.starts)), np.uint16)
    for i, (feature, template) in enumerate(zip(features, FEATURE_TEMPLATES)):
        for name, offset in template:
            feature *= ATTRIBUTE_SIZES[name]
            feature += shifted[name, offset]
        feature += sum(TEMPLATE_SIZES[:i])
    return tokens, features


def _compute_token_attributes(
    texts: Ragged, tokens: words.Spans
) -> dict[str, np.ndarray]:
    data = texts.values
    class_masks = np.bitwise_or.reduceat(CLASS_OF_BYTE[data], tokens.starts)
    hashes = words.hash_spans(words.lower_ascii(data), tokens.starts, tokens.ends)
    cue_indices = np.searchsorted(CUE_HASHES[:-1], hashes)
    cue_kinds = CUE_KINDS[cue_indices] * (CUE_HASHES[cue_indices] == hashes)
    has_digit = class_masks & CLASS_BITS["digit"] > 0
    attributes = {
        "letters": class_masks & (1 << TOKEN_BITS) - 1,
        "length": _bucketize(tokens.ends - tokens.starts, LENGTH_BIN_EDGES),
        "switches": 2
        * _bucketize(_count_class_transitions(data, tokens), TRANSITION_BIN_EDGES)
        + has_digit,
        "gap": KIND_OF_GAP[class_masks >> TOKEN_BITS],
        "cue": cue_kinds,
        "file": np.repeat(
            _classify_file_kinds(texts, tokens, cue_kinds), np.diff(tokens.bounds)
        ),
    }
    attributes["gap"][tokens.bounds[tokens.bounds > 0] - 1] = 0
    return {name: values.astype(np.uint8) for name, values in attributes.items()}


def _bucketize(values: np.ndarray, bin_edges: tuple[int, ...]) -> np.ndarray:
    table = np.searchsorted(bin_edges, np.arange(bin_edges[-1] + 1), "right").astype(
        np.uint8
    )
    return table.take(values, mode="clip")


def _count_class_transitions(data: np.ndarray, tokens: words.Spans) -> np.ndarray:
    """Count each token's transitions to uppercase and to or from digits, a sign of random text."""
    is_digit = words.between(data, "0", "9")
    is_upper = words.between(data, "A", "Z")
    transitions = (
        np.flatnonzero((is_digit[1:] != is_digit[:-1]) | (is_upper[1:] > is_upper[:-1]))
        + 1
    )
    token_indices = np.searchsorted(tokens.starts, transitions) - 1
    in_token = (token_indices >= 0) & (transitions < tokens.ends[token_indices])
    return np.bincount(token_indices[in_token], minlength=len(tokens.starts))


def _classify_file_kinds(
    texts: Ragged, tokens: words.Spans, cue_kinds: np.ndarray
) -> np.ndarray:
    """Classify each text by assignment density (high in code or config) and secret cue presence."""
    data, bounds = texts
    assignment_counts = count_by_row((data == ord("=")) | (data == ord(":")), bounds)
    secret_kinds = [1 + list(CUES).index(name) for name in SECRET_CUES]
    secret_cue_counts = count_by_row(np.isin(cue_kinds, secret_kinds), tokens.bounds)
    return 2 * (10 * assignment_counts > np.diff(tokens.bounds)) + (
        secret_cue_counts > 0
    )


def _shift_within_text(
    values: np.ndarray, offset: int, tokens: words.Spans
) -> np.ndarray:
    """Return the value at ``offset`` from each token, or 0 where that crosses a text boundary."""
    shifted = np.roll(values, -offset)
    for step in range(min(0, -offset), max(0, -offset)):
        indices = tokens.bounds + step
        shifted[indices[(indices >= 0) & (indices < len(values))]] = 0
    return shifted
