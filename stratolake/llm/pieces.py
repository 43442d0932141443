"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes separately."""

import numpy as np
import regex

from stratolake.llm.batches import Ragged
from stratolake.llm.words import is_continuation

# The byte-level BPE split pattern. ``pretokenize`` reproduces its matches from character classes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

CLASSIFIER = regex.compile(r"(\p{L})|(\p{N})|(\p{White_Space})|(.)", regex.DOTALL)
LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
BYTE_CLASSES = bytes(CLASSIFIER.match(chr(code)).lastindex for code in range(256))


def pretokenize(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the ``SPLIT_PATTERN`` matches in all texts, and each text's offsets into them."""
    data, text_offsets = texts
    classes = _classify_characters(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_piece_start = is_text_boundary.copy()
    is_piece_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run that precedes other text. An ASCII space is
    # attached to the next piece, while any other whitespace character becomes its own piece.
    is_last_whitespace = (
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_text_boundary[1:-1]
    )
    is_prefix_space = is_last_whitespace & (data[:-1] == ord(" "))
    is_piece_start[1:-1] &= ~is_prefix_space
    is_piece_start[:-2] |= is_prefix_space
    standalone_starts = np.flatnonzero(is_last_whitespace & ~is_prefix_space)
    for _ in range(2):
        standalone_starts -= is_continuation(data[standalone_starts])
    is_piece_start[standalone_starts] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_piece_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_piece_start[matches + 1] = False
        is_piece_start[matches + 1 + len(suffix)] = True

    piece_offsets = np.flatnonzero(is_piece_start)
    return Ragged(data, piece_offsets), np.searchsorted(piece_offsets, text_offsets)


def _classify_characters(data: np.ndarray) -> np.ndarray:
    """Return, for each UTF-8 byte, the class of the character it belongs to."""
    classes = np.frombuffer(bytearray(data).translate(BYTE_CLASSES), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_codes = np.unique(code_points)
    code_classes = np.array(
        [CLASSIFIER.match(chr(code)).lastindex for code in unique_codes], np.uint8
    )
    widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    classes[non_ascii] = np.repeat(
        code_classes[np.searchsorted(unique_codes, code_points)], widths
    )
    return classes
