"""Pre-tokenize texts into the words that byte-level BPE encodes independently.

With the default pattern, word boundaries depend only on the classes of a few adjacent characters,
so splitting is vectorized over a whole shard. Other patterns fall back to per-text regex matching.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import regex

from heliospark.llm.arrays import pack, unpack

# The published pre-tokenization pattern for byte-level vocabularies, and its components.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_OTHER, _LETTER, _NUMBER, _WHITE_SPACE = range(4)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}+", _NUMBER: r"\p{N}+", _WHITE_SPACE: r"\s+"}


def build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to class: letter, number, whitespace or other."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    class_table = np.full(len(code_points), _OTHER, dtype=np.uint8)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        for run in regex.finditer(pattern, characters):
            class_table[run.start() : run.end()] = char_class
    return class_table


def split_words(
    texts: pa.Array, pattern: str, class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return all matches as bytes, and each text's offset into them. Nulls are treated as empty."""
    texts = texts.fill_null("")
    if pattern != SPLIT_PATTERN:
        matches_per_text = map(regex.compile(pattern).findall, texts.to_pylist())
        matches = pa.array(matches_per_text, pa.list_(pa.binary()), size=len(texts))
        return matches.flatten(), matches.offsets.to_numpy()
    data, text_offsets = unpack(texts, np.uint8)
    is_boundary = _find_word_boundaries(
        data, text_offsets, _classify_bytes(data, class_table)
    )
    _split_contractions(is_boundary, data, text_offsets)
    boundaries = np.flatnonzero(is_boundary)
    return pack(data, boundaries), np.searchsorted(boundaries, text_offsets)


def _classify_bytes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    classes = class_table[data]
    is_multibyte = data >= 0x80
    multibyte = data[is_multibyte]
    code_points = np.frombuffer(multibyte.tobytes().decode().encode("utf-32-le"), "<u4")
    classes[is_multibyte] = class_table[code_points][
        np.cumsum(~_is_continuation_byte(multibyte), dtype=np.int32) - 1
    ]
    return classes


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def _find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return a mask of the bytes that start a word, based on changes in character class.

    The last whitespace character before a word is split off, and joins that word if it is a space.
    """
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[text_offsets] = False
    last_whitespace = np.flatnonzero(is_boundary[1:] & (classes == _WHITE_SPACE))
    is_boundary[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation := _is_continuation_byte(data[last_whitespace])).any():
        last_whitespace -= is_continuation
    is_boundary[last_whitespace] = is_boundary[text_offsets] = True
    return is_boundary


def _split_contractions(
    is_boundary: np.ndarray, data: np.ndarray, text_offsets: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
    bytes_left = (
        text_offsets[np.searchsorted(text_offsets, apostrophes, "right")] - apostrophes
    )
    for contraction in _CONTRACTIONS:
        starts = apostrophes[bytes_left >= len(contraction)]
        for offset, byte in enumerate(contraction):
            starts = starts[data[starts + offset] == byte]
        is_boundary[starts + 1] = False
        is_boundary[starts + len(contraction)] = True
