"""Vectorized tokenization of text batches into hashed words."""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Chunk size limits, chosen so that the intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 384 * 1024
CHUNK_ROWS = 512

SPACE = ord(" ")
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Translation tables that map every separator to a space.
CASE_PRESERVING_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
ASCII_LOWERCASE_TABLE = CASE_PRESERVING_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    c if c > 127 or chr(c) in string.ascii_letters + string.digits else SPACE
    for c in range(256)
)

# Unicode planes from this code point on contain no letters, only tags and private-use characters.
MAX_CLASSIFIED_CODE_POINT = 0x40000


class Words(NamedTuple):
    """Tokenized texts. Word ``i`` is ``data[starts[i] : starts[i] + lengths[i]]``; ``offsets`` delimit each text's words."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def chunks(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield consecutive row slices and their texts, with nulls replaced by empty strings. Texts are never split."""
    texts = texts.fill_null("")
    offsets = lengths_to_offsets(
        pc.binary_length(texts).to_numpy() + CHUNK_BYTES // CHUNK_ROWS
    )
    start = 0
    while start < len(texts):
        end = min(
            len(texts), int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES))
        )
        yield slice(start, end), texts[start:end]
        start = end


def tokenize_whitespace(
    texts: pa.Array, translation_table: bytes = CASE_PRESERVING_TABLE
) -> Words:
    """Split texts on ASCII whitespace after applying a byte translation table."""
    data, text_offsets = _concat_texts(texts)
    return _split_words(data.translate(translation_table), text_offsets)


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercased runs of Unicode letters, marks and digits."""
    data, text_offsets = _concat_texts(pc.utf8_lower(texts))
    return _split_words(
        _blank_multibyte_separators(data.translate(ALPHANUMERIC_TABLE)), text_offsets
    )


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading in 8-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(blocks[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip"))
    hashes += lengths.view(np.uint64) * GOLDEN_GAMMA
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, tail_counts)
    byte_offsets = concat_ranges(1, tail_counts) << 3
    tail_blocks = blocks[starts[span_indices] + byte_offsets] & LOW_BYTE_MASKS.take(
        lengths[span_indices] - byte_offsets, mode="clip"
    )
    np.add.at(
        hashes, span_indices, mix64(mix64(tail_blocks) + byte_offsets.view(np.uint64))
    )
    return hashes


def in_categories(code_points: np.ndarray, categories: str) -> np.ndarray:
    """Return a mask of the code points in any of the given major Unicode categories, such as ``L`` for letters."""
    return _category_table(categories).take(code_points, mode="clip")


@cache
def _category_table(categories: str) -> np.ndarray:
    return np.array(
        [
            unicodedata.category(chr(code_point))[0] in categories
            for code_point in range(MAX_CLASSIFIED_CODE_POINT + 1)
        ]
    )


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts with a space before and after each, and return the buffer and their byte offsets."""
    values, offsets = from_binary(texts, np.uint8)
    view = memoryview(values)
    boundaries = offsets.tolist()
    data = b" ".join(
        [b"", *(view[start:end] for start, end in zip(boundaries, boundaries[1:])), b""]
    )
    return data, offsets + np.arange(1, len(offsets) + 1)


def _split_words(data: bytes, text_offsets: np.ndarray) -> Words:
    is_word_byte = np.frombuffer(data, np.uint8) != SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    return Words(
        data,
        starts,
        lengths,
        hash_spans(data, starts, lengths),
        np.searchsorted(starts, text_offsets),
    )


def _blank_multibyte_separators(data: bytes) -> bytes:
    """Replace multibyte UTF-8 punctuation, symbols and whitespace with ASCII spaces."""
    values = np.frombuffer(data, np.uint8)
    lead_positions = np.flatnonzero(values >= 0xC0)
    code_points = values[lead_positions].astype(np.int64)
    widths = 2 + (code_points >= 0xE0) + (code_points >= 0xF0)
    code_points &= 0x7F >> widths
    for byte_offset in (1, 2, 3):
        incomplete = np.flatnonzero(widths > byte_offset)
        code_points[incomplete] = (
            code_points[incomplete] << 6
            | values.take(lead_positions[incomplete] + byte_offset, mode="clip") & 0x3F
        )
    is_separator = ~in_categories(code_points, "LMN")
    if not is_separator.any():
        return data
    values = values.copy()
    values[concat_ranges(lead_positions[is_separator], widths[is_separator])] = SPACE
    return values.tobytes()
