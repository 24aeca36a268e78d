"""Lempel-Ziv phrase fingerprints (Raff and Nicholas, "Lempel-Ziv Jaccard distance", 2017).

Texts are parsed as in LZ78 compression: each phrase is the shortest continuation that is not
yet in the dictionary. Texts that compress well together build similar dictionaries. A fingerprint is a
bottom-k sketch of the phrase hashes, used to estimate the Jaccard similarity of two dictionaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import from_binary, mix64, run_offsets
from blotter.llm.tasks import Batches, as_text, map_batches, map_texts
from blotter.llm.words import hash_spans

# Hashes per fingerprint. The standard error of a similarity estimate is at most 0.5 / sqrt(size).
SIGNATURE_SIZE = 128

HASH_TYPE = np.dtype(">u4")


def fingerprint(text: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Compute the fingerprint of the full text: up to ``size`` hex-encoded 32-bit hashes in ascending order.

    Identical texts have identical fingerprints. Null or empty text produces an empty fingerprint.
    """
    return map_texts(
        lambda texts: _to_hex(compute_signatures(texts.to_pylist(), size)),
        "string",
        text,
    )


def similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two stored fingerprints of the given size.

    Null is treated as empty, and two empty fingerprints have similarity 1.
    """

    def compare(left_hex: pa.Array, right_hex: pa.Array) -> pa.Array:
        return _estimate_jaccard_batch(
            _from_hex(left_hex), _from_hex(right_hex.fill_null("")), size
        )

    return map_texts(compare, "double", left, as_text(right))


def compare_versions(
    df: DataFrame,
    texts: Sequence[str],
    keep: Sequence[str] = ("doc_id",),
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Fingerprint several text columns per row and compare each with the first.

    The result has the ``keep`` columns and, for each column in ``texts``, a struct of the same name with
    ``fingerprint`` and ``similarity`` fields. Parsing is reused for duplicates and common prefixes within a
    batch. Null texts are treated as empty. Every input row produces one output row, including duplicates.
    Other columns are ignored, and empty input produces empty output. No shuffle is required.
    """
    selected = df.select(*keep, *(as_text(name).alias(name) for name in texts))
    result_placeholder = F.lit(None).cast(
        "struct<fingerprint: string, similarity: double>"
    )
    schema = selected.withColumns(
        dict.fromkeys(texts, result_placeholder)
    ).schema.toDDL()
    return map_batches(
        selected, partial(_compare_batches, texts=list(texts), size=size), schema
    )


def parse_phrases(text: str, prefix_phrases: Sequence[str] = ()) -> list[str]:
    """Return a text's LZ78 phrases in order, resuming from ``prefix_phrases``. A trailing duplicate phrase is dropped."""
    dictionary = dict.fromkeys(prefix_phrases)
    phrase = ""
    for character in text[sum(map(len, prefix_phrases)) :]:
        phrase += character
        if phrase not in dictionary:
            dictionary[phrase] = None
            phrase = ""
    return list(dictionary)


def compute_signatures(texts: Sequence[str], size: int) -> list[np.ndarray]:
    """Return the ``size`` smallest distinct phrase hashes of each text."""
    signature_by_text = {
        text: _smallest_hashes(phrases, size)
        for text, phrases in _parse_all(sorted(set(texts)))
    }
    return [signature_by_text[text] for text in texts]


def estimate_jaccard(left: np.ndarray, right: np.ndarray, size: int) -> float:
    """Return the fraction of the union's ``size`` smallest hashes that appear in both signatures."""
    counts = np.diff(run_offsets(np.sort(np.concatenate([left, right]))))[:size]
    return np.count_nonzero(counts == 2) / len(counts) if len(counts) else 1.0


def _parse_all(
    sorted_texts: list[str],
) -> Iterator[tuple[str, tuple[np.ndarray, np.ndarray]]]:
    """Yield each text with its phrase bytes and offsets, reusing phrases in the prefix shared with the previous text."""
    phrases = []
    phrase_bytes = np.empty(0, np.uint8)
    offsets = np.zeros(1, np.int64)
    for text in sorted_texts:
        prefix = np.frombuffer(text.encode(), np.uint8)[: len(phrase_bytes)]
        common_prefix_len = np.argmax(
            np.append(prefix != phrase_bytes[: len(prefix)], True)
        )
        phrases = parse_phrases(
            text,
            phrases[: np.searchsorted(offsets, common_prefix_len, side="right") - 1],
        )
        phrase_bytes, offsets = from_binary(
            pa.array(phrases, pa.large_binary()), np.uint8
        )
        yield text, (phrase_bytes, offsets)


def _smallest_hashes(phrases: tuple[np.ndarray, np.ndarray], size: int) -> np.ndarray:
    data, offsets = phrases
    hashes = np.sort(
        mix64(hash_spans(data.tobytes(), offsets[:-1], np.diff(offsets))).astype(
            np.uint32
        )
    )
    return hashes[run_offsets(hashes)[:-1][:size]]


def _estimate_jaccard_batch(
    left_signatures: list[np.ndarray], right_signatures: list[np.ndarray], size: int
) -> pa.Array:
    return pa.array(
        [
            estimate_jaccard(left, right, size)
            for left, right in zip(left_signatures, right_signatures)
        ],
        pa.float64(),
    )


def _to_hex(signatures: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [signature.astype(HASH_TYPE).tobytes().hex() for signature in signatures],
        pa.string(),
    )


def _from_hex(fingerprints: pa.Array) -> list[np.ndarray]:
    return [
        np.frombuffer(bytes.fromhex(hex_string), HASH_TYPE)
        for hex_string in fingerprints.to_pylist()
    ]


def _compare_batches(batches: Batches, texts: list[str], size: int) -> Batches:
    for batch in batches:
        signatures = compute_signatures(
            [text or "" for name in texts for text in batch[name].to_pylist()], size
        )
        result = dict(zip(batch.column_names, batch.columns))
        num_rows = len(batch)
        for i, name in enumerate(texts):
            column_signatures = signatures[i * num_rows : (i + 1) * num_rows]
            fields = _to_hex(column_signatures), _estimate_jaccard_batch(
                signatures[:num_rows], column_signatures, size
            )
            result[name] = pa.StructArray.from_arrays(
                fields, ["fingerprint", "similarity"]
            )
        yield pa.record_batch(result)
