"""TF-IDF vectors for overlapping text passages, with dimensionality reduction by randomised SVD.

The SVD follows Halko, Martinsson and Tropp, "Finding structure with randomness" (2011). The passage
matrix A is never materialised. Each task multiplies its part of A'A by a tall-and-skinny matrix, the
partial products are summed, and only that tall-and-skinny result is factorised.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from blotter.llm.arrays import (
    CsrMatrix,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
    run_offsets,
)
from blotter.llm.tasks import Batches, sum_arrays, iter_text_chunks
from blotter.llm.words import tokenize_alphanumeric

# Bit width of hashed term ids. Term 0 pads short passages and has zero weight.
TERM_BITS = 20
NUM_TERMS = 1 << TERM_BITS
PAD_TERM = 0

# Maximum number of SVD columns; additional terms share columns. With the rank, this bounds the broadcast size.
MAX_COLUMNS = 1 << 15

# Extra random vectors beyond the target rank, which improve the accuracy of the leading components.
OVERSAMPLING = 16


class Passages(NamedTuple):
    """A batch of passages, each with a row of ``terms``, a source ``text`` index and a ``start`` in ``words``."""

    terms: np.ndarray
    text: np.ndarray
    start: np.ndarray
    words: np.ndarray
    offsets: np.ndarray


def extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed term id of every word and the per-text offsets."""
    words = tokenize_alphanumeric(texts)
    return (
        np.maximum((words.hashes >> (64 - TERM_BITS)).astype(np.int32), PAD_TERM + 1),
        words.offsets,
    )


def split_passages(texts: pa.Array, width: int) -> Passages:
    """Split texts into sliding windows that overlap by at least half. Only texts shorter than ``width`` are padded."""
    terms, offsets = extract_terms(texts)
    lengths, stride = np.diff(offsets), width // 2
    last_starts = np.maximum(lengths - width, 0)
    counts = np.where(lengths > 0, 1 - (-last_starts // stride), 0)
    text_idx = parent_indices(lengths_to_offsets(counts))
    starts = offsets[text_idx] + np.minimum(
        concat_ranges(0, counts) * stride, last_starts[text_idx]
    )
    windows = sliding_window_view(
        np.append(terms, np.zeros(width, terms.dtype)), width
    )[starts]
    short_idx = np.flatnonzero(lengths[text_idx] < width)
    windows[short_idx] *= np.arange(width) < lengths[text_idx[short_idx], None]
    return Passages(windows, text_idx, starts, terms, offsets)


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of every term over the ``text`` column."""

    def count_doc_frequencies(batches: Batches) -> np.ndarray:
        counts = np.zeros(NUM_TERMS, np.int64)
        for _, chunk in iter_text_chunks(batches):
            terms, offsets = extract_terms(chunk)
            keys = np.sort(
                parent_indices(offsets).astype(np.int32) << TERM_BITS | terms
            )
            np.add.at(counts, keys[run_offsets(keys)[:-1]] & (NUM_TERMS - 1), 1)
            counts[PAD_TERM] += len(chunk)
        return counts

    counts = sum_arrays(texts.select("text"), count_doc_frequencies, (NUM_TERMS,))
    idf = 1 + np.log((counts[PAD_TERM] + 1) / (counts + 1))
    idf[PAD_TERM] = 0
    return idf.astype(np.float32)


def compute_tfidf(passages: np.ndarray, idf: np.ndarray) -> CsrMatrix:
    """Convert rows of term ids to TF-IDF vectors with sublinear (log-scaled) term frequency."""
    num_passages, width = passages.shape
    terms = np.sort(passages, axis=1).ravel()
    is_run_start = np.ones(len(terms) + 1, bool)
    np.not_equal(terms[1:], terms[:-1], out=is_run_start[1:-1])
    is_run_start[::width] = True
    runs = np.flatnonzero(is_run_start)
    terms = terms.take(runs[:-1])
    sublinear_tf = 1 + np.log(np.arange(1, width + 1, dtype=np.float32))
    weights = sublinear_tf.take(np.diff(runs) - 1) * idf.take(terms)
    return CsrMatrix(
        weights, terms, runs.searchsorted(np.arange(num_passages + 1) * width)
    )


@dataclass(frozen=True)
class TermSpace:
    """Maps each term to its IDF weight and SVD column index (-1 for out-of-vocabulary terms)."""

    idf: np.ndarray
    column_of: np.ndarray
    columns: int

    @classmethod
    def of(cls, idf: np.ndarray, terms: np.ndarray) -> TermSpace:
        term_to_column = np.full(NUM_TERMS, -1, np.int16)
        term_to_column[terms] = np.arange(len(terms)) % MAX_COLUMNS
        return cls(idf, term_to_column, min(len(terms), MAX_COLUMNS))

    def vectors(self, passages: np.ndarray) -> tuple[CsrMatrix, np.ndarray]:
        """Return TF-IDF vectors, L2-normalised and then restricted to the vocabulary, and their original norms."""
        weights, terms, offsets = compute_tfidf(passages, self.idf)
        norms = np.sqrt(reduce_lists(weights**2, offsets))
        columns = self.column_of.take(terms)
        in_vocab_idx = np.flatnonzero(columns >= 0)
        offsets = in_vocab_idx.searchsorted(offsets)
        return (
            CsrMatrix(
                weights[in_vocab_idx] / np.repeat(norms, np.diff(offsets)),
                columns[in_vocab_idx],
                offsets,
            ),
            norms,
        )


def compute_truncated_svd(
    corpora: Sequence[tuple[DataFrame, int]],
    space: TermSpace,
    rank: int,
    num_passes: int = 1,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading right singular vectors (as columns) and singular values of the passage matrix.

    Each corpus is a DataFrame with a ``text`` column, paired with its passage width. Corpora have equal total
    weight so that a large one cannot dominate a small one's components. The random initial matrix gets one power
    iteration on the first corpus, which should be the small one; each subsequent pass scans all corpora once.
    """
    sketch = np.random.default_rng(seed).standard_normal(
        (space.columns, min(space.columns, rank + OVERSAMPLING))
    )
    for pass_corpora in [corpora[:1]] + [corpora] * num_passes:
        basis = np.linalg.qr(sketch)[0]
        sketch = sum(
            _gram_product(texts, width, space, basis) for texts, width in pass_corpora
        )

    # Approximate A'A by (A'AQ) (Q'A'AQ)^-1 (A'AQ)' (Nystrom), whose square root needs no extra pass over the data.
    eigvals, eigvecs = np.linalg.eigh(basis.T @ sketch)
    above_tol = eigvals > 1e-6 * eigvals.max()
    components, singular_values, _ = np.linalg.svd(
        sketch @ (eigvecs[:, above_tol] / np.sqrt(eigvals[above_tol])), False
    )
    return components[:, :rank].astype(np.float32, order="C"), singular_values[:rank]


def _gram_product(
    texts: DataFrame, width: int, space: TermSpace, basis: np.ndarray
) -> np.ndarray:
    """Compute A'A times ``basis``, divided by the number of passages."""
    operands_bc = texts.sparkSession.sparkContext.broadcast(
        (space, basis.astype(np.float32, order="C"))
    )

    def multiply_partition(batches: Batches) -> np.ndarray:
        local_space, local_basis = operands_bc.value
        product = np.zeros(local_basis.shape)
        num_passages = 0
        for _, chunk in iter_text_chunks(batches):
            vectors, norms = local_space.vectors(split_passages(chunk, width).terms)
            active_columns, transposed = vectors.transposed()
            product[active_columns] += transposed.times(vectors.times(local_basis))
            num_passages += len(norms)
        return np.append(product, num_passages)

    totals = sum_arrays(texts.select("text"), multiply_partition, (basis.size + 1,))
    operands_bc.destroy()
    return totals[:-1].reshape(basis.shape) / max(totals[-1], 1)
