"""Word shingle sets, and a prefilter that rules out most texts as near duplicates before pairwise comparison."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    reduce_lists,
    run_offsets,
    to_lists,
)
from blotter.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    pack_buckets,
    iter_text_chunks,
)
from blotter.llm.words import ASCII_LOWERCASE_TABLE, chunks, tokenize_whitespace

# Prefilter sampling rate, as a multiple of the fraction of shingles a near duplicate may lack (1 - similarity).
PREFILTER_MARGIN = 1.6

# Approximate amount of source text whose shingles one prefilter task processes.
BUCKET_BYTES = 24 * 1024 * 1024
MIN_BUCKETS = 32


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes and the per-text offsets.

    Words are split on ASCII whitespace and ASCII-lowercased. A text with at least one but fewer than
    ``width`` words yields a single shingle.
    """
    words = tokenize_whitespace(texts, ASCII_LOWERCASE_TABLE)
    lengths = np.diff(words.offsets)
    starts = words.offsets[:-1] + np.arange(len(lengths)) * width
    padded = np.zeros(len(words.hashes) + (len(lengths) + 1) * width, np.uint64)
    padded[concat_ranges(starts, lengths)] = words.hashes
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift - width]

    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    hashes = mix64(hashes[concat_ranges(starts, counts)]).view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_run_start = np.zeros(len(hashes) + 1, bool)
    is_run_start[run_offsets(hashes)] = is_run_start[offsets] = True
    distinct_idx = np.flatnonzero(is_run_start[:-1])
    return hashes[distinct_idx], np.searchsorted(distinct_idx, offsets)


def with_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Map rows of ``key`` and ``text`` to ``key``, ``size`` and a sorted ``shingles`` array."""

    def compute_shingles(batches: Batches) -> Batches:
        for batch, chunk in iter_text_chunks(batches):
            hashes, offsets = shingle_sets(chunk, width)
            columns = {"size": np.diff(offsets), "shingles": to_lists(hashes, offsets)}
            yield pa.record_batch({"key": batch["key"], **columns})

    return map_batches(
        texts.select("key", "text"),
        compute_shingles,
        "key bigint, size bigint, shingles array<bigint>",
    )


def count_exclusive_shingles(
    texts: DataFrame, total_bytes: int, width: int, similarity: Fraction
) -> DataFrame:
    """Return ``key``, ``size`` and ``private``, a lower bound on the number of shingles found in no other text.

    Ruling out a text takes only ``1 - similarity`` of its shingles, so only those in a fixed range of the hash
    space are shuffled, at four bytes each. Missing an exclusive shingle or a whole text adds work downstream
    but never loses a match. Shingles are deduplicated within each batch before the shuffle.
    """
    limit = int(min(1.0, PREFILTER_MARGIN * float(1 - similarity) + 0.01) * (1 << 12))
    partition = partial(
        _partition_shingles,
        width=width,
        limit=limit,
        buckets=max(MIN_BUCKETS, total_bytes // BUCKET_BYTES),
    )
    bucketed = map_batches(
        texts.select("key", "text"),
        partition,
        "bucket bigint, shingle binary, key binary, size binary",
    )
    partial_counts = map_groups(
        bucketed,
        "bucket",
        _count_exclusive_in_bucket,
        "key bigint, size bigint, private bigint",
    )
    return partial_counts.groupBy("key", "size").agg(F.sum("private").alias("private"))


def _partition_shingles(
    batches: Batches, width: int, limit: int, buckets: int
) -> Batches:
    for batch in batches:
        keys, first_idx = np.unique(batch["key"].to_numpy(), return_index=True)
        hashes, counts, sizes = [], [], []
        for _, texts in chunks(batch["text"].take(first_idx)):
            shingles, offsets = shingle_sets(texts, width)
            sampled_idx = np.flatnonzero(shingles & 0xFFF < limit)
            hashes.append(mix64(shingles[sampled_idx].view(np.uint64)))
            counts.append(np.diff(np.searchsorted(sampled_idx, offsets)))
            sizes.append(np.diff(offsets).astype(np.int32))
        hashes, counts, sizes = map(np.concatenate, (hashes, counts, sizes))

        # Emit a shingle shared by several texts only once, with size 0 to mark it as non-exclusive.
        order = np.argsort(hashes)
        runs = run_offsets(hashes[order])
        doc_freq = np.zeros(len(hashes), np.int64)
        doc_freq[order[runs[:-1]]] = np.diff(runs)
        distinct_idx = np.flatnonzero(doc_freq)
        doc_columns = {
            "key": np.repeat(keys, counts)[distinct_idx],
            "size": (np.repeat(sizes, counts) * (doc_freq == 1))[distinct_idx],
        }
        yield pack_buckets(
            (hashes[distinct_idx] >> 32) % buckets,
            shingle=hashes[distinct_idx].astype(np.uint32),
            **doc_columns,
        )


def _count_exclusive_in_bucket(received: pa.Table) -> pa.Table:
    shingles, _ = from_binary(received["shingle"], np.uint32)
    order = np.argsort(shingles)
    runs = run_offsets(shingles[order])
    keys = from_binary(received["key"], np.int64)[0][order]
    sizes = from_binary(received["size"], np.int32)[0][order]
    min_keys = reduce_lists(keys, runs, np.minimum)
    sizes = reduce_lists(sizes, runs, np.minimum)
    is_exclusive = (min_keys == reduce_lists(keys, runs, np.maximum)) & (sizes > 0)
    exclusive = pa.table(
        {"key": min_keys[is_exclusive], "size": sizes[is_exclusive].astype(np.int64)}
    )
    counts = exclusive.group_by(["key", "size"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": "private"})
