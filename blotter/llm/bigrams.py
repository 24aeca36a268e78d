"""Count unigrams and bigrams in labelled texts, by class.

Each batch pre-aggregates its bigrams by class and preceding word before the shuffle. Bigrams are
hash-partitioned, and hot bigrams are salted with the preceding word to spread them across all tasks. This
prevents skew from very frequent words, very frequent bigrams and heavily duplicated texts.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import from_binary, mix64, reduce_lists, run_offsets
from blotter.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    pack_buckets,
    estimate_num_partitions,
    sample_texts,
    iter_text_chunks,
)
from blotter.llm.words import chunks, hash_spans, tokenize_alphanumeric

# The high bits of a 32-bit word ID hash the word's stem (its first bytes). A bigram packs two IDs into one integer.
STEM_BYTES = 5
SUFFIX_BITS = 10
WORD_MASK = 0xFFFFFFFF

# Reserved word IDs. EDGE marks the boundary between texts; the others form keys for non-bigram entries.
EDGE, ANY_WORD, ANY_ENDING = range(3)

# Bigrams below this frequency only contribute to the counts of their last word.
MIN_BIGRAM_COUNT = 3

# Bytes of labelled text per bucket. Each bucket's bigrams are aggregated by one task.
BUCKET_BYTES = 8 * 1024 * 1024

# Approximate frequency at which a bigram becomes a hot key: its preceding words could overload a single task.
HOT_BIGRAM_COUNT = 50_000

# Fields of a shuffled entry: the bigram, its preceding word, the class and the count for that combination.
ENTRY_DTYPES = {
    "key": np.int64,
    "before": np.uint32,
    "toxic": np.bool_,
    "count": np.uint32,
}

COUNT_COLUMNS = ("count", "contexts", "toxic", "ordinary")


def word_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed (context, word) key for every word and end-of-text marker, plus the per-text offsets."""
    words = tokenize_alphanumeric(texts)
    stem_hashes = hash_spans(
        words.data, words.starts, np.minimum(words.lengths, STEM_BYTES)
    ) >> (32 + SUFFIX_BITS)
    ids = (stem_hashes << SUFFIX_BITS | words.hashes & ((1 << SUFFIX_BITS) - 1)).view(
        np.int64
    )
    ids = np.insert(np.maximum(ids, ANY_ENDING + 1), words.offsets, EDGE)
    return ids[:-1] << 32 | ids[1:], words.offsets + np.arange(len(words.offsets))


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Count the unigrams and frequent bigrams in a DataFrame with ``text`` and ``toxic`` columns.

    Returns ``key``, ``is_bigram`` and the ``COUNT_COLUMNS``. ``count`` is the number of occurrences. ``toxic``
    and ``ordinary`` count the distinct words preceding the n-gram in each class. For unigrams, ``contexts``
    counts the distinct preceding words across both classes.
    """
    buckets = estimate_num_partitions(texts, BUCKET_BYTES)
    partition_fn = partial(
        _partition_bigrams, buckets=buckets, hot=_find_hot_bigrams(texts, buckets)
    )
    bucketed_df = map_batches(
        texts,
        partition_fn,
        "bucket bigint, " + ", ".join(f"{name} binary" for name in ENTRY_DTYPES),
    )
    schema = "is_bigram boolean, key bigint, " + ", ".join(
        f"{name} bigint" for name in COUNT_COLUMNS
    )
    return (
        map_groups(bucketed_df, "bucket", _count_bucket, schema)
        .groupBy("is_bigram", "key")
        .agg(*sum_count_columns())
    )


def sum_count_columns() -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNT_COLUMNS]


def _find_hot_bigrams(texts: DataFrame, buckets: int) -> np.ndarray:
    """Detect hot bigrams from a sample the size of one bucket. The result affects partitioning, never the counts."""
    if buckets == 1:
        return np.empty(0, np.int64)

    def count_bigrams(batches: Batches) -> Batches:
        for _, chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                list(np.unique(word_bigrams(chunk)[0], return_counts=True)),
                ["key", "count"],
            )

    counts_df = map_batches(
        sample_texts(texts.select("text"), 1 / buckets),
        count_bigrams,
        "key bigint, count bigint",
    )
    totals_df = counts_df.groupBy("key").agg(F.sum("count").alias("count"))
    hot_keys_df = totals_df.filter(
        F.col("count") >= max(MIN_BIGRAM_COUNT, HOT_BIGRAM_COUNT / buckets)
    )
    return hot_keys_df.select("key").toArrow()["key"].to_numpy()


def _combine_counts(
    key: np.ndarray, before: np.ndarray, toxic: np.ndarray, count: np.ndarray
) -> list[np.ndarray]:
    """Sum the counts by bigram, preceding word and class. The result is sorted by bigram."""
    group_keys = (
        np.unique(key, return_inverse=True)[1] << 33
        | toxic.astype(np.int64) << 32
        | before
    )
    order = np.argsort(group_keys)
    group_offsets = run_offsets(group_keys[order])
    first_indices = order[group_offsets[:-1]]
    return [
        key[first_indices],
        before[first_indices],
        toxic[first_indices],
        reduce_lists(count[order], group_offsets, dtype=count.dtype),
    ]


def _partition_bigrams(batches: Batches, buckets: int, hot: np.ndarray) -> Batches:
    """Hash-partition entries by bigram, salting hot bigrams with the preceding word.

    A hot bigram's totals go to its unsalted bucket, with ``ANY_WORD`` as the preceding word. Its salted entries
    have a count of 0, and those with the same preceding word still land in the same bucket.
    """
    for batch in batches:
        chunk_bigrams = [word_bigrams(texts) for _, texts in chunks(batch["text"])]
        key = np.concatenate([keys for keys, _ in chunk_bigrams])
        lengths = np.concatenate([np.diff(offsets) for _, offsets in chunk_bigrams])
        toxic = np.repeat(batch["toxic"].to_numpy(zero_copy_only=False), lengths)
        contexts = (key >> 32).astype(np.uint32)
        before = np.where(contexts == EDGE, EDGE, np.roll(contexts, 1))
        key, before, toxic, count = _combine_counts(
            key, before, toxic, np.ones(len(key), np.uint32)
        )

        is_hot = np.isin(key, hot)
        hot_totals = _combine_counts(
            key[is_hot],
            np.full_like(before[is_hot], ANY_WORD),
            toxic[is_hot],
            count[is_hot],
        )
        partition_keys = np.append(key ^ before * is_hot, hot_totals[0])
        entries = map(np.append, (key, before, toxic, count * ~is_hot), hot_totals)
        yield pack_buckets(
            mix64(partition_keys.view(np.uint64)) % buckets,
            **dict(zip(ENTRY_DTYPES, entries)),
        )


def _count_bucket(received: pa.Table) -> pa.Table:
    """Aggregate one bucket into counts for frequent bigrams and partial counts for hot bigrams and last words."""
    key, before, toxic, count = (
        from_binary(received[name], dtype)[0] for name, dtype in ENTRY_DTYPES.items()
    )
    key, before, toxic, count = _combine_counts(
        key, before, toxic, count.astype(np.int64)
    )
    offsets = run_offsets(key)
    context_counts = [
        reduce_lists(mask & (before != ANY_WORD), offsets, dtype=np.int64)
        for mask in (toxic, ~toxic)
    ]
    occurs_in_class = [
        reduce_lists(mask & (count > 0), offsets, np.logical_or)
        for mask in (toxic, ~toxic)
    ]
    key, count = key[offsets[:-1]], reduce_lists(count, offsets)

    keep_mask = (count >= MIN_BIGRAM_COUNT) | (count == 0)
    bigram_columns = [
        values[keep_mask]
        for values in (key, count, np.zeros_like(count), *context_counts)
    ]
    word_ids, inverse = np.unique(key & WORD_MASK, return_inverse=True)
    word_counts = [
        np.bincount(inverse, values).astype(np.int64)
        for values in (count, count > 0, *occurs_in_class)
    ]
    is_bigram = np.repeat([True, False], [len(bigram_columns[0]), len(word_ids)])
    return pa.table(
        [
            is_bigram,
            *map(np.concatenate, zip(bigram_columns, [word_ids, *word_counts])),
        ],
        ["is_bigram", "key", *COUNT_COLUMNS],
    )
