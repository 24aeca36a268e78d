"""Pack tokenised documents into training sequences using first-fit decreasing bin packing.

Documents are hash-partitioned into groups of a few thousand, and each group is packed independently.
A random group has the same length distribution as the corpus, so packing efficiency is close to that
of a global packing, even when the corpus is skewed by large sources or duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_binary,
)
from blotter.llm.tasks import (
    Batches,
    as_text,
    map_batches,
    map_groups,
    estimate_num_partitions,
    iter_text_chunks,
    get_column_type,
)
from blotter.llm.tokens import Encoder, release_worker_encoder, worker_encoder
from blotter.operators.joins import join_lookup
from blotter.storage import cut_lineage

# Target text size per group. A per-document overhead is added to bound the row count when documents are tiny.
GROUP_BYTES = 8 * 1024 * 1024

# Rows with the same id and text hash to the same group. Above this count they are salted to avoid skew.
MAX_REPEATS = 100


class CapacityTree:
    """A tournament tree over bins: each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self.capacity = capacity
        self.first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self.room = [capacity] * (2 * self.first_leaf)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin with enough capacity; return the bin index and the item's offset in it."""
        remaining, node = self.room, 1
        if length > remaining[1]:
            raise ValueError(f"no bin has room for {length}")
        while node < self.first_leaf:
            node = 2 * node + (remaining[2 * node] < length)
        placement = node - self.first_leaf, self.capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> list[tuple[int, int]]:
    """Return each item's bin and offset, placing the longest items first and breaking ties by input order."""
    tree = CapacityTree(len(lengths), capacity)
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    placements = {i: tree.place(lengths[i]) for i in order}
    return [placements[i] for i in range(len(lengths))]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Tokenise ``text``, append ``end_id`` to each document, and pack the token ids into sequences.

    Only documents longer than a sequence are split, into full sequences plus a remainder.
    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id`` (unique, not consecutive), ``offset`` (contiguous from 0) and ``ids``
    (little-endian uint32). The result does not depend on input order or partitioning.

    Null or empty text yields only the end id. Every row is packed, including duplicates and rows with a null
    id; ties are broken by ``doc_id``. Other columns are ignored, and empty input gives an empty result.
    """
    if sequence_length < 1 or not 0 <= end_id < 1 << 32:
        raise ValueError(
            "the sequence length must be positive and the end id fit 32 bits"
        )
    texts = docs.select("doc_id", as_text("text").alias("text"))
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Use the narrowest dtype that fits the token ids to reduce shuffle size.
    dtype = np.promote_types(Encoder(definition).dtype, np.min_scalar_type(end_id))
    definition_bc = docs.sparkSession.sparkContext.broadcast(definition)

    base_schema = f"doc_id {get_column_type(texts, 'doc_id')}, start bigint, length bigint, doc_tokens bigint"
    tokenize = partial(
        _tokenize_and_split,
        definition=definition_bc,
        end_id=dtype.type(end_id),
        limit=sequence_length,
    )
    pieces = map_batches(
        _with_duplicate_index(texts),
        tokenize,
        f"{base_schema}, ids binary, repeat_no bigint",
    )
    piece_hash = F.xxhash64("doc_id", "repeat_no", "start", F.crc32("ids"), F.lit(seed))
    grouped = pieces.withColumn(
        "group", F.pmod(piece_hash, F.lit(estimate_num_partitions(texts, group_bytes)))
    ).drop("repeat_no")
    pack = partial(_pack_group, dtype=dtype, capacity=sequence_length)
    return map_groups(
        grouped,
        "group",
        pack,
        f"{base_schema}, sequence_id bigint, offset bigint, ids binary",
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``ids`` padded to full length, and the piece ``lengths``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(ids, 4 * sequence_length, F.lit(pad_id.to_bytes(4, "little")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", padded.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def _with_duplicate_index(texts: DataFrame) -> DataFrame:
    """Index the duplicate rows of hot ids. Rows are counted and regenerated, so task retries are deterministic."""
    keyed = texts.withColumn("key", F.xxhash64("doc_id"))
    hot_keys = cut_lineage(
        keyed.groupBy("key").count().filter(F.col("count") > MAX_REPEATS).select("key")
    )
    unsalted_exprs = "doc_id", "text", "0L AS repeat_no"
    if hot_keys.isEmpty():
        return texts.selectExpr(*unsalted_exprs)
    duplicate_counts = (
        join_lookup(keyed, hot_keys, ["key"], "semi").groupBy("doc_id", "text").count()
    )
    salt_ranges = duplicate_counts.withColumn(
        "lot", F.expr(f"explode(sequence(0, count - 1, {MAX_REPEATS}))")
    )
    # Each row explodes into up to MAX_REPEATS rows after the shuffle, so AQE must not coalesce these partitions.
    salt_ranges = salt_ranges.repartition(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "doc_id",
        "text",
        "lot",
    )
    salted = salt_ranges.selectExpr(
        "doc_id",
        "text",
        f"explode(sequence(lot, least(lot + {MAX_REPEATS}, count) - 1))",
    )
    return (
        join_lookup(keyed, hot_keys, ["key"], "anti")
        .selectExpr(*unsalted_exprs)
        .union(salted)
    )


def _tokenize_and_split(
    batches: Batches, definition: Broadcast, end_id: np.unsignedinteger, limit: int
) -> Batches:
    encoder = worker_encoder(definition.value)
    for batch, texts in iter_text_chunks(batches):
        ids, offsets = encoder.encode(texts)
        ids = np.insert(ids.astype(end_id.dtype, copy=False), offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // limit)
        doc_idx = parent_indices(lengths_to_offsets(piece_counts))
        starts = concat_ranges(0, piece_counts) * limit
        lengths = np.minimum(doc_lengths[doc_idx] - starts, limit)
        columns = {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_idx],
        }
        serialized_ids = to_binary(ids, lengths_to_offsets(lengths))
        yield pa.record_batch(
            {
                **columns,
                "ids": serialized_ids,
                "repeat_no": batch["repeat_no"].take(doc_idx),
            }
        )


def _pack_group(pieces: pa.Table, dtype: np.dtype, capacity: int) -> pa.Table:
    """Pack one group into sequences. Tokenisation finishes before the shuffle, so the encoder can be released."""
    release_worker_encoder()
    pieces = pieces.sort_by(
        [(column, "ascending") for column in ("doc_id", "start", "doc_tokens", "ids")]
    )
    bins, offsets = np.array(
        first_fit_decreasing(pieces["length"].to_pylist(), capacity)
    ).T
    ids, id_offsets = from_binary(pieces["ids"], dtype)
    passthrough = {
        column: pieces[column] for column in ("doc_id", "start", "length", "doc_tokens")
    }
    sequence_ids = (pieces["group"][0].as_py() << 32) + bins
    return pa.table(
        {
            **passthrough,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "ids": to_binary(ids.astype("<u4"), id_offsets),
        }
    )
