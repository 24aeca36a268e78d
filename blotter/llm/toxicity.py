"""Score toxicity as the per-word log-likelihood ratio of a text under two Kneser-Ney language models.

The models grow with the training data and are never pruned to fit on one machine. The most frequent terms,
which would be hot keys in a join, are broadcast. The rest stay in a DataFrame that is joined to each text's
rare n-grams. The cutoff affects the query plan but not the scores, and scoring never shuffles the text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import reduce_lists, to_lists
from blotter.llm.bigrams import count_ngrams, word_bigrams
from blotter.llm.kneser_ney import CLASSES, estimate, logistic, term_keys
from blotter.llm.tasks import (
    Batches,
    as_text,
    map_batches,
    scratch_tables,
    iter_text_chunks,
    get_column_type,
)
from blotter.operators.joins import join_lookup
from blotter.storage import cut_lineage

# Log-likelihoods are normalized by text length, smoothed with NEUTRAL_WORDS so that one word cannot dominate a short
# text. The per-word ratio is then scaled to a text of NOMINAL_WORDS words to compute the score.
NEUTRAL_WORDS = 200
NOMINAL_WORDS = 300

# Maximum number of terms to broadcast, at 16 bytes each. Frequency ties are broken by hash bucket.
BROADCAST_TERMS = 2_000_000
NUM_TIEBREAK_BUCKETS = 64

# A bitmap of the rare term keys (at most 16 MB) filters out most unseen n-grams before the join.
BITS_PER_RARE_TERM = 128
MAX_BITMAP_BITS = 1 << 27


@dataclass(frozen=True)
class FrequentTerms:
    """Broadcast lookup table: one ``values`` row per key plus a trailing zero row, and a bitmap of the rare keys."""

    keys: np.ndarray
    values: np.ndarray
    bitmap: np.ndarray

    @classmethod
    def of(cls, frequent: DataFrame, rare: DataFrame) -> FrequentTerms:
        keys, *values = _collect_arrays(frequent.select("key", *CLASSES))
        bitmap = np.zeros(
            min(MAX_BITMAP_BITS, BITS_PER_RARE_TERM * (rare.count() + 1)) // 64,
            np.int64,
        )
        bits_df = rare.select(F.pmod("key", F.lit(64 * len(bitmap) - 1)).alias("bit"))
        indices, bitmasks = _collect_arrays(
            bits_df.groupBy(F.expr("bit DIV 64")).agg(
                F.expr("bit_or(shiftleft(1L, int(bit % 64)))")
            )
        )
        bitmap[indices] = bitmasks
        return cls(keys, np.pad(np.column_stack(values), [(0, 1), (0, 0)]), bitmap)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values for ``keys`` and the indices of the unmatched keys that may be rare terms."""
        row_indices = self._index.get_indexer(keys)
        misses = np.flatnonzero(row_indices < 0)
        bits = keys[misses] % (64 * len(self.bitmap) - 1)
        return (
            self.values.take(row_indices, axis=0),
            misses[self.bitmap[bits >> 6] >> (bits & 63) & 1 == 1],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The terms and floors of both language models (see ``kneser_ney``), plus the prior log-odds of toxicity."""

    frequent: FrequentTerms
    rare: DataFrame
    floor: dict[str, float]
    prior: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability from 0 to 1 that its full ``text`` is toxic.

        ``toxic_per_word`` and ``ordinary_per_word`` are mean log-likelihoods, counting end-of-text as a word.
        Texts that are null or have no words score close to the prior. Each input row yields one output row,
        including duplicates and rows with a null id. Other columns are ignored, and empty input gives empty output.
        """
        texts_df = docs.select("doc_id", as_text("text").alias("text"))
        frequent = docs.sparkSession.sparkContext.broadcast(self.frequent)
        schema = f"doc_id {get_column_type(texts_df, 'doc_id')}, words bigint, toxic double, ordinary double, rare array<bigint>"
        with scratch_tables(docs.sparkSession) as materialize:
            partial_sums_df = map_batches(
                texts_df, partial(_add_frequent_terms, frequent=frequent), schema
            )
            partial_sums_df = materialize(
                partial_sums_df.withColumn("row", F.monotonically_increasing_id())
            )
            frequent.destroy()
            matched_df = join_lookup(
                partial_sums_df.select("row", F.explode("rare").alias("key")),
                self.rare,
                ["key"],
            )
            rare_sums_df = matched_df.groupBy("row").agg(
                *(F.sum(name).alias(f"rare_{name}") for name in CLASSES)
            )

            word_count = F.col("words")
            toxic, ordinary = (
                word_count * self.floor[name] + F.expr(f"{name} + nvl(rare_{name}, 0)")
                for name in CLASSES
            )
            score = logistic(
                self.prior
                + NOMINAL_WORDS * (toxic - ordinary) / (word_count + NEUTRAL_WORDS)
            )
            per_word_cols = (toxic / word_count).alias("toxic_per_word"), (
                ordinary / word_count
            ).alias("ordinary_per_word")
            return cut_lineage(
                partial_sums_df.join(rare_sums_df, "row", "left").select(
                    "doc_id", score.alias("score"), *per_word_cols
                )
            )


def fit_toxicity(
    examples: DataFrame, label: str = "toxic", broadcast_terms: int = BROADCAST_TERMS
) -> ToxicityModel:
    """Fit both language models on the full ``text`` of every labelled row. Label 0 means non-toxic.

    Rows with a null label are dropped, null text is treated as empty, and other columns are ignored. Duplicates
    are counted but add no evidence. If one class has no rows, every text is scored as the other class; with no
    rows at all, every text is non-toxic. At most ``broadcast_terms`` terms are collected to the driver.
    """
    texts_df = examples.select(
        as_text("text").alias("text"), F.col(label).cast("boolean").alias("toxic")
    )
    with scratch_tables(examples.sparkSession) as materialize:
        terms, floor, toxic_rate = estimate(
            materialize(count_ngrams(texts_df.where("toxic IS NOT NULL"))), materialize
        )
        is_frequent = _is_frequent_term(terms, broadcast_terms)
        rare = cut_lineage(terms.where(~is_frequent).drop("count"))
        frequent = FrequentTerms.of(terms.where(is_frequent), rare)
    return ToxicityModel(frequent, rare, floor, math.log(toxic_rate / (1 - toxic_rate)))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, unchanged. The join key is the text hash, not an id."""
    keyed_df = docs.select(
        F.xxhash64(as_text("text")).alias("doc_id"), F.struct("*").alias("row")
    )
    toxic_df = model.score(keyed_df.select("doc_id", "row.text")).where(
        F.col("score") >= threshold
    )
    return join_lookup(
        keyed_df, cut_lineage(toxic_df.select("doc_id").distinct()), ["doc_id"], "anti"
    ).select("row.*")


def _is_frequent_term(terms: DataFrame, capacity: int) -> Column:
    """Build a predicate selecting up to ``capacity`` of the most frequent terms, using a histogram to avoid a sort.

    Counts are binned by their four leading bits and ties are split by hash bucket, giving at most 32,768 bins.
    """
    shift = "greatest(length(bin(count)) - 4, 0)"
    rank = F.expr(
        f"shiftleft(shiftright(count, {shift}), {shift}) * {NUM_TIEBREAK_BUCKETS} + pmod(xxhash64(key), {NUM_TIEBREAK_BUCKETS})"
    )
    for bin_rank, bin_size in sorted(
        terms.groupBy(rank).count().collect(), reverse=True
    ):
        capacity -= bin_size
        if capacity < 0:
            return rank > bin_rank
    return F.lit(True)


def _collect_arrays(rows: DataFrame) -> list[np.ndarray]:
    return [
        np.concatenate([np.empty(0, column.type.to_pandas_dtype()), *column.chunks])
        for column in rows.toArrow().columns
    ]


def _add_frequent_terms(batches: Batches, frequent: Broadcast) -> Batches:
    """Yield each text's word count, its sums over frequent terms, and the candidate rare keys left to look up."""
    for batch, texts in iter_text_chunks(batches):
        bigrams, offsets = word_bigrams(texts)
        keys, sums = term_keys(bigrams), 0
        is_rare = np.zeros(keys.shape, bool)
        for type_keys, rare_mask in zip(keys, is_rare):
            values, positions = frequent.value.look_up(type_keys)
            sums, rare_mask[positions] = (
                sums + reduce_lists(values, offsets, dtype=np.float64),
                True,
            )
        positions, term_types = np.nonzero(is_rare.T)
        rare_keys = to_lists(
            keys[term_types, positions], positions.searchsorted(offsets)
        )
        columns = [batch["doc_id"], np.diff(offsets), *sums.T.copy(), rare_keys]
        yield pa.record_batch(columns, ["doc_id", "words", *CLASSES, "rare"])
