"""Interpolated Kneser-Ney bigram models for toxic and ordinary text, estimated with joins and aggregations.

Independently trained models would differ on every rare n-gram and in their mix of languages and topics,
and that noise would outweigh the few informative words. Both models therefore start from shared counts.
An n-gram uses class-specific counts only to the extent that they show it is "marked", i.e. many times more
likely in toxic text. Rare n-grams follow their backoff: a bigram its last word, and a word its stem. As elsewhere
in Kneser-Ney, evidence is the number of distinct contexts, so duplicate documents add no evidence.

Both models are stored in one table of terms. For each class, ``log P(word | context)`` is a floor plus the terms
for the stem, word, context and bigram, with missing terms treated as 0. Because the terms are additive,
the table can be partitioned arbitrarily and each partition can use its own lookup strategy.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.bigrams import (
    ANY_ENDING,
    ANY_WORD,
    SUFFIX_BITS,
    MIN_BIGRAM_COUNT,
    WORD_MASK,
    sum_count_columns,
)
from blotter.llm.tasks import Store
from blotter.operators.joins import broadcast_if_small, join_lookup

CLASSES = ("toxic", "ordinary")
DISCOUNT = 0.75

# Words and stems below this count get no term, and their probability mass goes to the floor.
MIN_WORD_COUNT = 2

# Toxic odds ratios for an n-gram that differs only because of topic, and for a marked n-gram.
TOPIC_ODDS, MARKED_ODDS = 2.0, 40.0

# Prior log-odds that an n-gram is marked, given an unmarked or a marked backoff.
UNMARKED_PRIOR, MARKED_PRIOR = -7.0, 2.0


class KneserNeyEstimate(NamedTuple):
    """Fitted models. ``terms`` has a ``key``, the n-gram ``count`` and one column per class; ``floor`` is keyed by class."""

    terms: DataFrame
    floor: dict[str, float]
    toxic_share: float


def term_keys(bigrams: np.ndarray) -> np.ndarray:
    """Return the lookup keys for each bigram's terms as four rows: stem, word, context and bigram."""
    words = bigrams & WORD_MASK
    stems = words >> SUFFIX_BITS
    return np.stack(
        [
            ANY_ENDING << 32 | stems,
            ANY_WORD << 32 | words,
            bigrams & ~WORD_MASK | ANY_WORD,
            bigrams,
        ]
    )


def estimate(counts: DataFrame, store: Store) -> KneserNeyEstimate:
    """Discount the materialized output of ``count_ngrams``, scale it by class, and normalize each distribution."""
    all_words = counts.filter("NOT is_bigram")
    meets_min_count = F.col("count") >= MIN_WORD_COUNT
    discounted = F.sum(F.when(meets_min_count, F.col("contexts") - DISCOUNT)).alias(
        "discounted"
    )
    totals = all_words.agg(*sum_count_columns(), discounted).first()
    toxic_share = min(
        max((totals.toxic + 0.1) / (totals.toxic + totals.ordinary + 1), 1e-6), 0.999
    )

    stem = F.shiftright("key", SUFFIX_BITS).alias("stem")
    stems = store(
        _with_class_adjusted_mass(
            all_words.groupBy(stem).agg(*sum_count_columns()).filter(meets_min_count),
            F.lit(0.0),
            toxic_share,
        )
    )
    words = all_words.filter(meets_min_count).withColumn("stem", stem)
    words = words.join(broadcast_if_small(_as_backoff(stems, "stem")), "stem")
    words = store(
        _with_class_adjusted_mass(
            words, F.col("backoff_marked"), toxic_share, F.col("contexts") - DISCOUNT
        )
    )

    # The lower-order model uses continuation counts. Discounted and singleton mass is spread over all possible word ids.
    leftover_mass = max(totals.contexts - (totals.discounted or 0), DISCOUNT)
    word_mass = _collect_class_totals(words, F.col)
    stem_excess = _collect_class_totals(stems, lambda label: F.col(label) - 1)
    mass_per_id = {
        label: leftover_mass / ((1 << 32) + stem_excess[label] * (1 << SUFFIX_BITS))
        for label in CLASSES
    }
    unseen_mass = {
        label: F.col(f"backoff_{label}") * mass_per_id[label] for label in CLASSES
    }
    unigram_probs = words.withColumns(
        {
            label: (F.col(label) + unseen_mass[label])
            / (word_mass[label] + leftover_mass)
            for label in CLASSES
        }
    )

    term_dfs = [
        _select_terms(stems, F.col("stem") + (ANY_ENDING << 32), F.log),
        _select_terms(
            words,
            F.col("key") + (ANY_WORD << 32),
            lambda label: F.log1p(F.col(label) / unseen_mass[label]),
        ),
        *_estimate_higher_order_terms(
            counts.filter("is_bigram"),
            unigram_probs.withColumnRenamed("key", "word"),
            toxic_share,
            store,
        ),
    ]
    floor = {
        label: math.log(mass_per_id[label] / (word_mass[label] + leftover_mass))
        for label in CLASSES
    }
    return KneserNeyEstimate(reduce(DataFrame.union, term_dfs), floor, toxic_share)


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _estimate_higher_order_terms(
    bigrams: DataFrame, words: DataFrame, toxic_share: float, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Estimate the context and bigram terms from each ``word``'s per-class lower-order probability.

    Texts end with a boundary token, so a word's count equals its count as a context. ``spare`` is the
    mass left after subtracting its discounted bigram counts.
    """
    mass = F.col("count") - DISCOUNT
    bigrams = bigrams.select(
        "key", "count", *CLASSES, F.shiftrightunsigned("key", 32).alias("context")
    )
    allocated_mass = bigrams.groupBy("context").agg(F.sum(mass).alias("taken"))
    contexts = allocated_mass.join(
        words.selectExpr("word AS context", "count"), "context"
    )
    contexts = store(contexts.selectExpr("context", "count - taken AS spare"))

    bigrams = join_lookup(bigrams, contexts, ["context"]).select(
        "key", "count", *CLASSES, "spare"
    )
    bigrams = store(bigrams).withColumn("word", F.col("key").bitwiseAND(WORD_MASK))
    # Prune the lookup: most words have a new context nearly every time, so no frequent bigram can end in them.
    last_words = _as_backoff(
        words.filter(f"count - contexts >= {MIN_BIGRAM_COUNT - 1}"), "word"
    )
    bigrams = _with_class_adjusted_mass(
        join_lookup(bigrams, last_words, ["word"]),
        F.col("backoff_marked"),
        toxic_share,
        mass,
    )
    gains = (
        F.expr(f"float(log1p({label} / (spare * backoff_{label}))) AS gain_{label}")
        for label in CLASSES
    )
    bigrams = store(bigrams.select("key", "count", "spare", *CLASSES, *gains))

    by_context = bigrams.groupBy(
        F.col("key").bitwiseAND(~WORD_MASK).alias("context"), "spare"
    )
    contexts = by_context.agg(
        (F.sum(mass) + F.col("spare")).cast("bigint").alias("count"),
        *_sum_by_class(F.col),
    )
    backoff_terms = _select_terms(
        contexts,
        F.col("context") + ANY_WORD,
        lambda label: -F.log1p(F.col(label) / F.col("spare")),
    )
    return store(backoff_terms), _select_terms(
        bigrams, F.col("key"), lambda label: F.col(f"gain_{label}")
    )


def _with_class_adjusted_mass(
    counts: DataFrame,
    backoff_marked: Column,
    toxic_share: float,
    mass: Column | float = 1.0,
) -> DataFrame:
    """Add each n-gram's probability of being ``marked``, and replace its class counts with ``mass`` scaled per class."""
    topic_rate, marked_rate = (
        odds * toxic_share / (odds * toxic_share + 1 - toxic_share)
        for odds in (TOPIC_ODDS, MARKED_ODDS)
    )
    toxic, ordinary = map(F.col, CLASSES)
    log_likelihood_ratio = toxic * math.log(
        marked_rate / topic_rate
    ) + ordinary * math.log((1 - marked_rate) / (1 - topic_rate))
    prior = UNMARKED_PRIOR + (MARKED_PRIOR - UNMARKED_PRIOR) * backoff_marked

    def scale_mass(weighted_count: Column) -> Column:
        return (
            mass
            * (
                F.col("marked") * weighted_count / (toxic + ordinary + 1)
                + (1 - F.col("marked"))
            )
        ).cast("float")

    masses = {
        "toxic": scale_mass((toxic + marked_rate) / toxic_share),
        "ordinary": scale_mass((ordinary + (1 - marked_rate)) / (1 - toxic_share)),
    }
    return counts.withColumn(
        "marked", logistic(prior + log_likelihood_ratio)
    ).withColumns(masses)


def _as_backoff(df: DataFrame, join_key: str) -> DataFrame:
    return df.select(
        join_key,
        *(
            F.col(name).cast("float").alias(f"backoff_{name}")
            for name in ("marked", *CLASSES)
        ),
    )


def _sum_by_class(value_fn: Callable[[str], Column]) -> list[Column]:
    return [
        F.coalesce(F.sum(value_fn(label)), F.lit(0.0)).alias(label) for label in CLASSES
    ]


def _collect_class_totals(
    df: DataFrame, value_fn: Callable[[str], Column]
) -> dict[str, float]:
    return df.agg(*_sum_by_class(value_fn)).first().asDict()


def _select_terms(
    df: DataFrame, key: Column, term_fn: Callable[[str], Column]
) -> DataFrame:
    return df.select(
        key.alias("key"),
        "count",
        *(term_fn(label).cast("float").alias(label) for label in CLASSES),
    )
