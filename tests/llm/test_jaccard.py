import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import jaccard
from blotter.llm.arrays import lengths_to_offsets
from blotter.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from blotter.llm.tiles import build_bitmaps, overlap_bounds
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    text,
    with_conflicting_columns,
)
from tests.support import rows


def brute_force_pairs(texts, width=5, min_similarity=Fraction(3, 4)):
    """Compute the expected rows with an all-pairs Jaccard comparison."""
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in tokenized
    ]
    group_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and overlap >= min_similarity * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            link_counts[i] += 1
            link_counts[j] += 1
            min_id, max_id = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return list(zip(range(len(texts)), map(len, shingles), group_ids, link_counts))


def apply_random_edits(words, seed):
    rng, words = random.Random(seed), list(words)
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(3)] = random_words(
            rng.random(), rng.randrange(3)
        )
    return " ".join(words[: len(words) - rng.randrange(1 + len(words) // 4)])


@pytest.fixture(scope="module")
def texts():
    """Build a skewed corpus in which a third of the texts are near duplicates of a single text.

    The rest are exact duplicates, small clusters, a transitive chain, boilerplate and edge cases.
    """
    chain_words = random_words("chain", 200)
    long_doc_words = random_words("long", 20_000)
    boilerplate = text("boilerplate", 60)
    corpus = [
        apply_random_edits(random_words("hot", 90), seed) for seed in range(130)
    ] + [text("hot", 90).upper()] * 30
    corpus += [
        apply_random_edits(random_words(cluster, 8 + 6 * cluster), seed)
        for cluster in range(25)
        for seed in range(cluster, cluster + 4)
    ]
    corpus += [
        " ".join(chain_words[start : start + 60]) for start in range(0, 140, 7)
    ] + [" ".join(long_doc_words), apply_random_edits(long_doc_words, 1)]
    corpus += [
        f"{boilerplate} {text(f'own {seed}', seed)}" for seed in range(60)
    ] + EDGE_CASE_TEXTS * 2
    random.Random(0).shuffle(corpus)
    return corpus


@pytest.fixture
def shipped(monkeypatch):
    """Set the block size to four texts and record how many texts each comparison round sends to tiles."""
    original_places = jaccard._TiledSimilarityJoin._places
    counts = []

    def places_spy(similarity_join, visits):
        counts.append(original_places(similarity_join, visits).count())
        return original_places(similarity_join, visits)

    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 4)
    monkeypatch.setattr(jaccard._TiledSimilarityJoin, "_places", places_spy)
    return counts


def crowd(seed):
    """Generate 200 distinct near duplicates, each with one word inserted into the same base text."""
    words = random_words(seed, 200)
    return [" ".join([*words[:pos], "changed", *words[pos:]]) for pos in range(200)]


def test_groups_and_link_counts_match_brute_force(spark, texts):
    docs = with_conflicting_columns(
        documents(spark, texts), "key", "size", "shingles", "component_id"
    ).repartition(3)
    assert rows(find_near_duplicate_groups(docs)) == brute_force_pairs(texts)


@pytest.mark.parametrize(
    "width, least", [(5, Fraction(3, 4)), (2, Fraction(3, 10)), (3, Fraction(1))]
)
def test_links_are_counted_exactly_once_across_tiles(
    spark, texts, tiny_limits, monkeypatch, width, least
):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 15)
    assert rows(
        find_near_duplicate_groups(documents(spark, texts), width, float(least))
    ) == brute_force_pairs(texts, width, least)


def test_skipping_link_counts_reduces_comparisons_and_preserves_groups(
    spark, texts, shipped
):
    texts = texts + crowd("crowd")
    actual = rows(
        find_near_duplicate_groups(documents(spark, texts), count_links=False)
    )
    assert actual == [row[:3] for row in brute_force_pairs(texts)]
    assert len(shipped) == 2 and sum(shipped) < 200 * 200 / 4


def test_dense_cluster_links_are_counted_without_tiling(spark, shipped):
    texts = crowd("one") + crowd("other") + crowd("one")[:30]
    assert rows(
        find_near_duplicate_groups(documents(spark, texts))
    ) == brute_force_pairs(texts)
    assert shipped == [0]


def test_texts_just_outside_cluster_core_are_compared(spark, shipped):
    """Two texts each missing a different 10 of 80 words just meet the threshold; one more edit breaks the link."""
    words = [f"w{i}" for i in range(80)]
    texts = [" ".join([*words, f"own{i}"]) for i in range(30)]
    for num_removed, extra_word in [(10, ""), (11, ""), (10, "new")]:
        texts += [
            " ".join([*words[:start], *words[start + num_removed :], extra_word])
            for start in range(0, 66, 11)
        ]
    assert rows(
        find_near_duplicate_groups(documents(spark, texts), width=1)
    ) == brute_force_pairs(texts, width=1)
    assert shipped[0] > 0


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words[:79]), " ".join(words), " ".join(words[26:])]
    assert rows(find_near_duplicate_groups(documents(spark, texts))) == [
        (0, 75, 0, 1),
        (1, 100, 0, 1),
        (2, 74, 2, 0),
    ]


@given(st.sets(st.integers(0, 300)), st.sets(st.integers(0, 300)))
@settings(deadline=None, database=None)
def test_bitmap_bound_never_underestimates_overlap(left, right):
    sizes = np.array([len(left), len(right)])
    signatures = build_bitmaps(
        np.array([*left, *right], int) % 64, lengths_to_offsets(sizes), 64
    )
    assert overlap_bounds(signatures[0], sizes[0], signatures, sizes)[1] >= len(
        left & right
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = [
        text(0),
        f"{text(0)} more",
        text(0),
        text(0),
        text(1),
        text(1),
        None,
        "",
        text(2),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [5, -3, 9, None, 4, 4, 6, 7, 8]),
        "id",
        "stays",
        "n_links",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for doc_id, *_ in rows(deduplicated_df)] == [None, -3, 4, 6, 7, 8]


def test_empty_input_returns_no_rows_and_zero_similarity_raises(spark):
    assert rows(find_near_duplicate_groups(documents(spark, []))) == []
    with pytest.raises(ValueError):
        find_near_duplicate_groups(documents(spark, []), similarity=0)
