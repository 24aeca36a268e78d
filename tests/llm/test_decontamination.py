"""Tests for benchmark decontamination. All benchmark items and paraphrases are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import decontamination
from blotter.llm.decontamination import drop_leaks, find_leaks, lcs_lengths
from blotter.llm.passages import (
    TermSpace,
    split_passages,
    compute_idf,
    compute_truncated_svd,
    extract_terms,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    text,
    with_conflicting_columns,
)
from tests.support import rows

BENCHMARK_ITEMS = [random_words(f"item {i}", 12 + i % 50) for i in range(150)]


def benchmark(spark, texts, **columns):
    return documents(spark, texts, **columns).withColumnRenamed("doc_id", "item_id")


def hidden(seed, words):
    return " ".join(
        [
            *random_words(f"before {seed}", seed * 7 % 90),
            *words,
            *random_words(f"after {seed}", seed * 3 % 70),
        ]
    )


def perturb_words(words):
    """Replace every fourth word and insert a filler word after every ninth."""
    substituted = [f"other{i}" if i % 4 == 1 else word for i, word in enumerate(words)]
    return [
        f"{word} well" if i % 9 == 8 else word for i, word in enumerate(substituted)
    ]


def plain_lcs(first, second):
    prev_row = [0] * (len(second) + 1)
    for word in first:
        row = [0]
        for j, other_word in enumerate(second):
            row.append(
                prev_row[j] + 1
                if word == other_word != 0
                else max(row[-1], prev_row[j + 1])
            )
        prev_row = row
    return prev_row[-1]


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = np.random.default_rng(0)
    patterns = rng.integers(0, 9, (50, 32))
    texts = rng.integers(0, 9, (50, 64))
    assert lcs_lengths(patterns, texts).tolist() == list(
        map(plain_lcs, patterns, texts)
    )


def test_randomised_svd_approximates_exact_svd(spark):
    topics = [random_words(topic, 12) for topic in range(4)]
    texts = [
        " ".join(random.Random(seed).choices(topics[seed % 7 % 4], k=50))
        for seed in range(70)
    ]
    docs = documents(spark, texts).repartition(3)
    term_space = TermSpace.of(
        compute_idf(docs), np.unique(extract_terms(pa.array(texts))[0])
    )
    basis, singular_values = compute_truncated_svd([(docs, 32)], term_space, rank=4)

    matrix = term_space.vectors(split_passages(pa.array(texts), 32).terms)[0].times(
        np.eye(term_space.columns)
    )
    _, exact_singular_values, exact_basis = np.linalg.svd(matrix / np.sqrt(len(matrix)))
    assert singular_values == pytest.approx(exact_singular_values[:4], rel=0.01)
    assert np.linalg.norm(exact_basis[:4] @ basis, axis=0) == pytest.approx(1, abs=0.01)


def test_retrieval_approximates_brute_force_without_false_positives(spark, monkeypatch):
    """Use an SVD rank far below the number of benchmark passages, and split the passages across multiple blocks."""
    monkeypatch.setattr(decontamination, "BLOCK_PASSAGES", 150)
    copies = [
        hidden(i, [f"{word.upper()}," for word in BENCHMARK_ITEMS[i]])
        for i in range(60)
    ]
    paraphrases = [hidden(i, perturb_words(BENCHMARK_ITEMS[i])) for i in range(60, 120)]
    reversed_texts = [hidden(i, BENCHMARK_ITEMS[i][::-1]) for i in range(120, 150)]
    long_text = f"{text('long', 60_000)} {' '.join(BENCHMARK_ITEMS[3])}"
    texts = [
        *copies,
        *paraphrases,
        long_text,
        *reversed_texts,
        *EDGE_CASE_TEXTS,
        *(text(seed, 200) for seed in range(300)),
    ]
    benchmark_df = benchmark(spark, [" ".join(item) for item in BENCHMARK_ITEMS])
    actual = rows(
        find_leaks(documents(spark, texts), benchmark_df, rank=96),
        "doc_id",
        "item_id",
        "kind",
    )

    no_cosine_filter = decontamination.LeakThresholds(cosine=-np.inf)
    brute_force_leaks = rows(
        find_leaks(documents(spark, texts[:120]), benchmark_df, need=no_cosine_filter),
        "doc_id",
        "item_id",
        "kind",
    )
    expected = [(i, i, "copy" if i < 60 else "paraphrase") for i in range(120)]
    assert brute_force_leaks == expected
    assert actual[:60] == expected[:60] and actual[-1] == (120, 3, "copy")
    assert set(actual[:-1]) <= set(expected) and len(actual[60:-1]) >= 0.95 * 60


@pytest.mark.parametrize(
    "need",
    [decontamination.LeakThresholds(), decontamination.LeakThresholds(cosine=np.inf)],
)
def test_any_13_gram_of_long_item_is_a_quote_regardless_of_cosine_threshold(
    spark, need
):
    """Both items share a suffix. Neither a 12-gram nor an n-gram spanning two documents counts as a quote."""
    item = random_words("long item", 75)
    quotes = [hidden(start, item[start : start + 13]) for start in range(63)] + [
        " ".join(item[:13])
    ]
    texts = [
        *quotes,
        " ".join(item[:12]),
        " ".join(item[12:24]),
        *(text(seed) for seed in range(50)),
    ]
    benchmark_df = benchmark(
        spark, [" ".join(item), " ".join(random_words("other item", 40) + item[-13:])]
    )
    leaks_df = find_leaks(documents(spark, texts).coalesce(1), benchmark_df, need=need)
    expected = [(doc_id, 0, "quote") for doc_id in range(len(quotes))] + [
        (62, 1, "quote")
    ]
    assert rows(leaks_df, "doc_id", "item_id", "kind") == sorted(expected)


def test_answer_is_required_for_paraphrases_but_not_copies(spark):
    question = BENCHMARK_ITEMS[12]
    texts = [
        hidden(1, [*perturb_words(question), "It is Lake Vostok."]),
        hidden(2, perturb_words(question)),
        hidden(3, question),
    ]
    benchmark_df = benchmark(
        spark, [" ".join(question), text("unasked")], solution=["Lake Vostok", None]
    )
    leaks_df = find_leaks(documents(spark, texts), benchmark_df, answer="solution")
    assert rows(leaks_df, "doc_id", "kind", "answer_share") == [
        (0, "paraphrase", 1.0),
        (2, "copy", 0.0),
    ]


def test_answer_share_uses_all_words_of_long_answer(spark):
    """All answer words have the same document frequency, so they have equal weight."""
    question = BENCHMARK_ITEMS[12]
    answer = [f"step{i}" for i in range(100)]
    texts = [" ".join([*question, *answer[start::4]]) for start in range(4)]
    benchmark_df = benchmark(spark, [" ".join(question)], solution=[" ".join(answer)])
    answer_shares = rows(
        find_leaks(documents(spark, texts), benchmark_df, answer="solution"),
        "answer_share",
    )
    assert np.ravel(answer_shares) == pytest.approx([0.25] * 4)


def test_detects_frequent_item_despite_null_and_duplicate_rows(spark):
    item = " ".join(BENCHMARK_ITEMS[20])
    docs = documents(
        spark,
        [item] * 30 + ["too short to count", None, ""],
        ids=[None, 1, *range(1, 32)],
    )
    docs = with_conflicting_columns(docs, "id", "item_id", "cosine", "answer")
    benchmark_df = benchmark(
        spark, [item, item, "too short to count", None, ""], ids=[None, None, 2, 3, 4]
    )
    leaks_df = find_leaks(
        docs, with_conflicting_columns(benchmark_df, "doc_id", "terms", "answer")
    )
    assert rows(leaks_df, "doc_id", "item_id") == [(i or None, None) for i in range(29)]
    clean_df = drop_leaks(docs, leaks_df)
    assert clean_df.columns == docs.columns and rows(clean_df, "doc_id") == [
        (29,),
        (30,),
        (31,),
    ]


@pytest.mark.parametrize(
    "texts, items", [([], [text(0)]), ([text(0)], []), ([None], [None])]
)
def test_empty_corpus_or_benchmark_returns_no_leaks(spark, texts, items):
    assert rows(find_leaks(documents(spark, texts), benchmark(spark, items))) == []
