import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.fingerprints import (
    compare_versions,
    fingerprint,
    estimate_jaccard,
    parse_phrases,
    compute_signatures,
    similarity,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, text, with_conflicting_columns
from tests.support import rows


def jaccard(left, right):
    left = set(parse_phrases(left))
    right = set(parse_phrases(right))
    return len(left & right) / len(left | right)


def test_parse_phrases_emits_shortest_unseen_phrases():
    assert parse_phrases("aababcé😀é😀a") == ["a", "ab", "abc", "é", "😀", "é😀"]


@given(st.lists(st.text("abéè", max_size=30), max_size=6))
@settings(deadline=None, database=None)
def test_signature_is_independent_of_other_texts_in_batch(texts):
    for doc_text, signature in zip(texts, compute_signatures(texts, 64)):
        assert np.array_equal(signature, compute_signatures([doc_text], 64)[0]) and len(
            signature
        ) == len(parse_phrases(doc_text))


def test_signatures_estimate_jaccard_similarity_of_phrase_sets():
    pairs = [
        (text(seed, 400), text(seed, 10 * seed) + text(-seed - 50, 400 - 10 * seed))
        for seed in range(40)
    ]
    errors = [
        estimate_jaccard(*compute_signatures(pair, 128), 128) - jaccard(*pair)
        for pair in pairs
    ]
    assert np.abs(errors).max() < 0.15 and np.abs(errors).mean() < 0.06
    assert estimate_jaccard(
        *compute_signatures(pairs[20], 5000), 5000
    ) == pytest.approx(jaccard(*pairs[20]))


def test_compare_versions_matches_stored_fingerprints_on_edge_cases_and_duplicates(
    spark,
):
    long_text = text(0, 40_000)
    texts = [*EDGE_CASE_TEXTS, long_text, "same", "same"]
    other_texts = [
        *EDGE_CASE_TEXTS[1:],
        None,
        long_text + text(1, 40_000),
        "same",
        "same",
    ]
    docs = with_conflicting_columns(
        documents(
            spark, texts, [None, *range(len(texts) - 3), 99, 99], other=other_texts
        ),
        "fingerprint",
    )
    comparison_df = compare_versions(docs, ["text", "other"])
    actual = rows(comparison_df, "doc_id", "text.fingerprint", "other.similarity")
    fingerprints_df = docs.select(
        "doc_id",
        fingerprint("text").alias("first"),
        fingerprint("other").alias("second"),
    )
    assert actual == rows(
        fingerprints_df, "doc_id", "first", similarity("first", "second")
    )

    assert (
        actual[:2] == [(None, "", 1.0), (0, "", 0.0)]
        and actual[-1] == actual[-2]
        and actual[-1][2] == 1.0
    )
    assert len(actual[-3][1]) == 8 * 128 and 0.3 < actual[-3][2] < 0.8


def test_invalid_utf8_decodes_to_replacement_character(spark):
    invalid_utf8_df = spark.sql("SELECT string(x'61ff62') AS text, 'a\ufffdb' AS other")
    assert rows(
        compare_versions(invalid_utf8_df, ["text", "other"], keep=[]),
        "other.similarity",
    ) == [(1.0,)]


def test_empty_input_returns_no_rows(spark):
    assert rows(compare_versions(documents(spark, []), ["text"]), "doc_id") == []
