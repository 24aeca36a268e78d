"""Language identification tests using synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest
import regex

from blotter.llm.language import NGRAM_HASH_BITS, fit_languages, spectrum_features
from tests.llm.support import EDGE_CASE_TEXTS, documents, text, with_conflicting_columns
from tests.support import rows

# The first two languages use the same letters and differ only in letter order.
LANGUAGES = {
    "kal": ("ka", "lo", "mi", "ren", "tu", "sa"),
    "akl": ("ak", "ol", "im", "ner", "ut", "as"),
    "cyr": ("жа", "ло", "ми", "рен", "ту", "щи"),
}


def make_labelled_docs(spark, seeds):
    """Build an imbalanced labelled dataset in which one in twenty documents is ``cyr``."""
    labels = ["cyr" if seed % 20 == 0 else ("kal", "akl")[seed % 2] for seed in seeds]
    texts = [
        text(seed, 4 + seed % 97, LANGUAGES[lang]) for seed, lang in zip(seeds, labels)
    ]
    return documents(spark, texts, lang=labels)


def predict_languages(docs, model, *columns):
    return rows(
        docs.select(*columns, model.predict().alias("guess")),
        *columns,
        "guess.lang",
        "guess.score",
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_df = documents(
        spark,
        [None, "12 !", text(0), "", ""],
        [None] * 5,
        lang=["kal", "digits", None, "akl", "akl"],
    )
    train_df = with_conflicting_columns(
        make_labelled_docs(spark, range(600)).union(edge_df), "place", "bits"
    ).repartition(3)
    return fit_languages(train_df, landmarks=48, max_rows_per_language=100)


def test_spectrum_dot_products_match_normalised_presence_kernel():
    texts = [text(1, 12), text(2, 12), "Ab, É!"]
    padded = ["   " + regex.sub(r"\PL", " ", doc.lower()) + "   " for doc in texts]
    ngrams = [
        {doc[i : i + size] for size in (1, 2, 3) for i in range(len(doc) - size + 1)}
        for doc in padded
    ]
    sparse = spectrum_features(pa.array(texts), 3)[0]
    dense = np.zeros((1 << NGRAM_HASH_BITS, 3))
    dense[sparse.columns, np.repeat(range(3), np.diff(sparse.offsets))] = sparse.values
    expected = [
        [len(left & right) / (len(left) * len(right)) ** 0.5 for right in ngrams]
        for left in ngrams
    ]
    assert np.allclose(sparse.times(dense), expected, atol=0.02)


def test_held_out_recall_is_high_for_common_and_rare_languages(spark, model):
    results = predict_languages(
        make_labelled_docs(spark, range(600, 1000)).withColumnRenamed("lang", "own"),
        model,
        "own",
    )
    for lang in LANGUAGES:
        assert (
            np.mean(
                [predicted == lang for label, predicted, _ in results if label == lang]
            )
            >= 0.98
        )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    texts = [
        "1 + 1 \U000e0067\U000f0000😀 ́",
        "0123456789 " * 50_000 + text(0, 40, LANGUAGES["cyr"]),
        *EDGE_CASE_TEXTS,
    ]
    results = predict_languages(documents(spark, texts), model, "doc_id")
    assert model.languages == ("akl", "cyr", "kal") and results[1][1] == "cyr"
    assert [(doc_id, score) for doc_id, lang, score in results if lang == "und"] == [
        (0, 0),
        (2, 0),
        (3, 0),
        (4, 0),
    ]
    assert all(0 <= score <= 1 for *_, score in results)


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_languages(documents(spark, [], lang=pa.array([], pa.string())))
    assert (
        predict_languages(documents(spark, [text(0), None]), model)
        == [("und", 0.0)] * 2
    )
    assert predict_languages(documents(spark, []), model) == []


def test_rejects_more_languages_than_landmarks(spark):
    with pytest.raises(ValueError, match="landmarks"):
        fit_languages(make_labelled_docs(spark, range(3)), landmarks=2)
