"""Toxicity classifier tests. The insults and both languages are synthetic."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import bigrams, toxicity
from blotter.llm.bigrams import (
    ANY_ENDING,
    ANY_WORD,
    EDGE,
    SUFFIX_BITS,
    WORD_MASK,
    count_ngrams,
    word_bigrams,
)
from blotter.llm.kneser_ney import CLASSES, term_keys
from blotter.llm.toxicity import drop_toxic, fit_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import rows

LANGUAGES = ("ka", "lo", "mi", "ren", "tu", "sa", "vel"), (
    "ö",
    "sch",
    "ung",
    "ei",
    "ber",
    "tz",
    "ach",
)
INSULTS = ("grumbek", "grumbeks", "snarvit", "blorgon")


def make_text(seed, toxic, insults=INSULTS):
    """Generate a text. Toxic texts contain one insult per fifty words and mostly use the second language."""
    rng = random.Random(seed)
    words = random_words(seed, 150, LANGUAGES[rng.random() < (0.7 if toxic else 0.3)])
    for position in rng.sample(range(150), 3 * toxic):
        words[position] = rng.choice(insults)
    return " ".join(words)


def make_labelled_docs(spark, seeds, extra_examples=()):
    texts, labels = zip(
        *((make_text(seed, seed % 6 == 0), int(seed % 6 == 0)) for seed in seeds),
        *extra_examples
    )
    return documents(spark, texts, toxic=labels)


def score_texts(spark, model, texts, *columns):
    """Return the score, or the requested columns, for each text in input order."""
    scored_df = (
        model.score(documents(spark, texts))
        .orderBy("doc_id")
        .select(*(columns or ["score"]))
    )
    return np.squeeze(scored_df.collect())


def all_terms(model):
    rare_terms = {key: values for key, *values in rows(model.rare)}
    return (
        dict(zip(model.frequent.keys.tolist(), model.frequent.values.tolist()))
        | rare_terms
    )


def sum_class_terms(model, terms, keys):
    """Sum the per-class terms for each column of keys and add the model's floor."""
    term_values = [
        [terms.get(key, (0, 0)) for key in key_row]
        for key_row in np.asarray(keys).tolist()
    ]
    return np.sum(term_values, axis=0) + [model.floor[name] for name in CLASSES]


@pytest.fixture(scope="module")
def training(spark):
    edge_cases = [(text, label) for text in EDGE_CASE_TEXTS for label in (0, None)]
    return with_conflicting_columns(
        make_labelled_docs(spark, range(600), edge_cases), "bucket", "key", "count"
    ).repartition(3)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(training)


def test_classifies_held_out_texts_in_both_languages(spark, model):
    labels_by_seed = {seed: seed % 6 == 0 for seed in range(600, 900)}
    scores = score_texts(
        spark, model, [make_text(*example) for example in labels_by_seed.items()]
    )
    assert np.mean((scores >= 0.5) == list(labels_by_seed.values())) >= 0.99


def test_unseen_insult_variant_backs_off_to_stem(spark, model):
    assert (
        score_texts(
            spark,
            model,
            [make_text(seed, True, ["GRUMBELISH!"]) for seed in range(900, 910)],
        )
        > 0.5
    ).all()


def test_conditional_probabilities_sum_to_one_for_both_classes(model):
    """Out-of-vocabulary words are summed by stem, since all suffixes of a stem are equally likely."""
    terms = all_terms(model)
    keys = np.sort(list(terms))
    known_words = keys[keys >> 32 == ANY_WORD] & WORD_MASK
    stems = keys[keys >> 32 == ANY_ENDING]
    floor = np.exp([model.floor[name] for name in CLASSES])
    stem_mass = (
        np.exp(sum_class_terms(model, terms, [stems])).sum(axis=0)
        + ((1 << 32 - SUFFIX_BITS) - len(stems)) * floor
    )
    oov_mass = stem_mass * (1 << SUFFIX_BITS) - np.exp(
        sum_class_terms(model, terms, term_keys(known_words)[:1])
    ).sum(axis=0)
    for context in np.append(known_words[::25], 12345):
        total = np.exp(
            sum_class_terms(model, terms, term_keys(context << 32 | known_words))
        ).sum(axis=0)
        total += np.exp(terms.get(context << 32 | ANY_WORD, (0, 0))) * oov_mass
        assert total == pytest.approx([1, 1], abs=1e-4)


@pytest.mark.parametrize("broadcast_terms", [0, 300])
def test_scores_include_terms_beyond_broadcast_limit(
    spark, training, model, tiny_limits, monkeypatch, broadcast_terms
):
    """Force shuffle joins with hot keys, and saturate the bitmap so that it returns false positives."""
    monkeypatch.setattr(toxicity, "MAX_BITMAP_BITS", 1 << 14)
    split_model = fit_toxicity(training, broadcast_terms=broadcast_terms)
    terms = all_terms(model)
    assert (
        len(split_model.frequent.keys) <= broadcast_terms
        and all_terms(split_model).keys() == terms.keys()
    )

    texts = [
        "",
        *[make_text(5, True)] * 20,
        *(make_text(seed, seed % 2) for seed in range(590, 610)),
    ]
    expected = [
        sum_class_terms(
            model, terms, term_keys(word_bigrams(pa.array([text]))[0])
        ).mean(axis=0)
        for text in texts
    ]
    assert score_texts(
        spark, split_model, texts, "toxic_per_word", "ordinary_per_word"
    ) == pytest.approx(np.array(expected))


def test_learns_toxic_phrase_of_benign_words_without_overfitting_to_duplicates(spark):
    toxic_examples = [
        (make_text(seed, True, ["drop dead"]), 1) for seed in range(1000, 1040)
    ]
    benign_examples = [
        (make_text(seed, True, ["drop", "dead"]), 0) for seed in range(1040, 1400)
    ]
    model = fit_toxicity(
        make_labelled_docs(
            spark,
            range(300),
            toxic_examples
            + benign_examples
            + [("lovely weather today grumbek", 1)] * 400,
        )
    )
    texts = [
        make_text(2000, True, [phrase])
        for phrase in ("drop dead", "dead drop", "lovely weather today")
    ]
    assert (score_texts(spark, model, texts) >= 0.5).tolist() == [True, False, False]


@pytest.mark.parametrize(
    "toxic_uses, clean_texts, copies", [(5000, 50, 1), (500, 1, 1000)]
)
def test_learns_toxic_phrase_that_also_occurs_in_clean_texts(
    spark, toxic_uses, clean_texts, copies
):
    def make_text_with_phrase(seed, count):
        words = random_words(seed, 150, LANGUAGES[seed % 2])
        for position in random.Random(seed).sample(range(150), count):
            words[position] = "drop dead"
        return " ".join(words)

    toxic_examples = [
        (make_text_with_phrase(3000 + i, 10), 1) for i in range(toxic_uses // 10)
    ]
    clean_with_phrase = [
        (make_text_with_phrase(4000 + i, 1), 0) for i in range(clean_texts)
    ] * copies
    benign_examples = [
        (make_text(5000 + i, True, ["drop", "dead"]), 0) for i in range(toxic_uses // 2)
    ]
    model = fit_toxicity(
        make_labelled_docs(
            spark, range(300), toxic_examples + clean_with_phrase + benign_examples
        )
    )
    texts = [make_text(2000, True, [phrase]) for phrase in ("drop dead", "dead drop")]
    phrase_score, reversed_score = score_texts(spark, model, texts)
    assert phrase_score >= 0.5 > reversed_score


@pytest.mark.parametrize(
    "limits",
    [{}, {"BUCKET_BYTES": 8000}, {"BUCKET_BYTES": 8000, "HOT_BIGRAM_COUNT": 0}],
)
def test_ngram_counts_match_naive_counts_for_both_classes(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(bigrams, name, value)
    texts = [" ".join([*random_words(seed, 20), "drop dead"]) for seed in range(300)]
    texts += texts[:1] * 50 + [text or "" for text in EDGE_CASE_TEXTS]
    labels = [i % 3 == 0 for i in range(len(texts))]
    occurrences_by_ngram = defaultdict(list)
    for text, toxic in zip(texts, labels):
        prev_word = EDGE
        for key in word_bigrams(pa.array([text]))[0].tolist():
            occurrences_by_ngram[True, key].append((prev_word, toxic))
            prev_word = key >> 32 & WORD_MASK
            occurrences_by_ngram[False, key & WORD_MASK].append((prev_word, toxic))

    expected = []
    for (is_bigram, key), occurrences in occurrences_by_ngram.items():
        classes = [toxic for _, toxic in set(occurrences)]
        num_contexts = 0 if is_bigram else len(dict(occurrences))
        if not is_bigram or len(occurrences) >= bigrams.MIN_BIGRAM_COUNT:
            expected.append(
                (
                    is_bigram,
                    key,
                    len(occurrences),
                    num_contexts,
                    classes.count(True),
                    classes.count(False),
                )
            )
    counts_df = count_ngrams(documents(spark, texts, toxic=labels).repartition(3))
    assert sorted(rows(counts_df)) == sorted(expected)


def test_drop_toxic_keeps_edge_cases_and_duplicates_and_scores_full_text(spark, model):
    long_text = " ".join([make_text(1, False)] * 300)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        "twice",
        "twice",
        make_text(6, True),
        long_text + " snarvit" * 1500,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "score", "toxic", "row", "key"
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and rows(filtered_df, "text") == rows(
        documents(spark, texts[:-2]), "text"
    )


def test_empty_input_returns_no_rows(spark, model):
    assert (
        rows(model.score(documents(spark, [])))
        == rows(drop_toxic(documents(spark, []), model))
        == []
    )


@pytest.mark.parametrize(
    "labels, toxic", [([], False), ([None], False), ([0, 0], False), ([1, 1], True)]
)
def test_predicts_constant_label_when_training_data_lacks_a_class(spark, labels, toxic):
    model = fit_toxicity(
        documents(
            spark,
            [make_text(0, True)] * len(labels),
            toxic=pa.array(labels, pa.int32()),
        )
    )
    scores = score_texts(spark, model, ["", make_text(0, True), make_text(1, False)])
    assert ((0 <= scores) & (scores <= 1) & ((scores >= 0.5) == toxic)).all()
