"""Quality classifier tests. Low-quality examples are synthetic, deliberately corrupted texts."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm.quality import (
    BIAS_INDEX,
    features,
    fit_quality,
    compute_gradient,
    predict,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    text,
    with_conflicting_columns,
)
from tests.support import rows

CORRUPTIONS = (
    " | ".join,
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(sorted(words[:5] * 20)),
)


def make_labelled_docs(spark, seeds):
    texts = [
        (" ".join if seed % 4 else CORRUPTIONS[seed % 3])(
            random_words(seed, 20 + seed % 200)
        )
        for seed in seeds
    ]
    return documents(spark, texts, quality=[int(seed % 4 > 0) for seed in seeds])


@pytest.fixture(scope="module")
def machine():
    parameters = np.random.default_rng(0).normal(0, 0.2, (BIAS_INDEX + 1, 4))
    return parameters, features(
        pa.array([text(0, 20), "", "A b. A!"]), pa.array([[1], [-2], [3]])
    )


def test_factorization_machine_logits_match_explicit_pairwise_sum(machine):
    parameters, sparse = machine
    for row, logit in enumerate(predict(parameters, sparse)[0]):
        row_features = sparse.take(np.array([row]))
        terms = parameters[row_features.columns] * row_features.values[:, None]
        assert logit == pytest.approx(
            terms[:, 0].sum() + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )


def test_gradient_matches_finite_differences(machine):
    (parameters, sparse), labels = machine, np.array([True, False, True])
    active_indices, gradient = compute_gradient(parameters, sparse, labels)
    perturbation = np.random.default_rng(1).normal(0, 1e-6, parameters.shape)
    logits = (predict(parameters + sign * perturbation, sparse)[0] for sign in (-1, 1))
    loss_minus, loss_plus = (
        np.logaddexp(0, np.where(labels, -z, z)).mean() for z in logits
    )
    assert (loss_plus - loss_minus) / 2 == pytest.approx(
        (gradient * perturbation[active_indices]).sum(), rel=1e-3
    )


def test_model_trained_on_sample_classifies_held_out_docs_and_scores_edge_cases(spark):
    edge_df = documents(
        spark, EDGE_CASE_TEXTS * 2, [None] * 22, quality=[0] * 11 + [None] * 11
    )
    train_df = with_conflicting_columns(
        make_labelled_docs(spark, range(900)).union(edge_df), "good", "draw", "metadata"
    )
    model = fit_quality(train_df, max_training_rows=400)
    scored = rows(make_labelled_docs(spark, range(900, 1200)), "quality", model.score())
    assert np.mean([(score >= 0.7) == label for label, score in scored]) >= 0.99
    scores = rows(
        documents(spark, [*EDGE_CASE_TEXTS, text(0, 100_000)]), "doc_id", model.score()
    )
    assert all(0 <= score <= 1 for _, score in scores) and scores[0][1] == scores[1][1]


def test_learns_structure_metadata_interaction_across_shards(spark, monkeypatch):
    """Tables are high quality on one site and prose is elsewhere, so the classes are not linearly separable."""
    monkeypatch.setattr("blotter.llm.quality.SHARD_ROWS", 150)
    texts = [
        (" | " if seed % 2 else " ").join(random_words(seed)) for seed in range(600)
    ]
    sites = [("tables", None)[seed // 2 % 2] for seed in range(600)]
    docs = documents(
        spark, texts, site=sites, quality=[seed % 4 in (1, 2) for seed in range(600)]
    )
    model = fit_quality(docs.filter("doc_id < 400"), metadata=["site"])
    scored = rows(docs.filter("doc_id >= 400"), "quality", model.score())
    assert np.mean([(score >= 0.5) == label for label, score in scored]) >= 0.95


def test_empty_training_set_gives_neutral_scores(spark):
    model = fit_quality(documents(spark, [], quality=pa.array([], pa.int32())))
    assert rows(documents(spark, [None, text(0)]), model.score()) == [(0.5,), (0.5,)]
    assert rows(documents(spark, []), model.score()) == []
