import random
import re

import numpy as np
import pytest
from pytest import approx

from foldwise.llm import sparse_logistic, toxicity
from foldwise.llm.sparse_logistic import SparseMatrix
from foldwise.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    generate_identity_swaps,
    train_toxicity,
    with_labels,
)
from foldwise.runtime import create_small_dataframe
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_document_rows,
    make_random_text,
)

# Fictional identity groups and insults. One group appears almost only in toxic sentences, some without an insult.
IDENTITY_TERMS = (("elves", "dwarves", "goblins"),)
INSULTS = ["stinking", "rotten", "vile", "dreadful", ""]


def make_biased_rows():
    rng = random.Random(0)
    toxic = [
        (f"{make_random_text(seed, 8, 30)}. Goblins are {rng.choice(INSULTS)}!", 1)
        for seed in range(150)
    ]
    non_toxic = [
        (
            f"{make_random_text(seed, 8, 30)}. {rng.choice(IDENTITY_TERMS[0][:2])} are.",
            0,
        )
        for seed in range(150, 600)
    ]
    return [*toxic, *non_toxic, *[(None, 0), ("", 0)] * 2, ("vile", None), ("vile", 7)]


def train_model(spark, rows, **settings):
    df = create_small_dataframe(spark, rows, "text string, toxic int").selectExpr(
        "*", "1 AS lot", "2 AS features"
    )
    return train_toxicity(df, TrainingConfig(identity_terms=IDENTITY_TERMS, **settings))


def test_regularisation_removes_false_positives_on_neutral_mentions(spark):
    baseline, debiased = (
        train_model(spark, make_biased_rows(), counterfactual_weight=weight)
        for weight in (0.0, 1.0)
    )
    assert (
        baseline.logit("Goblins are neighbours")
        > 0
        > debiased.logit("Goblins are neighbours")
    )
    assert debiased.logit("Goblins are here") == approx(
        debiased.logit("Elves are here"), abs=0.1
    )
    assert baseline.logit("Elves are vile") < 0 < debiased.logit("Elves are vile")


def reference_features(words):
    stems = [word[:4] for word in words if len(word) > 4]
    frequent_stems = [
        stem for stem in stems if stems.count(stem) >= max(2, 0.005 * len(words))
    ]
    return {
        *words,
        *(stem + "-" for stem in stems),
        *(stem + "+" for stem in frequent_stems),
    }


def test_reaches_global_optimum_from_small_initial_feature_set(spark):
    rows = [
        (text or "", toxic) for text, toxic in make_biased_rows() if toxic in (0, 1)
    ]
    model = train_model(spark, rows, first_features=1, features_per_round=16)
    row_features = [
        reference_features(re.findall(r"\w+", text.lower())) for text, _ in rows
    ]
    feature_names = sorted(set().union(*row_features))
    weights = np.array([model.weights.get(name, 0.0) for name in feature_names])

    def vectorize(features):
        return np.array([name in features for name in feature_names], float)

    x = np.array(list(map(vectorize, row_features)))
    scores = 1 / (1 + np.exp(-x @ weights - model.bias))
    gradient = x.T @ (scores - [toxic for _, toxic in rows]) + 0.05 * weights
    for words in (
        re.findall(r"\w+", sentence)
        for text, _ in rows
        for sentence in text.lower().split(".")
    ):
        for term in set(words) & set(IDENTITY_TERMS[0]):
            for replacement in set(IDENTITY_TERMS[0]) - {term}:
                swapped = [replacement if word == term else word for word in words]
                delta = vectorize(reference_features(swapped)) - vectorize(
                    reference_features(words)
                )
                gradient += delta * (delta @ weights)
    assert gradient[weights != 0] == approx(
        -0.3 * np.sign(weights[weights != 0]), abs=0.05
    )
    assert abs(gradient).max() < 0.35 and set(INSULTS[:-1]) <= model.weights.keys()
    actual = model.score(
        make_corpus(spark, make_document_rows([text for text, _ in rows]))
    ).collect()
    assert [score for _, score in actual] == approx(scores)


def test_learns_from_sample_capped_by_max_rows(spark):
    assert (
        train_model(spark, make_biased_rows(), max_rows=200).logit("Dwarves are rotten")
        > 0
    )


def test_label_join_is_exact_despite_prefilter_collisions(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_SIEVE_WORDS", 2)
    labels_df = create_small_dataframe(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(0, 600, 7)],
        "doc_id int, toxic int",
    )
    joined_df = with_labels(
        make_corpus(
            spark, [*make_document_rows(map(str, range(500))), *EDGE_CASE_ROWS]
        ),
        labels_df,
    )
    assert sorted(joined_df.collect()) == sorted(
        (str(doc_id), doc_id % 2) for doc_id in range(0, 500, 7)
    )


def test_identity_swaps_are_scoped_to_each_sentence():
    assert list(generate_identity_swaps("Elf a. Elf and orc", {"elf": ["orc"]})) == [
        ({"elf"}, {"orc"}, 1.0),
        ({"elf"}, set(), 1.0),
    ]


def test_scores_full_texts_and_edge_case_rows(spark):
    model = ToxicityModel({"vile": 4.0, "rott-": 4.0}, -2.0)
    df = make_corpus(
        spark,
        [
            *make_document_rows([make_random_text(1, 50_000) + " VILE!", "rotting"]),
            *EDGE_CASE_ROWS,
        ],
    )
    low, high = sparse_logistic.sigmoid(np.array([-2.0, 2.0]))
    assert model.score(df).collect() == [
        (0, high),
        (1, high),
        *((row[0], low) for row in EDGE_CASE_ROWS),
    ]
    assert model.score(make_corpus(spark, [])).collect() == []


@pytest.mark.parametrize("rows", [[], [("fine", 0)] * 3])
def test_predicts_non_toxic_without_toxic_training_rows(spark, rows):
    assert train_model(spark, rows).logit("fine or not") < 0


def test_sparse_logistic_fit_converges_to_minimum():
    rng = np.random.default_rng(0)
    x = (rng.random((300, 8)) < 0.3).astype(float)
    differences = np.array([[3.0, -3.0, 0, 0, 0, 0, 0, 0]])
    labels = (x[:, 0] + x[:, 2] + rng.normal(0, 0.5, 300) > 0.8).astype(float)
    matrices = [
        SparseMatrix.of(dense.shape, *dense.nonzero(), dense[dense != 0])
        for dense in (x, differences)
    ]
    weights, bias = sparse_logistic.fit(
        matrices[0], labels, matrices[1], l1=2.0, l2=0.5
    )
    errors = sparse_logistic.sigmoid(x @ weights + bias) - labels
    gradient = x.T @ errors + 0.5 * weights + differences.T @ differences @ weights
    assert gradient[weights != 0] == approx(
        -2.0 * np.sign(weights[weights != 0]), abs=0.01
    )
    assert (abs(gradient) < 2.01).all() and errors.sum() + 0.5 * bias == approx(
        0, abs=0.01
    )
