"""Tests for the toxicity model on held-out synthetic texts. "dolts" and "martians" are placeholders for abusive terms."""

import zlib
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from spikewatch.llm import queries
from spikewatch.llm.factorization import FactorizationMachine, TrainingConfig
from spikewatch.llm.toxicity import drop_toxic, fit_toxicity
from tests.helpers import make_df, to_pandas, collect_sorted_rows
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def test_score_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=6), rng.normal(size=(6, 3)))
    active_features = [0, 2, 3, 5]
    interaction_sum = sum(
        model.factors[a] @ model.factors[b] for a, b in combinations(active_features, 2)
    )
    logit = (
        0.3
        + model.weights[active_features].sum()
        + interaction_sum / len(active_features) ** 0.5
    )
    assert model.probability(active_features) == pytest.approx(1 / (1 + np.exp(-logit)))


def test_learns_interactions_that_a_linear_model_cannot(spark):
    # XOR labels: each slur is toxic with only one group, so each word is toxic in half of its texts.
    cases = list(product(["dolts", "weeds"], ["martians", "gardeners"])) * 250
    labels = [
        (i, int((slur == "dolts") == (group == "martians")))
        for i, (slur, group) in enumerate(cases)
    ]
    docs = make_documents_df(
        spark,
        (
            f"{generate_text(i, 2)} {slur} {generate_text(-i, 1)} {group}"
            for i, (slur, group) in enumerate(cases)
        ),
    )

    def evaluate_accuracy(n_factors):
        model = fit_toxicity(
            docs,
            make_df(spark, labels[:800], LABELS_SCHEMA),
            training=TrainingConfig(n_factors=n_factors),
        )
        scores = dict(docs.select("doc_id", model.score(F.col("text"))).collect())
        return np.mean([(scores[i] >= 0.5) == toxic for i, toxic in labels[800:]])

    assert (
        evaluate_accuracy(n_factors=8) > 0.95 and evaluate_accuracy(n_factors=0) < 0.8
    )


def test_learns_interactions_of_infrequent_words_with_no_individual_signal(spark):
    # Each of the four words appears in 10% of the texts. Half of the texts are toxic, with or without that word.
    common_words = " ".join(f"w{i}" for i in range(300))
    cases = [
        *product(["dolts", "weeds"], ["martians", "gardeners"]),
        *[("oafs", ""), ("", "")] * 8,
    ] * 125
    toxic_cases = ("dolts", "martians"), ("weeds", "gardeners"), ("oafs", "")
    labels = [(i, int(case in toxic_cases)) for i, case in enumerate(cases)]
    docs = make_documents_df(
        spark,
        (
            f"{common_words} {slur} {generate_text(i, 1)} {group}"
            for i, (slur, group) in enumerate(cases)
        ),
    )
    model = fit_toxicity(docs, make_df(spark, labels[:2000], LABELS_SCHEMA))
    assert not {
        zlib.crc32(word) for word in (b"dolts", b"weeds", b"martians", b"gardeners")
    } & set(model.terms)
    scores = dict(docs.select("doc_id", model.score(F.col("text"))).collect())
    assert (
        np.mean(
            [(scores[i] >= 0.5) == toxic for i, toxic in labels[2000:] if all(cases[i])]
        )
        > 0.95
    )
    assert all(
        (scores[i] >= 0.5) == toxic for i, toxic in labels[2000:] if not all(cases[i])
    )


def test_distinguishes_repeated_term_from_single_occurrence(spark):
    texts = [
        f"{generate_text(i, 4)} doltish {generate_text(-i, 2)}"
        + " doltishly" * (i % 4 == 0) * 3
        for i in range(1, 300)
    ]
    model = fit_toxicity(
        make_documents_df(spark, texts),
        make_df(spark, [(i, int(i % 4 == 3)) for i in range(299)], LABELS_SCHEMA),
    )
    held_out_texts = [
        f"{generate_text(0, 6)} doltish",
        f"{generate_text(0, 6)} doltish doltishly doltishness",
    ]
    assert collect_sorted_rows(
        drop_toxic(make_documents_df(spark, held_out_texts), model), "doc_id"
    ) == [(0,)]
    assert zlib.crc32(b"dolti+") in model.terms


def test_scores_full_text_and_preserves_edge_case_rows(spark):
    texts = [generate_text(i, 3) + " you dolts" * (i % 5 == 0) for i in range(300)]
    labels = [
        *((i, int(i % 5 == 0)) for i in range(300)),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity(
        make_documents_df(spark, texts),
        make_df(spark, labels, LABELS_SCHEMA),
        max_rows=200,
    )
    long_text = generate_text("long", 5000)
    assert collect_sorted_rows(
        drop_toxic(
            make_documents_df(spark, [long_text, f"{long_text} You DOLTS!"]), model
        ),
        "doc_id",
    ) == [(0,)]
    assert collect_sorted_rows(
        drop_toxic(make_edge_case_documents_df(spark), model)
    ) == collect_sorted_rows(make_edge_case_documents_df(spark))

    shuffled_model = fit_toxicity(
        make_documents_df(spark, texts).repartition(7),
        make_df(spark, labels[::-1], LABELS_SCHEMA),
        max_rows=200,
    )
    assert (
        shuffled_model.terms == model.terms
        and (shuffled_model.machine.weights == model.machine.weights).all()
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (60, 0)], [(0, 1), (1, 0), (50, 0), (60, 0), (61, 0)]]
)
def test_keeps_all_documents_without_training_signal(spark, labels):
    docs = make_edge_case_documents_df(spark)
    model = fit_toxicity(docs, make_df(spark, labels, LABELS_SCHEMA))
    assert (
        drop_toxic(docs.where("length(text) > 200"), model).count()
        == docs.where("length(text) > 200").count()
    )
    assert drop_toxic(
        docs.limit(0),
        fit_toxicity(docs.limit(0), make_df(spark, labels, LABELS_SCHEMA)),
    ).isEmpty()
