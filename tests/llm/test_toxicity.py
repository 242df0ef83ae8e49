"""These tests use made-up words as placeholders for toxic terms."""

import itertools

import numpy as np
import pytest

from dashledger.llm import crf
from dashledger.llm.queries import document_toxicity
from dashledger.llm.toxicity import (
    infer_spans,
    sample_examples,
    tag_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_texts,
    generate_words,
    sample,
    twice,
)

_random = np.random.default_rng(5)
WEIGHTS = _random.standard_normal(crf.NUM_TRANSITIONS + 4)
FEATURES = _random.integers(0, 4, (2, 9))
IS_FIRST = np.array([1, 0, 0, 0, 1, 1, 0, 0, 0], dtype=bool)


def compute_tagging_probabilities():
    def compute_potential(tags):
        previous_tags = np.where(IS_FIRST, 2, np.roll(tags, 1))
        return np.exp(
            WEIGHTS[2 * previous_tags + tags].sum()
            + WEIGHTS[crf.NUM_TRANSITIONS + FEATURES].sum(axis=0) @ tags
        )

    tag_sequences = np.array(list(itertools.product((0, 1), repeat=len(IS_FIRST))))
    potentials = np.array(list(map(compute_potential, tag_sequences)))
    return tag_sequences, potentials / potentials.sum()


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_forward_backward_matches_brute_force_marginals():
    tag_sequences, probabilities = compute_tagging_probabilities()
    assert crf.compute_pairwise_marginals(WEIGHTS, FEATURES, IS_FIRST)[:, 1].sum(
        axis=0
    ) == pytest.approx(probabilities @ tag_sequences)


def test_loss_is_negative_log_likelihood_and_gradient_matches_finite_differences():
    tag_sequences, probabilities = compute_tagging_probabilities()

    def evaluate_objective(weights):
        return crf.loss_and_gradient(
            weights, FEATURES, IS_FIRST, tag_sequences[347], penalty=0.0
        )

    loss, gradient = evaluate_objective(WEIGHTS)
    assert loss == pytest.approx(-np.log(probabilities[347]))
    numerical_gradient = [
        (evaluate_objective(WEIGHTS + step)[0] - loss) / 1e-6
        for step in np.eye(len(WEIGHTS)) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_precision_and_recall_on_held_out_documents(spark, large_sample_dir):
    predictions = collect_by_id(document_toxicity(spark, large_sample_dir))
    held_out = [
        row
        for row in sample(large_sample_dir, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    toxic_ids = {row["doc_id"] for row in held_out if row["toxic"]}
    flagged_ids = {
        row["doc_id"] for row in held_out if predictions[row["doc_id"]].predicted
    }
    assert len(toxic_ids & flagged_ids) >= 0.9 * max(len(toxic_ids), len(flagged_ids))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions.values()
    )


def test_learns_spans_from_document_labels_and_detects_them_at_any_offset(spark):
    def make_text(doc_id):
        toxic_words = ["Grumbak", "snorfy"] if doc_id % 4 == 0 else []
        return " ".join(
            generate_words(doc_id, 20, 200)
            + toxic_words
            + generate_words(-doc_id - 0.5, 20, 200)
        )

    labels_df = labels(
        spark,
        [
            (0, 0),
            (500, 1),
            (1, None),
            (200, 1),
            *((n, int(n % 4 == 0)) for n in range(200)),
        ],
    )
    examples_df = sample_examples(
        twice(documents(spark, [*map(make_text, range(200)), None])),
        labels_df,
        max_per_label=100,
    )
    assert sorted(examples_df.groupBy("toxic", "weight").count().collect()) == [
        (False, 1.5, 100),
        (True, 1.0, 51),
    ]
    model = train_toxicity_model(infer_spans(examples_df), shard_bytes=20_000)

    non_toxic_texts = make_edge_case_texts()
    long_text = " ".join(generate_words("long", 30_000, 200))
    texts = [
        *non_toxic_texts,
        "é😀 w1 GRUMBAK, snorfy! w2",
        f"{long_text} grumbak snorfy",
    ]
    predictions = collect_by_id(
        tag_toxicity(twice(documents(spark, texts)), model), repeats=2
    )
    assert [predictions[n].predicted for n in range(len(texts))] == [0] * len(
        non_toxic_texts
    ) + [1, 1]
    span_texts = [
        texts[n][start:end]
        for n in range(len(texts))
        for start, end in predictions[n].spans
    ]
    assert span_texts == ["GRUMBAK, snorfy", "grumbak snorfy"]
    assert tag_toxicity(documents(spark, []), model).isEmpty()


def test_model_trained_without_examples_predicts_no_toxicity(spark):
    docs_df = documents(spark, ["grumbak", None])
    model = train_toxicity_model(
        infer_spans(sample_examples(docs_df, labels(spark, [])))
    )
    assert [
        (row.predicted, row.spans) for row in tag_toxicity(docs_df, model).collect()
    ] == [(0, [])] * 2
