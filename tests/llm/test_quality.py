"""Tests for the CRF against brute-force enumeration and for the quality model against held-out labels.

The low-quality lines are synthetic.
"""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import expr

from brickbeta.llm import queries, tables
from brickbeta.llm.crf import LinearChains
from brickbeta.llm.quality import fit_quality_model, score_quality
from tests.llm.support import documents, generate_text, stored
from tests.support import assert_rows_equal, frame


def sentence(seed):
    return generate_text(seed, 12).capitalize() + "."


def junk(seed):
    return generate_text(seed, 12).upper().replace(" ", "$$$ ")


def test_forward_backward_equals_enumeration():
    offsets = np.array([0, 1, 6, 9])
    transition_weight = 0.8
    unary = np.random.default_rng(0).normal(size=9)
    labels = np.array([1, 0, 0, 1, 1, 0, 1, 1, 1])
    edge_starts = np.array([1, 2, 3, 4, 6, 7])
    labelings = np.array(list(itertools.product([0, 1], repeat=9)))
    n_same_label_edges = (
        labelings[:, edge_starts] == labelings[:, edge_starts + 1]
    ).sum(axis=1)
    is_observed = (labelings == labels).all(axis=1)
    probabilities = np.exp(labelings @ unary + transition_weight * n_same_label_edges)
    probabilities /= probabilities.sum()

    loss, unary_grad, transition_grad = LinearChains(offsets).loss(
        unary, transition_weight, labels
    )
    assert LinearChains(offsets).marginals(unary, transition_weight) == pytest.approx(
        probabilities @ labelings
    )
    assert loss == pytest.approx(-np.log(probabilities[is_observed][0]))
    assert unary_grad == pytest.approx(probabilities @ labelings - labels)
    assert transition_grad == pytest.approx(
        probabilities @ n_same_label_edges - n_same_label_edges[is_observed][0]
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark):
    texts = [
        "\n".join(
            (sentence if n % 3 else junk)(10 * n + line) for line in range(1 + n % 5)
        )
        for n in range(300)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(300)] + [
        (0, 1),
        (1, 1),
        (2, None),
        (None, 1),
        (999, 0),
    ]
    model = fit_quality_model(
        documents(spark, texts),
        frame(spark, labels, tables.LABELS_SCHEMA),
        max_lines=600,
    )

    mixed_lines = [*map(sentence, "abcd"), *map(junk, "efg"), *map(sentence, "hijk")]
    low_quality_text = "\n".join([sentence(0), *map(junk, range(20_000))])
    scored = score_quality(
        documents(spark, ["\n".join(mixed_lines), low_quality_text, None, "", " \n"]),
        model,
    ).orderBy("doc_id")
    mixed_row, low_quality_row, *blank_rows = scored.collect()
    assert [score > 0.5 for score in mixed_row.line_scores] == [
        line.endswith(".") for line in mixed_lines
    ]
    assert mixed_row.score == pytest.approx(
        np.average(
            mixed_row.line_scores, weights=[len(line) - 11 for line in mixed_lines]
        )
    )
    assert low_quality_row.score < 0.1 and [row.score for row in blank_rows] == [
        0,
        0,
        0,
    ]


def test_model_without_training_labels_does_not_reject_text(spark):
    docs = documents(spark, [junk(0)])
    assert (
        score_quality(
            docs, fit_quality_model(docs, frame(spark, [], tables.LABELS_SCHEMA))
        )
        .first()
        .score
        > 0.85
    )


def test_predicts_held_out_labels(spark, large_sample_tables):
    labels = dict(stored(large_sample_tables, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, large_sample_tables).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) > 0.97 * len(predictions)


def test_held_out_labels_do_not_affect_scores(spark, sample_tables, tmp_path):
    corpus = tables.Corpus(spark, sample_tables)
    corpus.documents.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    flipped_label = expr("IF(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    corpus.labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_rows_equal(
        queries.quality_scores(spark, str(tmp_path)),
        queries.quality_scores(spark, sample_tables),
    )
