"""Tests for boosted tree training and for classifying held-out documents from their text alone."""

import numpy as np
import pyarrow as pa
import pytest

from staywise.llm import jobs
from staywise.llm.boosted_trees import BoostingConfig, fit_trees
from staywise.llm.quality_classifier import (
    fit_quality_classifier,
    extract_text_features,
    with_quality_score,
)
from staywise.llm.tables import DOCUMENTS, LABELS
from staywise.sources.tables import create_small_dataframe
from tests.helpers import sigmoid, write_tables
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_corpus_df,
    is_held_out,
    generate_text,
    collect_rows,
    read_sample_rows,
    add_conflicting_columns,
)

# Even IDs are prose; odd IDs are synthetic low-quality text.
LABELLED_ROWS = [
    (
        doc_id,
        (
            generate_text(doc_id, 60).replace(" ", "### ")
            if doc_id % 2
            else generate_text(doc_id, 60)
        ),
    )
    for doc_id in range(60)
]


def create_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


def test_held_out_documents_are_classified_accurately(spark, sample_data):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_data, "labels")
    }
    rows = jobs.quality_scores(spark, sample_data).collect()
    assert len(rows) == len(read_sample_rows(sample_data))
    assert all(
        row.held_out == is_held_out(row.doc_id, 5)
        and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.95
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(dir_name, label_fn):
        tables = {
            DOCUMENTS: [
                {"doc_id": doc_id, "text": text} for doc_id, text in LABELLED_ROWS
            ],
            LABELS: [
                {"doc_id": doc_id, "quality": label_fn(doc_id)}
                for doc_id, _ in LABELLED_ROWS
            ],
        }
        return sorted(
            jobs.quality_scores(
                spark, write_tables(tmp_path / dir_name, tables)
            ).collect()
        )

    assert compute_scores("true", lambda doc_id: 1 - doc_id % 2) == compute_scores(
        "flipped", lambda doc_id: (1 + doc_id + is_held_out(doc_id, 5)) % 2
    )


def test_trees_learn_feature_interaction_and_vectorized_traversal_matches_recursive():
    features = np.random.default_rng(0).normal(size=(3_000, 4))
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > -0.3)
    model = fit_trees(
        features[:2_000],
        labels[:2_000].astype(float),
        BoostingConfig(trees=30, depth=3),
    )
    assert (
        np.mean((model.probabilities(features[2_000:]) > 0.5) == labels[2_000:]) > 0.97
    )

    def traverse_tree(row, tree, node=0):
        if node >= 7:
            return model.leaves[tree, node - 7]
        return traverse_tree(
            row,
            tree,
            2 * node
            + (
                2
                if row[model.features[tree, node]] > model.thresholds[tree, node]
                else 1
            ),
        )

    expected = [
        sigmoid(model.bias + sum(traverse_tree(row, tree) for tree in range(30)))
        for row in features[:50]
    ]
    assert model.probabilities(features[:50]) == pytest.approx(expected)


def test_text_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS[1:], "la", "la"]
    unbatched_features = np.vstack(
        [extract_text_features(pa.array([text])) for text in texts]
    )
    assert np.isfinite(unbatched_features).all()
    assert np.array_equal(extract_text_features(pa.array(texts)), unbatched_features)


def test_edge_case_rows_and_labels_produce_scores_between_0_and_1(spark):
    documents_df = add_conflicting_columns(
        create_corpus_df(spark, EDGE_CASE_ROWS),
        "quality_score",
        "label",
        "quality",
        "statistics",
    )
    labels_df = create_labels_df(
        spark,
        [
            (0, 0),
            (1, None),
            (2, 7),
            (None, 1),
            (9, 0),
            (9, 1),
            (101, 1),
            (102, 1),
            (999, 1),
        ],
    )
    model = fit_quality_classifier(documents_df, labels_df)
    assert sigmoid(model.bias) == pytest.approx((3 + 1) / (5 + 2))
    rows = collect_rows(with_quality_score(documents_df, model))
    assert [(row["doc_id"], row["text"]) for row in rows] == EDGE_CASE_ROWS
    assert all(0 < row["quality_score"] < 1 and row["label"] == "mine" for row in rows)
    assert rows[0]["quality_score"] == rows[1]["quality_score"]


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    labels_df = create_labels_df(spark, [(doc_id, 1) for doc_id, _ in LABELLED_ROWS])
    models = [
        fit_quality_classifier(create_corpus_df(spark, rows), labels_df, 8)
        for rows in (LABELLED_ROWS, LABELLED_ROWS[::-1])
    ]
    assert sigmoid(models[0].bias) == pytest.approx(9 / 10)
    assert np.array_equal(models[0].leaves, models[1].leaves)


def test_model_fit_on_empty_data_always_scores_one_half(spark):
    model = fit_quality_classifier(
        create_corpus_df(spark, []), create_labels_df(spark, [])
    )
    assert {
        row.quality_score
        for row in with_quality_score(
            create_corpus_df(spark, LABELLED_ROWS), model
        ).collect()
    } == {0.5}
    assert with_quality_score(create_corpus_df(spark, []), model).count() == 0
