"""Tests for toxicity scoring on held-out texts. The insults in these tests are made up."""

import numpy as np
import pyarrow as pa
import pytest

from pitmetry.llm import queries
from pitmetry.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    colliding_columns_preserved,
    make_df,
    random_text,
    read_sample_rows,
    with_colliding_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grumblesnark", "wibblefrotz"]


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (n, f"{random_text(n, 40)} {INSULTS[n % 2] if n < 60 else ''}")
        for n in range(300)
    ]
    labels = [(n, int(n < 60)) for n in range(300)]
    edge_case_docs = [docs[0], (None, "x"), (300, None)]
    edge_case_labels = [(0, 0), (None, 1), (299, None), (300, 0), (999, 1)]
    docs = make_df(spark, docs + edge_case_docs)
    labels = make_df(spark, labels + edge_case_labels, LABEL_SCHEMA)
    return fit_toxicity(
        with_colliding_columns(docs), with_colliding_columns(labels), max_examples=200
    )


def test_model_generalizes_to_unseen_misspellings(model):
    texts = [
        f"{random_text(1000, 40)} {word}"
        for word in ("grumblesnrak", "WIBBLEFR0TZ!", "wibbblefrotzes", "gumboots")
    ]
    assert (model.scores(pa.array(texts)) >= 0.7).tolist() == [True, True, True, False]


def test_edge_case_rows_get_valid_scores(spark, model):
    long_text = " ".join([random_text(1001, 2000)] * 60)
    cases = {None: 0, "": 0, "?!": 0, long_text: 0, f"{long_text} {INSULTS[0]}": 1}
    docs = with_colliding_columns(
        make_df(spark, [(None, text) for text in cases] * 2)
    ).selectExpr("*", "'old' AS score")
    rows = score_toxicity(docs, model).collect()
    assert len(rows) == 2 * len(cases) and colliding_columns_preserved(rows)
    assert all(row.predicted == cases[row.text] and 0 <= row.score <= 1 for row in rows)
    assert len({row.score for row in rows if not row.text}) == 1


@pytest.mark.parametrize("rows", [[], [(1, "only one class")]])
def test_scores_default_to_one_half_when_a_class_is_missing(spark, rows):
    docs = make_df(spark, rows)
    model = fit_toxicity(
        docs, make_df(spark, [(doc_id, 1) for doc_id, _ in rows], LABEL_SCHEMA)
    )
    assert [row.score for row in score_toxicity(docs, model).collect()] == [0.5] * len(
        rows
    )


def test_held_out_sample_has_high_recall_and_low_false_positive_rate(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(sample_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert len(rows) == len(read_sample_rows(sample_dir, "documents"))
    clean_preds, toxic_preds = (
        [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(toxic_preds) > 0.7 and np.mean(clean_preds) < 0.04
