import numpy as np
import pytest
from pyspark.sql import functions as F

from cursus.llm.cumulative_link import SparseRows, fit_cumulative_link
from cursus.llm.frames import read_table
from cursus.llm.grading import sample_training_data
from cursus.llm.quality import fit_quality, with_quality
from cursus.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity, word_features
from cursus.sources.tables import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    make_prose,
    make_texts_df,
    words,
)

# Made-up insults, from mild to severe.
INSULTS = [
    "",
    "Grumpkin, grumpkin!",
    "grumpkin snarfle snarfle",
    "snarfle VORGAX vorgax",
]


def insulting(grade, seed):
    return f"{make_prose(40, seed)} {INSULTS[grade]} {make_prose(20, -seed)}"


def written(grade, seed):
    """Generate text of a given quality grade; higher grades have fewer ``UPPERCASE!!`` words."""
    tokens = words(60, seed)
    return " ".join(
        w if i % 3 < grade else f"{w.upper()}!!" for i, w in enumerate(tokens)
    )


def make_labelled_texts(spark, make_text, n_rows=240):
    labels = create_literal_table(
        spark, ((n, n % 4) for n in range(n_rows)), "doc_id long, grade int"
    )
    return make_texts_df(spark, (make_text(n % 4, n) for n in range(n_rows))), labels


@pytest.fixture(scope="module")
def severity(spark):
    return fit_toxicity(*make_labelled_texts(spark, insulting), "grade")


@pytest.fixture(scope="module")
def quality(spark):
    return fit_quality(*make_labelled_texts(spark, written), "grade")


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8000, 3))
    weights = [1.5, -1, 0]
    thresholds = [-1, 0.2, 2]
    levels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=8000))
    rows = SparseRows(
        np.tile(np.arange(3), 8000), features.ravel(), 3 * np.arange(8001)
    )
    model = fit_cumulative_link(rows, np.array([1.0, 2, 4, 9])[levels], 3, penalty=1e-3)
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)
    tail_probs = model.tail_probabilities(rows)
    assert (np.diff(tail_probs) <= 0).all()
    assert model.expected_grades(tail_probs) == pytest.approx(
        -np.diff(tail_probs, append=0) @ [1, 2, 4, 9]
    )


def test_predicts_severity_grade_for_unseen_texts(spark, severity):
    df = make_texts_df(spark, (insulting(n % 4, 1000 + n) for n in range(80)))
    predictions = with_toxicity(df, severity, toxic_from_grade=2)
    assert "Exchange" not in get_executed_plan(predictions)
    assert get_executed_plan(predictions).count("ArrowEvalPython") == 1
    for row in predictions.collect():
        assert (round(row.expected_severity), row.toxic) == (
            row.doc_id % 4,
            row.doc_id % 4 >= 2,
        )


def test_predicts_quality_grade_for_unseen_texts(spark, quality):
    df = make_texts_df(spark, (written(n % 4, 1000 + n) for n in range(80)))
    for row in with_quality(df, quality, keep_from_grade=3).collect():
        assert (round(row.expected_grade), row.kept) == (
            row.doc_id % 4,
            row.doc_id % 4 == 3,
        )


def test_detects_toxicity_at_end_of_long_text(spark, severity):
    df = make_texts_df(
        spark, [make_prose(3000, 1), make_prose(3000, 1) + f" {INSULTS[3]}" * 5]
    )
    assert [row.doc_id for row in drop_toxic(df, severity).collect()] == [0]


@pytest.mark.parametrize(
    ("fit", "apply", "label", "verdict", "least_accuracy"),
    [
        (fit_toxicity, with_toxicity, "toxic", "toxic", 0.93),
        (fit_quality, with_quality, "quality", "kept", 0.97),
    ],
)
def test_held_out_accuracy(
    spark, medium_tables, fit, apply, label, verdict, least_accuracy
):
    documents, labels = (
        read_table(spark, medium_tables, t) for t in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    predictions = apply(documents, fit(documents, labels.filter(~is_held_out)))
    ground_truth = labels.filter(is_held_out).select(
        "doc_id", (F.col(label) == 1).alias("truth")
    )
    is_correct = [
        row[verdict] == row.truth
        for row in predictions.join(ground_truth, "doc_id").collect()
    ]
    assert np.mean(is_correct) >= least_accuracy


def test_handles_edge_case_texts_duplicates_and_column_name_collisions(
    spark, severity, quality
):
    rows = [(None, text, "mine", "mine") for text in EDGE_CASE_TEXTS * 2]
    df = create_literal_table(
        spark, rows, "doc_id long, text string, toxic string, KEPT string"
    )
    predictions = with_quality(with_toxicity(df, severity), quality).collect()
    assert predictions[: len(EDGE_CASE_TEXTS)] == predictions[len(EDGE_CASE_TEXTS) :]
    assert not any(row.toxic for row in predictions)
    for blank_row in predictions[:3]:
        assert (
            blank_row.expected_severity,
            blank_row.expected_grade,
            blank_row.kept,
        ) == (0, 0, False)
    assert drop_toxic(df, severity).collect() == df.collect()
    assert with_quality(with_toxicity(df.limit(0), severity), quality).count() == 0


@pytest.mark.parametrize(("labels", "grade"), [([], 0), ([(0, 2), (1, 2), (7, 5)], 2)])
def test_predicts_constant_when_trained_on_fewer_than_two_grades(spark, labels, grade):
    df = make_texts_df(spark, ["some words", "other words"])
    grader = fit_quality(
        df, create_literal_table(spark, labels, "doc_id long, quality int")
    )
    assert {(r.expected_grade, r.kept) for r in with_quality(df, grader).collect()} == {
        (grade, grade > 0)
    }


def test_training_sample_skips_invalid_labels_and_respects_size_limits(spark):
    texts = [(0, "b c"), (0, "a"), (1, None), (2, "x" * 90), (3, "y"), (None, "z")]
    labels = [
        (0, 1.0),
        (0, 1.0),
        (0, 2.0),
        (1, 0.0),
        (2, 3.0),
        (3, None),
        (3, np.nan),
        (9, 1.0),
    ]
    tables = (
        create_literal_table(spark, texts, "doc_id long, text string"),
        create_literal_table(
            spark, [*labels, (None, 1.0)], "doc_id long, grade double"
        ),
    )

    def sample(max_rows, max_bytes):
        return sample_training_data(
            *tables, "grade", word_features, max_rows, max_bytes
        )

    features, grades = sample(10, 1000)
    assert (list(grades), list(np.diff(features.offsets))) == (
        [1, 2, 0, 3],
        [2, 2, 0, 2],
    )
    assert len(sample(2, 1000)[1]) == 2
    assert list(sample(10, 50)[1]) == [1, 2, 0]
