"""Validate sketches, fuzzy matching and ML models against exact values and held-out rows."""

import logging
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from cursus.learning.fields import predict_programme_field
from cursus.learning.forecasts import forecast_access_rate
from cursus.learning.salaries import estimate_median_salary
from cursus.learning.segments import MEASURES, segment_programmes
from cursus.plans import feed_profiles
from cursus.plans.matching import similar_institution_names
from cursus.sources.tables import open_tables
from tests.support import samples
from tests.support.compare import collect_rows, run_specification, trigram_similarity
from tests.support.samples import institution_row, programme_row, read_table


@pytest.fixture(params=["medium_tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, folder):
    groups = defaultdict(list)
    for row in run_specification("clean_admissions", folder).to_pylist():
        programme_key = (row["code"], (row["label"] or "Non renseigne")[:255])
        for period in (str(row["file_year"]), "all"):
            groups[row["academy"] or "Non renseigne", period].append(programme_key)
    estimates = feed_profiles.approx_distinct_counts(spark, folder).collect()
    assert len(estimates) == len(groups)
    for academy, period, n_rows, n_institutions, n_programmes in estimates:
        rows = groups[academy, period]
        assert n_rows == len(rows)
        assert n_institutions == pytest.approx(len(dict(rows)), rel=0.05, abs=2)
        assert n_programmes == pytest.approx(len(set(rows)), rel=0.05, abs=2)


def test_quartile_rank_error_is_within_one_percent(spark, folder):
    admissions_pdf = run_specification("clean_admissions", folder).to_pandas()
    estimates = feed_profiles.approx_measure_quartiles(spark, folder).collect()
    assert len(estimates) == 7 * admissions_pdf.file_year.nunique()
    for year, measure, n_values, *quartiles in estimates:
        values = (
            admissions_pdf[admissions_pdf.file_year == year][measure]
            .dropna()
            .to_numpy()
        )
        assert n_values == len(values)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert estimate in values
            assert (values < estimate).mean() <= quantile + 0.01
            assert (values <= estimate).mean() >= quantile - 0.01


def test_finds_all_frequent_values(spark, folder):
    rows = read_table(folder, "admission_feed")
    columns = ("code", "name", "academy", "track", "label")
    exact_counts = Counter(
        (name, row[name]) for row in rows for name in columns if row[name] is not None
    )
    estimates_df = feed_profiles.approx_frequent_values(spark, folder)
    approx_counts = {
        (name, value): n_rows for name, value, n_rows in estimates_df.collect()
    }
    assert approx_counts.keys() >= {
        value for value, n in exact_counts.items() if n >= 0.01 * len(rows)
    }
    for value, estimate in approx_counts.items():
        assert exact_counts[value] >= 0.005 * len(rows)
        assert abs(estimate - exact_counts[value]) <= 0.005 * len(rows)


def test_suggests_most_similar_institution_for_unmatched_names(spark, folder):
    institutions = read_table(folder, "institution")
    names_by_id = {row["institution_id"]: row["name"].lower() for row in institutions}
    best_scores = {
        row["name"]: max(
            trigram_similarity(row["name"].lower(), name)
            for name in names_by_id.values()
        )
        for row in run_specification("join_name_contains", folder).to_pylist()
        if row["institution_id"] is None
    }
    matches = similar_institution_names(spark, folder).collect()
    assert sorted((row.name, row.similarity) for row in matches) == sorted(
        pair for pair in best_scores.items() if pair[1] >= 0.6
    )
    for name, institution_id, similarity in matches:
        assert (
            trigram_similarity(name.lower(), names_by_id[institution_id]) == similarity
        )


def test_field_predictions_are_accurate_on_held_out_programmes(
    spark, medium_tables, caplog
):
    caplog.set_level(logging.INFO, "cursus")
    predictions_pdf = predict_programme_field(spark, medium_tables).toPandas()
    labelled_pdf = predictions_pdf.dropna(subset="stored_code")
    assert len(predictions_pdf) == len(read_table(medium_tables, "programme"))
    assert predictions_pdf.confidence.between(0, 1).all()
    assert (labelled_pdf.stored_code == labelled_pdf.predicted_code).mean() > 0.8
    assert "accuracy 0.8" in caplog.text


@pytest.mark.parametrize(
    ("field_ids", "predicted"),
    [
        ((6, 11), ["SANTE", "DROIT"]),
        ((11, None), [None, "SANTE"]),
        ((None, None), [None, None]),
    ],
)
def test_field_predictions_have_no_target_leakage(
    spark, tmp_path, field_ids, predicted
):
    programmes = [
        programme_row(1, 1, "Droit", field_id=field_ids[0]),
        programme_row(2, 1, "", field_id=field_ids[1]),
    ]
    predictions_df = predict_programme_field(
        spark, samples.write_tables(tmp_path, programme=programmes)
    )
    assert [
        row.predicted_code for row in predictions_df.orderBy("programme_id").collect()
    ] == predicted


def test_salary_estimates_beat_mean_baseline(spark, medium_tables):
    estimates_pdf = estimate_median_salary(spark, medium_tables).toPandas()
    labelled_pdf = estimates_pdf.dropna(subset="median_salary")
    assert len(estimates_pdf) == len(read_table(medium_tables, "outcome"))
    assert (estimates_pdf.estimated_salary > 0).all()
    mae = (labelled_pdf.estimated_salary - labelled_pdf.median_salary).abs().mean()
    assert (
        mae
        < 0.5
        * (labelled_pdf.median_salary - labelled_pdf.median_salary.mean()).abs().mean()
    )


def test_salary_estimates_have_no_target_leakage_within_programme(spark, tmp_path):
    salaries = {(1, 2021): 1000, (1, 2022): 1000, (2, 2021): 3000}
    folder = samples.write_tables(
        tmp_path,
        institution=[institution_row(1, "École")],
        programme=[programme_row(1, 1, "a"), programme_row(2, 1, "b", field_id=None)],
        outcome=[
            {"programme_id": programme_id, "year": year, "median_salary": salary}
            for (programme_id, year), salary in salaries.items()
        ],
    )
    rows = estimate_median_salary(spark, folder).orderBy("programme_id").collect()
    assert [row.estimated_salary for row in rows] == pytest.approx([3000, 3000, 1000])


def test_forecast_beats_last_value_baseline(spark, medium_tables):
    facts_pdf = (
        open_tables(spark, medium_tables)["admission"].where("year < 2023").toPandas()
    )
    history_pdf = (
        facts_pdf.dropna(subset="access_rate")
        .astype({"access_rate": float})
        .sort_values("year")
    )
    forecast_pdf = forecast_access_rate(spark, medium_tables).toPandas()
    latest_rates = forecast_pdf.programme_id.map(
        history_pdf.groupby("programme_id").access_rate.last()
    )
    baseline = latest_rates.fillna(history_pdf.access_rate.mean())
    assert forecast_pdf.predicted_rate.between(0, 100).all()
    residuals = (
        rate - forecast_pdf.actual_rate
        for rate in (forecast_pdf.predicted_rate, baseline)
    )
    rmses = [np.sqrt((residual**2).mean()) for residual in residuals]
    assert rmses[0] < 0.9 * rmses[1]


def test_forecast_ignores_target_year_rates(spark, odd_tables):
    tables = dict(open_tables(spark, odd_tables))
    masked_rate = F.when(F.col("year") < 2023, F.col("access_rate"))
    masked_tables = tables | {
        "admission": tables["admission"].withColumn("access_rate", masked_rate)
    }
    predictions, masked_predictions = (
        dict(collect_rows(forecast_access_rate(spark, source).drop("actual_rate")))
        for source in (tables, masked_tables)
    )
    assert len(predictions) == tables["admission"].where("year = 2023").count()
    assert predictions == pytest.approx(masked_predictions)
    no_history_df = forecast_access_rate(spark, tables, year=2021)
    assert {row.predicted_rate for row in no_history_df.collect()} == {None}


def test_segments_are_compact_and_profile_is_published(spark, medium_tables, tmp_path):
    facts_df = open_tables(spark, medium_tables)["admission"]
    facts_df = facts_df.where("year = 2023").dropna(subset=MEASURES)
    segments_df = segment_programmes(spark, medium_tables, output=tmp_path)
    joined_pdf = facts_df.join(segments_df, "programme_id", "full").toPandas()
    features = joined_pdf[MEASURES].to_numpy(float)
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [points[joined_pdf.segment == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == joined_pdf.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(joined_pdf)), joined_pdf.segment].sum()
        <= 0.4 * (points**2).sum()
    )
    profile_df = open_tables(spark, tmp_path)["segment_profile"].select(
        "segment", "n_programmes"
    )
    assert dict(collect_rows(profile_df)) == Counter(joined_pdf.segment)


def test_identical_programmes_share_a_segment(spark, tmp_path):
    measures = dict.fromkeys(MEASURES, Decimal("33.33"))
    facts = [
        {"programme_id": programme_id, "year": 2023, **measures}
        for programme_id in range(3)
    ]
    segments_df = segment_programmes(
        spark, samples.write_tables(tmp_path, admission=facts)
    )
    assert sorted(collect_rows(segments_df)) == [(0, 0), (1, 0), (2, 0)]
