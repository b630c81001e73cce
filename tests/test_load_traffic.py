"""Tests that loads avoid unnecessary shuffles and writes of feed data. All rows are synthetic."""

import re
from threading import Lock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from cursus.jobs import loads, reports
from cursus.loading import admissions, surveys
from cursus.loading.feeds import add_arrival_columns
from cursus.loading.stages import run_stage
from cursus.model.feeds import ADMISSIONS, SURVEYS
from cursus.operators.merge import upsert_by_integer_key
from cursus.sources.tables import create_literal_table, open_tables
from cursus.sources.warehouse import Warehouse
from tests.support import samples
from tests.support.compare import assert_same_rows, physical_plan, collect_rows
from tests.support.samples import admission_row, institution_row, programme_row

EXISTING_TABLES = {
    "institution": [institution_row(1, "Université de Valmer")],
    "programme": [programme_row(1, 1, "Droit")],
}


@pytest.fixture(autouse=True)
def without_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plans of Parquet writes (``written``) and collects (``collected``)."""
    captured = {"written": [], "collected": []}
    dataframe_cls = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_collect = dataframe_cls.collect
    # Loads run actions from multiple threads, and plans are captured from their shared stdout.
    explain_lock = Lock()

    def spy_write(writer, *args, **kwargs):
        with explain_lock:
            captured["written"].append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def spy_collect(df):
        with explain_lock:
            captured["collected"].append(physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    return captured


def compute_load_digest(spark, folder, feed, rows, **existing):
    tables = open_tables(
        spark, samples.write_tables(folder, **{feed.table: rows}, **existing)
    )
    loader = admissions if feed is ADMISSIONS else surveys
    return loader.digest(tables, add_arrival_columns(tables[feed.table]))


def test_early_load_failure_does_not_scan_surveys(spark, tmp_path, plans):
    def fail_load(source):
        raise loads.SimulatedLoadFailure(source)

    folder = samples.write_tables(
        tmp_path, admission_feed=[admission_row(1)], **EXISTING_TABLES
    )
    with pytest.raises(loads.SimulatedLoadFailure):
        run_stage(Warehouse.open(spark, folder), folder, guard=fail_load)
    assert f"{ADMISSIONS.table}.parquet" in "".join(plans["written"])
    assert f"{SURVEYS.table}.parquet" not in "".join(plans["written"])


def test_new_rejections_exclude_already_quarantined_rows(spark, tmp_path):
    rows = [admission_row(n, file_year=2021 + n // 2, capacity="0") for n in range(5)]
    earlier = compute_load_digest(
        spark, tmp_path / "earlier", ADMISSIONS, rows[:3]
    ).new_rejections({})
    later = compute_load_digest(
        spark, tmp_path / "later", ADMISSIONS, rows
    ).new_rejections(earlier)
    assert sorted(collect_rows(later["admission_quarantine"].select("row_id"))) == [
        (3,),
        (4,),
    ]


def test_survey_digest_has_one_row_per_programme_across_degrees_and_years(
    spark, tmp_path
):
    keys = [
        (degree, year) for degree in ("master", "licence") for year in ("2021", "2023")
    ] * 2
    rows = [
        samples.survey_row(n, degree=degree, survey_year=year, respondents=str(n))
        for n, (degree, year) in enumerate(keys)
    ]
    (row,) = compute_load_digest(spark, tmp_path, SURVEYS, rows).rows.collect()
    facts = [(fact.year, fact.respondents) for fact in row.facts]
    assert facts == [(2021, 4), (2023, 5), (2021, 6), (2023, 7)]


def test_digest_row_count_does_not_grow_with_campaign_years(spark, tmp_path):
    years = range(2018, 2031)
    campaigns = [{"campaign_id": year, "year": year} for year in years]
    rows = [admission_row(year, file_year=year, admitted=str(year)) for year in years]
    digest = compute_load_digest(spark, tmp_path, ADMISSIONS, rows, campaign=campaigns)
    (row,) = digest.rows.collect()
    assert [(fact.year, fact.admitted) for fact in row.facts] == [
        (year, year) for year in years
    ]
    assert [report.n_accepted for report in digest.reports()] == [1] * len(years)


def test_aggregated_admissions_join_programmes_without_a_second_shuffle(
    spark, tmp_path, plans
):
    digest = compute_load_digest(
        spark, tmp_path, ADMISSIONS, [admission_row(1)], **EXISTING_TABLES
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans["written"])
    )
    assert shuffle_inputs and "first_row" not in "".join(shuffle_inputs)
    assert collect_rows(digest.rows.select("programme_id")) == [(1,)]


def test_digest_keeps_text_attributes_only_for_new_dimension_rows(spark, tmp_path):
    rows = [
        admission_row(1, city="Oldtown", track="Oldtrack"),
        admission_row(2, city="Oldtown", track="Newtrack", label="Chimie"),
        admission_row(3, city="Newtown", code="0000001B"),
    ]
    digest_text = str(
        compute_load_digest(
            spark, tmp_path, ADMISSIONS, rows, **EXISTING_TABLES
        ).rows.collect()
    )
    assert set(re.findall(r"(?:Old|New)\w+", digest_text)) == {"Newtrack", "Newtown"}


def test_refresh_joins_existing_facts_only_when_feed_changes(spark, tmp_path, plans):
    def run_refresh(name, **measures):
        feed = [admission_row(1, **measures)]
        folder = samples.write_tables(
            tmp_path / name, admission_feed=feed, **EXISTING_TABLES
        )
        plans["collected"].clear()
        trend_df = reports.refresh_admission_trend(
            spark, folder, warehouse=tmp_path / "out"
        )
        return collect_rows(trend_df.select("total_admitted")), "LeftAnti" in "".join(
            plans["collected"]
        )

    assert run_refresh("first", applications="7") == ([], True)
    assert run_refresh("again", applications="7") == ([], False)
    assert run_refresh("corrected", admitted="7") == ([(7,)], True)


def test_salary_refresh_merges_existing_outcomes_once(spark, tmp_path, plans):
    feed = [
        samples.survey_row(n, degree=degree, survey_year="2021", respondents=str(n))
        for n, degree in enumerate(("master", "licence"), start=1)
    ]
    unaffected = [{"programme_id": 1, "year": 2021, "respondents": 9}]
    existing = EXISTING_TABLES | {
        "programme": [programme_row(1, 1, "Unsurveyed")],
        "outcome": unaffected,
    }
    folder = samples.write_tables(tmp_path / "in", survey_feed=feed, **existing)
    reports.refresh_salary_by_field(spark, folder, warehouse=tmp_path / "out")
    *load_plans, _ = plans["written"]
    assert sum("outcome.parquet" in plan for plan in load_plans) == 1
    warehouse = Warehouse(spark, tmp_path / "out")
    for version, respondents in ((2, 1), (3, 2)):
        facts_df = warehouse.snapshot(version)["outcome"].select(
            "programme_id", "respondents"
        )
        assert sorted(collect_rows(facts_df)) == [(1, 9), (2, respondents)]


def test_add_campaign_year_joins_programmes_to_institutions_once(
    spark, tmp_path, plans
):
    feed = [admission_row(1, file_year=2024, label="Chimie", admitted="7")]
    folder = samples.write_tables(tmp_path, admission_feed=feed, **EXISTING_TABLES)
    totals_df = loads.add_campaign_year(spark, folder)
    assert collect_rows(totals_df.filter("year = 2024")) == [(2024, 1, 7, 0, 0)]
    parent_files = ("institution.parquet", "study_field.parquet")
    assert (
        sum(all(name in plan for name in parent_files) for plan in plans["written"])
        == 1
    )


def test_load_upserts_without_shuffling_existing_facts(spark, tmp_path, plans):
    facts = [{"programme_id": n, "year": 2023, "admitted": n} for n in (1, 2)]
    existing = EXISTING_TABLES | {
        "programme": [*EXISTING_TABLES["programme"], programme_row(2, 1, "Chimie")]
    }
    feed = [admission_row(1, file_year=2023, admitted="7")]
    folder = samples.write_tables(
        tmp_path, admission_feed=feed, admission=facts, **existing
    )
    loaded_df = loads.load_admissions(spark, folder).select("label", "admitted")
    assert sorted(collect_rows(loaded_df)) == [("Chimie", 2), ("Droit", 7)]
    (merge_plan,) = (plan for plan in plans["written"] if "admission.parquet" in plan)
    assert "admitted" not in "".join(
        re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", merge_plan)
    )


@pytest.mark.parametrize(
    "ids",
    [[], [None], [-40_000, -1, 0, 1, 10_922, 32_768, None], [-(2**63), 1, 2**63 - 1]],
)
def test_upsert_matches_integer_keys_exactly_across_full_range(spark, ids):
    schema = "id bigint, year int, value string"
    existing = [
        (n, year, "old") for n in ids for year in (2021, 2021, 2022, 2023, None)
    ]
    keys = [
        (-1, 2024),
        (0, 2022),
        (1, 2020),
        (1, 2021),
        (32_768, 2023),
        (2**63 - 1, 2021),
    ]
    updates = [(*key, "new") for key in (*keys, (None, 2021))]
    tables = (create_literal_table(spark, rows, schema) for rows in (existing, updates))
    expected = [row for row in existing if row[:2] not in keys] + updates
    assert_same_rows(
        collect_rows(upsert_by_integer_key(*tables, ["id", "year"])), expected
    )


def test_programmes_are_filtered_by_survey_label_before_join(
    spark, tmp_path, monkeypatch
):
    joined_labels = []
    original_lookup = surveys.lookup

    def spy_lookup(rows, parent, *args, **kwargs):
        if "programme_id" in parent.columns:
            joined_labels.extend(collect_rows(parent.select("label")))
        return original_lookup(rows, parent, *args, **kwargs)

    monkeypatch.setattr(surveys, "lookup", spy_lookup)
    existing = EXISTING_TABLES | {
        "programme": [*EXISTING_TABLES["programme"], programme_row(2, 1, "Chimie")]
    }
    feed = [samples.survey_row(1, name="Université de Valmer", discipline="Droit")]
    counts_df = loads.load_all(
        spark, samples.write_tables(tmp_path, survey_feed=feed, **existing)
    )
    row_counts = dict(collect_rows(counts_df.select("table_name", "n_rows")))
    assert (row_counts["programme"], row_counts["outcome"]) == (2, 1)
    assert joined_labels == [("Droit",)]


def test_refresh_writes_sorted_zstd_compressed_facts(spark, tmp_path):
    expected_ids = range(1, 41)
    feed = [admission_row(n, label=f"Droit {n}", admitted="1") for n in expected_ids]
    existing = EXISTING_TABLES | {
        "programme": [programme_row(n, 1, f"Droit {n}") for n in expected_ids]
    }
    folder = samples.write_tables(tmp_path / "in", admission_feed=feed, **existing)
    reports.refresh_admission_trend(spark, folder, warehouse=tmp_path / "out")
    written_ids = []
    for file in map(pq.ParquetFile, (tmp_path / "out").glob("data/*/year=*/*.parquet")):
        ids = file.read()["programme_id"].to_pylist()
        assert ids == sorted(ids)
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"
        written_ids += ids
    assert sorted(written_ids) == list(expected_ids)
