"""Tests for load results and for incremental, resumable and idempotent loading."""

import shutil
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cursus.jobs import dimensions, loads
from cursus.jobs.validation import validate_references, validate_unique
from cursus.loading import admissions, surveys
from cursus.loading.stages import run_stage
from cursus.model.feeds import ADMISSIONS, FEEDS, SURVEYS
from cursus.model.rules import Classifiers, KeywordRules
from cursus.model.tables import WAREHOUSE_TABLES
from cursus.plans import admission_rows
from cursus.runtime.scratch import materialize
from cursus.sources import warehouse as warehouse_module
from cursus.sources.landing import Landing
from cursus.sources.tables import open_tables
from cursus.sources.warehouse import Warehouse, WarehouseUnavailableError
from tests.support import samples
from tests.support.compare import (
    assert_matches_specification,
    assert_same_rows,
    physical_plan,
    collect_rows,
    run_specification,
)
from tests.support.plain_files import read_valid_feed_files
from tests.support.samples import admission_row, institution_row, survey_row


def contents(warehouse):
    snapshot = warehouse.snapshot()
    return {name: Counter(collect_rows(df)) for name, df in snapshot.items()}


@pytest.fixture(scope="module")
def loaded(spark, odd_tables):
    warehouse = Warehouse.open(spark, odd_tables)
    run_stage(warehouse, odd_tables)
    return warehouse


def test_facts_use_last_valid_row_and_dimensions_use_first_row(spark, tmp_path):
    feed = [
        admission_row(1, label="emptied", access_rate="40", track="Master Droit"),
        admission_row(2, label="emptied", track="BTS Chimie", city="Valmer"),
        admission_row(3, label="guarded", access_rate="40", row_year="2021"),
        admission_row(4, label="guarded", access_rate="150"),
        admission_row(5, label="never valid", capacity="0"),
        admission_row(6, label="no campaign", file_year=2024, capacity="0"),
        admission_row(7, label="bad code", code="INVALIDE"),
    ]
    folder = samples.write_tables(tmp_path / "in", admission_feed=feed)
    root = tmp_path / "out"
    facts_df = loads.load_admissions(spark, folder, warehouse=root)
    facts_df = facts_df.select("label", "year", "access_rate")
    assert_same_rows(
        facts_df.collect(), [("emptied", 2023, None), ("guarded", 2023, 40.0)]
    )
    tables = open_tables(spark, root)
    assert collect_rows(tables["institution"].select("institution_id", "city")) == [
        (1, None)
    ]
    assert_same_rows(
        tables["programme"].select("programme_id", "label", "level").collect(),
        [
            (1, "emptied", "Master"),
            (2, "guarded", "Autre"),
            (3, "never valid", "Autre"),
        ],
    )
    assert_same_rows(
        tables["admission_quarantine"]
        .select("row_id", "reasons", "access_rate")
        .collect(),
        [(4, "access_rate", "150"), (5, "capacity", None)],
    )
    counts = [
        tables.note[f"n_{name}"] for name in ("read", "kept", "rejected", "accepted")
    ]
    assert counts == [6, 5, 2, 3]


def test_licence_rows_overwrite_master_rows_in_separate_commit(spark, tmp_path):
    feed = [
        survey_row(1, degree="licence", median_salary="1 500"),
        survey_row(2, median_salary="2 000"),
        survey_row(3, survey_year="2009", discipline="Chimie", respondents="-1"),
        survey_row(4, name=None, median_salary="0,4"),
    ]
    existing = [institution_row(9, "Grande Université de Valmer, site de Nantes")]
    folder = samples.write_tables(
        tmp_path / "in", survey_feed=feed, institution=existing
    )
    facts_df = loads.load_outcomes(spark, folder, warehouse=tmp_path / "out")
    assert collect_rows(facts_df.select("institution_ref", "median_salary")) == [
        ("0000009A", 1500)
    ]
    warehouse = Warehouse(spark, tmp_path / "out")
    tables = warehouse.snapshot()
    previous_snapshot = warehouse.snapshot(tables.version - 1)
    assert collect_rows(previous_snapshot["outcome"].select("median_salary")) == [
        (2000,)
    ]
    assert collect_rows(tables["programme"].select("level")) == [("Master",)] * 2
    created_df = tables["institution"].filter("institution_id = 10")
    created_df = created_df.select("code", "name", "kind", "city")
    assert collect_rows(created_df) == [("I0000001", "Inconnu", "Université", None)]
    assert_same_rows(
        tables["survey_quarantine"].select("row_id", "reasons").collect(),
        [(3, "respondents,survey_year"), (4, "median_salary")],
    )


def test_sources_are_committed_in_order(loaded):
    versions = range(2, loaded.latest_version() + 1)
    assert [loaded.snapshot(version).note["source"] for version in versions] == [
        "admissions_2021",
        "admissions_2022",
        "admissions_2023",
        "survey_master",
        "survey_licence",
    ]


def test_load_preserves_key_uniqueness_and_referential_integrity(spark, loaded):
    snapshot = loaded.snapshot()
    assert {
        row.n_repeated_keys for row in validate_unique(spark, snapshot).collect()
    } == {0}
    assert {
        row.n_orphans for row in validate_references(spark, snapshot).collect()
    } == {0}
    for name in ("institution", "programme"):
        ids = collect_rows(snapshot[name].select(WAREHOUSE_TABLES[name].id_column))
        assert len(ids) == len(set(ids))


@pytest.mark.parametrize("stop_at", ["admissions_2022", "survey_licence"])
def test_resumed_load_matches_uninterrupted_load(spark, odd_tables, loaded, stop_at):
    def inject_failure(source):
        if source == stop_at:
            raise ConnectionError(source)

    warehouse = Warehouse.open(spark, odd_tables)
    with pytest.raises(ConnectionError):
        run_stage(warehouse, odd_tables, guard=inject_failure)
    run_stage(Warehouse(spark, warehouse.root), odd_tables)
    assert contents(warehouse) == contents(loaded)


def test_incremental_load_matches_full_load(spark, odd_tables, loaded):
    warehouse = Warehouse.open(spark, odd_tables)
    for year in (2021, 2022, 2023):
        other_years_df = warehouse.snapshot()["admission"].filter(F.col("year") != year)
        run_stage(warehouse, odd_tables, "admissions", years=[year])
        assert other_years_df.exceptAll(warehouse.snapshot()["admission"]).isEmpty()
    for degree in ("master", "licence"):
        run_stage(warehouse, odd_tables, "surveys", degrees=[degree])
    assert contents(warehouse) == contents(loaded)


def test_reload_is_idempotent_and_writes_no_data_files(
    spark, odd_tables, loaded, tmp_path
):
    shutil.copytree(loaded.root.removeprefix("file:"), tmp_path / "copy")
    files = set(tmp_path.rglob("*.parquet"))
    warehouse = Warehouse(spark, tmp_path / "copy")
    run_stage(warehouse, odd_tables)
    assert set(tmp_path.rglob("*.parquet")) == files
    assert contents(warehouse) == contents(loaded)


def test_source_without_rows_or_campaign_is_logged_and_skipped(spark, tmp_path, caplog):
    feeds = {
        "admission_feed": [admission_row(1, file_year=2024)],
        "survey_feed": [survey_row(1)],
    }
    folder = samples.write_tables(tmp_path, **feeds)
    row_counts = loads.load_one_source(
        spark, folder, year=2024, degree="licence"
    ).collect()
    assert len(row_counts) == 16 and not any(row.n_rows for row in row_counts)
    assert "admissions_2024: 1 rows read" in caplog.text
    assert "survey_licence, which has no rows" in caplog.text


def test_later_batch_adds_to_quarantine_for_same_year(spark, tmp_path):
    first_batch = [admission_row(1, capacity="0"), admission_row(2, label="valid")]
    second_batch = [
        admission_row(3, label="also valid"),
        admission_row(4, access_rate="101"),
    ]
    for batch_id, feed in enumerate((first_batch, second_batch, first_batch)):
        folder = samples.write_tables(tmp_path / str(batch_id), admission_feed=feed)
        facts_df = loads.load_admissions(spark, folder, warehouse=tmp_path / "out")
    quarantine_df = open_tables(spark, tmp_path / "out")["admission_quarantine"]
    reasons = sorted(collect_rows(quarantine_df.select("row_id", "reasons")))
    assert reasons == [(1, "capacity"), (4, "access_rate")]
    assert facts_df.count() == 2


def test_synthetic_codes_fill_gaps_and_raise_only_when_exhausted(
    spark, tmp_path, monkeypatch
):
    for module in (surveys, warehouse_module):
        monkeypatch.setattr(module, "MADE_UP_CODE_DIGITS", 1)
    existing = [
        institution_row(n, "Ancien", code=f"I{n}") for n in (1, 2, 3, 5, 6, 7, 8)
    ]
    feed = [
        survey_row(n, name=name)
        for n, name in enumerate(["Aube", "Brie", "Caux", "Drac"])
    ]
    folder = samples.write_tables(
        tmp_path / "fits", institution=existing, survey_feed=feed[:3]
    )
    codes_df = dimensions.resolve_or_create(spark, folder).select("name", "code")
    assert dict(collect_rows(codes_df)) == {"Aube": "I9", "Brie": "I0", "Caux": "I4"}
    folder = samples.write_tables(
        tmp_path / "full", institution=existing, survey_feed=feed
    )
    with pytest.raises(ValueError, match="more made-up codes than are left"):
        dimensions.resolve_or_create(spark, folder)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_ids_and_rows_are_independent_of_partitioning(spark, odd_tables, loaded):
    warehouse = Warehouse.open(spark, odd_tables)
    tables = open_tables(spark, odd_tables)
    run_stage(
        warehouse, {feed.table: tables[feed.table].repartition(5) for feed in FEEDS}
    )
    assert contents(warehouse) == contents(loaded)


def test_small_feed_does_not_shuffle_dimensions(spark, medium_tables, configure):
    tables = open_tables(spark, medium_tables)
    feed = materialize(tables[ADMISSIONS.table].orderBy("row_id").limit(60))
    keys = (
        admission_rows.add_feed_key(admission_rows.kept(feed))
        .select("code", "label")
        .distinct()
    )
    expected = collect_rows(admissions.with_stored_programme_id(keys, feed, tables))
    configure({"spark.sql.autoBroadcastJoinThreshold": "20000"})
    result_df = admissions.with_stored_programme_id(keys, feed, tables)
    assert physical_plan(result_df, "simple").count("BroadcastHashJoin") == 2
    assert_same_rows(result_df.collect(), expected)
    assert any(programme_id for _, _, programme_id in expected)


def test_merge_programmes_is_idempotent(spark, odd_tables, tmp_path):
    for expect_new in (True, False):
        merged_df = dimensions.merge_programmes(spark, odd_tables, warehouse=tmp_path)
        assert merged_df.filter("is_new").isEmpty() != expect_new


def test_missing_feed_is_logged_and_other_feed_loads(
    spark, odd_tables, tmp_path, caplog
):
    tables = open_tables(spark, odd_tables)
    without_surveys = {name: tables[name] for name in tables if name != SURVEYS.table}
    loads.load_all(spark, without_surveys, warehouse=tmp_path)
    assert "survey_feed, which is absent" in caplog.text
    facts_df = loads.admissions_by_natural_key(open_tables(spark, tmp_path))
    assert_matches_specification(facts_df, "load_admissions", odd_tables)


def test_rejects_warehouse_with_missing_tables(spark, odd_tables):
    with pytest.raises(WarehouseUnavailableError, match="campaign"):
        loads.load_all(
            spark, {"institution": open_tables(spark, odd_tables)["institution"]}
        )


@pytest.mark.parametrize("year", [2017, 2031])
def test_rejects_out_of_range_campaign_year(spark, odd_tables, year):
    with pytest.raises(ValueError, match=str(year)):
        loads.add_campaign_year(spark, odd_tables, year=year)


def test_add_campaign_year_is_idempotent(spark, odd_tables, tmp_path):
    for _ in range(2):
        totals_df = loads.add_campaign_year(spark, odd_tables, warehouse=tmp_path)
    assert_matches_specification(totals_df, "add_campaign_year", odd_tables)


def test_load_uses_custom_classifiers(spark, tmp_path):
    folder = samples.write_tables(
        tmp_path, admission_feed=[admission_row(1, track="MIAGE")]
    )
    classifiers = Classifiers(
        track_field=KeywordRules((("MIAGE", {"track": ("miage",)}),), "AUTRE")
    )
    merged_df = dimensions.merge_programmes(spark, folder, classifiers=classifiers)
    assert collect_rows(merged_df.select("field_code")) == [("MIAGE",)]


def test_loads_yearly_files_and_skips_missing_files(
    spark, empty_tables, tmp_path, caplog
):
    row = admission_row(1, label="Santé", admitted="7")
    content = samples.to_csv_bytes(ADMISSIONS, [row], "latin-1")
    (tmp_path / "admissions_2022.csv").write_bytes(content)
    landing = Landing.standard(spark, str(tmp_path), [2021, 2022])
    facts_df = loads.load_admissions(spark, empty_tables, landing=landing)
    assert collect_rows(facts_df.select("label", "year", "admitted")) == [
        ("Santé", 2022, 7)
    ]
    assert "absent files skipped: 3" in caplog.text


def build_shifted_layout(feed, offset, renamed_column=None):
    """Shift all columns right by `offset`, optionally renaming one header to "unknown"."""
    names = {
        name: "unknown" if name == renamed_column else name for name in feed.positions
    }
    return replace(
        feed,
        positions={names[name]: pos + offset for name, pos in feed.positions.items()},
    )


def test_loads_shifted_file_with_custom_layout(spark, empty_tables, tmp_path):
    layout = build_shifted_layout(ADMISSIONS, 2)
    content = samples.to_csv_bytes(layout, [admission_row(1, admitted="7")])
    (tmp_path / "admissions_2022.csv").write_bytes(content)
    landing = Landing.discover(spark, str(tmp_path))
    facts_df = loads.load_admissions(
        spark, empty_tables, landing=landing, layouts=[layout]
    )
    assert collect_rows(facts_df.select("code", "year", "admitted")) == [
        ("0000001A", 2022, 7)
    ]


def test_schema_drift_is_resolved_per_file_from_headers(spark, tmp_path, caplog):
    def build_admissions_file(label, *drift):
        row = admission_row(1, label=label, capacity="30", admitted="7", unknown="8")
        return (
            samples.to_csv_bytes(build_shifted_layout(ADMISSIONS, *drift), [row]),
            "admissions",
        )

    def build_survey_file(discipline, *drift):
        row = survey_row(1, discipline=discipline, median_salary="1 900")
        return (
            samples.to_csv_bytes(build_shifted_layout(SURVEYS, *drift), [row]),
            "survey",
        )

    files = [build_admissions_file("usual", 0)] * 2 + [
        build_survey_file("usual", 0)
    ] * 2
    files += [
        build_admissions_file("renamed", 0, "admitted"),
        build_admissions_file("moved", 1),
    ]
    files += [
        build_admissions_file("both", 3, "admitted"),
        build_survey_file("moved", 1),
    ]
    rows = [samples.file_row(file_id, *file) for file_id, file in enumerate(files)]
    folder = samples.write_tables(tmp_path, feed_files=rows)
    facts_df = loads.load_drifted_files(spark, folder, warehouse=tmp_path / "out")
    assert_same_rows(
        facts_df.select(
            "table_name", "label", "capacity", "admitted", "median_salary"
        ).collect(),
        [
            ("admission", "usual", 30, 7, None),
            ("admission", "renamed", 30, 8, None),
            ("admission", "moved", 30, 7, None),
            ("admission", "both", 30, None, None),
            ("outcome", "usual", None, None, 1900),
            ("outcome", "moved", None, None, 1900),
        ],
    )
    assert "files read by a position map: 3, columns left null: 1" in caplog.text
    unmapped_df = open_tables(spark, tmp_path / "out")["position_map"].filter(
        "proposed_position IS NULL"
    )
    assert collect_rows(unmapped_df) == [(6, "admitted", None)]


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_rebuild_from_files_matches_load_from_tables(spark, request, tmp_path, tables):
    folder = request.getfixturevalue(tables)
    feeds = {
        feed.table: [
            {
                **row,
                "row_id": file.row_id(row_no),
                feed.tag: file.about[feed.tag] or default,
            }
            for file in read_valid_feed_files(folder, feed.name)
            for row_no, row in enumerate(file.feed_rows(feed))
        ]
        for feed, default in ((ADMISSIONS, 0), (SURVEYS, "unknown"))
    }
    feed_tables_folder = samples.write_tables(tmp_path, **feeds)
    rows = run_specification("warehouse_after_load", feed_tables_folder).to_pylist()
    institutions = {
        r["institution_id"]: r for r in rows if r["table_name"] == "institution"
    }
    field_codes = {
        r["field_id"]: r["code"] for r in samples.read_table(tmp_path, "study_field")
    }
    totals = Counter()
    for row in rows:
        totals[row["programme_id"], row["table_name"]] += 1
        for metric in ("admitted", "respondents"):
            totals[row["programme_id"], metric] += row[metric] or 0
    expected = [
        (
            institutions[row["institution_id"]]["institution_ref"],
            row["label"],
            institutions[row["institution_id"]]["name"],
            row["level"],
            field_codes[row["field_id"]],
            *(totals[row["programme_id"], key] for key in ("admission", "admitted")),
            *(totals[row["programme_id"], key] for key in ("outcome", "respondents")),
        )
        for row in rows
        if row["table_name"] == "programme"
    ]
    assert_same_rows(loads.rebuild_from_files(spark, folder).collect(), expected)
