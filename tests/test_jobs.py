"""Tests for job behaviour beyond the returned rows: parameters and published tables."""

import logging
import re
from collections import Counter

import pytest

from cursus.jobs import maintenance, reports, validation
from cursus.jobs.dimensions import merge_institutions
from cursus.jobs.downloads import plan_downloads
from cursus.model.tables import WAREHOUSE_TABLES
from cursus.plans import admissions, outcomes
from cursus.plans.ad_hoc import warehouse_query
from cursus.plans.audits import audit_table_counts
from cursus.sources.tables import open_tables
from cursus.sources.warehouse import Warehouse
from tests.support import samples
from tests.support.compare import assert_same_rows, physical_plan, collect_rows
from tests.support.samples import institution_row, read_table


def test_init_resets_a_populated_warehouse(spark, odd_tables, tmp_path):
    maintenance.publish_warehouse(spark, odd_tables, tmp_path)
    schema_df = maintenance.warehouse_init(spark, odd_tables, warehouse=tmp_path)
    columns = {row[:2]: row[2:] for row in collect_rows(schema_df)}
    assert len(columns) == 36
    assert columns["admission", "access_rate"] == ("decimal(5,2)", False, 0)
    assert columns["programme", "institution_id"] == ("bigint", True, 0)
    assert columns["study_field", "label"] == ("string", True, 12)
    assert columns["campaign", "year"] == ("int", True, 3)
    stored_schema = open_tables(spark, tmp_path).tables["admission"].schema
    assert stored_schema["access_rate"].metadata["bounds"] == [0, 100]
    assert stored_schema["year"].metadata.keys() >= {"comment", "natural_key", "parent"}


def test_init_rejects_out_of_range_year(spark, tmp_path):
    folder = samples.write_tables(
        tmp_path / "in", campaign=[{"campaign_id": 1, "year": 2031}]
    )
    with pytest.raises(ValueError, match="2031"):
        maintenance.warehouse_init(spark, folder, warehouse=tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_warehouse_round_trip_preserves_types_and_rows(spark, odd_tables, tmp_path):
    maintenance.warehouse_write(spark, odd_tables, warehouse=tmp_path)
    source = open_tables(spark, odd_tables)
    written = open_tables(spark, tmp_path)
    for name in WAREHOUSE_TABLES:
        assert written[name].dtypes == source[name].dtypes
        assert_same_rows(written[name].collect(), source[name].collect())


def test_delete_cascade_reports_deleted_counts_and_is_idempotent(
    spark, odd_tables, tmp_path
):
    deleted = []
    for _ in range(2):
        maintenance.delete_cascade(spark, odd_tables, warehouse=tmp_path)
        deleted.append(open_tables(spark, tmp_path).note["deleted"])
    after = open_tables(spark, tmp_path)
    assert deleted[0] == {
        n: len(read_table(odd_tables, n)) - after[n].count() for n in deleted[0]
    }
    assert (deleted[0]["institution"], deleted[0]["programme"]) == (2, 16)
    assert set(deleted[1].values()) == {0}


def test_delete_cascade_rewrites_only_affected_partitions(spark, tmp_path):
    folder = samples.write_tables(
        tmp_path / "in",
        institution=[institution_row(1, "Ouvert"), institution_row(2, "Fermé")],
        programme=[
            samples.programme_row(1, 1, "Droit"),
            samples.programme_row(2, 2, "Droit"),
        ],
        admission=[
            {"programme_id": n, "year": y} for n, y in ((1, 2021), (1, 2022), (2, 2022))
        ],
        closure_requests=[{"code": "0000002A"}],
    )
    warehouse = maintenance.publish_warehouse(spark, folder, tmp_path / "out")
    for _ in range(2):
        maintenance.delete_cascade(spark, folder, warehouse=warehouse.root)
    before, after, after_rerun = (
        warehouse.snapshot(version).tables for version in (1, 2, 3)
    )
    rewritten = after["admission"].without(before["admission"])
    assert collect_rows(rewritten.read(spark).select("programme_id", "year")) == [
        (1, 2022)
    ]
    assert after_rerun == after


def test_deleted_institution_id_is_not_reused(spark, tmp_path):
    folder = samples.write_tables(
        tmp_path / "in",
        institution=[institution_row(7, "Fermé")],
        closure_requests=[{"code": "0000007A"}],
        admission_feed=[samples.admission_row(1)],
    )
    maintenance.delete_cascade(spark, folder, warehouse=tmp_path / "out")
    merged_df = merge_institutions(spark, folder, warehouse=tmp_path / "out")
    assert collect_rows(merged_df.select("institution_id")) == [(8,)]


def test_row_count_audit_continues_after_unreadable_table(spark, tmp_path):
    folder = samples.write_tables(tmp_path)
    # Deliberately corrupted for the test.
    (tmp_path / "outcome.parquet").write_bytes(b"not a Parquet file")
    counts = audit_table_counts(
        spark, folder, names=["outcome", "nowhere", "campaign"]
    ).collect()
    assert [row.n_rows for row in counts] == [None, None, 3]
    assert [bool(row.error) for row in counts] == [True, True, False]


def test_invalid_rows_are_stored_separately_with_raw_values(
    spark, odd_tables, tmp_path
):
    validated_df = validation.validate_admissions(spark, odd_tables, output=tmp_path)
    published = open_tables(spark, tmp_path)
    assert published["admission_valid"].count() == validated_df.filter("valid").count()
    raw_by_id = {row["row_id"]: row for row in read_table(odd_tables, "admission_feed")}
    invalid_rows = published["admission_invalid"].collect()
    assert len(invalid_rows) == validated_df.filter("NOT valid").count() > 0
    for row in invalid_rows:
        assert row.reasons
        assert row.cells.asDict().items() < raw_by_id[row.row_id].items()


def test_duplicate_keys_and_orphans_are_published(spark, tmp_path):
    feed = [samples.admission_row(1), samples.admission_row(2)]
    folder = samples.write_tables(tmp_path / "in", admission_feed=feed)
    output = tmp_path / "out"
    validation.validate_unique(spark, folder, output=output)
    validation.validate_references(spark, folder, output=output)
    published = open_tables(spark, output)
    key = '{"code":"0000001A","label":"Droit","file_year":2023}'
    assert collect_rows(published["repeated_key"]) == [("admission_feed", key, 2)]
    assert collect_rows(published["orphan_value"]) == [
        ("admission_feed.code", "0000001A", 2)
    ]


def test_stored_values_are_validated_against_all_constraint_types(
    spark, odd_tables, small_tables
):
    assert (
        validation.validate_constraints(spark, small_tables)
        .filter("n_rows > 0")
        .isEmpty()
    )
    tables = dict(open_tables(spark, odd_tables))
    invalid_columns = ("nullif(campaign_id, 1) AS campaign_id", "1999 AS year")
    tables["campaign"] = tables["campaign"].selectExpr(*invalid_columns)
    assert dict(
        collect_rows(
            validation.validate_constraints(spark, tables).filter("n_rows > 0")
        )
    ) == {
        "institution.city.max_length": 1,
        "institution.kind.allowed": 1,
        "campaign.campaign_id.required": 1,
        "campaign.year.bounds": 3,
    }


def test_files_to_fetch_are_published_and_counted(spark, odd_tables, tmp_path, caplog):
    caplog.set_level(logging.INFO, "cursus")
    plan_df = plan_downloads(spark, odd_tables, output=tmp_path)
    action_counts = Counter(row.action for row in plan_df.collect())
    published = open_tables(spark, tmp_path)
    assert published["file_to_fetch"].count() == action_counts["fetch"] > 0
    assert published["file_without_url"].count() == action_counts["no_url"] > 0
    assert (
        f"{action_counts['fetch'] + action_counts['present']} answers resolved"
        in caplog.text
    )


def test_reports_overwrite_output_and_use_display_column_names(
    spark, small_tables, tmp_path
):
    for length in (50, 10):
        reports.report_admissions(
            spark, small_tables, ranking_length=length, output=tmp_path
        )
    reports.report_outcomes(
        spark, small_tables, trend_fields=["Santé et soin"], output=tmp_path
    )
    published = open_tables(spark, tmp_path)
    assert len(published) == 7
    assert published["admissions_ranking"].select("Access rate (%)").count() == 30
    assert collect_rows(published["outcomes_trend"].select("Field").distinct()) == [
        ("Santé et soin",)
    ]
    with pytest.raises(ValueError, match="51"):
        reports.report_admissions(spark, small_tables, ranking_length=51)


def test_failed_load_does_not_publish_trend(spark, odd_tables, tmp_path, monkeypatch):
    root = Warehouse.open(spark, odd_tables).root

    def fail_commit(*args, **kwargs):
        raise ConnectionError("the warehouse went away")

    monkeypatch.setattr(Warehouse, "commit", fail_commit)
    with pytest.raises(ConnectionError):
        reports.refresh_admission_trend(
            spark, odd_tables, warehouse=root, output=tmp_path
        )
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("field", [None, "", "Santé et soin", "x' OR '1'='1"])
def test_sql_parameters_are_bound_as_literals(spark, small_tables, field):
    parameters = {"year": 2021, "field": field, "limit": 7}
    sql_rows = collect_rows(warehouse_query(spark, small_tables, parameters=parameters))
    assert sql_rows == collect_rows(
        admissions.selectivity_ranking(spark, small_tables, **parameters)
    )
    assert bool(sql_rows) == ("'" not in (field or ""))


def test_custom_sql_does_not_leak_temp_views(spark, small_tables):
    query = "SELECT '{a}' || max(year) FROM campaign WHERE year < :before;"
    result_df = warehouse_query(
        spark, small_tables, query=query, parameters={"before": 2023}
    )
    assert collect_rows(result_df) == [("{a}2022",)]
    assert spark.catalog.listTables() == []


def test_years_and_limits_are_configurable(spark, small_tables):
    assert collect_rows(admissions.admission_kpis(spark, small_tables, year=2019)) == [
        (0, 0, 0, 0, 0.0)
    ]
    ranked_df = admissions.top_selective_by_academy(
        spark, small_tables, year=2021, per_academy=1
    )
    assert {row["rank"] for row in ranked_df.collect()} == {1}
    top_rows = collect_rows(outcomes.top_outcome_programmes(spark, small_tables))
    assert (
        collect_rows(outcomes.top_outcome_programmes(spark, small_tables, limit=4))
        == top_rows[:4]
    )


def test_mart_year_filter_uses_partition_pruning(spark, small_tables):
    filtered_df = reports.export_admission_mart(spark, small_tables).filter(
        "year = 2022"
    )
    assert re.search(
        r"PartitionFilters: \[.*year#\d+ = 2022", physical_plan(filtered_df)
    )
