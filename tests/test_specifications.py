"""Test that every query expressible in SQL returns the same rows as its SQL specification."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import cursus
from cursus.catalogue import all_queries
from tests.support import samples
from tests.support.compare import assert_matches_specification

QUERIES = all_queries()
SQL_SPEC_NAMES = {
    path.stem for path in Path(cursus.__file__).parent.glob("*/sql/*.sql")
}
MODEL_METADATA_QUERIES = {"warehouse_init", "validate_constraints"}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield a future per selected comparison. They run concurrently as tiny queries use one core."""

    def run_comparison(name, folder):
        assert_matches_specification(QUERIES[name](spark, folder), name, folder)

    selected = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, tables): pool.submit(
                run_comparison, name, request.getfixturevalue(tables)
            )
            for name, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize("name", sorted(SQL_SPEC_NAMES & QUERIES.keys()))
def test_query_matches_sql_spec(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name",
    [
        "delete_cascade",
        "export_admission_mart",
        "institution_alias_groups",
        "join_key_lookup",
        "name_match_audit",
        "salary_distribution",
        "selectivity_ranks_all",
    ],
)
def test_query_matches_sql_spec_without_broadcast_joins(spark, medium_tables, name):
    assert_matches_specification(
        QUERIES[name](spark, medium_tables), name, medium_tables
    )


@pytest.mark.parametrize("years", [[], [2023, 2021]], ids=["no_campaign", "gap"])
@pytest.mark.parametrize(
    "name", ["audit_load_counts", "join_nearest_year", "load_all", "programme_turnover"]
)
def test_query_matches_sql_spec_with_missing_campaign_years(
    spark, tmp_path, name, years
):
    campaigns = [{"campaign_id": year, "year": year} for year in years]
    folder = samples.write_tables(
        tmp_path, **samples.generate_edge_case_tables(seed=2), campaign=campaigns
    )
    assert_matches_specification(QUERIES[name](spark, folder), name, folder)


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - SQL_SPEC_NAMES - MODEL_METADATA_QUERIES)
)
def test_query_without_sql_spec_returns_no_rows_for_empty_tables(
    spark, empty_tables, name
):
    assert QUERIES[name](spark, empty_tables).collect() == []
