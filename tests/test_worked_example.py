"""Test queries against hand-calculated results for a small synthetic warehouse and its feeds."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from statistics import correlation, stdev
from typing import NamedTuple

import pytest

from cursus.catalogue import all_queries
from cursus.sources.tables import open_tables
from tests.support import samples
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.samples import (
    admission_row,
    institution_row,
    programme_row,
    survey_row,
)

QUERIES = all_queries()
VALMER = "0000001A"
NEW = "new:Institut Est et Sud"
UNKNOWN_LABEL = "Non renseigne"


def facts(measures, *rows):
    columns = ("programme_id", "year", *measures.split())
    typed_rows = (
        [Decimal(value) if isinstance(value, str) else value for value in row]
        for row in rows
    )
    return [dict(zip(columns, row)) for row in typed_rows]


INPUT_TABLES = {
    "institution": [
        institution_row(
            1, "Université de Valmer", city="Valmer", region="Ouest", academy="Valmer"
        ),
        institution_row(2, "Lycée Nord", region="Ouest"),
        institution_row(3, "Lycée Nord"),
    ],
    "programme": [
        programme_row(1, 1, "Droit"),
        programme_row(2, 1, "Licence Droit public", level="Licence"),
        programme_row(3, 2, "Droit"),
        programme_row(4, 3, "Droit", field_id=12),
        programme_row(5, 3, "Danse", field_id=None, level="Autre"),
    ],
    "admission": facts(
        "applications admitted access_rate pct_women",
        (1, 2021, 100, 10, "10"),
        (1, 2023, 300, 30, "20", "50"),
        (2, 2023, 100, None, "40.1"),
        (3, 2023, 50, 5, "60.1", "60.5"),
        (5, 2021),
        (5, 2023, None, 7),
    ),
    "outcome": facts(
        "respondents employment_rate median_salary pct_managerial",
        (1, 2021, 30, "80", 2000, "50"),
        (1, 2023, 60, "90", 2500),
        (3, 2023, 40, "70", 1500, "20"),
        (4, 2022, 30, "60", 3000, "10"),
        (4, 2023, 5, "100"),
        (5, 2022, 35, "50", 1000, "0"),
    ),
    "admission_feed": [
        admission_row(1, applications="10", admitted="1"),
        admission_row(2, applications="10", admitted="1", city="Port-Valmer"),
        admission_row(
            3, applications="300", admitted="30", access_rate="20", pct_women="50"
        ),
        admission_row(
            4, file_year=2021, applications="100", admitted="11", access_rate="12,5"
        ),
        admission_row(
            5, file_year=2022, code="0000009A", track="BUT economie", admitted="4"
        ),
        admission_row(6, capacity="0"),
        admission_row(7, capacity="0", file_year=2024),
    ],
    "survey_feed": [
        survey_row(1, degree="licence", respondents="40", employment_rate="80")
        | {"median_salary": "1 800"},
        survey_row(
            2, respondents="60", employment_rate="90,004", median_salary="2 500"
        ),
        survey_row(3, survey_year="2021", respondents="30", employment_rate="80")
        | {"median_salary": "2000", "pct_managerial": "50"},
        survey_row(4, name="Institut Est et Sud", discipline="Biophysique")
        | {"respondents": "ns", "median_salary": "0,4"},
        survey_row(5, name="Institut Est", discipline="Biophysique", degree="licence")
        | {"respondents": "30", "median_salary": "1 600"},
        survey_row(6, situation="30 mois", respondents="50", employment_rate="95")
        | {"median_salary": "2800"},
    ],
}


class ExpectedResult(NamedTuple):
    rows: list[tuple]
    columns: str = "*"
    where: str = "true"
    ordered: bool = False


EXPECTED_RESULTS = {
    "admission_trend": ExpectedResult(
        [
            ("Droit", 2021, 10, 10.0, 100, None, None),
            ("Droit", 2023, 35, 40.05, 350, 25, 30.05),
        ],
        ordered=True,
    ),
    "admitted_profile_by_level": ExpectedResult(
        [
            ("Licence", 1, 40.1, None, None, None, None),
            ("Master", 2, 40.1, 55.3, None, None, 35),
            ("Autre", 1, None, None, None, None, 7),
        ],
        ordered=True,
    ),
    "salary_by_field": ExpectedResult(
        [
            ("Autre", "Autre", 1, 3000.0, 60.0, 10.0, None),
            ("Droit", "Droit & Éco", 3, 2000.0, 80.0, 35.0, None),
        ],
        ordered=True,
    ),
    "outcome_trend": ExpectedResult(
        [
            ("Autre", 2022, 60.0, 3000.0, 1, None, None),
            ("Autre", 2023, 100.0, None, 1, 40.0, None),
            ("Droit", 2021, 80.0, 2000.0, 1, None, None),
            ("Droit", 2023, 80.0, 2000.0, 2, 0.0, 0.0),
        ],
        ordered=True,
    ),
    "outcome_kpis": ExpectedResult([(5, 70.0, 2000.0, 20.0, 0.0)]),
    "report_overview": ExpectedResult(
        [
            ("admissions", "n_programmes", 4.0),
            ("admissions", "n_institutions", 3.0),
            ("admissions", "total_applications", 450.0),
            ("admissions", "total_admitted", 42.0),
            ("admissions", "avg_access_rate", 40.1),
            ("outcomes", "n_measures", 5.0),
            ("outcomes", "avg_employment_rate", 70.0),
            ("outcomes", "avg_median_salary", 2000.0),
            ("outcomes", "avg_pct_managerial", 20.0),
        ]
    ),
    "score_composite": ExpectedResult(
        [(1, 2021, 71.0), (1, 2023, 66.0), (3, 2023, 52.0)]
        + [(4, 2022, 57.0), (4, 2023, 40.0), (5, 2022, 32.0)]
    ),
    "best_programme_scores": ExpectedResult(
        [(1, 2021, "Droit", 71.0), (3, 2023, "Droit", 52.0)]
        + [(4, 2022, "Autre", 57.0), (5, 2022, None, 32.0)],
        "programme_id year field score",
    ),
    "selectivity_vs_outcome": ExpectedResult(
        [
            (
                "DROIT",
                3,
                100.15 / 3,
                2000.0,
                correlation([10, 30.05, 60.1], [2000, 2500, 1500]),
            )
        ]
    ),
    "institution_scorecard": ExpectedResult(
        [
            (1, VALMER, 2, 400, 30, 25.025, 1, 90.0, 2500.0),
            (2, "0000002A", 1, 50, 5, 60.1, 1, 70.0, 1500.0),
            (3, "0000003A", 1, 0, 7, None, 0, None, None),
        ]
    ),
    "programme_yearly_change": ExpectedResult(
        [(1, 2023, 2021, 200, 20, 10.0), (5, 2023, 2021, None, None, None)],
        where="previous_year IS NOT NULL",
    ),
    "admission_rollup": ExpectedResult(
        [
            (2023, "academy", "Ouest", "Valmer", 2, 1, 400, 30, 30.1),
            (2023, "academy", "Ouest", UNKNOWN_LABEL, 1, 1, 50, 5, 60.1),
            (2023, "academy", UNKNOWN_LABEL, UNKNOWN_LABEL, 1, 1, 0, 7, 0.0),
            (2023, "region", "Ouest", "all", 3, 2, 450, 35, 40.1),
            (2023, "region", UNKNOWN_LABEL, "all", 1, 1, 0, 7, 0.0),
            (2023, "country", "all", "all", 4, 3, 450, 42, 40.1),
        ],
        where="year = 2023",
    ),
    "report_filter_options": ExpectedResult(
        [("admissions", option) for option in ("2021", "2023", "Droit")]
        + [
            ("outcomes", option)
            for option in ("2021", "2022", "2023", "Autre", "Droit")
        ],
        "page option",
    ),
    "export_outcome_mart": ExpectedResult(
        [(4, "Lycée Nord", "Droit", "Autre", 3000)],
        "programme_id institution programme field median_salary",
        "year = 2022",
    ),
    "export_programme_guide": ExpectedResult(
        [
            (1, 2021, VALMER, "Droit", 100, 10, 10.0, 1, 2021, 80.0, 2000, 30, 71.0),
            (1, 2023, VALMER, "Droit", 300, 30, 20.0, 1, 2023, 90.0, 2500, 60, 66.0),
            (2, 2023, VALMER, "Licence Droit public", 100, None, 40.1)
            + (1, 2023, 90.0, 2500, 60, 66.0),
            (3, 2023, "0000002A", "Droit", 50, 5, 60.1, 3, 2023, 70.0, 1500, 40, 52.0),
            (5, 2021, "0000003A", "Danse", *[None] * 9),
            (
                5,
                2023,
                "0000003A",
                "Danse",
                None,
                7,
                None,
                5,
                2022,
                50.0,
                1000,
                35,
                32.0,
            ),
        ]
    ),
    "profile_feed_columns": ExpectedResult(
        [("applications", 4, 1, 2, 3, "10"), ("region", 4, 4, 0, 0, "N/A")],
        "column_name n_rows n_missing n_distinct max_length example",
        "source = 'admissions_2023' AND column_name IN ('applications', 'region')",
    ),
    "profile_feed_measures": ExpectedResult(
        [
            (
                2023,
                "applications",
                3,
                320 / 3,
                stdev([10, 10, 300]),
                10.0,
                10.0,
                10.0,
                155.0,
                300.0,
            )
        ],
        where="file_year = 2023 AND measure = 'applications'",
    ),
    "validate_surveys": ExpectedResult(
        [
            (2, True, None, 60, 2500, 90.0, None, None),
            (4, False, "median_salary", None, None, None, None, None),
        ],
        where="row_id IN (2, 4, 6)",
    ),
    "classify_institution": ExpectedResult(
        [(4, VALMER, "Université"), (5, "0000009A", "IUT")], where="row_id IN (4, 5)"
    ),
    "classify_discipline": ExpectedResult(
        [(1, "DROIT"), (2, "DROIT"), (3, "DROIT"), (4, "PHYS-CHIM"), (5, "PHYS-CHIM")]
    ),
    "classifier_disagreement": ExpectedResult(
        [("but economie", "AUTRE", "ECO-GEST", 1)]
    ),
    "audit_unparsed_numbers": ExpectedResult(
        [
            ("admissions", "access_rate", "12,5", 1, 12.5),
            ("survey", "respondents", "ns", 1, None),
        ]
    ),
    "audit_rejections": ExpectedResult(
        [
            ("admissions_2023", "capacity", "0", 1),
            ("survey_master", "median_salary", "0,4", 1),
        ]
    ),
    "institutions_in_feed": ExpectedResult([(1,)], "institution_id"),
    "institution_conflicts": ExpectedResult([(1, "city", "Valmer", "Port-Valmer", 2)]),
    "overwritten_admissions": ExpectedResult([(VALMER, "Droit", 2023, 3, 2, 3, 20, 2)]),
    "admission_change_log": ExpectedResult(
        [
            (VALMER, "Droit", 2023, 3, "unchanged", None, 20.0, 20.0),
            (VALMER, "Droit", 2021, 4, "updated", "access_rate,admitted", 10.0, None),
            ("0000009A", "Droit", 2022, 5, "inserted", None, None, None),
        ]
    ),
    "outcome_change_log": ExpectedResult(
        [
            (
                VALMER,
                "Droit",
                2023,
                1,
                "updated",
                "employment_rate,median_salary,respondents",
            )
            + (90.0, 80.0, 2500, 1800),
            (VALMER, "Droit", 2021, 3, "unchanged", None, 80.0, 80.0, 2000, 2000),
            (NEW, "Biophysique", 2023, 5, "inserted", None, None, None, None, 1600),
        ]
    ),
    "survey_cohort_trend": ExpectedResult(
        [
            ("DROIT", "Master", 2021, 1, 80.0, 2000.0, None, None),
            ("DROIT", "Master", 2023, 1, 90.0, 2500.0, 10.0, 500.0),
            ("DROIT", "Licence Pro", 2023, 1, 80.0, 1800.0, None, None),
            ("PHYS-CHIM", "Licence Pro", 2023, 1, None, 1600.0, None, None),
        ]
    ),
    "survey_horizon_gain": ExpectedResult([("DROIT", "Master", 1, 5.0, 300.0)]),
    "resolve_or_create": ExpectedResult(
        [
            ("Université de Valmer", "stored", VALMER, "Université de Valmer", VALMER),
            ("Institut Est et Sud", "created", NEW, "Institut Est et Sud", "I0000001"),
            ("Institut Est", "absorbed", NEW, "Institut Est et Sud", "I0000001"),
        ]
    ),
    "merge_survey_programmes": ExpectedResult(
        [(NEW, "Biophysique", 6, "Master", "PHYS-CHIM", True)], where="is_new"
    ),
    "refresh_salary_by_field": ExpectedResult(
        [
            ("Autre", 3000.0, 60.0),
            ("Droit", 1767.0, 76.7),
            ("Physique-Chimie", 1600.0, None),
        ],
        "field avg_median_salary avg_employment_rate",
        ordered=True,
    ),
    "load_restart": ExpectedResult(
        [("stopped", "programme", 5, 0), ("stopped", "admission", 6, 53)]
        + [("stopped", "outcome", 6, 200)]
        + [
            (phase, *table_stats)
            for phase in ("resumed", "repeated")
            for table_stats in (
                ("programme", 7, 0),
                ("admission", 7, 57),
                ("outcome", 7, 210),
            )
        ],
        where="table_name IN ('programme', 'admission', 'outcome')",
    ),
}

# Map each job that writes tables to its output path setting and expected row count per table.
EXPECTED_WRITES = {
    "report_overview": ("output", {"overview": 9}),
    "report_filter_options": ("output", {"filter_option": 8}),
    "export_outcome_mart": ("output", {"outcome_mart": 5}),
    "export_programme_guide": ("output", {"programme_guide": 6}),
    "validate_surveys": ("output", {"survey_valid": 4, "survey_invalid": 1}),
    "refresh_salary_by_field": ("output", {"salary_by_field": 3}),
    "resolve_or_create": ("warehouse", {"institution": 4, "programme": 5}),
    "merge_survey_programmes": (
        "warehouse",
        {"institution": 4, "programme": 6, "outcome": 6},
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("example"), **INPUT_TABLES)


@pytest.fixture(scope="module")
def results(spark, folder):
    """Return a future for each query's rows. Queries run concurrently as each uses one core."""

    def run_query(name):
        settings = (
            {EXPECTED_WRITES[name][0]: f"{folder}/{name}"}
            if name in EXPECTED_WRITES
            else {}
        )
        result_df = QUERIES[name](spark, folder, **settings).filter(
            EXPECTED_RESULTS[name].where
        )
        return collect_rows(result_df.select(EXPECTED_RESULTS[name].columns.split()))

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name) for name in reversed(EXPECTED_RESULTS)
        }


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(
        results[name].result(),
        EXPECTED_RESULTS[name].rows,
        EXPECTED_RESULTS[name].ordered,
    )


@pytest.mark.parametrize("name", EXPECTED_WRITES)
def test_job_writes_tables_with_expected_row_counts(spark, folder, results, name):
    results[name].result()
    output_tables, (_, expected_counts) = (
        open_tables(spark, f"{folder}/{name}"),
        EXPECTED_WRITES[name],
    )
    assert {
        table: output_tables[table].count() for table in expected_counts
    } == expected_counts
