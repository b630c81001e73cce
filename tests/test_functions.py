"""Unit tests for column functions and row-level rules, using hand-picked inputs."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cursus.functions import means, numbers, text
from cursus.functions.scores import employment_score
from cursus.functions.years import nearest_year
from cursus.model import rules
from cursus.model.tables import ADMISSION
from cursus.operators.constraints import cast_and_validate_measures
from cursus.operators.projection import classify
from cursus.sources.tables import create_literal_table
from tests.support.compare import collect_rows
from tests.support.samples import COMBINING_ACUTE, NO_BREAK_SPACE


def assert_maps(spark, column_fn, cases, data_type="string"):
    df = create_literal_table(spark, ([value] for value in cases), f"given {data_type}")
    assert dict(collect_rows(df.select("given", column_fn(F.col("given"))))) == cases


def test_parses_plain_numbers(spark):
    valid = {
        "75.0": 75.0,
        "+40": 40.0,
        ".5": 0.5,
        "60.": 60.0,
        "5E1": 50.0,
        "\t7 ": 7.0,
    }
    invalid = (
        "12,5",
        "1 970",
        "1d",
        "inf",
        "NaN",
        "0x1F",
        "-",
        "",
        "1e400",
        f"7{NO_BREAK_SPACE}",
        None,
    )
    assert_maps(spark, numbers.number, valid | dict.fromkeys(invalid))


def test_parses_french_formatted_numbers(spark):
    valid = {
        "93": 93.0,
        "12,5": 12.5,
        "1 970": 1970.0,
        f"{NO_BREAK_SPACE}2,1e3": 2100.0,
    }
    invalid = ("ns", "nd", "", "-", "1.850,50", f"1{NO_BREAK_SPACE}970", None)
    cases = valid | dict.fromkeys(invalid)
    assert_maps(
        spark, lambda column: numbers.number(numbers.from_french(column)), cases
    )


def test_parse_decimal_rounds_without_floating_point_error(spark):
    cases = {
        "41.005": Decimal("41.01"),
        "100.00499999999999999": Decimal("100.00"),
        "-0.005": Decimal("-0.01"),
        "1e-999999999": Decimal(0),
        "0e999999999": Decimal(0),
        "1e300": Decimal(10**12),
        "1e999": None,
    }
    assert_maps(spark, lambda column: numbers.parse_decimal(column, 2), cases)


def test_bounds_apply_after_rounding(spark):
    rows = [
        ("0", "50"),
        (None, "100.004"),
        ("1", "100.005"),
        ("0.4", "1000"),
        ("ns", "-0.004"),
    ]
    df = create_literal_table(spark, rows, "capacity string, access_rate string")
    assert collect_rows(
        cast_and_validate_measures(
            df, [ADMISSION["capacity"], ADMISSION["access_rate"]]
        )
    ) == [
        (None, 50, "capacity"),
        (None, 100, None),
        (1, None, "access_rate"),
        (None, None, "access_rate,capacity"),
        (None, 0, None),
    ]


def test_tidy_trims_whitespace_and_converts_missing_values_to_null(spark):
    cases = {
        f"{NO_BREAK_SPACE}\ta b\n": "a b",
        " nan ": None,
        "NaN": "NaN",
        " ": None,
        "été": "été",
    }
    assert_maps(
        spark, text.tidy, cases | {f"a{char}": "a" for char in text.WHITE_SPACE}
    )


def test_validates_institution_code_format(spark):
    invalid = ("INVALIDE", "0781944p", "0781944P\n", "781944P", None)
    assert_maps(
        spark,
        text.is_institution_code,
        {"0781944P": True} | dict.fromkeys(invalid, False),
    )


def test_tokenisation_ignores_case_and_accents(spark):
    assert_maps(
        spark,
        text.words,
        {f"L'ÉCO-Sante{COMBINING_ACUTE} 2": ["l", "eco", "sante", "2"], "": []},
    )


@pytest.mark.parametrize(
    ("choices", "cases"),
    [
        ([2021, 2022, 2023], {2010: 2021, 2022: 2022, 2030: 2023, None: None}),
        ([2023, 2021, 2028], {2022: 2021, 2025: 2023, 2026: 2028}),
        ([], {2022: None}),
    ],
)
def test_nearest_year_prefers_earlier_year_on_tie(spark, choices, cases):
    assert_maps(spark, lambda year: nearest_year(year, choices), cases, "int")


@pytest.mark.parametrize(
    ("keyword_rules", "cases"),
    [
        (
            rules.INSTITUTION_KIND,
            {
                ("Université de Valmer", None): "Université",
                ("IUT de l'université", "BTS"): "IUT",
                (None, "Distribution"): "IUT",
                ("Lycée Prépa", None): "Autre",
                ("LYCEE PREPA", None): "CPGE",
            },
        ),
        (
            rules.TRACK_LEVEL,
            {
                ("Licence - Chimie",): "Licence",
                ("Licence professionnelle",): "Licence Pro",
                ("Master après licence",): "Master",
                ("BTS Distribution",): "BUT",
                (None,): "Autre",
            },
        ),
        (
            rules.TRACK_FIELD,
            {("Droit informatique",): "INFO", ("DROIT",): "DROIT", ("Bio",): "AUTRE"},
        ),
        (
            rules.DISCIPLINE_FIELD,
            {("Économie",): "AUTRE", ("1er degré",): "ECO-GEST", ("Bio",): "BIO"},
        ),
        (
            rules.KeywordRules((("yes", {"note": ("A.b",)}),), default="no"),
            {("xa.B",): "yes", ("axb",): "no"},
        ),
    ],
)
def test_classify_uses_first_matching_rule(spark, keyword_rules, cases):
    schema = ", ".join(f"{name} string" for name in keyword_rules.columns)
    df = create_literal_table(spark, cases, schema)
    assert {
        row[:-1]: row[-1] for row in collect_rows(classify(df, result=keyword_rules))
    } == cases


def test_score_caps_salary_and_treats_null_as_zero(spark):
    rows = [(90, 2000, 80), (90, 3000, None), (None, None, None), (100, 2**31 - 1, 100)]
    schema = (
        "employment_rate decimal(5,2), median_salary int, pct_managerial decimal(5,2)"
    )
    scores_df = create_literal_table(spark, rows, schema).select(employment_score())
    assert collect_rows(scores_df) == [(84.0,), (66.0,), (0.0,), (100.0,)]


def test_means_avoid_double_rounding(spark):
    def mean(total, n):
        return means.fraction(F.lit(Decimal(total)), F.lit(n).cast("bigint"))

    result_df = spark.range(1).select(
        means.round_mean(mean("499999999999.99", 10**13), 1),
        means.round_mean(mean("0.10", 2), 1),
        means.round_mean_difference(mean("80.06", 1), mean("80.04", 1), 1),
        means.round_mean_difference(mean("1.00", 3), mean("1.15", 3), 1),
        means.round_mean(mean("0", 0), 1),
    )
    assert collect_rows(result_df) == [(0.0, 0.1, 0.0, -0.1, None)]
