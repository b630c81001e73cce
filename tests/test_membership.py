"""Tests for bitmap membership checks and checksum-based group comparison."""

from pyspark.sql import functions as F

from cursus.functions.text import institution_code_to_ordinal
from cursus.operators.membership import find_equal_groups, add_membership_flag
from cursus.sources.tables import create_literal_table
from tests.support.compare import collect_rows


def test_membership_flag_matches_stored_codes_exactly(spark):
    numbers = (0, 1, 1260, 1261, 5_000_000, 9_999_999)
    codes = [
        f"{number:07d}{chr(letter)}" for number in numbers for letter in range(65, 91)
    ]
    stored_codes = [code for code in codes[::5] if not code.startswith("5")]
    df, members_df = (
        create_literal_table(spark, zip(values), "code string")
        for values in (codes, stored_codes * 2)
    )
    flagged_df = add_membership_flag(
        df, members_df, institution_code_to_ordinal(F.col("code")), "is_stored"
    )
    assert sorted(collect_rows(flagged_df)) == [
        (code, code in stored_codes) for code in codes
    ]


def test_group_equality_requires_same_rows_and_duplicate_counts(spark):
    left_rows = [
        (1, "a", "b"),
        (1, "c", None),
        (2, "a", None),
        (3, "a", "b"),
        (4, "a", "b"),
    ]
    right_rows = [
        (1, "c", None),
        (1, "a", "b"),
        (2, None, "a"),
        *[(3, "a", "b")] * 3,
        (5, "a", "b"),
    ]
    tables = (
        create_literal_table(spark, rows, "kind int, x string, y string")
        for rows in (left_rows, right_rows)
    )
    assert find_equal_groups(*tables, "kind") == {1}
