"""Helpers for comparing results against SQL or pure Python reference implementations."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb

from cursus.specifications import specification


def collect_rows(df):
    """Collect a DataFrame as a list of tuples."""
    return [tuple(row) for row in df.collect()]


def physical_plan(df, mode="formatted"):
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def assert_same_rows(actual, expected, ordered=False):
    """Assert that rows match within floating-point tolerance, ignoring order unless ``ordered``."""
    actual = list(map(tuple, actual))
    expected = list(map(tuple, expected))
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def run_specification(name, folder):
    """Run the named SQL specification in DuckDB on a folder's tables and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(specification(name)).to_arrow_table()


def assert_matches_specification(df, name, folder):
    """Assert that schema and rows match the SQL specification, including row order if specified."""
    expected = run_specification(name, folder)
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    last_line = specification(name).strip().splitlines()[-1]
    assert_same_rows(
        (row.values() for row in actual.to_pylist()),
        (row.values() for row in expected.to_pylist()),
        ordered=last_line.startswith(("ORDER BY", "LIMIT")),
    )


def trigram_similarity(left_text, right_text):
    """Return the Jaccard similarity of two strings' character trigram sets."""
    left, right = (
        {text[i : i + 3] for i in range(len(text) - 2)}
        for text in (left_text, right_text)
    )
    return len(left & right) / len(left | right) if left and right else 0.0


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _values_equal(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
