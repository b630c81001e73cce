"""Mean aggregations with exact rounding.

``round(avg(x))`` rounds twice, since ``avg`` already uses a limited decimal scale or floating
point. Here a mean is stored as a fraction, ``struct(total, n)``, and divided only once, for output.
Fractions are also mergeable, so each level of a report can be rolled up from the level below.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUM_TYPE = "decimal(21,2)"


def rate_sum(percentage_col: str) -> Column:
    """Sum a percentage column exactly. The 64-bit accumulator supports 10^14 rows."""
    return F.sum(F.col(percentage_col).cast("decimal(8,2)"))


def rate_mean(percentage_col: str) -> Column:
    """Aggregate a percentage column into its mean, as a fraction."""
    return fraction(rate_sum(percentage_col), F.count(percentage_col))


def integer_mean(measure_col: str) -> Column:
    """Aggregate an integer column into its mean, as a fraction."""
    return fraction(F.sum(measure_col), F.count(measure_col))


def merge_means(mean_col: str) -> Column:
    """Aggregate partial means into an overall mean by summing their totals and counts."""
    return fraction(F.sum(f"{mean_col}.total"), F.sum(f"{mean_col}.n"))


def weighted_mean(measure_col: str, weight_col: str) -> Column:
    """Compute the weighted mean over rows where both columns are non-null.

    Returns null if there are no such rows or their total weight is zero.
    """
    total = F.sum(F.col(measure_col).cast("double") * F.col(weight_col))
    return F.try_divide(
        total, F.sum(F.when(F.col(measure_col).isNotNull(), F.col(weight_col)))
    )


def fraction(total: Column, n: Column) -> Column:
    """Build the ``struct(total, n)`` representing the mean of ``n`` values summing to ``total``."""
    return F.struct(total.cast(_SUM_TYPE).alias("total"), n.alias("n"))


def mean_to_double(mean: Column) -> Column:
    """Convert a fraction to a double. Equivalent fractions produce identical doubles."""
    return F.try_divide((mean["total"] * 100).cast("double"), mean["n"] * 100)


def round_mean(mean: Column, places: int) -> Column:
    """Round a fraction half away from zero. Returns null if its count is zero."""
    return _round_ratio(mean["total"], mean["n"], places)


def round_mean_difference(mean: Column, baseline: Column, places: int) -> Column:
    """Subtract ``baseline`` from ``mean``, then round. Returns null if either count is zero."""
    n, baseline_n = (operand["n"].cast("decimal(15,0)") for operand in (mean, baseline))
    return _round_ratio(
        mean["total"] * baseline_n - baseline["total"] * n, n * baseline_n, places
    )


def _round_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    # Rounding half away from zero needs only one extra digit, so the rest can be truncated.
    scale = 10 ** (places + 1)
    quotient = F.call_function(
        "div", numerator * scale, F.when(denominator > 0, denominator)
    )
    return F.round(quotient, -1) / scale
