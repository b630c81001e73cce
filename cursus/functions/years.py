"""Matching years to campaigns."""

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def nearest_year(year: Column, candidate_years: Iterable[int]) -> Column:
    """Return the candidate nearest to ``year``, or null if there are no candidates.

    Ties go to the earlier year. The list is short, so this as-of match uses a few midpoint
    comparisons instead of a join.
    """
    years = sorted(candidate_years)
    nearest = F.when(year.isNotNull(), F.lit(years[0] if years else None).cast("int"))
    for earlier, later in pairwise(years):
        nearest = F.when(year > (earlier + later) // 2, later).otherwise(nearest)
    return nearest
