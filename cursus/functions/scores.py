"""Composite employment score for survey facts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Component weights, and the monthly salary at which the salary component is capped at 100.
EMPLOYMENT_WEIGHT = Decimal("0.4")
SALARY_WEIGHT = Decimal("0.3")
MANAGERIAL_WEIGHT = Decimal("0.3")
MAX_SCORE_SALARY = 2500


def employment_score(
    employment_rate: str = "employment_rate",
    median_salary: str = "median_salary",
    pct_managerial: str = "pct_managerial",
) -> Column:
    """Compute a score from 0 to 100, rounded exactly to one decimal place. Nulls count as zero."""
    capped_salary = F.least(F.zeroifnull(median_salary), F.lit(MAX_SCORE_SALARY))
    score = (
        F.zeroifnull(employment_rate) * EMPLOYMENT_WEIGHT
        + capped_salary * (SALARY_WEIGHT * 100 / MAX_SCORE_SALARY)
        + F.zeroifnull(pct_managerial) * MANAGERIAL_WEIGHT
    )
    return F.round(score, 1).cast("double")
