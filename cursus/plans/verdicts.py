"""Validation and quarantine helpers shared by the admissions and survey feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cursus.model.feeds import Feed

VERDICTS = ("filtered", "bad_year", "rejected", "accepted")


def verdict_counts() -> list[Column]:
    """Return an ``n_<verdict>`` count aggregate for each validation verdict."""
    return [
        F.count_if(F.col("verdict") == verdict).alias(f"n_{verdict}")
        for verdict in VERDICTS
    ]


def source_name(feed: Feed) -> Column:
    """Return a row's source file label, such as ``admissions_2023`` or ``survey_master``."""
    return F.concat_ws("_", F.lit(feed.name), feed.tag).alias("source")


def is_quarantined() -> Column:
    """Return a predicate for rows that failed validation and were not filtered out."""
    return F.isnotnull("reasons") & (F.col("verdict") != "filtered")


def get_quarantined_rows(triaged_df: DataFrame, *id_columns: Column | str) -> DataFrame:
    """Return the ``id_columns``, failure ``reasons`` and raw cells of quarantined rows."""
    return triaged_df.filter(is_quarantined()).select(*id_columns, "reasons", "cells.*")
