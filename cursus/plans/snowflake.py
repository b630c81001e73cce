"""Join fact tables to the dimensions of the snowflake schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cursus.operators.joins import fits_broadcast, lookup
from cursus.sources.tables import Tables


def programmes(
    tables: Tables,
    *,
    institution: bool = False,
    field: bool = False,
    field_optional: bool = False,
) -> DataFrame:
    """Return programmes, optionally joined to the institution and study field dimensions.

    The study field's label and code are aliased to ``field`` and ``field_code``. The field join
    drops programmes without a match unless ``field_optional`` is set.
    """
    return _join_parent_dimensions(
        tables["programme"], tables, institution, field, field_optional
    )


def with_dimensions(
    facts: DataFrame,
    tables: Tables,
    *,
    institution: bool = False,
    field: bool = False,
    field_optional: bool = False,
) -> DataFrame:
    """Enrich facts with the dimension columns from :func:`programmes`.

    Small dimensions are broadcast-joined to the facts one at a time. Large dimensions are joined
    to each other first, which confines key skew to those joins. The facts are then shuffled once
    on ``programme_id``, which has at most one fact row per year.
    """
    programme_df = tables["programme"]
    join_flags = (institution, field, field_optional)
    if fits_broadcast(programme_df):
        joined_df = facts.join(F.broadcast(programme_df), "programme_id")
        return _join_parent_dimensions(joined_df, tables, *join_flags)
    return facts.join(
        _join_parent_dimensions(programme_df, tables, *join_flags), "programme_id"
    )


def _join_parent_dimensions(
    df: DataFrame, tables: Tables, institution: bool, field: bool, field_optional: bool
) -> DataFrame:
    if field:
        fields_df = tables["study_field"].select(
            "field_id",
            F.col("code").alias("field_code"),
            F.col("label").alias("field"),
            "sector",
        )
        join_type = "left" if field_optional else "inner"
        df = lookup(df, fields_df, "field_id", join_type, spread="programme_id")
    if institution:
        df = lookup(df, tables["institution"], "institution_id", spread="programme_id")
    return df
