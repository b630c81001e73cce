"""Access rate forecasting from earlier campaigns using empirical Bayes shrinkage.

A rate is modelled as the sum of a shared yearly drift, a baseline for its level and field, an
institution effect, a programme effect, and noise. Each effect is the mean residual after the
preceding components, shrunk towards zero more strongly for smaller samples. Forecasts therefore
rely mostly on a programme's own history, or on its peers if it is new. Only aggregates are needed.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.functions.numbers import clamp
from cursus.model.tables import ADMISSION, DEFAULT_REPORT_YEAR
from cursus.operators.joins import lookup
from cursus.plans.snowflake import with_dimensions
from cursus.runtime.scratch import materialize, materialize_with_metrics
from cursus.sources.tables import Source, Tables, open_tables

log = logging.getLogger(__name__)

# A group's effect is shrunk by half when it is estimated from this many programmes.
PEER_SHRINKAGE_STRENGTH = 3


def forecast_access_rate(
    spark: SparkSession, source: Source, *, year: int = DEFAULT_REPORT_YEAR
) -> DataFrame:
    """Return the forecast and actual access rate of every programme offered in ``year``.

    The forecast uses only rates from earlier years. Its RMSE is logged alongside that of a naive
    baseline that carries each programme's latest rate forward.
    """
    history_df, global_stats = materialize_with_metrics(
        _aggregate_rate_history(open_tables(spark, source), year),
        mean=F.try_divide(F.sum(F.col("past_rate") * F.col("n_past")), F.sum("n_past")),
        drift=F.try_divide(F.sum("rate_by_age"), F.sum("age_spread")),
        noise=F.try_divide(F.sum("rate_spread"), F.sum(F.nullifzero("n_past") - 1)),
        variety=F.var_pop("past_rate"),
    )
    mean = F.lit(global_stats["mean"]).cast("double")
    drift = global_stats["drift"] or 0.0
    df = history_df.withColumns(
        {"own_rate": F.col("past_rate") - drift * F.col("mean_age"), "forecast": mean}
    )
    for group_cols in (["level", "field_id"], ["institution_id"]):
        df = _add_peer_effect(df, group_cols)

    # A higher ratio of within- to between-programme variance gives own history less weight.
    variance_ratio = (global_stats["noise"] or 0.0) / (global_stats["variety"] or 1.0)
    history_weight = F.try_divide("n_past", F.col("n_past") + variance_ratio)
    forecast = F.col("forecast") + F.zeroifnull(
        history_weight * (F.col("own_rate") - F.col("forecast"))
    )
    result, errors = materialize_with_metrics(
        df.filter("is_offered").select(
            "programme_id",
            "actual_rate",
            clamp(F.round(forecast, 2), *ADMISSION["access_rate"].bounds).alias(
                "predicted_rate"
            ),
            F.coalesce("latest_rate", mean).alias("baseline_rate"),
        ),
        model=_root_mean_squared_error("predicted_rate"),
        baseline=_root_mean_squared_error("baseline_rate"),
    )
    log.info(
        "root mean squared error: model %(model)s, latest rate %(baseline)s", errors
    )
    return result.drop("baseline_rate")


def _aggregate_rate_history(tables: Tables, year: int) -> DataFrame:
    """Return one row per programme with summary statistics of its rates before ``year``."""
    rate = F.col("access_rate").cast("double")
    is_target_year = F.col("year") == year
    past_rate = F.when(F.col("year") < year, rate)
    age = F.when(past_rate.isNotNull(), year - F.col("year"))
    summaries = (
        tables["admission"]
        .filter(F.col("year") <= year)
        .groupBy("programme_id")
        .agg(
            F.bool_or(is_target_year).alias("is_offered"),
            F.max(F.when(is_target_year, rate)).alias("actual_rate"),
            F.count(past_rate).alias("n_past"),
            F.avg(past_rate).alias("past_rate"),
            F.min_by(past_rate, age).alias("latest_rate"),
            F.avg(age).alias("mean_age"),
            F.regr_sxy(past_rate, age).alias("rate_by_age"),
            F.regr_sxx(past_rate, age).alias("age_spread"),
            F.regr_syy(past_rate, age).alias("rate_spread"),
        )
    )
    # Programmes with a null field form their own peer group.
    return with_dimensions(summaries, tables).drop("label").fillna({"field_id": -1})


def _add_peer_effect(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    residual = F.col("own_rate") - F.col("forecast")
    effect = F.sum(residual) / (F.count(residual) + PEER_SHRINKAGE_STRENGTH)
    effects = materialize(df.groupBy(*group_cols).agg(effect.alias("effect")))
    return (
        lookup(df, effects, group_cols, "left", spread="programme_id")
        .withColumn("forecast", F.col("forecast") + F.zeroifnull("effect"))
        .drop("effect")
    )


def _root_mean_squared_error(column: str) -> Column:
    return F.sqrt(F.avg(F.pow(F.col(column) - F.col("actual_rate"), 2)))
