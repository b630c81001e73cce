"""Impute salaries that are missing from survey results."""

import logging

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.functions.numbers import clamp
from cursus.learning.cross_fitting import DEFAULT_FOLDS, Predictor, cross_fit
from cursus.model.tables import OUTCOME
from cursus.plans.snowflake import with_dimensions
from cursus.runtime.scratch import materialize_with_metrics
from cursus.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

CATEGORICAL_FEATURES = ["field_id", "level", "year", "kind"]
RATE_FEATURES = ["employment_rate", "pct_managerial", "pct_full_time"]
N_HASH_FEATURES = 256
RIDGE_PENALTY = 1e-3


def estimate_median_salary(
    spark: SparkSession, source: Source, *, folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Return the reported and estimated median salary for every survey fact row.

    The model is a ridge regression of log salary on field, level, year, institution kind and the
    other survey metrics. Predictions are out-of-fold, grouped by programme, so a programme's own
    salaries never leak into its estimates. The held-out mean absolute error is logged.
    """
    tables = open_tables(spark, source)
    rate_columns = {name: F.zeroifnull(name).cast("double") for name in RATE_FEATURES}
    rate_columns |= {f"lacks_{name}": F.isnull(name) for name in RATE_FEATURES}
    facts_df = with_dimensions(tables["outcome"], tables, institution=True).withColumns(
        rate_columns
    )
    hasher = FeatureHasher(
        inputCols=CATEGORICAL_FEATURES,
        categoricalCols=CATEGORICAL_FEATURES,
        outputCol="hashed",
        numFeatures=N_HASH_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=["hashed", *rate_columns], outputCol="features"
    )
    features_df = assembler.transform(hasher.transform(facts_df))
    predictions_df = cross_fit(
        features_df.select("programme_id", "year", "median_salary", "features"),
        _train,
        target="median_salary",
        group="programme_id",
        predictions="estimated_salary double",
        folds=folds,
    )
    result_df, metrics = materialize_with_metrics(
        predictions_df.select(
            "programme_id", "year", "median_salary", "estimated_salary"
        ),
        error=F.avg(F.abs(F.col("estimated_salary") - F.col("median_salary"))),
        n_held_out=F.count("median_salary"),
    )
    log.info(
        "mean absolute error %(error)s EUR on %(n_held_out)s held-out facts", metrics
    )
    return result_df


def _train(examples: DataFrame) -> Predictor:
    regression = LinearRegression(regParam=RIDGE_PENALTY, solver="normal")
    model = regression.fit(examples.withColumn("label", F.log("median_salary")))
    estimate = clamp(F.round(F.exp("prediction"), 2), *OUTCOME["median_salary"].bounds)
    return lambda df: model.transform(df).withColumn("estimated_salary", estimate)
