"""Study field classification from programme labels."""

import logging

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.functions.text import words
from cursus.learning.cross_fitting import DEFAULT_FOLDS, Predictor, cross_fit
from cursus.plans.snowflake import programmes
from cursus.runtime.scratch import materialize_with_metrics
from cursus.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

# Feature hashing bounds the model size regardless of vocabulary size.
N_TERM_FEATURES = 2**14


def predict_programme_field(
    spark: SparkSession, source: Source, *, folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Predict each programme's study field from the unigrams and bigrams in its label.

    The model is complement naive Bayes, which is robust to class imbalance. Predictions are
    out-of-fold, so a high-confidence prediction that differs from the stored field is worth
    reviewing. The held-out accuracy is logged.
    """
    df = programmes(open_tables(spark, source), field=True, field_optional=True).select(
        "programme_id",
        F.col("field_code").alias("stored_code"),
        words("label").alias("words"),
    )
    df = NGram(n=2, inputCol="words", outputCol="pairs").transform(df)
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=N_TERM_FEATURES, binary=True
    )
    features_df = hasher.transform(df.withColumn("terms", F.concat("words", "pairs")))
    predictions_df = cross_fit(
        features_df.select("programme_id", "stored_code", "features"),
        _train,
        target="stored_code",
        group="programme_id",
        predictions="predicted_code string, confidence double",
        folds=folds,
    )
    result, metrics = materialize_with_metrics(
        predictions_df.select(
            "programme_id", "stored_code", "predicted_code", "confidence"
        ),
        accuracy=F.avg((F.col("stored_code") == F.col("predicted_code")).cast("int")),
        n_held_out=F.count("stored_code"),
    )
    log.info(
        "field accuracy %(accuracy)s on %(n_held_out)s held-out programmes", metrics
    )
    return result


def _train(examples: DataFrame) -> Predictor:
    # Safe to collect to the driver: at most one entry per study field.
    codes = F.lit(examples.agg(F.sort_array(F.collect_set("stored_code"))).first()[0])
    training_df = examples.withColumn(
        "label", F.array_position(codes, F.col("stored_code")) - 1
    )
    model = NaiveBayes(modelType="complement").fit(training_df)
    return lambda df: model.transform(df).withColumns(
        {
            "predicted_code": F.get(codes, F.col("prediction").cast("int")),
            "confidence": F.array_max(vector_to_array(F.col("probability"))),
        }
    )
