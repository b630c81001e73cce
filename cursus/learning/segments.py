"""Cluster programmes by selectivity and admitted student profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.functions.means import rate_mean, round_mean
from cursus.model.tables import DEFAULT_REPORT_YEAR
from cursus.sources.store import Store
from cursus.sources.tables import Source, open_tables

MEASURES = ["access_rate", "pct_honours", "pct_scholarship", "pct_women"]
_STDDEV_EPSILON = 1e-9


def segment_programmes(
    spark: SparkSession,
    source: Source,
    *,
    year: int = DEFAULT_REPORT_YEAR,
    segments: int = 6,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Assign a segment to each programme with all four measures, using k-means on z-scores.

    Segment 0 is the most selective. Sizes and mean measures are published as ``segment_profile``.
    """
    facts_df = open_tables(spark, source)["admission"].filter(F.col("year") == year)
    facts_df = facts_df.select("programme_id", *MEASURES).dropna()
    z_scores = _standardise_measures(facts_df)
    if z_scores:
        features_df = facts_df.withColumn(
            "features", array_to_vector(F.array(*z_scores))
        )
        model = KMeans(k=segments, seed=seed, maxIter=50, tol=0.01).fit(features_df)
        access_rates = [centroid[0] for centroid in model.clusterCenters()]
        cluster_order = sorted(range(len(access_rates)), key=access_rates.__getitem__)
        segment = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
        segmented_df = model.transform(features_df).withColumn(
            "segment", segment.cast("int")
        )
    else:
        segmented_df = facts_df.withColumn("segment", F.lit(0))
    profile_df = segmented_df.groupBy("segment").agg(
        F.count("*").alias("n_programmes"),
        *(
            round_mean(rate_mean(measure), 2).alias(f"avg_{measure}")
            for measure in MEASURES
        ),
    )
    Store(spark, output).publish({"segment_profile": profile_df})
    return segmented_df.select("programme_id", "segment")


def _standardise_measures(facts_df: DataFrame) -> list[Column]:
    """Return z-score columns, skipping constant measures because they cannot separate clusters."""
    columns = [F.col(measure).cast("double") for measure in MEASURES]
    stats = facts_df.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in columns)
    ).first()
    return [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(columns, stats, strict=True)
        if (stddev or 0) > _STDDEV_EPSILON
    ]
