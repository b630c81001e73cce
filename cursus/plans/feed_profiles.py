"""Exact profiles of the two large feeds, and cheaper sketch-based approximations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.model.feeds import ADMISSIONS, FEEDS, Feed
from cursus.model.tables import LABEL_PLACEHOLDER
from cursus.operators.projection import union_by_name
from cursus.operators.quantiles import QUARTILES, describe
from cursus.plans import admission_rows
from cursus.plans.verdicts import source_name
from cursus.sources.tables import Source, open_tables

NO_EXAMPLE = "N/A"

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# Limits the rank error to 0.1%.
QUANTILE_ACCURACY = 1000
# Keeps the count error below 0.1% of the total row count.
FREQUENT_VALUES_TRACKED = 4000


def profile_feed_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return missing and distinct counts, maximum length and an example per raw feed column."""
    tables = open_tables(spark, source)
    return union_by_name(_column_profile(tables[feed.table], feed) for feed in FEEDS)


def profile_feed_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact statistics per admission measure and file year, to spot bad values early."""
    histogram = (
        admission_rows.clean(open_tables(spark, source)[ADMISSIONS.table])
        .unpivot("file_year", list(ADMISSIONS.measures), "measure", "value")
        .groupBy("file_year", "measure", "value")
        .agg(F.count("*").alias("weight"))
    )
    return describe(histogram, ["file_year", "measure"])


def approx_measure_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate admission measure quartiles per file year in one pass, using fixed-size sketches."""
    probabilities = list(QUARTILES.values())
    sketches = (
        F.struct(
            F.count(measure).alias("n_values"),
            F.percentile_approx(measure, probabilities, QUANTILE_ACCURACY).alias(
                "quartiles"
            ),
        ).alias(measure)
        for measure in ADMISSIONS.measures
    )
    return (
        admission_rows.clean(open_tables(spark, source)[ADMISSIONS.table])
        .groupBy("file_year")
        .agg(*sketches)
        .unpivot("file_year", list(ADMISSIONS.measures), "measure", "sketch")
        .select(
            "file_year",
            "measure",
            "sketch.n_values",
            *(
                F.col("sketch.quartiles")[i].alias(name)
                for i, name in enumerate(QUARTILES)
            ),
        )
    )


def approx_distinct_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct institutions and programmes per academy, by file year and overall.

    The feed is read once; the overall estimate comes from merging the yearly sketches.
    """
    admissions = open_tables(spark, source)[ADMISSIONS.table]
    yearly_sketches = (
        admission_rows.add_feed_key(admission_rows.kept(admissions))
        .groupBy(
            F.coalesce("academy", F.lit(LABEL_PLACEHOLDER)).alias("academy"),
            "file_year",
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("code", HLL_PRECISION).alias("institutions"),
            F.hll_sketch_agg(F.xxhash64("code", "label"), HLL_PRECISION).alias(
                "programmes"
            ),
        )
    )
    periods = F.array(F.col("file_year").cast("string"), F.lit("all"))
    return (
        yearly_sketches.withColumn("period", F.explode(periods))
        .groupBy("academy", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("institutions")).alias(
                "n_institutions"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("programmes")).alias("n_programmes"),
        )
    )


def approx_frequent_values(spark: SparkSession, source: Source) -> DataFrame:
    """Find hot keys: raw values that occur in about 1% or more of the admission feed's rows.

    Each task keeps one fixed-size sketch per column, so raw values are not shuffled. The
    threshold is 0.75% to allow for sketch error in either direction.
    """
    columns = ["code", "name", "academy", "track", "label"]
    min_share = 0.0075
    # Upper bound on how many values can reach the threshold; null may take one of the slots.
    k = int(1 / min_share) + 2

    def approx_top_k(column: str) -> Column:
        limits = (F.lit(k), F.lit(FREQUENT_VALUES_TRACKED))
        return F.call_function("approx_top_k", column, *limits).alias(column)

    return (
        open_tables(spark, source)[ADMISSIONS.table]
        .agg(F.count("*").alias("total"), *map(approx_top_k, columns))
        .unpivot("total", columns, "column_name", "commonest")
        .select("total", "column_name", F.inline("commonest").alias("value", "n_rows"))
        .filter(F.isnotnull("value") & (F.col("n_rows") >= F.col("total") * min_share))
        .drop("total")
    )


def _column_profile(df: DataFrame, feed: Feed) -> DataFrame:
    columns = list(feed.positions)
    is_non_empty = F.zeroifnull(F.octet_length("value")) > 0
    first_value = F.min_by("value", F.when(is_non_empty, F.col("first_row")))
    return (
        df.select(
            feed.tag, "row_id", F.posexplode(F.array(*columns)).alias("column", "value")
        )
        .groupBy(feed.tag, "column", "value")
        .agg(F.count("*").alias("n"), F.min("row_id").alias("first_row"))
        .groupBy(
            source_name(feed), F.get(F.lit(columns), "column").alias("column_name")
        )
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(is_non_empty, 0).otherwise(F.col("n"))).alias("n_missing"),
            F.count_if(is_non_empty).alias("n_distinct"),
            F.zeroifnull(F.max(F.length("value"))).alias("max_length"),
            F.coalesce(first_value, F.lit(NO_EXAMPLE)).alias("example"),
        )
    )
