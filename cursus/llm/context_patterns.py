"""Bootstrap lexical patterns from seed entities, based on Snowball (Agichtein and Gravano, 2000).

A pattern is the unigram or bigram immediately before a mention. Patterns and the instances they
extract form a bipartite graph. Pattern confidence and instance reliability are computed
iteratively from each other, and only seed instances have a fixed reliability of 1.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cursus.llm.frames import split_by_bloom_filter
from cursus.operators.joins import lookup
from cursus.runtime.scratch import materialize, materialize_with_metrics

_WORD = r"[\p{L}\p{M}\p{N}]+"
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class BootstrapConfig:
    """Pattern acceptance thresholds and the maximum number of bootstrap ``iterations``.

    A pattern needs at least ``min_support`` distinct known instances and a mean reliability of
    ``min_confidence`` across all instances it extracts. At least a fraction ``min_specificity``
    of its occurrences in the corpus must precede a mention. This excludes stop words such as
    "the", which precede many seeds only because they are frequent.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    min_specificity: float = 0.1
    iterations: int = 4


def extract_preceding_patterns(context: Column) -> Column:
    """Return the unigram and bigram patterns at the end of ``context``."""
    last, second_last = (
        F.try_element_at(_extract_words(context), F.lit(index)) for index in (-1, -2)
    )
    return F.array_compact(_build_patterns(second_last, last))


def learn_reliable_patterns(
    mentions_df: DataFrame, texts_df: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Learn ``(pattern, confidence)`` rows from the mentions and the full text corpus.

    ``mentions_df`` must have the columns ``(instance, is_seed, patterns, n_copies)``.
    """
    edges_df = materialize(
        mentions_df.withColumn("pattern", F.explode("patterns"))
        .groupBy("pattern", "instance")
        .agg(
            F.bool_or("is_seed").alias("is_seed"), F.sum("n_copies").alias("n_mentions")
        )
    )
    candidates_df = materialize(_filter_specific_patterns(edges_df, texts_df, config))
    edges_df = materialize(
        lookup(edges_df, candidates_df, "pattern", "left_semi", spread="instance")
    )

    patterns_df = candidates_df.limit(0).withColumn("confidence", F.lit(0.0))
    prev_confidence = 0.0
    for _ in range(config.iterations):
        instances_df = materialize(_score_instances(edges_df, patterns_df))
        patterns_df, metrics = materialize_with_metrics(
            _score_patterns(edges_df, instances_df, config),
            confidence=F.coalesce(F.sum("confidence"), F.lit(0.0)),
        )
        if metrics["confidence"] - prev_confidence <= _CONVERGENCE_TOLERANCE:
            break
        prev_confidence = metrics["confidence"]
    return patterns_df


def _filter_specific_patterns(
    edges_df: DataFrame, texts_df: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the patterns that meet the support and specificity thresholds."""
    supported_df = materialize(
        edges_df.groupBy("pattern")
        .agg(F.count("*").alias("n_instances"), F.sum("n_mentions").alias("n_mentions"))
        .filter(F.col("n_instances") >= config.min_support)
    )
    prev_words = F.array_prepend("word", F.lit(None).cast("string")).alias("previous")
    occurrences_df = (
        texts_df.select(_extract_words(F.col("text")).alias("word"))
        .select(F.inline(F.arrays_zip(prev_words, "word")))
        .select(
            F.explode(_build_patterns(F.col("previous"), F.col("word"))).alias(
                "pattern"
            )
        )
    )
    filtered_df, _ = split_by_bloom_filter(
        occurrences_df, F.col("pattern"), supported_df.select("pattern")
    )
    return (
        filtered_df.groupBy("pattern")
        .count()
        .join(supported_df, "pattern")
        .filter(F.col("n_mentions") >= config.min_specificity * F.col("count"))
        .select("pattern")
    )


def _score_instances(edges_df: DataFrame, patterns_df: DataFrame) -> DataFrame:
    """Score seeds as 1 and other instances as the noisy-OR of their patterns' confidences."""
    noisy_or = 1 - F.exp(F.sum(F.log1p(-F.col("confidence"))))
    return (
        lookup(edges_df, patterns_df, "pattern", "left", spread="instance")
        .groupBy("instance")
        .agg(F.when(F.bool_or("is_seed"), 1.0).otherwise(noisy_or).alias("reliability"))
        .filter(F.col("reliability").isNotNull())
    )


def _score_patterns(
    edges_df: DataFrame, instances_df: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Score patterns by smoothed mean instance reliability and drop those below the thresholds.

    A pseudocount of one in the denominator avoids overconfidence in patterns with few instances.
    """
    return (
        lookup(edges_df, instances_df, "instance", "left", spread="pattern")
        .groupBy("pattern")
        .agg(
            F.count("reliability").alias("support"),
            F.round(F.sum("reliability") / (F.count("*") + 1), 12).alias("confidence"),
        )
        .filter(F.col("support") >= config.min_support)
        .filter(F.col("confidence") >= config.min_confidence)
        .select("pattern", "confidence")
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def _build_patterns(prev_word: Column, word: Column) -> Column:
    return F.array(word, F.concat(prev_word, F.lit(" "), word))
