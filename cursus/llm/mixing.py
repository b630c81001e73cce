"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source first contributes as many full epochs as fit in its target. To fill the remainder, each
document gets an exponentially distributed key scaled by its quality weight. Documents are selected
in key order (weighted sampling without replacement) until their total size reaches the remainder.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.llm.frames import read_table, with_exclusive_running_total
from cursus.operators.joins import lookup, make_unique_column_name
from cursus.operators.sequence import add_row_numbers
from cursus.runtime.scratch import materialize, materialize_result

DEFAULT_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
MIN_QUALITY = 1e-9

# Weights keyed by source name, or a sequence cycled over the sources in code point order.
Weights = Mapping[str | None, float] | Sequence[float]

# Symbols that are rare in prose and common in spam, tables and markup.
_SYMBOLS = r"[!#$%&*<=>@\\^_|~{}]"
_SYMBOL_PENALTY = 50

SOURCE_TARGETS_SQL = r"""
WITH sizes AS (
    SELECT source,
           sum(len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')))::BIGINT AS size
    FROM documents GROUP BY source
), weighed AS (
    SELECT *, [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes
), levels AS (
    SELECT (sum(size) OVER () - 3 * (sum(size) OVER earlier - size))
           / (sum(weight) OVER () - (sum(weight) OVER earlier - weight)) AS level
    FROM weighed WINDOW earlier AS (ORDER BY size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT source, size AS source_size,
       least(3 * size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM weighed
"""


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def heuristic_quality(text: Column | str) -> Column:
    """Compute a model-free quality weight: 1 for prose, decreasing as the symbol ratio grows."""
    symbol_ratio = F.try_divide(
        F.regexp_count(text, F.lit(_SYMBOLS)), F.octet_length(text)
    )
    return 1 / (1 + _SYMBOL_PENALTY * symbol_ratio)


class Mixture:
    """Determine how many copies of each row to sample so that sources meet their target weights.

    The total target, ``budget`` times the sum of ``size``, is split across sources by ``weights``.
    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed.
    Each source's sampled size is within half a document of its target. Documents are never
    truncated, and sampling is deterministic.

    By default, ``size`` is the word count of ``text``, ``quality`` is its
    :func:`heuristic_quality`, and sampling keys derive from ``doc_id``, or from the text if the id
    is null. Each can be overridden with another column, such as a token count or a classifier's
    tail probability.

    Null is treated as a separate source and sorts last. Sources without a weight are not sampled.
    Null or negative sizes count as 0, and null or non-positive qualities as ``MIN_QUALITY``. Rows
    with equal keys, such as duplicates, all count toward the target and are selected or skipped
    together. Empty input produces empty output.
    """

    def __init__(
        self,
        rows: DataFrame,
        weights: Weights = DEFAULT_WEIGHTS,
        *,
        source: str = "source",
        size: Column | None = None,
        quality: Column | None = None,
        identity: Column | None = None,
        budget: float = 1.0,
        max_epochs: int = MAX_EPOCHS,
        seed: int = 0,
    ):
        size = word_count("text") if size is None else size
        quality = heuristic_quality("text") if quality is None else quality
        identity = document_hash() if identity is None else identity
        self._rows = rows
        # Wrap the source in a struct to make the join key null-safe.
        self._source = F.struct(
            F.col(source).isNull().alias("last"), F.col(source).alias("name")
        )
        self._draw = F.xxhash64(F.lit(seed), identity)
        uniform = (F.shiftrightunsigned(self._draw, 12) + 0.5) / 2**52
        weight = F.greatest(
            F.nanvl(quality.cast("double"), F.lit(0)), F.lit(MIN_QUALITY)
        )
        self._key = -F.log(uniform) / weight
        sampling_keys = rows.select(
            self._source.alias("source"),
            self._key.alias("key"),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        )
        self._quotas = materialize_result(
            rows.sparkSession,
            lambda: _quotas(sampling_keys, weights, budget, max_epochs),
        )

    def plan(self) -> DataFrame:
        """Return all rows, adding or overwriting ``source_size``, ``target`` and ``copies``."""
        df, quota_col = self._with_quotas()
        quota_fields = {
            name: F.col(quota_col)[name] for name in ("source_size", "target")
        }
        return df.withColumns({**quota_fields, "copies": self._copies(quota_col)}).drop(
            quota_col
        )

    def sample(self) -> DataFrame:
        """Return one row per sampled copy, with the input columns unchanged."""
        df, quota_col = self._with_quotas()
        repeats = F.array_repeat(F.lit(True), self._copies(quota_col))
        return df.withColumn(quota_col, F.explode(repeats)).drop(quota_col)

    def _with_quotas(self) -> tuple[DataFrame, str]:
        join_key, hash_col, quota_col = (
            make_unique_column_name(name, self._rows)
            for name in ("of", "draw", "quota")
        )
        df = self._rows.withColumns({join_key: self._source, hash_col: self._draw})
        quotas = self._quotas.select(
            F.col("source").alias(join_key), F.struct("*").alias(quota_col)
        )
        return (
            lookup(df, quotas, join_key, spread=hash_col).drop(join_key, hash_col),
            quota_col,
        )

    def _copies(self, quota_col: str) -> Column:
        is_sampled = self._key <= F.col(quota_col)["last_key"]
        return F.col(quota_col)["epochs"] + F.when(is_sampled, 1).otherwise(0)


def document_hash() -> Column:
    return F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))


def _quotas(
    sampling_keys: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target, number of full epochs and cutoff key for the partial epoch."""
    sampling_keys = materialize(
        sampling_keys.groupBy("source", "key").agg(F.sum("size").alias("size"))
    )
    sources = materialize(
        sampling_keys.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
        "int"
    )
    targets = materialize(
        _with_targets(_with_weights(sources, weights), budget, max_epochs).select(
            "source", "source_size", "target", epochs.alias("epochs")
        )
    )
    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    remainders = targets.select("source", remainder.alias("fraction")).filter(
        "fraction > 0"
    )
    candidates = lookup(sampling_keys, remainders, "source", spread="key")
    cutoff_keys = (
        with_exclusive_running_total(candidates, ["source"], ["key"], "size")
        .filter(F.col("total_before") + F.col("size") / 2 <= F.col("fraction"))
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
    return targets.join(cutoff_keys, "source", "left")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative ones")
    if not isinstance(weights, Mapping):
        weight_array = F.lit([float(weight) for weight in values])
        numbered = add_row_numbers(sources, ["source"], "number", after=-1)
        return numbered.withColumn(
            "weight", weight_array[F.col("number") % len(values)]
        )
    weights_by_name = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = F.create_map(
        *(F.lit(part) for entry in weights_by_name.items() for part in entry)
    )
    weight = F.when(F.col("source.last"), float(weights.get(None, 0))).otherwise(
        F.coalesce(
            F.try_element_at(weight_map, "source.name").cast("double"), F.lit(0.0)
        )
    )
    return sources.withColumn("weight", weight)


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target``, raising the allocation per unit weight until no more sources hit their cap."""
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        total, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (budget * total - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn(
                "target", F.least(weight * scale, cap.cast("double"))
            )
        scale = next_scale


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    doc_stats = materialize(
        read_table(spark, source, "documents").select(
            "doc_id",
            "source",
            word_count("text").alias("size"),
            heuristic_quality("text").alias("quality"),
            document_hash().alias("identity"),
        )
    )
    mixture = Mixture(
        doc_stats,
        size=F.col("size"),
        quality=F.col("quality"),
        identity=F.col("identity"),
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixture.plan().select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
