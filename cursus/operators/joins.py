"""Many-to-one lookup joins that handle key skew and parent tables of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cursus.runtime.scratch import materialize

MAX_HOT_KEYS = 256
HOT_KEY_SAMPLE_FRACTION = 0.01
SALTS_PER_PARTITION = 4


def lookup(
    rows: DataFrame,
    parent: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread: str,
    computed: bool = False,
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to a ``parent`` that is not.

    A parent within the session's broadcast threshold is broadcast to avoid shuffling ``rows``.
    A larger one is shuffled, and hot keys are salted across all shuffle partitions by hashing
    the ``spread`` column, which should vary within a key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Spark greatly overestimates the
    size of a ``computed`` parent, such as an aggregate, so it is materialized to get its actual
    size when that could change the join strategy.
    """
    key = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(parent):
        return rows.join(F.broadcast(parent), key, how)
    if fits_broadcast(rows):
        # An input this small cannot overload a task, even if its keys are skewed.
        return rows.join(parent, key, how)
    if computed:
        return lookup(rows, materialize(parent), key, how, spread=spread)
    return salted_join(rows, parent, key, how, spread)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_in_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: file-based for a scan, conservative after a join."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def make_unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that none of the DataFrames uses, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def salted_join(
    rows: DataFrame, parent: DataFrame, key: list[str], how: str, spread: str
) -> DataFrame:
    """Run the shuffle join for :func:`lookup`, salting any hot keys."""
    key_hash = F.xxhash64(*key)
    n_partitions = rows.sparkSession._jconf.numShufflePartitions()
    hot_keys = _find_hot_keys(
        rows.select(key_hash.alias("value")), min_share=0.25 / n_partitions
    )
    if not hot_keys:
        return rows.join(parent, key, how)
    n_salts = F.when(
        key_hash.isin(hot_keys), SALTS_PER_PARTITION * n_partitions
    ).otherwise(1)
    salt_column = make_unique_column_name("salt", rows, parent)
    salted_rows = rows.withColumn(salt_column, F.pmod(F.hash(spread), n_salts))
    salted_parent = parent.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.join(salted_parent, [*key, salt_column], how).drop(salt_column)


def _find_hot_keys(key_hashes: DataFrame, min_share: float) -> list[int]:
    """Find the most frequent key hashes in a sample. Sampling never affects the join result."""
    counts = (
        key_hashes.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .rollup("value")
        .agg(F.count("*").alias("n"))
    )
    # The rollup's grand total sorts first.
    top_counts = counts.orderBy(F.desc("n"), "value").take(MAX_HOT_KEYS + 1)
    return [row.value for row in top_counts[1:] if row.n > min_share * top_counts[0].n]
