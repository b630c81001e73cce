"""Substring joins ("text contains probe"), implemented as equi-joins.

Comparing every text with every probe (search string) is quadratic. Instead, each text is exploded
into candidate substrings that are matched by equality, so the cost is linear in the length of the
texts. A small index of probe prefixes limits which substrings are generated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cursus.operators.joins import fits_broadcast, lookup
from cursus.runtime.scratch import materialize

# Each probe is indexed by its prefix, using the longest of these lengths that fits.
_ANCHOR_WIDTHS = (8, 4, 1)

# Prefixes are hashed into this many buckets, which keeps the index small enough to broadcast
# for any number of probes. A hash collision only produces a few extra candidates.
_INDEX_SLOTS = 2**18


def generate_candidate_substrings(texts: DataFrame, probes: DataFrame) -> DataFrame:
    """Explode each row of ``texts`` into candidate substrings of ``text``, in a ``probe`` column.

    The candidates include every non-empty ``probes.probe`` that the text contains. Join on
    ``probe`` to discard false positives.
    """
    length = F.length("probe")
    prefix_length = F.coalesce(
        *(F.when(length >= width, width) for width in _ANCHOR_WIDTHS)
    )
    index = probes.groupBy(
        _slot(F.substr("probe", F.lit(1), prefix_length)).alias("_slot")
    ).agg(F.collect_set(length).alias("_lengths"))
    if not fits_broadcast(probes):
        index = materialize(index)
    ngrams = (
        texts.withColumn("_start", F.explode(F.sequence(F.lit(1), F.length("text"))))
        .withColumn("_width", F.explode(F.lit(list(_ANCHOR_WIDTHS))))
        .withColumn("_slot", _slot(F.substr("text", "_start", "_width")))
    )
    return (
        lookup(ngrams, index, "_slot", spread="text")
        .withColumn("_length", F.explode("_lengths"))
        .filter(F.col("_start") + F.col("_length") <= F.length("text") + 1)
        .select(*texts.columns, F.substr("text", "_start", "_length").alias("probe"))
    )


def find_first_substring_match(
    probes: DataFrame, texts: DataFrame, id_column: str
) -> DataFrame:
    """Return each distinct matched ``probe`` with the lowest id of a ``text`` containing it."""
    return (
        generate_candidate_substrings(texts.select(id_column, "text"), probes)
        .groupBy("probe")
        .agg(F.min(id_column).alias(id_column))
        .join(probes.select("probe").distinct(), "probe", "left_semi")
    )


def _slot(prefix: Column) -> Column:
    return F.pmod(F.hash(prefix), _INDEX_SLOTS)
