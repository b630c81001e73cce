"""Order-dependent name canonicalization, computed in parallel.

Processed sequentially, a name maps to the earliest canonical name whose text contains its probe,
or otherwise becomes canonical itself. Duplicates cannot be matched against, so neither grouping by
probe nor connected components gives the same result. The rule is resolved on a directed graph
instead: a match is an edge from a source name (``claimant``) to a later name whose probe it
contains, and a name is canonical if and only if it has no incoming edge from a canonical name.
"""

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cursus.operators.containment import generate_candidate_substrings
from cursus.operators.joins import lookup
from cursus.operators.merge import keep_first
from cursus.operators.projection import union_by_name
from cursus.runtime.scratch import materialize, materialize_with_metrics

MATCHES_PER_TASK = 250_000


def assign_canonical_names(
    names: DataFrame, claims_per_task: int = MATCHES_PER_TASK
) -> DataFrame:
    """Add each row's canonical name as ``founder``. A canonical name maps to itself.

    ``names`` has a unique ``name``, its ``text`` and ``probe``, and a unique sort key ``turn``.
    """
    # Names that contain their own probe resolve like the first such name with that probe, so only
    # that representative needs matching.
    names = names.withColumn(
        "_family",
        F.when(F.contains("text", "probe"), F.col("probe")).otherwise(F.col("name")),
    )
    representatives = materialize(
        keep_first(
            names.select("_family", "name", "text", "probe", "turn"),
            ["_family"],
            ["turn"],
        )
    )
    sources = representatives.select(
        F.col("name").alias("claimant"), F.col("turn").alias("claimant_turn"), "text"
    )
    matches = (
        lookup(
            generate_candidate_substrings(sources, representatives),
            representatives.drop("text"),
            "probe",
            spread="claimant",
        )
        .filter(F.col("claimant_turn") < F.col("turn"))
        .select("claimant", "claimant_turn", "name", "turn")
    )
    earliest_matches = (
        _filter_canonical_matches(matches, claims_per_task)
        .groupBy("name")
        .agg(F.min_by("claimant", "claimant_turn").alias("absorber"))
    )
    canonical_names = representatives.join(earliest_matches, "name", "left").select(
        "_family", F.coalesce("absorber", "name").alias("founder")
    )
    return lookup(names, canonical_names, "_family", spread="name", computed=True).drop(
        "_family"
    )


def _filter_canonical_matches(matches: DataFrame, claims_per_task: int) -> DataFrame:
    """Drop matches whose source is a duplicate, iterating until every name is resolved."""
    matches, match_metrics = materialize_with_metrics(matches, n_claims=F.count("*"))
    pending, duplicate_dfs = matches, []
    while match_metrics["n_claims"]:
        statuses, status_metrics = materialize_with_metrics(
            _run_resolution_pass(
                pending, math.ceil(match_metrics["n_claims"] / claims_per_task)
            ),
            n_open=F.count_if(F.col("verdict") == "open"),
        )
        duplicate_dfs.append(
            statuses.filter(F.col("verdict") == "absorbed").select("name")
        )
        if not status_metrics["n_open"]:
            break
        resolved = statuses.filter(F.col("verdict") != "open").select("name").distinct()
        unresolved = pending.join(resolved.toDF("claimant"), "claimant", "left_anti")
        pending, match_metrics = materialize_with_metrics(
            lookup(unresolved, resolved, "name", "left_anti", spread="claimant"),
            n_claims=F.count("*"),
        )
    if not duplicate_dfs:
        return matches
    return matches.join(
        union_by_name(duplicate_dfs).toDF("claimant"), "claimant", "left_anti"
    )


def _run_resolution_pass(matches: DataFrame, n_tasks: int) -> DataFrame:
    """Mark names as canonical (``founder``), duplicate (``absorbed``) or unresolved (``open``).

    Each task scans a range partition in ``turn`` order, so a chain within a partition resolves in
    one pass. A name stays unresolved only while it depends on an unresolved source in an earlier
    partition, so every pass completes at least the first partition. Each row lists its outgoing
    edges, which are bounded by its text length, but only counts its unbounded incoming edges.
    """

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        statuses: dict[str, str] = {}
        discarded_matches: Counter[str] = Counter()
        for batch in batches:
            for name, in_degree, targets in zip(
                *batch.to_pydict().values(), strict=True
            ):
                if name in statuses:
                    discarded_matches.update(targets)
                elif discarded_matches[name] == in_degree:
                    statuses[name] = "founder"
                    statuses.update(dict.fromkeys(targets, "absorbed"))
                else:
                    statuses[name] = "open"
        if statuses:
            yield pa.record_batch(
                {"name": list(statuses), "verdict": list(statuses.values())}
            )

    outgoing = matches.select("claimant", "claimant_turn", "name").toDF(
        "name", "turn", "target"
    )
    return (
        union_by_name([outgoing, matches.select("name", "turn")])
        .groupBy("name", "turn")
        .agg(
            F.count_if(F.isnull("target")).alias("n_claims"),
            F.collect_list("target").alias("targets"),
        )
        .repartitionByRange(n_tasks, "turn")
        .sortWithinPartitions("turn")
        .select("name", "n_claims", "targets")
        .mapInArrow(resolve_partition, "name string, verdict string")
    )
