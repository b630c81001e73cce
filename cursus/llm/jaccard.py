"""Exact Jaccard checks within groups of candidates, without ever listing their pairs."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cursus.llm.batches import iter_text_slices
from cursus.llm.words import shingle_sets
from cursus.operators.joins import lookup
from cursus.runtime.scratch import materialize, materialize_with_metrics

SHINGLES_PER_BLOCK = 500_000
OTHERS_PER_PROBE = 64

_LINKS_PER_BATCH = 10_000


def verify_candidate_links(
    members: DataFrame,
    texts: DataFrame,
    percent: int,
    width: int,
    shingles_per_block: int,
) -> DataFrame:
    """Pairs of ids that connect whatever the similar documents within each group connect.

    ``members`` has ``(group, doc_id, n_shingles, component, is_probe)``. Every probe is checked
    against all members of its group that lie in another component. A large group is cut into
    blocks, and a task sees two blocks at a time.
    """
    members = materialize(members)
    blocks, seen = materialize_with_metrics(
        _compute_block_counts(members, shingles_per_block), most=F.max("n_probe_blocks")
    )
    if (seen["most"] or 0) > 1:
        crowded = blocks.filter("n_probe_blocks > 1").select("group")
        members = materialize(
            _prune_isolated_documents(members, crowded, texts, percent, width)
        )
        blocks = materialize(_compute_block_counts(members, shingles_per_block))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links: list[tuple[int, int]] = []
        for _, cell in groupby(_iter_rows_with_shingles(batches, width), itemgetter(0)):
            _, doc_ids, components, is_probe, sets = zip(*cell, strict=True)
            found = find_spanning_links(
                sets, np.array(components), np.flatnonzero(is_probe), percent
            )
            links += ((doc_ids[probe], doc_ids[partner]) for probe, partner in found)
            if len(links) >= _LINKS_PER_BATCH:
                yield _links_to_record_batch(links)
                links = []
        yield _links_to_record_batch(links)

    # Size estimates ignore how many rows a generator makes, so the hint rules out a broadcast.
    return (
        _replicate_to_block_pairs(members, blocks)
        .join(texts.hint("merge"), "doc_id")
        .select("cell", "doc_id", "component", "is_probe", "text")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(check, "doc_id long, partner_id long")
    )


def find_spanning_links(
    sets: Sequence[np.ndarray],
    components: np.ndarray,
    probes: Iterable[int],
    percent: int,
) -> Iterator[tuple[int, int]]:
    """One link from each probe into every other component that holds a set similar to it.

    Each set is restated as its departures from what most of the sets hold. That leaves all
    differences as they are, but shrinks near copies, and texts around one passage, to a few
    entries each.
    """
    n_sets = len(sets)
    sizes = np.array(list(map(len, sets)))
    owners, codes = _diff_from_majority(sets, sizes)
    n_departures = np.bincount(owners, minlength=n_sets)
    is_shared = np.bincount(codes)[codes] > 1
    owners = owners[is_shared]
    codes = codes[is_shared]
    components = components.copy()
    for probe in probes:
        is_apart = components != components[probe]
        if not is_apart.any():
            return
        n_alike = np.bincount(
            owners[np.isin(codes, codes[owners == probe])], minlength=n_sets
        )
        n_differing = n_departures + n_departures[probe] - 2 * n_alike
        n_both = sizes + sizes[probe]
        is_similar = 100 * (n_both - n_differing) >= percent * (n_both + n_differing)
        partners = np.flatnonzero(is_similar & is_apart)
        if len(partners):
            reached, firsts = np.unique(components[partners], return_index=True)
            yield from ((probe, partner) for partner in partners[firsts])
            components[np.isin(components, reached)] = components[probe]


def _diff_from_majority(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """``(set, shingle)`` for each unusual shingle that a set has and each usual one it lacks."""
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_usual = 2 * counts > len(sets)
    usual = np.flatnonzero(is_usual)
    held = is_usual[codes]
    is_lacking = np.ones((len(sets), len(usual)), bool)
    is_lacking[owners[held], (np.cumsum(is_usual) - 1)[codes[held]]] = False
    lacking_owners, lacking = np.nonzero(is_lacking)
    return np.append(owners[~held], lacking_owners), np.append(
        codes[~held], usual[lacking]
    )


def _compute_block_counts(members: DataFrame, shingles_per_block: int) -> DataFrame:
    """Into how many blocks the probes of each group are cut, and its other members.

    Every block of others gets a copy of the probes. Where those are few, copies cost little, so
    the blocks shrink and a crowd of near copies is spread over many tasks.
    """

    def shingles_of(chosen: Column) -> Column:
        return F.sum(F.when(chosen, F.col("n_shingles")).otherwise(0))

    sizes = members.groupBy("group").agg(
        shingles_of(F.col("is_probe")).alias("probes"),
        shingles_of(~F.col("is_probe")).alias("others"),
    )
    others_per_block = F.least(
        F.col("probes") * OTHERS_PER_PROBE, F.lit(shingles_per_block)
    )
    return sizes.filter("probes > 0").select(
        "group",
        F.ceil(F.col("probes") / shingles_per_block).alias("n_probe_blocks"),
        F.ceil(F.try_divide("others", others_per_block)).alias("n_other_blocks"),
    )


def _replicate_to_block_pairs(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each member once for every block that its own must meet. Probe blocks are numbered first."""
    is_probe = F.col("is_probe")
    draw = F.xxhash64("doc_id")
    n_probe = F.col("n_probe_blocks")
    n_other = F.col("n_other_blocks")
    block = F.when(is_probe, F.pmod(draw, n_probe)).otherwise(
        n_probe + F.pmod(draw, n_other)
    )
    n_to_meet = F.when(is_probe, n_probe + n_other).otherwise(n_probe)
    return (
        lookup(members, blocks, "group", spread="doc_id")
        .withColumn("met", F.explode(F.sequence(F.lit(0), n_to_meet - 1)))
        .filter((F.col("met") != block) | (n_probe + n_other == 1))
        .withColumn(
            "cell", F.xxhash64("group", F.least(block, "met"), F.greatest(block, "met"))
        )
        .select("cell", "doc_id", "component", "is_probe")
    )


def _prune_isolated_documents(
    members: DataFrame, crowded: DataFrame, texts: DataFrame, percent: int, width: int
) -> DataFrame:
    """Take out of the ``crowded`` groups the documents that provably link with nothing there.

    Such a group usually gathers different texts around one common passage. A text can only be
    similar to another component if enough of its shingles occur in another component at all.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in iter_text_slices(batch["text"]):
                sets = shingle_sets(piece, width)
                owners = np.repeat(np.arange(len(sets)), list(map(len, sets)))
                shingles = pa.array(np.concatenate(sets).astype(np.int64))
                yield batch.drop_columns("text").take(owners).append_column(
                    "shingle", shingles
                )
                batch = batch[len(piece) :]

    crowd = lookup(members, crowded, "group", "left_semi", spread="doc_id")
    shingles = materialize(
        crowd.select("doc_id", "n_shingles", "component")
        .distinct()
        .join(texts, "doc_id")
        .mapInArrow(
            explode, "doc_id long, n_shingles long, component long, shingle long"
        )
    )
    crossing = materialize(
        shingles.groupBy("shingle")
        .agg((F.min("component") < F.max("component")).alias("crosses"))
        .filter("crosses")
    )
    hopeful = materialize(
        lookup(shingles, crossing, "shingle", "left_semi", spread="doc_id")
        .groupBy("doc_id", "n_shingles")
        .count()
        .filter(100 * F.col("count") >= percent * F.col("n_shingles"))
        .select("doc_id")
    )
    others = lookup(members, crowded, "group", "left_anti", spread="doc_id")
    return others.unionByName(crowd.join(hopeful, "doc_id", "left_semi"))


def _iter_rows_with_shingles(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple]:
    """The rows as tuples, with the shingle set in the place of the text, which comes last."""
    for batch in batches:
        *others, texts = batch.columns
        sets = chain.from_iterable(
            shingle_sets(piece, width) for piece in iter_text_slices(texts)
        )
        yield from zip(*(column.to_pylist() for column in others), sets, strict=True)


def _links_to_record_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.record_batch({"doc_id": ends[:, 0], "partner_id": ends[:, 1]})
