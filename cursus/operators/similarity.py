"""Exact top-1 similarity join on the Jaccard index of character trigrams.

Names built from the same template are all similar, so listing every pair above a threshold is
quadratic. Only the best match is needed, so the search runs in three passes, each pruning the next.
The first samples a few texts per index key to find an initial match. The second scans all texts
that could score higher, but keeps only the candidate with the highest upper bound per query. The
third lists the few candidates that could still beat it. Pairs are thus compared within tasks and
rarely materialized. Hot keys are split by extending them with the next shared trigram.

All passes use the prefix, length and position filters of set-similarity joins (Xiao et al., WWW
2008) and a bitmap filter (Sandes et al., 2020). Neither the filters nor key extension can drop a
better match.
"""

from dataclasses import dataclass, replace
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cursus.operators.joins import lookup, salted_join
from cursus.operators.merge import keep_first
from cursus.operators.projection import union_by_name
from cursus.operators.ranking import top_k, top_per_group
from cursus.runtime.scratch import materialize, materialize_with_metrics

INITIAL_CANDIDATES_PER_KEY = 16
PAIRS_PER_ENTRY = 4
MAX_TRIGRAMS_PER_KEY = 3
# Limits per key extension pass: the number of keys extended and the fraction of entries added.
# The remaining keys are not extended, which costs extra comparisons but drops no pairs.
MAX_EXTENDED_KEYS = 4096
MAX_ADDED_SHARE = 0.25

_KEY = ["key", "band"]
# Texts whose sizes are within about this ratio are indexed together.
_BAND_RATIO = 1.25
# Half of the words are reserved for common trigrams, which would otherwise mask differences in
# the rare ones.
_BITMAP_WORDS = [f"bits_{word}" for word in range(8)]
_COMMON_FREQUENCY_RATIO = 1 / 32
# Tolerance that keeps floating-point error from making a filter too strict.
_EPSILON = 1e-9


def find_most_similar(
    wanted: DataFrame,
    known: DataFrame,
    threshold: float,
    first_look: int = INITIAL_CANDIDATES_PER_KEY,
    pairs_per_entry: float = PAIRS_PER_ENTRY,
) -> DataFrame:
    """Return the best match in ``known`` for each ``wanted`` text as ``(text, id, similarity)``.

    ``wanted`` has ``text``; ``known`` has ``text`` and a unique bigint ``id``. A text is omitted
    if no match reaches ``threshold``, or if it is too short to have a trigram. A key is extended
    only if it produces more than ``pairs_per_entry`` pairs per entry that extending it would add;
    this affects performance only.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    sets = _build_trigram_sets(wanted, known)
    queries = sets.filter("is_query").toDF(*(f"query_{name}" for name in sets.columns))
    targets = sets.filter("NOT is_query").drop("is_query", "text")
    banded = targets.withColumn("band", _size_band(F.col("size")))
    index = _Entries.of(banded, "", F.ceil(F.col("size") * threshold - _EPSILON))

    def score_pairs(pairs: DataFrame) -> DataFrame:
        with_query = lookup(materialize(pairs), queries, "query_id", spread="id")
        with_both = lookup(with_query, targets, "id", spread="query_id")
        overlap = F.size(F.array_intersect("query_grams", "grams"))
        return with_both.withColumn("shared", overlap).select(
            *pairs.columns, "query_text", _jaccard(F.col("shared")).alias("similarity")
        )

    sampled_index = top_per_group(
        index.rows, _KEY, [F.xxhash64("id", "key")], first_look
    )
    seed_queries = queries.withColumn("to_beat", F.lit(threshold - _EPSILON))
    # Size estimates ignore the rows a generator produces, so use join hints to prevent a broadcast.
    seed_pairs = _find_candidate_pairs(
        _build_search_entries(seed_queries).rows, sampled_index.hint("shuffle_hash")
    )
    seed_matches = materialize(score_pairs(_select_top_candidates(seed_pairs)))
    refined_queries = _raise_similarity_thresholds(seed_queries, seed_matches, "left")
    splits = _find_hot_keys(
        _build_search_entries(refined_queries), index, pairs_per_entry
    )

    def find_all_candidates(query_df: DataFrame) -> DataFrame:
        searches, split_index = (
            reduce(_Entries.split, splits, e)
            for e in (_build_search_entries(query_df), index)
        )
        return _find_candidate_pairs(searches.rows, split_index.rows.hint("merge"))

    refined_matches = materialize(
        score_pairs(_select_top_candidates(find_all_candidates(refined_queries)))
    )
    unresolved = refined_matches.filter(
        F.col("has_rivals") & (F.col("at_most") > F.col("similarity"))
    )
    remaining_pairs = find_all_candidates(
        _raise_similarity_thresholds(refined_queries, unresolved, "inner")
    )
    matches = union_by_name(
        [
            seed_matches,
            refined_matches,
            score_pairs(remaining_pairs.select("query_id", "id").distinct()),
        ]
    )
    best_matches = keep_first(matches, ["query_id"], [-F.col("similarity"), "id"])
    return best_matches.filter(F.col("similarity") >= threshold).select(
        F.col("query_text").alias("text"), "id", "similarity"
    )


def _build_trigram_sets(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """Return each side's distinct texts with their trigrams (rarest first) and trigram bitmap."""
    texts = union_by_name(
        [
            wanted.select("text").withColumn("is_query", F.lit(True)),
            known.select("text", "id").withColumn("is_query", F.lit(False)),
        ]
    )
    points = F.col("points")
    packed_trigrams = F.transform(
        F.sequence(F.lit(0), F.size(points) - 3),
        lambda i: F.shiftleft(points[i], 42)
        + F.shiftleft(points[i + 1], 21)
        + points[i + 2],
    )
    occurrences = (
        texts.filter(F.length("text") >= 3)
        .groupBy("is_query", "text")
        .agg(F.min("id").alias("id"))
        .withColumn(
            "points",
            F.transform(F.split("text", ""), lambda c: F.ascii(c).cast("bigint")),
        )
        .withColumn("gram", F.explode(F.array_distinct(packed_trigrams)))
        .drop("points")
    )
    frequencies = occurrences.groupBy("gram").agg(
        F.count_if(~F.col("is_query")).alias("frequency")
    )
    frequencies, metrics = materialize_with_metrics(
        frequencies, highest=F.max("frequency")
    )
    is_common = F.col("frequency") > (metrics["highest"] or 0) * _COMMON_FREQUENCY_RATIO
    half_width = 32 * len(_BITMAP_WORDS)
    bit = F.pmod(F.hash("gram"), half_width) + is_common.cast("int") * half_width
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    return materialize(
        lookup(occurrences, frequencies, "gram", spread="text")
        .groupBy("is_query", "text", "id")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "gram")))["gram"].alias(
                "grams"
            ),
            F.count("*").alias("size"),
            *(
                F.bit_or(F.when(F.shiftright(bit, 6) == word, mask).otherwise(0)).alias(
                    name
                )
                for word, name in enumerate(_BITMAP_WORDS)
            ),
        )
        .withColumn("id", F.coalesce("id", F.monotonically_increasing_id()))
    )


@dataclass(frozen=True)
class _Entries:
    """Inverted index entries for one side of the join.

    ``key`` hashes the rarest trigrams that a match may share. ``skipped`` counts the rarer trigrams
    left out of the key, which that match lacks; ``spare`` is the most it may lack in total.
    ``side`` is the prefix of this side's column names.
    """

    rows: DataFrame
    side: str
    n_trigrams: int = 0

    @classmethod
    def of(cls, texts: DataFrame, side: str, min_overlap: Column) -> "_Entries":
        """Index texts by single trigrams, given that a match must share ``min_overlap`` of them."""
        max_skipped = (F.col(f"{side}size") - min_overlap).cast("int")
        initial = {
            "key": F.lit(0),
            f"{side}skipped": F.lit(0),
            f"{side}spare": max_skipped,
        }
        return cls(texts.withColumns(initial), side).lengthened()

    @property
    def n_choices(self) -> Column:
        """The number of trigrams that can extend an entry's key."""
        return F.greatest(
            F.col(f"{self.side}spare") - F.col(f"{self.side}skipped") + 1, F.lit(0)
        )

    def lengthened(self) -> "_Entries":
        """Extend each key by one trigram, producing an entry per possible next trigram."""
        skipped = F.col(f"{self.side}skipped")
        # Pad every text with the same sentinels so a key can extend past the last shared trigram.
        grams = F.concat(f"{self.side}grams", F.lit([-1] * MAX_TRIGRAMS_PER_KEY))
        next_grams = F.slice(grams, skipped + self.n_trigrams + 1, self.n_choices)
        updates = {
            "shorter_key": F.col("key"),
            "key": F.xxhash64("key", "gram"),
            f"{self.side}skipped": skipped + F.col("step"),
        }
        rows = self.rows.select("*", F.posexplode(next_grams).alias("step", "gram"))
        rows = rows.withColumns(updates).drop("step", "gram")
        return _Entries(rows, self.side, self.n_trigrams + 1)

    def under(self, keys: DataFrame, how: str = "left_semi") -> "_Entries":
        return replace(
            self, rows=self.rows.join(F.broadcast(keys.select(_KEY)), _KEY, how)
        )

    def split(self, keys: DataFrame) -> "_Entries":
        """Extend the given ``keys`` and leave the others unchanged."""
        extended = self.under(keys).lengthened()
        unchanged = self.under(keys, "left_anti")
        return replace(extended, rows=extended.rows.unionByName(unchanged.rows))


def _size_band(size: Column) -> Column:
    return F.floor(F.log(_BAND_RATIO, size + 1))


def _build_search_entries(queries: DataFrame) -> _Entries:
    """Build each query's keys for every ``band`` that could contain a match above ``to_beat``."""
    query_size = F.col("query_size")
    size = F.col("size")
    threshold = F.col("to_beat")
    min_size = F.floor(query_size * threshold - _EPSILON) + 1
    max_size = F.ceil(query_size / threshold + _EPSILON) - 1
    tie_overlap = F.floor((query_size + size) * threshold / (1 + threshold) + _EPSILON)
    sizes = F.when(min_size <= max_size, F.sequence(min_size, max_size))
    # The smallest size in a band requires the least overlap, so its keys cover the whole band.
    banded = (
        queries.withColumn("size", F.explode(sizes))
        .filter((size == min_size) | (_size_band(size) != _size_band(size - 1)))
        .withColumn("band", _size_band(size))
    )
    entries = _Entries.of(
        banded, "query_", tie_overlap + (_jaccard(tie_overlap) <= threshold).cast("int")
    )
    return replace(entries, rows=entries.rows.drop("size"))


def _raise_similarity_thresholds(
    queries: DataFrame, matches: DataFrame, how: str
) -> DataFrame:
    """Raise each query's ``to_beat`` threshold to the similarity of its match, if higher."""
    joined = queries.join(matches.select("query_id", "similarity"), "query_id", how)
    updated = joined.withColumn("to_beat", F.greatest("similarity", "to_beat"))
    return materialize(updated.drop("similarity", "query_text"))


def _find_hot_keys(
    searches: _Entries, index: _Entries, pairs_per_entry: float
) -> list[DataFrame]:
    """Return, for each pass, the most skewed keys whose extension reduces the pair count."""
    n_pairs = F.col("n_pairs")
    n_extended = F.col("n_longer")
    is_hot = n_pairs > pairs_per_entry * n_extended
    skew_order = [(n_pairs / n_extended).desc(), *_KEY]
    splits = []
    while index.n_trigrams < MAX_TRIGRAMS_PER_KEY:
        loads, metrics = materialize_with_metrics(
            _compute_key_loads(searches, index, _KEY),
            n_crowded=F.count_if(is_hot),
            n_entries=F.sum("n_entries"),
        )
        if not metrics["n_crowded"]:
            break
        max_added = MAX_ADDED_SHARE * metrics["n_entries"]
        hot_keys = materialize(
            top_k(
                loads.filter(is_hot & (n_extended <= max_added)),
                skew_order,
                MAX_EXTENDED_KEYS,
            )
            .withColumn("n_added", F.sum(n_extended).over(Window.orderBy(*skew_order)))
            .filter(F.col("n_added") <= max_added)
        )
        extended = (
            entries.under(hot_keys).lengthened() for entries in (searches, index)
        )
        extended_loads = _compute_key_loads(*extended, ["shorter_key", *_KEY])
        pair_counts = extended_loads.groupBy(
            F.col("shorter_key").alias("key"), "band"
        ).agg(F.sum(n_pairs).alias("n_left"))
        # Texts that share a long phrase would just be paired again under every extended key.
        reduces_pairs = F.coalesce("n_left", F.lit(0)) < n_pairs
        splits.append(
            materialize(
                hot_keys.join(pair_counts, _KEY, "left")
                .filter(reduces_pairs)
                .select(_KEY)
            )
        )
        searches, index = searches.split(splits[-1]), index.split(splits[-1])
    return splits


def _compute_key_loads(
    searches: _Entries, index: _Entries, key: list[str]
) -> DataFrame:
    """Count the pairs and entries per key, and the entries that extending it would produce."""
    query_counts, index_counts = (
        entries.rows.groupBy(*key).agg(
            F.count("*").alias(f"{entries.side}count"),
            F.sum(entries.n_choices).alias(f"{entries.side}choices"),
        )
        for entries in (searches, index)
    )
    return query_counts.join(index_counts.hint("merge"), key).select(
        *key,
        (F.col("query_count") * F.col("count")).alias("n_pairs"),
        (F.col("query_count") + F.col("count")).alias("n_entries"),
        (F.col("query_choices") + F.col("choices")).alias("n_longer"),
    )


def _select_top_candidates(candidates: DataFrame) -> DataFrame:
    """Select each query's candidate with the highest similarity upper bound (``at_most``).

    ``has_rivals`` is true if the query has other candidates.
    """
    # Lower ids win ties. Ordering by a struct would make every task sort all of its candidates.
    priority = F.col("at_most") - _EPSILON * F.asinh("id")
    return candidates.groupBy("query_id").agg(
        F.max_by("id", priority).alias("id"),
        F.max("at_most").alias("at_most"),
        (F.min("id") < F.max("id")).alias("has_rivals"),
    )


def _jaccard(overlap: Column) -> Column:
    return overlap / (F.col("query_size") + F.col("size") - overlap)


def _find_candidate_pairs(searches: DataFrame, index: DataFrame) -> DataFrame:
    """Return pairs whose similarity upper bound (``at_most``) exceeds the query's ``to_beat``."""
    query_size = F.col("query_size")
    size = F.col("size")
    # Each bit set in only one bitmap implies a trigram present in only one text.
    hamming_distance = reduce(
        add,
        (
            F.bit_count(F.col(name).bitwiseXOR(F.col(f"query_{name}")))
            for name in _BITMAP_WORDS
        ),
    )
    max_overlap = F.least(
        query_size - F.col("query_skipped"),
        size - F.col("skipped"),
        F.shiftright(query_size + size - hamming_distance, 1),
    )
    return (
        salted_join(searches, index, _KEY, "inner", spread="query_id")
        .withColumn("at_most", _jaccard(max_overlap))
        .filter(F.col("at_most") > F.col("to_beat"))
    )
