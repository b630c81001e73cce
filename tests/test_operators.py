"""Test the generic operators' large-data code paths against brute-force results."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cursus.operators import joins, merge, ranking, similarity
from cursus.operators.absorption import assign_canonical_names
from cursus.operators.components import connected_components
from cursus.operators.containment import find_first_substring_match
from cursus.operators.quantiles import describe, weighted_quartiles
from cursus.operators.sequence import add_row_numbers
from cursus.operators.similarity import find_most_similar
from cursus.sources.tables import create_literal_table
from tests.support.compare import assert_same_rows, collect_rows, trigram_similarity

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def generate_random_strings(
    seed, count, length_range, alphabet="abc%\N{GRADUATION CAP}"
):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(*length_range)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    join_key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 7 != 0, F.col("id") % 500
    )
    df = spark.range(6000).withColumn("key", join_key)
    lookup_df = spark.range(0, 500, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("fact")
    )
    result_df = joins.lookup(df, lookup_df, "key", how, spread="id")
    assert Counter(collect_rows(result_df)) == Counter(
        collect_rows(df.join(lookup_df, "key", how))
    )


def test_lookup_distributes_hot_key_across_partitions(spark):
    df = spark.range(20_000).withColumn("key", (F.col("id") % 100 == 0).cast("bigint"))
    joined_df = joins.lookup(df, spark.range(10).toDF("key"), "key", spread="id")
    sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(sizes) == 20_000
    assert max(sizes) < 10_000


def test_upsert_overwrites_with_null_and_preserves_other_columns(spark):
    target_df = create_literal_table(
        spark, [(1, 40, "a"), (2, 41, "b")], "key int, rate int, note string"
    )
    updates_df = create_literal_table(spark, [(1, None), (3, 43)], "key int, rate int")
    merged_df = merge.upsert(target_df, updates_df, ["key"])
    assert_same_rows(merged_df.collect(), [(1, None, "a"), (2, 41, "b"), (3, 43, None)])


def test_row_numbers_are_consecutive_and_ordered_across_partitions(spark):
    df = spark.range(3000, numPartitions=7).withColumn("order", F.xxhash64("id"))
    numbered_df = add_row_numbers(df, ["order"], "number", after=100).orderBy("order")
    assert [row.number for row in numbered_df.collect()] == list(range(101, 3101))


def test_rank_by_counting_leaves_gaps_after_ties(spark):
    rows = [(1, "a", 10), (2, "a", 10), (3, "a", 20), (4, "b", 20)]
    df = create_literal_table(spark, rows, "id int, team string, rate int")
    ranked_df = ranking.rank_by_counting(df, ["team"], "rate", spread="id")
    expected = [(1, 1, 3), (2, 1, 3), (3, 3, 3), (4, 1, 1)]
    assert_same_rows(ranked_df.select("id", "rank", "n_ranked").collect(), expected)


@pytest.mark.parametrize("n", [2, 1200])
def test_top_per_group_with_small_and_large_n(spark, n):
    df = spark.range(9000).withColumn("team", F.col("id") % 2)
    top_df = ranking.top_per_group(df, ["team"], ["id"], n)
    assert_same_rows(top_df.collect(), [(i, i % 2, i // 2 + 1) for i in range(2 * n)])


def test_quantiles_match_numpy_for_group_spanning_many_tasks(spark):
    rng = random.Random(3)
    groups = {
        "large": [1e6 + rng.random() for _ in range(2000)] + [1e6] * 900,
        "two": [1.0, 4.0],
    }
    counts = [
        (name, *entry) for name in groups for entry in Counter(groups[name]).items()
    ]
    histogram_df = create_literal_table(
        spark, counts, "name string, value double, weight bigint"
    )
    expected_stats = [
        (
            name,
            len(v),
            np.mean(v),
            np.std(v, ddof=1),
            *np.quantile(v, [0, 0.25, 0.5, 0.75, 1]),
        )
        for name, v in groups.items()
    ]
    assert_same_rows(describe(histogram_df, ["name"]).collect(), expected_stats)
    expected_quartiles = [
        (name, *np.quantile(values, [0.25, 0.5, 0.75], method="inverted_cdf"))
        for name, values in groups.items()
    ]
    assert (
        sorted(collect_rows(weighted_quartiles(histogram_df, ["name"])))
        == expected_quartiles
    )


def test_substring_match_returns_lowest_matching_id(spark):
    texts = generate_random_strings(1, 150, (0, 30))
    probes = generate_random_strings(2, 200, (1, 9)) + [
        text[2:] for text in texts if len(text) > 2
    ]
    result_df = find_first_substring_match(
        create_literal_table(spark, ([probe] for probe in probes), "probe string"),
        create_literal_table(spark, enumerate(texts), "id bigint, text string"),
        "id",
    )
    matches = {p: [i for i, text in enumerate(texts) if p in text] for p in probes}
    assert dict(collect_rows(result_df)) == {
        probe: ids[0] for probe, ids in matches.items() if ids
    }


def absorbed(spark, names, probe_length, **kwargs):
    rows = [
        (name, name.lower(), name[:probe_length].lower(), n)
        for n, name in enumerate(names)
    ]
    df = create_literal_table(
        spark, rows, "name string, text string, probe string, turn int"
    )
    return dict(
        collect_rows(assign_canonical_names(df, **kwargs).select("name", "founder"))
    )


def deduplicate_names_sequentially(names, probe_length):
    canonical_names, result = [], {}
    for name in names:
        probe = name[:probe_length].lower()
        result[name] = next(
            (candidate for candidate in canonical_names if probe in candidate.lower()),
            name,
        )
        if result[name] == name:
            canonical_names.append(name)
    return result


@pytest.mark.parametrize("claims_per_task", [10**6, 150])
def test_canonical_names_match_sequential_deduplication(spark, claims_per_task):
    # The last two names do not contain their own probe because a final sigma lowercases differently.
    names = [
        *dict.fromkeys(generate_random_strings(5, 400, (2, 12), "abcdA")),
        "ΑΒΓΣΔ",
        "ΑΒΓΣΕ",
    ]
    actual = absorbed(spark, names, 4, claims_per_task=claims_per_task)
    assert actual == deduplicate_names_sequentially(names, 4)


def test_name_deduplication_is_not_transitive_along_long_chain(spark):
    names = [f"<{n:04d}><{n + 1:04d}>" for n in range(2000)]
    assert absorbed(spark, names, 6, claims_per_task=1000) == {
        name: names[n - n % 2] for n, name in enumerate(names)
    }


@pytest.mark.parametrize("max_links_in_one_task", [10**6, 60])
def test_connected_components_for_chain_star_and_pairs(spark, max_links_in_one_task):
    groups = [
        range(300),
        range(1000, 1200),
        *(range(n, n + 2) for n in range(2000, 2020, 2)),
    ]
    edges = [(n, n + 1) for n in range(299)] + [(1100, n) for n in groups[1]]
    edges += [tuple(pair) for pair in groups[2:]] * 2 + [(5000, 5000)]
    result_df = connected_components(
        create_literal_table(spark, edges, "a int, b int"), max_links_in_one_task
    )
    members_df = result_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    assert sorted(nodes for _, nodes in members_df.collect()) == [
        list(group) for group in groups
    ]


@pytest.mark.parametrize(("threshold", "pairs_per_entry"), [(0.3, 4), (0.6, 0)])
def test_similarity_search_matches_brute_force(spark, threshold, pairs_per_entry):
    templates = ("{}", "école {}", "institut {} des sciences et des techniques")
    corpus, queries = (
        [
            template.format(word)
            for template in templates
            for word in generate_random_strings(seed, 70, (0, 9))
        ]
        for seed in (8, 9)
    )
    matches = find_most_similar(
        create_literal_table(spark, ([text] for text in queries), "text string"),
        create_literal_table(spark, enumerate(corpus), "id bigint, text string"),
        threshold,
        first_look=1,
        pairs_per_entry=pairs_per_entry,
    ).collect()
    best_scores = {
        text: max(trigram_similarity(text, candidate) for candidate in corpus)
        for text in queries
    }
    assert {row.text: row.similarity for row in matches} == {
        text: score for text, score in best_scores.items() if score >= threshold
    }
    assert all(
        trigram_similarity(row.text, corpus[row.id]) == row.similarity
        for row in matches
    )


def test_similarity_search_bounds_shuffle_size_for_frequent_trigrams(
    spark, monkeypatch
):
    corpus, queries = (
        generate_random_strings(seed, 60, (40, 60), "abcd") for seed in (10, 11)
    )
    join_input_counts = []

    def salted_join_spy(rows, parent, *args, **kwargs):
        join_input_counts.append(rows.count() + parent.count())
        return joins.salted_join(rows, parent, *args, **kwargs)

    monkeypatch.setattr(similarity, "salted_join", salted_join_spy)
    matches = find_most_similar(
        create_literal_table(spark, zip(queries), "text string"),
        create_literal_table(spark, enumerate(corpus), "id bigint, text string"),
        0.5,
        pairs_per_entry=0,
    ).collect()
    best_scores = {
        text: max(trigram_similarity(text, candidate) for candidate in corpus)
        for text in queries
    }
    assert matches and {row.text: row.similarity for row in matches} == {
        text: score for text, score in best_scores.items() if score >= 0.5
    }
    assert max(join_input_counts) <= 3 * sum(map(len, corpus + queries))
