import random
from itertools import combinations

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cursus.llm.hashing import splitmix64
from cursus.llm.jaccard import OTHERS_PER_PROBE, find_spanning_links
from cursus.llm.minhash import CirculantMinHash
from cursus.llm.near_duplicates import (
    DUPLICATE_CLASSES_SQL,
    drop_near_duplicates,
    duplicate_classes,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    shingles,
    make_texts_df,
    words,
)


def is_similar(left, right, threshold_pct):
    return bool(left) and 100 * len(left & right) >= threshold_pct * len(left | right)


def reference_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_deduplicate(texts, threshold_pct):
    sets = [shingles(text) for text in texts]
    pairs = combinations(range(len(sets)), 2)
    edges = (
        pair
        for pair in pairs
        if is_similar(sets[pair[0]], sets[pair[1]], threshold_pct)
    )
    labels = reference_components(len(sets), edges)
    return [(n, len(sets[n]), label, n == label) for n, label in enumerate(labels)]


def make_adversarial_corpus():
    """Build duplicates, similarity chains, near-threshold clusters and texts sharing a passage."""
    rng = random.Random(0)

    def replace_random_words(original, n_edits):
        positions = rng.sample(range(len(original)), n_edits)
        return " ".join(
            f"{rng.random()}" if n in positions else w for n, w in enumerate(original)
        )

    chain_words = words(400, "road")
    passage = make_prose(100, "passage")
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "TWO words", "É", "é"]
    texts += [make_prose(50, "copy")] * 60 + [
        make_prose(50, "copy").upper().replace(" ", "\n ")
    ]
    texts += [replace_random_words(words(300, "near"), 1) for _ in range(60)]
    texts += [
        replace_random_words(words(150, "edge"), rng.randint(1, 3)) for _ in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 120]) for start in range(0, 280, 8)]
    texts += [f"{passage} {make_prose(rng.randint(3, 40), n)}" for n in range(90)]
    texts += [f"{passage} {make_prose(35, 'twin')} {suffix}" for suffix in "ab"]
    texts += [
        make_prose(20_000, "long"),
        make_prose(20_000, "long") + " end",
        make_prose(9_000, "long"),
    ]
    texts += [
        make_prose(24, "exact"),
        make_prose(21, "exact"),
        make_prose(104, "under"),
        make_prose(88, "under"),
    ]
    rng.shuffle(texts)
    return texts


def test_signature_is_minimum_under_each_circular_shift():
    minhash = CirculantMinHash(seed=1, n_coordinates=16, universe=4096)
    members = (
        np.random.default_rng(0).choice(4096, 700, replace=False).astype(np.uint64)
    )
    shifted = [np.roll(minhash.order, shift) for shift in range(1, 17)]
    assert list(minhash.signature(members)) == [
        s[minhash.scatter[members]].min() for s in shifted
    ]


def test_signature_agreement_estimates_jaccard_similarity():
    minhash = CirculantMinHash(seed=0)
    agreement = [
        np.mean(minhash.signature(hashes[:90]) == minhash.signature(hashes[10:]))
        for hashes in splitmix64(np.arange(20_000)).reshape(200, 100)
    ]
    assert np.mean(agreement) == pytest.approx(0.8, abs=0.01)
    assert np.std(agreement) < 0.03


@settings(database=None, deadline=None)
@given(st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=12))
def test_spanning_links_preserve_connected_components(sets):
    nodes = np.arange(len(sets))
    edges = list(
        find_spanning_links(
            [np.array(sorted(members)) for members in sets], nodes, nodes, 60
        )
    )
    similar_pairs = [
        (a, b) for a, b in combinations(nodes, 2) if is_similar(sets[a], sets[b], 60)
    ]
    assert all(is_similar(sets[a], sets[b], 60) for a, b in edges) and len(edges) < len(
        sets
    )
    assert reference_components(len(sets), edges) == reference_components(
        len(sets), similar_pairs
    )


def test_clusters_match_brute_force(spark):
    texts = make_adversarial_corpus()
    actual = cluster_near_duplicates(make_texts_df(spark, texts), 85)
    assert sorted(map(tuple, actual.collect())) == brute_force_deduplicate(texts, 85)


def test_clusters_match_brute_force_when_groups_are_split_into_blocks(
    spark, as_on_a_cluster
):
    texts = make_adversarial_corpus()
    actual = cluster_near_duplicates(
        make_texts_df(spark, texts), shingles_per_block=2000
    )
    assert sorted(map(tuple, actual.collect())) == brute_force_deduplicate(texts, 80)


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    text = make_prose(80, 1)
    other_text = make_prose(80, 2)
    expected_rows = [
        (-4, f"{text} end", None),
        (7, other_text, "b"),
        (8, None, "b"),
        (9, None, "b"),
    ]
    expected_rows += [(None, text, "c")] * 2
    duplicate_rows = [
        (3, text, "a"),
        (3, text, "a"),
        (7, other_text, "b"),
        (7, f"zz {other_text}", "b"),
    ]
    colliding_columns = dict.fromkeys(
        ("kept", "dropped_id", "component_id", "sketch"), F.lit("mine")
    )
    actual = drop_near_duplicates(
        make_documents_df(spark, duplicate_rows + expected_rows).withColumns(
            colliding_columns
        )
    )
    expected = make_documents_df(spark, expected_rows).withColumns(colliding_columns)
    assert actual.columns == expected.columns
    assert sorted(actual.collect(), key=str) == sorted(expected.collect(), key=str)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_texts_df(spark, [])).collect() == []


def test_document_clusters_match_reference_sql(spark, medium_tables):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_tables}/documents.parquet").create_view("documents")
        expected = conn.sql(DUPLICATE_CLASSES_SQL).fetchall()
    assert sorted(
        map(tuple, duplicate_classes(spark, medium_tables).collect())
    ) == sorted(expected)


def test_large_cluster_stays_connected_across_blocks(spark):
    texts = [
        f"{make_prose(60, 'crowd')} ending{n}" for n in range(10 * OTHERS_PER_PROBE)
    ]
    actual = cluster_near_duplicates(make_texts_df(spark, texts)).collect()
    assert sorted(actual) == [(n, 57, 0, n == 0) for n in range(len(texts))]
