from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from cursus.llm.mixing import (
    SOURCE_TARGETS_SQL,
    Mixture,
    heuristic_quality,
    source_mixture,
)
from cursus.sources.tables import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    make_texts_df,
)

SCHEMA = "doc_id long, source string, size long, quality double"


def make_mixture(spark, rows, weights=(5, 2, 1), partitions=1, **kwargs):
    df = create_literal_table(spark, ((n, *row) for n, row in enumerate(rows)), SCHEMA)
    columns = {
        "size": F.col("size"),
        "quality": F.col("quality"),
        "identity": F.col("doc_id"),
    }
    return Mixture(df.repartition(partitions), weights, **columns, **kwargs)


def group_by_source(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    return rows_by_source


def assert_near_targets(rows):
    for source_rows in group_by_source(rows).values():
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert (
            abs(sampled_size - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = int(source_rows[0].target // source_rows[0].source_size)
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 3)}


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(
    spark, as_on_a_cluster
):
    # Sorted by code point with nulls last, the sources get weights 5, 2, 1 and 5.
    sizes = {"Z": 10, "a": 70, "é": 500, None: 420}
    rows = [
        (source, 2, 1.0) for source, size in sizes.items() for _ in range(size // 2)
    ]
    plan = make_mixture(spark, rows, partitions=5).plan().collect()
    targets = {row.source: row.target for row in plan}
    assert targets == pytest.approx(
        {"Z": 30, "a": 210, "é": 760 / 6, None: 760 * 5 / 6}
    )
    assert_near_targets(plan)
    assert sorted(make_mixture(spark, rows).plan().collect()) == sorted(plan)


def test_samples_documents_in_proportion_to_quality(spark):
    rows = [("web", 1, 4.0 if n % 2 else 1.0) for n in range(20_000)]
    counts_by_quality = Counter(
        row.quality for row in make_mixture(spark, rows, budget=0.05).sample().collect()
    )
    assert counts_by_quality.total() == 1000
    assert counts_by_quality[4] / counts_by_quality[1] == pytest.approx(4, rel=0.2)


def test_excludes_sources_missing_from_weight_mapping(spark):
    rows = [(source, 1, None) for source in ("a", "b", None) for _ in range(40)]
    sample = make_mixture(spark, rows, {"a": 3, None: 1}).sample().collect()
    assert Counter(row.source for row in sample) == {"a": 90, None: 30}


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (n if n % 3 else None, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(50, make_prose(9, 0), None)] * 3 + [
        (60, None, "blank"),
        (70, make_prose(30_000, 1), "long"),
    ]
    colliding_columns = dict.fromkeys(
        ("quota", "draw", "of", "key", "size"), F.lit("mine")
    )
    documents = make_documents_df(spark, rows).withColumns(colliding_columns)
    mixture = Mixture(documents)
    plan = mixture.plan().collect()
    sample = mixture.sample()
    assert len(plan) == len(rows)
    assert [(row.source_size, row.copies) for row in group_by_source(plan)[None]] == [
        (27, 3)
    ] * 3
    assert [(row.target, row.copies) for row in group_by_source(plan)["blank"]] == [
        (0, 0)
    ]
    assert sample.columns == documents.columns
    assert Counter(map(tuple, sample.collect())) == Counter(
        row[: len(documents.columns)] for row in plan for _ in range(row.copies)
    )


def test_empty_input_returns_no_rows(spark):
    assert Mixture(make_documents_df(spark, [])).sample().count() == 0


def test_heuristic_quality_penalises_symbols(spark):
    df = make_texts_df(spark, ["Plain words, here.", "BUY!! NOW!! $$$"])
    plain_score, spam_score = (
        row[0] for row in df.select(heuristic_quality("text")).collect()
    )
    assert plain_score == 1 and spam_score < 0.1


def test_source_targets_match_reference_sql(spark, small_tables):
    rows = source_mixture(spark, small_tables).collect()
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_tables}/documents.parquet").create_view("documents")
        expected = conn.sql(SOURCE_TARGETS_SQL).fetchall()
    assert {row.source: row.source_size for row in rows} == {
        row[0]: row[1] for row in expected
    }
    assert {r.source: r.target for r in rows} == pytest.approx(
        {r[0]: r[2] for r in expected}
    )
    assert all(row.taken == row.copies * row.size for row in rows)
    assert_near_targets(rows)
