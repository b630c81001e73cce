import pytest
from pyspark.sql import functions as F

from cursus.llm.fingerprints import (
    serialise_sketch,
    downsample_sketch,
    containment,
    containment_in_corpus,
    fingerprint,
    merge_sketches,
    estimate_jaccard,
)
from cursus.sources.tables import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    make_prose,
    shingles,
    make_texts_df,
    words,
)


def fingerprint_pairs(spark, pairs, **kwargs):
    df = create_literal_table(spark, pairs, "one string, other string")
    return df.select(*(fingerprint(name, **kwargs).alias(name) for name in df.columns))


def test_unsampled_sketches_give_exact_containment_and_jaccard(spark):
    pairs = [
        (make_prose(60, 0), make_prose(n, 0) + " " + make_prose(40, 1))
        for n in (0, 10, 35, 60)
    ]
    sketches = fingerprint_pairs(spark, pairs, fraction=1)
    actual = sketches.select(
        containment("one", "other"), estimate_jaccard("one", "other")
    ).collect()
    for row, (left, right) in zip(
        actual, ([shingles(text) for text in pair] for pair in pairs)
    ):
        n_shared = len(left & right)
        assert tuple(row) == pytest.approx(
            (n_shared / len(left), n_shared / len(left | right))
        )


def test_estimates_containment_in_much_longer_text(spark):
    book = words(200_000, "book")
    excerpt = " ".join(book[-2000:])
    half_copied = " ".join(book[5000:6000] + words(1000, "own"))
    sketches = fingerprint_pairs(
        spark, [(text, " ".join(book)) for text in (excerpt, half_copied)]
    )
    metrics = (
        containment("one", "other"),
        estimate_jaccard("one", "other"),
        F.size("other"),
    )
    full_match, partial_match = sketches.select(*metrics).collect()
    assert full_match[0] == 1 and partial_match[0] == pytest.approx(0.5, abs=0.1)
    assert full_match[1] < 0.02 and full_match[2] == pytest.approx(
        200_000 / 8, rel=0.05
    )


def test_merged_and_downsampled_sketches_match_direct_computation(spark):
    tokens = words(900, 0)
    texts = [" ".join(part) for part in (tokens[:504], tokens[500:], tokens)]
    df = create_literal_table(spark, [texts], "start string, rest string, whole string")
    merged, downsampled, full_sketch, sparse_sketch = df.select(
        merge_sketches(fingerprint("start"), fingerprint("rest")),
        downsample_sketch(fingerprint("whole"), 1 / 32),
        fingerprint("whole"),
        fingerprint("whole", 1 / 32),
    ).first()
    assert (
        merged == full_sketch
        and downsampled == sparse_sketch
        and 0 < len(sparse_sketch) < len(full_sketch)
    )


def test_handles_edge_case_texts_duplicates_and_empty_input(spark):
    sketches = fingerprint_pairs(
        spark, zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS), fraction=1
    )
    assert "Exchange" not in get_executed_plan(sketches)
    assert get_executed_plan(sketches).count("ArrowEvalPython") == 1
    columns = (
        serialise_sketch("one"),
        estimate_jaccard("one", "other"),
        containment("one", "other"),
    )
    for text, row in zip(
        EDGE_CASE_TEXTS, sketches.select("one", *columns).collect(), strict=True
    ):
        assert len(row.one) == len(shingles(text))
        assert row[1:] == (",".join(map(str, row.one)), 1, 1 if row.one else None)
    assert fingerprint_pairs(spark, []).collect() == []


def test_corpus_containment_combines_matches_across_documents(spark, as_on_a_cluster):
    def make_sketches_df(texts):
        return make_texts_df(spark, texts).withColumns(
            {"sketch": fingerprint("text", 1), "hash": F.lit("mine")}
        )

    combined_text = f"{make_prose(54, 1)} {make_prose(54, 2)}"
    documents = make_sketches_df([combined_text, make_prose(50, 3), None])
    actual = containment_in_corpus(
        documents,
        make_sketches_df([make_prose(90, 1)] * 50 + [make_prose(90, 2), None]),
    )
    assert dict(actual.collect()) == {0: 100 / 104, 1: 0, 2: None}
