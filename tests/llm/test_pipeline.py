"""The toxic terms and email addresses in these test documents are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cursus.llm.byte_pairs import RANKS_FILE, BytePairCodec
from cursus.llm.token_ids import resolve_tokenizer_path
from cursus.runtime.scratch import materialize
from cursus.sources.tables import create_literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_prose

CLEAN_DOCS = [(n, make_prose(60, n), "small" if n < 3 else "vast") for n in range(60)]
TOXIC_DOCS = [
    (n, f"{make_prose(50, n)} snarfle vorgax", "vast") for n in range(100, 120)
]
INJECTED_DOCS = [
    (200, f"{make_prose(30, 200)} vorgax snarfle", "small"),
    (201, CLEAN_DOCS[0][1], "vast"),
    (202, f"{CLEAN_DOCS[1][1]} end", "small"),
    (203, "write to someone@example.org today", "small"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], int(row in TOXIC_DOCS)) for row in CLEAN_DOCS + TOXIC_DOCS]
    make_documents_df(spark, CLEAN_DOCS + TOXIC_DOCS + INJECTED_DOCS).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_literal_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_token_ids_reflect_all_pipeline_stages(spark, tables):
    codec = BytePairCodec(spark, resolve_tokenizer_path(RANKS_FILE))
    decoded_text = codec.decode("token_ids").cast("string")
    rows = corpus_pipeline.run(spark, tables).withColumn("text", decoded_text).collect()
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)
    expected_counts = {(n, text): 3 for n, text, _ in CLEAN_DOCS[:3]} | {
        (203, "write to [EMAIL] today"): 3
    }
    assert (
        Counter((row.doc_id, row.text) for row in rows if row.source == "small")
        == expected_counts
    )
    vast_ids = [row.doc_id for row in rows if row.source == "vast"]
    assert len(vast_ids) == len(set(vast_ids)) == 51 and set(vast_ids) < set(
        range(3, 60)
    )


def test_stages_handle_edge_cases_duplicates_and_column_collisions(spark, tables):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] * 2 + [
        (None, "no id", None)
    ]
    colliding_names = ("toxic", "kept", "spans", "copies", "token_ids", "n_tokens")
    df = make_documents_df(spark, rows).withColumns(
        dict.fromkeys(colliding_names, F.lit("mine"))
    )
    df = df.withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.lit(None).cast("long")}
    )
    input_dtypes, row_counts = df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = materialize(stage(spark, df, tables))
        row_counts.append(df.count())
    assert row_counts == [len(rows)] + [len(EDGE_CASE_TEXTS) + 1] * 4


def test_stages_handle_empty_input(spark, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_documents_df(spark, []), tables).collect() == []
