import struct
import zlib

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from cursus.llm.frames import read_table
from cursus.llm.token_ids import resolve_tokenizer_path
from cursus.llm.token_store import (
    TOKENIZER_FILE,
    open_token_store,
    stored_token_checksums,
    write_token_store,
)
from cursus.sources.tables import create_literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_prose, make_texts_df


def expected_rows(texts, eos_id=2, name=TOKENIZER_FILE):
    """Return ``(doc_id, start, n_tokens, ids)`` rows by encoding each full text independently."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    rows, start = [], 0
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        rows.append((doc_id, start, len(ids), ids))
        start += len(ids)
    return rows


def read_all(spark, store):
    return sorted(map(tuple, store.read(store.keys(spark)).collect()))


def test_reads_documents_by_key_across_shards(spark, tmp_path, as_on_a_cluster):
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(60_000, 0),
        *(make_prose(n % 40, n) for n in range(400)),
    ]
    texts_by_id = {(-3) ** (n % 30) * 1000 + n: text for n, text in enumerate(texts)}
    documents_df = create_literal_table(
        spark, texts_by_id.items(), "doc_id long, text string"
    )
    root = tmp_path / "token store"
    write_token_store(
        documents_df,
        str(root),
        resolve_tokenizer_path(TOKENIZER_FILE),
        2,
        keys_per_index_file=50,
    )
    store = open_token_store(spark, str(root))
    expected = expected_rows(texts_by_id)

    assert read_all(spark, store) == expected
    shards = list(root.glob("shards/*.bin"))
    assert len(shards) > 1 < len(store.index)
    assert sum(len(np.fromfile(shard, "<u2")) for shard in shards) == sum(
        r[2] for r in expected
    )
    # Simulate a partially written shard left by a failed task.
    (root / "shards" / f"{0:016x}.bin").write_bytes(b"\xff" * 7)
    assert all(list(store.get(doc_id)) == ids for doc_id, _, _, ids in expected)
    assert all(store.get(10**17 + n) is None for n in range(300))
    keys_df = create_literal_table(
        spark, [(1000,), (None,), (5,), (1000,)], "wanted long"
    )
    assert list(map(tuple, store.read(keys_df, "wanted").collect())) == [
        row for row in expected if row[0] == 1000
    ]
    assert store.read(keys_df.filter("wanted = 5"), "wanted").collect() == []


def test_handles_null_ids_duplicate_ids_and_column_collisions(spark, tmp_path):
    rows = [(1, "b", 0), (1, "a", 0), (None, "c", 0), (2, "d", 0), (2, "d", 0)]
    documents_df = create_literal_table(
        spark, rows, "doc_id int, text string, shard int"
    )
    store = write_token_store(
        documents_df, str(tmp_path), resolve_tokenizer_path(TOKENIZER_FILE), 70_000
    )
    assert store.id_type == "<u4"
    assert read_all(spark, store) == expected_rows({1: "a", 2: "d"}, 70_000)


def test_other_tokenizer_type_encodes_unsplit_texts(spark, tmp_path):
    texts = ["Some  WORDS, and\nmore", None]
    name = "word_bpe_49k.json"
    store = write_token_store(
        make_texts_df(spark, texts), str(tmp_path), resolve_tokenizer_path(name), 2
    )
    assert read_all(spark, store) == expected_rows(dict(enumerate(texts)), name=name)


def test_empty_store_returns_no_rows_and_rejects_overwrite(spark, tmp_path):
    args = (
        make_texts_df(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER_FILE),
        2,
    )
    store = write_token_store(*args)
    assert (read_all(spark, store), store.get(0)) == ([], None)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(*args)


def test_stored_checksums_match_reference_encoding(spark, small_tables):
    texts = dict(
        read_table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    assert sorted(
        map(tuple, stored_token_checksums(spark, small_tables).collect())
    ) == [
        (doc_id, start, n_tokens, zlib.crc32(struct.pack(f"<{n_tokens}I", *ids)))
        for doc_id, start, n_tokens, ids in expected_rows(texts)
    ]
