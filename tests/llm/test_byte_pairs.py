import base64
import hashlib
import random
import struct
from unicodedata import category

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cursus.llm.byte_pairs import (
    RANKS_FILE,
    SPLIT_PATTERN,
    BytePairCodec,
    merge_bytes,
    token_round_trips,
)
from cursus.llm.frames import read_table
from cursus.llm.token_ids import resolve_tokenizer_path
from cursus.sources.tables import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    make_prose,
    make_texts_df,
)


def read_ranks(name):
    lines = map(bytes.split, resolve_tokenizer_path(name).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def make_reference_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


RANKS = read_ranks(RANKS_FILE)
UNSPLIT_ENCODING = make_reference_encoding(RANKS, r"(?s).+")


@settings(database=None, deadline=None)
@given(st.text("aeht né漢0", min_size=1, max_size=40))
def test_merge_bytes_matches_tiktoken(text):
    assert merge_bytes(text.encode(), RANKS) == UNSPLIT_ENCODING.encode_ordinary(text)


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(0)
    fragments = [*"  \n\n\t\r'stdé9.!", " ", "\u0085", " ", "　", "\x1f", "à", "the"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(3000)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, make_prose(400_000, 1), *EDGE_CASE_TEXTS]
    codec = BytePairCodec(spark, resolve_tokenizer_path(name))
    reference = make_reference_encoding(read_ranks(name))
    encoded = make_texts_df(spark, texts).select(codec.encode("text").alias("text"))
    result = encoded.select("text", codec.decode("text"))
    assert "Exchange" not in get_executed_plan(result)
    for text, (ids, decoded) in zip(texts, result.collect(), strict=True):
        assert ids == reference.encode_ordinary(text or "")
        assert decoded == (text or "").encode()


def test_pretokenization_matches_tiktoken_for_assigned_code_points(spark):
    characters = [
        c for c in map(chr, range(0xF0000)) if category(c) not in ("Cn", "Cs")
    ]
    starts = range(0, len(characters), 500)
    texts = [
        "".join(f"{c}'s 1{c}" for c in characters[start : start + 500])
        for start in starts
    ]
    codec = BytePairCodec(spark, resolve_tokenizer_path(RANKS_FILE))
    reference = make_reference_encoding(RANKS)
    actual = (
        make_texts_df(spark, texts)
        .select(codec.encode("text"))
        .toArrow()
        .column(0)
        .to_pylist()
    )
    mismatches = [
        t[0] for t, ids in zip(texts, actual) if ids != reference.encode_ordinary(t)
    ]
    assert mismatches == []


def test_unknown_and_null_ids_decode_to_the_replacement_character(spark):
    rows = [([RANKS[b"a"], 10**6, None, -1],), (None,), ([],)]
    df = create_literal_table(spark, rows, "ids array<int>")
    codec = BytePairCodec(spark, resolve_tokenizer_path(RANKS_FILE))
    decoded = [row[0].decode() for row in df.select(codec.decode("ids")).collect()]
    assert decoded == ["a���", "", ""]
    assert (
        make_texts_df(spark, []).select(codec.decode(codec.encode("text"))).collect()
        == []
    )


def test_ranks_must_cover_all_bytes(spark, tmp_path):
    (tmp_path / "few.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every single byte"):
        BytePairCodec(spark, tmp_path / "few.tiktoken")


def test_document_token_counts_and_digests_match_reference(spark, small_tables):
    texts = dict(
        read_table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    result = token_round_trips(spark, small_tables).collect()
    reference = make_reference_encoding(RANKS)
    assert len(result) == len(texts)
    for row in result:
        ids = reference.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert (
            row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        )
