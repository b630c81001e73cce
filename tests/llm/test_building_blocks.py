from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cursus.llm import batches
from cursus.llm.frames import deduplicate_by_id, with_exclusive_running_total
from cursus.llm.hashing import PerfectHash
from cursus.llm.token_ids import ID_TYPE, CachingSegmentEncoder
from cursus.llm.words import shingle_sets
from cursus.sources.tables import create_literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_prose, shingles, to_arrow_strings


@pytest.mark.parametrize("size", [0, 1, 2, 3, 7, 100, 50_000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    keys = np.random.default_rng(size).permutation(3 * size)[:size] - size
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(size))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([4, 5, 4]))


@settings(database=None, deadline=None)
@given(st.lists(st.text("aAbÉé \n\x0b ", max_size=30), min_size=1, max_size=5))
def test_shingle_set_sizes_and_overlaps_match_reference(texts):
    hashed_sets = shingle_sets(to_arrow_strings(texts))
    reference_sets = [shingles(text) for text in texts]
    for hashed, reference in zip(hashed_sets, reference_sets, strict=True):
        assert len(hashed) == len(reference)
        assert len(np.intersect1d(hashed, hashed_sets[0])) == len(
            reference & reference_sets[0]
        )


def test_shingle_sets_handle_edge_case_texts():
    sizes = [
        len(hashes)
        for hashes in shingle_sets(to_arrow_strings(["pad", *EDGE_CASE_TEXTS])[1:])
    ]
    assert sizes == [len(shingles(text)) for text in EDGE_CASE_TEXTS]


def test_slices_are_bounded_and_do_not_split_texts():
    texts = ["a" * 900_000] * 7 + [None, "b" * 5_000_000, "c"]
    slices = [
        text_slice.to_pylist()
        for text_slice in batches.iter_text_slices(pa.array(texts))
    ]
    assert sum(slices, []) == [text or "" for text in texts]
    assert all(
        len("".join(text_slice[1:])) <= batches.SLICE_BYTES for text_slice in slices
    )


@pytest.mark.parametrize("capacity", [2, 64, 4096])
def test_segment_cache_preserves_token_ids_at_any_capacity(capacity):
    def encode_as_bytes(segments):
        data, offsets = batches.flatten_bytes(pa.array(segments))
        return data.astype(ID_TYPE), offsets

    encoder = CachingSegmentEncoder(encode_as_bytes, capacity)
    for text in [*(make_prose(30, n % 40) for n in range(100)), *EDGE_CASE_TEXTS]:
        ids, offsets = encoder.encode(to_arrow_strings([text]))
        assert (list(ids), list(offsets)) == (
            list((text or "").encode()),
            [0, len(ids)],
        )


def test_groups_span_batch_boundaries():
    record_batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3])
    ]
    assert [
        sum(map(len, group))
        for group in batches.group_sorted_batches(record_batches, "key")
    ] == [2, 3, 1]


def test_deduplicate_by_id_keeps_first_row_in_sort_order_and_all_null_ids(spark):
    rows = [
        (1, "b", 1),
        (1, "a", 3),
        (1, "a", 2),
        (2, None, 0),
        (None, "x", 0),
        (None, "x", 0),
    ]
    df = create_literal_table(spark, rows, "id long, text string, chosen int")
    actual = sorted(map(tuple, deduplicate_by_id(df, "id", "text").collect()), key=str)
    assert actual == [(1, "a", 2), (2, None, 0), (None, "x", 0), (None, "x", 0)]


def test_running_totals_span_range_partitions(spark, as_on_a_cluster):
    rows = [("hot" if n % 10 else f"rare{n % 30}", -n, n % 7) for n in range(600)]
    df = create_literal_table(spark, rows, "name string, turn int, amount long")
    actual = (
        with_exclusive_running_total(df, ["name"], ["turn"], "amount")
        .orderBy("turn")
        .collect()
    )
    for name in {row.name for row in actual}:
        group = [row for row in actual if row.name == name]
        assert [row.total_before for row in group] == [
            0,
            *accumulate(row.amount for row in group),
        ][:-1]
