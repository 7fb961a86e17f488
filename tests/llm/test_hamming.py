import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from floodmark.llm.hamming import MultiIndex, find_nearest_codes
from floodmark.llm.vectors import binary_quantize
from tests.llm.corpus import with_conflicting_columns
from tests.support import frame, tuples

SCHEMA = "id long, code binary"


def distance(left, right):
    return (int.from_bytes(left) ^ int.from_bytes(right)).bit_count()


@settings(max_examples=60, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 400),
    st.sampled_from([1, 3, 8, 17]),
    st.integers(1, 12),
)
def test_index_search_matches_linear_scan(seed, num_codes, code_bytes, k):
    rng = np.random.default_rng(seed)
    codes, queries = (
        np.packbits(rng.random((count, 8 * code_bytes)) < rng.random(), axis=1)
        for count in (num_codes, 5)
    )
    distances, rows = MultiIndex(codes).search(queries, k)
    for query, *actual in zip(queries, distances, rows):
        assert (
            list(zip(*actual))
            == sorted((distance(query, code), row) for row, code in enumerate(codes))[
                :k
            ]
        )


def test_sharded_block_search_returns_exact_neighbours(spark):
    rng = random.Random(0)
    items = [(i, rng.randbytes(8)) for i in range(600)] + [
        (i, bytes(8)) for i in range(600, 900)
    ]
    items += [
        items[20],
        (40, rng.randbytes(8)),
        (None, bytes(8)),
        (920, None),
        (940, b""),
    ]
    items += [(960, b"ab"), (961, b"ac")]
    queries = [item for item in items if (item[0] or 0) % 20 == 0] + [
        (5000, b"no peers!")
    ]
    valid_items = {(key, code) for key, code in items if key is not None and code}

    def find_nearest(query_code):
        return sorted(
            (distance(query_code, code), key)
            for key, code in valid_items
            if len(code) == len(query_code)
        )[:7]

    expected = [
        (query_id, rank, key, hamming_distance)
        for query_id, query_code in valid_items & set(queries)
        for rank, (hamming_distance, key) in enumerate(find_nearest(query_code), 1)
    ]
    queries_df, items_df = (
        with_conflicting_columns(frame(spark, SCHEMA, *rows))
        for rows in (queries, items)
    )
    assert tuples(
        find_nearest_codes(queries_df, items_df, k=7, shard_rows=150, block_rows=16)
    ) == sorted(expected)


@pytest.mark.parametrize("queries, items", [([], [(1, b"a")]), ([(1, b"a")], [])])
def test_empty_queries_or_items_return_no_rows(spark, queries, items):
    assert not tuples(
        find_nearest_codes(frame(spark, SCHEMA, *queries), frame(spark, SCHEMA, *items))
    )


def test_binary_quantize_packs_sign_bits(spark):
    vectors = [
        [1.0, -1.0, 0.0, 2.0, -0.0, -3.0, -1.0, 0.1, 5.0],
        [-1.0],
        None,
        [],
        [0.0],
        [1.0, None],
        [np.nan],
    ]
    df = frame(spark, "id int, vector array<float>", *enumerate(vectors))
    assert [code for _, code in tuples(df, "id", binary_quantize(F.col("vector")))] == [
        b"\x91\x80",
        b"\0",
        *[None] * 5,
    ]
