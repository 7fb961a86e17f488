import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from floodmark.llm.repeats import find_repeats, remove_repeats
from floodmark.llm.suffix_arrays import permuted_lcp_array, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    prose,
    with_conflicting_columns,
)
from tests.support import final_plan, records, tuples


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(1, 3), max_size=6), st.integers(1, 12)),
        max_size=8,
    )
)
def test_suffix_and_lcp_arrays_match_naive_sort(phrases):
    symbols = [
        *(
            symbol
            for phrase, repeat_count in phrases
            for symbol in phrase * repeat_count
        ),
        0,
    ]
    text = np.array(symbols, np.uint16)
    suffix_order = suffix_array(text)
    assert suffix_order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    predecessors, lcp_lengths = permuted_lcp_array(text, suffix_order)
    for prev_start, start in zip(suffix_order, suffix_order[1:]):
        common_prefix = os.path.commonprefix([symbols[prev_start:], symbols[start:]])
        assert (predecessors[start], lcp_lengths[start]) == (
            prev_start,
            len(common_prefix),
        )


def assert_matches_brute_force(spark, rows, window, **options):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[offset : offset + window]
        for text in texts
        for offset in range(len(text) - window + 1)
    )
    expected = Counter()
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for offset in range(len(text) - window + 1):
            if window_counts[text[offset : offset + window]] > 1:
                repeat_mask[offset : offset + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", repeat_mask))
        expected[
            doc_id,
            len(text),
            spans,
            bytes(
                byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
            ),
        ] += 1

    actual = records(
        find_repeats(
            with_conflicting_columns(documents(spark, rows)), window, **options
        )
    )
    assert expected == Counter(
        (
            row["doc_id"],
            row["n_bytes"],
            tuple(tuple(span.values()) for span in row["spans"]),
            row["kept"],
        )
        for row in actual
    )


def test_finds_duplicates_shared_passages_and_periodic_texts_across_shards(spark):
    passage = prose(1000, 60)
    long_text = prose(1001, 25_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(30)),
        *(mutate_text(prose(3), seed, 2) for seed in range(10)),
    ]
    texts += [
        f"{prose(seed, 30)} {passage} {prose(-seed, 30)}" for seed in range(100, 140)
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "c" * 3000,
        "ab" * 101,
        "spam " * 500,
        long_text + long_text[65_400:65_700],
    ]
    # Matches that cross a document boundary or are only 199 bytes long must not count as repeats.
    digits = "".join(map(str, range(1000, 1100)))
    texts += [digits[:150], digits[150:300], digits[:300], f"<{digits[50:249]}>"]
    rows = [
        *enumerate(texts),
        (None, prose(4)),
        (5, prose(2000)),
        *[(900, prose(2001))] * 100,
        *[(901, "short")] * 2,
    ]
    assert_matches_brute_force(spark, rows, 200, shard_bytes=30_000)


def test_shard_skewed_by_frequent_line_is_split_by_longer_anchors(spark):
    line = "".join(map(str, range(1000, 1045)))
    passage = prose(1, 45)
    texts = [
        f"{prose(seed, 9)} {line if seed % 3 else passage} {prose(1000 + seed % 70, 9)}"
        for seed in range(2, 120)
    ]
    assert_matches_brute_force(spark, [*enumerate(texts)], 200, shard_bytes=2_000)


def test_finds_excerpts_of_fully_duplicated_text(spark):
    original = prose(1, 900)
    excerpts = [f"<{original[400 * i : 400 * i + 195 + i]}>" for i in range(10)]
    assert_matches_brute_force(
        spark, [*enumerate([original, original, *excerpts])], 200, shard_bytes=2_000
    )


def test_corpus_with_only_duplicates(spark):
    assert_matches_brute_force(spark, [*enumerate([prose(1), prose(2)] * 2)], 200)


@pytest.mark.parametrize("window", [1, 14, 33])
def test_random_texts_over_two_letter_alphabet(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab", [window // 8 + 1, 1], k=rng.randrange(150)))
        for _ in range(60)
    ]
    assert_matches_brute_force(
        spark, [*enumerate([*texts, "z"])], window, shard_bytes=5_000
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text(spark, rows):
    assert_matches_brute_force(spark, rows, 200)


def test_remove_repeats_preserves_schema_and_utf8_boundaries_without_shuffling_text(
    spark, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    passage = prose(1, 60)
    # The two accented letters share their first UTF-8 byte.
    rows = [(1, f"x{passage}é1"), (2, f"y{passage}è2"), (3, None), (4, "untouched é")]
    docs_df = with_conflicting_columns(
        documents(spark, rows).selectExpr("*", "CAST(-1 AS long) AS n_chars")
    )
    cleaned_df = remove_repeats(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert tuples(cleaned_df, "doc_id", "text", "n_chars", "row") == [
        (1, "x1", 2, "row!"),
        (2, "y2", 2, "row!"),
        (3, None, None, "row!"),
        (4, "untouched é", 11, "row!"),
    ]
    text_scans = [
        line
        for line in final_plan(cleaned_df).splitlines()
        if "FileScan" in line and "text#" in line
    ]
    assert text_scans and all("Bucketed: true" in line for line in text_scans)
