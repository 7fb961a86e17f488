import random
import re
from collections import Counter
from itertools import combinations

import pytest

from floodmark.llm.jaccard import JaccardJoin
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    mutate_text,
    prose,
    with_conflicting_columns,
)
from tests.support import records, tuples


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
        if words
        else set()
    )


def assert_matches_brute_force(spark, rows, join):
    sets = [shingles(text, join.width) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b])
        >= round(100 * join.threshold) * len(sets[a] | sets[b])
    ]
    expected = Counter()
    for i, component in enumerate(components(len(rows), edges)):
        representative = min(
            component,
            key=lambda member: (rows[member][0] is None, rows[member][0] or 0, member),
        )
        expected[
            rows[i][0],
            len(sets[i]),
            rows[representative][0],
            len(component),
            i == representative,
        ] += 1
    actual = records(join.components(with_conflicting_columns(documents(spark, rows))))
    assert Counter(tuple(row.values()) for row in actual) == expected
    return edges


def test_duplicates_chains_and_threshold_pairs_match_brute_force(spark):
    def make_numbered_words(prefix, num_words):
        return " ".join(f"{prefix}{number}" for number in range(num_words))

    long_text = prose(500, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD",
        "äöü straße İ ΟΔΟΣ",
        "a b",
        "A\tb ",
        "b a",
    ]
    texts += [long_text, mutate_text(long_text, 1, 100)]
    # Sets of 60 and 75 shingles have a Jaccard similarity of exactly 0.8 and fall in different bands.
    texts += [
        make_numbered_words("x", 64),
        make_numbered_words("x", 79),
        make_numbered_words("y", 63),
        make_numbered_words("y", 79),
    ]
    texts += [mutate_text(prose(seed % 25), seed, seed % 5) for seed in range(100)]
    chain_words = prose(600, 300).split(" ")
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    rows = [
        *enumerate(texts),
        (None, prose(3)),
        (None, None),
        (None, "alone"),
        (40, prose(700)),
    ]
    assert_matches_brute_force(spark, rows + [(900, prose(4))] * 70, JaccardJoin())


def test_near_duplicate_clusters_stay_connected_across_tiles(spark):
    boilerplate = prose(1, 100)
    texts = [mutate_text(prose(0, 100), seed, 1 + seed % 3) for seed in range(150)]
    texts += [mutate_text(texts[seed], -seed, 1) for seed in range(0, 150, 2)]
    texts += [f"{boilerplate} {prose(seed, seed % 30)}" for seed in range(10, 90)]
    random.Random(0).shuffle(texts)
    assert assert_matches_brute_force(
        spark, [*enumerate(texts)], JaccardJoin(tile_sets=12, common_shingles=150)
    )


def test_pairs_returns_all_edges_between_distinct_shingle_sets(spark):
    texts = [
        mutate_text(prose(seed % 3, 100), seed, 1 + seed % 2) for seed in range(60)
    ]
    sets = [shingles(text, 5) for text in texts]
    similarities = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(60), 2)
    }
    edges_df, members_df = JaccardJoin(tile_sets=8).pairs(
        documents(spark, [*enumerate([*texts, f" {texts[7]}", None])])
    )
    assert sorted(
        (min(a, b), max(a, b), similarity) for a, b, similarity in tuples(edges_df)
    ) == [
        (*pair, similarity)
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    ]
    assert tuples(members_df) == [*zip(range(60), range(60)), (60, 7)]


def test_custom_shingle_width_and_threshold(spark):
    rng = random.Random(2)
    texts = [
        " ".join(f"w{rng.randrange(60)}" for _ in range(rng.randrange(25)))
        for _ in range(200)
    ]
    assert assert_matches_brute_force(
        spark, [*enumerate(texts)], JaccardJoin(threshold=0.4, width=1)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_text(spark, rows):
    assert_matches_brute_force(spark, rows, JaccardJoin())


def test_deduplicate_keeps_one_full_row_per_component(spark):
    rows = [
        (3, prose(1)),
        *[(2, mutate_text(prose(1), 0, 1))] * 2,
        (4, prose(2)),
        (5, None),
        (6, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert tuples(deduplicated_df, "doc_id", "text", "record") == [
        (*row, "record!") for row in rows[2:]
    ]
