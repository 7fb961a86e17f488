import random
import struct
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from floodmark.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_bins,
)
from floodmark.llm.lexicon import resolve_vocabulary_path
from floodmark.llm.packing import assemble_sequences, pack_documents
from floodmark.llm.tokenizing import TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import records


def min_bin_count(sizes, capacity):
    @cache
    def solve(remaining):
        """Return the minimum bin count for the remaining sizes and, for that count, the minimum last-bin load."""
        if not remaining:
            return 0, capacity
        candidates = []
        for i, size in enumerate(remaining):
            num_bins, load = solve(remaining[:i] + remaining[i + 1 :])
            candidates.append(
                (num_bins, load + size)
                if load + size <= capacity
                else (num_bins + 1, size)
            )
        return min(candidates)

    return solve(tuple(sorted(sizes)))[0]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, 30) | st.integers(6, 16), max_size=11))
def test_small_groups_are_packed_optimally(sizes):
    bins = pack_bins(sizes, 30, steps=10**6)
    assert Counter(size for bin_items in bins for size in bin_items) == Counter(sizes)
    assert all(sum(bin_items) <= 30 for bin_items in bins)
    assert bin_count_lower_bound(sizes, 30) <= len(bins) == min_bin_count(sizes, 30)


def test_search_outperforms_best_fit_and_falls_back_with_zero_budget():
    rng, sizes = random.Random(1), []
    for _ in range(20):
        first = rng.randint(380, 490)
        second = rng.randint(250, 255)
        sizes += [first, second, 1000 - first - second]
    assert (
        len(pack_bins(sizes, 1000, steps=10**6))
        == 20
        < len(best_fit_decreasing(sizes, 1000))
    )
    assert pack_bins(sizes, 1000, steps=0) == best_fit_decreasing(sizes, 1000)


def test_per_word_encoding_matches_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("word_bpe_49k.json"))
    rng = random.Random(0)
    fragments = [*"aZé.,'s t!?1İΣ\n\u0301\xa0\x1c\x85 日ǅ", "<|endoftext|>", "'ll"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(8000)]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    actual = TextEncoder(tokenizer.to_str())(pa.array(texts)).to_pylist()
    assert actual == [struct.pack(f"<{len(ids)}I", *ids) for ids in expected]


def expected_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            pieces[
                doc_id,
                start // capacity,
                start,
                len(chunk),
                struct.pack(f"<{len(chunk)}I", *chunk),
            ] += 1
    return pieces


def gapless_sequences(pieces, capacity):
    sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert 4 * piece["offset"] == len(sequences[piece["sequence_id"]])
        sequences[piece["sequence_id"]] += piece["ids"]
    assert all(len(ids) <= 4 * capacity for ids in sequences.values())
    return sequences


@pytest.mark.parametrize("tokenizer", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packs_every_token_once_with_near_optimal_sequence_count(spark, tokenizer):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                prose(0, 30_000),
                *(prose(seed, seed % 40) for seed in range(600)),
            ]
        )
    ]
    rows += [
        (None, "no id"),
        (7, "another text"),
        (9000, "a " * 127),
        *[(9001, "again")] * 300,
    ]
    tokenizer_path = resolve_vocabulary_path(tokenizer)
    docs_df = with_conflicting_columns(documents(spark, rows))
    packed_df = pack_documents(
        docs_df, tokenizer_path, capacity=128, group_pieces=400, search_steps=50_000
    )
    pieces = records(packed_df)

    actual = Counter(
        tuple(piece[name] for name in ("doc_id", "piece", "start", "length", "ids"))
        for piece in pieces
    )
    assert actual == expected_pieces(rows, tokenizer_path, 128)
    sequences = gapless_sequences(pieces, 128)
    assert len(sequences) <= 1.005 * bin_count_lower_bound(
        [piece["length"] for piece in pieces], 128
    )
    assert {
        row["sequence_id"]: row["ids"] for row in records(assemble_sequences(packed_df))
    } == sequences


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    pieces = records(
        pack_documents(
            documents(spark, rows), resolve_vocabulary_path("word_bpe_49k.json")
        )
    )
    assert [piece["ids"] for piece in pieces] == [struct.pack("<I", 1)] * len(rows)
