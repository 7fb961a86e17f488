import struct
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from pyspark.errors import PythonException

from floodmark.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_documents,
    encode_documents,
    read_ranks,
)
from floodmark.llm.lexicon import WordEncodingCache, resolve_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import frame, records


@pytest.fixture(scope="module")
def ranks():
    return resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken")


def assert_round_trip(spark, ranks, rows, **options):
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(ranks),
        special_tokens={},
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = encoding.encode_ordinary(text or "")
        expected[
            doc_id, len(ids), struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        ] += 1
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, rows)), ranks, **options
    )
    actual = Counter(
        tuple(row.values()) for row in records(decode_documents(encoded_df, ranks))
    )
    assert [key[0] for key in (actual - expected) + (expected - actual)] == []


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks):
    whitespace_cases = [
        "it's  they'll   12 345 !?",
        "a \n\n  b\t",
        "x\x1c\x1f\x85\u2028\u3000 y",
        " " * 5000,
        "z" * 20_000,
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *whitespace_cases,
                prose(0, 150_000),
                *map(prose, range(200)),
            ]
        )
    ]
    assert_round_trip(
        spark,
        ranks,
        [*rows, (None, "no id"), (3, "same id"), *[(900, "again")] * 50],
        block_bytes=9000,
    )


def test_pre_tokenization_matches_tiktoken_across_code_points(spark, ranks):
    samples = [
        f" {chr(code_point)}'s{chr(code_point)}"
        for code_point in range(0x33500)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(samples[start : start + 512]) for start in range(0, len(samples), 512)
    ]
    assert_round_trip(spark, ranks, [*enumerate(texts)])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_text(spark, ranks, rows):
    assert_round_trip(spark, ranks, rows)


def test_decoding_unknown_token_id_raises(spark, ranks):
    with pytest.raises(PythonException, match="not in the vocabulary"):
        decode_documents(
            frame(spark, "ids binary", (struct.pack("<I", 10**6),)), ranks
        ).collect()


def test_word_cache_reuses_encodings_until_limit_is_exceeded():
    cache_misses = []
    cache = WordEncodingCache(
        lambda words: pa.array(
            [cache_misses.append(word) or word.upper() for word in words]
        ),
        limit=2,
    )
    for words in (["a", "b", "a"], ["b", "c"], ["a"]):
        assert cache.ids_of(pa.array(words).dictionary_encode()).to_pylist() == [
            w.upper().encode() for w in words
        ]
    assert cache_misses == [b"a", b"b", b"c", b"a"]
