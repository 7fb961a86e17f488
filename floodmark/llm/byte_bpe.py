"""Byte-level BPE tokenization with a single global shuffle of distinct words.

Texts are split into pre-tokens ("words") one block at a time. Each block is dictionary-encoded: it
stores its distinct words and the dictionary index ("slot") of the word at each text position. Only
the distinct words are exploded and shuffled, so even the most frequent word is shuffled once per
block. Words are hash-partitioned so that BPE runs once per word, the token ids are joined back to
the blocks, and documents are reassembled by position. The positions, which make up most of the
data, are written once and never shuffled.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    concat_binary_groups,
    find_runs,
    to_string_list,
)
from floodmark.llm.frames import assign_row_ids, apply_corpus_settings
from floodmark.llm.lexicon import TOKEN_ID_DTYPE, WordEncodingCache
from floodmark.session import shuffle_partitions

# Pre-tokenization pattern of common byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BLOCK_SCHEMA = (
    "doc_ids array<long>, word_counts array<int>, positions binary, words array<string>"
)
_POSITIONS_PER_BATCH = 500_000


@dataclass(frozen=True)
class PreTokenizer:
    """Splits texts into pre-tokens exactly as tiktoken does.

    tiktoken and ``regex`` may use different Unicode versions. The few texts that contain a character
    they classify differently (``disputed``) are split with the slower ``corrected`` pattern, whose
    character classes match tiktoken's.
    """

    plain: str
    corrected: str
    disputed: str

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        disputed_mask = [False] * len(texts)
        if self.disputed:
            disputed_mask = pc.match_substring_regex(
                texts, f"[{self.disputed}]"
            ).to_pylist()
        plain = regex.compile(self.plain)
        patterns = (
            regex.compile(self.corrected, regex.VERSION1) if has_disputed else plain
            for has_disputed in disputed_mask
        )
        return [
            pa.array(pattern.findall(text), pa.string())
            for pattern, text in zip(patterns, to_string_list(texts))
        ]


@cache
def splitter_for(pattern: str) -> PreTokenizer:
    all_chars = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    byte_ranks = {bytes([value]): value for value in range(256)}
    corrected, disputed = pattern, ""
    for char_class in sorted(set(regex.findall(r"\\p\{\w+\}", pattern))):
        encoding = tiktoken.Encoding(
            char_class,
            pat_str=char_class,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        tiktoken_chars = bytes(encoding.encode_ordinary(all_chars)).decode()
        if mismatched := "".join(
            sorted(set(tiktoken_chars) ^ set(regex.findall(char_class, all_chars)))
        ):
            corrected = corrected.replace(char_class, f"[{char_class}~~[{mismatched}]]")
            disputed = disputed + mismatched
    return PreTokenizer(pattern, corrected, disputed)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a file with one base64 token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_documents(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize each document into a row of doc_id, n_tokens and packed ``ids``, without special tokens.

    A task buffers about ``block_bytes`` of text at a time; larger blocks shuffle fewer words. Null
    or empty text produces no ids. Every row is encoded, including duplicates and rows with a null
    doc_id. When pairs have equal rank, the leftmost merges first. Other columns are ignored, and
    empty input returns no rows.
    """
    texts_df = apply_corpus_settings(docs).select(F.col("doc_id").cast("long"), "text")
    pretokenize = partial(
        _pretokenize_blocks, splitter=splitter_for(pattern), block_bytes=block_bytes
    )
    blocks = assign_row_ids(
        texts_df.mapInArrow(pretokenize, _BLOCK_SCHEMA), "word-blocks"
    )

    spark = docs.sparkSession
    words_df = blocks.rows.select("row", F.posexplode("words").alias("slot", "word"))
    encoded_df = words_df.repartition(shuffle_partitions(spark), "word").mapInArrow(
        partial(
            _encode_words, ranks=spark.sparkContext.broadcast(read_ranks(ranks_path))
        ),
        "row long, slots binary, id_counts binary, ids binary",
    )
    joined_df = blocks.gather(encoded_df, "answers").select(
        "doc_ids", "word_counts", "positions", "answers"
    )
    return joined_df.mapInArrow(
        _reassemble_documents, "doc_id long, n_tokens long, ids binary"
    )


def decode_documents(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode the packed ``ids`` to bytes in a ``decoded`` column, replacing any existing one.

    Each task looks the ids up in a fixed-size broadcast vocabulary. Null ids decode to empty bytes,
    and an out-of-vocabulary id fails the job.
    """
    ranks = read_ranks(ranks_path)
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    token_bytes = pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)], pa.binary()
    )
    vocab = apply_corpus_settings(encoded_df).sparkSession.sparkContext.broadcast(
        token_bytes
    )

    @F.arrow_udf("binary")
    def decode(packed_ids: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(packed_ids)
        ids = data.view(TOKEN_ID_DTYPE)
        if (
            ids.max(initial=0) >= len(vocab.value)
            or (tokens := vocab.value.take(ids)).null_count
        ):
            raise ValueError("An id is not in the vocabulary")
        return concat_binary_groups(tokens, np.diff(offsets) // TOKEN_ID_DTYPE.itemsize)

    return encoded_df.withColumn("decoded", decode("ids"))


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress small integers, first splitting them into byte planes since the high bytes are mostly zero."""
    return zstandard.compress(
        values.astype(TOKEN_ID_DTYPE, copy=False)
        .view(np.uint8)
        .reshape(-1, 4)
        .T.tobytes(),
        1,
    )


def _decompress_ints(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(4, -1)
    return planes.T.ravel().view(TOKEN_ID_DTYPE)


def _pretokenize_blocks(
    batches: Iterator[pa.RecordBatch], splitter: PreTokenizer, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    doc_ids = []
    word_counts = []
    chunks = []
    buffered_bytes = 0
    for batch in batches:
        doc_words = splitter(batch["text"])
        doc_ids += batch["doc_id"].to_pylist()
        word_counts += map(len, doc_words)
        chunks.append(pa.concat_arrays(doc_words).dictionary_encode())
        buffered_bytes += batch.nbytes
        if buffered_bytes >= block_bytes:
            yield _build_block(doc_ids, word_counts, chunks)
            doc_ids = []
            word_counts = []
            chunks = []
            buffered_bytes = 0
    if doc_ids:
        yield _build_block(doc_ids, word_counts, chunks)


def _build_block(
    doc_ids: list[int | None], word_counts: list[int], chunks: list[pa.DictionaryArray]
) -> pa.RecordBatch:
    """Build a block's row. Words are sorted by descending frequency, then by value, which compresses best."""
    merged = pa.concat_arrays(
        [chunk.dictionary for chunk in chunks]
    ).dictionary_encode()
    index_maps = np.split(
        merged.indices.to_numpy(),
        lengths_to_offsets([len(chunk.dictionary) for chunk in chunks])[1:-1],
    )
    frequencies = np.zeros(len(merged.dictionary), np.int64)
    for chunk, index_map in zip(chunks, index_maps):
        frequencies[index_map] += np.bincount(
            chunk.indices.to_numpy(), minlength=len(index_map)
        )
    order = pc.sort_indices(
        pa.table({"uses": frequencies, "word": merged.dictionary}),
        [("uses", "descending"), ("word", "ascending")],
    ).to_numpy()
    slots = np.argsort(order).astype(TOKEN_ID_DTYPE)
    positions = np.concatenate(
        [
            slots[index_map][chunk.indices.to_numpy()]
            for chunk, index_map in zip(chunks, index_maps)
        ]
    )
    return pa.record_batch(
        {
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "word_counts": pa.array([word_counts], pa.list_(pa.int32())),
            "positions": pa.array([_compress_ints(positions)], pa.binary()),
            "words": pa.ListArray.from_arrays(
                [0, len(order)], merged.dictionary.take(order)
            ),
        }
    )


def _encode_words(
    batches: Iterator[pa.RecordBatch], ranks: Broadcast
) -> Iterator[pa.RecordBatch]:
    """BPE-encode words, emitting one row per consecutive run of words from the same block."""
    bpe_cache = None
    for batch in batches:
        bpe_cache = bpe_cache or _build_bpe_cache(ranks.value)
        data, offsets = to_byte_buffer(
            bpe_cache.ids_of(batch["word"].dictionary_encode())
        )
        ids, offsets, slots = (
            data.view(TOKEN_ID_DTYPE),
            offsets // TOKEN_ID_DTYPE.itemsize,
            batch["slot"].to_numpy(),
        )
        starts, lengths = find_runs(batch["row"].to_numpy())
        spans = list(zip(starts, starts + lengths))
        yield pa.record_batch(
            {
                "row": batch["row"].take(starts),
                "slots": [_compress_ints(slots[start:end]) for start, end in spans],
                "id_counts": [
                    _compress_ints(np.diff(offsets[start : end + 1]))
                    for start, end in spans
                ],
                "ids": [
                    _compress_ints(ids[offsets[start] : offsets[end]])
                    for start, end in spans
                ],
            }
        )


def _build_bpe_cache(ranks: dict[bytes, int]) -> WordEncodingCache:
    encoding = tiktoken.Encoding(
        "words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
    )

    def encode(words: list[bytes]) -> pa.Array:
        encoded = [encoding.encode_ordinary(word.decode()) for word in words]
        ids = np.array(
            [token for tokens in encoded for token in tokens], TOKEN_ID_DTYPE
        )
        return to_binary_array(
            ids, lengths_to_offsets([len(tokens) for tokens in encoded])
        )

    return WordEncodingCache(encode)


def _reassemble_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_ids, word_counts, positions, encoded_runs in zip(*batch.columns):
            ids_by_slot = _ids_by_slot(encoded_runs.as_py())
            slots = _decompress_ints(positions.as_py())
            counts = word_counts.values.to_numpy()
            offsets = lengths_to_offsets(counts)
            for start, n_docs in zip(*find_runs(offsets[:-1] // _POSITIONS_PER_BATCH)):
                encoded_words = ids_by_slot.take(
                    slots[offsets[start] : offsets[start + n_docs]]
                )
                ids = concat_binary_groups(
                    encoded_words, counts[start : start + n_docs]
                )
                n_tokens = (
                    pc.binary_length(ids).to_numpy().astype(np.int64)
                    // TOKEN_ID_DTYPE.itemsize
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values.slice(start, n_docs),
                        "n_tokens": n_tokens,
                        "ids": ids,
                    }
                )


def _ids_by_slot(encoded_runs: list[dict[str, bytes]] | None) -> pa.Array:
    if not encoded_runs:
        return pa.array([], pa.binary())
    slots, counts, ids = (
        np.concatenate([_decompress_ints(run[name]) for run in encoded_runs])
        for name in ("slots", "id_counts", "ids")
    )
    return to_binary_array(ids, lengths_to_offsets(counts)).take(np.argsort(slots))
