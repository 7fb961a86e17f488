"""Pack tokenized documents into few training sequences, splitting only those that are too long.

Token ids are written once and never shuffled. Only the piece lengths are hash-partitioned into
bounded groups, each packed by one task using bin completion. The least-filled sequences of all groups
are then repacked together, so partitioning has almost no effect on packing efficiency.
"""

from collections.abc import Iterator
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    rank_in_run,
)
from floodmark.llm.bin_completion import pack_bins
from floodmark.llm.frames import (
    hash_bucket,
    ceil_div,
    cluster_by_key,
    assign_row_ids,
    apply_corpus_settings,
)
from floodmark.llm.lexicon import TOKEN_ID_DTYPE
from floodmark.llm.tokenizing import TextEncoder
from floodmark.storage.scratch import materialize


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 1,
    group_pieces: int = 32_768,
    search_steps: int = 400_000,
) -> DataFrame:
    """Pack documents and return one row per piece: doc_id, piece, start, length, ids, sequence_id and offset.

    Each document is tokenized, terminated with ``end_id`` and split every ``capacity`` tokens. ``start`` is
    the piece's token offset in its document, and ``offset`` its token offset in the sequence. Each task packs
    about ``group_pieces`` pieces and spends at most ``search_steps`` steps improving on best-fit packing.

    A null or empty text yields only ``end_id``. Every row is treated as a document, even if it is a duplicate
    or its doc_id is null. Pieces of equal length are assigned in input order. Other columns are
    ignored, and empty input gives empty output.
    """
    pieces = assign_row_ids(
        tokenize_into_pieces(docs, tokenizer_path, capacity, end_id), "pieces"
    )
    assignments = assign_to_sequences(
        pieces.rows.select("row", "length"),
        pieces.count,
        capacity,
        group_pieces,
        search_steps,
    )
    return pieces.attach(assignments).drop("row")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: sequence_id, doc_ids, offsets and ids."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .select(
            "sequence_id",
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents and split them into pieces. The tokenizer has a fixed size, so it is broadcast."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    texts = apply_corpus_settings(docs).select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        partial(
            _chunk_documents, tokenizer=tokenizer, capacity=capacity, end_id=end_id
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_to_sequences(
    lengths: DataFrame,
    num_pieces: int,
    capacity: int,
    group_pieces: int,
    search_steps: int,
) -> DataFrame:
    """Assign a sequence_id and offset to each of the ``num_pieces`` rows in ``lengths`` (row, length)."""
    finalized_dfs = []
    while True:
        num_groups = max(1, ceil_div(num_pieces, group_pieces))
        partitioned = cluster_by_key(
            lengths.withColumn("group", hash_bucket(num_groups, "row")), "group"
        )
        assignments = partitioned.groupBy("group").applyInArrow(
            lambda group: _pack_group(group, capacity, search_steps),
            "row long, length long, sequence_id long, offset long, emptiest boolean",
        )
        packed = materialize(assignments, "places", reopened=F.count_if("emptiest"))
        if num_groups == 1 or 2 * packed.measures["reopened"] > num_pieces:
            return reduce(DataFrame.union, finalized_dfs, packed.rows).select(
                "row", "sequence_id", "offset"
            )
        finalized_dfs.append(packed.rows.where(~F.col("emptiest")))
        lengths = packed.rows.where("emptiest").select("row", "length")
        num_pieces = packed.measures["reopened"]


def _pack_group(group: pa.Table, capacity: int, search_steps: int) -> pa.Table:
    group = group.sort_by([("length", "ascending"), ("row", "ascending")])
    bins = pack_bins(group["length"].to_pylist(), capacity, search_steps)
    piece_counts = np.array([len(sizes) for sizes in bins])
    lengths = np.concatenate(bins)
    row_ids = np.empty(len(lengths), np.int64)
    row_ids[np.argsort(lengths, kind="stable")] = group["row"].to_numpy()
    bin_starts = np.repeat(lengths_to_offsets(piece_counts)[:-1], piece_counts)
    token_offsets = lengths_to_offsets(lengths)
    emptiest_bin = np.argmin(np.diff(token_offsets[lengths_to_offsets(piece_counts)]))
    return pa.table(
        {
            "row": row_ids,
            "length": lengths,
            "sequence_id": row_ids[bin_starts],
            "offset": token_offsets[:-1] - token_offsets[bin_starts],
            "emptiest": np.repeat(np.arange(len(bins)) == emptiest_bin, piece_counts),
        }
    )


def _chunk_documents(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    worker_cache = tokenizer.value
    if "encoder" not in worker_cache:
        worker_cache["encoder"] = TextEncoder(worker_cache["definition"])
    for batch in batches:
        data, offsets = to_byte_buffer(worker_cache["encoder"](batch["text"]))
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        token_ids = np.insert(data.view(TOKEN_ID_DTYPE), offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        doc_indices = np.repeat(
            np.arange(len(doc_lengths)), -(-doc_lengths // capacity)
        )
        piece_indices = rank_in_run(doc_indices)
        piece_lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": piece_lengths,
                "ids": to_binary_array(token_ids, lengths_to_offsets(piece_lengths)),
            }
        )
