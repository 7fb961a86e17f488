"""Exact k-nearest-neighbour search over binary codes using multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing"
(2014). Each code is split into m segments, with one hash table per segment. Step s probes table
s mod m at a Hamming distance of exactly s div m from the query's segment. Any code not found in
steps 0 to s differs in more than s bits, so a query terminates once its k-th verified distance is
at most s.

The index is partitioned into bounded-size shards and the queries into bounded-size blocks. Each
task searches one shard for one block, and the results are merged across shards.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from floodmark.functions.columns import present
from floodmark.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    concat_ranges,
    rank_in_run,
    find_runs,
    is_run_start,
)
from floodmark.llm.frames import (
    hash_bucket,
    ceil_div,
    cluster_by_key,
    apply_corpus_settings,
)
from floodmark.storage.scratch import materialize

# Approximate number of probes, and of candidates, that a task holds in memory at once.
_WORK_SIZE = 1 << 20
_MATCH_SCHEMA = pa.schema(
    {
        "query": pa.int64(),
        "query_id": pa.int64(),
        "neighbour_id": pa.int64(),
        "distance": pa.int32(),
    }
)


def find_nearest_codes(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    shard_rows: int = 1 << 20,
    block_rows: int = 1 << 16,
) -> DataFrame:
    """Return the ``k`` nearest ``items`` per query as query_id, 1-based rank, neighbour_id and distance.

    Both inputs have an integer ``id`` and a binary ``code``. Ties go to the smaller id, and a query
    that is also an item matches itself. Only codes of equal length are compared. Rows with a null
    id or a null or empty code are dropped, and the rest are deduplicated. Different codes with the
    same id count as separate queries or items. Other columns are ignored, and the result is empty
    if either input is empty.
    """
    # Only the k smallest ids per code can be neighbours. Spark also applies this limit before the shuffle.
    id_rank = F.dense_rank().over(Window.partitionBy("code").orderBy("id"))
    index = materialize(
        _filter_valid_codes(items)
        .withColumn("place", id_rank)
        .where(F.col("place") <= k)
        .drop("place"),
        "codes",
    )
    valid_queries = materialize(
        _filter_valid_codes(queries).withColumn(
            "query", F.monotonically_increasing_id()
        ),
        "queries",
    )

    min_splits = math.isqrt(items.sparkSession.sparkContext.defaultParallelism)
    n_shards = max(min_splits, ceil_div(index.count, shard_rows))
    n_blocks = max(min_splits, ceil_div(valid_queries.count, block_rows))
    grouped_items = _replicate_and_group(
        index.rows, "shard", n_shards, "block", n_blocks
    )
    grouped_queries = _replicate_and_group(
        valid_queries.rows, "block", n_blocks, "shard", n_shards
    )
    matches_df = grouped_queries.cogroup(grouped_items).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k),
        from_arrow_schema(_MATCH_SCHEMA),
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy("distance", "neighbour_id")
    )
    ranked_df = matches_df.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked_df.select("query_id", "rank", "neighbour_id", "distance")


class MultiIndex:
    """Hash tables over the segments of ``codes``, a byte matrix with one code per row."""

    def __init__(self, codes: np.ndarray):
        self._bits = 8 * codes.shape[1]
        n_segments = min(
            self._bits, math.ceil(self._bits / math.log2(2 * len(codes) + 2))
        )
        self._cuts = np.linspace(0, self._bits, n_segments + 1).round().astype(int)
        self._words = _to_uint64_words(codes)
        self._tables = [
            (
                np.argsort(keys).astype(np.int32),
                lengths_to_offsets(np.bincount(keys, minlength=1 << width)).astype(
                    np.int32
                ),
            )
            for keys, width in zip(self._segments(codes), np.diff(self._cuts))
        ]

    def search(self, codes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and row indices of each code's ``k`` nearest neighbours, sorted by distance, then row."""
        n_items = len(self._words)
        words = _to_uint64_words(codes)
        segments = self._segments(codes)
        # Each match is packed as distance * n_items + row. Initialize with sentinels above the maximum distance.
        top_k = np.tile(
            (self._bits + 1) * n_items + np.arange(min(k, n_items)), (len(codes), 1)
        )
        active_queries, step = np.arange(len(codes)), 0
        while len(active_queries):
            radius, table_index = divmod(step, len(self._tables))
            for query_rows, item_rows in self._candidates(
                table_index, radius, active_queries, segments[table_index]
            ):
                distances = np.bitwise_count(
                    words[query_rows] ^ self._words[item_rows]
                ).sum(axis=1, dtype=np.int64)
                _merge_top_k(top_k, query_rows, distances * n_items + item_rows)
            active_queries = active_queries[top_k[active_queries, -1] // n_items > step]
            step = step + 1
        return np.divmod(top_k, n_items)

    def _segments(self, codes: np.ndarray) -> list[np.ndarray]:
        keys = []
        for start, end in zip(self._cuts, self._cuts[1:]):
            key = np.zeros(len(codes), np.int64)
            for column in codes.T[start // 8 : -(-end // 8)]:
                key = (key << 8) | column
            keys.append((key >> (-end % 8)) & ((1 << (end - start)) - 1))
        return keys

    def _candidates(
        self, table_index: int, radius: int, query_rows: np.ndarray, keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query row, item row) pairs whose segments differ in exactly ``radius`` bits."""
        item_rows, offsets = self._tables[table_index]
        xor_masks = np.flatnonzero(
            np.bitwise_count(np.arange(len(offsets) - 1)) == radius
        )
        for query_batch in np.array_split(
            query_rows, 1 + len(query_rows) * len(xor_masks) // _WORK_SIZE
        ):
            probes = (keys[query_batch, None] ^ xor_masks).ravel()
            starts = offsets[probes]
            counts = offsets[probes + 1] - offsets[probes]
            probe_queries = np.repeat(query_batch, len(xor_masks))
            for start, n_probes in zip(
                *find_runs(lengths_to_offsets(counts)[:-1] // _WORK_SIZE)
            ):
                batch = slice(start, start + n_probes)
                yield np.repeat(probe_queries[batch], counts[batch]), item_rows[
                    concat_ranges(starts[batch], counts[batch])
                ]


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, [(0, 0), (0, -codes.shape[1] % 8)]).view(np.uint64)


def _merge_top_k(
    top_k: np.ndarray, query_rows: np.ndarray, matches: np.ndarray
) -> None:
    """Merge matches into each query's sorted row of ``top_k`` in place, ignoring duplicates."""
    is_better = matches < top_k[query_rows, -1]
    updated_rows = np.unique(query_rows[is_better])
    k = top_k.shape[1]
    query_rows = np.concatenate([query_rows[is_better], np.repeat(updated_rows, k)])
    matches = np.concatenate([matches[is_better], top_k[updated_rows].ravel()])
    order = np.lexsort((matches, query_rows))
    order = order[is_run_start(query_rows[order]) | is_run_start(matches[order])]
    top_k[updated_rows] = matches[order[rank_in_run(query_rows[order]) < k]].reshape(
        -1, k
    )


def _filter_valid_codes(df: DataFrame) -> DataFrame:
    codes_df = apply_corpus_settings(df).select(F.col("id").cast("long"), "code")
    return codes_df.where(present("id") & (F.length("code") > 0)).distinct()


def _replicate_and_group(
    df: DataFrame, bucket_col: str, n_buckets: int, replica_col: str, n_replicas: int
) -> GroupedData:
    """Hash rows into buckets, replicate them to every bucket of the other side, and group them for the cogroup."""
    key_exprs = {
        bucket_col: hash_bucket(n_buckets, "id", "code").cast("int"),
        replica_col: F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))),
        "width": F.length("code"),
    }
    key_cols = ("width", "shard", "block")
    return cluster_by_key(
        df.select("*", *(expr.alias(name) for name, expr in key_exprs.items())),
        *key_cols
    ).groupBy(*key_cols)


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(block) or not len(shard):
        return _MATCH_SCHEMA.empty_table()

    def to_code_matrix(table: pa.Table) -> np.ndarray:
        return to_byte_buffer(table["code"].combine_chunks())[0].reshape(len(table), -1)

    shard = shard.sort_by("id")
    distances, item_rows = MultiIndex(to_code_matrix(shard)).search(
        to_code_matrix(block), k
    )
    queries = block.take(np.repeat(np.arange(len(block)), item_rows.shape[1]))
    return pa.table(
        [
            queries["query"],
            queries["id"],
            shard["id"].take(item_rows.ravel()),
            distances.ravel(),
        ],
        schema=_MATCH_SCHEMA,
    )
