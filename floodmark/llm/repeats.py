"""Exact substring deduplication: remove every repeated passage in a corpus using sharded suffix arrays.

A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is the smallest hash
of the shorter substrings inside it, so equal windows have equal anchors regardless of position. A
*segment* is a run of windows with the same anchor. Partitioning segments by anchor therefore puts
all occurrences of a window in one suffix array, and the result is exact across the corpus.

Three optimisations keep the shards small. A segment whose anchor occurs once cannot repeat and is
never fetched. Identical segments are repeats in their entirety, so they are deduplicated and only
sent to a shard if a unique segment shares their anchor. Segments with a skewed anchor, one too
frequent for a single shard, are split again using longer anchors, up to the full window length.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from floodmark.functions.columns import let
from floodmark.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    to_bytes_list,
    to_byte_buffer,
    rank_in_run,
    is_run_start,
)
from floodmark.llm.frames import (
    NumberedRows,
    hash_bucket,
    ceil_div,
    document_columns,
    cluster_by_key,
    assign_document_row_ids,
    refresh_n_chars,
)
from floodmark.llm.suffix_arrays import permuted_lcp_array, suffix_array
from floodmark.operators.keyed import join_dimension
from floodmark.storage.scratch import WriteResult, materialize

_SPANS_DDL = "array<struct<start: int, end: int>>"
_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])

# Number of windows hashed per chunk, sized so the working arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


def find_repeats(
    docs: DataFrame, window: int = 200, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Return doc_id, n_bytes, the removed ``spans`` (start, end) and the ``kept`` bytes for each document.

    Text is treated as UTF-8 bytes. A byte is removed if it lies in a substring of ``window`` bytes
    that also occurs elsewhere, including in the same document. All occurrences are removed, matches
    never cross documents, and spans are maximal. Each suffix array covers about ``shard_bytes``.

    Null text is treated as empty. Every row is a document, even with a null doc_id, so duplicate rows
    count as repeats of each other. Other columns are ignored, and empty input gives empty output.
    """
    deduplicated = _cut(
        assign_document_row_ids(docs.select("doc_id", "text")),
        window,
        shard_bytes,
        whole_characters=False,
    )
    return deduplicated.select("record.doc_id", "cut.*")


def remove_repeats(
    docs: DataFrame, window: int = 200, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each text, preserving all rows and columns.

    A character partially covered by a span is removed entirely. Null text stays null, fully repeated
    text becomes empty, and ``n_chars`` is updated to match.
    """
    deduplicated = _cut(
        assign_document_row_ids(docs), window, shard_bytes, whole_characters=True
    )
    text = F.when(F.col("text").isNotNull(), F.col("cut.kept").cast("string"))
    return refresh_n_chars(deduplicated.select(document_columns(docs, text)))


def _cut(
    corpus: NumberedRows, window: int, shard_bytes: int, whole_characters: bool
) -> DataFrame:
    @F.arrow_udf(f"n_bytes long, spans {_SPANS_DDL}, kept binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return _remove_spans(texts, span_lists, whole_characters)

    spans = _find_repeated_spans(corpus, window, shard_bytes)
    return corpus.gather(spans, "covered").withColumn(
        "cut", remove_spans_udf("text", "covered")
    )


def _find_repeated_spans(
    corpus: NumberedRows, window: int, shard_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans (row, start, end) that cover exactly the repeated windows."""
    pending = corpus.rows.select(
        "row", F.lit(0).alias("start"), F.col("text").alias("bytes")
    )
    span_dfs = []
    for anchor_bytes in sorted({max(1, window // 4), max(1, 3 * window // 4), window}):
        candidates = _find_candidate_segments(pending, window, anchor_bytes)
        first_location = [
            F.first(name).alias(name) for name in ("row", "start", "length")
        ]
        segment_counts = candidates.groupBy("anchor", "digest").agg(
            F.count("*").alias("copies"), *first_location
        )
        distinct_segments = materialize(segment_counts, "variants").rows

        anchors = _find_unresolved_anchors(
            distinct_segments, shard_bytes if anchor_bytes < window else math.inf
        )
        unskewed_segments = join_dimension(
            distinct_segments,
            anchors.rows.where(~F.col("crowded")).select("anchor"),
            "anchor",
            how="inner",
        )
        num_shards = max(
            1, ceil_div(anchors.measures["fitting_bytes"] or 0, shard_bytes)
        )
        repeats = _search_shards(
            _fetch_segment_bytes(corpus, unskewed_segments), window, num_shards
        ).union(_get_duplicate_segment_spans(distinct_segments))
        span_dfs.append(_map_spans_to_documents(candidates, repeats))
        if not anchors.measures["crowded"]:
            break
        skewed_segments = candidates.join(
            anchors.rows.where("crowded"), "anchor", "left_semi"
        )
        pending = _fetch_segment_bytes(
            corpus, skewed_segments.select("row", "start", "length")
        )
    return reduce(DataFrame.union, span_dfs)


def _find_candidate_segments(
    passages: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return segments whose anchor occurs more than once, in the same segment or in another."""
    segments = passages.select("row", "start", "bytes").mapInArrow(
        partial(_segments, window=window, anchor_bytes=anchor_bytes),
        "anchor long, digest long, row long, start int, length int, recurs boolean",
    )
    segments = materialize(segments, "segments").rows
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(F.col("recurs").cast("int") + 1).alias("uses")
    )
    repeated_anchors = (
        anchor_counts.where(F.col("uses") > 1).select("anchor").hint("shuffle_hash")
    )
    return materialize(
        join_dimension(
            segments.drop("recurs"), repeated_anchors, "anchor", how="inner"
        ),
        "suspects",
    ).rows


def _find_unresolved_anchors(
    distinct_segments: DataFrame, max_bytes: float
) -> WriteResult:
    """Find anchors with a segment that occurs only once, flagging those over ``max_bytes`` as ``crowded``."""
    anchor_stats = distinct_segments.groupBy("anchor").agg(
        F.sum("length").alias("load"), F.min("copies").alias("fewest")
    )
    anchors = anchor_stats.where(F.col("fewest") == 1).select(
        "anchor", "load", (F.col("load") > max_bytes).alias("crowded")
    )
    unskewed_bytes = F.sum(F.when(~F.col("crowded"), F.col("load")))
    return materialize(
        anchors, "anchors", fitting_bytes=unskewed_bytes, crowded=F.count_if("crowded")
    )


def _get_duplicate_segment_spans(distinct_segments: DataFrame) -> DataFrame:
    full_span = F.array(F.struct(F.lit(0).alias("start"), F.col("length").alias("end")))
    return distinct_segments.where(F.col("copies") > 1).select(
        "anchor", "digest", full_span.alias("spans")
    )


def _fetch_segment_bytes(corpus: NumberedRows, locations: DataFrame) -> DataFrame:
    """Add the ``bytes`` at each (row, start, length), reading each text once."""

    def slice_segments(data: Column) -> Column:
        return F.transform(
            "places",
            lambda loc: loc.withField(
                "bytes", F.substring(data, loc.start + 1, loc.length)
            ),
        )

    docs_with_locations = corpus.gather(locations, "places", "inner")
    return docs_with_locations.select(
        "row", F.inline(let(F.col("text").cast("binary"), slice_segments))
    )


def _search_shards(
    distinct_segments: DataFrame, window: int, num_shards: int
) -> DataFrame:
    sharded = distinct_segments.select(
        "anchor",
        "digest",
        "copies",
        "bytes",
        hash_bucket(num_shards, "anchor").alias("shard"),
    )
    by_shard = cluster_by_key(sharded, "shard").groupBy("shard")
    return by_shard.applyInArrow(
        lambda shard: _find_shard_repeats(shard, window),
        f"anchor long, digest long, spans {_SPANS_DDL}",
    )


def _map_spans_to_documents(candidates: DataFrame, repeats: DataFrame) -> DataFrame:
    matched = join_dimension(candidates, repeats, "anchor", "digest", how="inner")
    spans = matched.select("row", F.col("start").alias("base"), F.inline("spans"))
    return spans.select(
        "row", *((F.col("base") + F.col(name)).alias(name) for name in ("start", "end"))
    )


def _segments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = to_byte_buffer(batch["bytes"])
        chunk_starts = range(0, len(data) - window + 1, _CHUNK_SIZE)
        if not chunk_starts:
            continue
        boundaries = np.concatenate([offsets, offsets - window + 1])
        chunk_runs = [
            _find_anchor_runs(data, chunk_start, boundaries, window, anchor_bytes)
            for chunk_start in chunk_starts
        ]
        starts, window_counts, anchors, recurs = map(np.concatenate, zip(*chunk_runs))

        # Only periodic text has runs longer than ``window``. Splitting them yields few distinct segments.
        run_ids = np.repeat(np.arange(len(starts)), -(-window_counts // window))
        offset_in_run = rank_in_run(run_ids) * window
        starts, lengths = (
            starts[run_ids] + offset_in_run,
            np.minimum(window_counts[run_ids] - offset_in_run, window) + window - 1,
        )
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + lengths <= offsets[row_indices + 1]
        run_ids, starts, lengths, row_indices = (
            run_ids[in_bounds],
            starts[in_bounds],
            lengths[in_bounds],
            row_indices[in_bounds],
        )

        raw = data.tobytes()
        digests = [
            xxh3_64_intdigest(raw[start:end])
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ]
        yield pa.record_batch(
            {
                "anchor": anchors[run_ids].view(np.int64),
                "digest": np.array(digests, np.uint64).view(np.int64),
                "row": batch["row"].take(row_indices),
                "start": (
                    starts
                    - offsets[row_indices]
                    + batch["start"].to_numpy()[row_indices]
                ).astype(np.int32),
                "length": lengths.astype(np.int32),
                "recurs": recurs[run_ids],
            }
        )


def _find_anchor_runs(
    data: np.ndarray,
    chunk_start: int,
    boundaries: np.ndarray,
    window: int,
    anchor_bytes: int,
) -> tuple[np.ndarray, ...]:
    """Return the start, window count and anchor of each run in a chunk, and whether the anchor recurs in the run."""
    hashes = _rolling_hashes(
        data[chunk_start : chunk_start + _CHUNK_SIZE + window - 1], anchor_bytes
    )
    anchors = hashes
    span = 1
    hashes_per_window = window - anchor_bytes + 1
    while span < hashes_per_window:
        step = min(span, hashes_per_window - span)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        span = span + step
    is_start = is_run_start(anchors)
    is_start[
        boundaries[
            (boundaries >= chunk_start) & (boundaries < chunk_start + len(anchors))
        ]
        - chunk_start
    ] = True
    starts = np.flatnonzero(is_start)
    recurs = np.logical_or.reduceat(
        (hashes[hashes_per_window - 1 :] == anchors) & ~is_start, starts
    )
    return (
        starts + chunk_start,
        np.diff(starts, append=len(anchors)),
        anchors[starts],
        recurs,
    )


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` bytes starting at each position by repeatedly doubling the hashed span."""
    span = 8 if width >= 8 else 1
    hashes = (
        np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=1) * HASH_MULTIPLIER
    )
    hashes ^= hashes >> np.uint64(29)
    while span < width:
        step = min(span, width - span)
        combined = hashes[:-step] * (HASH_MULTIPLIER + np.uint64(2 * span))
        combined += hashes[step:]
        hashes, span = combined, span + step
    return hashes


def _find_shard_repeats(shard: pa.Table, window: int) -> pa.Table:
    """Find spans of repeated windows in a shard's unique segments. Duplicated segments serve only as match targets."""
    data, offsets = to_byte_buffer(shard["bytes"].combine_chunks())
    # Shift byte values by two to reserve 1 as the segment terminator and 0 as the end-of-shard sentinel.
    text = np.append(
        np.insert(data.astype(np.uint16) + 2, offsets[1:], 1), np.uint16(0)
    )
    previous, lcp = permuted_lcp_array(text, suffix_array(text))
    is_repeated = lcp >= window
    is_repeated[previous[is_repeated]] = True

    sizes = np.diff(offsets) + 1
    segment_offsets = lengths_to_offsets(sizes)
    is_repeated = is_repeated[:-1] & np.repeat(shard["copies"].to_numpy() == 1, sizes)
    is_repeated &= (
        np.repeat(segment_offsets[1:], sizes) - np.arange(len(is_repeated)) > window
    )
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    row_indices = np.searchsorted(segment_offsets, run_starts, "right") - 1
    matched_rows, counts = np.unique(row_indices, return_counts=True)
    spans = _build_span_lists(
        run_starts - segment_offsets[row_indices],
        run_ends - 1 + window - segment_offsets[row_indices],
        counts,
    )
    return (
        shard.select(["anchor", "digest"])
        .take(matched_rows)
        .append_column("spans", spans)
    )


def _remove_spans(
    texts: pa.Array, span_lists: pa.Array, whole_characters: bool
) -> pa.Array:
    text_bytes = to_bytes_list(texts)
    sizes = np.array([len(text) for text in text_bytes], np.int64)
    # Use global offsets with a gap between texts, so all spans can be merged in one pass.
    text_offsets = lengths_to_offsets(sizes + 1)
    shift = np.repeat(
        text_offsets[:-1], span_lists.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        np.sort(span_lists.flatten().field(name).to_numpy() + shift)
        for name in ("start", "end")
    )
    is_new_span = starts > np.append(-1, ends[:-1])
    starts, ends = starts[is_new_span], ends[np.roll(is_new_span, -1)]
    row_indices = np.searchsorted(text_offsets, starts, "right") - 1
    starts, ends, counts = (
        starts - text_offsets[row_indices],
        ends - text_offsets[row_indices],
        np.bincount(row_indices, minlength=len(text_bytes)),
    )

    span_offsets = lengths_to_offsets(counts)
    for row in np.flatnonzero(counts):
        span_slice, text = (
            slice(span_offsets[row], span_offsets[row + 1]),
            text_bytes[row],
        )
        parts = [
            text[start:end]
            for start, end in zip(
                [0, *ends[span_slice]], [*starts[span_slice], len(text)]
            )
        ]
        if whole_characters:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        text_bytes[row] = b"".join(parts)
    columns = [
        pa.array(sizes),
        _build_span_lists(starts, ends, counts),
        pa.array(text_bytes, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["n_bytes", "spans", "kept"])


def _build_span_lists(
    starts: np.ndarray, ends: np.ndarray, counts: np.ndarray
) -> pa.Array:
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], fields=list(_SPAN_TYPE)
    )
    return pa.ListArray.from_arrays(lengths_to_offsets(counts).astype(np.int32), spans)
