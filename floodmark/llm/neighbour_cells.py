"""Executor-side functions for the neighbour graph, which compare vectors within each cell of a bounded region."""

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from floodmark.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    rank_in_run,
    find_runs,
)

Columns = dict[str, np.ndarray]
# Takes a region's rows and their unit vectors, and yields the row indices of each cell.
Cells = Callable[[pa.RecordBatch, np.ndarray], Iterator[np.ndarray]]
# Candidate neighbour list entries: source indices, peer indices and cosine similarities.
Entries = tuple[np.ndarray, np.ndarray, np.ndarray]

_ROWS_PER_BATCH = 50_000
_CELLS_PER_MERGE = 1024
_COSINES_AT_ONCE = 1 << 21


def pack_vectors(vectors: pa.Array) -> pa.Array:
    """Pack vectors as raw bytes so that Spark can move them without per-element overhead."""
    return to_binary_array(
        vectors.flatten().to_numpy(),
        lengths_to_offsets(vectors.value_lengths().to_numpy()),
    )


def to_unit_vectors(data: np.ndarray, count: int, dtype: str) -> np.ndarray:
    """Decode ``count`` packed vectors of equal dimension into float64 unit vectors."""
    vectors = data.view(dtype).reshape(count, -1).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def compute_centroids(groups: pa.Array, dtype: str) -> pa.Array:
    """Normalize and average each list of packed vectors, falling back to the first vector if the mean is zero."""

    def compute_centroid(group: list[bytes]) -> bytes:
        centroid = (
            to_unit_vectors(np.frombuffer(b"".join(group), np.uint8), len(group), dtype)
            .mean(axis=0)
            .astype(dtype)
        )
        return centroid.tobytes() if centroid.any() else group[0]

    return pa.array(map(compute_centroid, groups.to_pylist()), pa.binary())


def angles_to_centres(vectors: pa.Array, centroids: pa.Array, dtype: str) -> pa.Array:
    """Return the angle between each vector and its centroid."""
    cosines = np.zeros(len(vectors))
    sizes = np.diff(to_byte_buffer(vectors)[1])
    for rows in (np.flatnonzero(sizes == size) for size in np.unique(sizes)):
        left, right = (
            to_unit_vectors(to_byte_buffer(side.take(rows))[0], len(rows), dtype)
            for side in (vectors, centroids)
        )
        cosines[rows] = np.einsum("ij,ij->i", left, right)
    return pa.array(cosine_to_angle(cosines))


def cosine_to_angle(cosines: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def group_by_space(
    nodes: pa.RecordBatch, dtype: str
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Yield each vector space with its nodes and their unit vectors. Nodes in the same space are comparable."""
    nodes = nodes.sort_by("space")
    for start, count in zip(*find_runs(nodes["space"].to_numpy())):
        group = nodes.slice(start, count)
        yield group["space"][0].as_py(), group, to_unit_vectors(
            to_byte_buffer(group["vector"])[0], count, dtype
        )


def project(
    batches: Iterator[pa.RecordBatch], dtype: str, seeds: range
) -> Iterator[pa.RecordBatch]:
    """Assign each node one region per seed by hashing its space and the signs of ``depth`` random projections."""
    for batch in batches:
        for space, nodes, vectors in group_by_space(batch, dtype):
            depth = nodes["depth"][0].as_py()
            for seed in seeds:
                sign_bits = (
                    vectors
                    @ np.random.default_rng(seed).normal(size=(vectors.shape[1], depth))
                    > 0
                )
                buckets = sign_bits @ (1 << np.arange(depth)) + (seed << depth)
                regions = (buckets.astype(np.uint64) * HASH_MULTIPLIER).view(
                    np.int64
                ) ^ space
                yield pa.record_batch(
                    {
                        "node": nodes["node"],
                        "room": nodes["room"],
                        "seed": np.full(len(nodes), seed),
                        "region": regions,
                    }
                )


def leaves(
    region: pa.RecordBatch, vectors: np.ndarray, trees: int, leaf_size: int
) -> Iterator[np.ndarray]:
    """Yield the leaves of random projection trees. Median splits divide even a cluster of near duplicates."""
    rng = np.random.default_rng(abs(region["region"][0].as_py()))
    for _ in range(trees if len(vectors) > leaf_size else 1):
        parts = [np.arange(len(vectors))]
        while len(parts[0]) > leaf_size:
            projections = vectors @ rng.normal(size=vectors.shape[1])
            parts = [
                half
                for part in parts
                for half in np.array_split(part[projections[part].argsort()], 2)
            ]
        yield from filter(len, parts)


def neighbourhoods(region: pa.RecordBatch, vectors: np.ndarray) -> Iterator[np.ndarray]:
    """For each node in the ``centres`` column, yield the indices of the rows that list it."""
    centres = region["centres"].flatten().to_numpy()
    members = pc.list_parent_indices(region["centres"]).to_numpy()
    order = centres.argsort(kind="stable")
    yield from np.split(members[order], find_runs(centres[order])[0][1:])


def count_true_links(
    batches: Iterator[pa.RecordBatch], dtype: str, threshold: float, probes: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Count each probe's matching nodes in a partition by brute force, and sum their copy counts."""
    totals = {
        space: np.zeros((2, len(probe_ids)), np.int64)
        for space, (probe_ids, _) in probes.value.items()
    }
    for batch in batches:
        for space, nodes, vectors in group_by_space(batch, dtype):
            if space in totals:
                probe_ids, probe_vectors = probes.value[space]
                peers = nodes["node"].to_numpy()
                copies = nodes["copies"].to_numpy()
                chunk_size = max(1, _COSINES_AT_ONCE // len(probe_ids))
                for start in range(0, len(nodes), chunk_size):
                    chunk = slice(start, start + chunk_size)
                    adjacency = (probe_vectors @ vectors[chunk].T >= threshold) & (
                        probe_ids[:, None] != peers[chunk]
                    )
                    totals[space] += adjacency.sum(axis=1), adjacency @ copies[chunk]
    for space, (link_counts, copies) in totals.items():
        probe_ids = probes.value[space][0]
        yield pa.record_batch(
            {"node": probe_ids, "links": link_counts, "copies": copies}
        ).filter(link_counts > 0)


def compare_regions(
    batches: Iterator[pa.RecordBatch],
    cells: Cells,
    dtype: str,
    threshold: float,
    most_links: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each node's best neighbour candidates across all of its cells in a region.

    Neighbour lists are bounded, so each cell member also gets an ``is_tie`` edge to the minimum node of
    its connected component within the cell. This preserves all observed connectivity.
    """

    def iter_candidate_edges(region: pa.RecordBatch) -> Iterator[Columns]:
        nodes, capacities, min_cosines = (
            region[name].to_numpy() for name in ("node", "capacity", "floor")
        )
        vectors = to_unit_vectors(
            to_byte_buffer(region["vector"])[0], len(nodes), dtype
        )
        entries, root_edges = [], set()
        for members in cells(region, vectors):
            cell_vectors = vectors[members]
            cosines = cell_vectors @ cell_vectors.T
            np.fill_diagonal(cosines, -np.inf)
            entries.append(
                _find_neighbour_candidates(
                    members, cosines, capacities[members], min_cosines[members]
                )
            )
            if len(entries) > _CELLS_PER_MERGE:
                entries = [
                    _select_top_entries(entries, capacities, threshold, most_links)
                ]
            if (adjacency := cosines >= threshold).any():
                roots = _find_component_roots(members, adjacency)
                root_edges.update(
                    (members * len(nodes) + roots)[roots != members].tolist()
                )
        sources, peers, cosines = _select_top_entries(
            entries, capacities, threshold, most_links
        )
        yield _edges(nodes[sources], nodes[peers], cosines, is_tie=False)
        children, roots = np.divmod(np.fromiter(root_edges, np.int64), len(nodes))
        yield _edges(nodes[children], nodes[roots], 0.0, is_tie=True)

    return _coalesce_batches(
        edges
        for region in _iter_groups(batches, "region")
        for edges in iter_candidate_edges(region.sort_by("node"))
    )


def reach_tiles(
    batches: Iterator[pa.RecordBatch], dtype: str
) -> Iterator[pa.RecordBatch]:
    """For each cluster centroid on a tile's query side, yield the candidate nodes within its angular radius, ``reach``."""
    for tile in _iter_groups(batches, "cell"):
        is_query = tile["asks"].to_numpy(zero_copy_only=False)
        centroids = tile.filter(is_query)
        nodes = tile.filter(~is_query).select(["node", "vector"])
        vectors = to_unit_vectors(to_byte_buffer(tile["vector"])[0], len(tile), dtype)
        angles = cosine_to_angle(vectors[is_query] @ vectors[~is_query].T)
        pairs = np.argwhere(angles <= centroids["reach"].to_numpy()[:, None])
        for start in range(0, len(pairs), len(tile)):
            centroid_indices, node_indices = pairs[start : start + len(tile)].T
            matches = nodes.take(node_indices).append_column(
                "crowd", centroids["node"].take(centroid_indices)
            )
            yield matches.append_column(
                "angle", pa.array(angles[centroid_indices, node_indices])
            )


def count_tiles(
    batches: Iterator[pa.RecordBatch], dtype: str, threshold: float
) -> Iterator[pa.RecordBatch]:
    """For each tile member with matches on the opposite side, sum the copy counts of those matches.

    A saturated member gets 0 on the candidate side, because its links are counted on the query side.
    """

    def count_links(tile: pa.RecordBatch) -> Columns:
        nodes, is_query, copies, saturated = (
            tile[name].to_numpy(zero_copy_only=False)
            for name in ("node", "asks", "copies", "saturated")
        )
        vectors = to_unit_vectors(to_byte_buffer(tile["vector"])[0], len(nodes), dtype)
        adjacency = (vectors[is_query] @ vectors[~is_query].T >= threshold) & (
            nodes[is_query, None] != nodes[~is_query]
        )
        link_counts = np.zeros(len(nodes), np.int64)
        link_counts[is_query], link_counts[~is_query] = (
            adjacency @ copies[~is_query],
            copies[is_query] @ adjacency,
        )
        key_columns = {
            name: tile[name].to_numpy()[link_counts > 0]
            for name in ("crowd", "root", "node")
        }
        return key_columns | {
            "links": np.where(saturated & ~is_query, 0, link_counts)[link_counts > 0]
        }

    return _coalesce_batches(map(count_links, _iter_groups(batches, "cell")))


def _find_neighbour_candidates(
    members: np.ndarray,
    cosines: np.ndarray,
    capacities: np.ndarray,
    min_cosines: np.ndarray,
) -> Entries:
    """For each member of a cell, return the other members that qualify for its neighbour list."""
    top_indices = np.argsort(-cosines, axis=1)[:, : capacities.max()]
    top_cosines = np.take_along_axis(cosines, top_indices, axis=1)
    keep_mask = (top_cosines > min_cosines[:, None]) & (
        np.arange(top_cosines.shape[1]) < capacities[:, None]
    )
    return (
        members[keep_mask.nonzero()[0]],
        members[top_indices[keep_mask]],
        top_cosines[keep_mask],
    )


def _select_top_entries(
    entries: list[Entries], capacities: np.ndarray, threshold: float, most_links: int
) -> Entries:
    """Keep each source's top distinct entries, up to its capacity, or up to ``most_links`` if they meet the threshold."""
    sources, peers, cosines = map(np.concatenate, zip(*entries))
    order = np.unique(sources * len(capacities) + peers, return_index=True)[1]
    order = order[np.lexsort((-cosines[order], sources[order]))]
    rank_limits = np.where(
        cosines[order] >= threshold, most_links, capacities[sources[order]]
    )
    order = order[rank_in_run(sources[order]) < rank_limits]
    return sources[order], peers[order], cosines[order]


def _edges(
    nodes: np.ndarray, peers: np.ndarray, cosines: np.ndarray | float, is_tie: bool
) -> Columns:
    count = len(nodes)
    return {
        "node": nodes,
        "peer": peers,
        "cosine": np.full(count, cosines),
        "is_tie": np.full(count, is_tie),
    }


def _find_component_roots(nodes: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    roots = nodes
    while (
        (new_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = new_roots
    return roots


def _iter_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield each group of consecutive rows with the same ``key``, even across batch boundaries."""
    slices = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*find_runs(batch[key].to_numpy()))
    )
    for _, parts in groupby(slices, lambda part: part[key][0].as_py()):
        yield pa.concat_batches(list(parts))


def _coalesce_batches(chunks: Iterator[Columns]) -> Iterator[pa.RecordBatch]:
    def concat_chunks(buffer: list[Columns]) -> pa.RecordBatch:
        return pa.record_batch(
            {
                name: np.concatenate([chunk[name] for chunk in buffer])
                for name in buffer[0]
            }
        )

    buffer, row_count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        row_count += 1 + len(chunk["node"])
        if row_count >= _ROWS_PER_BATCH:
            yield concat_chunks(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield concat_chunks(buffer)
