from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from floodmark.llm.neighbour_cells import compare_regions, leaves, neighbourhoods
from floodmark.llm.neighbour_graph import NeighbourDescent, _Descent
from tests.llm.corpus import components, with_conflicting_columns
from tests.support import frame, records, tuples

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force_neighbours(rows, threshold=0.93):
    groups = {}
    for i, (_, vector, label) in enumerate(rows):
        values = np.array(vector or [], np.float32).astype(float)
        if label is not None and np.isfinite(values).all() and values.any():
            groups.setdefault((label, len(values)), {})[i] = values / np.linalg.norm(
                values
            )
    edges = []
    for members in groups.values():
        indices, vectors = list(members), np.array(list(members.values()))
        edges += [
            (indices[a], indices[b])
            for a, b in zip(*np.nonzero(vectors @ vectors.T >= threshold))
            if a != b
        ]
    degrees = Counter(src for src, _ in edges)
    expected = Counter()
    for i, component in enumerate(components(len(rows), edges)):
        component_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        expected[
            rows[i][0],
            degrees[i],
            component_id,
            component_id is not None and rows[i][0] == component_id,
        ] += 1
    return expected


def sample_cluster(rng, centre, count, noise):
    return (
        centre / np.linalg.norm(centre) + rng.normal(0, noise, (count, len(centre)))
    ).tolist()


@pytest.mark.parametrize(
    "regions", [{}, {"region_bytes": 4096}], ids=["one region", "many regions"]
)
def test_pairs_chains_clusters_and_edge_cases_match_brute_force(spark, regions):
    rng = np.random.default_rng(0)
    centre = rng.normal(size=16)
    vectors = rng.normal(size=(300, 16)).tolist()
    vectors += [
        neighbour
        for vector in vectors[:40]
        for neighbour in sample_cluster(rng, vector, 1, 0.04)
    ]
    # Two dense clusters that are connected, although each alone saturates its members' neighbour lists.
    vectors += sample_cluster(rng, centre, 90, 0.005) + sample_cluster(
        rng, sample_cluster(rng, centre, 1, 0.06)[0], 60, 0.005
    )
    # A sparse cluster with a dense core, in which only some neighbour lists saturate.
    vectors += sample_cluster(rng, -centre, 70, 0.06) + sample_cluster(
        rng, -centre, 45, 0.01
    )
    vectors += [[np.cos(step / 4), np.sin(step / 4), *[0.0] * 14] for step in range(12)]
    rows = [(i, vector, 0) for i, vector in enumerate(vectors)]
    edge_cases = [
        None,
        [],
        [0.0] * 16,
        [None] + [1.0] * 15,
        [np.nan] * 16,
        [np.inf] + [1.0] * 15,
        [1.0, 2.0],
    ]
    rows += [(1000 + i, vector, 0) for i, vector in enumerate(edge_cases * 2)]
    rows += [
        (2000, vectors[0], 1),
        (2001, vectors[0], None),
        (2002, vectors[0], None),
        (None, vectors[1], 0),
    ]
    rows += [rows[2], *((3000 + i, vectors[350], 0) for i in range(200))]

    embeddings_df = with_conflicting_columns(frame(spark, SCHEMA, *rows).repartition(3))
    result = NeighbourDescent(
        leaf_size=32, tile_size=40, least_recall=0.999, **regions
    ).run(embeddings_df)
    assert Counter(tuples(result.vectors.drop("node"))) == brute_force_neighbours(rows)
    assert min(edge["cosine"] for edge in records(result.edges)) >= 0.93


def sample_two_clusters(rng, cosine, size):
    x_axis, y_axis = np.eye(64)[:2]
    centres = x_axis, cosine * x_axis + np.sqrt(1 - cosine**2) * y_axis
    return [
        vector
        for centre in centres
        for vector in sample_cluster(rng, centre, size, 1e-6)
    ]


def test_clusters_in_disjoint_leaves_are_counted_and_merged(spark):
    # Every median split separates a label's two clusters. All, about half and none of the cross-cluster pairs match.
    rng = np.random.default_rng(4)
    vectors_by_label = [
        sample_two_clusters(rng, cosine, 256) for cosine in (0.95, 0.93, 0.92)
    ]
    rows = [
        (1000 * label + i, vector, label)
        for label, vectors in enumerate(vectors_by_label)
        for i, vector in enumerate(vectors)
    ]
    rows += [rows[0], rows[600]]
    result = NeighbourDescent().run(frame(spark, SCHEMA, *rows))
    actual = Counter(tuples(result.vectors.drop("node")))
    expected = brute_force_neighbours(rows)
    assert sum(row[1] for row in actual.elements()) == sum(
        row[1] for row in expected.elements()
    )
    assert actual == expected and result.recall == 1


def test_recall_audit_detects_missing_edges_beyond_neighbour_list_capacity(
    spark, monkeypatch
):
    original_within_reach = _Descent._within_reach
    monkeypatch.setattr(
        _Descent,
        "_within_reach",
        lambda *args: original_within_reach(*args).where("root = crowd"),
    )
    rows = [
        (i, vector, 0)
        for i, vector in enumerate(
            sample_two_clusters(np.random.default_rng(5), 0.95, 64)
        )
    ]
    with pytest.raises(RuntimeError, match="Recall is 0.496"):
        NeighbourDescent(neighbours=32, leaf_size=64, most_passes=1).run(
            frame(spark, SCHEMA, *rows)
        )


def test_dense_cluster_does_not_mask_low_recall_on_isolated_pairs(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(2043, 64)).tolist()
    vectors += [sample_cluster(rng, vector, 1, 0.04)[0] for vector in vectors[:5]]
    rows = [(i, vector, 0) for i, vector in enumerate(vectors)]
    rows += [
        (3000 + i, vector, 1)
        for i, vector in enumerate(sample_cluster(rng, np.ones(64), 1024, 1e-3))
    ]
    low_recall_search = NeighbourDescent(
        neighbours=32, projections=1, leaf_size=64, audit_nodes=256, most_passes=1
    )
    with pytest.raises(RuntimeError, match=r"Recall is 0\.[02468]00"):
        low_recall_search.run(frame(spark, SCHEMA, *rows))


def test_recall_audit_samples_blocks_until_it_has_enough_ordinary_nodes(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(960, 64)).tolist()
    vectors += [sample_cluster(rng, vector, 1, 0.01)[0] for vector in vectors[:40]]
    embeddings_df = frame(
        spark, SCHEMA, *((i, vector, 0) for i, vector in enumerate(vectors))
    )
    ground_truth = _Descent(
        NeighbourDescent(audit_nodes=64, audit_ordinary=20), embeddings_df, "float"
    )._true_links()
    assert 20 <= len(ground_truth["node"].unique()) == len(ground_truth) < 80


def test_recall_is_none_without_edges(spark):
    result = NeighbourDescent().run(frame(spark, SCHEMA, (1, [1.0], 0)))
    assert {*result.recalls} == {
        None
    } and result.recall is result.ordinary_recall is None


def test_iterates_until_recall_target_is_met(spark):
    rng = np.random.default_rng(1)
    rows = [
        (i, vector, 0) for i, vector in enumerate(rng.normal(size=(1500, 6)).tolist())
    ]
    low_recall_options = {"projections": 1, "leaf_size": 8, "settled_share": 1.0}
    result = NeighbourDescent(**low_recall_options, least_recall=0.97).run(
        frame(spark, SCHEMA, *rows)
    )
    true_edge_count = sum(row[1] for row in brute_force_neighbours(rows))
    assert result.recalls[0] < 0.8 and result.recalls == sorted(result.recalls)
    assert (
        0.96 * true_edge_count
        <= sum(row["n_links"] for row in records(result.vectors))
        <= true_edge_count
    )
    with pytest.raises(RuntimeError, match="Recall is"):
        NeighbourDescent(**low_recall_options, most_passes=1).run(
            frame(spark, SCHEMA, *rows)
        )


@pytest.mark.parametrize("rows", [[], [(1, None, 0), (2, [1.0], 0)]])
def test_handles_fewer_than_two_valid_vectors(spark, rows):
    vectors_df = NeighbourDescent().run(frame(spark, SCHEMA, *rows)).vectors
    assert Counter(tuples(vectors_df.drop("node"))) == brute_force_neighbours(rows)


def test_each_tree_partitions_dense_cluster_into_bounded_leaves():
    cluster = np.array(sample_cluster(np.random.default_rng(2), np.ones(8), 1000, 1e-9))
    leaf_members = list(
        leaves(pa.record_batch({"region": [-5]}), cluster, trees=3, leaf_size=50)
    )
    assert max(map(len, leaf_members)) <= 50
    assert np.bincount(np.concatenate(leaf_members)).tolist() == [3] * 1000


def test_region_emits_deduplicated_top_k_candidates_across_cells():
    rng, count = np.random.default_rng(3), 1500
    vectors = rng.normal(size=(count, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centres = [[] for _ in range(count)]
    candidates = [set() for _ in range(count)]
    for centre in range(count):
        members = {centre, *rng.integers(count, size=6).tolist()}
        for node in members:
            centres[node].append(centre)
            candidates[node] |= members - {node}
    constant_columns = {
        name: [value] * count
        for name, value in {"region": 7, "capacity": 3, "floor": -2.0}.items()
    }
    region = pa.record_batch(
        {
            "node": range(count),
            "centres": centres,
            "vector": map(bytes, vectors),
            **constant_columns,
        }
    )

    actual = pa.Table.from_batches(
        compare_regions([region[900:], region[:900]], neighbourhoods, "f8", 0.93, 32)
    )
    nearest = [
        sorted(candidates[node], key=lambda peer: -vectors[node] @ vectors[peer])[:3]
        for node in range(count)
    ]
    expected = [(node, peer) for node in range(count) for peer in nearest[node]]
    assert list(zip(actual["node"].to_pylist(), actual["peer"].to_pylist())) == expected
