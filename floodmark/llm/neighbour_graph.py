"""Detect near-duplicate embeddings with a k-nearest-neighbour graph refined by NN-descent.

Based on Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity
Measures" (2011). Identical vectors are deduplicated into one node. Each iteration compares nodes within
bounded candidate sets (*cells*) and keeps each node's top-k neighbours. The initial cells are leaves of
random projection trees; later ones hold one node's neighbours, so neighbours of neighbours are compared.

Nearby cells are partitioned into bounded *regions*. A vector is shuffled once per region, however
many of the region's cells contain it, and only its best candidates from that region are emitted.

Two nodes are *linked* if they meet the similarity threshold. A neighbour list filled with links is
saturated, and its capacity doubles. A node that saturates the maximum capacity has its links counted
exactly, in tiles, against every candidate with the same label, and components connected by those links
are merged. Each iteration and the final counts are audited against brute-force ground truth for a sample
of nodes, and new projections are added while recall is below target. *Ordinary* nodes, which have too
few links to saturate the largest list, must also meet the recall target on their own.
"""

from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from floodmark.functions.columns import coalesce_zero
from floodmark.llm.frames import (
    hash_bucket,
    ceil_div,
    cluster_by_key,
    apply_corpus_settings,
)
from floodmark.llm.neighbour_cells import (
    Cells,
    cosine_to_angle,
    angles_to_centres,
    group_by_space,
    compare_regions,
    count_tiles,
    count_true_links,
    leaves,
    compute_centroids,
    neighbourhoods,
    pack_vectors,
    project,
    reach_tiles,
)
from floodmark.llm.vectors import is_finite_nonzero
from floodmark.operators.components import connected_components
from floodmark.operators.keyed import join_dimension
from floodmark.storage.scratch import WriteResult, materialize

_NO_COSINE_FLOOR = -2.0

# Number of nodes sampled for a cluster's centroid. The choice of centroid does not affect the links found.
_CENTRE_NODES = 16

# Floating-point tolerance for angle bounds. Pairs within this margin are compared directly.
_TOLERANCE = 1e-5

# Audit batches double in size until they hold this many bytes of vectors.
_AUDIT_BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class NearDuplicates:
    """The result of near-duplicate detection.

    ``vectors`` has vec_id, n_links, component_id, kept and the ``node`` that represents the vector.
    ``edges`` (node, peer, cosine) are the links in the neighbour lists, in both directions.
    ``recalls`` has the audited recall after each iteration, and ``recall`` that of the final link counts. Each
    is the minimum of the recall over all audited nodes with links and the recall over ordinary nodes, whose
    final value is ``ordinary_recall``. A recall is None if there are no nodes to measure it on.
    """

    vectors: DataFrame
    edges: DataFrame
    recalls: list[float | None]
    recall: float | None
    ordinary_recall: float | None


@dataclass(frozen=True)
class NeighbourDescent:
    """Link vectors with the same label whose double-precision cosine similarity is at least ``threshold``.

    Neighbour lists start at ``neighbours`` entries and grow to ``most_neighbours``. The graph is initialised
    from ``projections`` trees with leaves of at most ``leaf_size`` nodes. Trees are built in regions of about
    ``region_bytes`` of vectors, ``trees_per_region`` in each. The audit samples about ``audit_nodes``
    nodes, then more batches until it has ``audit_ordinary`` ordinary nodes or runs out. Iteration stops
    when recall reaches ``least_recall``, no list is about to grow and at most ``settled_share`` of the
    links are new, provided that the final link counts also meet the recall target. The job fails if
    the target is not met within ``most_passes`` iterations.
    """

    threshold: float = 0.93
    neighbours: int = 8
    most_neighbours: int = 32
    projections: int = 12
    leaf_size: int = 256
    region_bytes: int = 2 << 20
    trees_per_region: int = 4
    tile_size: int = 1024
    audit_nodes: int = 2048
    least_recall: float = 0.99
    settled_share: float = 0.002
    most_passes: int = 30
    audit_ordinary: int = 300

    def run(self, embeddings: DataFrame) -> NearDuplicates:
        """Find near-duplicates in ``embeddings`` (vec_id, embedding, label); other columns are ignored.

        A vector has no links if its label is null, or if it is null, zero or has a null or
        non-finite element. Vectors of different lengths are never linked. Every row counts as a vector, so
        duplicate rows link to each other. A null vec_id is never used as a component ID or marked as kept.
        Ties in a neighbour list are broken by the lower node ID. Empty input gives empty output.
        """
        is_float = embeddings.schema["embedding"].dataType.elementType == FloatType()
        return _Descent(
            self, apply_corpus_settings(embeddings), "float" if is_float else "double"
        ).result()


class _Descent:
    def __init__(
        self, options: NeighbourDescent, embeddings: DataFrame, element_type: str
    ):
        self.options = options
        self.kernel = {
            "dtype": {"float": "f4", "double": "f8"}[element_type],
            "threshold": options.threshold,
        }
        self.link_angle = float(cosine_to_angle(options.threshold))
        self.is_ordinary = F.col("true_links") < options.most_neighbours
        vector = F.col("embedding").cast(f"array<{element_type}>")
        is_valid = is_finite_nonzero(vector) & F.col("label").isNotNull()
        packed = F.arrow_udf(pack_vectors, "binary")(
            F.when(is_valid, vector).otherwise(F.array())
        )
        rows = embeddings.select(
            "vec_id",
            F.xxhash64("label", F.size(vector)).alias("space"),
            packed.alias("vector"),
        )
        self.rows = rows.withColumn(
            "digest", F.when(F.length("vector") > 0, F.unhex(F.md5("vector")))
        )

        nodes = (
            self.rows.where(F.col("digest").isNotNull())
            .groupBy("space", "digest")
            .agg(
                F.first("vector").alias("vector"),
                F.count("*").alias("copies"),
                F.min("vec_id").alias("least_id"),
            )
        )
        nodes = nodes.withColumn("node", F.monotonically_increasing_id())
        materialized = materialize(nodes, "nodes", width=F.max(F.length("vector")))
        self.nodes = materialized.rows
        self.count = materialized.count
        self.width = materialized.measures["width"]

    def result(self) -> NearDuplicates:
        graph, link_counts, recalls = self._descend()
        component_ids = link_counts.rows.groupBy("root").agg(
            F.min("least_id").alias("name")
        )
        node_stats = join_dimension(link_counts.rows, component_ids, "root")
        component_id = F.coalesce("name", "vec_id").cast("long")
        vectors = join_dimension(
            self.rows.drop("vector"), node_stats, "space", "digest"
        ).select(
            "vec_id",
            coalesce_zero(F.col("copies") - 1 + F.col("links")).alias("n_links"),
            component_id.alias("component_id"),
            F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
            "node",
        )
        return NearDuplicates(
            vectors, self._edges(graph), recalls, **link_counts.measures
        )

    def _descend(self) -> tuple[DataFrame, WriteResult, list[float | None]]:
        """Run NN-descent and return the neighbour lists, per-node link counts and per-iteration recalls."""
        options = self.options
        ground_truth = self._true_links()
        num_trees = min(options.projections, options.trees_per_region)
        num_seeds = ceil_div(options.projections, num_trees)
        graph = None
        primary_regions = None
        component_edges = []
        recalls = []
        recall = None
        for iteration in range(options.most_passes):
            candidate_dfs = (
                []
                if graph is None
                else [
                    self._compare(
                        self._around(graph.rows, primary_regions), neighbourhoods, graph
                    )
                ]
            )
            if graph is None or self._is_short(recall):
                regions = self._regions(
                    range(iteration * num_seeds, (iteration + 1) * num_seeds)
                )
                primary_regions = regions.where(F.col("seed") == iteration * num_seeds)
                candidate_dfs.append(
                    self._compare(
                        regions,
                        partial(leaves, trees=num_trees, leaf_size=options.leaf_size),
                        graph,
                    )
                )
            candidates = materialize(
                reduce(DataFrame.union, candidate_dfs), "proposals"
            ).rows
            component_edges.append(candidates.where("is_tie").select("node", "peer"))
            graph = self._merge(candidates.where(~F.col("is_tie")), graph, ground_truth)
            metrics = graph.measures
            recalls.append(recall := metrics["recall"])
            converged = (
                not metrics["growing"]
                and metrics["new_links"] <= options.settled_share * metrics["links"]
            )
            can_stop = (
                iteration
                and converged
                or not graph.count
                or iteration + 1 == options.most_passes
            )
            if can_stop and not self._is_short(recall):
                link_counts = self._count(
                    graph.rows,
                    reduce(DataFrame.union, component_edges).distinct(),
                    ground_truth,
                )
                if not self._is_short(recall := link_counts.measures["recall"]):
                    return graph.rows, link_counts, recalls
        raise RuntimeError(
            f"Recall is {recall:.3f} after {len(recalls)} passes; use more projections"
        )

    def _is_short(self, recall: float | None) -> bool:
        """Check if recall is below target. None passes: every node was audited and there are no links to miss."""
        return recall is not None and recall < self.options.least_recall

    def _true_links(self) -> pa.Table:
        """Sample nodes without replacement and return exact counts of linked nodes and rows for those with links."""
        options = self.options
        bucket = hash_bucket(max(1, self.count), "space", "digest")
        batches = []
        start = 0
        batch_size = options.audit_nodes
        num_ordinary = 0
        while True:
            # Once enough nodes have links, add only ordinary ones so the counts stay small enough to broadcast.
            needs_samples = F.lit(sum(map(len, batches)) < options.audit_nodes)
            batches.append(
                self._brute_force(
                    bucket.between(start, start + batch_size - 1),
                    needs_samples | self.is_ordinary,
                )
            )
            start = start + batch_size
            num_ordinary = num_ordinary + self._count_ordinary(batches[-1])
            if num_ordinary >= options.audit_ordinary or start >= self.count:
                return pa.concat_tables(batches).combine_chunks()
            batch_size = max(
                batch_size, min(2 * batch_size, _AUDIT_BLOCK_BYTES // self.width)
            )

    def _count_ordinary(self, ground_truth: pa.Table) -> int:
        return int(
            (ground_truth["true_links"].to_numpy() < self.options.most_neighbours).sum()
        )

    def _audit(
        self,
        nodes: DataFrame,
        label: str,
        ground_truth: pa.Table,
        node_recall: Column,
        **metrics: Column,
    ) -> WriteResult:
        """Materialize ``nodes`` with recall metrics. ``node_recall`` is the fraction of a node's true links found."""

        def mean_recall(condition: Column, sample_size: int) -> Column:
            return (
                coalesce_zero(F.sum(F.when(condition, node_recall))) / sample_size
                if sample_size
                else F.lit(None).cast("double")
            )

        ordinary_recall = mean_recall(
            self.is_ordinary, self._count_ordinary(ground_truth)
        )
        recall = F.least(mean_recall(F.lit(True), len(ground_truth)), ordinary_recall)
        audited = nodes.join(
            F.broadcast(nodes.sparkSession.createDataFrame(ground_truth)),
            "node",
            "left",
        )
        return materialize(
            audited, label, recall=recall, ordinary_recall=ordinary_recall, **metrics
        )

    def _brute_force(self, sample_filter: Column, result_filter: Column) -> pa.Table:
        """Compare nodes matching ``sample_filter`` with all nodes and collect the counts matching ``result_filter``."""
        nodes = self.nodes.select("node", "space", "vector", "copies")
        sample = self.nodes.where(sample_filter).select(nodes.columns).toArrow()
        probes = {
            space: (space_rows["node"].to_numpy(), vectors)
            for batch in sample.combine_chunks().to_batches()
            for space, space_rows, vectors in group_by_space(
                batch, self.kernel["dtype"]
            )
        }
        broadcast_probes = nodes.sparkSession.sparkContext.broadcast(probes)
        count_links = partial(count_true_links, **self.kernel, probes=broadcast_probes)
        partial_counts = nodes.mapInArrow(
            count_links, "node long, links long, copies long"
        ).groupBy("node")
        totals = partial_counts.agg(
            F.sum("links").alias("true_links"), F.sum("copies").alias("true_copies")
        )
        ground_truth = totals.where(result_filter).toArrow()
        broadcast_probes.unpersist()
        return ground_truth

    def _regions(self, seeds: range) -> DataFrame:
        """Partition nodes by random hyperplanes and return (seed, region, node). Oversized regions are salted."""
        vectors_per_region = F.floor(
            self.options.region_bytes / F.max(F.length("vector"))
        )
        capacity = F.greatest(vectors_per_region, F.lit(self.options.leaf_size))
        depth = F.ceil(F.log2(F.ceil(F.count("*") / capacity)))
        spaces = self.nodes.groupBy("space").agg(
            capacity.alias("room"), depth.alias("depth")
        )
        assignments = join_dimension(
            self.nodes.select("node", "space", "vector"), spaces, "space"
        ).mapInArrow(
            partial(project, dtype=self.kernel["dtype"], seeds=seeds),
            "node long, room long, seed long, region long",
        )
        num_splits = F.ceil(F.count("*") / (2 * F.max("room")))
        oversized = (
            assignments.groupBy("region")
            .agg(num_splits.alias("parts"))
            .where(F.col("parts") > 1)
        )
        salted_region = F.xxhash64(
            "region", hash_bucket(F.coalesce("parts", F.lit(1)), "node", "region")
        ).alias("region")
        return materialize(
            join_dimension(assignments, oversized, "region").select(
                "seed", salted_region, "node"
            ),
            "regions",
        ).rows

    def _around(self, graph: DataFrame, primary_regions: DataFrame) -> DataFrame:
        """Return (region, node, centres), where ``centres`` identifies the region's cells that contain the node.

        Each node with a new neighbour is the centre of a cell holding its neighbours and top reverse neighbours.
        """
        reverse_edges = _explode_entries(graph).withColumns(
            {"node": F.col("peer"), "peer": F.col("node")}
        )
        neighbours = _explode_entries(graph).union(
            _top_k_per_node(reverse_edges, self.options.neighbours)
        )
        cells = neighbours.groupBy("node").agg(
            F.collect_set("peer").alias("peers"), F.bool_or("new").alias("changed")
        )
        members = join_dimension(
            cells.where("changed"), primary_regions, "node"
        ).select(
            "region",
            F.col("node").alias("centre"),
            F.explode(F.array_append("peers", F.col("node"))).alias("node"),
        )
        return members.groupBy("region", "node").agg(
            F.collect_list("centre").alias("centres")
        )

    def _compare(
        self, members: DataFrame, cells: Cells, graph: WriteResult | None
    ) -> DataFrame:
        nodes = self.nodes.select("node", "vector")
        defaults = {"capacity": self.options.neighbours, "floor": _NO_COSINE_FLOOR}
        if graph is None:
            nodes = nodes.withColumns(
                {name: F.lit(value) for name, value in defaults.items()}
            )
        else:
            nodes = join_dimension(
                nodes, graph.rows.select("node", *defaults), "node"
            ).fillna(defaults)
        return cluster_by_key(
            join_dimension(members, nodes, "node"), "region"
        ).mapInArrow(
            partial(
                compare_regions,
                cells=cells,
                **self.kernel,
                most_links=self.options.most_neighbours,
            ),
            "node long, peer long, cosine double, is_tie boolean",
        )

    def _merge(
        self, candidates: DataFrame, graph: WriteResult | None, ground_truth: pa.Table
    ) -> WriteResult:
        """Merge candidates into each neighbour list and set its capacity and minimum cosine for the next iteration."""
        options = self.options
        entries = candidates.drop("is_tie").withColumns(
            {"new": F.lit(True), "capacity": F.lit(options.neighbours)}
        )
        if graph is not None:
            entries = entries.unionByName(
                _explode_entries(graph.rows, "capacity").withColumn("new", F.lit(False))
            )
        entries = entries.groupBy("node", "peer").agg(
            F.max("cosine").alias("cosine"),
            F.bool_and("new").alias("new"),
            F.max("capacity").alias("capacity"),
        )
        entry = F.struct((-F.col("cosine")).alias("distance"), "peer", "cosine", "new")
        neighbour_lists = (
            _top_k_per_node(entries, options.most_neighbours)
            .groupBy("node")
            .agg(
                F.sort_array(F.collect_list(entry)).alias("entries"),
                F.count_if(F.col("cosine") >= options.threshold).alias("links"),
                F.max("capacity").alias("capacity"),
            )
        )

        links = F.col("links")
        max_entries = F.greatest("capacity", "links").cast("int")
        should_grow = (links >= F.col("capacity")) & (links < options.most_neighbours)
        capacity = (
            F.when(should_grow, F.least(2 * links, F.lit(options.most_neighbours)))
            .otherwise(max_entries)
            .cast("int")
        )
        neighbour_lists = neighbour_lists.select(
            "node",
            "links",
            F.slice("entries", 1, max_entries).alias("entries"),
            capacity.alias("capacity"),
            should_grow.alias("growing"),
            (links >= options.most_neighbours).alias("saturated"),
        ).withColumn(
            "floor",
            F.coalesce(
                F.try_element_at("entries", "capacity").cosine, F.lit(_NO_COSINE_FLOOR)
            ),
        )

        new_links = F.size(
            F.filter("entries", lambda x: x.new & (x.cosine >= options.threshold))
        )
        return self._audit(
            neighbour_lists,
            "neighbours",
            ground_truth,
            # Assume full recall for saturated nodes; they are audited later, after exact counting.
            F.when(F.col("saturated"), F.col("true_links")).otherwise(links)
            / F.col("true_links"),
            growing=F.count_if("growing"),
            links=coalesce_zero(F.sum(F.when(~F.col("saturated"), links))),
            new_links=coalesce_zero(F.sum(F.when(~F.col("saturated"), new_links))),
        )

    def _edges(self, graph: DataFrame) -> DataFrame:
        edges = _explode_entries(graph).where(F.col("cosine") >= self.options.threshold)
        return (
            _symmetrize_edges(edges)
            .groupBy("node", "peer")
            .agg(F.max("cosine").alias("cosine"))
        )

    def _count(
        self, graph: DataFrame, component_edges: DataFrame, ground_truth: pa.Table
    ) -> WriteResult:
        """Compute each node's component ``root`` and ``links``, the total row count of the other nodes it links to.

        Links with a saturated endpoint are counted exactly; the rest come from the neighbour lists.
        """
        nodes = join_dimension(
            self.nodes.drop("vector"), connected_components(component_edges), "node"
        )
        nodes = join_dimension(
            nodes, graph.select("node", "saturated"), "node"
        ).withColumn("root", F.coalesce("root", "node"))
        components = materialize(
            nodes.fillna({"saturated": False}),
            "components",
            saturated=F.count_if("saturated"),
        )
        nodes = components.rows
        is_unsaturated = ~F.col("saturated")
        peers = nodes.where(is_unsaturated).select(
            F.col("node").alias("peer"), "copies"
        )
        graph_counts = (
            join_dimension(self._edges(graph), peers, "peer")
            .groupBy("node")
            .agg(F.sum("copies").alias("listed"))
        )
        nodes = join_dimension(nodes, graph_counts, "node")
        links = coalesce_zero(F.when(is_unsaturated, F.col("listed")))
        if components.measures["saturated"]:
            is_cross_component = F.col("root") != F.col("crowd")
            exact_counts = materialize(
                self._count_exactly(components.rows),
                "exact",
                crossing=F.count_if(is_cross_component),
            )
            nodes = join_dimension(
                nodes,
                exact_counts.rows.groupBy("node").agg(F.sum("links").alias("exact")),
                "node",
            )
            links += coalesce_zero("exact")
            if exact_counts.measures["crossing"]:
                cross_edges = (
                    exact_counts.rows.where(is_cross_component)
                    .selectExpr("root AS node", "crowd AS peer")
                    .distinct()
                )
                merged_roots = connected_components(cross_edges).selectExpr(
                    "node AS root", "root AS merged"
                )
                nodes = join_dimension(nodes, merged_roots, "root").withColumn(
                    "root", F.coalesce("merged", "root")
                )

        nodes = nodes.select(
            "space",
            "digest",
            "node",
            "copies",
            "least_id",
            "root",
            links.alias("links"),
        )
        return self._audit(
            nodes, "counted", ground_truth, F.col("links") / F.col("true_copies")
        )

    def _within_reach(self, nodes: DataFrame) -> DataFrame:
        """Find all nodes that could link to each cluster, with their ``angle`` from its centroid.

        A cluster (the ``crowd`` column) is the saturated nodes of one component. By the triangle inequality,
        any node linked to one of them is within the cluster radius plus the threshold angle of the centroid.
        """
        vectors = self.nodes.select("space", "node", "vector")
        dtype = self.kernel["dtype"]

        @F.arrow_udf("binary")
        def centroid_udf(groups: pa.Array) -> pa.Array:
            return compute_centroids(groups, dtype)

        @F.arrow_udf("double")
        def angle_udf(member_vectors: pa.Array, centroids: pa.Array) -> pa.Array:
            return angles_to_centres(member_vectors, centroids, dtype)

        members = join_dimension(
            vectors,
            nodes.where("saturated").select("node", "root", "digest"),
            "node",
            how="inner",
        )
        members = materialize(members, "crowds").rows
        rank = F.row_number().over(Window.partitionBy("root").orderBy("digest"))
        sampled = members.withColumn("place", rank).where(
            F.col("place") <= _CENTRE_NODES
        )
        centroids = sampled.groupBy("root").agg(
            centroid_udf(F.sort_array(F.collect_list("vector"))).alias("centre")
        )
        angles = join_dimension(members, centroids, "root").withColumn(
            "angle", angle_udf("vector", "centre")
        )
        search_radii = angles.groupBy("space", "root", "centre").agg(
            F.max("angle") + self.link_angle + _TOLERANCE
        )
        search_radii = materialize(
            search_radii.toDF(*vectors.columns, "reach"), "centres"
        ).rows

        is_node = F.isnull("reach")
        tiles = self._tiles(
            search_radii.unionByName(vectors, allowMissingColumns=True),
            "space",
            [(~is_node, is_node)],
        )
        candidates = tiles.mapInArrow(
            partial(reach_tiles, dtype=dtype),
            "node long, vector binary, crowd long, angle double",
        )
        return materialize(
            join_dimension(
                candidates, nodes.select("node", "root", "copies", "saturated"), "node"
            ),
            "reached",
        ).rows

    def _count_exactly(self, nodes: DataFrame) -> DataFrame:
        """Return (crowd, root, node, links) for nodes linked to a cluster. Sum ``links`` per node for the total.

        A cluster's *core* nodes are so close to its centroid that they all link to each other. Only nodes with
        inconclusive angle bounds are compared with the core, so clusters of near-identical vectors take linear time.
        """
        candidates = self._within_reach(nodes)
        angle = F.col("angle")
        is_member = F.col("saturated") & (F.col("root") == F.col("crowd"))
        is_core = is_member & (angle < self.link_angle / 2 - _TOLERANCE)
        core_radii = (
            candidates.where(is_core).groupBy("crowd").agg(F.max(angle).alias("radius"))
        )
        candidates = join_dimension(candidates, core_radii, "crowd")
        is_definite_match = angle + F.col("radius") < self.link_angle - _TOLERANCE
        needs_comparison = ~is_definite_match & (
            angle - F.col("radius") <= self.link_angle + _TOLERANCE
        )

        totals = (
            candidates.where(is_definite_match)
            .groupBy("crowd")
            .agg(
                F.sum("copies").alias("sure_copies"),
                F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
            )
        )
        links = F.when(is_core, F.col("sure_copies") - F.col("copies")).when(
            ~F.col("saturated"), F.col("core_copies")
        )
        inferred_counts = join_dimension(
            candidates.where(is_definite_match), totals, "crowd"
        ).select("crowd", "root", "node", coalesce_zero(links))
        pairwise_counts = self._tiles(
            candidates,
            "crowd",
            [(is_core, needs_comparison), (is_member & ~is_core, F.lit(True))],
        ).mapInArrow(
            partial(count_tiles, **self.kernel),
            "crowd long, root long, node long, links long",
        )
        return (
            pairwise_counts.union(inferred_counts)
            .groupBy("crowd", "root", "node")
            .agg(F.sum("links").alias("links"))
        )

    def _tiles(
        self, members: DataFrame, key: str, filter_pairs: list[tuple[Column, Column]]
    ) -> DataFrame:
        """For each ``key`` and (query, target) filter pair, co-locate every query block with every target block."""
        filters = [
            condition for filter_pair in filter_pairs for condition in filter_pair
        ]
        block_counts = F.array(
            *(
                F.ceil(F.count_if(condition) / self.options.tile_size)
                for condition in filters
            )
        )
        with_block_counts = join_dimension(
            members, members.groupBy(key).agg(block_counts.alias("blocks")), key
        )

        def assign_tiles(side: int) -> Column:
            is_query = side % 2 == 0
            num_blocks = F.col("blocks")[side]
            num_other_blocks = F.col("blocks")[side ^ 1]

            def build_assignment(other_block: Column) -> Column:
                block_pair = (
                    (hash_bucket(num_blocks, "node"), other_block)
                    if is_query
                    else (other_block, hash_bucket(num_blocks, "node"))
                )
                return F.struct(
                    F.xxhash64(key, F.lit(side // 2), *block_pair).alias("cell"),
                    F.lit(is_query).alias("asks"),
                )

            assignments = F.transform(
                F.sequence(F.lit(0).cast("long"), num_other_blocks - 1),
                build_assignment,
            )
            return F.when(
                filters[side] & (num_other_blocks > 0), assignments
            ).otherwise(F.array())

        return cluster_by_key(
            with_block_counts.select(
                *members.columns,
                F.inline(F.concat(*map(assign_tiles, range(len(filters))))),
            ),
            "cell",
        )


def _explode_entries(graph: DataFrame, *extra_cols: str) -> DataFrame:
    return graph.select("node", *extra_cols, F.inline("entries")).drop("distance")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(
        edges.withColumns({"node": F.col("peer"), "peer": F.col("node")})
    )


def _top_k_per_node(entries: DataFrame, k: int) -> DataFrame:
    """Keep each node's ``k`` nearest peers. Spark also applies the limit before the shuffle, so hot keys cause no skew."""
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("cosine"), "peer")
    )
    return entries.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")
