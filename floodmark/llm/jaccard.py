"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, keeping one representative document per set.
2. Apply prefix filtering: under any global shingle order, similar sets share a shingle in their
   prefixes. Shingles found to be frequent are ordered last. Within a band of set sizes, all sets that
   share a prefix shingle are assigned to a candidate group (*hub*) keyed by their minimum row id, so a
   document is compared with its candidates in a few hubs rather than once per shingle.
3. Split each hub into *tiles* of bounded size. Popcounts of bitmap signatures give an upper bound on
   each overlap; only sets that still have a candidate match are fetched and intersected.
4. If a hub exceeds one tile, first connect its members through the set with the hub's row id. Then
   compare only the members outside its largest component against the rest, so a large cluster of
   near duplicates takes linear time and no connection is missed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from floodmark.llm.arrays import rank_in_run, to_record_batches, find_runs
from floodmark.llm.frames import (
    NumberedRows,
    hash_bucket,
    document_columns,
    cluster_by_key,
    assign_document_row_ids,
)
from floodmark.llm.shingles import Tile, build_bitmap_signature, fold, shingle_sets
from floodmark.operators.components import connected_components
from floodmark.operators.keyed import join_dimension
from floodmark.storage.scratch import materialize

_TILE_KEY = ("band", "tile")
_MEMBER_SCHEMA = pa.schema(
    [
        ("band", pa.int32()),
        ("tile", pa.int64()),
        ("row", pa.int64()),
        ("label", pa.int64()),
    ]
)
_EDGE_SCHEMA = pa.schema(
    [("node", pa.int64()), ("peer", pa.int64()), ("jaccard", pa.float64())]
)


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    The remaining fields only affect performance. A tile holds about ``tile_sets`` sets, or fewer if they
    would exceed ``tile_shingles`` shingles. At most ``common_shingles`` frequent shingles are broadcast.

    Text that is null or has no words matches nothing. Each row is a separate document, so duplicate rows
    match each other. Null ids sort last. Empty input produces empty output.
    """

    threshold: float = 0.8
    width: int = 5
    tile_sets: int = 2048
    tile_shingles: int = 2 << 20
    common_shingles: int = 1 << 20

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_shingles, component_id, component_size and kept for each document.

        The component id is the component's minimum doc_id, and exactly one row with that id is kept.
        Other columns of ``docs`` are ignored.
        """
        return self._classify(
            assign_document_row_ids(docs.select("doc_id", "text"))
        ).drop("row")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the kept row of each component, with all columns of ``docs``."""
        corpus = assign_document_row_ids(docs)
        duplicates = self._classify(corpus).where(~F.col("kept")).select("row")
        return corpus.attach(duplicates, "left_anti").select(
            document_columns(docs, F.col("text"))
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all edges between distinct shingle sets, and each document's representative.

        Edges are (doc_id, other_id, jaccard), with the smaller set first. Members are (doc_id,
        representative_id) and exclude documents without words. A cluster of near duplicates produces
        an edge for every pair, so prefer ``components`` if cluster membership is all you need.
        """
        corpus = assign_document_row_ids(docs.select("doc_id", "text"))
        profiles, sets = self._distinct_sets(corpus)
        tiles = self._outsider_tiles(
            self._hub_members(corpus, sets).withColumn("label", F.col("row"))
        )
        edges = self._links(corpus, sets, tiles, every=True).distinct()
        for endpoint_col, id_col in (("node", "doc_id"), ("peer", "other_id")):
            edges = join_dimension(
                edges,
                sets.select("row", "first.doc_id").toDF(endpoint_col, id_col),
                endpoint_col,
            )
        representatives = sets.select(
            "fingerprint", F.col("first.doc_id").alias("representative_id")
        )
        members = join_dimension(profiles, representatives, "fingerprint", how="inner")
        return edges.select("doc_id", "other_id", "jaccard"), members.select(
            "doc_id", "representative_id"
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def _distinct_sets(self, corpus: NumberedRows) -> tuple[DataFrame, DataFrame]:
        """Return document profiles and distinct sets, each with a representative ``row`` and its ``first`` document."""
        profiles = corpus.rows.select(
            "row", F.col("record.doc_id").cast("long").alias("doc_id"), "text"
        ).mapInArrow(
            partial(_profile_documents, width=self.width),
            "row long, doc_id long, n_shingles long, fingerprint binary, signature binary",
        )
        profiles = materialize(profiles, "profiles").rows
        sets = (
            profiles.where(F.col("n_shingles") > 0)
            .groupBy("fingerprint", "n_shingles")
            .agg(
                F.min("row").alias("row"),
                F.min(
                    F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")
                ).alias("first"),
                F.count("*").alias("copies"),
                F.first("signature").alias("signature"),
            )
        )
        return profiles, materialize(sets, "sets").rows

    def _classify(self, corpus: NumberedRows) -> DataFrame:
        profiles, sets = self._distinct_sets(corpus)
        labelled = _with_component_label(
            sets.select("fingerprint", "row", "first", "copies"),
            self._roots(corpus, sets),
        )
        component_stats = labelled.groupBy("label").agg(
            F.min("first").alias("leader"), F.sum("copies").alias("size")
        )
        set_components = join_dimension(
            labelled.select("fingerprint", "label"), component_stats, "label"
        )
        return join_dimension(profiles, set_components, "fingerprint").select(
            "row",
            "doc_id",
            "n_shingles",
            F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
            F.coalesce("size", F.lit(1)).alias("component_size"),
            F.coalesce(F.col("leader.row") == F.col("row"), F.lit(True)).alias("kept"),
        )

    def _roots(self, corpus: NumberedRows, sets: DataFrame) -> DataFrame:
        """Map each matched representative (``node``) to the minimum row id in its component (``root``)."""
        members = materialize(
            self._hub_members(corpus, sets),
            "hubs",
            crowded=F.count_if(F.col("blocks") > 1),
        )
        assigned_block = F.array(hash_bucket(F.col("blocks"), "row"))
        blocks = F.when(
            F.col("row") == F.col("hub"), _index_sequence("blocks")
        ).otherwise(assigned_block)
        tiles = members.rows.withColumn("block", F.explode(blocks)).select(
            "band",
            F.xxhash64("hub", "block").alias("tile"),
            "row",
            F.col("row").alias("label"),
        )
        roots = connected_components(self._links(corpus, sets, tiles))
        if not members.measures["crowded"]:
            return roots

        large_hub_members = _with_component_label(
            members.rows.where(F.col("blocks") > 1), roots
        )
        extra_edges = materialize(
            self._links(corpus, sets, self._outsider_tiles(large_hub_members)), "links"
        )
        if not extra_edges.count:
            return roots
        return connected_components(
            roots.toDF("node", "peer").union(extra_edges.rows.select("node", "peer"))
        )

    def _hub_members(self, corpus: NumberedRows, sets: DataFrame) -> DataFrame:
        """Return (hub, band, row, blocks) assignments such that any two similar sets share a hub."""
        texts = corpus.attach(sets.select("row"), "left_semi").select("row", "text")
        postings = texts.mapInArrow(
            partial(
                _generate_prefixes,
                width=self.width,
                threshold=self._ratio,
                common=self._common(texts),
            ),
            "shingle long, row long, low int, high int, leading boolean, common boolean",
        )
        # Most shingles occur in only one prefix and are dropped here. Frequent ones bypass the count to avoid skew.
        posting_count = F.count("*").over(
            Window.partitionBy("shingle", F.when(F.col("common"), F.col("row")))
        )
        shared = postings.withColumn("holders", posting_count).where(
            F.col("common") | (F.col("holders") > 1)
        )
        banded = shared.withColumn("band", F.explode(F.sequence("low", "high"))).select(
            "shingle",
            "band",
            "row",
            (F.col("leading") & (F.col("band") == F.col("high"))).alias("hosts"),
        )
        banded = materialize(banded, "postings").rows

        hubs = banded.groupBy("shingle", "band").agg(
            F.min("row").alias("hub"),
            ((F.count("*") > 1) & F.bool_or("hosts")).alias("needed"),
        )
        members = join_dimension(
            banded, hubs.where("needed"), "shingle", "band", how="inner"
        )
        members = members.select("hub", "band", "row").distinct()
        hub_sizes = members.groupBy("hub", "band").agg(F.count("row").alias("members"))
        return (
            join_dimension(members, hub_sizes, "hub", "band")
            .withColumn("blocks", self._blocks("members"))
            .drop("members")
        )

    def _common(self, texts: DataFrame) -> Broadcast:
        """Broadcast the shingles repeated most often within batches, sorted by hash, with their log2 counts."""
        counts = texts.select("text").mapInArrow(
            partial(_find_repeated_shingles, width=self.width),
            "shingle long, uses long",
        )
        totals = counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))
        cutoffs = [1 << power for power in range(1, 48)]
        cutoff_counts = F.array(
            *(F.count_if(F.col("uses") >= cutoff) for cutoff in cutoffs)
        )
        materialized = materialize(totals, "recurring", reaching=cutoff_counts)
        cutoff = next(
            cutoff
            for cutoff, n in zip(cutoffs, materialized.measures["reaching"])
            if n <= self.common_shingles
        )
        frequent = materialized.rows.where(F.col("uses") >= cutoff).toArrow()
        shingles = frequent["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(shingles)
        log_counts = np.log2(frequent["uses"].to_numpy()).astype(np.uint8)
        return texts.sparkSession.sparkContext.broadcast(
            (shingles[order], log_counts[order])
        )

    def _blocks(self, count_col: str) -> Column:
        max_sets = F.greatest(F.floor(self.tile_shingles / F.pow(2, "band")), F.lit(2))
        return F.ceil(F.col(count_col) / F.least(max_sets, F.lit(self.tile_sets)))

    def _outsider_tiles(self, members: DataFrame) -> DataFrame:
        """Pair each block of members outside a hub's largest component with each block of all its members."""
        members = materialize(members, "crowds").rows
        hub_stats = (
            members.groupBy("hub", "band", "label")
            .count()
            .groupBy("hub", "band")
            .agg(
                F.max(F.struct("count", "label"))["label"].alias("main"),
                (F.sum("count") - F.max("count")).alias("outsiders"),
            )
        )
        split_hubs = hub_stats.where(F.col("outsiders") > 0).withColumn(
            "outer_blocks", self._blocks("outsiders")
        )

        def tile_id(outer: Column, inner: Column) -> Column:
            return F.xxhash64("hub", outer, inner)

        as_inner = F.transform(
            _index_sequence("outer_blocks"),
            lambda outer: tile_id(outer, hash_bucket(F.col("blocks"), "row")),
        )
        as_outer = F.transform(
            _index_sequence("blocks"),
            lambda inner: tile_id(hash_bucket(F.col("outer_blocks"), "row"), inner),
        )
        tile_ids = F.when(F.col("label") == F.col("main"), as_inner).otherwise(
            F.array_union(as_inner, as_outer)
        )
        split_hub_members = join_dimension(
            members, split_hubs, "hub", "band", how="inner"
        )
        return split_hub_members.select(
            "band", F.explode(tile_ids).alias("tile"), "row", "label"
        )

    def _links(
        self,
        corpus: NumberedRows,
        sets: DataFrame,
        tiles: DataFrame,
        every: bool = False,
    ) -> DataFrame:
        with_signatures = join_dimension(
            tiles, sets.select("row", "n_shingles", "signature"), "row"
        )
        candidates = cluster_by_key(with_signatures, *_TILE_KEY).mapInArrow(
            partial(_filter_tile_candidates, threshold=self._ratio),
            "band int, tile long, row long, label long",
        )
        texts = corpus.attach(candidates, "inner").select(*_MEMBER_SCHEMA.names, "text")
        find_edges = partial(
            _find_tile_edges, width=self.width, threshold=self._ratio, every=every
        )
        return cluster_by_key(texts, *_TILE_KEY).mapInArrow(
            find_edges, "node long, peer long, jaccard double"
        )


def _index_sequence(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)


def _with_component_label(df: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = join_dimension(df, roots.withColumnRenamed("node", "row"), "row")
    return with_roots.withColumn("label", F.coalesce("root", "row")).drop("root")


def _signature_bits(band: int) -> int:
    """Return the signature width for a band (the bit length of its set sizes): 2 to 4 bits per shingle, at least 64."""
    return max(64, 2 << band)


def _profile_documents(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {
                "row": batch["row"],
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "fingerprint": [xxh3_128_digest(shingles) for shingles in sets],
                "signature": [
                    build_bitmap_signature(
                        s, _signature_bits(len(s).bit_length())
                    ).tobytes()
                    for s in sets
                ],
            }
        )


def _find_repeated_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles = np.sort(np.concatenate(shingle_sets(batch["text"], width)))
        starts, counts = find_runs(shingles)
        yield pa.record_batch(
            {
                "shingle": shingles[starts[counts > 1]].view(np.int64),
                "uses": counts[counts > 1],
            }
        )


def _generate_prefixes(
    batches: Iterator[pa.RecordBatch],
    width: int,
    threshold: Fraction,
    common: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Yield each set's prefix shingles and the range of bands, ``low`` to ``high``, to probe for matches.

    Any similar set of equal or smaller size has one of these shingles in its shorter ``leading`` prefix.
    """
    numerator, denominator = threshold.as_integer_ratio()
    for batch in batches:
        sets = shingle_sets(batch["text"], width)
        sizes = np.array([len(shingles) for shingles in sets])
        min_match_size = -(-sizes * numerator // denominator)
        min_overlap = -(-sizes * 2 * numerator // (denominator + numerator))
        prefix_lengths = sizes - min_match_size + 1
        shingles, log_counts = zip(
            *(
                _select_rarest_shingles(s, n, *common.value)
                for s, n in zip(sets, prefix_lengths)
            )
        )
        set_indices = np.repeat(np.arange(len(sets)), prefix_lengths)
        yield pa.record_batch(
            {
                "shingle": np.concatenate(shingles).view(np.int64),
                "row": batch["row"].take(set_indices),
                "low": np.frexp(min_match_size)[1][set_indices],
                "high": np.frexp(sizes)[1][set_indices],
                "leading": rank_in_run(set_indices)
                <= (sizes - min_overlap)[set_indices],
                "common": np.concatenate(log_counts) > 0,
            }
        )


def _select_rarest_shingles(
    shingles: np.ndarray, count: int, common: np.ndarray, log_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``count`` shingles by log count, then hash. The head of the sorted set usually has them all."""
    if not len(common):
        return shingles[:count], np.zeros(count, np.uint8)
    for candidates in (shingles[: count + count // 4 + 8], shingles):
        indices = common.searchsorted(candidates).clip(max=len(common) - 1)
        candidate_log_counts = log_counts[indices] * (common[indices] == candidates)
        rarest = candidate_log_counts.argsort(kind="stable")[:count]
        if not candidate_log_counts[rarest[-1]]:
            break
    return candidates[rarest], candidate_log_counts[rarest]


def _tiles(members: Iterable[tuple]) -> Iterator[tuple[int, int, list[tuple]]]:
    """Group (band, tile, row, label, size, payload) tuples by tile and yield each tile's columns, sorted by size."""
    for (band, tile), rows in groupby(members, itemgetter(0, 1)):
        yield band, tile, list(zip(*sorted(rows, key=itemgetter(4, 2))))[2:]


def _filter_tile_candidates(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    def iter_candidates() -> Iterator[tuple]:
        members = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for band, tile, (rows, labels, sizes, signatures) in _tiles(members):
            folded = [
                fold(np.frombuffer(signature, np.uint64), _signature_bits(band))
                for signature in signatures
            ]
            for index in Tile(sizes, folded, labels, threshold).contenders():
                yield band, tile, rows[index], labels[index]

    return to_record_batches(iter_candidates(), _MEMBER_SCHEMA)


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction, every: bool
) -> Iterator[pa.RecordBatch]:
    def iter_members() -> Iterator[tuple]:
        for batch in batches:
            sets = shingle_sets(batch["text"], width)
            yield from zip(
                *batch.select(_MEMBER_SCHEMA.names).to_pydict().values(),
                map(len, sets),
                sets,
            )

    def iter_edges() -> Iterator[tuple]:
        for band, _, (rows, labels, sizes, sets) in _tiles(iter_members()):
            wide_signatures = [
                build_bitmap_signature(shingles, 4 * _signature_bits(band))
                for shingles in sets
            ]
            for left, right, similarity in Tile(
                sizes, wide_signatures, labels, threshold
            ).links(sets, every):
                yield rows[left], rows[right], similarity

    return to_record_batches(iter_edges(), _EDGE_SCHEMA)
