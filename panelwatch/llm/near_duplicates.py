"""Cluster exact and near duplicates: ProbMinHash LSH generates candidates, and exact similarity verifies them.

The result is the same as comparing every pair in every bucket, but those pairs are never materialized as rows:

1. Exact duplicates are reduced to one text.
2. Each text is compared with the most central text of each of its buckets. This connects any number of near
   duplicates with one comparison per member. Buckets with the same centre form one candidate group.
3. In groups that still span multiple clusters, a text is pruned if the shingles it shares with other clusters
   make up too little of its own weight and that of any possible match. This eliminates groups caused by
   boilerplate, or by forms filled in with different values.
4. The remaining texts are compared with the other clusters in their group, in tiles of bounded size.
   Only this step is superlinear: its cost is the number of remaining texts times the size of their group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, monotonically_increasing_id

from panelwatch.functions.sql import aliased_columns, named_struct
from panelwatch.llm.batches import map_texts
from panelwatch.llm.components import connected_components, with_component_roots
from panelwatch.llm.probminhash import (
    SHINGLES_TYPE,
    compute_band_keys,
    probability_jaccard,
    shingles_from_arrow,
    similarity_upper_bounds,
    build_weighted_shingles,
)
from panelwatch.llm.tables import ScratchDirectory
from panelwatch.operators.joins import lookup_join
from panelwatch.session import checkpoint

# A tile holds two blocks of about this many texts or shingles, whichever is reached first.
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 2**20

# Texts with equal digests are treated as duplicates without comparison, so the hash must be collision-resistant.
# Null texts are not duplicates of each other, so their digest is derived from the id.
_DIGEST = "unhex(coalesce(sha2(text, 256), sha1(concat_ws('', doc_id))))"

_SEVERAL_CLASSES = "min(root) < max(root)"

# Tolerances keep rounding errors from dropping pairs exactly at the threshold. Bounds are summed in single precision.
_EXACT_SLACK = 1e-9
_BOUND_SLACK = 1e-3


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. The default bands miss one pair in 17,000 at similarity 0.8, one in 4 million at 0.85."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return the weighted shingles of each text."""
        return build_weighted_shingles(texts, self.shingle_words).to_arrow()

    def buckets(self, texts: pa.Array) -> pa.Array:
        """Return each text's LSH bucket keys, one per band."""
        return compute_band_keys(
            build_weighted_shingles(texts, self.shingle_words),
            self.bands,
            self.band_rows,
        )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its cluster of transitively matching texts.

    Case and ASCII punctuation are ignored, but texts without words match only if they are equal, and a
    null text matches nothing. Duplicate input rows each produce an output row. ``class_id`` is null only if
    every id in the cluster is null. Other columns are dropped.
    """
    digests = docs.selectExpr("doc_id", f"{_DIGEST} AS digest")
    return lookup_join(
        digests, _find_cluster_representatives(docs, config), ["digest"]
    ).selectExpr("doc_id", "if(leader IS NULL, doc_id, leader.doc_id) AS class_id")


def drop_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`cluster_near_duplicates` cluster, unchanged. Hashes break ties."""
    duplicates = _find_cluster_representatives(docs, config).where(
        "digest != leader.digest"
    )
    tie_break = "xxhash64(to_json(struct(* EXCEPT (text)))) AS tie_break"
    # Spark applies a top-1 filter before the shuffle too, and the join reuses that shuffle of the texts.
    row_number = "row_number() OVER (PARTITION BY digest ORDER BY doc_id NULLS LAST, tie_break) AS place"
    return (
        docs.selectExpr("struct(*) AS row", "doc_id", f"{_DIGEST} AS digest", tie_break)
        .selectExpr("row", "digest", row_number)
        .where("place = 1")
        .join(duplicates, "digest", "left_anti")
        .select("row.*")
    )


def _find_cluster_representatives(
    docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map the ``digest`` of each duplicated text to ``leader``, the id and digest of its cluster's representative."""
    with ScratchDirectory(docs.sparkSession, "near-duplicates") as scratch:
        docs = docs.selectExpr("doc_id", "text", f"{_DIGEST} AS digest")
        nodes = scratch.store(_build_text_nodes(docs, config))
        candidates = scratch.store(_find_lsh_candidates(docs, nodes, config))

        members = scratch.store(_assign_bucket_centres(candidates))
        components = connected_components(
            scratch.store(_link_to_centres(members, candidates, config.threshold))
        )

        members = with_component_roots(
            with_component_roots(members, components, "node", "root"),
            components,
            "centre",
            "centre_root",
        )
        members = scratch.store(_filter_multi_cluster_groups(members))
        members = members.join(
            _find_cross_cluster_candidates(members, candidates, config.threshold),
            "node",
            "left_semi",
        )
        tiles = _assign_comparison_tiles(scratch.store(members)).join(
            candidates.select("node", "shingles"), "node"
        )
        merged = connected_components(
            scratch.store(_links_in_tiles(tiles, config.threshold))
        )

        clusters = with_component_roots(
            with_component_roots(nodes.drop("buckets"), components, "node", "root"),
            merged,
            "root",
            "root",
        )
        sort_key = named_struct(
            no_id="doc_id IS NULL", doc_id="doc_id", digest="digest"
        )
        representatives = (
            clusters.groupBy("root")
            .agg(*aliased_columns(leader=f"min({sort_key})", size="sum(copies)"))
            .where("size > 1")
        )
        return checkpoint(
            lookup_join(clusters, representatives, ["root"], "inner").select(
                "digest", "leader"
            )
        )


def _build_text_nodes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build one numbered ``node`` per distinct text, with its smallest id and its buckets. No text is shuffled."""
    return (
        docs.select(
            "doc_id",
            "digest",
            map_texts(config.buckets, "text", "array<bigint>").alias("buckets"),
        )
        .groupBy("digest", "buckets")
        .agg(*aliased_columns(doc_id="min(doc_id)", copies="count(*)"))
        .withColumn("node", monotonically_increasing_id())
    )


def _find_lsh_candidates(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the nodes that share a bucket, with their shared buckets and shingles.

    ``centrality`` sums the sizes of a node's buckets; it is highest for the least edited of many near duplicates.
    A fraction derived from the digest breaks ties.
    """
    members = nodes.selectExpr("node", "explode(buckets) AS bucket")
    shared_buckets = (
        members.groupBy("bucket")
        .agg(*aliased_columns(size="count(*)"))
        .where("size > 1")
    )
    candidates = (
        lookup_join(members, shared_buckets, ["bucket"], "inner")
        .groupBy("node")
        .agg(*aliased_columns(buckets="collect_list(bucket)", centrality="sum(size)"))
        .join(nodes.select("node", "doc_id", "digest"), "node")
    )
    return (
        lookup_join(docs, candidates, ["doc_id", "digest"], "inner")
        .selectExpr(
            "node",
            "buckets",
            f"centrality + crc32(digest) / {2**32} AS centrality",
            "text",
        )
        .distinct()
        .withColumn("shingles", map_texts(config.shingles, "text", SHINGLES_TYPE))
        .selectExpr(
            "node",
            "buckets",
            "centrality",
            "shingles",
            "size(shingles.hashes) AS n_shingles",
        )
    )


def _assign_bucket_centres(candidates: DataFrame) -> DataFrame:
    """Pair each ``node`` with each distinct ``centre`` of its buckets, excluding self-pairs."""
    members = candidates.selectExpr(
        "explode(buckets) AS bucket", "node", "centrality", "n_shingles"
    )
    centres = members.groupBy("bucket").agg(
        *aliased_columns(centre="max_by(node, centrality)")
    )
    pairs = lookup_join(members, centres, ["bucket"], "inner").where("node != centre")
    return pairs.select("centre", "node", "n_shingles").distinct()


def _link_to_centres(
    members: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return an edge for each member whose exact similarity to its centre meets the threshold."""
    # Centres can be hot keys. Joining on them last lets Spark split them as in any other skew join.
    for side in ("node", "centre"):
        members = members.join(
            candidates.selectExpr(f"node AS {side}", f"shingles AS {side}_shingles"),
            side,
        )
    matches = members.where(
        _exact_similarity("node_shingles", "centre_shingles")
        >= threshold - _EXACT_SLACK
    )
    return matches.selectExpr("node AS one", "centre AS other")


def _exact_similarity(one: str, other: str) -> Column:
    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        left_shingles = shingles_from_arrow(left)
        right_shingles = shingles_from_arrow(right)
        return pa.array(
            [
                probability_jaccard(left_shingles.row(i), right_shingles.row(i))
                for i in range(len(left))
            ],
            pa.float64(),
        )

    return arrow_udf(compute_similarity, "double")(one, other)


def _filter_multi_cluster_groups(members: DataFrame) -> DataFrame:
    multi_cluster_groups = (
        members.groupBy("centre")
        .agg(*aliased_columns(mixed=_SEVERAL_CLASSES))
        .where("mixed")
    )
    return lookup_join(members, multi_cluster_groups, ["centre"], "left_semi")


def _find_cross_cluster_candidates(
    members: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return the nodes whose similarity to a text in another cluster could meet the threshold.

    If shared shingles make up fractions s and t of two texts' weights, the similarity is at most
    1 / (1/s + 1/t - 1). Here s sums over all of a node's shingles that also occur in another cluster, and t
    sums the largest weight fraction that each of those shingles has in any text.
    """
    shingles = (
        candidates.join(members.select("node", "root").distinct(), "node")
        .selectExpr(
            "*",
            "aggregate(shingles.weights, 0D, (total, weight) -> total + weight) AS total",
        )
        .selectExpr(
            "*",
            "inline(arrays_zip(shingles.hashes, shingles.weights)) AS (shingle, weight)",
        )
        .selectExpr("node", "root", "shingle", "float(weight / total) AS share")
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(*aliased_columns(common=_SEVERAL_CLASSES, largest="max(share)"))
        .where("common")
    )
    return (
        lookup_join(shingles, shared_shingles, ["shingle"], "inner")
        .groupBy("node")
        .agg(*aliased_columns(own="sum(share)", partner="least(sum(largest), 1)"))
        .where(f"1 / (1 / own + 1 / partner - 1) >= {threshold - _BOUND_SLACK}")
    )


def _assign_comparison_tiles(members: DataFrame) -> DataFrame:
    """Assign members of multi-cluster groups to tiles, so that every cross-cluster pair in a group shares a tile.

    The centre's cluster gets its own inner blocks, which are never paired with each other. All texts in a tile
    are compared, so a block is paired with itself only if it is the group's only block.
    """
    is_inner = "root = centre_root"

    def count_blocks(condition: str) -> str:
        load = f"greatest(count_if({condition}) / {BLOCK_TEXTS}, sum(if({condition}, n_shingles, 0)) / {BLOCK_SHINGLES})"
        return f"int(ceil({load}))"

    groups = members.groupBy("centre").agg(
        *aliased_columns(
            outers=count_blocks(f"NOT {is_inner}"),
            inners=count_blocks(is_inner),
            mixed=_SEVERAL_CLASSES,
        )
    )
    block = f"int(if({is_inner}, outers + pmod(xxhash64(node), inners), pmod(xxhash64(node), outers)))"
    paired_blocks = f"sequence(0, outers - 1 + if({is_inner}, 0, inners))"
    return (
        lookup_join(members, groups.where("mixed"), ["centre"], "inner")
        .selectExpr("*", f"{block} AS block", f"explode({paired_blocks}) AS partner")
        .where("block != partner OR outers + inners = 1")
        .selectExpr(
            "xxhash64(centre, least(block, partner), greatest(block, partner)) AS tile",
            "node",
            "root",
        )
    )


def _links_in_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return a spanning forest of verified edges between the clusters in each tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        shingles = shingles_from_arrow(tile["shingles"].combine_chunks())
        roots, edges = tile["root"].to_numpy().copy(), []
        candidate_mask = np.triu(
            similarity_upper_bounds(shingles) >= threshold - _BOUND_SLACK
        )
        for i, row_mask in enumerate(candidate_mask):
            for j in np.flatnonzero(row_mask & (roots != roots[i])):
                if roots[i] == roots[j]:
                    continue
                if (
                    probability_jaccard(shingles.row(i), shingles.row(j))
                    >= threshold - _EXACT_SLACK
                ):
                    edges.append({"one": roots[i], "other": roots[j]})
                    roots[roots == roots[j]] = roots[i]
        return pa.Table.from_pylist(
            edges, pa.schema({"one": pa.int64(), "other": pa.int64()})
        )

    return tiles.groupBy("tile").applyInArrow(find_edges, "one bigint, other bigint")
