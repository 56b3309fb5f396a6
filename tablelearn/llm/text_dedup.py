"""Near-duplicate detection using locality-sensitive hashing (LSH) and exact verification.

Documents whose sketches match in a band share a bucket. Every pair in a bucket is either compared
on its full shingle sets or connected transitively, without ever expanding a bucket into pairs:

1. Documents with identical shingle sets are collapsed into one node.
2. Each document is compared with one pivot, a central document from its buckets. This resolves a
   cluster of near duplicates of any size in linear time.
3. In oversized buckets, documents with too many unique shingles to match anything are pruned.
   This handles pages that only share a template, also in linear time.
4. Large clusters that share buckets are compared by their pivots, and then by their common
   shingles. This handles variants of a heavily duplicated text.
5. Documents still unconnected within a bucket are compared in tiles (block pairs) of bounded size.
   Each tile returns only the links needed to connect its documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
)

from tablelearn.llm.components import (
    group_exact_duplicates,
    label_components,
    merge_labels,
)
from tablelearn.llm.rows import wrap_with_row_id, text_of, unwrap_rows
from tablelearn.llm.shingles import SimilaritySketcher, shingle_sets
from tablelearn.operators.lookup import join_lookup, salted_join
from tablelearn.sources.scratch import materialize_to_parquet

# Fixed per-document overhead, in shingles, which bounds the number of documents in a block.
_DOCUMENT_COST = 1024

# Columns of the membership DataFrames (``seats``): one row per document and bucket group.
_MEMBERSHIP_COLUMNS = ["anchor", "node", "label", "n_shingles", "cost"]


@dataclass(frozen=True)
class ShingleSearchConfig:
    """Similarity threshold and LSH parameters for near-duplicate search.

    Documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent / 100``. With the default bands, the probability that a pair shares no bucket is
    about 2e-6 at exactly 75% similarity and 5e-9 at 80%. ``block_shingles`` controls the tile size
    and does not affect the result.
    """

    width: int = 5
    percent: int = 75
    n_bands: int = 48
    band_size: int = 5
    seed: int = 42
    block_shingles: int = 1 << 19

    def links(self, overlap, size, other_size):
        """Check whether sets of these sizes sharing ``overlap`` shingles meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def find_near_duplicate_groups(
    docs: DataFrame,
    search: ShingleSearchConfig = ShingleSearchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and documents with that id are
    kept. It is null only if every id in the component is null. Texts are never truncated; null and
    blank texts have no shingles and no links. Identical rows are duplicates of each other and get
    the same result. Other input columns are ignored, and empty input produces empty output.
    """
    rows = wrap_with_row_id(docs, id_column, text=text_of(text_column))
    return _assign_duplicate_groups(rows, search).select(
        col("id").alias(id_column), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: ShingleSearchConfig = ShingleSearchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, preserving all columns."""
    rows = wrap_with_row_id(docs, id_column, text=text_of(text_column))
    duplicates = materialize_to_parquet(
        _assign_duplicate_groups(rows, search)
        .filter("NOT is_first")
        .select("row_id", "is_first")
    )
    flagged = join_lookup(rows.select("row_id", "row"), duplicates, "row_id", "left")
    return unwrap_rows(flagged.filter("is_first IS NULL"))


def _assign_duplicate_groups(rows: DataFrame, search: ShingleSearchConfig) -> DataFrame:
    sketched = rows.select("row_id", "id", _build_sketch_column(search).alias("sketch"))
    sketches = group_exact_duplicates(
        materialize_to_parquet(sketched.select("row_id", "id", "sketch.*"))
    )
    members = _find_shared_buckets(sketches.filter("row_id = node"))
    texts = join_lookup(
        rows.selectExpr("row_id AS node", "text"), _select_pivots(members), "node"
    )
    sets = materialize_to_parquet(
        texts.select("node", "pivot", _build_shingles_column(search).alias("shingles"))
    )
    labels = _find_pivot_links(sets.filter("node != pivot"), sets, search)
    links = labels.union(_find_remaining_links(members, labels, sets, search))
    return label_components(
        sketches.select("row_id", "id", "node", "n_shingles"), links
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets. A node's ``weight`` sums its bucket sizes."""
    entries = sketches.select("node", "n_shingles", explode("bands").alias("bucket"))
    shared_buckets = materialize_to_parquet(
        entries.groupBy("bucket").count().filter("count > 1")
    )
    weight = F.sum("count").over(Window.partitionBy("node"))
    return materialize_to_parquet(
        join_lookup(entries, shared_buckets, "bucket").withColumn("weight", weight)
    )


def _select_pivots(members: DataFrame) -> DataFrame:
    """Select each node's pivot: the most likely original among the documents in its buckets.

    Each bucket votes for its highest-weight member, weighted by the log of the bucket size, so that
    neither a few huge buckets nor many tiny ones pull a node away from the centre of its cluster.
    """
    max_weight_node = expr("max(struct(weight, node)).node AS pivot")
    bucket_pivots = materialize_to_parquet(
        members.groupBy("bucket").agg(max_weight_node)
    )
    return materialize_to_parquet(
        join_lookup(members, bucket_pivots, "bucket")
        .groupBy("node", "pivot")
        .agg(expr("sum(ceil(log2(count))) AS votes"))
        .groupBy("node")
        .agg(expr("max(struct(votes, pivot)).pivot AS pivot"))
    )


def _find_pivot_links(
    nodes: DataFrame, sets: DataFrame, search: ShingleSearchConfig
) -> DataFrame:
    """Return the nodes that are near duplicates of their pivot, with the pivot as ``label``."""
    pivot_sets = sets.selectExpr("node AS pivot", "shingles AS theirs")
    pairs = salted_join(nodes, pivot_sets, ["pivot"], "inner")
    set_columns = array_intersect("shingles", "theirs"), "shingles", "theirs"
    is_match = search.links(
        *(F.size(shingles).cast("bigint") for shingles in set_columns)
    )
    return materialize_to_parquet(
        pairs.filter(is_match).selectExpr("node", "pivot AS label")
    )


def _find_remaining_links(
    members: DataFrame, labels: DataFrame, sets: DataFrame, search: ShingleSearchConfig
) -> DataFrame:
    """Find links between labels in buckets that contain more than one label.

    A bucket's ``anchor`` is the label of its highest-weight member. Buckets with the same anchor
    are searched as one group, so near duplicates are compared once rather than once per band. A
    label that exceeds one block within a group is a *large cluster* in that group.
    """
    labelled = join_lookup(members, labels, "node", "left")
    labelled = labelled.withColumn("label", coalesce("label", "node"))
    mixed_buckets = materialize_to_parquet(
        labelled.groupBy("bucket")
        .agg(
            expr("max(struct(weight, node, label)).label AS anchor"),
            expr("min(label) != max(label) AS mixed"),
        )
        .filter("mixed")
    )
    memberships = join_lookup(labelled, mixed_buckets, "bucket").selectExpr(
        "anchor",
        "node",
        "label",
        "n_shingles",
        f"n_shingles + {_DOCUMENT_COST} AS cost",
    )
    memberships = materialize_to_parquet(memberships.distinct())
    oversized_groups = _find_oversized_keys(memberships, ["anchor"], search)
    if not oversized_groups.isEmpty():
        memberships = _prune_oversized_groups(
            join_lookup(memberships, oversized_groups, "anchor", "left"), sets, search
        )
        large_clusters = _find_oversized_keys(memberships, ["anchor", "label"], search)
        if not large_clusters.filter("label != anchor").isEmpty():
            return _find_large_cluster_links(memberships, large_clusters, sets, search)
    return _compare_tiles(_tiles(memberships, sets, search.block_shingles), search)


def _find_oversized_keys(
    seats: DataFrame, keys: list[str], search: ShingleSearchConfig
) -> DataFrame:
    """Return the keys whose summed membership cost exceeds one block, with the sum as ``total``."""
    costs = seats.groupBy(*keys).agg(F.sum("cost").alias("total"))
    return materialize_to_parquet(costs.filter(col("total") > search.block_shingles))


def _find_large_cluster_links(
    seats: DataFrame,
    large_clusters: DataFrame,
    sets: DataFrame,
    search: ShingleSearchConfig,
) -> DataFrame:
    """Find links when groups have large non-anchor clusters, which are too costly to tile in full.

    Each such cluster moves to its own group, where it is compared with the documents from its
    original group that belong to no large cluster.
    """
    non_anchor_clusters = large_clusters.filter("label != anchor").select(
        "anchor", "label"
    )
    flagged = join_lookup(seats, large_clusters, ["anchor", "label"], "left")
    small_cluster_rows, large_cluster_rows = (
        flagged.filter(f"total IS {null_check}").select(_MEMBERSHIP_COLUMNS)
        for null_check in ("NULL", "NOT NULL")
    )
    retained = small_cluster_rows.union(large_cluster_rows.filter("label = anchor"))
    reassigned = large_cluster_rows.filter("label != anchor").withColumn(
        "anchor", col("label")
    )
    split_groups = materialize_to_parquet(
        reassigned.union(
            _reassign_anchors(small_cluster_rows, non_anchor_clusters)
        ).distinct()
    )

    pivot_pairs = non_anchor_clusters.toDF("pivot", "node").join(
        sets.drop("pivot").hint("merge"), "node"
    )
    pivot_links = _find_pivot_links(pivot_pairs, sets, search)
    merged_labels = pivot_links.selectExpr(
        "label AS anchor", "node AS label", "true AS is_merged"
    )
    relabelled = join_lookup(
        large_cluster_rows, merged_labels, ["anchor", "label"], "left"
    ).withColumn("label", expr("if(is_merged, anchor, label)"))
    candidates = _find_cross_cluster_candidates(
        materialize_to_parquet(relabelled.select(_MEMBERSHIP_COLUMNS)), sets, search
    )
    return (
        pivot_links.union(
            _compare_tiles(_tiles(retained, sets, search.block_shingles), search)
        )
        .union(
            _compare_tiles(
                _tiles(split_groups, sets, search.block_shingles, only_anchor=True),
                search,
            )
        )
        .union(_compare_tiles(_tiles(candidates, sets, search.block_shingles), search))
    )


def _find_cross_cluster_candidates(
    large_cluster_rows: DataFrame, sets: DataFrame, search: ShingleSearchConfig
) -> DataFrame:
    """Return large-cluster members with enough overlap to link to another cluster in their group.

    The cluster with the most candidates becomes the anchor, since anchor blocks are never compared
    with each other.
    """
    is_mixed = expr("min(label) != max(label) AS mixed")
    mixed_groups = materialize_to_parquet(
        large_cluster_rows.groupBy("anchor").agg(is_mixed).filter("mixed").drop("mixed")
    )
    members = join_lookup(large_cluster_rows, mixed_groups, "anchor").join(
        sets.hint("merge"), "node"
    )
    exploded = members.select(
        *_MEMBERSHIP_COLUMNS, explode("shingles").alias("shingle")
    )
    shared_shingles = materialize_to_parquet(
        exploded.groupBy("anchor", "shingle").agg(is_mixed).filter("mixed")
    )
    overlap_counts = (
        join_lookup(exploded, shared_shingles, ["anchor", "shingle"])
        .groupBy(_MEMBERSHIP_COLUMNS)
        .count()
    )
    candidates = _filter_by_overlap_bound(
        materialize_to_parquet(overlap_counts), col("count"), search
    )
    cluster_sizes = candidates.groupBy("anchor", "label").count()
    largest_clusters = materialize_to_parquet(
        cluster_sizes.groupBy("anchor").agg(
            expr("max(struct(count, label)).label AS label")
        )
    )
    return materialize_to_parquet(
        _reassign_anchors(candidates, largest_clusters).distinct()
    )


def _reassign_anchors(seats: DataFrame, anchor_mapping: DataFrame) -> DataFrame:
    """Reassign each membership to every new anchor that its current anchor maps to."""
    joined = join_lookup(seats, anchor_mapping.toDF("anchor", "target"), "anchor")
    return joined.withColumn("anchor", col("target")).select(_MEMBERSHIP_COLUMNS)


def _prune_oversized_groups(
    memberships: DataFrame, sets: DataFrame, search: ShingleSearchConfig
) -> DataFrame:
    """Drop members of oversized groups (non-null ``total``) that provably have no link there.

    A shingle found in only one document across the oversized groups cannot count towards overlap.
    """
    unique_shingle_counts = materialize_to_parquet(
        sets.join(memberships.filter("total IS NOT NULL"), "node", "left_semi")
        .select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("n_users"), F.min("node").alias("node"))
        .filter("n_users = 1")
        .groupBy("node")
        .agg(count("*").alias("n_private"))
    )
    max_overlap = expr("n_shingles - if(total IS NULL, 0, nvl(n_private, 0))")
    return _filter_by_overlap_bound(
        join_lookup(memberships, unique_shingle_counts, "node", "left"),
        max_overlap,
        search,
    )


def _filter_by_overlap_bound(
    memberships: DataFrame, max_overlap: Column, search: ShingleSearchConfig
) -> DataFrame:
    """Keep the memberships that could have a link, given an upper bound on their shingle overlap.

    In a linked pair, the smaller document's bound must be enough to match a set of its own size,
    and the larger document's bound enough to match the smallest such document in the group.
    """
    size = col("n_shingles")
    smaller_candidates = memberships.filter(search.links(max_overlap, size, size))
    min_sizes = materialize_to_parquet(
        smaller_candidates.groupBy("anchor").agg(F.min(size).alias("smallest"))
    )
    is_candidate = search.links(max_overlap, size, greatest(max_overlap, "smallest"))
    return materialize_to_parquet(
        join_lookup(memberships, min_sizes, "anchor")
        .filter(is_candidate)
        .select(_MEMBERSHIP_COLUMNS)
    )


def _tiles(
    seats: DataFrame, sets: DataFrame, block_cost: int, only_anchor: bool = False
) -> DataFrame:
    """Partition each group into blocks and build a tile per block pair, except anchor-anchor pairs.

    Non-anchor blocks are numbered first. With ``only_anchor``, pairs of non-anchor blocks are also
    skipped. A group that fits in one block becomes a single tile.
    """
    block_counts = materialize_to_parquet(
        seats.groupBy("anchor").agg(
            expr(f"ceil(sum(if(label = anchor, 0, cost)) / {block_cost}) AS n_other"),
            expr(
                f"if(sum(cost) > {block_cost},"
                f" ceil(sum(if(label = anchor, cost, 0)) / {block_cost}), 0) AS n_own"
            ),
        )
    )
    with_blocks = join_lookup(
        seats, block_counts.filter("n_other > 0"), "anchor"
    ).selectExpr(
        "*",
        "if(label = anchor AND n_own > 0, n_other + pmod(xxhash64(node), n_own),"
        " pmod(xxhash64(node), n_other)) AS block",
    )
    first_partner = "if(block < n_other, n_other, 0)" if only_anchor else "0"
    replicated = with_blocks.join(sets.hint("merge"), "node").selectExpr(
        "*",
        f"explode(sequence({first_partner}, n_other - 1 + if(block < n_other, n_own, 0))) AS partner",
    )
    return replicated.selectExpr(
        "anchor",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "label",
        "label != anchor AND block <= partner AS probes",
        "shingles",
    )


def _compare_tiles(tiles: DataFrame, search: ShingleSearchConfig) -> DataFrame:
    def compare(tile: pa.Table) -> pa.Table:
        return _find_links_in_tile(tile, search)

    return tiles.groupBy("anchor", "low", "high").applyInArrow(
        compare, "a BIGINT, b BIGINT"
    )


def _find_links_in_tile(tile: pa.Table, search: ShingleSearchConfig) -> pa.Table:
    """Compare each probe document with the whole tile and return the merged label pairs."""
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    offsets = np.cumsum(sizes) - sizes
    codes = sets.flatten().dictionary_encode().indices.to_numpy().astype(np.intp)
    doc_frequencies = np.bincount(codes)
    max_overlap = np.add.reduceat(doc_frequencies[codes] > 1, offsets, dtype=np.int64)
    is_candidate = search.links(max_overlap, sizes, max_overlap)
    original_labels = tile["label"].to_numpy()
    labels = original_labels.copy()
    for probe in np.flatnonzero(is_candidate & tile["probes"].to_numpy()):
        probe_mask = np.zeros(len(doc_frequencies), np.int32)
        probe_mask[codes[offsets[probe] : offsets[probe] + sizes[probe]]] = 1
        overlap = np.add.reduceat(probe_mask[codes], offsets, dtype=np.int32).astype(
            np.int64
        )
        merge_labels(labels, search.links(overlap, sizes, sizes[probe]))
    return pa.table({"a": original_labels, "b": labels}).filter(
        original_labels != labels
    )


def _build_sketch_column(search: ShingleSearchConfig) -> Column:
    @arrow_udf("n_shingles BIGINT, digest BINARY, bands ARRAY<BIGINT>")
    def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sketcher = SimilaritySketcher(search.n_bands, search.band_size, search.seed)
        for texts in batches:
            sizes, digests, bands = [], [], []
            for shingles in shingle_sets(texts, search.width):
                sizes.append(len(shingles))
                digests.append(
                    xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                )
                bands.append(sketcher.band_keys(shingles))
            yield pa.StructArray.from_arrays(
                [
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    _to_list_array(bands),
                ],
                ["n_shingles", "digest", "bands"],
            )

    return compute_sketches("text")


def _build_shingles_column(search: ShingleSearchConfig) -> Column:
    @arrow_udf("ARRAY<BIGINT>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return _to_list_array(list(shingle_sets(texts, search.width)))

    return compute_shingles("text")


def _to_list_array(hashes: list[np.ndarray]) -> pa.Array:
    return pa.array([values.view(np.int64) for values in hashes], pa.list_(pa.int64()))
