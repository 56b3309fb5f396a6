"""Find near-duplicate embeddings with an IVF-PQ index and exact reranking."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, size

from tablelearn.functions.numeric import all_finite
from tablelearn.llm.components import (
    group_exact_duplicates,
    label_components,
    merge_labels,
)
from tablelearn.llm.quantiser import Quantiser, normalise_rows
from tablelearn.llm.rows import wrap_with_row_id
from tablelearn.llm.sampling import sample_by_hash
from tablelearn.operators.blocks import to_matrix
from tablelearn.operators.lookup import join_lookup
from tablelearn.sources.scratch import materialize_to_parquet
from tablelearn.sources.tables import create_report_df

_LINK_SUMMARY_SCHEMA = "node BIGINT, partner BIGINT, n BIGINT"

# Exceeds the rounding error of a single-precision similarity estimate.
_SCREENING_TOLERANCE = 1e-4
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class VectorSearchConfig:
    """Similarity threshold and index settings for near-duplicate search.

    Vectors are linked when their cosine similarity is at least ``min_cosine``. The index is trained
    on at most ``sample_rows`` vectors and contains all n vectors. It has sqrt(n) inverted lists,
    capped at one per 16 sampled vectors, so increase ``sample_rows`` above 16 million vectors. Each
    vector probes enough lists to reach the target ``recall`` for pairs at the threshold; recall is
    higher for more similar pairs. ``block_rows`` sets the tile size and does not affect the result.
    """

    min_cosine: float = 0.9
    recall: float = 0.995
    sample_rows: int = 65_536
    block_rows: int = 2048
    seed: int = 42

    def __post_init__(self):
        if not (0 < self.min_cosine <= 1 and 0 < self.recall <= 1):
            raise ValueError(f"the cosine and the recall must be in (0, 1]: {self}")


def find_near_duplicate_vectors(
    vectors: DataFrame,
    search: VectorSearchConfig = VectorSearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return one row per vector with its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows directly linked to it. ``component_id`` is the minimum id in
    its connected component, and ``kept`` flags the rows with that id. Each link is verified in
    double precision, and the threshold is inclusive. Identical vectors, including duplicate rows,
    are searched once and weighted by their count. Vectors within half the threshold angle of their
    list's centroid form its *core*. They are all linked by the triangle inequality, so a dense
    cluster of near duplicates is counted in linear time. The remaining comparisons are partitioned
    into tiles, which return counts and spanning edges instead of all pairs.

    A vector that is null, empty or zero, or contains a null or non-finite element, has no links.
    Vectors of different dimensions are never linked. ``component_id`` is null only if every id in
    the component is null. Other input columns are ignored, and empty input yields an empty result.
    """
    is_valid = f"{all_finite('vector')} AND exists(vector, number -> number != 0)"
    df = wrap_with_row_id(vectors, id_column, vector=col(vector_column)).selectExpr(
        "row_id",
        "id",
        "vector",
        f"if({is_valid}, array(xxhash64(vector), xxhash64(1, vector)), NULL) AS digest",
    )
    df = group_exact_duplicates(df)
    nodes_df = df.filter("digest IS NOT NULL AND row_id = node").select(
        "node", "copies", "vector"
    )
    dim_counts = nodes_df.groupBy(size("vector")).count().filter("count > 1").collect()
    summary_dfs = [
        _search_neighbours(
            nodes_df.filter(size("vector") == dim), dim, n_vectors, search
        )
        for dim, n_vectors in dim_counts
    ] or [create_report_df(vectors.sparkSession, [], _LINK_SUMMARY_SCHEMA)]
    links_df = materialize_to_parquet(reduce(DataFrame.union, summary_dfs))
    counts_df = materialize_to_parquet(
        links_df.groupBy("node").agg(F.sum("n").alias("n"))
    )
    components_df = label_components(
        df.drop("vector", "digest"), links_df.select("node", "partner")
    )
    return join_lookup(components_df, counts_df, "node", "left").select(
        col("id").alias(id_column),
        expr("nvl(n, 0) + copies - 1 AS n_links"),
        "component_id",
        "kept",
    )


def _search_neighbours(
    nodes_df: DataFrame, dim: int, n_vectors: int, search: VectorSearchConfig
) -> DataFrame:
    """Return each node's link count and one reachable node, per tile in which it has links."""
    rng = np.random.default_rng(search.seed)
    sample_df = sample_by_hash(
        nodes_df.select("vector"), search.sample_rows, search.seed
    )
    sample = normalise_rows(
        _to_scaled_matrix(sample_df.toArrow().sort_by("draw")["vector"], dim)
    )
    n_lists = max(1, min(math.isqrt(n_vectors), len(sample) // 16))
    quantiser = Quantiser.fit(sample, n_lists, search.min_cosine, rng)
    n_probes = quantiser.probes_for(sample, search.min_cosine, search.recall, rng)
    index = _build_index(nodes_df, quantiser, n_probes, search.min_cosine)
    members_df, queries_df = _tiles(index, search.block_rows)

    def search_tile(members: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(members) or not len(queries):
            return _build_link_summary_table(*np.empty((3, 0), np.int64))
        link_matrix = _compute_link_matrix(
            members, queries, quantiser, search.min_cosine
        )
        return _summarise_links(link_matrix, members, queries)

    tile_keys = ["list_no", "tile_row", "tile_column"]
    # Re-alias the columns so Spark can disambiguate the two sides of the cogroup.
    tiles = members_df.groupBy(*tile_keys).cogroup(
        queries_df.toDF(*queries_df.columns).groupBy(*tile_keys)
    )
    return tiles.applyInArrow(search_tile, _LINK_SUMMARY_SCHEMA).union(
        _find_core_links(index)
    )


def _build_index(
    nodes_df: DataFrame, quantiser: Quantiser, n_probes: int, min_cosine: float
) -> DataFrame:
    """Add each vector's ``probes`` (assigned list first), ``code``, ``error`` and ``in_core``."""
    dim = quantiser.centroids.shape[1]
    core_min_cosine = math.sqrt((1 + min_cosine) / 2) + _SCREENING_TOLERANCE

    def encode_batch(vectors: pa.Array) -> pa.Array:
        unit_vectors = normalise_rows(_to_scaled_matrix(vectors, dim))
        probes = quantiser.lists_by_distance(unit_vectors)[:, :n_probes].astype(
            np.int32
        )
        codes, errors = quantiser.encode(unit_vectors, probes[:, 0])
        centroids = quantiser.centroids[probes[:, 0]].astype(np.float64)
        in_core = np.vecdot(unit_vectors, centroids) > core_min_cosine * np.linalg.norm(
            centroids, axis=1
        )
        columns = map(pa.array, [list(probes), map(bytes, codes), errors, in_core])
        return pa.StructArray.from_arrays(
            list(columns), ["probes", "code", "error", "in_core"]
        )

    @arrow_udf("probes ARRAY<INT>, code BINARY, error FLOAT, in_core BOOLEAN")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield encode_batch(batch[start : start + _ROWS_PER_BATCH])

    return materialize_to_parquet(
        nodes_df.withColumn("entry", encode("vector")).select(
            *nodes_df.columns, "entry.*"
        )
    )


def _find_core_links(index: DataFrame) -> DataFrame:
    core_df = index.filter("in_core").selectExpr(
        "probes[0] AS list_no", "node", "copies"
    )
    agg_exprs = F.min("node").alias("partner"), F.sum("copies").alias("total")
    core_stats_df = materialize_to_parquet(core_df.groupBy("list_no").agg(*agg_exprs))
    return join_lookup(core_df, core_stats_df, "list_no").selectExpr(
        "node", "partner", "total - copies n"
    )


def _tiles(index: DataFrame, block_rows: int) -> tuple[DataFrame, DataFrame]:
    """Partition each list's members into row blocks and its query vectors into column blocks.

    Core blocks come last on both axes and are never compared with each other.
    """
    probes_df = index.selectExpr("*", "explode(probes) AS list_no").selectExpr(
        "*",
        "list_no = probes[0] AS is_member",
        "list_no = probes[0] AND in_core AS is_core",
    )
    predicates = {
        "n_rows": "is_member AND NOT is_core",
        "n_columns": "NOT is_core",
        "n_core": "is_core",
    }
    block_counts = (
        expr(f"ceil(count_if({predicates[name]}) / {block_rows}) AS {name}")
        for name in predicates
    )
    probes_df = join_lookup(
        probes_df,
        materialize_to_parquet(probes_df.groupBy("list_no").agg(*block_counts)),
        "list_no",
    )

    def assign_block(n_blocks: str) -> str:
        node_hash = "xxhash64(node)"
        return f"if(is_core, {n_blocks} + pmod({node_hash}, n_core), pmod({node_hash}, {n_blocks}))"

    def explode_blocks(n_blocks: str) -> str:
        return f"explode(array_remove(sequence(-1, {n_blocks} + if(is_core, 0, n_core) - 1), -1L))"

    common_columns = ["list_no", "node", "copies", "vector"]
    index_columns = ["code", "error", "probes"]
    members_df = probes_df.filter("is_member").selectExpr(
        *common_columns,
        *index_columns,
        f"{assign_block('n_rows')} tile_row",
        f"{explode_blocks('n_columns')} tile_column",
    )
    queries_df = probes_df.selectExpr(
        *common_columns,
        "probes[0] AS home",
        f"{explode_blocks('n_rows')} tile_row",
        f"{assign_block('n_columns')} tile_column",
    )
    return members_df, queries_df


def _compute_link_matrix(
    members: pa.Table, queries: pa.Table, quantiser: Quantiser, min_cosine: float
) -> np.ndarray:
    """Return a boolean member-by-query link matrix, excluding pairs reported by another tile.

    Each estimate is accurate to within the quantisation error, so screening has no false negatives.
    If two vectors probe each other's lists, the pair is reported by the tile where the smaller node
    is the query.
    """
    dim = quantiser.centroids.shape[1]
    member_vectors = _to_scaled_matrix(members["vector"], dim)
    query_vectors = _to_scaled_matrix(queries["vector"], dim)
    codes = np.frombuffer(b"".join(members["code"].to_pylist()), np.uint8).reshape(
        len(member_vectors), -1
    )
    estimates = quantiser.estimates(
        members["list_no"][0].as_py(), codes, normalise_rows(query_vectors)
    )
    link_matrix = (
        estimates
        >= (min_cosine - _SCREENING_TOLERANCE - members["error"].to_numpy())[:, None]
    )

    rows = np.flatnonzero(link_matrix.any(axis=1))
    columns = np.flatnonzero(link_matrix.any(axis=0))
    member_vectors = member_vectors[rows]
    query_vectors = query_vectors[columns]
    norm_products = np.sqrt(
        np.outer(
            np.square(member_vectors).sum(axis=1), np.square(query_vectors).sum(axis=1)
        )
    )
    is_verified = member_vectors @ query_vectors.T / norm_products >= min_cosine

    probes = to_matrix(members["probes"], len(members["probes"][0]))[rows]
    is_probed = np.zeros((len(rows), len(quantiser.centroids)), bool)
    np.put_along_axis(is_probed, probes, True, axis=1)
    query_is_smaller = (
        queries["node"].to_numpy()[columns] < members["node"].to_numpy()[rows, None]
    )
    belongs_to_tile = (
        query_is_smaller | ~is_probed[:, queries["home"].to_numpy()[columns]]
    )
    link_matrix[np.ix_(rows, columns)] &= is_verified & belongs_to_tile
    return link_matrix


def _summarise_links(
    link_matrix: np.ndarray, members: pa.Table, queries: pa.Table
) -> pa.Table:
    row_mask = link_matrix.any(axis=1)
    column_mask = link_matrix.any(axis=0)
    members = members.filter(row_mask)
    queries = queries.filter(column_mask)
    link_matrix = link_matrix[row_mask][:, column_mask]
    counts = (
        link_matrix @ queries["copies"].to_numpy(),
        members["copies"].to_numpy() @ link_matrix,
    )
    labels = queries["node"].to_numpy().copy()
    for neighbour_mask in link_matrix:
        merge_labels(labels, neighbour_mask)
    return _build_link_summary_table(
        np.concatenate([members["node"].to_numpy(), queries["node"].to_numpy()]),
        np.concatenate(
            [
                labels[[neighbour_mask.argmax() for neighbour_mask in link_matrix]],
                labels,
            ]
        ),
        np.concatenate(counts),
    )


def _build_link_summary_table(
    nodes: np.ndarray, partners: np.ndarray, counts: np.ndarray
) -> pa.Table:
    return pa.table({"node": nodes, "partner": partners, "n": counts})


def _to_scaled_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row by a power of two.

    The scaling is exact and prevents overflow when elements are squared.
    """
    matrix = to_matrix(vectors, dim).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
