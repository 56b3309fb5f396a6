"""Cluster duplicates by exact match, then by connected components of the similarity graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from tablelearn.operators.lookup import join_lookup
from tablelearn.sources.scratch import materialize_to_parquet


def group_exact_duplicates(df: DataFrame) -> DataFrame:
    """Add ``node`` (minimum ``row_id``) and ``copies`` (row count) for each row's ``digest``.

    Only rows where ``row_id = node`` need to be searched. Null digests never match.
    """
    duplicates_df = materialize_to_parquet(
        df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("row_id").alias("node"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return join_lookup(df, duplicates_df, "digest", "left").withColumns(
        {"node": coalesce("node", "row_id"), "copies": coalesce("copies", lit(1))}
    )


def connected_components(links_df: DataFrame) -> DataFrame:
    """Map each linked, non-root ``node`` to its ``root``, the smallest node in its component.

    ``links_df`` is an edge list with two BIGINT columns. Each iteration moves both endpoints of
    every edge to their minimum neighbours, until every component is a star (Liu and Tarjan, 2019).
    An iteration halves long paths and never adds edges. The edges of a high-degree node are
    aggregated or salted like any other skewed key.
    """
    edges_df = _orient_edges(links_df)
    while True:
        adjacency_df = edges_df.selectExpr(
            "stack(2, node, root, root, node) AS (node, neighbour)"
        )
        parents_df = materialize_to_parquet(
            adjacency_df.groupBy("node")
            .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
            .filter("least < node AND degree > 1")
            .drop("degree")
        )
        if parents_df.isEmpty():
            return edges_df
        joined_df = join_lookup(
            edges_df, parents_df.toDF("node", "below_node"), "node", "left"
        )
        joined_df = join_lookup(
            joined_df, parents_df.toDF("root", "below_root"), "root", "left"
        )
        edges_df = _orient_edges(
            joined_df.selectExpr(
                "if(below_node < root, below_node, node)", "nvl(below_root, root)"
            )
        )


def label_components(df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add ``component_id``, ``kept`` and ``is_first`` to rows with ``row_id``, ``id`` and ``node``.

    ``component_id`` is the component's minimum id, and ``kept`` flags the rows with that id.
    ``is_first`` flags exactly one of them, which only matters when ids are duplicated.
    """
    with_root_df = join_lookup(df, connected_components(links_df), "node", "left")
    with_root_df = with_root_df.withColumn("root", coalesce("root", "node"))
    representatives_df = materialize_to_parquet(
        with_root_df.groupBy("root")
        .agg(
            expr("min(struct(id IS NULL, id, row_id)) AS leader"),
            count("*").alias("size"),
        )
        .filter("size > 1")
        .selectExpr("root", "leader.id AS leader_id", "leader.row_id AS leader_row")
    )
    return join_lookup(with_root_df, representatives_df, "root", "left").selectExpr(
        "*",
        "nvl(leader_id, id) AS component_id",
        "nvl(leader_id, id) <=> id AS kept",
        "nvl(leader_row, row_id) = row_id AS is_first",
    )


def merge_labels(labels: np.ndarray, linked: np.ndarray) -> None:
    """Merge the components of the ``linked`` positions in place. Runs locally within a task."""
    linked_labels = labels[linked]
    if linked_labels.min() != linked_labels.max():
        labels[np.isin(labels, linked_labels)] = linked_labels.min()


def _orient_edges(links_df: DataFrame) -> DataFrame:
    pairs_df = links_df.toDF("a", "b").filter("a != b")
    return materialize_to_parquet(
        pairs_df.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
