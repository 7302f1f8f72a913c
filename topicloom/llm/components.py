"""Connected components by alternating star operations (Kiveris et al., 2014), in a polylogarithmic number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.frames import materialize, aggregate_for_skew_join


def component_roots(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id reachable through ``pairs`` (two id columns)."""
    src_col, dst_col = pairs.columns
    edges = pairs.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = materialize(edges.where("node > root"), "edges")
    while not _is_star_forest(edges):
        edges = materialize(
            _link_to_min_neighbour(_link_to_grandparents(edges)), "edges"
        )
    return edges


def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` with their component roots."""
    joined = df.join(roots.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, F.coalesce("root", column)).select(df.columns)


def _find_parents(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, "node", F.min("root").alias("parent"))


def _link_to_grandparents(edges: DataFrame) -> DataFrame:
    joined = edges.join(
        _find_parents(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", F.coalesce("parent", "root").alias("root"))


def _link_to_min_neighbour(edges: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the smallest of them (the small-star operation)."""
    relinked = edges.join(_find_parents(edges), "node").selectExpr(
        "explode(array(node, root)) AS node", "parent AS root"
    )
    return relinked.where("node > root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.where("points AND degree > 1").count() == 0
