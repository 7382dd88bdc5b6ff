"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from rillwork.llm.scratch import materialize
from rillwork.plans.salting import lookup_join


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return (node, root) for each non-root node, where root is its component's minimum node.

    Each step is a per-node minimum and a salted join, so no single task receives all neighbours of
    a high-degree node. Every step is materialized to the shared directory. The number of steps is
    logarithmic in the component size.
    """
    endpoints = greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias(
        "root"
    )
    edges = materialize(input_edges.select(*endpoints).where("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = lookup_join(edges, _min_neighbours(edges), ["node"], "inner")
    return joined.select(new_node.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.where("points = 1 AND edges > 1").count() == 0
