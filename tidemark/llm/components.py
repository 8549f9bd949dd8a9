"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tidemark.llm.frames import prepare_for_skew_join
from tidemark.sources.workspace import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with the smallest id connected to it as ``component``.

    The smallest node of each component is omitted. Every step is a join and a minimum that supports partial
    aggregation, so no task has to hold all the neighbours of a high-degree node.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("parent")
    ).filter("node > parent")
    while True:
        edges = materialize(edges.distinct(), "edges")
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component")
        edges = _small_star(_large_star(edges))


def _min_parents(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Run the large-star step: redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Run the small-star step: connect each node and its other parents to its minimum parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return edges.join(_min_parents(edges), "node").select(
        child.alias("node"), col("lowest").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    nodes = edges.select(posexplode(array("node", "parent")).alias("side", "node"))
    degrees = nodes.groupBy("node").agg(
        bool_or(col("side") == 0).alias("has_parent"), count("*").alias("degree")
    )
    return degrees.filter("has_parent AND degree > 1").count() == 0
