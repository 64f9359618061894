"""Distributed connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Each iteration attaches nodes to the smallest node in a neighbourhood. The edge count never grows,
and the number of iterations is logarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.scratch import Scratch


def connected_components(scratch: Scratch, edges: DataFrame) -> DataFrame:
    """Given (``node``, ``root``) edges, map each node to the smallest node in its component. Roots are omitted."""
    oriented_cols = [
        F.greatest("node", "root").alias("node"),
        F.least("node", "root").alias("root"),
    ]
    edges = scratch.stage(
        edges.filter(F.col("node") != F.col("root")).select(*oriented_cols).distinct()
    )
    while not _is_forest_of_stars(edges):
        edges = scratch.stage(
            _small_star(scratch, _large_star(scratch, edges)).distinct()
        )
    return edges


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("links_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("links_down").alias("links_down"), F.count("*").alias("degree")
    )
    return (
        degrees.filter((F.col("links_down") == 1) & (F.col("degree") > 1)).count() == 0
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(scratch: Scratch, edges: DataFrame) -> DataFrame:
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return scratch.join(edges, min_neighbours, ["root"], "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(scratch: Scratch, edges: DataFrame) -> DataFrame:
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = scratch.join(edges, _min_neighbours(edges), ["node"])
    return joined.select(source_node.alias("node"), F.col("least").alias("root"))
