"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a lookup join on the edges, so no task has to collect a node's neighbours. A chain of
``n`` edges converges in about ``log n`` steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from brickbeta.operators.lookups import join_lookup
from brickbeta.storage.scratch import checkpoint, repartition_for_write


def connected_components(links: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its component. Root nodes have no output row."""
    edges = links.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = checkpoint(repartition_for_write(edges.distinct()))
    while not _is_forest_of_stars(edges):
        edges = checkpoint(repartition_for_write(_small_star(_large_star(edges))))
    return edges


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select("node", lit(1).alias("outgoing")).union(
        edges.select("root", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("outgoing").alias("n_outgoing"), count("*").alias("n_edges")
    )
    return degrees.filter((col("n_outgoing") > 0) & (col("n_edges") > 1)).isEmpty()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return repartition_for_write(
        edges.groupBy("node").agg(F.min("root").alias("smallest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_lookup(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    joined = join_lookup(edges, _smallest_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), col("smallest").alias("root")
    ).distinct()
