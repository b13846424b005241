"""Connected components of a graph that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnow.functions.session import stored


def _with_lowest(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edges with ``low``, the smallest of ``u`` and its neighbours, and that table itself."""
    lowest = stored(edges.groupBy("u").agg(F.min("v").alias("low")), "lowest-neighbours")
    lowest = lowest.select("u", F.least("u", "low").alias("low"))
    return edges.join(lowest, "u"), lowest


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours below the smallest node around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    moved, _ = _with_lowest(both)
    return moved.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours below the smallest of them."""
    moved, lowest = _with_lowest(edges)
    return moved.select(F.col("v").alias("u"), F.col("low").alias("v")).union(lowest)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for each node in ``links``.

    ``links`` has two long columns. Each pass hangs the neighbours of every node below the
    smallest of them: first those above the node, then those below it. Distances at least
    halve every few passes, and the edge list never grows beyond links and nodes. Every
    pass is stored, so its plan stays short and a lost executor costs one pass.
    Null links and links of a node to itself are ignored.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    edges = stored(edges, "links")
    before = None
    while (now := _state(edges)) != before:
        before = now
        edges = stored(_hang_larger(edges).where("u > v").distinct(), "links")
        edges = stored(_hang_smaller(edges).where("u > v").distinct(), "links")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return stored(edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots), "components")
