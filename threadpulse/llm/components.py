"""Connected components of a large graph given by its edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.tables import saved


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the nodes that a batch of edges connects to the smallest of them; memory is bounded by the batch."""
    for batch in batches:
        ends = np.concatenate([batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1)])
        nodes, at = np.unique(ends, return_inverse=True)
        a, b = at[:batch.num_rows], at[batch.num_rows:]
        least = np.arange(len(nodes))
        while (least[a] != least[b]).any():
            tops = np.maximum(least[a], least[b])
            np.minimum.at(least, tops, np.minimum(least[a], least[b]))
            while (least[least] != least).any():
                least = least[least]
        moved = np.flatnonzero(least != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[least[moved]])], ["a", "b"])


def _contracted(edges: DataFrame) -> DataFrame:
    return edges.mapInArrow(_contract, "a long, b long")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("b", "a"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node beside it."""
    both = _both_ways(edges)
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node's smaller neighbours, and the node itself, to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def _ended(edges: DataFrame) -> bool:
    """Whether every node links to one other, which links to none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out")).union(edges.select("b", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("out").alias("links"), F.count("*").alias("times"))
    return nodes.where("links > 1 or (links = 1 and times > 1)").agg(F.count("*")).first()[0] == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of the edges (a, b): ``node`` and the smallest node it is connected to, ``component``.

    Alternates two star contractions until only stars are left, which takes a
    number of rounds that grows with the logarithm of the graph. Before each
    round, every batch of edges is reduced to stars by itself, which leaves
    little to do for edges that lie together. Only minima per node are
    aggregated, so no task holds a node's neighbours. Each round is written to
    the shared folder. Without edges the result is empty.
    """
    edges = saved(_contracted(edges.select("a", "b")).distinct(), "components")
    while not _ended(edges):
        edges = saved(_small_star(_large_star(_contracted(edges))), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
