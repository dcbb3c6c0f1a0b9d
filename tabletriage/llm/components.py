"""Connected components of links between rows, on Spark and inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletriage.llm.storage import Scratch


def spanning_links(a: np.ndarray, b: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Positions of links that join the same rows as all of ``a[i] - b[i]`` do, without circles.

    ``root`` maps each row number to a smaller one of its group, or to itself; it is
    updated, so later calls skip what earlier links have joined already.
    """
    kept, at = [], np.arange(len(a))
    while len(at):
        ra, rb = root[a[at]], root[b[at]]
        at, ra, rb = at[ra != rb], ra[ra != rb], rb[ra != rb]
        high, first = np.unique(np.maximum(ra, rb), return_index=True)
        kept.append(at[first])
        root[high] = np.minimum(ra, rb)[first]
        while (root != root[root]).any():
            root[:] = root[root]
    return np.concatenate(kept) if kept else at


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); component is the smallest node reachable.

    Alternates two steps until nothing changes: each node passes its smallest
    neighbour to its larger ones, then to its smaller ones, which turns every
    component into a star round its smallest node in a few rounds. A node with very
    many neighbours is an ordinary skewed join key, which Spark splits. Every round is
    written to the shared checkpoint folder, so no round is ever computed twice.
    """
    scratch = Scratch(links.sparkSession, "components")
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = scratch.keep(ordered.distinct())
    before = _state(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = scratch.keep(small.unionAll(least.select("a", F.col("m").alias("b"))).distinct())
        now = _state(edges)
        scratch.clear(last=1)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
