"""Near-duplicate embeddings by an inverted multi-index.

Each half of a vector has a small codebook; a pair of codes is a cell, so two books of
``CODES`` words make a grid of ``CODES`` squared cells for the cost of one book. A vector
visits cells in the order of a multi-sequence: by the sum of its halves' distances to the
cells' codewords. How many it visits is measured when the index is fitted, so that vectors
right at the least similarity would be found with the target recall; nearer ones are found
more often. Every vector met on the way is verified in double precision.

Equal vectors are searched once and counted. A cell with very many different vectors is
split into blocks of a bounded size, which all of the cell's visitors see.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletriage.llm.components import components, spanning_links
from tabletriage.llm.storage import stored

SIMILARITY, TARGET_RECALL = 0.9, 0.97
CODES = 16
#: Most vectors on which the codebooks are fitted; every vector is indexed.
SAMPLE = 5000
#: Vectors of a cell that are held in memory together.
BLOCK = 2048


def _codebook(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """``CODES`` centres of ``points``, by k-means."""
    centres = points[rng.choice(len(points), CODES, replace=len(points) < CODES)]
    for _ in range(15):
        nearest = _distances(points, centres).argmin(axis=1)
        for code in np.unique(nearest):
            centres[code] = points[nearest == code].mean(axis=0)
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres**2).sum(axis=1) - 2 * points @ centres.T + (points**2).sum(axis=1)[:, None]


@dataclass
class MultiIndex:
    """Codebooks for both halves of unit vectors, and how many cells a vector visits."""

    books: tuple[np.ndarray, np.ndarray]
    visits: int = 1

    def _to_cells(self, unit: np.ndarray) -> np.ndarray:
        half = self.books[0].shape[1]
        first, second = _distances(unit[:, :half], self.books[0]), _distances(unit[:, half:], self.books[1])
        return (first[:, :, None] + second[:, None, :]).reshape(len(unit), -1)

    def nearest_cells(self, unit: np.ndarray) -> np.ndarray:
        """The cells that each vector visits, nearest first; the first is its own."""
        return np.argsort(self._to_cells(unit), axis=1, kind="stable")[:, :self.visits]

    @classmethod
    def fit(cls, unit: np.ndarray, similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> MultiIndex:
        """Fit books to ``unit``, and visits to neighbours made at exactly the least similarity."""
        rng = np.random.default_rng(3)
        half = (unit.shape[1] + 1) // 2
        index = cls((_codebook(unit[:, :half], rng), _codebook(unit[:, half:], rng)))
        away = rng.normal(size=unit.shape)
        away -= (away * unit).sum(axis=1, keepdims=True) * unit
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
        home = index._to_cells(similarity * unit + (1 - similarity**2) ** 0.5 * away).argmin(axis=1)
        cells = index._to_cells(unit)
        nearer = (cells < cells[np.arange(len(unit)), home][:, None]).sum(axis=1)
        index.visits = int(np.quantile(nearer, recall, method="higher")) + 1
        return index


def _units(vectors: pa.Array) -> np.ndarray:
    rows = np.frombuffer(b"".join(vectors.to_pylist()), "<f8").reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _links(index: MultiIndex, distinct: DataFrame, similarity: float) -> DataFrame:
    """(id, n, other): what visits found. Sums of n count a vector's links; id - other join all that are linked.

    Each vector counts those that it finds. One that is found by a visitor whose own cell it doesn't visit
    would miss that link, so the visit counts it for both.
    """
    schema = "cell int, visitor boolean, id long, copies long, vector binary, cells binary"

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                cells = index.nearest_cells(_units(part["vector"]))
                rows = np.repeat(np.arange(len(cells)), cells.shape[1] + 1)
                cell = np.column_stack([cells[:, 0], cells]).reshape(-1)
                visitor = np.tile(np.arange(cells.shape[1] + 1) > 0, len(cells))
                taken = part.take(pa.array(rows))
                visited = pa.array([row.tobytes() for row in cells.astype("<i4")], pa.binary()).take(pa.array(rows))
                yield pa.record_batch([pa.array(cell, pa.int32()), pa.array(visitor), taken["id"], taken["copies"],
                                       taken["vector"], visited], names=["cell", "visitor", "id", "copies", "vector", "cells"])

    # A row for each cell of the grid, at most.
    places = stored(distinct.mapInArrow(visit, schema), "vector_visits")
    sizes = places.where("not visitor").groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    blocks = F.when(F.col("visitor"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))
    placed = places.join(F.broadcast(sizes), "cell").withColumn("block", F.explode(blocks)).select(
        (F.col("cell") + F.col("block") * F.lit(CODES**2)).cast("long").alias("key"), "visitor", "id", "copies", "vector", "cells")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, copies, units, visits, root = None, None, None, None, None, None
        for batch in batches:
            keys, visitors = batch["key"].to_numpy(), batch["visitor"].to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(keys * 2 + visitors, prepend=-1))
            for a, b in zip(starts, [*starts[1:], len(keys)], strict=False):
                for at in range(a, b, 2048):
                    part = batch.slice(at, min(2048, b - at))
                    own, unit = part["id"].to_numpy(), _units(part["vector"])
                    cells = np.frombuffer(b"".join(part["cells"].to_pylist()), "<i4").reshape(len(own), -1)
                    if not visitors[a]:  # vectors of the block come before its visitors
                        if key != keys[a]:
                            key, ids, copies, units = keys[a], own[:0], own[:0], unit[:0]
                            visits = np.zeros((0, CODES**2), dtype=bool)
                        visits = np.concatenate([visits, np.zeros((len(own), CODES**2), dtype=bool)])
                        visits[np.arange(len(ids), len(visits))[:, None], cells] = True
                        ids, units = np.concatenate([ids, own]), np.concatenate([units, unit])
                        copies, root = np.concatenate([copies, part["copies"].to_numpy()]), np.arange(len(ids))
                    elif key == keys[a]:
                        near = (unit @ units.T >= similarity) & (own[:, None] != ids)
                        visitor, met = np.nonzero(near)
                        nodes = np.concatenate([ids, own])
                        joined = np.concatenate([root, len(ids) + np.arange(len(own))])
                        kept = spanning_links(met, visitor + len(ids), joined)
                        one_way = near & ~visits[:, cells[:, 0]].T
                        missed = part["copies"].to_numpy() @ one_way
                        yield pa.record_batch([own, near @ copies, own], names=["id", "n", "other"])
                        yield pa.record_batch([ids[missed > 0], missed[missed > 0], ids[missed > 0]], names=["id", "n", "other"])
                        yield pa.record_batch([nodes[visitor[kept] + len(ids)], np.zeros(len(kept), np.int64),
                                               nodes[met[kept]]], names=["id", "n", "other"])

    return placed.repartition("key").sortWithinPartitions("key", "visitor").mapInArrow(
        compare, "id long, n long, other long")


def linked_vectors(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other vectors found with at least the given cosine similarity,
    copies included; ``component_id`` is the smallest vec_id that chains of links reach, and
    ``kept`` marks the vector that has it. Vectors that are null, empty or zero, or that hold
    null or non-finite numbers, link with nothing, and so do rows without a vec_id. All
    other vectors need one length. Rows that repeat a vec_id count as further vectors. An
    empty table gives an empty result; further columns aren't read.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["embedding"], strict=True):
                row = None if vector.as_py() is None else np.array(vector.as_py(), dtype="<f8")  # null becomes NaN
                usable = vec_id is not None and row is not None and np.isfinite(row).all() and row.any()
                packed.append(row.tobytes() if usable else None)
            yield pa.record_batch([batch["vec_id"], pa.array(packed, pa.binary())], names=["vec_id", "vector"])

    rows = stored(vectors.select("vec_id", "embedding").mapInArrow(pack, "vec_id long, vector binary"), "vectors")
    distinct = stored(rows.where("vector is not null").groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct_vectors")
    sample = distinct.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.col("vec_id").isNotNull().alias("kept"))
    found = stored(_links(MultiIndex.fit(_units(sample), similarity, recall), distinct, similarity), "vector_links")
    groups = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    named = distinct.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(named, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's number of near-duplicates, and its group of them."""
    return linked_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
