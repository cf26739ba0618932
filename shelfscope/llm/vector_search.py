"""Exact top-k search by inner product with two cover trees.

Queries and data are dealt into blocks of bounded size.  Every pair of a query
block and a data block is one row of work: both sides are indexed by a cover
tree, whose nodes hold a centre and the radius that covers their vectors.  The
two trees are searched together.  For two nodes the highest possible inner
product follows from centres and radii; if it is below the worst k-th score of
all queries in the one node, the pair is dropped with everything under it.
The best k of each block then meet in a ranking per query.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.session import cut_lineage

SCALE = 256
BLOCK_VECTORS = 8_192
LEAF_VECTORS = 256
SHRINK = 0.6  # radius of a child against its parent's
LONE_VECTORS = 64  # small balls tried before the rest is taken for scattered


@dataclass
class Node:
    """Vectors (by row) within ``radius`` of ``centre``; a leaf has no children."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Each child covers what lies within the shrunken radius of a vector not covered before.

    Vectors far from all others would make one node each; they share a leaf
    around their parent's centre.
    """
    rows = np.arange(len(vectors)) if rows is None else rows
    centre = vectors[rows].mean(axis=0)
    distance = np.linalg.norm(vectors[rows] - centre, axis=1)
    node = Node(centre, float(distance.max(initial=0)) * (1 + 1e-9), rows)
    if len(rows) <= LEAF_VECTORS or node.radius == 0:
        return node
    left, lone = rows[np.argsort(-distance)], []
    while len(left) and len(lone) < LONE_VECTORS:
        near = np.linalg.norm(vectors[left] - vectors[left[0]], axis=1) <= SHRINK * node.radius
        inside, left = left[near], left[~near]
        if LEAF_VECTORS // 8 < len(inside) < len(rows):
            node.children.append(cover_tree(vectors, inside))
        else:
            lone.append(inside)
    lone = np.concatenate([*lone, left])
    for at in range(0, len(lone), LEAF_VECTORS):
        part = lone[at:at + LEAF_VECTORS]
        middle = vectors[part].mean(axis=0)
        reach = np.linalg.norm(vectors[part] - middle, axis=1).max()
        node.children.append(Node(middle, float(reach) * (1 + 1e-9), part))
    return node


class Search:
    """The best ``k`` data rows of each query so far, ties to the smaller id."""

    def __init__(self, queries, query_ids, data, data_ids, k):
        self.queries, self.query_ids, self.data, self.data_ids, self.k = queries, query_ids, data, data_ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def _highest(self, q: Node, d: Node) -> float:
        """No query of ``q`` has a higher inner product with a vector of ``d``."""
        bound = (q.centre @ d.centre + np.linalg.norm(q.centre) * d.radius
                 + np.linalg.norm(d.centre) * q.radius + q.radius * d.radius)
        return bound + 1e-6 * (1 + abs(bound))

    def visit(self, q: Node, d: Node):
        if self._highest(q, d) < self.scores[q.rows, -1].min():
            return
        if not q.children and not d.children:
            # In a leaf each query has a bound of its own, tighter than the group's.
            own = self.queries[q.rows]
            reach = own @ d.centre + np.linalg.norm(own, axis=1) * d.radius
            open_rows = q.rows[reach + 1e-6 * (1 + np.abs(reach)) >= self.scores[q.rows, -1]]
            if len(open_rows):
                self._compare(open_rows, d.rows)
        elif q.children and (not d.children or q.radius > d.radius):
            for child in q.children:
                self.visit(child, d)
        else:
            for child in sorted(d.children, key=lambda c: -self._highest(q, c)):
                self.visit(q, child)

    def _compare(self, q: np.ndarray, d: np.ndarray):
        products = self.queries[q] @ self.data[d].T  # whole numbers below 2**53 are exact
        products[self.query_ids[q][:, None] == self.data_ids[d][None, :]] = -np.inf
        scores = np.concatenate([self.scores[q], products], axis=1)
        found = np.concatenate([self.found[q], np.broadcast_to(self.data_ids[d], products.shape)], axis=1)
        best = np.lexsort((found, -scores), axis=1)[:, :self.k]
        self.scores[q] = np.take_along_axis(scores, best, axis=1)
        self.found[q] = np.take_along_axis(found, best, axis=1)


def _pack(table: pa.Table) -> pa.Table:
    """One row for a block: its ids and its vectors as bytes."""
    vectors = np.stack(table.column("vector").combine_chunks().to_numpy(zero_copy_only=False))
    ids = table.column("vec_id").to_numpy()
    return pa.table({"ids": [ids.tobytes()], "vectors": [vectors.astype(np.float64).tobytes()]})


def _search_pairs(k: int):
    def search(batches):
        indexed, data, data_ids, tree = None, None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["d_ids"] != indexed:
                    indexed, data_ids = row["d_ids"], np.frombuffer(row["d_ids"], np.int64)
                    data = np.frombuffer(row["d_vectors"]).reshape(len(data_ids), -1)
                    tree = cover_tree(data)
                ids = np.frombuffer(row["q_ids"], np.int64)
                queries = np.frombuffer(row["q_vectors"]).reshape(len(ids), -1)
                task = Search(queries, ids, data, data_ids, k)
                task.visit(cover_tree(queries), tree)
                hit = np.isfinite(task.scores)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, k)[hit.ravel()]), pa.array(task.found[hit]),
                     pa.array(task.scores[hit].astype(np.int64))], names=["query_id", "vec_id", "score"])
    return search


def _blocks(vectors: DataFrame) -> DataFrame:
    parts = 1 + vectors.count() // BLOCK_VECTORS
    return (vectors.withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts)))
            .groupBy("block").applyInArrow(_pack, "ids binary, vectors binary"))


def whole_number_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``: every component x becomes floor(256 x).

    Rows with a null id, a null vector, or null or non-finite components are left out.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & fine)
            .select("vec_id", F.transform(x, lambda v: F.floor(v * SCALE).cast("double")).alias("vector")))


def top_matches(queries: DataFrame, data: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``data`` with the highest inner product for each query.

    Both have ``vec_id`` and ``vector`` (whole numbers, all of one length).
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller vec_id.  A query never finds rows with its own id.  Repeated
    query rows count once, repeated data rows each.
    """
    asked = cut_lineage(_blocks(queries.distinct()).select(F.col("ids").alias("q_ids"),
                                                           F.col("vectors").alias("q_vectors"))
                        .withColumn("q_block", F.monotonically_increasing_id()))
    stored = _blocks(data).select(F.col("ids").alias("d_ids"), F.col("vectors").alias("d_vectors"))
    # A given set of queries against all rows, block by block: every pair is looked at once.
    numbers = [r[0] for r in asked.select("q_block").collect()]
    pairs = (stored.withColumn("q_block", F.explode(F.array(*[F.lit(n) for n in numbers])))
             if numbers else stored.withColumn("q_block", F.lit(-1))).join(asked, "q_block")
    found = pairs.select("d_ids", "d_vectors", "q_ids", "q_vectors").mapInArrow(
        _search_pairs(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
