"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and then holds every vector in a leaf. A
query walks it best bin first: a priority queue always opens the most similar
branch not yet opened, which ranks the leaves. How many leaves to visit is
calibrated on the sample, by widening until the wanted share of true neighbours
is reached. The best leaves go first: a query's last wanted score there is a bound,
and the other leaves return only what reaches it. Leaves are searched in parts of
bounded size, and each distinct vector stands for its copies with the few smallest
ids that a result can show.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm import words
from tidepool.llm.common import kept


class Tree(NamedTuple):
    """``centres[n]``: unit vectors of node n's children; ``children[n]``: their nodes, or ``-1 - leaf`` for leaves."""

    centres: list[np.ndarray]
    children: list[list[int]]
    leaves: int

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each unit vector belongs to: the most similar child at every node."""
        at = np.zeros(len(x), int)
        while (inner := np.flatnonzero(at >= 0)).size:
            for node in np.unique(at[inner]):
                rows = inner[at[inner] == node]
                at[rows] = np.array(self.children[node])[np.argmax(x[rows] @ self.centres[node].T, axis=1)]
        return -1 - at

    def leaves_for(self, query: np.ndarray, visits: int) -> list[int]:
        """The first ``visits`` leaves, best bin first."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < visits:
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(-1 - node)
            else:
                for similarity, child in zip((self.centres[node] @ query).tolist(), self.children[node], strict=True):
                    heapq.heappush(queue, (-similarity, child))
        return found


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def split_evenly(x: np.ndarray, branches: int, rng: np.random.Generator, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: centres that hold vectors, and each vector's centre."""
    centres = x[rng.choice(len(x), min(branches, len(x)), replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(x @ centres.T, axis=1)
        sums = np.stack([x[nearest == c].sum(axis=0) for c in np.unique(nearest)])
        centres = unit(sums + 1e-12)
    return centres, np.argmax(x @ centres.T, axis=1)


def grow_tree(x: np.ndarray, branches: int = 12, leaf_rows: int = 150, seed: int = 11) -> Tree:
    """Split the unit vectors ``x`` until a node holds at most ``leaf_rows`` or can't be split."""
    rng = np.random.default_rng(seed)
    tree, waiting, leaves = Tree([], [], 0), [(x, None)], 0
    while waiting:
        rows, parent = waiting.pop(0)
        node = len(tree.centres)
        centres, nearest = split_evenly(rows, branches, rng)
        if parent:
            tree.children[parent[0]][parent[1]] = node
        tree.centres.append(centres)
        tree.children.append([0] * len(centres))
        for c in range(len(centres)):
            own = rows[nearest == c]
            if len(own) > leaf_rows and len(own) < len(rows):
                waiting.append((own, (node, c)))
            else:
                tree.children[node][c] = -1 - leaves
                leaves += 1
    return tree._replace(leaves=leaves)


def calibrated_visits(tree: Tree, x: np.ndarray, k: int, recall: float, queries: int = 300) -> int:
    """The fewest leaves whose visit finds ``recall`` of the true neighbours of some sample vectors within the sample."""
    if len(x) < 2:
        return tree.leaves
    leaf, ranks = tree.leaf_of(x), []
    for q in range(0, len(x), max(1, len(x) // queries)):
        similarity = x @ x[q]
        similarity[q] = -2
        rank = np.empty(tree.leaves, int)
        rank[tree.leaves_for(x[q], tree.leaves)] = np.arange(tree.leaves)
        ranks.append(rank[leaf[np.argsort(-similarity)[:min(k, len(x) - 1)]]])
    ranks = np.sort(np.concatenate(ranks))
    return int(ranks[int(np.ceil(recall * len(ranks))) - 1]) + 1


def nearest_rows(q_ids, q, bound, v_ids, v, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and cosine of the ``k`` nearest for each query that reach its ``bound``, itself left out.

    A matrix product finds who may be among them; each cosine is then summed by
    itself, so equal vectors have equal scores wherever they lie.
    """
    rough = unit(q) @ unit(v).T
    rough[q_ids[:, None] == v_ids[None, :]] = -2
    last = np.partition(rough, -min(k, len(v)), axis=1)[:, -min(k, len(v))]
    a, b = np.nonzero((rough >= np.maximum(last, bound)[:, None] - 1e-9) & (rough > -2))
    score = (q[a] * v[b]).sum(axis=1) / np.sqrt((q[a] * q[a]).sum(axis=1) * (v[b] * v[b]).sum(axis=1))
    order = np.lexsort((v_ids[b], -score, a))
    first = np.searchsorted(a[order], a[order])
    order = order[np.arange(len(order)) - first < k]
    return q_ids[a[order]], v_ids[b[order]], score[order]


def find_nearest(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", every: int = 50, k: int = 5,
                 recall: float = 0.96, sample_rows: int = 20_000, part_rows: int = 5_000, first_leaves: int = 3) -> DataFrame:
    """query_id, rank, vec_id and score (cosine) of the ``k`` nearest found for each row whose id is divisible by ``every``.

    Candidates are all rows but those with the query's id; ties go to the
    smaller id. Rows whose id is null, or whose vector is null, empty, zero or
    holds null or non-finite components, take no part, nor do vectors of another
    length than the first of the sample. Repeated rows count once. At most
    ``sample_rows`` vectors fit and calibrate the tree; every row is indexed.
    """
    v = F.col(vector_col).cast("array<double>")
    sound = ~F.exists("v", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))) & F.exists("v", lambda c: c != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).where(F.col("id").isNotNull() & F.col("v").isNotNull() & sound)
    sample = [r.v for r in rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).collect()]
    width = len(sample[0]) if sample else 0
    x = unit(np.array([v for v in sample if len(v) == width], float).reshape(-1, max(width, 1)))
    tree = grow_tree(x) if len(x) else Tree([np.zeros((1, 1))], [[-1]], 1)
    visits = calibrated_visits(tree, x, k, recall)
    shared = vectors.sparkSession.sparkContext.broadcast(tree)

    def matrix(column) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)

    def place(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        leaf = shared.value.leaf_of(unit(matrix(batch["v"])))
        yield pa.RecordBatch.from_arrays([pa.array(leaf), batch["id"], batch["v"]], names=["leaf", "id", "v"])

    def visit(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        leaves = [shared.value.leaves_for(q, visits) for q in unit(matrix(batch["v"]))]
        of = np.repeat(np.arange(len(leaves)), [len(x) for x in leaves])
        turn = np.concatenate([np.arange(len(x)) for x in leaves])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(leaves).astype(np.int64)), batch["id"].take(pa.array(of)), batch["v"].take(pa.array(of)),
                                          pa.array(turn)], names=["leaf", "id", "v", "turn"])

    rows = rows.where(F.size("v") == width)
    schema = "leaf long, id long, v array<double>"
    copies = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    distinct = rows.dropDuplicates(["id", "v"]).withColumn("copy", copies).where(F.col("copy") <= k + 1).drop("copy")
    placed = kept(distinct.mapInArrow(words.batched(place), schema))
    parts = placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / part_rows).alias("parts"))
    placed = placed.join(parts, "leaf").withColumn("part", F.pmod(F.xxhash64("id"), "parts")).drop("parts")
    asked = rows.where(F.col("id") % every == 0).dropDuplicates(["id"]).mapInArrow(words.batched(visit), schema + ", turn long").join(parts, "leaf")
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(queries) and len(candidates):
            v_ids, v = candidates["id"].to_numpy(), matrix(candidates["v"].combine_chunks())
            for at in range(0, len(queries), 1000):
                block = queries.slice(at, 1000)
                found.append(nearest_rows(block["id"].to_numpy(), matrix(block["v"].combine_chunks()), block["bound"].to_numpy(), v_ids, v, k))
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*found, strict=True)), strict=True)))

    def best(queries: DataFrame, found: DataFrame | None = None) -> DataFrame:
        near = queries.groupBy("leaf", "part").cogroup(placed.groupBy("leaf", "part")).applyInArrow(search, "query_id long, vec_id long, score double")
        near = near if found is None else near.unionByName(found.drop("rank"))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return near.withColumn("rank", rank).where(F.col("rank") <= k)

    found = kept(best(asked.where(F.col("turn") < first_leaves).withColumn("bound", F.lit(-2.0))))
    bounds = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("bound"))
    others = asked.where(F.col("turn") >= first_leaves).join(bounds, "id", "left").fillna(-2.0, ["bound"])
    return best(others, found).select("query_id", "rank", "vec_id", "score")
