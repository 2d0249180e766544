"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Scores are inner products of vectors in whole steps, so they are exact. Rows are
searched by the threshold algorithm: every part of the table keeps its rows
sorted by each dimension, an anchor walks each list from the end that its own
component's sign favours, and rows met for the first time are scored in full. What
the next entries of all lists would score together bounds every row not yet met.
The walk ends once that bound is below the last wanted score of each window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.common import kept

#: Most rows in a part, which one task holds.
PART_ROWS = 100_000
#: Parts of a smaller table, so that several tasks share it.
LEAST_PARTS = 12
#: Anchors that meet a part in one task.
ANCHOR_ROWS = 5_000
FIRST_DEPTH = 32


class Part(NamedTuple):
    """Rows in ascending order of id, and for each dimension their places by ascending component."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Part:
        rows = np.argsort(ids, kind="stable")
        return cls(ids[rows], labels[rows], vectors[rows], np.argsort(vectors[rows], axis=0, kind="stable").astype(np.int32))

    def walk(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int | None]]:
        """Rows met for the first time, their scores, and the most that a row not yet met can score; ``None`` once all are met."""
        met, depth, last = np.zeros(len(self.ids), bool), 0, len(self.ids) - 1
        used = np.flatnonzero(anchor)
        lists, falling = self.order[:, used], anchor[used] > 0
        while depth <= last:
            until = min(max(2 * depth, FIRST_DEPTH), last + 1) if len(used) else last + 1
            new = np.zeros(len(met), bool)
            new[lists[depth:until, ~falling]] = new[lists[last + 1 - until:last + 1 - depth, falling]] = True
            new = np.flatnonzero(new & ~met if len(used) else ~met)
            met[new] = True
            depth = until
            ends = np.where(falling, lists[last + 1 - depth], lists[depth - 1])
            threshold = int((self.vectors[ends, used] * anchor[used]).sum()) if depth <= last and not met.all() else None
            yield new, self.vectors[new] @ anchor, threshold
            if threshold is None:
                return


def best_rows(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by smaller id."""
    return np.lexsort((ids, -scores))[:k]


def top_in_windows(part: Part, anchor_id: int, label: int, vector: np.ndarray, same_label: bool, k: int,
                   lowest: np.ndarray, highest: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of the ``k`` best rows of the same or another label, for each window of scores."""
    fits = (part.labels == label) == same_label
    fits &= part.ids != anchor_id
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(lowest)
    for rows, scores, threshold in part.walk(vector):
        rows, scores = rows[fits[rows]], scores[fits[rows]]
        finished = True
        for w, (low, high) in enumerate(zip(lowest, highest, strict=True)):
            inside = (scores >= low) & (scores <= high)
            ids, best = np.append(found[w][0], part.ids[rows[inside]]), np.append(found[w][1], scores[inside])
            top = best_rows(ids, best, k)
            found[w] = ids[top], best[top]
            finished &= threshold is None or threshold < (best[top[-1]] if len(top) == k else low)
        if finished:
            break
    return found


def mine_hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, least_percent: int = 30,
                        most_percent: int = 90, steps: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label") -> DataFrame:
    """For each anchor and each of its best positives, the best rows of another label in a window of scores.

    Anchors are the rows whose id is divisible by ``every``. A vector counts in
    ``1 / steps``, rounded down, and a score is an inner product in these steps; it
    must fit a 64-bit integer. Positives are an anchor's ``positives`` best rows of its
    label. Negatives score from ``least_percent`` to ``most_percent`` of the positive.
    Higher scores come first, then smaller ids.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Rows without id, label or vector, or with a null or
    non-finite component, take no part, nor do vectors of another length than the
    most common one. Of several rows with one id the smallest (label, vector) counts.
    """
    whole = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.when(~F.isnan(x) & (F.abs(x) != float("inf")), F.floor(x * steps)))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("v"))
    rows = rows.where("id is not null and label is not null and v is not null and size(v) > 0 and not exists(v, x -> x is null)")
    rows = kept(rows.groupBy("id").agg(F.min(F.struct("label", "v")).alias("r")).select("id", "r.label", "r.v"))
    widths = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width, count = widths or (1, 0)
    rows = rows.where(F.size("v") == width)
    parts = max(LEAST_PARTS, -(-count // PART_ROWS))
    anchors = rows.where(F.col("id") % every == 0)
    blocks = max(1, -(-count // every // ANCHOR_ROWS))

    def tile(side: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return side.withColumn(own, F.pmod(F.xxhash64("id", F.lit(own)), F.lit(own_count))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long"))))

    def search(asked: DataFrame, same_label: bool, k: int) -> DataFrame:
        """``k`` best rows of every part for each row of ``asked``: an anchor with arrays ``low`` and ``high`` of windows."""
        def matrix(column: pa.ChunkedArray) -> np.ndarray:
            return column.combine_chunks().flatten().to_numpy().reshape(-1, width)

        def meet(left: pa.Table, right: pa.Table) -> pa.Table:
            out = [np.zeros((4, 0), np.int64)]
            if len(left) and len(right):
                part = Part.of(right["id"].to_numpy(), right["label"].to_numpy(), matrix(right["v"]))
                windows = zip(left["low"].to_pylist(), left["high"].to_pylist(), strict=True)
                for anchor, label, v, (low, high) in zip(left["id"].to_pylist(), left["label"].to_pylist(), matrix(left["v"]), windows, strict=True):
                    for w, (ids, scores) in enumerate(top_in_windows(part, anchor, label, v, same_label, k, np.array(low), np.array(high))):
                        out.append(np.stack([np.full(len(ids), anchor), np.full(len(ids), w), ids, scores]))
            return pa.table(dict(zip(["anchor_id", "window", "id", "score"], np.concatenate(out, axis=1), strict=True)))

        asked = asked.select(*(F.col(name).alias(name) for name in asked.columns))  # tells its columns from those of rows
        left = tile(asked, "block", blocks, "part", parts).groupBy("block", "part")
        right = tile(rows, "part", parts, "block", blocks).groupBy("block", "part")
        found = left.cogroup(right).applyInArrow(meet, "anchor_id long, window long, id long, score long")
        rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    everything = F.array(F.lit(-(2**63))), F.array(F.lit(2**63 - 1))
    best = search(anchors.withColumns(dict(zip(("low", "high"), everything, strict=True))), True, positives)
    pair = F.struct("rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    best = kept(best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(pair)).alias("positives")))
    # the smallest and largest whole scores of each window
    low = F.transform("positives", lambda p: F.ceil(p["positive_score"].cast("decimal(24,0)") * least_percent / 100).cast("long"))
    high = F.transform("positives", lambda p: F.floor(p["positive_score"].cast("decimal(24,0)") * most_percent / 100).cast("long"))
    asked = anchors.join(best.withColumnRenamed("anchor_id", "id"), "id").select("id", "label", "v", low.alias("low"), high.alias("high"))
    found = search(asked, False, negatives).join(best, "anchor_id").withColumn("p", F.col("positives")[F.col("window").cast("int")])
    return found.select("anchor_id", "p.positive_id", "rank", F.col("id").alias("negative_id"), "p.positive_score", F.col("score").alias("negative_score"))
