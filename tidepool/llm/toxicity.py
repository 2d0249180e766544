"""Toxicity: class-conditional Kneser-Ney models of words and the word beginnings they share.

The counts form a tree: a word's first ``STEMS`` bytes, then the whole word,
each counted once a text, as the contexts that it continues. A discount is taken
off what a class counts beyond what both classes share, so a rare word says
little by itself and its beginning speaks for it. A text's score compares the
two classes' log-likelihoods divided by the number of words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import words
from tidepool.llm.common import kept
from tidepool.llm.quality import labelled_sample, score_texts

STEMS = (4, 6)
LEVELS = len(STEMS) + 1


class Contrast(NamedTuple):
    """Sorted keys of each level, and the toxic less the ordinary log-likelihood of a word that ends or leaves the tree there."""

    keys: list[np.ndarray]
    values: list[np.ndarray]
    slope: np.ndarray

    def texts(self, column: pa.Array) -> np.ndarray:
        """Mean contrast of each text's words and log of their number."""
        found = [np.zeros((0, 2))]
        for _, data, offsets in words.pieces(column):
            w = words.split(data, offsets, words.NOT_TERM)
            total = np.zeros(len(w.starts))
            for level, (keys, values) in enumerate(zip(self.keys, self.values, strict=True)):
                h = node_keys(w, level)
                at = np.minimum(np.searchsorted(keys, h), max(len(keys) - 1, 0))
                if len(keys):
                    hit = keys[at] == h
                    total[hit] = values[at[hit]]
            n = np.diff(w.first)
            found.append(np.stack([np.diff(np.concatenate([[0], np.cumsum(total)])[w.first]) / np.maximum(n, 1), np.log1p(n)], axis=1))
        return np.concatenate(found)

    def score(self, column: pa.Array) -> np.ndarray:
        mean, size = self.texts(column).T
        return 1 / (1 + np.exp(-np.clip(self.slope[0] + self.slope[1] * mean + self.slope[2] * size, -500, 500)))


def node_keys(w: words.Words, level: int) -> np.ndarray:
    """Hash of each word's node at a level; whole words differ from beginnings."""
    return w.hashes(STEMS[level]) if level < len(STEMS) else words.mix(w.hashes() + np.uint64(1))


def count_nodes(sample: DataFrame) -> DataFrame:
    """Of every node of the tree its parent and, by class, how often it continues a text: each word counts once a text."""
    def count(batch: pa.RecordBatch):
        label = batch["label"].to_numpy(zero_copy_only=False)
        for rows, data, offsets in words.pieces(batch["text"]):
            w = words.split(data, offsets, words.NOT_TERM)
            once = np.unique(w.text.astype(np.uint64) + w.hashes() * np.uint64(len(label)), return_index=True)[1]
            toxic = label[rows][w.text[once]] == 1
            parent = np.zeros(len(once), np.uint64)
            for level in range(LEVELS):
                keys = node_keys(w, level)[once]
                distinct, first, of = np.unique(keys, return_index=True, return_inverse=True)
                hits = np.bincount(of, toxic, len(distinct)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(distinct), level, np.int32)), pa.array(distinct.view(np.int64)), pa.array(parent[first].view(np.int64)),
                     pa.array(hits), pa.array(np.bincount(of, minlength=len(distinct)) - hits)],
                    names=["level", "key", "parent", "toxic", "ordinary"])
                parent = keys

    nodes = sample.mapInArrow(words.batched(count), "level int, key long, parent long, toxic long, ordinary long")
    return nodes.groupBy("level", "key", "parent").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def telling_nodes(nodes: DataFrame, discount: float) -> tuple[pd.DataFrame, float]:
    """The nodes that may differ from their parent, and the share of toxic counts.

    A class's departure from the prediction is at most its count, and at least
    ``discount`` is taken off. The other nodes, most of a corpus's words, follow
    their parent whatever that predicts, so they stay out of the model.
    """
    toxic, ordinary = nodes.where("level = 0").agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("ordinary"), F.lit(0))).first()
    return nodes.where(F.greatest("toxic", "ordinary") > discount).toPandas(), (toxic + 0.5) / (toxic + ordinary + 1)


def contrast(nodes: pd.DataFrame, toxic_share: float, discount: float) -> Contrast:
    """Log-likelihood ratios of all nodes, from the root of the tree down.

    What both classes hold of a node's parent predicts their parts of the node.
    The discount, in standard deviations of that prediction, is taken off each
    class's departure from it, so that rare expressions follow their parent and
    only what clearly belongs to one class speaks for it.
    """
    above = pd.Series([toxic_share], index=[0])
    keys, values = [], []
    for level in range(LEVELS):
        own = nodes[nodes.level == level].set_index("key")
        own = own.loc[np.sort(own.index.to_numpy().view(np.uint64)).view(np.int64)]
        seen, predicted = (own.toxic + own.ordinary).to_numpy(float), above.loc[own.parent].to_numpy()
        departure = own.toxic.to_numpy() - seen * predicted
        taken_off = discount * np.sqrt(seen * predicted * (1 - predicted) + 1)
        share = predicted + np.sign(departure) * np.maximum(np.abs(departure) - taken_off, 0) / seen
        above = pd.Series(share, index=own.index)
        keys.append(own.index.to_numpy().view(np.uint64))
        values.append(np.log(share / (1 - share)) - np.log(toxic_share / (1 - toxic_share)))
    return Contrast(keys, values, np.zeros(3))


def logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, constant first, by Newton's method with a slight ridge."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(len(w)), x.T @ (y - p) - 1e-3 * w)
    return w


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, discount: float = 4.0) -> Contrast:
    """Fit the class models on at most ``max_rows`` labelled documents of ``docs``, which also bounds the tables' size."""
    sample = kept(labelled_sample(docs, labels, "toxic", max_rows))
    model = contrast(*telling_nodes(kept(count_nodes(sample)), discount), discount)

    def measure(batch: pa.RecordBatch):
        mean, size = model.texts(batch["text"]).T
        yield pa.RecordBatch.from_arrays([pa.array(mean), pa.array(size), batch["label"].cast(pa.int32())], names=["mean", "size", "label"])

    rows = sample.mapInArrow(words.batched(measure), "mean double, size double, label int").toPandas().sort_values(["mean", "size", "label"])
    return model._replace(slope=logistic(rows[["mean", "size"]].to_numpy(float), rows["label"].to_numpy(float)))


def rate_toxicity(docs: DataFrame, model: Contrast, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: id, held_out, score (0 to 1, higher is more toxic) and predicted (1 from ``threshold`` on).

    Null and empty texts get the score of a text without words. Repeated rows
    stay; other columns are ignored; an empty table gives an empty result.
    """
    return score_texts(docs, model.score, id_col, text_col, threshold)
