"""Quality classifier: a generalised additive model with pairwise interactions over features of the text.

Shallow trees are boosted in turn on one feature after the other, then on the
pairs of features that explain most of what is left. Since every tree reads one
feature or one pair, their sum is one lookup table for each, and a document's
score is the sum of its bins' entries. Training takes a bounded sample of
labelled rows; scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import words

FEATURES = ["upper", "digits", "sentence_marks", "other_marks", "lines", "log_words", "word_length", "distinct", "repeats", "bare_marks"]
BINS, PAIR_BINS = 32, 8


def _class(condition) -> np.ndarray:
    return np.array([bool(condition(chr(b))) if b < 128 else False for b in range(256)])


MARK = _class(lambda c: c.isprintable() and not c.isalnum() and c != " ")
CLASSES = {
    "upper": _class(str.isupper), "digits": _class(str.isdigit), "sentence_marks": _class(lambda c: c in ".,;:?'\"()-"),
    "other_marks": MARK & ~_class(lambda c: c in ".,;:?'\"()-"), "lines": _class(lambda c: c == "\n"),
}


def text_features(column: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text: shares of characters and words, word count and length; all 0 for null or empty."""
    found = []
    for _, data, offsets in words.pieces(column):
        w = words.split(data, offsets, words.SPACE)
        n_bytes, n_words = np.maximum(np.diff(offsets), 1), np.diff(w.first)
        per_text = lambda flags, bounds: np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])
        rows = [per_text(table[data], offsets) / n_bytes for table in CLASSES.values()]
        h, some = w.hashes(), np.maximum(n_words, 1)
        again = np.zeros(len(h), bool)
        again[1:] = h[1:] == h[:-1]
        again[w.first[:-1][n_words > 0]] = False
        distinct = np.array([len(np.unique(h[a:b])) for a, b in zip(w.first[:-1], w.first[1:], strict=True)])
        bare = (w.ends - w.starts == 1) & MARK[data[w.starts]]
        rows += [np.log1p(n_words), per_text(w.ends - w.starts, w.first) / some, distinct / some,
                 per_text(again, w.first) / some, per_text(bare, w.first) / some]
        found.append(np.stack(rows, axis=1))
    return np.concatenate(found) if found else np.zeros((0, len(FEATURES)))


class Tables(NamedTuple):
    """``edges[f]`` cut feature f into bins; its effect and those of pairs are looked up by bin."""

    edges: list[np.ndarray]
    effects: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_effects: list[np.ndarray]
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        bins = to_bins(x, self.edges)
        total = np.full(len(x), self.base)
        for f, effect in enumerate(self.effects):
            total += effect[bins[:, f]]
        for (f, g), effect in zip(self.pairs, self.pair_effects, strict=True):
            total += effect[bins[:, f] * PAIR_BINS // BINS, bins[:, g] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def to_bins(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, x[:, f], "right") for f, e in enumerate(edges)], axis=1) if len(x) else np.zeros((0, len(edges)), int)


def _gain(g, h):
    return g * g / (h + 1.0)


def shallow_tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """The leaf value of each bin: gradient sums ``g`` and weights ``h`` are cut where that explains most, ``depth`` times."""
    before_g, before_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if depth and len(g) > 1:
        gains = _gain(before_g, before_h) + _gain(g.sum() - before_g, h.sum() - before_h)
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([shallow_tree(g[:cut], h[:cut], depth - 1), shallow_tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + 1.0))


def pair_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A tree over a grid: one cut across the first feature, then one across the second on either side."""
    def sides(cut: int) -> np.ndarray:
        halves = [np.broadcast_to(shallow_tree(g[part].sum(0), h[part].sum(0), 1), g[part].shape) for part in (slice(cut), slice(cut, None))]
        return np.concatenate(halves)
    return max((sides(cut) for cut in range(1, len(g))), key=lambda leaf: float((leaf * g - leaf * leaf * h / 2).sum()))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.2, n_pairs: int = 5) -> Tables:
    """Boost single features, then the ``n_pairs`` pairs with the largest gain. Without both labels, the score is constant."""
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0) for f in range(len(FEATURES))]
    share = (y.sum() + 0.5) / (len(y) + 1)
    base, bins = float(np.log(share / (1 - share))), to_bins(x, edges)
    effects, total = [np.zeros(BINS) for _ in edges], np.full(len(y), base)
    if not 0 < y.sum() < len(y):
        return Tables(edges, effects, [], [], base)

    def sums(cell: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cell, y - p, n), np.bincount(cell, p * (1 - p), n)

    for _ in range(rounds):
        for f, effect in enumerate(effects):
            step = rate * shallow_tree(*sums(bins[:, f], BINS))
            effect += step
            total += step[bins[:, f]]
    coarse, grid = bins * PAIR_BINS // BINS, (PAIR_BINS, PAIR_BINS)
    cells = {(f, g): coarse[:, f] * PAIR_BINS + coarse[:, g] for f, g in combinations(range(len(edges)), 2)}
    left = {pair: float(_gain(*sums(cell, PAIR_BINS ** 2)).sum()) for pair, cell in cells.items()}
    pairs = sorted(left, key=left.get, reverse=True)[:n_pairs]
    pair_effects = [np.zeros(grid) for _ in pairs]
    for _ in range(rounds // 3):
        for pair, effect in zip(pairs, pair_effects, strict=True):
            g, h = sums(cells[pair], PAIR_BINS ** 2)
            step = rate * pair_tree(g.reshape(grid), h.reshape(grid))
            effect += step
            total += step.ravel()[cells[pair]]
    return Tables(edges, effects, pairs, pair_effects, base)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """text and label (0 or 1) of at most ``max_rows`` labelled ids outside the held-out fifth, the same ones every time.

    An id with several labels counts as 1 if any is. Only ids are limited: their
    number bounds the broadcast.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
              .groupBy(F.col(id_col).alias("_id")).agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    return docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "_id").select("text", "label")


def held_out(doc_id):
    """Whether a document is kept out of training: its id's checksum is divisible by 5."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Tables:
    """Fit the model on at most ``max_rows`` labelled documents of ``docs``."""
    names = ", ".join(f"{name} double" for name in FEATURES)

    def measure(batch):
        columns = [*map(pa.array, text_features(batch["text"]).T), batch["label"].cast(pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, names=[*FEATURES, "label"])

    rows = labelled_sample(docs, labels, "quality", max_rows).mapInArrow(words.batched(measure), f"{names}, label int").toPandas()
    rows = rows.sort_values(list(rows.columns))
    return fit(rows[FEATURES].to_numpy(float), rows["label"].to_numpy(float))


def score_texts(docs: DataFrame, score, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """id, held_out, score and predicted for each row of ``docs``; ``score`` turns an Arrow string column into scores."""
    def rate(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        scores = score(batch["text"])
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["held_out"], pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
            names=[id_col, "held_out", "score", "predicted"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), held_out(F.col(id_col)).alias("held_out"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(words.batched(rate), f"{id_col} {kind}, held_out boolean, score double, predicted int")


def rate_quality(docs: DataFrame, model: Tables, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """One row per row of ``docs``: id, held_out, score (0 to 1, higher is better) and predicted (1 from ``threshold`` on).

    Null and empty texts get the score of a text without words. Repeated rows
    stay; other columns are ignored; an empty table gives an empty result.
    """
    return score_texts(docs, lambda column: model.score(text_features(column)), id_col, text_col, threshold)
