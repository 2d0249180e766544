"""Exact top-k search of the audio index by text, audio or both.

A request's score for a document is ``sum(weight * cosine) + 1`` over the
modalities it supplies (text vector against ``text_embedding``, audio vector
against ``audio_embedding``). A document whose cosine is undefined for a
supplied modality (a zero vector) is never a hit. Ties are broken by id.

Documents are dealt to tiles of bounded size, each scored by one task. Every tile gets
all requests, which the task reads batch by batch behind the tile's documents:
the index is read and shuffled once for any number of requests, and neither the
driver nor a task ever holds them all. Scores are NumPy matrix products; only each
tile's best ``k`` hits for a request become rows. A ``row_number`` filter per request
over the tiles' hits gives the final ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


DEFAULT_K = 10
SINGLE_WEIGHT = 0.7
HYBRID_WEIGHT = 0.5
TILE_DOCUMENTS = 20_000
SCORED_DOCUMENTS = 4096  # at a time, for
SCORED_REQUESTS = 512
TIE_DECIMALS = 12

HIT_FIELDS = ["filename", "transcription", "language", "duration"]

CANDIDATE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("id", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("filename", T.StringType()),
    T.StructField("transcription", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("duration", T.DoubleType()),
])


def search_plan(requests: DataFrame) -> DataFrame:
    """Normalise requests to ``request_id, k, text_weight, audio_weight, text_vector, audio_vector, error``.

    Text requests use only the text vector (weight default 0.7), audio requests
    only the audio vector (default 0.7), hybrid requests whatever they supply
    (defaults 0.5 each). A request with nothing to score has an ``error``.
    """
    kind = F.col("kind")
    text = F.when(kind.isin("text", "hybrid"), F.col("text_vector"))
    audio = F.when(kind.isin("audio", "hybrid"), F.col("audio_vector"))
    default = F.when(kind == "hybrid", F.lit(HYBRID_WEIGHT)).otherwise(F.lit(SINGLE_WEIGHT))
    error = (
        F.when(~kind.isin("text", "audio", "hybrid") | kind.isNull(), F.lit("unknown request kind"))
        .when(text.isNull() & audio.isNull(), F.lit("request has neither a text nor an audio vector"))
    )
    return requests.select(
        "request_id", "kind",
        F.coalesce(F.col("k"), F.lit(DEFAULT_K)).cast("int").alias("k"),
        F.coalesce(F.col("text_weight"), default).cast("double").alias("text_weight"),
        F.coalesce(F.col("audio_weight"), default).cast("double").alias("audio_weight"),
        text.alias("text_vector"), audio.alias("audio_vector"), error.alias("error"),
    )


def search_errors(requests: DataFrame) -> DataFrame:
    """Requests that cannot be answered, with the reason."""
    return search_plan(requests).where(F.col("error").isNotNull()).select("request_id", "kind", "error")


def _unit_rows(vectors, dim: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Stack vectors as float64 rows scaled to unit length; second value marks rows with a defined direction."""
    present = np.array([v is not None and len(v) > 0 for v in vectors], dtype=bool)
    if dim is None:
        dim = next((len(v) for v, p in zip(vectors, present) if p), 0)
    m = np.zeros((len(vectors), dim), dtype=np.float64)
    for i, (v, p) in enumerate(zip(vectors, present)):
        if p and len(v) == dim:
            m[i] = np.asarray(v, dtype=np.float64)
        elif p:
            present[i] = False
    norms = np.linalg.norm(m, axis=1)
    ok = present & (norms > 0) & np.isfinite(norms)
    m[ok] /= norms[ok][:, None]
    return m, ok


def _scores(reqs: pd.DataFrame, docs: pd.DataFrame) -> np.ndarray:
    """Score of every request (rows) and document (columns); ``-inf`` where a supplied vector has no cosine."""
    score = np.ones((len(reqs), len(docs)))
    for vector, weight in (("text_vector", "text_weight"), ("audio_vector", "audio_weight")):
        given = np.array([v is not None for v in reqs[vector]])
        if given.any():
            asked, sound = _unit_rows(list(reqs[vector]), None)
            held, present = _unit_rows(list(docs[vector]), asked.shape[1])
            part = np.where(sound[:, None] & present, reqs[weight].to_numpy(float)[:, None] * (asked @ held.T), -np.inf)
            score += np.where(given[:, None], part, 0.0)
    return np.round(score, TIE_DECIMALS)


def _best_hits(docs: pd.DataFrame, reqs: pd.DataFrame) -> pd.DataFrame:
    """Each request's best ``k`` of some documents, which are in order of id."""
    ks = reqs["k"].to_numpy(np.int64)
    request, doc, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for start in range(0, len(docs), SCORED_DOCUMENTS):
        found = _scores(reqs, docs.iloc[start:start + SCORED_DOCUMENTS])
        most = min(max(int(ks.max()), 1), found.shape[1])
        r, d = np.nonzero((found >= np.partition(found, -most, axis=1)[:, -most, None]) & (found > -np.inf))
        request, doc, score = np.append(request, r), np.append(doc, d + start), np.append(score, found[r, d])
        order = np.lexsort((doc, -score, request))
        request, doc, score = request[order], doc[order], score[order]
        wanted = np.arange(len(request)) - np.searchsorted(request, request) < ks[request]
        request, doc, score = request[wanted], doc[wanted], score[wanted]
    hits = docs[["id", *HIT_FIELDS]].iloc[doc].reset_index(drop=True)
    return hits.assign(score=score, request_id=reqs["request_id"].to_numpy()[request], k=ks[request])[CANDIDATE_SCHEMA.names]


def _score_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Best hits of each tile, from rows sorted so that a tile's documents come before its requests."""
    tile, held, docs = None, [], None
    for batch in batches:
        for number, rows in batch.groupby("tile"):
            if number != tile:
                tile, held, docs = number, [], None
            asks = rows["asks"].to_numpy(bool)
            if not asks.all():
                held.append(rows[~asks])
            if asks.any() and held:
                docs = pd.concat(held).sort_values("id", na_position="first", kind="stable") if docs is None else docs
                for start in range(0, int(asks.sum()), SCORED_REQUESTS):
                    yield _best_hits(docs, rows[asks].iloc[start:start + SCORED_REQUESTS])


def exact_search(documents: DataFrame, requests: DataFrame, tile_documents: int = TILE_DOCUMENTS) -> DataFrame:
    """Exact top-k hits for every answerable request (columns of ``SEARCH_HIT_SCHEMA``).

    ``tile_documents`` is the average size of a tile; the result doesn't depend on it.
    """
    total = documents.count()
    tiles = -(-total // tile_documents) or 1
    held = documents.select(
        F.pmod(F.xxhash64("id"), F.lit(tiles)).alias("tile"), F.lit(False).alias("asks"), "id", *HIT_FIELDS,
        F.col("text_embedding").alias("text_vector"), F.col("audio_embedding").alias("audio_vector"))
    every_tile = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long")))
    asked = search_plan(requests).where(F.col("error").isNull()).drop("error", "kind").select(
        every_tile.alias("tile"), F.lit(True).alias("asks"), "*")
    rows = held.unionByName(asked, allowMissingColumns=True).repartition("tile").sortWithinPartitions("tile", "asks")
    return rank_candidates(rows.mapInPandas(_score_tiles, CANDIDATE_SCHEMA), total)


def rank_candidates(candidates: DataFrame, total: int) -> DataFrame:
    """Keep each request's best ``k`` candidates by score, then id, numbered from 1."""
    order = Window.partitionBy("request_id").orderBy(F.col("score").desc(), F.col("id"))
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.col("k"))
    return ranked.select(
        "request_id", F.col("rank").cast("int").alias("rank"), "id", "score", *HIT_FIELDS,
        F.lit(total).cast("long").alias("total"),
    )


def search_kind(documents: DataFrame, requests: DataFrame, kind: str) -> DataFrame:
    """Exact hits for the requests of one kind."""
    return exact_search(documents, requests.where(F.col("kind") == kind))


def list_documents(documents: DataFrame, limit: int = 50) -> DataFrame:
    """Up to ``limit`` documents without their vectors (lowest ids first), each with the index's row count."""
    total = documents.select(F.count(F.lit(1))).scalar()
    return (
        documents.select("id", "filename", "transcription", "language", "duration", "upload_timestamp")
        .orderBy("id").limit(limit)
        .withColumn("total", total.cast("long"))
    )
