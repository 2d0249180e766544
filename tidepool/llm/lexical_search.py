"""Ranked lexical search: the best documents for each query text, found without scoring all of them.

Documents are indexed in segments, a posting list for each query term. A sparse
table over every list answers which posting of a range of documents weighs most.
The sum of a query's answers bounds the score of every document in the range, so
the most promising ranges are opened first: the document with the heaviest
posting is scored, with the few in its block, and splits the range in two. A range
that can't reach the best scores found so far, in this segment or earlier ones of
the task, is dropped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm import words
from tidepool.llm.common import kept

#: Bytes of text in an index segment, or one longer text.
SEGMENT_BYTES = 8_000_000
#: Bytes of query text that one pass over the documents answers.
QUERY_BYTES = 2_000_000
#: Documents scored together. Ranges begin and end with such a block, so a table gives their postings.
BLOCK = 64
#: Ranges of a query opened in one round.
OPENED_AT_ONCE = 16
LOW = (1 << 32) - 1


class Queries(NamedTuple):
    """Terms of queries as places in ``terms`` (sorted hashes): those of query i are ``places[first[i]:first[i + 1]]``."""

    ids: list
    terms: np.ndarray
    places: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple]) -> Queries:
        _, data, offsets = next(words.pieces(pa.array([text for _, text in rows], pa.string()), 1 << 62))
        w = words.split(data, offsets, words.NOT_TERM)
        terms, places = np.unique(w.hashes(), return_inverse=True)
        once = np.unique(w.text << 32 | places)
        return cls([i for i, _ in rows], terms, once & LOW, np.searchsorted(once >> 32, np.arange(len(rows) + 1)))


class Corpus(NamedTuple):
    """Documents with a term, all their terms, and each query term's weight."""

    documents: int
    length: int
    weights: np.ndarray


class Best:
    """The best ``limit`` (score, id) of each query so far: higher scores first, then smaller ids."""

    def __init__(self, queries: int, limit: int):
        self.limit, self.rows = limit, np.zeros((3, 0), np.int64)
        self.score, self.id = np.zeros(queries, np.int64), np.full(queries, np.iinfo(np.int64).min)

    def admits(self, query: np.ndarray, score: np.ndarray, first_id: np.ndarray) -> np.ndarray:
        return (score > self.score[query]) | (score == self.score[query]) & (first_id < self.id[query])

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        good = self.admits(query, score, doc)
        rows = np.concatenate([self.rows, np.stack([query, score, doc])[:, good]], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, place < self.limit]
        last = rows[:, place == self.limit - 1]
        self.score[last[0]], self.id[last[0]] = last[1], last[2]


def expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner and place of each of ``counts[i]`` elements of owner i."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def sums(group: np.ndarray, value: np.ndarray, groups: int) -> np.ndarray:
    """Exact integer sums by group: ``bincount`` adds doubles, which hold both halves exactly."""
    high, low = (np.bincount(group, half, groups).astype(np.int64) for half in (value >> 24, value & (1 << 24) - 1))
    return (high << 24) + low


class Segment:
    """Posting lists of the query terms in some documents, which are numbered by ascending id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, doc: np.ndarray, place: np.ndarray, corpus: Corpus):
        self.ids = ids
        self.keys, frequency = np.unique(place << 32 | doc, return_counts=True)
        penalty = 50 + 50 * lengths * corpus.documents // max(corpus.length, 1)
        self.value = 1_000_000_000 * frequency // (1000 * frequency + 20 * penalty[self.keys & LOW]) * corpus.weights[self.keys >> 32]
        self.blocks = -(-len(ids) // BLOCK)
        places = np.arange(len(corpus.weights))[:, None] << 32
        self.starts = np.searchsorted(self.keys, places | np.arange(self.blocks + 1) * BLOCK)
        longest = int(np.unique(self.keys >> 32, return_counts=True)[1].max(initial=1))
        self.heaviest = [np.arange(len(self.keys), dtype=np.int32)]  # level j: the heaviest of 2**j postings from here
        for j in range(longest.bit_length() - 1):
            left, right = self.heaviest[-1][:-(1 << j)], self.heaviest[-1][1 << j:]
            self.heaviest.append(np.where(self.value[left] >= self.value[right], left, right))

    def postings(self, queries: Queries, query: np.ndarray, low: np.ndarray, high: np.ndarray):
        """Range number and postings ``a`` to ``b`` of every term that a query has in its blocks ``low`` to ``high``."""
        of, place = expand(queries.first[query + 1] - queries.first[query])
        term = queries.places[queries.first[query][of] + place]
        a, b = self.starts[term, low[of]], self.starts[term, high[of]]
        some = a < b
        return of[some], a[some], b[some]

    def bound(self, queries: Queries, query: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The most that a document of each range can score, and the block with the heaviest posting."""
        of, a, b = self.postings(queries, query, low, high)
        level = np.frexp((b - a).astype(float))[1] - 1
        top = np.empty(len(of), np.int64)
        for j in np.unique(level):
            at = np.flatnonzero(level == j)
            left, right = self.heaviest[j][a[at]], self.heaviest[j][b[at] - (1 << j)]
            top[at] = np.where(self.value[left] >= self.value[right], left, right)
        value, split = self.value[top], low.copy()
        if len(of):
            begin = np.flatnonzero(np.diff(of, prepend=-1))
            greatest = np.flatnonzero(value == np.repeat(np.maximum.reduceat(value, begin), np.diff(np.append(begin, len(of)))))
            split[of[greatest]] = (self.keys[top[greatest]] & LOW) // BLOCK
        return sums(of, value, len(query)), split

    def score(self, queries: Queries, query: np.ndarray, block: np.ndarray, best: Best) -> None:
        """Score every document of a block for each query."""
        of, a, b = self.postings(queries, query, block, block + 1)
        term, place = expand(b - a)
        posting = a[term] + place
        total = sums(of[term] * BLOCK + (self.keys[posting] & LOW) % BLOCK, self.value[posting], len(query) * BLOCK)
        some = np.flatnonzero(total)
        best.add(query[some // BLOCK], total[some], self.ids[block[some // BLOCK] * BLOCK + some % BLOCK])

    def search(self, queries: Queries, best: Best) -> None:
        query = np.arange(len(queries.ids))
        low, high = np.zeros(len(query), np.int64), np.full(len(query), self.blocks)
        bound, split = self.bound(queries, query, low, high)
        while True:
            hopeful = (bound > 0) & best.admits(query, bound, self.ids[low * BLOCK])
            query, low, high, bound, split = (x[hopeful] for x in (query, low, high, bound, split))
            if not len(query):
                return
            order = np.lexsort((low, -bound, query))
            query, low, high, bound, split = (x[order] for x in (query, low, high, bound, split))
            now = np.arange(len(query)) - np.searchsorted(query, query) < OPENED_AT_ONCE
            q, c = query[now], split[now]
            self.score(queries, q, c, best)
            halves = np.append(q, q), np.append(low[now], c + 1), np.append(c, high[now])
            some = halves[1] < halves[2]
            halves = tuple(x[some] for x in halves)
            query, low, high, bound, split = (np.append(old[~now], new) for old, new in zip(
                (query, low, high, bound, split), (*halves, *self.bound(queries, *halves)), strict=True))


def segments(batch: pa.RecordBatch, queries: Queries) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, lengths, and document and place of each query term, for pieces of a batch. Documents come by ascending id."""
    for part, data, offsets in words.pieces(batch["text"], SEGMENT_BYTES):
        w = words.split(data, offsets, words.NOT_TERM)
        h = w.hashes()
        at = np.minimum(np.searchsorted(queries.terms, h), len(queries.terms) - 1)
        known = queries.terms[at] == h
        ids = batch["id"].slice(part.start, part.stop - part.start).to_numpy(zero_copy_only=False)
        order = np.argsort(ids, kind="stable")
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        yield ids[order], np.diff(w.first)[order], number[w.text[known]], at[known]


def statistics(docs: DataFrame, queries: Queries) -> Corpus:
    """Counts over all documents, added up in Spark; the driver gets one row for each query term."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, totals = np.zeros(len(shared.value.terms), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for _, lengths, doc, place in segments(batch, shared.value):
                holders += np.bincount(np.unique(place << 32 | doc) >> 32, minlength=len(holders))
                totals += (lengths > 0).sum(), lengths.sum()
        place = np.append(np.flatnonzero(holders), [-1, -2])
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(np.append(holders[holders > 0], totals))], names=["place", "n"])

    found = {r.place: r.n for r in docs.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()}
    n = found.get(-1, 0)
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * found.get(place, 0) + 1))) for place in range(len(queries.terms))]
    shared.unpersist()
    return Corpus(n, found.get(-2, 0), np.array(weights, np.int64))


def query_blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """(id, text) of the queries, ``QUERY_BYTES`` of text at a time."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        if block and size + len(row.text) > QUERY_BYTES:
            yield block
            block, size = [], 0
        block.append((row.id, row.text))
        size += len(row.text)
    if block:
        yield block


def rank_documents(docs: DataFrame, queries: DataFrame, limit: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``limit`` highest-scoring documents of each query: its id, rank from 1, document id and score (above 0).

    Terms are runs of ASCII letters and digits and of all other characters beyond
    ASCII, A-Z in lower case. A query's terms count once each. Equal scores go by
    ascending document id. Null and empty texts have no terms. A document
    without an id counts in the statistics but isn't returned; repeated rows are
    documents of their own. Query rows with one id, or with none, are one query.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = queries.groupBy(F.col(query_id_col).alias("id")).agg(F.array_join(F.sort_array(F.collect_list(F.col(query_text_col).cast("string"))), "\n").alias("text"))
    kind = asked.schema["id"].dataType.simpleString()
    answers = []
    for block in query_blocks(asked):
        wanted = Queries.of(block)
        if not len(wanted.terms):
            continue
        shared = spark.sparkContext.broadcast((wanted, statistics(rows.select(F.coalesce("id", F.lit(0)).alias("id"), "text"), wanted)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            wanted, corpus = shared.value
            best = Best(len(wanted.ids), limit)
            for batch in batches:
                for part in segments(batch, wanted):
                    if len(part[2]):
                        Segment(*part, corpus).search(wanted, best)
            query, score, doc = best.rows
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(doc), pa.array(score)], names=["query", "id", "score"])

        found = rows.where(F.col("id").isNotNull()).mapInArrow(search, "query long, id long, score long")
        best_first = F.desc("score"), F.col("id")
        # in two steps, so that no task gets what every task found for a query
        for group in (["query", F.pmod(F.xxhash64("id"), F.lit(64))], ["query"]):
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best_first))).where(F.col("rank") <= limit)
        names = spark.createDataFrame([(n, i) for n, i in enumerate(wanted.ids)], f"query long, name {kind}")
        answers.append(kept(found.join(names, "query").select(F.col("name").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")))
    if not answers:
        return spark.createDataFrame([], f"`{query_id_col}` {kind}, rank int, `{id_col}` long, score long")
    result = answers[0]
    for answer in answers[1:]:
        result = result.unionByName(answer)
    return result
