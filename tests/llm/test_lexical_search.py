import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tidepool.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def by_hand(docs, items, limit=50):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    for item, text in items:
        scores = []
        for doc, c in counted:
            m = 50 + 50 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:limit], 1))


def texts(n, seed=5):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["Émile", "ZÜRICH", "a-b", "x_y", "İstanbul", "漢字"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    return [" ".join(rng.choices(vocabulary, weights, k=rng.choice([1, 5, 30, 200]))) for _ in range(n)]


def test_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 10_000)  # several passes
    docs = list(enumerate(texts(700))) + [(2000 + i, "w7 w8 w9 W7") for i in range(120)]
    docs += [(None, "w1 w2"), (3000, None), (3001, ""), (3002, "..."), (5, "w1 w250"), (3003, "w3 " * 40_000)]
    items = list(enumerate(texts(25, 6))) + [(30, "w7 w9"), (31, None), (32, "unheard"), (33, "w1"), (None, "w2 w3")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    found = lexical_search.rank_documents(table, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(by_hand(docs, items), key=str)


def test_narrow_ranges_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK", 1)
    monkeypatch.setattr(lexical_search, "OPENED_AT_ONCE", 1)
    docs, items = list(enumerate(texts(150, 8))), list(enumerate(texts(8, 9)))
    queries = lexical_search.Queries.of(items)
    batch = pa.RecordBatch.from_pydict({"id": [i for i, _ in docs], "text": [t for _, t in docs]})
    (part,) = lexical_search.segments(batch, queries)
    corpus = lexical_search.Corpus(150, int(part[1].sum()), 100 + queries.places.max() - np.arange(len(queries.terms)))
    best = lexical_search.Best(len(items), 3)
    lexical_search.Segment(*part, corpus).search(queries, best)
    everything = lexical_search.Best(len(items), 3)
    lexical_search.Segment(*part, corpus).score(queries, np.repeat(np.arange(8), 150), np.tile(np.arange(150), 8), everything)
    assert best.rows.tolist() == everything.rows.tolist()
    table = spark.createDataFrame(docs, "doc_id long, text string")
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert lexical_search.rank_documents(table.limit(0), asked).count() == 0
    assert lexical_search.rank_documents(table, asked.limit(0)).count() == 0
