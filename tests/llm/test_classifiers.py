"""Texts and labels are made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from tidepool.llm import quality, toxicity


def test_held_out_labels_and_odd_rows(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(400):
        text, poor, toxic = rng.choices([f"word{n}" for n in range(300)], k=60), i % 4 == 0, i % 5 == 1
        text = [w + "***" for w in text] if poor else text
        rows.append((i, " ".join(text + ["zorgle", "blarfo"] * toxic), "x"))
        labels.append((i, int(not poor), int(toxic)))
    docs = spark.createDataFrame(rows + [(900, None, "x"), (None, "", "x"), rows[0]], "doc_id long, text string, score string")
    marks = spark.createDataFrame(labels + [(None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    for found, truth in ((quality.rate_quality(docs, quality.train_quality(docs, marks)), 1),
                         (toxicity.rate_toxicity(docs, toxicity.train_toxicity(docs, marks)), 2)):
        found = found.collect()
        assert len(found) == 403 and all(0 <= r.score <= 1 for r in found)
        new = [r for r in found if r.held_out and r.doc_id is not None and r.doc_id < 400]
        assert sum(r.predicted == labels[r.doc_id][truth] for r in new) >= 0.95 * len(new) > 0


def test_leaving_out_nodes_that_follow_their_parent_changes_no_score(spark):
    rng = random.Random(8)
    rows = [(i, " ".join([f"w{rng.randrange(3000)}{rng.choice('abc')}" for _ in range(20)] + ["zorgleblarf"] * (i % 5 == 0)), i % 5 == 0) for i in range(300)]
    sample = spark.createDataFrame(rows, "doc_id long, text string, label boolean").selectExpr("text", "cast(label as int) as label")
    nodes = toxicity.count_nodes(sample)
    some, share = toxicity.telling_nodes(nodes, 4.0)
    everything = nodes.toPandas()
    assert 0 < len(some) < len(everything)
    texts = pa.array([text for _, text, _ in rows])
    whole, pruned = (toxicity.contrast(n, share, 4.0).texts(texts) for n in (everything, some))
    assert np.allclose(whole, pruned, atol=1e-12)


def test_empty_tables(spark):
    docs, marks = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.rate_toxicity(docs.limit(0), toxicity.train_toxicity(docs, marks)).count() == 0
    assert [0 <= r.score <= 1 for r in toxicity.rate_toxicity(docs, toxicity.train_toxicity(docs.limit(0), marks)).collect()] == [True]
