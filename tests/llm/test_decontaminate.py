import random
import re
from hashlib import sha256

from tidepool.llm import decontaminate


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items):
    w = words_of(text)
    hit, holders = set(), set()
    for item, passage in items:
        p = words_of(passage)
        for window in {tuple(p[i:i + 10]) for i in range(max(1, len(p) - 9))} - {()}:
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    holders.add(str(item))
    return len(w), len(hit), len(holders), sha256(",".join(sorted(holders)).encode()).hexdigest(), bool(hit)


def test_hits_equal_a_plain_search(spark):
    rng = random.Random(1)
    speak = lambda n: " ".join(rng.choices(["a", "B", "c", "ünd", "Z9"], k=n))
    passages = [speak(n) for n in (9, 10, 11, 25, 3, 40)] + ["the one same word " * 9, "", None, "...", "a a a"]
    items = [(i * 7, p) for i, p in enumerate(passages)] + [(0, passages[0]), (100, passages[3])]
    texts = [speak(rng.choice([0, 5, 60, 300])) + rng.choice([" ", "-", ""]) + (rng.choice(passages) or "") + "\n" + speak(8) for _ in range(60)]
    texts += [None, "", " . ", "a " * 30000, passages[5].upper(), " ".join(passages[5].split()[:9])]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x"), (None, texts[1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(((i, *by_hand(t, items)) for i, t, _ in rows), key=str)
    for block_bytes in (1_000_000, 60):
        found = decontaminate.find_benchmark_text(docs, tests, block_bytes=block_bytes).collect()
        assert sorted((tuple(r)[:6] for r in found), key=str) == expected


def test_near_passages_are_reported_apart(spark):
    passage = "one two three four five six seven eight nine ten".split()
    replaced = [" ".join("x" if i in gone else w for i, w in enumerate(passage)) for gone in ([0, 9], [1, 2], [1, 2, 3])]
    docs = spark.createDataFrame(list(enumerate(replaced)), "doc_id long, text string")
    tests = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    found = decontaminate.find_benchmark_text(docs, tests).orderBy("doc_id").collect()
    assert [(r.n_near, r.contaminated) for r in found] == [(1, False), (1, False), (0, False)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    tests = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert decontaminate.find_benchmark_text(docs.limit(0), tests).count() == 0
    assert decontaminate.find_benchmark_text(docs, tests.limit(0)).collect()[0].n_hit == 0
