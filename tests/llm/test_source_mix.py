import random
from collections import defaultdict
from fractions import Fraction

from tidepool.llm import source_mix


def targets_by_hand(sizes, weights=(1, 2, 3)):
    """Share by weight; while a source is above three times its size, fix it there and share the rest again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, target = Fraction(sum(sizes.values())), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 3 * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        target |= {s: Fraction(3 * sizes[s]) for s in over}
        left -= sum(3 * sizes[s] for s in over)
        free -= over
    return target


def test_taken_words_follow_the_targets(spark):
    rng = random.Random(5)
    sources = ["a", "b", "é", "z", None, "tiny", "Z"]
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 30, 200, 900])), rng.choices(sources, [30, 5, 5, 3, 5, 1, 2])[0], 1) for i in range(600)]
    rows += [(None, None, "a", 2), (7, rows[7][1], rows[7][2], 1), (1000, "\t one\x0btwo\u00a0x ", "only", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    options = {"shard_documents": 40, "block_words": 8}
    found = source_mix.mix_sources(docs, **options).collect()
    assert sorted(map(str, found)) == sorted(map(str, source_mix.mix_sources(docs.repartition(3), **options).collect()))
    source_of = {i: s for i, _, s, _ in rows}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        source = "a" if r.doc_id is None else source_of[r.doc_id]
        sizes[source] += r["size"]
        taken[source] += r.taken
        target[source] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    assert len(found) == len(rows) and sizes["only"] == 2
    expected = targets_by_hand(sizes)
    for source, value in expected.items():
        assert abs(target[source] - value) < 1e-6 * max(1, value)
        shards = 1 + sum(s == source for s in source_of.values()) // 40
        assert abs(taken[source] - value) <= 8 * (shards + 2), source


def test_apportionment_gives_the_highest_quotients(spark):
    rng = random.Random(3)
    votes = [("g", i, rng.choice([0, 1, 50, 3000, 3001]), 97) for i in range(40)] + [("h", 1, 5, 3), ("none", 1, 0, 0)]
    table = spark.createDataFrame(votes, "region string, party int, votes long, seats long")
    found = {(r.region, r.party): r.won for r in source_mix.apportion(table, ["region"], ["party"], "votes", "seats", "won").collect()}
    quotients = sorted((-Fraction(v, 2 * s + 1), p) for g, p, v, _ in votes if g == "g" for s in range(97) if v)[:97]
    assert all(found["g", i] == sum(p == i for _, p in quotients) for i in range(40))
    assert found["h", 1] == 3 and found["none", 1] == 0


def test_empty_table_and_texts(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "a")], "doc_id long, text string, source string")
    assert source_mix.mix_sources(docs.limit(0)).count() == 0
    assert [(r["size"], r.taken, r.target) for r in source_mix.mix_sources(docs).collect()] == [(0, 0, 0.0)] * 2
