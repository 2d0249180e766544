import math
import random

import pytest

from tidepool.llm import hard_negatives


def by_hand(rows):
    sound = {}
    for i, v, label in rows:
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v):
            row = label, [math.floor(256 * x) for x in v]
            sound[i] = min(row, sound.get(i, row))
    for a, (label, vector) in sound.items():
        if a % 100:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in sound.items() if i != a)
        for positive, p, _ in [s for s in scored if s[2] == label][:5]:
            window = [(n, i) for n, i, other in scored if other != label and 30 * -positive <= 100 * -n <= 90 * -positive]
            yield from ((a, p, rank, i, -positive, -n) for rank, (n, i) in enumerate(window[:10], 1))


def vectors(n, width=6):
    rng = random.Random(4)
    centres = [[rng.gauss(0, 0.4) for _ in range(width)] for _ in range(7)]
    rows = [(i, [c + rng.gauss(0, 0.3) for c in rng.choice(centres)], rng.randrange(4)) for i in range(n)]
    rows += [(n + i, rows[100][1], rng.randrange(4)) for i in range(60)]  # ties
    return rows + [(5000, None, 1), (5100, [], 1), (5200, [math.nan] * width, 1), (5300, [None] * width, 1), (5400, [1.0] * width, None),
                   (None, [1.0] * width, 2), (5500, [0.0] * width, 2), (5600, [-x for x in rows[3][1]], 0), (5700, rows[3][1], 9), rows[200],
                   (300, [0.5] * width, 0)]


@pytest.mark.parametrize("parts, depth", [(12, 32), (2, 3)])
def test_equals_scoring_every_row(spark, monkeypatch, parts, depth):
    monkeypatch.setattr(hard_negatives, "LEAST_PARTS", parts)
    monkeypatch.setattr(hard_negatives, "FIRST_DEPTH", depth)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 4)
    rows = vectors(1200)
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, part string")
    found = hard_negatives.mine_hard_negatives(table)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == sorted(by_hand(rows))


def test_the_walk_ends_early_and_small_tables(spark):
    rng = random.Random(1)
    part = hard_negatives.Part.of(*(hard_negatives.np.array(x) for x in (
        range(5000), [0] * 5000, [[rng.randrange(-900, 900), rng.randrange(-5, 5)] for _ in range(5000)])))
    met = []
    for rows, scores, threshold in part.walk(hard_negatives.np.array([50, -2])):
        met.extend(scores.tolist())
        if threshold is None or threshold < sorted(met)[-10]:
            break
    assert len(met) < 1000
    table = spark.createDataFrame(vectors(300), "vec_id long, embedding array<double>, label int")
    assert hard_negatives.mine_hard_negatives(table.limit(0)).count() == 0
    assert hard_negatives.mine_hard_negatives(table.where("vec_id = 100")).count() == 0
