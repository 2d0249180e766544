import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from tidepool.llm import context_mixing, words


def tokens_of(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "\n"]


def made_up(n):
    rng = random.Random(9)
    part = lambda: rng.choice(["ka", "ti", "lo", "mer", "an", "ü"])
    for i in range(n):
        yield " ".join("the" if rng.random() < 0.3 else "".join(part() for _ in range(rng.choice([1, 2, 4]))) for _ in range(rng.choice([0, 5, 60])))
    yield from ["Same " * 900, None, "", "The the\tTHE\n", "x" * 70000, "a\x00b ß"]


def test_counts_and_base_score_equal_a_plain_count(spark):
    rows = [(i, t, 0) for i, t in enumerate(made_up(150))]
    rows += [rows[4], (None, "the end", 0)]
    held = [zlib.crc32(("" if i is None else str(i)).encode()) % 7 == 2 for i, *_ in rows]
    counts = Counter(t for (_, text, _), h in zip(rows, held, strict=True) if not h for t in tokens_of(text))
    n = sum(counts.values())
    expected = {}
    for (i, text, _), h in zip(rows, held, strict=True):
        own = tokens_of(text)
        expected[i] = (h, len(own), sum(counts[t] > 0 for t in own), n, sum(math.log10((counts[t] + 1) / (n + len(counts) + 1)) for t in own))
    found = context_mixing.score_documents(spark.createDataFrame(rows, "doc_id long, text string, score int")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r)[1:5] == expected[r.doc_id][:4]
        assert math.isclose(r.base_score, expected[r.doc_id][4], rel_tol=1e-9) and r.score < 0
    new = [r for r in found if r.held_out]
    assert sum(r.score for r in new) > sum(r.base_score for r in new) - 0.5 * sum(r.n_tokens - r.n_known for r in new) * 10


def test_spelling_probabilities_add_up_to_at_most_one():
    """All words of one letter, and all others by what their first letter leaves."""
    counts = np.random.default_rng(1).integers(0, 50, (len(context_mixing.ORDERS), 1 << context_mixing.SLOT_BITS, 2))
    letters = [b for b in range(256) if b != context_mixing.END]
    one = np.array([x for b in letters for x in (b, context_mixing.END)], np.uint8)
    score = context_mixing.Mixer(counts).spell(one, np.zeros(len(letters)))
    assert 0 < (10 ** score).sum() <= 1


def test_a_frequent_word_is_sent_once_a_piece():
    text = np.frombuffer(b"the " * 50_000 + b"end of the text", np.uint8)
    w = words.split(text, np.array([0, len(text)]), words.SPACE)
    places, asked = context_mixing.questions(w, w.hashes(), np.array([True]), 16)
    assert b"".join(sorted(bytes(x) + b"\n" for _, spelling, _ in asked for x in bytes(spelling).split())) == b"end\nof\ntext\nthe\n"
    assert sorted(n for _, _, trained in asked for n in trained) == [1, 1, 1, 50_001]
    spelled = [x for _, spelling, _ in asked for x in bytes(spelling).split()]
    assert [spelled[i] for i in places[-4:]] == [b"end", b"of", b"the", b"text"]


def test_empty_table(spark):
    assert context_mixing.score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_words_in_their_usual_order_are_likelier(spark):
    rng = random.Random(4)
    names = [f"w{i}" for i in range(40)]
    follow = lambda start, n: " ".join(names[(start + 7 * i) % 40] for i in range(n))
    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 7 == 2][:20]
    rows = [(i, follow(rng.randrange(40), 30 + i % 9)) for i in range(400) if i not in held]
    usual = {i: follow(i, 35) for i in held}
    mixed = {i + 1000: " ".join(rng.sample(text.split(), 35)) for i, text in usual.items() if zlib.crc32(str(i + 1000).encode()) % 7 == 2}
    pairs = [(i - 1000, i) for i in mixed]
    found = {r.doc_id: r for r in context_mixing.score_documents(
        spark.createDataFrame([*rows, *usual.items(), *mixed.items()], "doc_id long, text string")).collect()}
    assert pairs and all(found[i].held_out and found[j].held_out for i, j in pairs)
    assert all(math.isclose(found[i].base_score, found[j].base_score) for i, j in pairs)
    assert all(found[i].score > found[j].score + 5 for i, j in pairs)
