"""All credentials here are made up for the tests."""

import hashlib
import re

from tidepool.llm import secret_scan

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
BARE = "sk-Made0Up1For2Tests"
TEXTS = [
    "PassWord = 'abcdefgh' token=secret:abcdefgh12 secret=short api_key:\"k/+=_.-9\" é😀 APIKEY==longvalue1", "x AKIAABCDEFGHIJKL AKIASHORT AKIA",
    "0123456789abcdef0123456789abcdef token=0123456789abcdef0123456789abcdef01", "", None, f"seen {BARE} alone", "copied ABCdef123456789xyz here",
    "copied ABCdef123456789xyz there", "password=" * 400, "a" * 70000 + " token: abcdefghij", "\x00password=abcdefgh\n",
]


def by_hand(text):
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    listed = ",".join(f"{('assign', 'access', 'hex')[kind]}:{a}:{b}" for a, kind, b in sorted(spans))
    return *(sum(s[1] == kind for s in spans) for kind in range(3)), listed


def test_base_spans_equal_a_plain_search(spark):
    rows = [(i, text, f"s{i}", 0) for i, text in enumerate(TEXTS)] + [(0, TEXTS[0], "s0", 0), (None, TEXTS[1], None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, start int")
    found = secret_scan.find_secrets(docs).collect()
    expected = [(i, *by_hand(text)) for i, text, *_ in rows]
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(
        ((*row[:4], hashlib.sha256(row[4].encode()).hexdigest()) for row in expected), key=str)
    spans = {r.doc_id: r.spans for r in found}
    assert all(set(filter(None, row[4].split(","))) <= set(spans[row[0]].split(",")) for row in expected)
    assert spans[5] == f"bare:5:{5 + len(BARE)}"
    assert spans[6] == spans[7] == "", "a bare value made of sequences is an example"


def test_widely_copied_values_are_examples(spark):
    rows = [(i, "token=examplevalue", f"s{i % 3}") for i in range(9)] + [(9, "token=onlymyvalue", "s1"), (10, "token=onlymyvalue", "s1")]
    found = {r.doc_id: (r.n_live, r.n_examples) for r in secret_scan.find_secrets(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[0] == (0, 1) and found[9] == found[10] == (1, 0)


def test_repositories_and_owners_decide_together(spark):
    hot, few = "q7Zt2LmX9vB4kR1s", "Hd83kQz0pW5nYt6a"
    rows = [(i, f"{hot} in one source", "hot") for i in range(40)] + [(50, f"{few} here", "a"), (51, f"{few} there", "b")]
    found = {r.doc_id: (r.spans, r.n_live) for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[0] == ("", 0), "forty copies in one source are an example"
    assert found[50] == found[51] == ("bare:0:16", 1), "two documents of different sources still share a live value"


def test_paths_dates_and_names_are_no_credentials(spark):
    plain = ["see www.example.com/2021/05/12/some-long-story", "report-2021-05-12-final", "wiki/The_Quick_Brown_Fox_2019", "IMG20210512_143022.jpg"]
    keys = ["q7Zt2LmX9vB4kR1s", "9f3a71c04be2d85a", "hooks/T024-x/a8Kd93hQz71LpW0e"]
    rows = list(enumerate(plain + keys))
    found = {r.doc_id: r.spans for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'s' AS source")).collect()}
    assert found == {i: "" if text in plain else f"bare:0:{len(text)}" for i, text in rows}


def test_empty_table(spark):
    assert secret_scan.find_secrets(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
