from tidepool.llm import url_filter

URLS = [
    "https://www.example.org/es/a?x=1", "http://EXAMPLE.org/en/12", "http://example.org/en/2", "x://a.com/fr/", "x://a.com/de/1#t",
    "x://notexample.org/es/", "x://org", "x://org/", "no scheme", None, "", "a://b://c.com/de/", "x://com/de", "x://ß.Com/DE/",
    "line\nbreak://a.com/de/x\ny?z", "x://a.com:80/de/", "x://a..org/p", "x://a.com/de/1#t",
]


def by_hand(url, rules):
    rest = url.partition("://")[2] if url and "://" in url else ""
    cut = min([len(rest), *(rest.index(c) for c in "/?#" if c in rest)])
    host, path = rest[:cut], rest[cut:]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    path = path[:min([len(path), *(path.index(c) for c in "?#" if c in path)])]
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_verdicts_equal_checking_every_rule(spark):
    rows = [(i, url, "extra") for i, url in enumerate(URLS)] + [(0, URLS[0], "extra"), (None, URLS[1], None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    found = url_filter.judge_urls(pages, url_filter.rule_table(spark)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(((i, *by_hand(url, url_filter.RULES)) for i, url, _ in rows), key=str)


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "x://a.org/")], "page_id long, url string")
    assert url_filter.judge_urls(pages.limit(0), url_filter.rule_table(spark)).count() == 0
    none = spark.createDataFrame([], "rule_host string, rule_path string, rule_verdict string")
    assert url_filter.judge_urls(pages, none).collect()[0].verdict == "allow"
