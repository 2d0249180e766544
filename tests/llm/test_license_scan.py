import re

import pytest

from tidepool.llm import license_scan

NOTICE = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
TEXTS = [
    "Released under the MIT License.", "mit licenses; MIT  license, Mit-License MIT\u00a0License", "GNU General Public License general public",
    "public license general public license", "ok Apache\nLicense é apache license\x00x", NOTICE,
    "intro words " + NOTICE.replace("hereby ", "").replace("any", "any other"), "Licensed under CC BY-NC 4.0.", "", None, "mit", "MIT license " * 3000,
]
BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def by_hand(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in BASE.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_names_equal_a_plain_search_and_notices_add_labels(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(0, TEXTS[0], "x"), (0, TEXTS[0], "x"), (None, TEXTS[0], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    found = license_scan.scan_licenses(docs, license_scan.template_pairs(spark)).collect()
    assert sorted((tuple(r)[:6] for r in found), key=str) == sorted(((i, *by_hand(text)) for i, text, _ in rows), key=str)
    labels = {r.doc_id: r.labels for r in found}
    assert labels[5] == labels[6] == "mit" and labels[7] == "cc-by-nc" and labels[9] == ""
    assert all(0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in found)


def test_empty_table_and_short_template(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert license_scan.scan_licenses(docs, license_scan.template_pairs(spark)).count() == 0
    with pytest.raises(ValueError):
        license_scan.template_pairs(spark, [("x", "word")], [])
