"""License scan: find license names and notices in documents by diagonal voting.

Templates (license names and the notices that carry them) and documents are cut
into rolling pairs of words. Each document pair that equals a template pair
votes for the diagonal ``document position - template position``. A name needs
every one of its pairs on one diagonal. A notice may have been edited: words
put in or left out move the votes to a neighbouring diagonal, so diagonals at
most ``slack`` apart are merged before the share of the notice found is judged.
Pairs are joined on their hash and confirmed by their words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.common import TERM, literal_table, lower_ascii

#: License names: every place where the words stand in a row counts.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]
#: Short notices by which a license is commonly given.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0"),
]


def word_pairs(words):
    """Every two words in a row, as one text each; empty below two words."""
    firsts = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.transform(firsts, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1)))


def template_pairs(spark, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """One row per word pair of each template: template, label, whole (a name), pairs, at, pair, pair_hash."""
    rows = [(n, label, n < len(phrases), text) for n, (label, text) in enumerate([*phrases, *notices])]
    if short := [text for *_, text in rows if len(text.split()) < 2]:
        raise ValueError(f"templates need two words at least: {short}")
    table = literal_table(spark, "template int,label string,whole boolean,notice string", rows)
    pairs = word_pairs(F.split("notice", " "))
    return (table.select("template", "label", "whole", F.size(pairs).alias("pairs"), F.posexplode(pairs).alias("at", "pair"))
            .withColumn("pair_hash", F.xxhash64("pair")))


def scan_licenses(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  slack: int = 3, min_share: float = 0.7) -> DataFrame:
    """One row per row of ``docs``: id, n_words, n_base, first_word, last_word, base_labels, labels, score, spans.

    ``n_base`` counts the places of license names, ``first_word`` and
    ``last_word`` are the smallest and largest start among them (null without
    any), ``base_labels`` their labels and ``labels`` also those of notices of
    which at least ``min_share`` is found. ``score`` is the largest share of any
    template found, ``spans`` lists label, start and end word of what counts.
    Null texts are empty: no words, no labels (empty strings), score 0.
    Repeated rows stay; other columns of ``docs`` are ignored.
    """
    text = lower_ascii(F.col(text_col))
    words = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"),
                        F.regexp_extract_all(text, F.lit(TERM), F.lit(0)).alias("words"))
    # the row at position -1 stands for the document itself, so that none is lost in the join
    itself = F.array(F.lit(""))
    pairs = (words.select("id", "digest", F.size("words").alias("n_words"),
                          F.posexplode(F.concat(itself, word_pairs(F.col("words")))).alias("place", "pair"))
             .withColumn("place", F.col("place") - 1).withColumn("pair_hash", F.xxhash64("pair")))
    votes = (pairs.join(templates, ["pair_hash", "pair"], "left")
             .where(F.col("template").isNotNull() | (F.col("place") == -1)))

    document = ["id", "digest", "n_words"]
    template = ["template", "label", "whole", "pairs"]
    # a document that stands in the table n times votes n times; counting each template position once undoes that
    diagonals = (votes.withColumn("diagonal", F.when(F.col("template").isNotNull(), F.col("place") - F.col("at")))
                 .groupBy(*document, *template, "diagonal")
                 .agg(F.collect_set("at").alias("found"), F.count(F.lit(1)).alias("copies"),
                      F.min("place").alias("start"), (F.max("place") + 2).alias("end")))
    in_order = Window.partitionBy(*document, *template).orderBy("diagonal")
    apart = F.col("whole") | (F.col("diagonal") - F.lag("diagonal").over(in_order) > slack)
    merged = (diagonals.withColumn("run", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(in_order))
              .groupBy(*document, *template, "run")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found"), F.max("copies").alias("copies"),
                   F.min("start").alias("start"), F.max("end").alias("end"))
              .withColumn("share", F.when(F.col("template").isNotNull(), F.col("found") / F.col("pairs")).otherwise(0.0)))
    named = F.col("whole") & (F.col("share") == 1)
    counts = named | (~F.col("whole") & (F.col("share") >= min_share))
    label_list = lambda condition: F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")
    return (merged.groupBy(*document).agg(
                F.count(F.when(named, 1)).alias("n_base"),
                F.min(F.when(named, F.col("start"))).cast("long").alias("first_word"),
                F.max(F.when(named, F.col("start"))).cast("long").alias("last_word"),
                label_list(named).alias("base_labels"), label_list(counts).alias("labels"),
                F.max("share").alias("score"),
                F.sort_array(F.collect_set(F.when(counts, F.struct("start", "end", "label")))).alias("spans"),
                F.max(F.when(F.col("template").isNull(), F.col("copies"))).alias("copies"))
            .select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .select(F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word", "last_word",
                    "base_labels", "labels", "score", "spans"))
