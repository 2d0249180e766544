"""URL filter lists: which allow or block rule decides each URL.

Every URL is expanded into the expressions that could name it: each suffix of
its host joined with each prefix of its path. Expressions and rules meet in an
equi-join on the first characters of their SHA-256 digests; the full digests
then confirm the match, and the longest matching rule decides. The short key
keeps the shuffled rows small; the digest check makes the result exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import literal_table, lower_ascii

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
PREFIX_HEX_DIGITS = 8


def url_host(url: Column) -> Column:
    """The lower-cased text between ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://``."""
    return lower_ascii(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """The text after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    return literal_table(spark, "rule_host string,rule_path string,rule_verdict string", rules)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default_verdict: str = "allow") -> DataFrame:
    """One row per row of ``pages``: id, host, path, the deciding rule and its verdict.

    ``rules`` has rule_host, rule_path (from its ``/`` on) and rule_verdict. A
    rule fits its host and all subdomains, if the path starts with the rule's.
    The longest rule wins; of equally long ones the longer host, then ``block``.
    URLs without a rule get ``default_verdict`` and a null rule. A null URL, or
    one without ``://``, has an empty host and path and so no rule. Repeated
    rows stay; other columns of ``pages`` are ignored. Rules with a null part
    match nothing.
    """
    pages = pages.select(F.col(id_col).alias(id_col), url_host(F.col(url_col)).alias("host"),
                         url_path(F.col(url_col)).alias("path"))
    rules = rules.dropna().withColumn("rule_digest", _digest(F.col("rule_host"), F.col("rule_path"))).withColumn(
        "key", F.left("rule_digest", F.lit(PREFIX_HEX_DIGITS)))
    # distinct lengths of rule paths: no more numbers than the longest path has characters
    lengths = sorted(row[0] for row in rules.select(F.length("rule_path")).distinct().collect())
    wanted = F.array(*map(F.lit, lengths)).cast("array<int>")

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(F.filter(wanted, lambda n: n <= F.length("path")), lambda n: F.substring("path", F.lit(1), n))
    distinct = pages.select("host", "path").where(F.col("host") != "").distinct()
    expressions = (distinct.select("host", "path", F.explode(suffixes).alias("suffix"))
                   .select("host", "path", "suffix", F.explode(prefixes).alias("prefix"))
                   .select("host", "path", _digest(F.col("suffix"), F.col("prefix")).alias("digest"))
                   .withColumn("key", F.left("digest", F.lit(PREFIX_HEX_DIGITS))))
    rank = F.struct((F.length("rule_host") + F.length("rule_path")).alias("length"), F.length("rule_host").alias("host_length"),
                    F.col("rule_verdict").alias("verdict"), F.concat("rule_host", "rule_path").alias("rule"))
    decided = (expressions.join(rules, "key").where(F.col("digest") == F.col("rule_digest"))
               .groupBy("host", "path").agg(F.max(rank).alias("best")))
    return pages.join(decided, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default_verdict)).alias("verdict"))
