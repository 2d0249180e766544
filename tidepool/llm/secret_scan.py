"""Secret scan: credentials in documents, told apart from widely copied examples by who owns them.

Patterns find credential assignments, access keys and long hexadecimal strings;
a wider pattern finds any long run in which letters and digits change as in a
random value, not as in a path, a date or words with hyphens. The value of
each find is hashed, and the corpus-wide numbers of distinct repositories and
owners that hold it separate an example that is copied far and wide from a value
that only a few have and that may well be live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import kept

#: Kind, pattern, group that holds the value, least characters of the value.
BASE_KINDS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
#: Values without a tell-tale word: letters and at least three digits, 16 characters or more.
BARE_KIND = ("bare", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{16,}", 0, 16)
#: Parts of a run, between other characters, that are a word, a number or short: what paths, dates and names are made of.
PLAIN_PART = r"(?<![A-Za-z0-9])(?:[A-Za-z]+|[0-9]+|[A-Za-z0-9]{1,5})(?![A-Za-z0-9])"
#: Between small letters, capitals and digits.
CHANGE = r"(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])"
SPAN = "array<struct<start:int,rank:int,end:int,value:string>>"


def pattern_spans(text: Column, rank: int, pattern: str, group: int, least: int) -> Column:
    """Start, end (in characters, exclusive) and value of each non-overlapping match whose value is long enough.

    The pieces between matches and the matches themselves alternate, so the
    running sum of their lengths gives every position.
    """
    matches = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                           F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    nothing = F.array().cast(SPAN)
    begin = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(piece["value"]) >= least, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(matches, begin, step)["spans"]).otherwise(nothing)


def looks_random(value: Column, least_changes: int = 4) -> Column:
    """Whether a value has a letter, three digits, and ``least_changes`` between kinds of characters outside its plain parts.

    Of random values of 16 characters about one in 25 has fewer changes if it
    has no small letters or no capitals; of longer or mixed ones hardly any has.
    """
    changes = F.regexp_count(F.regexp_replace(value, PLAIN_PART, ""), F.lit(CHANGE))
    return (F.regexp_count(value, F.lit("[0-9]")) >= 3) & value.rlike("[A-Za-z]") & (changes >= least_changes)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id",
                 owner_col: str = "source", max_spread: int = 16) -> DataFrame:
    """One row per row of ``docs``: id, n_assign, n_access, n_hex, base_sha256, spans, n_live, n_examples.

    ``spans`` joins ``kind:start:end`` by start, then kind. Spans of the three
    base kinds always stay. A bare value that overlaps none of them is added if
    it looks random and is live. A value is live while the number of its
    repositories times that of its owners is at most ``max_spread``: one owner
    may use it in many places, and a text may have been copied once or twice.
    ``n_live`` counts the spans with such values, ``n_examples`` the others.
    ``base_sha256`` is the digest of the base spans' list. A null text is empty; a null owner or
    repository counts as one of its own. Repeated rows stay, and count as one
    repository. Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = F.concat(*(pattern_spans(text, rank, *kind[1:]) for rank, kind in enumerate(BASE_KINDS)))
    bare = pattern_spans(text, len(BASE_KINDS), *BARE_KIND[1:])
    found = docs.select(F.col(id_col).alias("id"), F.col(repository_col).alias("repository"), F.col(owner_col).alias("owner"),
                        F.xxhash64(text_col).alias("digest"), base.alias("base"), bare.alias("bare"))
    free = F.filter("bare", lambda s: looks_random(s["value"]) & ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    # the span of rank -1 stands for the document itself, so that one without secrets keeps its row
    itself = F.array(F.struct(F.lit(0).alias("start"), F.lit(-1).alias("rank"), F.lit(0).alias("end"), F.lit(None).cast("string").alias("value")))
    spans = kept(found.select("id", "repository", "owner", "digest", F.explode(F.concat(itself.cast(SPAN), "base", free)).alias("span"))
                 .select("id", "repository", "owner", "digest", "span.start", "span.rank", "span.end",
                         F.sha2("span.value", 256).alias("value_hash")))

    owners = (spans.where(F.col("value_hash").isNotNull()).groupBy("value_hash", "owner", "repository").agg(F.lit(1).alias("one"))
              .groupBy("value_hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
              .groupBy("value_hash").agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners")))
    judged = spans.join(owners, "value_hash", "left")
    live = F.col("repositories") * F.col("owners") <= max_spread
    stays = (F.col("rank") >= 0) & ((F.col("rank") < len(BASE_KINDS)) | live)
    names = F.array(*(F.lit(kind[0]) for kind in [*BASE_KINDS, BARE_KIND]))
    listed = lambda condition: F.array_join(F.transform(
        F.sort_array(F.collect_set(F.when(condition, F.struct("start", "rank", "end")))),
        lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")
    number = lambda condition: F.size(F.collect_set(F.when(condition, F.struct("start", "rank")))).cast("long")
    return (judged.groupBy("id", "repository", "owner", "digest").agg(
                *(number(F.col("rank") == rank).alias(f"n_{kind[0]}") for rank, kind in enumerate(BASE_KINDS)),
                F.sha2(listed((F.col("rank") >= 0) & (F.col("rank") < len(BASE_KINDS))), 256).alias("base_sha256"),
                listed(stays).alias("spans"), number(stays & live).alias("n_live"), number(stays & ~live).alias("n_examples"),
                F.count(F.when(F.col("rank") == -1, 1)).alias("copies"))
            .select("*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
            .select(F.col("id").alias(id_col), *(f"n_{kind[0]}" for kind in BASE_KINDS), "base_sha256", "spans", "n_live", "n_examples"))


def redact(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every span of ``found`` (from ``find_secrets``) replaced by ``mask``; all columns and rows stay.

    Spans may overlap: each stretch they cover is replaced once. Spans belong to
    an id, so an id's rows are taken to have one text. A length column isn't
    touched.
    """
    spans = found.where("spans != ''").groupBy(F.col(id_col).alias("_id")).agg(F.min("spans").alias("_spans"))
    parts = F.transform(F.split("_spans", ","), lambda s: F.split(s, ":"))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done, part):
        start, end = part[1].cast("int"), part[2].cast("int")
        clear = F.substring(text_col, done["at"] + 1, F.greatest(start - done["at"], F.lit(0)))
        hidden = F.when(start >= done["at"], F.lit(mask)).otherwise("")
        return F.struct(F.greatest(done["at"], end).alias("at"), F.concat(done["text"], clear, hidden).alias("text"))

    masked = F.aggregate(parts, begin, step, lambda done: F.concat(done["text"], F.substring(text_col, done["at"] + 1, F.length(text_col))))
    joined = docs.join(spans, F.col(id_col).eqNullSafe(F.col("_id")), "left")
    return joined.withColumn(text_col, F.when(F.col("_spans").isNotNull(), masked).otherwise(F.col(text_col))).select(*docs.columns)
