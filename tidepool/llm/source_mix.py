"""Mix sources to target weights: how many words of each document the training mix takes.

Every source gets a share of the corpus by its weight, at most ``max_repeats``
times what it has. The shares are paid out in blocks of equal numbers of words:
Sainte-Lague apportionment gives each source, and within it each shard, whole
blocks by the highest quotients ``votes / 1, votes / 3, votes / 5, ...``. Each
shard lays its documents out in a seeded order and takes its quota of blocks at
even steps from a seeded start. Shards hold about ``shard_documents`` documents
each, so a source with a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.common import WORD, kept


def word_count(text: Column) -> Column:
    """The number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Per source of ``sizes`` (source, source_size, documents): its weight's share of all words, never above its cap.

    Sources take the weights in turn, by code point with null last. What a cap
    cuts off is shared by weight among the rest until no source is above its
    cap: every target is the smaller of the cap and ``level * weight``. With
    sources sorted by cap per weight, the level follows from running sums.
    """
    cycle = F.array(*map(F.lit, weights))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
                               ).withColumn("cap", max_repeats * F.col("source_size"))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source"))
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(rest)
    levels = weighed.withColumn("level", level)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    return levels.withColumn("level", level).withColumn(
        "target", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight"))).drop("level", "cap")


def apportion(parties: DataFrame, within: list[str], party: list[str], votes: str, seats: str, out: str) -> DataFrame:
    """Add ``out``: the whole seats that Sainte-Lague gives each party of its group.

    The group's last seat goes to a quotient between total / (2 seats + parties)
    and total / (2 seats - parties). Seats above that range are certain; only
    the few quotients inside it, about three a party, are ranked.
    """
    group = Window.partitionBy(*within)
    total, n = F.sum(votes).over(group), F.count(F.lit(1)).over(group)
    v, k = F.col(votes), F.col(seats)
    counted = parties.withColumn("_total", total).withColumn("_n", n)
    sure = F.greatest(F.lit(0), F.floor((F.try_divide(v * (2 * k - F.col("_n")), F.col("_total")) + 1) / 2) - 1)
    most = F.floor((F.try_divide(v * (2 * k + F.col("_n")), F.col("_total")) + 1) / 2) + 1
    counted = counted.withColumn("_sure", F.coalesce(sure, F.lit(0)).cast("long")).withColumn(
        "_most", F.when(v > 0, most).otherwise(0).cast("long"))
    open_seats = k - F.sum("_sure").over(group)
    drawn = counted.withColumn("_open", open_seats).withColumn(
        "_seat", F.explode_outer(F.when(F.col("_most") > F.col("_sure"), F.sequence(F.col("_sure") + 1, F.col("_most")))))
    ranked = Window.partitionBy(*within).orderBy((v / (2 * F.col("_seat") - 1)).desc_nulls_last(), *party)
    won = F.when(F.col("_seat").isNotNull() & (F.row_number().over(ranked) <= F.col("_open")), 1).otherwise(0)
    kept_columns = parties.columns
    return (drawn.withColumn("_won", won).groupBy(*kept_columns, "_sure").agg(F.sum("_won").alias("_won"))
            .select(*kept_columns, (F.col("_sure") + F.col("_won")).alias(out)))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, block_words: int = 8,
                shard_documents: int = 1000, seed: int = 17) -> DataFrame:
    """One row per row of ``docs``: id, size, source_size, target and taken.

    ``size`` counts the document's words, ``source_size`` those of its source,
    ``target`` is what the mix should take of the source and ``taken`` what it
    takes of the document, repeats counted: between 0 and ``max_repeats`` times
    its size. A source's taken words differ from its target by a few blocks.
    Null texts are empty and take no part; a null source is a source of its
    own; repeated rows count separately. Reruns give the same result. An empty
    table gives an empty result. Other columns of ``docs`` are ignored.
    """
    sized = kept(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                             word_count(F.col(text_col)).alias("size")))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents")),
                             weights, max_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("long")
    sources = kept(apportion(sources.withColumn("blocks", blocks).withColumn("all", F.lit(0)), ["all"], ["source"],
                             "target", "blocks", "source_blocks").drop("all", "blocks", "weight"))

    same_source = F.col("source").eqNullSafe(F.col("named"))
    placed = sized.join(sources.withColumnRenamed("source", "named"), same_source).drop("named")
    order = F.xxhash64(F.lit(seed), "id")
    shard = F.pmod(F.xxhash64(F.lit(seed + 1), "id"), F.ceil(F.col("documents") / shard_documents))
    placed = placed.withColumn("shard", shard).withColumn("order", order)
    shards = placed.groupBy("source", "shard", "source_blocks").agg(F.sum("size").alias("shard_size"))
    quotas = apportion(shards, ["source"], ["shard"], "shard_size", "source_blocks", "quota").select(
        F.col("source").alias("named"), F.col("shard").alias("part"), "quota", "shard_size")

    laid = Window.partitionBy("source", "shard").orderBy("order", "id", "size")
    end = F.sum("size").over(laid.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = (placed.withColumn("end", end)
            .join(quotas, same_source & (F.col("shard") == F.col("part")))
            .withColumn("held", F.ceil(F.col("shard_size") / block_words))
            .withColumn("extra", F.when(F.col("held") > 0, F.col("quota") % F.col("held")).otherwise(0))
            .withColumn("passes", F.when(F.col("held") > 0, F.floor(F.col("quota") / F.col("held"))).otherwise(0))
            .withColumn("start_at", F.when(F.col("held") > 0, F.pmod(F.xxhash64(F.lit(seed + 2), "source", "shard"), F.col("held"))).otherwise(0)))

    def chosen_blocks(k: Column) -> Column:
        return F.when(F.col("held") > 0, F.floor((k * F.col("extra") + F.col("start_at")) / F.col("held"))).otherwise(0)

    def chosen_words(x: Column) -> Column:
        """Of the shard's first ``x`` words, those in chosen blocks."""
        k = F.floor(x / block_words)
        return chosen_blocks(k) * block_words + (x % block_words) * (chosen_blocks(k + 1) - chosen_blocks(k))

    taken = F.col("passes") * F.col("size") + chosen_words(F.col("end")) - chosen_words(F.col("end") - F.col("size"))
    return rows.select(F.col("id").alias(id_col), "size", "source_size", "target",
                       F.least(taken, max_repeats * F.col("size")).cast("long").alias("taken"))
