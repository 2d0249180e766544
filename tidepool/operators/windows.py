"""Windowed traffic totals.

* ``subscriber_window_stats``: 60 s tumbling windows per (subscriber, second party).
* ``global_window_stats``: 600 s windows sliding every 30 s per second party.
  Packets are first summed into 30 s panes (one partial + final aggregate on
  raw packets), and each pane total is then added to the 20 windows that
  contain it. The raw packets are thus read and hashed once instead of twenty
  times, and the second aggregate runs over pane totals only.
* ``mac_pair_minute_totals`` / ``dest_mac_minute_totals``: per-MAC variants.

Windows are aligned to the epoch and half-open, ``[end - length, end)``. The
time column is a parameter: the traffic job windows on broker arrival time,
replays of capture files on packet time.

All are built-in hash aggregates with map-side partial aggregation, so a hot
key (the ``unknown`` subscriber, a popular host) is combined inside each task
before the shuffle and costs one row per task and window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE = 60
PANE = 30
SLIDING_LENGTH = 600
SLIDING_SPAN = 6 * 3600


def window_end(ts: Column, seconds: int) -> Column:
    """End of the epoch-aligned ``seconds``-long tumbling window holding ``ts``."""
    return F.window(ts, f"{seconds} seconds").end


def subscriber_window_stats(enriched: DataFrame, time_col: str = "arrival_ts") -> DataFrame:
    """One row per (window_end, subscriber, second_party) with packets, bytes and last_seen."""
    return (
        enriched.groupBy(window_end(F.col(time_col), MINUTE).alias("window_end"), "subscriber", "second_party")
        .agg(
            F.count(F.lit(1)).alias("packets"),
            F.sum(F.coalesce(F.col("frame_len").cast("long"), F.lit(0))).alias("bytes"),
            F.max("packet_time").alias("last_seen"),
        )
        .select("window_end", "subscriber", "second_party", "packets", "bytes", "last_seen")
    )


def window_parts(enriched: DataFrame, time_col: str = "arrival_ts") -> DataFrame:
    """``subscriber_window_stats`` split by direction and protocol stack (null as ''): packets and bytes."""
    return enriched.groupBy(
        window_end(F.col(time_col), MINUTE).alias("window_end"), "subscriber", "second_party", "traffic_type",
        F.coalesce("protocols", F.lit("")).alias("protocol"),
    ).agg(F.count(F.lit(1)).alias("packets"), F.sum(F.coalesce(F.col("frame_len").cast("long"), F.lit(0))).alias("bytes"))


def global_window_stats(enriched: DataFrame, time_col: str = "arrival_ts") -> DataFrame:
    """One row per (window_end, second_party) of the 600 s / 30 s sliding windows."""
    return sliding_stats_from_panes(pane_stats(enriched, ["second_party"], time_col))


def pane_stats(enriched: DataFrame, keys: list[str], time_col: str = "arrival_ts") -> DataFrame:
    """30 s pane totals per ``keys``: ``pane_end``, keys, packets, bytes, last_seen.

    Panes are the common grain of the one-minute windows (two panes each) and
    the sliding windows (twenty panes each), so one pass over packets feeds both.
    """
    return enriched.groupBy(window_end(F.col(time_col), PANE).alias("pane_end"), *keys).agg(
        F.count(F.lit(1)).alias("packets"),
        F.sum(F.coalesce(F.col("frame_len").cast("long"), F.lit(0))).alias("bytes"),
        F.max("packet_time").alias("last_seen"),
    )


def minute_stats_from_panes(panes: DataFrame) -> DataFrame:
    """One-minute windows per (subscriber, second party) from their two 30 s panes."""
    micros = F.unix_micros("pane_end")
    minute_end = F.timestamp_micros(micros + F.pmod(-micros, F.lit(MINUTE * 1_000_000)))
    return (
        panes.groupBy(minute_end.alias("window_end"), "subscriber", "second_party")
        .agg(F.sum("packets").alias("packets"), F.sum("bytes").alias("bytes"), F.max("last_seen").alias("last_seen"))
        .select("window_end", "subscriber", "second_party", "packets", "bytes", "last_seen")
    )


def sliding_stats_from_panes(panes: DataFrame) -> DataFrame:
    """600 s windows sliding by 30 s per second party from 30 s pane totals (any finer keys are summed away).

    Each pane counts in twenty windows. Panes are dealt out by second party and
    ``SLIDING_SPAN`` of time before they are repeated, so each is sent once, or
    twice where its windows reach into the next span.
    """
    totals = [F.sum("packets").alias("packets"), F.sum("bytes").alias("bytes"), F.max("last_seen").alias("last_seen")]
    if set(panes.columns) - {"pane_end", "second_party", "packets", "bytes", "last_seen"}:
        panes = panes.groupBy("pane_end", "second_party").agg(*totals)
    span = lambda micros: F.floor(micros / (SLIDING_SPAN * 1_000_000))
    # A pane ending at p lies in the windows ending at p, p + 30 s, ..., p + 570 s.
    first = F.unix_micros("pane_end")
    last = first + (SLIDING_LENGTH - PANE) * 1_000_000
    dealt = panes.withColumn("span", F.explode(F.sequence(span(first), span(last)))).repartition("span", "second_party")
    ends = dealt.withColumn("end", F.explode(F.sequence(first, last, F.lit(PANE * 1_000_000)))).where(span(F.col("end")) == F.col("span"))
    return (ends.groupBy("span", "end", "second_party").agg(*totals)
            .select(F.timestamp_micros("end").alias("window_end"), "second_party", "packets", "bytes", "last_seen"))


def _valid_mac_packets(packets: DataFrame) -> DataFrame:
    return packets.where(
        F.col("source_mac").isNotNull() & (F.col("source_mac") != "")
        & F.col("dest_mac").isNotNull() & (F.col("dest_mac") != "")
        & (F.col("frame_len") > 0)
    )


def mac_pair_minute_totals(packets: DataFrame, time_col: str = "arrival_ts") -> DataFrame:
    """One-minute totals per (source MAC, destination MAC) of packets with both MACs and a positive length."""
    return (
        _valid_mac_packets(packets)
        .groupBy(window_end(F.col(time_col), MINUTE).alias("window_end"), "source_mac", "dest_mac")
        .agg(F.count(F.lit(1)).alias("packets"), F.sum(F.col("frame_len").cast("long")).alias("bytes"))
        .where(F.col("bytes") > 0)
    )


def dest_mac_minute_totals(packets: DataFrame, time_col: str = "arrival_ts") -> DataFrame:
    """One-minute totals per destination MAC of packets with both MACs and a positive length."""
    return (
        _valid_mac_packets(packets)
        .groupBy(window_end(F.col(time_col), MINUTE).alias("window_end"), "dest_mac")
        .agg(F.count(F.lit(1)).alias("packets"), F.sum(F.col("frame_len").cast("long")).alias("bytes"))
    )
