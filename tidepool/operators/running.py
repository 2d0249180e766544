"""Unbounded running packet and byte totals, one output row per packet.

Packets are ordered by (arrival time, offset) within a key; each row carries the
key's count and byte sum up to and including it.

A key here is a protocol stack (optionally with the subscriber), so a few keys
carry most packets. A plain window partitioned by key would sort a hot key's
packets in one task. Instead the running total is computed in two levels:

1. packets are bucketed by arrival second and ranked within (key, bucket) with
   a window function, so a hot key is split over all tasks;
2. each (key, bucket) total is turned into a bucket offset with a second,
   much smaller window over bucket totals per key;
3. the offsets are joined back on (key, bucket) and added. The ranked packets
   already lie by these columns, so they are shuffled once.

The result equals the one-level window exactly. Packets are read twice, for the ranks
and for the totals: give a stored table, not one that is costly to compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 1


def running_totals(packets: DataFrame, keys: list[str], bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``packets`` plus ``packet_count`` and ``total_bytes`` running per ``keys`` in (arrival_ts, msg_offset) order."""
    micros = F.unix_micros(F.col("arrival_ts"))
    # keys without nulls, which a plain equi-join can match
    filled = {f"_key{i}": F.coalesce(F.col(k), F.lit("")) for i, k in enumerate(keys)} | {f"_null{i}": F.col(k).isNull() for i, k in enumerate(keys)}
    keyed = packets.withColumns(filled | {
        "_bucket": F.coalesce(micros - F.pmod(micros, F.lit(bucket_seconds * 1_000_000)), F.lit(-(2 ** 62))),
        "_len": F.coalesce(F.col("frame_len").cast("long"), F.lit(0)),
    })
    group = [*filled, "_bucket"]
    order = [F.col("arrival_ts").asc_nulls_first(), F.col("msg_offset")]
    within = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ranked = keyed.withColumn("_n", F.count(F.lit(1)).over(within)).withColumn("_b", F.sum("_len").over(within))
    totals = keyed.groupBy(*group).agg(F.count(F.lit(1)).alias("_bn"), F.sum("_len").alias("_bb"))
    before = Window.partitionBy(*filled).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"),
                            F.coalesce(F.sum("_bb").over(before), F.lit(0)).alias("_ob"))
    return ranked.join(offsets, group).select(
        *packets.columns,
        (F.col("_n") + F.col("_on")).cast("long").alias("packet_count"),
        (F.col("_b") + F.col("_ob")).cast("long").alias("total_bytes"),
    )


def running_subscriber_protocol(attributed: DataFrame) -> DataFrame:
    """Per packet: running totals per (subscriber, protocol stack), with its direction, time and hostnames."""
    out = running_totals(attributed, ["subscriber", "protocols"])
    return out.select(
        "msg_offset", "subscriber", "traffic_type", F.col("protocols").alias("protocol"), "packet_count",
        "total_bytes", F.col("packet_time").alias("last_seen"),
        F.col("source_hostname").alias("last_source_hostname"), F.col("dest_hostname").alias("last_dest_hostname"),
    )


def running_global_protocol(packets: DataFrame) -> DataFrame:
    """Per packet: running totals per protocol stack over all subscribers."""
    out = running_totals(packets, ["protocols"])
    return out.select(
        "msg_offset", F.lit("global").alias("aggregation_type"), F.col("protocols").alias("protocol"),
        "packet_count", "total_bytes", F.col("packet_time").alias("last_seen"),
    )
