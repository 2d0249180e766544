"""Subscriber dimension and attribution of packets to subscribers.

The dimension maps an IP (exact text) to the subscriber that owns it. Packets
are looked up twice, by source and by destination IP, with left joins against
the dimension, so each packet keeps exactly one row
and the packet side is never shuffled for the lookup.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Protocol stacks dropped before aggregation: name service, address
# configuration and control traffic. Matched exactly; longer stacks are kept.
EXCLUDED_PROTOCOL_STACKS = [
    "eth:ethertype:ip:udp:mdns",
    "eth:ethertype:ip:udp:dns",
    "eth:ethertype:ip:udp:dhcp",
    "eth:ethertype:ip:icmp",
    "eth:ethertype:ipv6:udp:dhcpv6",
    "eth:ethertype:ipv6:udp:mdns",
    "eth:ethertype:ipv6:icmpv6",
    "eth:ethertype:ipv6:ipv6.hopopts:icmpv6",
    "eth:ethertype:arp",
]

UNKNOWN = "unknown"

# Beginnings of the addresses that count as local.
LOCAL_PREFIXES = ["192.168.", "10.", "172."]


def subscriber_dimension(entries: DataFrame) -> DataFrame:
    """One row per distinct IP; the entry with the largest ``entry_id`` wins.

    This is the map-building rule of reading the subscriber file in order: a
    later entry for the same IP replaces an earlier one. Values are unchanged.
    """
    latest = F.max_by(F.struct("subscriber", "machine_id", "mac"), F.col("entry_id"))
    return (
        entries.where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(latest.alias("e"))
        .select("ip", "e.subscriber", "e.machine_id", "e.mac")
    )


def _lookup(packets: DataFrame, dimension: DataFrame) -> DataFrame:
    """Packets with the dimension row of each end (``_s_*`` source, ``_d_*`` destination).

    Both lookups join the same relation under two aliases, so Spark
    builds and ships the dimension once and reuses the exchange.
    """
    dim = dimension.select("ip", "subscriber", "machine_id", "mac", F.lit(True).alias("hit"))
    joined = (
        packets.join(dim.alias("_s"), F.col("source_ip") == F.col("_s.ip"), "left")
        .join(dim.alias("_d"), F.col("dest_ip") == F.col("_d.ip"), "left")
    )
    fields = {"ip": "ip", "name": "subscriber", "machine": "machine_id", "mac": "mac", "hit": "hit"}
    return joined.select(
        *[packets[c] for c in packets.columns],
        *[F.col(f"_{side}.{column}").alias(f"_{side}_{name}") for side in ("s", "d") for name, column in fields.items()],
    )


def subscriber_enrichment(packets: DataFrame, dimension: DataFrame) -> DataFrame:
    """Attribute each packet: subscriber, machine, MAC, traffic type and second party.

    Source subscriber wins; a packet between two subscribers is ``internal`` and
    its second party is the destination's subscriber name. Unmatched packets
    are ``unknown`` throughout. Returns the packet's columns plus
    ``subscriber, subscriber_machine, subscriber_mac, traffic_type, second_party``.
    """
    joined = _lookup(packets, dimension)
    s_hit = F.col("_s_hit").isNotNull()
    d_hit = F.col("_d_hit").isNotNull()
    unknown = F.lit(UNKNOWN)
    out = joined.select(
        *[F.col(c) for c in packets.columns],
        F.when(s_hit, F.col("_s_name")).when(d_hit, F.col("_d_name")).otherwise(unknown).alias("subscriber"),
        F.when(s_hit, F.col("_s_machine")).when(d_hit, F.col("_d_machine")).otherwise(unknown)
        .alias("subscriber_machine"),
        F.when(s_hit, F.col("_s_mac")).when(d_hit, F.col("_d_mac")).otherwise(unknown).alias("subscriber_mac"),
        F.when(s_hit & d_hit, F.lit("internal")).when(s_hit, F.lit("out")).when(d_hit, F.lit("in"))
        .otherwise(unknown).alias("traffic_type"),
        F.coalesce(
            F.when(s_hit & d_hit, F.col("_d_name")).when(s_hit, F.col("dest_hostname"))
            .when(d_hit, F.col("source_hostname")).otherwise(unknown),
            unknown,
        ).alias("second_party"),
    )
    return out


def subscriber_enrichment_simple(packets: DataFrame, dimension: DataFrame) -> DataFrame:
    """The simpler attribution: source subscriber, else destination; ``out``/``in``/``unknown`` only.

    A null machine becomes ``unknown``; an unmatched packet has MAC ``''``.
    There is no second party. Returns the packet's columns plus the four fields.
    """
    joined = _lookup(packets, dimension)
    s_hit = F.col("_s_hit").isNotNull()
    d_hit = F.col("_d_hit").isNotNull()
    unknown = F.lit(UNKNOWN)
    return joined.select(
        *[F.col(c) for c in packets.columns],
        F.when(s_hit, F.col("_s_name")).when(d_hit, F.col("_d_name")).otherwise(unknown).alias("subscriber"),
        F.coalesce(F.when(s_hit, F.col("_s_machine")).when(d_hit, F.col("_d_machine")), unknown)
        .alias("subscriber_machine"),
        F.when(s_hit, F.col("_s_mac")).when(d_hit, F.col("_d_mac")).otherwise(F.lit("")).alias("subscriber_mac"),
        F.when(s_hit, F.lit("out")).when(d_hit, F.lit("in")).otherwise(unknown).alias("traffic_type"),
    )


def protocol_exclusion(packets: DataFrame) -> DataFrame:
    """Drop packets whose protocol stack is exactly one of ``EXCLUDED_PROTOCOL_STACKS``; null is kept."""
    proto = F.col("protocols")
    return packets.where(proto.isNull() | ~proto.isin(*EXCLUDED_PROTOCOL_STACKS))


def known_subscriber_traffic(enriched: DataFrame) -> DataFrame:
    """Keep packets attributed to a subscriber other than exactly ``unknown``."""
    return enriched.where(F.col("subscriber") != F.lit(UNKNOWN))


def subscriber_map_audit(packets: DataFrame, dimension: DataFrame) -> DataFrame:
    """Local addresses that the subscriber map lacks (``unlisted``) or lists with another MAC (``other_mac``).

    One row per (ip, mac) seen at either end of a packet, with its packets, bytes and
    first and last time. A packet with the same pair at both ends counts once. MACs
    are compared and shown in lower case; a packet without one shows ``''`` and
    can only be unlisted. Packets are summed before the map is joined.
    """
    def end(side: str) -> Column:
        return F.struct(F.col(f"{side}_ip").alias("ip"), F.lower(F.coalesce(f"{side}_mac", F.lit(""))).alias("mac"))

    def is_local(pair: Column) -> Column:
        return reduce(Column.__or__, (pair["ip"].startswith(prefix) for prefix in LOCAL_PREFIXES))

    ends = F.array_distinct(F.filter(F.array(end("source"), end("dest")), is_local))
    seen = packets.select(F.explode(ends).alias("end"), "frame_len", "packet_time").groupBy("end.ip", "end.mac").agg(
        F.count(F.lit(1)).alias("packets"), F.sum(F.coalesce(F.col("frame_len").cast("long"), F.lit(0))).alias("bytes"),
        F.min("packet_time").alias("first_seen"), F.max("packet_time").alias("last_seen"))
    listed = dimension.select("ip", "subscriber", F.lower(F.coalesce("mac", F.lit(""))).alias("listed_mac"))
    finding = F.when(F.col("listed_mac").isNull(), F.lit("unlisted")).when(
        (F.col("mac") != "") & (F.col("mac") != F.col("listed_mac")), F.lit("other_mac"))
    return seen.join(listed, "ip", "left").withColumn("finding", finding).where("finding is not null").select(
        "ip", "mac", "finding", "subscriber", "listed_mac", "packets", "bytes", "first_seen", "last_seen")
