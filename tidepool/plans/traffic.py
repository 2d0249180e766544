"""Traffic jobs over a folder of tables: topic -> packets -> attribution -> windows -> anomalies.

Each ``*_query(spark, tables_dir)`` reads the tables it needs from
``tables_dir`` and returns a lazy DataFrame; nothing is collected.

Plan shape of the main path (``subscriber_window_stats_query``): Parquet scan of
``msg_offset, arrival_ts, value`` -> ``from_json`` -> two hash joins
against the subscriber dimension -> protocol filter -> partial hash aggregate ->
one shuffle on (window, subscriber, second party) -> final aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators import anomalies, enrich, packets, running, windows
from tidepool.operators.reports import _ts
from tidepool.session import fresh_folder
from tidepool.sources.tables import read_table

LEADERBOARD_AS_OF = dt.datetime(2026, 3, 3, 12, 0, 0)


def topic_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "packet_messages").select("msg_offset", "arrival_ts", "value")


def parsed_packets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packets.packet_parse(topic_table(spark, tables_dir))


def dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.subscriber_dimension(read_table(spark, tables_dir, "subscribers"))


def enriched_packets(spark: SparkSession, tables_dir: str, exclude_protocols: bool = True,
                     known_only: bool = False) -> DataFrame:
    """Parsed packets, protocol-filtered (by default) and attributed to subscribers."""
    pkts = parsed_packets(spark, tables_dir)
    if exclude_protocols:
        pkts = enrich.protocol_exclusion(pkts)
    out = enrich.subscriber_enrichment(pkts, dimension(spark, tables_dir))
    if known_only:
        out = enrich.known_subscriber_traffic(out)
    return out


def packet_parse_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed packets of every accepted message on the topic."""
    return parsed_packets(spark, tables_dir)


def subscriber_dimension_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The subscriber map, one row per IP, later entries replacing earlier ones."""
    return dimension(spark, tables_dir)


def subscriber_map_audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local addresses in the traffic that the subscriber map lacks or lists with another MAC."""
    return enrich.subscriber_map_audit(parsed_packets(spark, tables_dir), dimension(spark, tables_dir))


def subscriber_enrichment_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per packet: subscriber, machine, MAC, traffic direction and second party."""
    return enriched_packets(spark, tables_dir, exclude_protocols=False).select(
        "msg_offset", "subscriber", "subscriber_machine", "subscriber_mac", "traffic_type", "second_party"
    )


def subscriber_enrichment_simple_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per packet: the secondary job's simpler attribution (direction only, no second party)."""
    return enrich.subscriber_enrichment_simple(parsed_packets(spark, tables_dir), dimension(spark, tables_dir)).select(
        "msg_offset", "subscriber", "subscriber_machine", "subscriber_mac", "traffic_type"
    )


def protocol_exclusion_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packets that survive the protocol-stack exclusion."""
    return enrich.protocol_exclusion(parsed_packets(spark, tables_dir)).select("msg_offset", "protocols")


def known_subscriber_traffic_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed packets of known subscribers only."""
    return enriched_packets(spark, tables_dir, exclude_protocols=False, known_only=True).select(
        "msg_offset", "subscriber", "traffic_type"
    )


def subscriber_window_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute tumbling totals per (subscriber, second party), windowed on arrival time."""
    return windows.subscriber_window_stats(enriched_packets(spark, tables_dir))


def global_window_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute windows sliding every 30 s, per second party."""
    return windows.global_window_stats(enriched_packets(spark, tables_dir))


def mac_pair_minute_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute totals per (source MAC, destination MAC) of packets with both MACs and a length."""
    return windows.mac_pair_minute_totals(parsed_packets(spark, tables_dir))


def dest_mac_minute_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute totals per destination MAC of packets with both MACs and a length."""
    return windows.dest_mac_minute_totals(parsed_packets(spark, tables_dir))


def _baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.rolling_baseline(subscriber_window_stats_query(spark, tables_dir))


def rolling_baseline_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per one-minute row: count, means and spread of the key's previous ten windows."""
    return _baseline(spark, tables_dir).drop("packets")


def traffic_spike_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.traffic_spike(_baseline(spark, tables_dir))


def new_connection_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.new_connection(_baseline(spark, tables_dir))


def traffic_drop_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.traffic_drop(_baseline(spark, tables_dir))


def detect_anomalies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All anomaly rows of the one-minute statistics, in stored form."""
    return anomalies.anomalies_from_baseline(_baseline(spark, tables_dir))


def anomaly_evidence_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which directions and protocols made each anomaly's minute differ from its baseline."""
    return anomalies.anomaly_evidence(enriched_packets(spark, tables_dir))


def zscore_anomalies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.zscore_anomalies(_baseline(spark, tables_dir))


def staged(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written once to the work folder, for plans that read them more than once."""
    path = fresh_folder(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def running_subscriber_protocol_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per packet: running totals per (subscriber, protocol stack) under the simple attribution."""
    attributed = enrich.subscriber_enrichment_simple(parsed_packets(spark, tables_dir), dimension(spark, tables_dir)).select(
        "msg_offset", "arrival_ts", "packet_time", "subscriber", "traffic_type", "protocols", "source_hostname", "dest_hostname", "frame_len")
    return running.running_subscriber_protocol(staged(spark, attributed, "attributed-packets"))


def running_global_protocol_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per packet: running totals per protocol stack over all subscribers."""
    parsed = parsed_packets(spark, tables_dir).select("msg_offset", "arrival_ts", "packet_time", "protocols", "frame_len")
    return running.running_global_protocol(staged(spark, parsed, "parsed-packets"))


def alert_feed_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tagged one-line alert text of each stored anomaly."""
    return anomalies.alert_lines(read_table(spark, tables_dir, "traffic_anomalies"))


def subscriber_bytes_leaderboard(stats: DataFrame, as_of=LEADERBOARD_AS_OF, hours: float = 24,
                                 limit: int = 10) -> DataFrame:
    """Top subscribers by bytes over windows ending in ``[as_of - hours, as_of]``, numbered from 1."""
    upper = _ts(as_of)
    lower = upper - F.make_dt_interval(secs=F.lit(float(hours) * 3600.0).cast("decimal(18,6)"))
    top = (
        stats.where((F.col("window_end") >= lower) & (F.col("window_end") <= upper))
        .groupBy("subscriber")
        .agg(
            F.sum("bytes").alias("total_bytes"),
            F.count(F.lit(1)).alias("connection_count"),
            F.count_distinct("second_party").alias("unique_destinations"),
        )
        .orderBy(F.col("total_bytes").desc(), "subscriber")
        .limit(limit)
    )
    return top.select(
        F.row_number().over(Window.orderBy(F.col("total_bytes").desc(), "subscriber")).cast("int").alias("rank"),
        "subscriber", "total_bytes", "connection_count", "unique_destinations",
    )


def leaderboard_from_topic(topic: DataFrame, dimension: DataFrame, as_of=LEADERBOARD_AS_OF, hours: float = 24,
                           limit: int = 10) -> DataFrame:
    """``subscriber_bytes_leaderboard`` straight from messages; only those of its windows are read and parsed."""
    upper = _ts(as_of)
    lower = upper - F.make_dt_interval(secs=F.lit(float(hours) * 3600.0 + windows.MINUTE).cast("decimal(18,6)"))
    recent = topic.where((F.col("arrival_ts") >= lower) & (F.col("arrival_ts") < upper))
    attributed = enrich.subscriber_enrichment(enrich.protocol_exclusion(packets.packet_parse(recent)), dimension)
    return subscriber_bytes_leaderboard(windows.subscriber_window_stats(attributed), as_of, hours, limit)


def subscriber_bytes_leaderboard_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end from the topic: the ten subscribers that moved the most bytes in the last 24 hours."""
    return leaderboard_from_topic(topic_table(spark, tables_dir), dimension(spark, tables_dir))


# --- reference SQL (DuckDB, tables registered as views under their names) ---------------------------

SUBSCRIBER_DIMENSION_SQL = """
SELECT ip, arg_max(subscriber, entry_id) AS subscriber, arg_max(machine_id, entry_id) AS machine_id,
       arg_max(mac, entry_id) AS mac
FROM subscribers WHERE ip IS NOT NULL GROUP BY ip
"""

# Decimals are rendered half up from the shortest decimal form of the double.
ALERT_FEED_SQL = """
SELECT 'ANOMALY[' || severity || '] ' || anomaly_type || ': ' || subscriber || '->' || second_party || ' | '
       || description || ' (score: '
       || CAST(round(CAST(CAST(anomaly_score AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DECIMAL(38, 2))
       || ', current: ' || CAST(current_value AS VARCHAR) || ', baseline: '
       || CAST(round(CAST(CAST(baseline_value AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DECIMAL(38, 1))
       || ') - ' || CAST(epoch_ms(timestamp) AS VARCHAR) AS line
FROM traffic_anomalies
"""
