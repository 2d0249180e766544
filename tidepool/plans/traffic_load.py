"""The batch traffic job: packet messages -> the three stored tables, the alert feed and a quarantine.

One load parses the topic once. Parsed, attributed packets (a narrow row per
packet) and rejected messages are staged together as one Parquet table in the
shared work folder, which cuts the lineage: a lost executor recomputes from
the stage, not from the raw topic. The staged packets are then read once, into
30 s pane totals per (subscriber, second party) - the only packet-level
shuffle, with map-side partial aggregation - and both the one-minute and the
sliding-window statistics are derived from that much smaller pane table. The
minute statistics are staged too, because both the stored statistics and the
anomaly detector read them.

Stored tables are written per load with dynamic partition overwrite
(``tidepool.sources.sinks``), so running the same load twice leaves one copy.
The default load id is a digest of the messages' offsets and arrival times, so
re-running over the same messages is recognised as the same load.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import anomalies, enrich, packets, reports, windows
from tidepool.session import fresh_folder, scratch_folder
from tidepool.sources import sinks
from tidepool.sources.tables import read_table

DASHBOARD_AS_OF = dt.datetime(2026, 3, 2, 12, 0, 0)
STAGED_COLUMNS = ["msg_offset", "arrival_ts", "packet_time", "frame_len", "protocols", "subscriber", "second_party"]


def load_id_of(topic: DataFrame) -> str:
    """A digest of which messages ``topic`` holds, in any order: the same messages give the same load id.

    A message is known by its topic, partition, offset and arrival time, as far
    as ``topic`` has these columns; values aren't read.
    """
    known_by = [name for name in ("topic", "msg_partition", "msg_offset", "arrival_ts") if name in topic.columns]
    row = topic.agg(F.count(F.lit(1)), *[
        F.sum(F.xxhash64(F.lit(salt), *known_by).cast("decimal(38,0)")) for salt in (1, 2)]).first()
    return hashlib.sha256(":".join(map(str, row)).encode()).hexdigest()[:16]


def stage_messages(topic: DataFrame, dimension: DataFrame, path: str) -> DataFrame:
    """Parse and attribute every message once and write the result (accepted and rejected rows) to ``path``; returns the written rows."""
    parsed = packets.parse_messages(topic)
    attributed = enrich.subscriber_enrichment(parsed, dimension)
    accepted = F.col("reject_reason").isNull()
    staged = attributed.select(
        *STAGED_COLUMNS,
        F.when(~accepted, F.col("value")).alias("value"),
        "reject_reason",
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
    )
    staged.write.mode("overwrite").partitionBy("status").parquet(path)
    return topic.sparkSession.read.schema(staged.schema).parquet(path)


def traffic_batch_load(spark: SparkSession, topic: DataFrame, subscribers: DataFrame, out_dir: str,
                       load_id: str | None = None, exclude_protocols: bool = True,
                       known_only: bool = False) -> str:
    """Run one load into ``out_dir``; returns the load id.

    Writes ``subscriber_stats``, ``global_stats`` and ``traffic_anomalies`` (stored
    form, partitioned by load and date), ``alert_feed`` (one line per anomaly)
    and ``quarantine`` (rejected messages with their reason).
    """
    load_id = load_id or load_id_of(topic)
    with scratch_folder(spark, f"traffic-load-{load_id}") as stage:
        staged = stage_messages(topic, enrich.subscriber_dimension(subscribers), os.path.join(stage, "messages"))

        good = staged.where(F.col("status") == "accepted")
        if exclude_protocols:
            good = enrich.protocol_exclusion(good)
        if known_only:
            good = enrich.known_subscriber_traffic(good)

        # one pass over the packets: 30 s panes per (subscriber, second party) feed both window tables
        windows.pane_stats(good, ["subscriber", "second_party"]).write.mode("overwrite").parquet(
            os.path.join(stage, "panes"))
        panes = spark.read.parquet(os.path.join(stage, "panes"))
        windows.minute_stats_from_panes(panes).write.mode("overwrite").parquet(os.path.join(stage, "minute_stats"))
        minute = spark.read.parquet(os.path.join(stage, "minute_stats"))

        sinks.write_load(
            minute.select(F.col("window_end").alias("timestamp"), "subscriber", "second_party", "bytes",
                          F.date_trunc("second", "last_seen").alias("last_seen")),
            out_dir, "subscriber_stats", load_id,
        )
        sinks.write_load(
            windows.sliding_stats_from_panes(panes).select(
                F.col("window_end").alias("timestamp"), "second_party", "packets", "bytes",
                F.date_trunc("second", "last_seen").alias("last_seen"),
            ),
            out_dir, "global_stats", load_id,
        )
        found = anomalies.detect_anomalies(minute)
        sinks.write_load(found, out_dir, "traffic_anomalies", load_id)
        stored = sinks.read_load(spark, out_dir, "traffic_anomalies", load_id)
        sinks.write_rows(anomalies.alert_lines(stored), out_dir, "alert_feed", load_id)
        sinks.write_rows(
            staged.where(F.col("status") == "rejected").select("msg_offset", "arrival_ts", "value", "reject_reason"),
            out_dir, "quarantine", load_id,
        )
    return load_id


def traffic_batch_load_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole topic into a fresh set of stored tables; returns the subscriber statistics appended."""
    out_dir = fresh_folder(spark, "stored-tables")
    topic = read_table(spark, tables_dir, "packet_messages")
    load_id = traffic_batch_load(spark, topic, read_table(spark, tables_dir, "subscribers"), out_dir)
    return sinks.read_load(spark, out_dir, "subscriber_stats", load_id)


def traffic_dashboard_job(spark: SparkSession, topic: DataFrame, subscribers: DataFrame, out_dir: str, earlier_dirs: list[str],
                          as_of: dt.datetime | str = DASHBOARD_AS_OF, hours: float = 24) -> DataFrame:
    """Load ``topic`` into ``out_dir``, then report on everything stored there and in ``earlier_dirs``.

    Loading the same messages again changes nothing, and earlier rows are only
    read, so a repeated run returns the same rows.
    """
    traffic_batch_load(spark, topic, subscribers, out_dir)
    stored = [sinks.stored_rows(spark, table, out_dir, *earlier_dirs) for table in ("subscriber_stats", "traffic_anomalies")]
    return reports.dashboard_report(*stored, as_of, hours)


def traffic_dashboard_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard after the whole topic was loaded beside the rows that are already stored."""
    return traffic_dashboard_job(spark, read_table(spark, tables_dir, "packet_messages"), read_table(spark, tables_dir, "subscribers"),
                                 fresh_folder(spark, "stored-tables"), [tables_dir])
