"""Pipeline health reports: what the traffic job refuses, and how late stored statistics arrive.

* ``quarantine_summary``: rejected topic messages per hour of arrival and
  reason, with the offset range - a producer that starts sending junk shows
  up as a new reason or a jump in one hour.
* ``insert_lag_report``: per day, how many stored one-minute rows were
  inserted more than ``late_after`` after their last packet, and the largest
  lag. Stored rows of the live job carry the insert time in ``timestamp``.
* ``stored_table_dedup``: stored statistics without the repeats that insert
  retries left.
* ``anomaly_rate_by_key``: anomalies of each pair per minute in which it was
  active, day by day.

All are hash aggregates (partial aggregation before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import packets
from tidepool.session import fresh_folder
from tidepool.sources import sinks
from tidepool.sources.tables import read_table, table_path


def quarantine_summary(topic: DataFrame) -> DataFrame:
    """Rejected messages per (arrival hour, reason): count and offset range."""
    return (
        packets.packet_rejects(topic)
        .groupBy(F.date_trunc("hour", "arrival_ts").alias("hour"), "reject_reason")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("msg_offset").alias("first_offset"),
             F.max("msg_offset").alias("last_offset"))
        .orderBy("hour", "reject_reason")
    )


def insert_lag_report(stats: DataFrame, late_after_seconds: int = 120) -> DataFrame:
    """Per insert date: rows, rows inserted more than ``late_after_seconds`` after ``last_seen``, largest lag."""
    lag = F.unix_seconds("timestamp") - F.unix_seconds("last_seen")
    return (
        stats.groupBy(F.to_date("timestamp").alias("date"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(lag > late_after_seconds).alias("late_rows"),
             F.max(lag).alias("max_lag_seconds"))
        .orderBy("date")
    )


def quarantine_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected topic messages per hour and reason."""
    topic = read_table(spark, tables_dir, "packet_messages").select("msg_offset", "arrival_ts", "value")
    return quarantine_summary(topic)


def insert_lag_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count of late-inserted stored subscriber statistics."""
    return insert_lag_report(read_table(spark, tables_dir, "subscriber_stats"))


# --- reference SQL (DuckDB, tables registered as views under their names) ---------------------------

INSERT_LAG_REPORT_SQL = """
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE epoch(timestamp) - epoch(last_seen) > 120) AS late_rows,
       MAX(CAST(epoch(timestamp) - epoch(last_seen) AS BIGINT)) AS max_lag_seconds
FROM subscriber_stats GROUP BY 1 ORDER BY 1
"""


def collapse_repeats(stored: DataFrame) -> DataFrame:
    """``stored`` with rows that are equal in every column as one row, and ``copies``, how often it was stored."""
    return stored.groupBy(*stored.columns).agg(F.count(F.lit(1)).alias("copies"))


def stored_table_dedup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics rows without repeated inserts, from both tables; each is stored anew, where reports can read it."""
    out_dir = fresh_folder(spark, "collapsed-tables")
    collapsed = []
    for name in ("subscriber_stats", "global_stats"):
        rows = sinks.stored_form(read_table(spark, tables_dir, name), name)
        collapse_repeats(rows).write.parquet(table_path(out_dir, name))
        collapsed.append(read_table(spark, out_dir, name).withColumn("source", F.lit(name)))
    both = collapsed[0].unionByName(collapsed[1], allowMissingColumns=True)
    return both.select("source", "timestamp", "subscriber", "second_party", "packets", "bytes", "last_seen", "copies")


def anomaly_rate_by_key(anomalies: DataFrame, stats: DataFrame) -> DataFrame:
    """Per UTC day and (subscriber, second party): anomalies, minutes with traffic, and anomalies per such minute.

    Rows stored again count once. The rate is null for a pair without traffic.
    """
    key = [F.to_date("timestamp").alias("day"), "subscriber", "second_party"]
    found = anomalies.distinct().select(*key, F.lit(1).alias("anomaly"), F.lit(None).cast("timestamp").alias("minute"))
    active = stats.select(*key, F.lit(0).alias("anomaly"), F.date_trunc("minute", "timestamp").alias("minute")).distinct()
    rates = found.union(active).groupBy("day", "subscriber", "second_party").agg(
        F.sum("anomaly").alias("anomalies"), F.count("minute").alias("active_minutes"))
    return rates.withColumn("anomaly_rate", F.try_divide(F.col("anomalies").cast("double"), F.col("active_minutes")))


def anomaly_rate_by_key_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pairs raise the most anomalies for their activity, day by day."""
    return anomaly_rate_by_key(
        sinks.stored_form(read_table(spark, tables_dir, "traffic_anomalies"), "traffic_anomalies"),
        read_table(spark, tables_dir, "subscriber_stats"))


STORED_TABLE_DEDUP_SQL = """
SELECT 'subscriber_stats' AS source, timestamp, subscriber, second_party, CAST(NULL AS BIGINT) AS packets, bytes,
       last_seen, count(*) AS copies
FROM subscriber_stats GROUP BY ALL
UNION ALL
SELECT 'global_stats', timestamp, NULL, second_party, packets, bytes, last_seen, count(*) FROM global_stats GROUP BY ALL
"""

ANOMALY_RATE_BY_KEY_SQL = """
WITH found AS (
  SELECT CAST(timestamp AS DATE) AS day, subscriber, second_party, count(*) AS n
  FROM (SELECT DISTINCT * FROM traffic_anomalies) GROUP BY ALL
), active AS (
  SELECT CAST(timestamp AS DATE) AS day, subscriber, second_party, count(DISTINCT date_trunc('minute', timestamp)) AS n
  FROM subscriber_stats GROUP BY ALL
)
SELECT coalesce(f.day, a.day) AS day, coalesce(f.subscriber, a.subscriber) AS subscriber,
       coalesce(f.second_party, a.second_party) AS second_party, coalesce(f.n, 0) AS anomalies,
       coalesce(a.n, 0) AS active_minutes, coalesce(f.n, 0) / nullif(a.n, 0) AS anomaly_rate
FROM found f FULL JOIN active a ON f.day IS NOT DISTINCT FROM a.day AND f.subscriber IS NOT DISTINCT FROM a.subscriber
  AND f.second_party IS NOT DISTINCT FROM a.second_party
"""
