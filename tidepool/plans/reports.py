"""Report jobs over the three stored tables in a folder, with their default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import anomalies, reports
from tidepool.sources.tables import read_table


def _stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "subscriber_stats")


def _global(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "global_stats")


def _anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "traffic_anomalies")


def recent_subscriber_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest subscriber statistics rows of the last hour."""
    return reports.recent_subscriber_stats(_stats(spark, tables_dir))


def recent_global_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest per-destination sliding-window rows of the last hour."""
    return reports.recent_global_stats(_global(spark, tables_dir))


def recent_anomalies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest anomalies of the last hour, by detection time."""
    return reports.recent_anomalies(_anomalies(spark, tables_dir))


def subscriber_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten subscribers by bytes over 24 hours."""
    return reports.subscriber_summary(_stats(spark, tables_dir))


def subscriber_activity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscriber's 24-hour totals and last activity."""
    return reports.subscriber_activity(_stats(spark, tables_dir))


def top_destinations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten second parties by bytes over 24 hours."""
    return reports.top_destinations(_stats(spark, tables_dir))


def top_destinations_last_seen_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten second parties by bytes over 24 hours, with the time last seen."""
    return reports.top_destinations_last_seen(_stats(spark, tables_dir))


def anomaly_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomalies per severity over 24 hours, most severe first."""
    return reports.anomaly_summary(_anomalies(spark, tables_dir))


def anomaly_breakdown_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomalies per severity and type over 24 hours, largest first."""
    return reports.anomaly_breakdown(_anomalies(spark, tables_dir))


def dashboard_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary dashboard as one table of three sections."""
    return reports.dashboard_report(_stats(spark, tables_dir), _anomalies(spark, tables_dir))


def subscriber_report_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscriber's newest hundred statistics rows and anomalies of the last 24 hours."""
    return reports.subscriber_report(_stats(spark, tables_dir), _anomalies(spark, tables_dir))


def spike_threshold_backtest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many spikes each threshold would have raised on every stored day."""
    return anomalies.spike_threshold_backtest(_stats(spark, tables_dir))


def top_subscribers_by_bytes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_subscribers_by_bytes(_stats(spark, tables_dir))


def critical_anomalies_recent_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.critical_anomalies_recent(_anomalies(spark, tables_dir))


def common_destinations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.common_destinations(_stats(spark, tables_dir))


def todays_spikes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.todays_spikes(_anomalies(spark, tables_dir))


def destinations_by_packets_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.destinations_by_packets(_global(spark, tables_dir))


def total_usage_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.total_usage(_stats(spark, tables_dir))


# --- reference SQL (DuckDB, tables registered as views under their names) ---------------------------
# Each statement states what the report above of the same name returns, with its default parameters.

_AS_OF = "TIMESTAMPTZ '2026-03-01 18:00:00+00'"

RECENT_SUBSCRIBER_STATS_SQL = f"""
SELECT timestamp, subscriber, second_party, bytes FROM subscriber_stats
WHERE timestamp >= {_AS_OF} - INTERVAL 1 HOUR AND timestamp <= {_AS_OF}
ORDER BY timestamp DESC, subscriber, second_party, bytes LIMIT 100
"""

RECENT_GLOBAL_STATS_SQL = f"""
SELECT timestamp, second_party, packets, bytes FROM global_stats
WHERE timestamp >= {_AS_OF} - INTERVAL 1 HOUR AND timestamp <= {_AS_OF}
ORDER BY timestamp DESC, second_party, packets, bytes LIMIT 100
"""

RECENT_ANOMALIES_SQL = f"""
SELECT timestamp, detection_time, subscriber, second_party, anomaly_type, severity, anomaly_score,
       current_value, baseline_value, description
FROM traffic_anomalies
WHERE timestamp >= {_AS_OF} - INTERVAL 1 HOUR AND timestamp <= {_AS_OF}
ORDER BY detection_time DESC, timestamp DESC, subscriber, second_party, anomaly_type LIMIT 100
"""

SUBSCRIBER_SUMMARY_SQL = f"""
SELECT subscriber, CAST(SUM(bytes) AS BIGINT) AS total_bytes, COUNT(*) AS connection_count,
       COUNT(DISTINCT second_party) AS unique_destinations
FROM subscriber_stats
WHERE timestamp >= {_AS_OF} - INTERVAL 24 HOUR AND timestamp <= {_AS_OF}
GROUP BY subscriber ORDER BY total_bytes DESC, subscriber LIMIT 10
"""

SUBSCRIBER_ACTIVITY_SQL = f"""
SELECT subscriber, COUNT(*) AS connection_count, CAST(SUM(bytes) AS BIGINT) AS total_bytes,
       COUNT(DISTINCT second_party) AS unique_destinations, MAX(timestamp) AS last_activity
FROM subscriber_stats
WHERE timestamp >= {_AS_OF} - INTERVAL 24 HOUR AND timestamp <= {_AS_OF}
GROUP BY subscriber ORDER BY total_bytes DESC, subscriber
"""

TOP_DESTINATIONS_SQL = f"""
SELECT second_party AS destination, COUNT(*) AS connection_count, CAST(SUM(bytes) AS BIGINT) AS total_bytes,
       COUNT(DISTINCT subscriber) AS unique_subscribers
FROM subscriber_stats
WHERE timestamp >= {_AS_OF} - INTERVAL 24 HOUR AND timestamp <= {_AS_OF}
GROUP BY second_party ORDER BY total_bytes DESC, destination LIMIT 10
"""

TOP_DESTINATIONS_LAST_SEEN_SQL = f"""
SELECT second_party, CAST(SUM(bytes) AS BIGINT) AS total_bytes, COUNT(DISTINCT subscriber) AS unique_subscribers,
       MAX(last_seen) AS last_seen
FROM subscriber_stats
WHERE timestamp >= {_AS_OF} - INTERVAL 24 HOUR AND timestamp <= {_AS_OF}
GROUP BY second_party ORDER BY total_bytes DESC, second_party LIMIT 10
"""

ANOMALY_SUMMARY_SQL = f"""
SELECT severity, COUNT(*) AS anomaly_count, COUNT(DISTINCT subscriber) AS affected_subscribers
FROM traffic_anomalies
WHERE timestamp >= {_AS_OF} - INTERVAL 24 HOUR AND timestamp <= {_AS_OF}
GROUP BY severity
ORDER BY CASE severity WHEN 'CRITICAL' THEN 0 WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 3 ELSE 4 END,
         severity
"""

ANOMALY_BREAKDOWN_SQL = f"""
SELECT severity, anomaly_type, COUNT(*) AS count
FROM traffic_anomalies
WHERE timestamp >= {_AS_OF} - INTERVAL 24 HOUR AND timestamp <= {_AS_OF}
GROUP BY severity, anomaly_type ORDER BY count DESC, severity, anomaly_type
"""

TOP_SUBSCRIBERS_BY_BYTES_SQL = f"""
SELECT subscriber, CAST(SUM(bytes) AS BIGINT) AS total_bytes
FROM subscriber_stats
WHERE timestamp > {_AS_OF} - INTERVAL 24 HOUR AND timestamp <= {_AS_OF}
GROUP BY subscriber ORDER BY total_bytes DESC, subscriber LIMIT 10
"""

CRITICAL_ANOMALIES_RECENT_SQL = f"""
SELECT timestamp, detection_time, subscriber, second_party, anomaly_type, severity, anomaly_score,
       current_value, baseline_value, description
FROM traffic_anomalies
WHERE severity = 'CRITICAL' AND detection_time > {_AS_OF} - INTERVAL 1 HOUR AND detection_time <= {_AS_OF}
ORDER BY detection_time DESC, timestamp DESC, subscriber, second_party LIMIT 100
"""

COMMON_DESTINATIONS_SQL = f"""
SELECT second_party, COUNT(*) AS connections, CAST(SUM(bytes) AS BIGINT) AS total_bytes
FROM subscriber_stats
WHERE timestamp > {_AS_OF} - INTERVAL 24 HOUR AND timestamp <= {_AS_OF}
GROUP BY second_party ORDER BY total_bytes DESC, second_party LIMIT 20
"""

TODAYS_SPIKES_SQL = f"""
SELECT timestamp, detection_time, subscriber, second_party, anomaly_type, severity, anomaly_score,
       current_value, baseline_value, description
FROM traffic_anomalies
WHERE anomaly_type = 'TRAFFIC_SPIKE' AND timestamp >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND timestamp <= {_AS_OF}
ORDER BY timestamp DESC
"""

DESTINATIONS_BY_PACKETS_SQL = f"""
SELECT second_party, CAST(SUM(packets) AS BIGINT) AS packets, CAST(SUM(bytes) AS BIGINT) AS bytes
FROM global_stats
WHERE timestamp >= {_AS_OF} - INTERVAL 24 HOUR AND timestamp <= {_AS_OF}
  AND (epoch_us(timestamp) - epoch_us(timestamp) % 30000000) % 600000000 = 0
GROUP BY second_party ORDER BY packets DESC, second_party LIMIT 10
"""

TOTAL_USAGE_SQL = f"""
SELECT CAST(SUM(bytes) AS BIGINT) AS total_bytes FROM subscriber_stats
WHERE timestamp >= {_AS_OF} - INTERVAL 6 HOUR AND timestamp <= {_AS_OF}
"""

SUBSCRIBER_REPORT_JOB_SQL = f"""
WITH given AS (
  SELECT subscriber, 'statistics' AS section, timestamp, second_party, bytes, NULL::TIMESTAMPTZ AS detection_time,
         NULL::VARCHAR AS anomaly_type, NULL::VARCHAR AS severity FROM subscriber_stats
  UNION ALL
  SELECT subscriber, 'anomalies', timestamp, second_party, current_value, detection_time, anomaly_type, severity FROM traffic_anomalies
)
SELECT subscriber, section,
       CAST(row_number() OVER (PARTITION BY subscriber, section ORDER BY detection_time DESC, timestamp DESC, second_party, anomaly_type,
                               severity, bytes) AS INTEGER) AS rank,
       timestamp, second_party, bytes, detection_time, anomaly_type, severity
FROM given
WHERE timestamp >= {_AS_OF} - INTERVAL 24 HOUR AND timestamp <= {_AS_OF}
QUALIFY rank <= 100
"""

SPIKE_THRESHOLD_BACKTEST_SQL = """
WITH minutes AS (
  SELECT date_trunc('minute', timestamp) AS window_end, subscriber, second_party, SUM(bytes) AS bytes
  FROM (SELECT DISTINCT * FROM subscriber_stats) GROUP BY ALL
), compared AS (
  SELECT *, COUNT(*) OVER baseline AS n, SUM(bytes) OVER baseline AS total FROM minutes
  WINDOW baseline AS (PARTITION BY subscriber, second_party ORDER BY window_end ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
), judged AS (
  SELECT *, CAST(threshold AS DOUBLE) AS t, n >= 3 AND total > 0 AND bytes * n >= threshold * total AS spike
  FROM compared, (VALUES (2), (3), (4), (5), (8)) v(threshold)
)
SELECT t AS threshold, CAST(window_end AS DATE) AS day, COUNT(*) AS windows, COUNT(*) FILTER (spike) AS spikes,
       COUNT(DISTINCT subscriber) FILTER (spike) AS affected_subscribers
FROM judged GROUP BY ALL
"""
