"""Reports over the stored statistics and anomaly tables.

Every report filters on a lookback ``as_of - hours <= timestamp <= as_of``
(the example questions use a strict lower bound). The bounds are literals, so
Parquet row-group statistics skip old data, and when a stored table carries the
``date`` partition column written by the sinks, the same bounds prune whole
partitions.

Top-k reports end in ``orderBy(...).limit(k)``, which Spark plans as a
per-task top-k followed by a single small merge (``TakeOrderedAndProject``);
grouped reports use partial/final hash aggregation. Ties are broken on the
remaining key columns so results are deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.text import readable_bytes

DEFAULT_AS_OF = dt.datetime(2026, 3, 1, 18, 0, 0)
SHARES = 64
SEVERITY_ORDER = ["CRITICAL", "HIGH", "MEDIUM", "LOW"]


def _ts(value: dt.datetime | str) -> Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def lookback(df: DataFrame, column: str, as_of: dt.datetime | str, hours: float,
             strict_lower: bool = False) -> DataFrame:
    """Rows with ``as_of - hours <= column <= as_of`` (``<`` on the left when ``strict_lower``)."""
    upper = _ts(as_of)
    lower = upper - F.make_dt_interval(secs=F.lit(float(hours) * 3600.0).cast("decimal(18,6)"))
    col = F.col(column)
    cond = (col > lower if strict_lower else col >= lower) & (col <= upper)
    if "date" in df.columns:
        cond = cond & (F.col("date") >= F.to_date(lower)) & (F.col("date") <= F.to_date(upper))
    return df.where(cond)


def _given(value: str | None) -> bool:
    return value is not None and value != ""


def recent_subscriber_stats(stats: DataFrame, as_of=DEFAULT_AS_OF, hours: float = 1,
                            subscriber: str | None = None, limit: int = 100) -> DataFrame:
    rows = lookback(stats, "timestamp", as_of, hours)
    if _given(subscriber):
        rows = rows.where(F.col("subscriber") == F.lit(subscriber))
    return (
        rows.select("timestamp", "subscriber", "second_party", "bytes")
        .orderBy(F.col("timestamp").desc(), "subscriber", "second_party", "bytes")
        .limit(limit)
    )


def recent_global_stats(stats: DataFrame, as_of=DEFAULT_AS_OF, hours: float = 1, limit: int = 100) -> DataFrame:
    return (
        lookback(stats, "timestamp", as_of, hours)
        .select("timestamp", "second_party", "packets", "bytes")
        .orderBy(F.col("timestamp").desc(), "second_party", "packets", "bytes")
        .limit(limit)
    )


ANOMALY_OUT = [
    "timestamp", "detection_time", "subscriber", "second_party", "anomaly_type", "severity",
    "anomaly_score", "current_value", "baseline_value", "description",
]


def recent_anomalies(anomalies: DataFrame, as_of=DEFAULT_AS_OF, hours: float = 1, subscriber: str | None = None,
                     severity: str | None = None, limit: int = 100) -> DataFrame:
    rows = lookback(anomalies, "timestamp", as_of, hours)
    if _given(subscriber):
        rows = rows.where(F.col("subscriber") == F.lit(subscriber))
    if _given(severity):
        rows = rows.where(F.col("severity") == F.lit(severity))
    return (
        rows.select(*ANOMALY_OUT)
        .orderBy(F.col("detection_time").desc(), F.col("timestamp").desc(), "subscriber", "second_party",
                 "anomaly_type")
        .limit(limit)
    )


def _subscriber_totals(stats: DataFrame, as_of, hours: float) -> DataFrame:
    return lookback(stats, "timestamp", as_of, hours).groupBy("subscriber").agg(
        F.sum("bytes").alias("total_bytes"),
        F.count(F.lit(1)).alias("connection_count"),
        F.count_distinct("second_party").alias("unique_destinations"),
        F.max("timestamp").alias("last_activity"),
    )


def subscriber_summary(stats: DataFrame, as_of=DEFAULT_AS_OF, hours: float = 24, limit: int = 10) -> DataFrame:
    return (
        _subscriber_totals(stats, as_of, hours)
        .select("subscriber", "total_bytes", "connection_count", "unique_destinations")
        .orderBy(F.col("total_bytes").desc(), "subscriber")
        .limit(limit)
    )


def subscriber_activity(stats: DataFrame, as_of=DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    return (
        _subscriber_totals(stats, as_of, hours)
        .select("subscriber", "connection_count", "total_bytes", "unique_destinations", "last_activity")
        .orderBy(F.col("total_bytes").desc(), "subscriber")
    )


def _destination_totals(stats: DataFrame, as_of, hours: float) -> DataFrame:
    return lookback(stats, "timestamp", as_of, hours).groupBy("second_party").agg(
        F.count(F.lit(1)).alias("connection_count"),
        F.sum("bytes").alias("total_bytes"),
        F.count_distinct("subscriber").alias("unique_subscribers"),
        F.max("last_seen").alias("last_seen"),
    )


def top_destinations(stats: DataFrame, as_of=DEFAULT_AS_OF, hours: float = 24, limit: int = 10) -> DataFrame:
    return (
        _destination_totals(stats, as_of, hours)
        .select(F.col("second_party").alias("destination"), "connection_count", "total_bytes",
                "unique_subscribers")
        .orderBy(F.col("total_bytes").desc(), "destination")
        .limit(limit)
    )


def top_destinations_last_seen(stats: DataFrame, as_of=DEFAULT_AS_OF, hours: float = 24,
                               limit: int = 10) -> DataFrame:
    return (
        _destination_totals(stats, as_of, hours)
        .select("second_party", "total_bytes", "unique_subscribers", "last_seen")
        .orderBy(F.col("total_bytes").desc(), "second_party")
        .limit(limit)
    )


def severity_rank(col: Column) -> Column:
    """CRITICAL=0, HIGH=1, MEDIUM=2, LOW=3, anything else 4 (then ordered by name)."""
    rank = F.lit(len(SEVERITY_ORDER))
    for i, name in reversed(list(enumerate(SEVERITY_ORDER))):
        rank = F.when(col == F.lit(name), F.lit(i)).otherwise(rank)
    return rank


def anomaly_summary(anomalies: DataFrame, as_of=DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    return (
        lookback(anomalies, "timestamp", as_of, hours)
        .groupBy("severity")
        .agg(F.count(F.lit(1)).alias("anomaly_count"), F.count_distinct("subscriber").alias("affected_subscribers"))
        .orderBy(severity_rank(F.col("severity")), "severity")
    )


def anomaly_breakdown(anomalies: DataFrame, as_of=DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    return (
        lookback(anomalies, "timestamp", as_of, hours)
        .groupBy("severity", "anomaly_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), "severity", "anomaly_type")
    )


def dashboard_report(stats: DataFrame, anomalies: DataFrame, as_of=DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    """The summary dashboard: top subscribers, top destinations and severities, one lookback, one table."""
    def numbered(df: DataFrame, section: str, label: str, total: Column, rows: str, distinct: str,
                 order: list[Column]) -> DataFrame:
        w = Window.orderBy(*order)
        return df.select(
            F.lit(section).alias("section"),
            F.row_number().over(w).cast("int").alias("rank"),
            F.col(label).alias("label"),
            total.cast("long").alias("total_bytes"),
            F.col(rows).cast("long").alias("row_count"),
            F.col(distinct).cast("long").alias("distinct_count"),
        )

    subs = numbered(subscriber_summary(stats, as_of, hours), "subscribers", "subscriber", F.col("total_bytes"),
                    "connection_count", "unique_destinations", [F.col("total_bytes").desc(), F.col("subscriber")])
    dests = numbered(top_destinations(stats, as_of, hours, 10), "destinations", "destination",
                     F.col("total_bytes"), "connection_count", "unique_subscribers",
                     [F.col("total_bytes").desc(), F.col("destination")])
    sev = numbered(anomaly_summary(anomalies, as_of, hours), "severities", "severity", F.lit(None),
                   "anomaly_count", "affected_subscribers",
                   [severity_rank(F.col("severity")), F.col("severity")])
    out = subs.unionByName(dests).unionByName(sev)
    return out.select("section", "rank", "label", "total_bytes", readable_bytes("total_bytes").alias("readable_bytes"),
                      "row_count", "distinct_count")


def subscriber_report(stats: DataFrame, anomalies: DataFrame, as_of=DEFAULT_AS_OF, hours: float = 24, limit: int = 100,
                      severity: str | None = None) -> DataFrame:
    """Every subscriber's newest ``limit`` statistics rows and anomalies, numbered by ``rank`` in each ``section``.

    A null means that the section has no such field. The newest rows are found in
    two steps, first within shares of a subscriber's rows, so that no task sorts all of
    ``unknown``.
    """
    text, time = F.lit(None).cast("string"), F.lit(None).cast("timestamp")
    statistics = lookback(stats, "timestamp", as_of, hours).select(
        "subscriber", F.lit("statistics").alias("section"), "timestamp", "second_party", "bytes", time.alias("detection_time"),
        text.alias("anomaly_type"), text.alias("severity"))
    found = lookback(anomalies, "timestamp", as_of, hours)
    if _given(severity):
        found = found.where(F.col("severity") == F.lit(severity))
    rows = statistics.unionByName(found.select(
        "subscriber", F.lit("anomalies").alias("section"), "timestamp", "second_party", F.col("current_value").alias("bytes"),
        "detection_time", "anomaly_type", "severity"))
    newest = F.col("detection_time").desc(), F.col("timestamp").desc(), "second_party", "anomaly_type", "severity", "bytes"
    share = F.pmod(F.xxhash64("timestamp", "second_party", "bytes"), F.lit(SHARES))
    for group in (["subscriber", "section", share], ["subscriber", "section"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*newest))).where(F.col("rank") <= limit)
    return rows.select("subscriber", "section", "rank", "timestamp", "second_party", "bytes", "detection_time", "anomaly_type", "severity")


# --- the advertised example questions -------------------------------------------------------------


def top_subscribers_by_bytes(stats: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return (
        lookback(stats, "timestamp", as_of, 24, strict_lower=True)
        .groupBy("subscriber").agg(F.sum("bytes").alias("total_bytes"))
        .orderBy(F.col("total_bytes").desc(), "subscriber")
        .limit(10)
    )


def critical_anomalies_recent(anomalies: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return (
        lookback(anomalies.where(F.col("severity") == "CRITICAL"), "detection_time", as_of, 1, strict_lower=True)
        .select(*ANOMALY_OUT)
        .orderBy(F.col("detection_time").desc(), F.col("timestamp").desc(), "subscriber", "second_party")
        .limit(100)
    )


def common_destinations(stats: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return (
        lookback(stats, "timestamp", as_of, 24, strict_lower=True)
        .groupBy("second_party")
        .agg(F.count(F.lit(1)).alias("connections"), F.sum("bytes").alias("total_bytes"))
        .orderBy(F.col("total_bytes").desc(), "second_party")
        .limit(20)
    )


def todays_spikes(anomalies: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    upper = _ts(as_of)
    day = F.date_trunc("day", upper)
    rows = anomalies.where(
        (F.col("anomaly_type") == "TRAFFIC_SPIKE") & (F.col("timestamp") >= day) & (F.col("timestamp") <= upper)
    )
    if "date" in anomalies.columns:
        rows = rows.where(F.col("date") == F.to_date(upper))
    return rows.select(*ANOMALY_OUT).orderBy(F.col("timestamp").desc())


def destinations_by_packets(global_stats: DataFrame, as_of=DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    """Packets per second party counted once: only windows ending on a 600 s boundary, which do not overlap."""
    micros = F.unix_micros(F.col("timestamp"))
    end = micros - F.pmod(micros, F.lit(30_000_000))
    return (
        lookback(global_stats, "timestamp", as_of, hours)
        .where(F.pmod(end, F.lit(600_000_000)) == 0)
        .groupBy("second_party")
        .agg(F.sum("packets").alias("packets"), F.sum("bytes").alias("bytes"))
        .orderBy(F.col("packets").desc(), "second_party")
        .limit(10)
    )


def total_usage(stats: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return lookback(stats, "timestamp", as_of, 6).agg(F.sum("bytes").alias("total_bytes"))
