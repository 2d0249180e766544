"""Reports over the stored tables agree with their reference SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir, duckdb_rows, rows_of, same_rows
from tidepool.plans import monitoring as mp
from tidepool.plans import reports as rp
from tidepool.plans import traffic as tp

TABLES = ["subscriber_stats", "global_stats", "traffic_anomalies", "subscribers"]

# (query, reference SQL, whether row order is part of the result)
CASES = [
    (rp.recent_subscriber_stats_query, rp.RECENT_SUBSCRIBER_STATS_SQL, True),
    (rp.recent_global_stats_query, rp.RECENT_GLOBAL_STATS_SQL, True),
    (rp.recent_anomalies_query, rp.RECENT_ANOMALIES_SQL, True),
    (rp.subscriber_summary_query, rp.SUBSCRIBER_SUMMARY_SQL, True),
    (rp.subscriber_activity_query, rp.SUBSCRIBER_ACTIVITY_SQL, True),
    (rp.top_destinations_query, rp.TOP_DESTINATIONS_SQL, True),
    (rp.top_destinations_last_seen_query, rp.TOP_DESTINATIONS_LAST_SEEN_SQL, True),
    (rp.anomaly_summary_query, rp.ANOMALY_SUMMARY_SQL, True),
    (rp.anomaly_breakdown_query, rp.ANOMALY_BREAKDOWN_SQL, True),
    (rp.top_subscribers_by_bytes_query, rp.TOP_SUBSCRIBERS_BY_BYTES_SQL, True),
    (rp.critical_anomalies_recent_query, rp.CRITICAL_ANOMALIES_RECENT_SQL, True),
    (rp.common_destinations_query, rp.COMMON_DESTINATIONS_SQL, True),
    (rp.todays_spikes_query, rp.TODAYS_SPIKES_SQL, False),
    (rp.destinations_by_packets_query, rp.DESTINATIONS_BY_PACKETS_SQL, True),
    (rp.total_usage_query, rp.TOTAL_USAGE_SQL, True),
    (rp.subscriber_report_job_query, rp.SUBSCRIBER_REPORT_JOB_SQL, False),
    (rp.spike_threshold_backtest_query, rp.SPIKE_THRESHOLD_BACKTEST_SQL, False),
    (tp.subscriber_dimension_query, tp.SUBSCRIBER_DIMENSION_SQL, False),
    (tp.alert_feed_query, tp.ALERT_FEED_SQL, False),
    (mp.insert_lag_report_query, mp.INSERT_LAG_REPORT_SQL, True),
    (mp.stored_table_dedup_query, mp.STORED_TABLE_DEDUP_SQL, False),
    (mp.anomaly_rate_by_key_query, mp.ANOMALY_RATE_BY_KEY_SQL, False),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, folder, query, sql, ordered):
    tables = data_dir(folder)
    got = rows_of(query(spark, tables))
    want = duckdb_rows(sql, tables, TABLES)
    assert same_rows(got, want, ordered), (got[:5], want[:5])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quarantine_summary_counts_every_reject(spark, folder):
    from tidepool.operators import packets

    tables = data_dir(folder)
    topic = spark.read.parquet(f"{tables}/packet_messages.parquet")
    summary = mp.quarantine_summary_query(spark, tables).agg({"messages": "sum"}).first()[0]
    assert summary == packets.packet_rejects(topic).count()


def test_todays_spikes_order(spark):
    rows = rows_of(rp.todays_spikes_query(spark, data_dir("sf0.01")))
    stamps = [r[0] for r in rows]
    assert stamps == sorted(stamps, reverse=True)


def test_dashboard_sections(spark):
    tables = data_dir("sf0.01")
    dash = rp.dashboard_report_query(spark, tables).collect()
    subs = [r for r in dash if r.section == "subscribers"]
    summary = rp.subscriber_summary_query(spark, tables).collect()
    assert [(r.label, r.total_bytes, r.row_count, r.distinct_count) for r in subs] == [
        (r.subscriber, r.total_bytes, r.connection_count, r.unique_destinations) for r in summary
    ]
    assert [r.rank for r in subs] == list(range(1, len(subs) + 1))
    sev = [r for r in dash if r.section == "severities"]
    assert all(r.total_bytes is None and r.readable_bytes is None for r in sev)


def test_readable_bytes(spark):
    from tidepool.functions.text import readable_bytes

    values = [0, 1, 1023, 1024, 1536, 1048575, 1048576, 5 * 1024 ** 3 + 1, 3 * 1024 ** 4, 2000 * 1024 ** 4, None]
    df = spark.createDataFrame([(v,) for v in values], "n long")
    got = [r[0] for r in df.select(readable_bytes("n")).collect()]
    assert got == ["0 B", "1.00 B", "1023.00 B", "1.00 KB", "1.50 KB", "1024.00 KB", "1.00 MB", "5.00 GB",
                   "3.00 TB", "2000.00 TB", None]


def test_anomaly_rate_counts_repeats_once(spark):
    anomalies = spark.sql("""select timestamp'2026-03-01 10:00:00' timestamp, 'a' subscriber, 'x' second_party, kind
                             from values ('spike'), ('spike'), ('new') t(kind)""")
    stats = spark.sql("""select cast(t as timestamp) timestamp, s subscriber, 'x' second_party from values
                         ('2026-03-01 10:00:00', 'a'), ('2026-03-01 10:00:30', 'a'), ('2026-03-01 10:01:00', 'a'),
                         ('2026-03-01 10:01:00', 'a'), ('2026-03-02 00:00:00', 'b') v(t, s)""")
    rows = {r.subscriber: (r.anomalies, r.active_minutes, r.anomaly_rate)
            for r in mp.anomaly_rate_by_key(anomalies, stats).collect()}
    assert rows == {"a": (2, 2, 1.0), "b": (0, 1, 0.0)}
    only = mp.anomaly_rate_by_key(anomalies, stats.where("false")).collect()
    assert [(r.anomalies, r.active_minutes, r.anomaly_rate) for r in only] == [(2, 0, None)]


def test_reports_take_subscriber_severity_hours_and_limit(spark):
    from tidepool.operators import reports

    stats = spark.sql("""select timestamp'2026-03-01 12:00:00' - make_interval(0, 0, 0, 0, h) timestamp, s subscriber,
                         'x' second_party, cast(h as long) bytes from values (0, 'a'), (1, 'a'), (2, 'b'), (5, 'a') t(h, s)""")
    got = reports.recent_subscriber_stats(stats, "2026-03-01 12:00:00", hours=3, subscriber="a").collect()
    assert [r.bytes for r in got] == [0, 1]
    got = reports.recent_subscriber_stats(stats, "2026-03-01 12:00:00", hours=6, limit=3).collect()
    assert [r.bytes for r in got] == [0, 1, 2]


def test_subscriber_report_equals_a_sort_per_subscriber(spark):
    from tidepool.operators import reports

    stats = spark.range(3000).selectExpr(
        "timestamp'2026-03-01 12:00:00' - make_interval(0, 0, 0, 0, 0, 0, (id * 7) % 500) as timestamp", "if(id % 50 = 0, 'tv', 'unknown') as subscriber",
        "concat('x', id % 3) as second_party", "id % 11 as bytes")
    found = spark.sql("""select timestamp'2026-03-01 11:00:00' timestamp, d detection_time, s subscriber, 'x' second_party, 'NEW' anomaly_type,
                         v severity, cast(5 as long) current_value from values (timestamp'2026-03-01 11:01:00', 'tv', 'LOW'),
                         (timestamp'2026-03-01 11:02:00', 'tv', 'HIGH'), (timestamp'2026-03-01 11:00:00', 'alone', 'LOW') t(d, s, v)""")
    report = reports.subscriber_report(stats, found, "2026-03-01 12:00:00", limit=40).collect()
    for subscriber in ("tv", "unknown"):
        rows = [r for r in stats.collect() if r.subscriber == subscriber]
        want = sorted(((-r.timestamp.timestamp(), r.second_party, r.bytes) for r in rows))[:40]
        got = sorted((r for r in report if (r.subscriber, r.section) == (subscriber, "statistics")), key=lambda r: r["rank"])
        assert [(-r.timestamp.timestamp(), r.second_party, r.bytes) for r in got] == want
    anomalies = sorted((r.subscriber, r["rank"], r.severity) for r in report if r.section == "anomalies")
    assert anomalies == [("alone", 1, "LOW"), ("tv", 1, "HIGH"), ("tv", 2, "LOW")]
    low = reports.subscriber_report(stats, found, "2026-03-01 12:00:00", severity="LOW").where("section = 'anomalies'")
    assert sorted((r.subscriber, r["rank"]) for r in low.collect()) == [("alone", 1), ("tv", 1)]
