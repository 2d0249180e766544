"""Loads beside rows that are already stored, and the dashboard over both."""

from __future__ import annotations

from tests.conftest import data_dir, rows_of
from tidepool.operators import reports
from tidepool.plans import traffic_load as tl
from tidepool.sources.tables import read_table

AS_OF = tl.DASHBOARD_AS_OF


def test_empty_topic_changes_nothing(spark, tmp_path):
    source = data_dir("odd")
    topic = read_table(spark, source, "packet_messages").limit(0)
    got = tl.traffic_dashboard_job(spark, topic, read_table(spark, source, "subscribers"), str(tmp_path), [source])
    given = [read_table(spark, source, name) for name in ("subscriber_stats", "traffic_anomalies")]
    assert rows_of(got) == rows_of(reports.dashboard_report(*given, AS_OF))
