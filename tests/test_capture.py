"""Capture lines: triage, flattening, host exclusion, name cache, messages and counts."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest


def _lines(spark, lines, node="cap-a"):
    return spark.createDataFrame([(i, node, t) for i, t in enumerate(lines)], "line_id long, node string, line string")


def _packet_line(layers, timestamp="1772409609170"):
    return json.dumps({"timestamp": timestamp, "layers": layers})


IP = {"ip_ip_src": "10.0.0.2", "ip_ip_dst": "198.18.0.1", "ip_ip_src_host": "10.0.0.2", "ip_ip_dst_host": "198.18.0.1",
      "ip_ip_proto": "6"}


def _flat(spark, pairs):
    return spark.createDataFrame(
        [(i, s, d, sh, dh) for i, (s, d, sh, dh) in enumerate(pairs)],
        "line_id long, source_ip string, dest_ip string, source_hostname string, dest_hostname string")


def test_subscriber_file(spark, tmp_path):
    from tidepool.operators.enrich import subscriber_dimension
    from tidepool.sources.subscriber_file import read_subscriber_file

    # made-up subscriber map with a repeated key
    (tmp_path / "subscribers.json").write_text(
        '{"10.0.0.2": {"subscriber": "tv", "machineId": "m1", "mac": "02:00:00:00:00:02"},\n'
        ' "10.0.0.3": {"subscriber": "pc", "mac": "02:00:00:00:00:03"},\n'
        ' "10.0.0.2": {"subscriber": "tv2", "machineId": null, "mac": "02:00:00:00:00:04"}}')
    rows = read_subscriber_file(spark, str(tmp_path / "subscribers.json"))
    dim = {r.ip: (r.subscriber, r.machine_id, r.mac) for r in subscriber_dimension(rows).collect()}
    assert dim == {"10.0.0.2": ("tv2", None, "02:00:00:00:00:04"), "10.0.0.3": ("pc", None, "02:00:00:00:00:03")}
    assert read_subscriber_file(spark, str(tmp_path / "missing.json")).count() == 0
