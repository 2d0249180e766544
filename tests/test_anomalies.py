"""Anomaly rules: boundary cases per key, and equality with a plain sequential detector."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import data_dir
from tidepool.plans import traffic as tp

START = dt.datetime(2026, 3, 1, 0, 0)


def _stats(spark, byte_series, subscriber="phone", party="host.example"):
    rows = [(START + dt.timedelta(minutes=i + 1), subscriber, party, 1, b, START) for i, b in enumerate(byte_series)]
    return spark.createDataFrame(
        rows, "window_end timestamp, subscriber string, second_party string, packets long, bytes long, "
              "last_seen timestamp")


CASES = [
    ([100, 100, 9000], []),
    ([100, 100, 100, 299], []),
    ([100, 100, 100, 300], [(4, "TRAFFIC_SPIKE", "MEDIUM", 3.0)]),
    ([100, 100, 100, 325], [(4, "TRAFFIC_SPIKE", "MEDIUM", 3.25)]),
    ([100, 100, 100, 400], [(4, "TRAFFIC_SPIKE", "HIGH", 4.0)]),
    ([100, 100, 100, 500], [(4, "TRAFFIC_SPIKE", "CRITICAL", 5.0)]),
    ([100, 100, 100, 500, 500], [(4, "TRAFFIC_SPIKE", "CRITICAL", 5.0)]),
    ([900] + [100] * 10 + [300], [(12, "TRAFFIC_SPIKE", "MEDIUM", 3.0)]),
    ([0, 0, 0, 500], []),
    ([1000] * 4, []),
    ([2000] * 5, [(4, "NEW_CONNECTION", "LOW", 1.0)]),
    ([1000, 1000, 1000, 5000], [(4, "NEW_CONNECTION", "LOW", 1.0), (4, "TRAFFIC_SPIKE", "CRITICAL", 5.0)]),
    ([2000, 2000, 2000, 200], []),
    ([2000, 2000, 2000, 199], [(4, "TRAFFIC_DROP", "MEDIUM", 10.0503)]),
    ([2000, 2000, 2000, 0], [(4, "TRAFFIC_DROP", "MEDIUM", 2000.0)]),
    ([20000, 20000, 20000, 1500], [(4, "NEW_CONNECTION", "LOW", 1.0), (4, "TRAFFIC_DROP", "MEDIUM", 13.3333)]),
]


def test_half_up_rendering(spark):
    # 2.5 renders as 3 and 3.25 as 3.3: half up on the shortest decimal form
    from pyspark.sql import functions as F

    from tidepool.functions.text import fixed

    df = spark.createDataFrame([(2.5, 3.25, 0.125)], "a double, b double, c double")
    row = df.select(fixed(F.col("a"), 0), fixed(F.col("b"), 1), fixed(F.col("c"), 2)).first()
    assert tuple(row) == ("3", "3.3", "0.13")


def _sequential(rows):
    """A direct, row-by-row reading of the detector, independent of window functions."""
    history: dict = {}
    out = []
    for r in sorted(rows, key=lambda r: (r.subscriber, r.second_party, r.window_end)):
        key = (r.subscriber, r.second_party)
        past = history.setdefault(key, [])
        n = len(past)
        mean = sum(past) / n if n else 0.0
        x = r.bytes
        if n >= 3 and mean > 0 and x / mean >= 3:
            out.append((r.window_end, key, "TRAFFIC_SPIKE", round(x / mean, 9)))
        if n == 3 and x > 1000:
            out.append((r.window_end, key, "NEW_CONNECTION", 1.0))
        if n >= 3 and mean > 1000 and x < mean * 0.1:
            out.append((r.window_end, key, "TRAFFIC_DROP", round(mean / max(x, 1), 9)))
        past.append(x)
        del past[:-10]
    return sorted(out)


def _evidence_by_hand(packets):
    """The evidence of every anomaly, from single packets and a row-by-row detector."""
    parts: dict = {}
    for p in packets:
        end = p.arrival_ts.replace(second=0, microsecond=0) + dt.timedelta(minutes=1)
        window = parts.setdefault((p.subscriber, p.second_party), {}).setdefault(end, {})
        count = window.setdefault((p.traffic_type, p.protocols or ""), [0, 0])
        count[0] += 1
        count[1] += p.frame_len or 0
    total = lambda window: sum(size for _, size in window.values())
    for key, windows in parts.items():
        ends = sorted(windows)
        for at, end in enumerate(ends):
            frame = ends[max(at - 10, 0):at]
            n, x = len(frame), total(windows[end])
            mean = sum(total(windows[e]) for e in frame) / n if n else 0
            kinds = [kind for kind, fires in (("TRAFFIC_SPIKE", n >= 3 and mean > 0 and x / mean >= 3), ("NEW_CONNECTION", n == 3 and x > 1000),
                                              ("TRAFFIC_DROP", n >= 3 and mean > 1000 and x < mean * 0.1)) if fires]
            for part in {p for e in (*frame, end) for p in windows[e]}:
                before = sum(windows[e].get(part, (0, 0))[1] for e in frame)
                for kind in kinds:
                    yield (end, *key, kind, *part, *windows[end].get(part, (0, 0)), round(before / n, 6))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_evidence_equals_a_reading_of_single_packets(spark, folder):
    packets = tp.enriched_packets(spark, data_dir(folder)).select(
        "arrival_ts", "subscriber", "second_party", "traffic_type", "protocols", "frame_len").collect()
    got = sorted((*r[:8], round(r.baseline_bytes, 6)) for r in tp.anomaly_evidence_query(spark, data_dir(folder)).collect())
    assert got == sorted(_evidence_by_hand(packets)) and got


def test_evidence_adds_up_to_the_anomaly(spark):
    sums: dict = {}
    for r in tp.anomaly_evidence_query(spark, data_dir("sf0.01")).collect():
        total = sums.setdefault(r[:4], [0, 0.0])
        total[0] += r.bytes
        total[1] += r.baseline_bytes
    found = tp.detect_anomalies_query(spark, data_dir("sf0.01")).collect()
    assert len(sums) == len(found)
    for a in found:
        current, baseline = sums[a.timestamp, a.subscriber, a.second_party, a.anomaly_type]
        assert current == a.current_value
        assert a.anomaly_type == "NEW_CONNECTION" or baseline == pytest.approx(a.baseline_value)
