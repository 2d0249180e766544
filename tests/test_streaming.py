"""Streams equal batch: several micro-batches, a stop and restart from the checkpoint, and the batch load."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tidepool.plans import traffic as tp
from tidepool.plans import traffic_load as tl
from tidepool.sources.tables import read_table, table_path


def _split(table_file: str, folder: str, parts: int, order: str) -> list[str]:
    """Write a table as ``parts`` files in ``order`` order, returning the file paths (oldest first)."""
    table = pq.read_table(table_file).sort_by(order)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def _rows(df, columns):
    return sorted(tuple(str(v) for v in r) for r in df.select(*columns).collect())


def _two_partitions(table_file: str, folder: str) -> list[str]:
    """The topic dealt to two partitions, as files in which partition 0 runs far ahead of partition 1."""
    table = pq.read_table(table_file).sort_by([("arrival_ts", "ascending"), ("msg_offset", "ascending")])
    which = pa.array([i % 2 for i in range(table.num_rows)], pa.int32())
    table = table.set_column(table.schema.get_field_index("msg_partition"), "msg_partition", which)
    os.makedirs(folder)
    paths = []
    for part in (0, 1):
        rows = table.filter(pc.equal(table["msg_partition"], part))
        size = -(-rows.num_rows // 3)
        for k in range(3):
            path = os.path.join(folder, f"part-{part}-{k}.parquet")
            pq.write_table(rows.slice(k * size, size), path)
            os.utime(path, (1_000_000 + len(paths), 1_000_000 + len(paths)))
            paths.append(path)
    return [paths[k] for k in (0, 1, 3, 2, 4, 5)]


def _deliver(paths: list[str], inbox: str) -> None:
    os.makedirs(inbox, exist_ok=True)
    for path in paths:
        os.link(path, os.path.join(inbox, os.path.basename(path)))


def test_loads_with_equal_offset_statistics_both_stay(spark, tmp_path):
    source = data_dir("odd")
    topic = read_table(spark, source, "packet_messages")
    subscribers = read_table(spark, source, "subscribers")
    loads = {tl.traffic_batch_load(spark, topic.where(topic.msg_offset.isin(offsets)), subscribers, str(tmp_path))
             for offsets in ([0, 3, 4, 7], [0, 2, 5, 7])}
    assert len(loads) == 2
    stored = read_table(spark, str(tmp_path), "subscriber_stats")
    assert {row.load_id for row in stored.select("load_id").distinct().collect()} == loads
    quarantined = read_table(spark, str(tmp_path), "quarantine").count()
    assert quarantined + tp.parsed_packets(spark, source).where("msg_offset in (0,2,3,4,5,7)").count() >= 6


@pytest.mark.parametrize("table", ["subscriber_stats"])
def test_reports_prune_dates_on_stored_tables(spark, tmp_path, table):
    from tidepool.operators import reports

    out_dir = str(tmp_path / "stored")
    source = data_dir("odd")
    topic = read_table(spark, source, "packet_messages").select("msg_offset", "arrival_ts", "value")
    tl.traffic_batch_load(spark, topic, read_table(spark, source, "subscribers"), out_dir)
    stored = spark.read.parquet(table_path(out_dir, table))
    plan = reports.subscriber_summary(stored, as_of="2026-03-03 12:00:00")._jdf.queryExecution().executedPlan()
    assert "PartitionFilters: [isnotnull(date" in plan.toString()
