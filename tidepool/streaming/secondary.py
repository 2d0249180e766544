"""Two more streaming jobs: running protocol totals, and the capture producer.

* Running totals read the topic from its earliest offset, attribute packets
  with the simple rule and emit one row per packet: one feed counts by
  (subscriber, protocol stack), a second by protocol stack alone. Packets are
  staged and counted once all topic partitions have passed them, so totals follow
  (arrival time, offset) order whatever the batches held. Each key's totals are
  stored per micro-batch and carried into the next.
* The capture producer turns new capture lines into packet messages and keeps
  running per-node counters (an update-mode streaming aggregate).

Every sink writes micro-batches with ``write_batch``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators import capture, enrich, packets, running
from tidepool.session import fresh_folder
from tidepool.sources.tables import read_table, read_table_if_exists, table_path
from tidepool.streaming import progress
from tidepool.streaming.jobs import topic_partitions
from tidepool.streaming.topic import batch_load_id, capture_line_stream, file_topic_stream, write_batch
from tidepool.streaming.traffic import HOUR, _start, hours, prepare_streaming

# feed -> (keys of its totals, columns copied from the packet)
FEEDS = {
    "running_subscriber_protocol": (["subscriber", "protocols"], [
        "msg_offset", "subscriber", "traffic_type", "protocols", "packet_time", "source_hostname", "dest_hostname"]),
    "running_global_protocol": (["protocols"], ["msg_offset", "protocols", "packet_time"]),
}
STAGED_SCHEMA = ("msg_partition int, msg_offset long, arrival_ts timestamp, subscriber string, traffic_type string, "
                 "protocols string, packet_time timestamp, source_hostname string, dest_hostname string, "
                 "frame_len int, accepted boolean, hour long")


def start_totals_ingest(spark: SparkSession, topic: DataFrame, dimension: DataFrame, out_dir: str,
                        trigger: dict | None = None):
    """Start the stream that parses and attributes each message once, into the stage that the totals read."""
    prepare_streaming(spark)
    parsed = enrich.subscriber_enrichment_simple(packets.parse_messages(topic), dimension)
    staged = parsed.withColumns({"accepted": F.col("reject_reason").isNull(), "hour": F.floor(F.unix_seconds("arrival_ts") / HOUR)})
    writer = staged.select(*[field.split()[0] for field in STAGED_SCHEMA.split(", ")]).writeStream.format("parquet").partitionBy("hour")
    writer = writer.option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "totals_ingest"))
    return writer.trigger(**(trigger or {"availableNow": True})).start(os.path.join(out_dir, "simple_packets"))


def count_on(spark: SparkSession, out_dir: str, before: int | None, until: int | None) -> None:
    """Add the packets that arrived from ``before`` until ``until`` (None: all) to both feeds."""
    load = progress.load_name(until)
    arrived = spark.read.parquet(os.path.join(out_dir, "simple_packets")).where("accepted").where(
        progress.between("arrival_ts", before, until) & hours(before, until))
    for feed, (keys, columns) in FEEDS.items():
        rows = running.running_totals(arrived, keys)
        sums = arrived.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("packets"), F.coalesce(F.sum(F.col("frame_len").cast("long")), F.lit(0)).alias("bytes"))
        path = os.path.join(out_dir, "totals", feed)
        if before is not None:
            earlier = spark.read.parquet(os.path.join(path, f"load_id={progress.load_name(before)}"))
            sums = sums.unionByName(earlier).groupBy(*keys).agg(
                F.sum("packets").alias("packets"), F.sum("bytes").alias("bytes"))
            carried = earlier.select(*[F.col(k).alias(f"_{k}") for k in keys], "packets", "bytes")
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
            rows = rows.join(carried, same, "left").withColumns({
                "packet_count": F.col("packet_count") + F.coalesce("packets", F.lit(0)),
                "total_bytes": F.col("total_bytes") + F.coalesce("bytes", F.lit(0))})
        write_batch(rows.select(*columns, "packet_count", "total_bytes"), os.path.join(out_dir, feed), load)
        write_batch(sums, path, load)


def start_running_totals(spark: SparkSession, out_dir: str, partitions: int, trigger: dict | None = None):
    """Start the running-total feeds over the stage of a topic with ``partitions`` partitions."""
    prepare_streaming(spark)
    for feed in FEEDS:  # what the end of an earlier input closed is counted again, in order
        stored = read_table_if_exists(spark, os.path.join(out_dir, feed, f"load_id={progress.load_name(None)}"))
        if stored is not None:
            write_batch(spark.createDataFrame([], stored.schema), os.path.join(out_dir, feed), progress.load_name(None))

    def sink(batch: DataFrame, batch_id: int) -> None:
        before, until, _ = progress.advance(batch, os.path.join(out_dir, "totals_progress"), batch_id, partitions)
        if until != before:
            count_on(spark, out_dir, before, until)

    # whole ingest batches at a time: the files of one aren't in order of arrival
    arrivals = spark.readStream.schema(STAGED_SCHEMA).parquet(os.path.join(out_dir, "simple_packets")).select("msg_partition", "arrival_ts")
    return _start(arrivals, os.path.join(out_dir, "_checkpoints", "running_totals"), sink, trigger)


def close_running_totals(spark: SparkSession, out_dir: str) -> None:
    """At the end of a bounded input, with the stream stopped: count the packets still held back."""
    count_on(spark, out_dir, progress.last_bound(spark, os.path.join(out_dir, "totals_progress")), None)


def stream_running_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-subscriber running-totals feed of the streaming job, over the whole stored topic."""
    out_dir = fresh_folder(spark, "stream-running-totals")
    topic = file_topic_stream(spark, table_path(tables_dir, "packet_messages"))
    dimension = enrich.subscriber_dimension(read_table(spark, tables_dir, "subscribers"))
    partitions = topic_partitions(spark, tables_dir)
    start_totals_ingest(spark, topic, dimension, out_dir).awaitTermination()
    start_running_totals(spark, out_dir, partitions).awaitTermination()
    close_running_totals(spark, out_dir)
    feed = spark.read.parquet(os.path.join(out_dir, "running_subscriber_protocol"))
    return feed.select(
        "msg_offset", "subscriber", "traffic_type", F.col("protocols").alias("protocol"), "packet_count",
        "total_bytes", F.col("packet_time").alias("last_seen"),
        F.col("source_hostname").alias("last_source_hostname"), F.col("dest_hostname").alias("last_dest_hostname"),
    )


def start_capture_producer(spark: SparkSession, lines: DataFrame, host_names: DataFrame, out_dir: str,
                           hosts=None, trigger: dict | None = None) -> list:
    """Start the capture producer: packet messages plus running per-node counters."""
    prepare_streaming(spark)
    flagged = capture.forward_lines(lines, host_names, hosts)
    messages_path = os.path.join(out_dir, "messages")
    counters_path = os.path.join(out_dir, "node_counters")

    def messages_sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("forwarded")).select("line_id", "node", "value"), messages_path,
                   batch_load_id(batch_id))

    def counters_sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, counters_path, batch_load_id(batch_id))

    counters = flagged.groupBy("node").agg(
        F.count(F.lit(1)).alias("lines_read"), F.count_if(F.col("forwarded")).cast("long").alias("packets_forwarded"),
    )
    return [
        _start(flagged, os.path.join(out_dir, "_checkpoints", "messages"), messages_sink, trigger),
        _start(counters, os.path.join(out_dir, "_checkpoints", "node_counters"), counters_sink, trigger,
               output_mode="update"),
    ]


def latest_counters(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each node's latest counters from the update-mode counter table."""
    rows = spark.read.parquet(os.path.join(out_dir, "node_counters"))
    latest = Window.partitionBy("node").orderBy(F.col("load_id").desc())
    return rows.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).select(
        "node", "lines_read", "packets_forwarded",
        (F.col("lines_read") - F.col("packets_forwarded")).alias("skipped"),
    )


def stream_capture_producer_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packet messages published by the streaming capture job over all stored capture lines."""
    out_dir = fresh_folder(spark, "stream-capture")
    lines = capture_line_stream(spark, table_path(tables_dir, "capture_lines"))
    for query in start_capture_producer(spark, lines, read_table(spark, tables_dir, "host_names"), out_dir):
        query.awaitTermination()
    return spark.read.parquet(os.path.join(out_dir, "messages")).select("line_id", "node", "value")
