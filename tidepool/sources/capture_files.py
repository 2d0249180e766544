"""Raw capture files in, packet messages out.

``read_capture_files`` reads a folder of capture output laid out as
``<folder>/<node>/<file>`` - one text line per row, as the capture tool
writes it - into the ``line_id, node, line`` shape the capture job takes.
``line_id`` increases in read order within each file.

``publish_messages`` writes packet messages either to a Kafka topic (unkeyed
UTF-8 JSON values; needs the Kafka connector) or to a folder of JSON-lines
text files that ``file_topic_stream``-style readers and ``spark.read.text``
can replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import ensure_settings


def read_capture_files(spark: SparkSession, folder: str) -> DataFrame:
    """Capture lines of every file under ``folder``, with the node taken from the file's parent folder."""
    ensure_settings(spark)
    raw = spark.read.option("recursiveFileLookup", "true").text(folder)
    path = F.col("_metadata.file_path")
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.regexp_extract(path, r"([^/]+)/[^/]+$", 1).alias("node"),
        F.col("value").alias("line"),
    )


def publish_messages(messages: DataFrame, folder: str | None = None, kafka_servers: str | None = None,
                     topic: str | None = None) -> None:
    """Write the ``value`` column of packet messages to a folder of JSON lines or to a Kafka topic."""
    values = messages.select(F.col("value").cast("string").alias("value"))
    if kafka_servers is not None:
        (values.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
         .option("topic", topic).save())
    elif folder is not None:
        values.write.mode("append").text(folder)
    else:
        raise ValueError("give a folder or Kafka servers and a topic")
