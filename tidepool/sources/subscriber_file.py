"""The subscriber map as a JSON file: one object keyed by IP.

``{"10.0.0.2": {"subscriber": "tv", "machineId": "m1", "mac": "02:00:..."}, ...}``

The file is read whole (it is a small map) and turned into the same rows as
the ``subscribers`` table: ``entry_id`` (position in the file), ``ip``,
``subscriber``, ``machine_id``, ``mac``. A key listed twice keeps its last
entry, as reading the object into a map does. A missing file gives an empty
map rather than an error, so the traffic job still runs and attributes every
packet to ``unknown``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.schemas import SUBSCRIBERS_SCHEMA
from tidepool.session import ensure_settings

_ENTRY = T.StructType([
    T.StructField("subscriber", T.StringType()),
    T.StructField("machineId", T.StringType()),
    T.StructField("mac", T.StringType()),
])


def read_subscriber_file(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the subscriber map file at ``path`` (empty when the file does not exist)."""
    ensure_settings(spark)
    try:
        text = spark.read.text(path, wholetext=True)
        text.schema
    except AnalysisException:
        return spark.createDataFrame([], SUBSCRIBERS_SCHEMA)
    entries = text.select(F.from_json("value", T.MapType(T.StringType(), _ENTRY)).alias("m"))
    return entries.select(F.posexplode(F.map_entries("m")).alias("entry_id", "e")).select(
        F.col("entry_id").cast("long"), F.col("e.key").alias("ip"), F.col("e.value.subscriber").alias("subscriber"),
        F.col("e.value.machineId").alias("machine_id"), F.col("e.value.mac").alias("mac"),
    )
