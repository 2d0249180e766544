"""Reading stored tables by name from a folder of Parquet tables.

A table ``name`` lives at ``<folder>/<name>.parquet`` (a file or a folder of
files, possibly date-partitioned). Reads are lazy: Catalyst prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidepool.session import ensure_settings


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` in ``folder``."""
    ensure_settings(spark)
    return spark.read.parquet(table_path(folder, name))


def read_table_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or ``None`` if nothing was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None
