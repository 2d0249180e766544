"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, so that lost executors cost no recomputation."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_dir(df.sparkSession))
    return df.checkpoint()


def in_small_batches(operate: Callable[..., DataFrame], rows: int = 1000) -> Callable[..., DataFrame]:
    """Let what ``operate`` computes at once hand Python few rows at a time, since whole texts make large batches."""
    @wraps(operate)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        conf, key = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
        before = conf.get(key)
        conf.set(key, str(rows))
        try:
            return operate(docs, *args, **kwargs)
        finally:
            conf.set(key, before)
    return run


def literal_table(spark, schema: str, rows: list[tuple]) -> DataFrame:
    """A table of parameters as literals, whose size the optimiser knows when it chooses a join."""
    names = [part.split()[0] for part in schema.split(",")]
    if not rows:
        return spark.createDataFrame([], schema)
    structs = [F.struct(*(F.lit(value).alias(name) for name, value in zip(names, row, strict=True))) for row in rows]
    table = spark.range(1).select(F.inline(F.array(*structs)))
    return table.select(*(F.col(part.split()[0]).cast(part.split()[1]) for part in schema.split(",")))
