"""Parsing packet messages from the topic into typed packets.

A message is accepted when its value is a JSON object whose ``timestamp`` is an
integer (optionally negative) given as text or as a JSON number, and whose
``frameLen`` is absent, null, an integer, or a number or numeric text (which is
truncated toward zero). Everything else is quarantined with a reason, so no
message disappears silently.

The whole parse is one ``from_json`` with a declared all-text schema, followed
by column expressions: no Python runs per row.
Unknown keys are ignored and, for repeated keys, the last value wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.schemas import PACKET_COLUMNS, PACKET_MESSAGE_FIELDS, PACKET_MESSAGE_SCHEMA
from tidepool.functions.json import with_object

_INTEGER_TEXT = r"^-?[0-9]+$"
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _frame_len(text: Column) -> Column:
    """frameLen text -> int: integers as is, other numbers truncated toward zero."""
    as_long = F.when(text.rlike(_INTEGER_TEXT), text.try_cast("long")).when(
        text.rlike(_NUMBER_TEXT), text.try_cast("double").try_cast("long")
    )
    return F.when(as_long.between(-(2 ** 31), 2 ** 31 - 1), as_long.cast("int"))


def parse_messages(topic: DataFrame) -> DataFrame:
    """Parse the ``value`` column once; returns one row per message with a ``reject_reason`` column.

    The message's topic partition stays beside its offset if ``topic`` has it.

    ``reject_reason`` is null for good packets. Use ``packet_parse`` and
    ``packet_rejects`` to split the two.
    """
    df = with_object(topic, F.col("value"), PACKET_MESSAGE_SCHEMA, "m")
    ts_text = F.col("m.timestamp")
    ts_ok = ts_text.rlike(_INTEGER_TEXT) & ts_text.try_cast("long").isNotNull()
    len_text = F.col("m.frameLen")
    len_value = _frame_len(len_text)
    reason = (
        F.when(F.col("value").isNull(), F.lit("null message"))
        .when(F.col("m").isNull(), F.lit("not a JSON object"))
        .when(ts_text.isNull(), F.lit("missing timestamp"))
        .when(~ts_ok, F.lit("timestamp is not epoch milliseconds"))
        .when(len_text.isNotNull() & len_value.isNull(), F.lit("frameLen is not a number"))
    )
    columns = [
        *[F.col(name) for name in ("msg_partition",) if name in topic.columns],
        F.col("msg_offset"),
        F.col("arrival_ts"),
        F.when(ts_ok, F.timestamp_millis(ts_text.try_cast("long"))).alias("packet_time"),
    ]
    for wire, name in PACKET_MESSAGE_FIELDS:
        if name in ("timestamp", "frame_len"):
            continue
        columns.append(F.col(f"m.{wire}").alias(name))
    columns.append(len_value.alias("frame_len"))
    columns.append(reason.alias("reject_reason"))
    columns.append(F.col("value"))
    return df.select(*columns)


def packet_parse(topic: DataFrame) -> DataFrame:
    """Typed packets: one row per accepted message (columns ``PACKET_COLUMNS``)."""
    return parse_messages(topic).where(F.col("reject_reason").isNull()).select(*PACKET_COLUMNS)


def packet_rejects(topic: DataFrame) -> DataFrame:
    """Quarantine rows: offset, arrival time, the raw value and why it was refused."""
    return parse_messages(topic).where(F.col("reject_reason").isNotNull()).select(
        "msg_offset", "arrival_ts", "value", "reject_reason"
    )
