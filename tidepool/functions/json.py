"""Reading text as one JSON object, parsed exactly once a row.

Catalyst pushes filters below projections by substituting column aliases, so a
filter on fields of ``from_json(value)`` would re-parse the text once per field
reference. Producing the parsed value from a one-element generator stops that:
a filter on a generator's output cannot be pushed below the generator, and the
parse runs once per row inside the same code-generated stage.

``from_json`` stops reading where the first value ends, so ``{...} more text``
would pass. ``with_object`` therefore parses the text as the first of two array
elements and asks for the second, which no text behind the object can stand in for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_AFTER = "tidepool_after_object"
_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def with_parsed(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """``df`` plus column ``name`` holding ``expr``, computed once per row (null stays a row)."""
    return df.select("*", F.explode(F.array(expr)).alias(name))


def with_object(df: DataFrame, text: Column, schema: T.StructType, name: str) -> DataFrame:
    """``df`` plus column ``name``: ``text`` read by ``schema``, or null unless it is one JSON object and nothing else."""
    element = T.StructType([*schema.fields, T.StructField(_AFTER, T.BooleanType())])
    elements = F.concat(F.lit("["), text, F.lit(f',{{"{_AFTER}":true}}]'))
    df = with_parsed(df, F.from_json(elements, T.ArrayType(element), _OPTIONS), "_elements")
    sound = (F.size("_elements") == 2) & F.get("_elements", F.lit(1))[_AFTER]
    # a column of its own, or every use of a field would check the elements again
    return with_parsed(df, F.when(sound, F.get("_elements", F.lit(0))), name).drop("_elements")
