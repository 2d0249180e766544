"""String expressions: white-space trimming and fixed-decimal rendering.

All of them are built-in column expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space in text trimming and in the fence
# patterns: the Unicode white-space set plus the four ASCII separators
# U+001C..U+001F, i.e. every character a Python-style isspace() accepts.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


# The same characters as a plain string, for character-set trimming.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (see ``WHITE_SPACE_CLASS``).

    ``btrim`` with an explicit character set, which is several times cheaper
    than a regular expression on long text.
    """
    return F.btrim(col, F.lit(WHITE_SPACE_CHARS))


def fixed(col: Column, places: int) -> Column:
    """Render a double with ``places`` decimals, rounding half up on its shortest decimal form.

    ``format_string`` is Java's formatter, which rounds the shortest decimal
    representation half up, so 3.25 gives ``3.3`` and 2.5 gives ``3``.
    """
    return F.format_string(f"%.{places}f", col.cast("double"))


def readable_bytes(name: str) -> Column:
    """Byte count of column ``name`` in base-1024 units with two decimals: ``0 B``, ``1.50 KB`` ... ``TB``.

    The unit is the largest of B..TB not above the value; the quotient is rounded
    half up to hundredths with exact integer division on decimals.
    """
    units = ["B", "KB", "MB", "GB", "TB"]
    value = f"cast(`{name}` as decimal(38,0))"
    rendered = None
    for power in range(len(units) - 1, -1, -1):
        scale = 1024 ** power
        hundredths = F.expr(f"({value} * 200 + {scale}) div {2 * scale}")
        text = F.concat(
            (hundredths.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)").cast("string"),
            F.lit(" " + units[power]),
        )
        cond = F.col(name) >= F.lit(scale)
        rendered = F.when(cond, text) if rendered is None else rendered.when(cond, text)
    col = F.col(name)
    return F.when(col.isNull(), F.lit(None).cast("string")).when(col == 0, F.lit("0 B")).otherwise(rendered)
