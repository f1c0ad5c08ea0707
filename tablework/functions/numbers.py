"""Number parsing and formatting.

Distances are summed in decimals rather than doubles: in doubles ``28.02 - 128.02`` is just
below -100 and would be taken for a counter reset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

EXACT = DecimalType(30, 10)
"""Decimal type used for parsed readings; sums widen it to 38 digits."""

_WHITE_SPACE = " \t\n\r\f\u000b"


def parse_decimal_comma(col: Column | str) -> Column:
    """Read text such as ``' 12,5'`` as the exact decimal 12.5.

    Surrounding white space is trimmed and ``,`` becomes ``.``; anything that is then not a
    plain decimal number (``n.d.``, ``1.234,56``, empty text) gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.replace(F.trim(c, F.lit(_WHITE_SPACE)), F.lit(","), F.lit("."))
    # The decimal cast rejects all but numbers, yet takes exponents, non-ASCII digits and control characters around them.
    # Looking for just these is much cheaper than comparing every character.
    ascii_only = F.octet_length(text) == F.length(text)
    exponent = F.contains(text, F.lit("e")) | F.contains(text, F.lit("E"))
    control = (text < "!") | (F.right(text, F.lit(1)) < "!")
    return F.when(ascii_only & ~exponent & ~control, text.try_cast(EXACT))


def round_exact(col: Column, scale: int) -> Column:
    """Round halves away from zero, deciding on the value's shortest decimal text.

    For decimals this is exact; for doubles Spark rounds the shortest decimal form of the
    value, so 2.5 gives 3.0 and 1.005 gives 1.01.
    """
    return F.round(col, scale)


def double_text(col: Column) -> Column:
    """Shortest text that reads back as the same double, JVM style: ``571.0``, ``3.4532235E10``."""
    return col.cast("double").cast("string")


def decimal_comma_text(col: Column) -> Column:
    """Double text with ``.`` replaced by ``,``: 1584.8 gives ``1584,8``."""
    return F.translate(double_text(col), ".", ",")
