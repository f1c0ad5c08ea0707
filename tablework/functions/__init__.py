"""Column expressions shared by the jobs. All are built from JVM-side Spark functions."""

from tablework.functions.numbers import (
    EXACT,
    decimal_comma_text,
    double_text,
    parse_decimal_comma,
    round_exact,
)
from tablework.functions.text import normalize_text, strip_brackets, with_normalized
from tablework.functions.dates import birth_year, date_token

__all__ = [
    "EXACT",
    "birth_year",
    "date_token",
    "decimal_comma_text",
    "double_text",
    "normalize_text",
    "parse_decimal_comma",
    "round_exact",
    "strip_brackets",
    "with_normalized",
]
