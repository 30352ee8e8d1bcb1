"""Number parsing for typed-in and delimited text.

Spark 4 runs with ANSI casts, which raise on junk, and its ``try_cast`` of ``'3.7'`` to an
integer gives NULL. ``lenient_int`` reproduces the forgiving cast a console job wants: the
decimal text is truncated toward zero, anything else is NULL. ``strict_integer`` accepts only
an optionally signed run of digits that fits the target type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An optional sign, then digits with at most one decimal point and at least one digit.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
FLOAT_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_decimal_text(text: Column, dtype: T.DataType | str = "int") -> Column:
    """Integer part of a decimal text (``'-3.7'`` -> -3, ``'.5'`` -> 0), NULL when it is
    not decimal text or does not fit ``dtype``. The text is expected trimmed."""
    sign = F.regexp_extract(text, r"^([+-]?)", 1)
    digits = F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(text.rlike(DECIMAL_TEXT), whole.try_cast(dtype))


def lenient_int(c: Column | str) -> Column:
    """Forgiving integer read of a line: spaces around are ignored, a decimal is truncated
    toward zero, and anything else, or a value outside 32 bits, is NULL."""
    return truncate_decimal_text(F.trim(_col(c)), T.IntegerType())


def strict_integer(c: Column | str, dtype: T.DataType | str = "int") -> Column:
    """An optionally signed decimal integer that fits ``dtype``; NULL otherwise."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(dtype))


def float_number(c: Column | str) -> Column:
    """A decimal number, with an exponent or without, as a double; spaces around it are ignored and
    anything else is NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(FLOAT_TEXT), text.try_cast(T.DoubleType()))
