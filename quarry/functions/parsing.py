"""Strict text-to-number parsing as column expressions.

Spark's own casts accept more than a strict parser should (``'1.5'`` becomes ``1`` in
legacy mode and a decimal point or exponent can slip through), so each parser first
checks the text against a pattern and only then casts with ``try_cast``, which turns an
out-of-range value into null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = r"[ \t\n\x0B\f\r]"


def ascii_trim(c: Column) -> Column:
    """Remove leading and trailing ASCII white space (not only spaces, unlike ``trim``)."""
    return F.regexp_replace(c, rf"^{ASCII_SPACE}+|{ASCII_SPACE}+$", "")


def strict_long(c: Column, signed: bool = True) -> Column:
    """Parse trimmed text as a 64-bit integer, or null when it is not one.

    Accepts an optional sign (when ``signed``) and one or more ASCII digits, leading zeros
    included. Blank text, decimals, exponents, hex, inner spaces, non-ASCII digits and
    values outside the signed 64-bit range give null.
    """
    text = ascii_trim(c)
    pattern = r"^[+-]?[0-9]+\z" if signed else r"^[0-9]+\z"
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


# A decimal number: optional sign, digits with at most one point, at least one digit,
# and an optional exponent. No spaces.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strict_double(c: Column) -> Column:
    """Parse text that is a plain decimal number into a double, or null."""
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))
