"""Rendering of numbers, times and records as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECOND = 1_000_000
_DAY = 86_400 * _SECOND


def utc_day(ts: Column) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(ts) / _DAY).cast("int"))


def utc_text(ts: Column) -> Column:
    """Render a timestamp as UTC wall-clock text with six fraction digits.

    The text comes from the instant itself, never from the session's local time, which
    skips and repeats hours when clocks change.
    """
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(_DAY))
    day = F.date_add(F.lit("1970-01-01").cast("date"), ((micros - of_day) / _DAY).cast("int"))
    part = lambda unit, size: (F.floor(of_day / unit) % size).cast("int")
    text = F.format_string("%s %02d:%02d:%02d.%06d", day.cast("string"), part(3600 * _SECOND, 24), part(60 * _SECOND, 60),
                           part(_SECOND, 60), part(1, _SECOND))
    return F.when(ts.isNotNull(), text)


def fixed7(c: Column) -> Column:
    """A double in plain decimal notation with exactly seven digits after the point."""
    return F.format_string("%.7f", c)


def geo_point(lat: Column, lon: Column) -> Column:
    """``lat,lon`` with seven decimals each, as a search index reads a geo point."""
    return F.concat(fixed7(lat), F.lit(","), fixed7(lon))


def array_text(c: Column, sep: str = ", ") -> Column:
    """Join an array of numbers into text; an empty array gives the empty string."""
    return F.array_join(F.transform(c, lambda x: x.cast("string")), sep)
