"""Lookback intervals such as ``12h``, ``5d``, ``+3w`` or ``-1d``.

An interval is an optional sign, ASCII digits and one or two ASCII letters,
with nothing else around it.  The letters, lower-cased, must be ``h``, ``d``
or ``w`` (1, 24 or 168 hours).  A request's cutoff is ``as_of`` minus that
many hours; a negative amount puts the cutoff in the future.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text grammar of an interval: sign, digits, one or two letters.
INTERVAL_PATTERN = r"\A([+-]?[0-9]+)([A-Za-z]{1,2})\z"
# Hours per supported unit.
UNIT_HOURS = {"h": 1, "d": 24, "w": 168}

MALFORMED = "malformed"
OUT_OF_RANGE = "out_of_range"
UNSUPPORTED_UNIT = "unsupported_unit"

DEFAULT_AS_OF = dt.datetime(2024, 1, 31, 0, 0, 0)


def as_of_literal(as_of) -> Column:
    """``as_of`` (a datetime, ISO text or a column) as a TIMESTAMP_NTZ column
    truncated to whole seconds."""
    if isinstance(as_of, Column):
        return F.date_trunc("second", as_of).cast("timestamp_ntz")
    return local_time_literal(as_of, whole_seconds=True)


def local_time_literal(value, whole_seconds: bool = False) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime or ISO text.

    Built from text, so the session time zone plays no part (a Python
    datetime literal would be read as an instant in the session zone).
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    value = value.replace(tzinfo=None)
    if whole_seconds:
        value = value.replace(microsecond=0)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def interval_cutoff(interval: Column, as_of=DEFAULT_AS_OF) -> Column:
    """Struct of ``cutoff`` (null when invalid) and ``reason`` (null when valid).

    The reason is the first that applies: ``malformed`` (null or not the
    grammar), ``out_of_range`` (amount does not fit a signed 32-bit integer),
    ``unsupported_unit`` (letters other than h, d, w), ``out_of_range`` (cutoff
    outside years 1 to 9999).  Everything uses ``try_`` arithmetic, so an
    extreme amount gives a reason instead of an error.
    """
    well_formed = F.coalesce(interval.rlike(INTERVAL_PATTERN), F.lit(False))
    amount = F.regexp_extract(interval, INTERVAL_PATTERN, 1).try_cast("int")
    unit = F.lower(F.regexp_extract(interval, INTERVAL_PATTERN, 2))
    hours_per_unit = (
        F.when(unit == "h", F.lit(UNIT_HOURS["h"]))
        .when(unit == "d", F.lit(UNIT_HOURS["d"]))
        .when(unit == "w", F.lit(UNIT_HOURS["w"]))
    )
    hours = amount.cast("bigint") * hours_per_unit.cast("bigint")
    cutoff = F.try_subtract(as_of_literal(as_of), F.try_multiply(F.expr("INTERVAL '1' HOUR"), hours))
    cutoff_ok = cutoff.isNotNull() & F.year(cutoff).between(1, 9999)
    reason = (
        F.when(~well_formed, F.lit(MALFORMED))
        .when(amount.isNull(), F.lit(OUT_OF_RANGE))
        .when(hours_per_unit.isNull(), F.lit(UNSUPPORTED_UNIT))
        .when(~F.coalesce(cutoff_ok, F.lit(False)), F.lit(OUT_OF_RANGE))
    )
    return F.struct(F.when(reason.isNull(), cutoff).alias("cutoff"), reason.alias("reason"))
