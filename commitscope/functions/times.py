"""Time-zone conversion of stored UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "UTC"


def localize(utc_wall_clock: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Wall-clock time in ``zone`` of an instant stored as UTC wall-clock time.

    Uses the zone's offset and daylight saving at that instant and keeps
    microseconds.  The result does not depend on the session time zone.
    """
    if zone == "UTC":
        return utc_wall_clock
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock)


def utc_wall_clock(instant: Column) -> Column:
    """An instant as UTC wall-clock time, as the tables hold times."""
    return F.to_utc_timestamp(instant, F.current_timezone()).cast("timestamp_ntz")
