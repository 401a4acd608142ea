"""Calendar days that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(moment: str | Column) -> Column:
    """The UTC day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / MICROS_PER_DAY).cast("int"))
