"""Calendar months that don't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_month(moment: Column | str) -> Column:
    """Start of the UTC calendar month that a timestamp lies in."""
    epoch = F.lit("1970-01-01").cast("date")
    day = F.date_add(epoch, F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int"))
    return F.timestamp_seconds(F.date_diff(F.trunc(day, "month"), epoch).cast("long") * 86_400)
