"""Timestamps given to jobs as parameters, read as UTC whatever the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_timestamp(value) -> Column:
    """A timestamp literal. Naive datetimes and strings without a zone are taken as UTC."""
    if isinstance(value, Column):
        return value
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        return F.lit(value.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")
    text = str(value)
    if len(text) == len("2026-03-01"):
        text += "T00:00:00"
    has_zone = text.endswith("Z") or "+" in text[10:] or text[10:].count("-") > 0
    return F.lit(text if has_zone else text + "Z").cast("timestamp")


def utc_date(timestamp: Column) -> Column:
    """The date in UTC, whatever the session time zone."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), timestamp.cast("timestamp_ntz")))
