"""Row-level column expressions for events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, sha2, unhex

SESSION_START_CODE = 2000


def is_assessment_title(title: Column) -> Column:
    """Return whether the title contains "assessment" (case-insensitive), regardless of media type."""
    return lower(title).contains("assessment")


def is_clip() -> Column:
    return col("media_type") == "Clip"


def is_assessment() -> Column:
    return col("media_type") == "Assessment"


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from ``start`` to ``end``. Works in any session time zone."""
    return (end - start).cast("interval second").cast("decimal(18, 6)").cast("double")


def payload_digest() -> Column:
    """Return the SHA-256 hash of ``event_data``, used to compare events without shuffling large payloads."""
    return unhex(sha2("event_data", 256))
