"""Time and naming helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_to_utc(wall: Column, zone: str) -> Column:
    """Read a zone-less wall-clock time in ``zone`` and return the UTC instant.

    A wall time in the repeated autumn hour maps to the earlier instant; one in
    the skipped spring hour is moved forward by the gap.
    """
    utc_wall = F.convert_timezone(F.lit(zone), F.lit("UTC"), wall)
    # The cast reads the wall time in the session zone; shifting back by that
    # zone's offset makes the result independent of it (identity under UTC).
    return F.from_utc_timestamp(utc_wall.cast("timestamp"), F.current_timezone())


def utc_date_tag(ts: Column) -> Column:
    """``yyyy_MM_dd`` of a timestamp's UTC date."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), ts), "yyyy_MM_dd")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), ts))


def epoch_ms_to_ts(ms: Column) -> Column:
    """Timestamp of epoch milliseconds."""
    return F.timestamp_millis(ms)


def ntz_seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional seconds for two wall-clock times."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1e6)


def copy_name(name: Column, version: Column) -> Column:
    """Name of a stored copy: ``<name>_<version>``, the version zero-padded to
    six digits; longer numbers are written in full, never cut."""
    v = version.cast("string")
    return F.concat(name, F.lit("_"), F.when(F.length(v) >= 6, v).otherwise(F.lpad(v, 6, "0")))


def dated_schema(schema: Column, ts: Column) -> Column:
    """Dated schema of a version: ``<schema>_<yyyy_MM_dd>`` of ``ts`` in UTC."""
    return F.concat(schema, F.lit("_"), utc_date_tag(ts))


def wall_as_instant(wall: Column) -> Column:
    """The instant whose UTC rendering is the wall time ``wall`` (for APIs,
    such as event-time watermarks, that take zoned timestamps only)."""
    return F.from_utc_timestamp(wall.cast("timestamp"), F.current_timezone())


def instant_as_wall(ts: Column) -> Column:
    """Inverse of :func:`wall_as_instant`: the UTC wall time of an instant."""
    return F.convert_timezone(None, F.lit("UTC"), ts)


def wall_literal(wall) -> Column:
    """A zone-less wall-clock literal, built from its text so that no session
    or machine time zone shifts it."""
    return F.lit(wall.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
