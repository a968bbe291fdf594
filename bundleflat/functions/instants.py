"""Instants and calendar units, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bundleflat.functions.paths import col_

# ISO 8601 date-time with a zone: 'Z' or a +hh:mm / -hh:mm offset; seconds optional.
_DATETIME_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})$"
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def parse_instant(text: Column | str) -> Column:
    """An ISO 8601 instant with 'Z' or an offset as a UTC timestamp; a date alone is midnight
    UTC; anything else, including impossible dates, is null."""
    s = col_(text)
    # Add the seconds when only hours and minutes are given, so the cast accepts it.
    with_seconds = F.regexp_replace(s, r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})$", "$1:00$2")
    return (
        F.when(s.rlike(_DATETIME_WITH_ZONE), F.try_to_timestamp(with_seconds))
        .when(s.rlike(_DATE_ONLY), F.try_to_timestamp(F.concat(s, F.lit("T00:00:00Z"))))
    )


def parse_date(text: Column | str) -> Column:
    """A full ``YYYY-MM-DD`` date, else null (impossible dates included)."""
    s = col_(text)
    return F.when(s.rlike(_DATE_ONLY), F.try_to_date(s, "yyyy-MM-dd"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the UTC clock hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(col_(ts)) / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    return (F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))) / 60_000_000.0


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    return (F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))) / 3_600_000_000.0
