"""UTC date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    date_from_unix_date,
    dayofmonth,
    floor,
    from_utc_timestamp,
    lit,
    make_dt_interval,
    month,
    pmod,
    timestamp_seconds,
    translate,
    try_to_timestamp,
    unix_seconds,
    year,
)

from aerolake.functions.columns import ColumnOrName, as_column, floor_to

HOUR = 3600
DAY = 86400

# Time zone of the wall-clock timestamps in the silver and gold layers.
LOCAL_ZONE = "Asia/Kolkata"


def job_timestamp(as_of: datetime | None = None) -> Column:
    """Return the job timestamp: ``as_of`` (treated as UTC if naive), or the current time."""
    if as_of is None:
        return current_timestamp()
    return lit(as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc))


def local_time(timestamp: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Convert ``timestamp`` to the wall-clock time in ``zone``, stored as if it were UTC."""
    return from_utc_timestamp(timestamp, zone)


def epoch_date(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(as_column(seconds) / DAY).try_cast("int"))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_date(unix_seconds(timestamp))


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Return whole hours since the Unix epoch, so that consecutive hourly runs differ by one."""
    return floor(unix_seconds(timestamp) / HOUR)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor_to(unix_seconds(timestamp), HOUR))


def date_parts(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return a timestamp's ``year``, ``month`` and ``day`` as a mapping for ``withColumns``."""
    date = utc_date(timestamp)
    return {"year": year(date), "month": month(date), "day": dayofmonth(date)}


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    midnight = utc_date(timestamp).cast("timestamp_ntz")
    since_midnight = make_dt_interval(secs=pmod(unix_seconds(timestamp), lit(DAY)))
    return (midnight + since_midnight).cast("string")


def format_run_stamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss`` for use in bronze paths."""
    return translate(format_utc_timestamp(timestamp), " -:", "_")


def parse_run_stamp(run_stamp: ColumnOrName) -> Column:
    """Parse the output of :func:`format_run_stamp`, returning null for any other string."""
    return try_to_timestamp(concat(run_stamp, lit("Z")), lit("yyyyMMdd_HHmmssX"))
