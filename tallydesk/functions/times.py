"""Column expressions for converting timestamps to local dates and times.

Tables store UTC timestamps; the time zone is applied only when bucketing or formatting, so nothing
is converted twice. None of these expressions depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydesk.functions.expressions import identifier, literal

LOCAL_ZONE = "America/New_York"


def _local_seconds_sql(name: str, zone: str) -> str:
    return f"unix_seconds(from_utc_timestamp({identifier(name)}, {literal(zone)}))"


def _local_date_sql(name: str, zone: str) -> str:
    return f"date_from_unix_date(CAST(floor({_local_seconds_sql(name, zone)} / 86400) AS int))"


def local_date(name: str, zone: str = LOCAL_ZONE) -> Column:
    """Return the calendar date of a timestamp in ``zone``."""
    return F.expr(_local_date_sql(name, zone))


def local_month(name: str, zone: str = LOCAL_ZONE) -> Column:
    """Return the month of a timestamp in ``zone``, formatted as ``YYYY-MM``."""
    return F.expr(
        f"substring_index(CAST({_local_date_sql(name, zone)} AS string), '-', 2)"
    )


def local_hour(name: str, zone: str = LOCAL_ZONE) -> Column:
    """Return the wall-clock hour (0 to 23) of a timestamp in ``zone``."""
    return F.expr(
        f"CAST(pmod({_local_seconds_sql(name, zone)}, 86400) DIV 3600 AS int)"
    )


def local_timestamp_write_options(zone: str = LOCAL_ZONE) -> dict[str, str]:
    """Return CSV and JSON writer options that format timestamps like `local_text`."""
    return {"timestampFormat": "yyyy-MM-dd HH:mm:ssxxx", "timeZone": zone}


def to_writable_timestamp(name: str, zone: str = LOCAL_ZONE) -> Column:
    """Adjust a timestamp so that its local time string parses back to the original value.

    UTC offsets that predate standard time include seconds. The output format drops them from the
    offset, so they are subtracted from the wall-clock time as well.
    """
    epoch_seconds = f"unix_seconds({identifier(name)})"
    utc_offset = f"({_local_seconds_sql(name, zone)} - {epoch_seconds})"
    return F.expr(f"timestamp_seconds({epoch_seconds} - {utc_offset} % 60)")


def local_text(name: str, zone: str = LOCAL_ZONE) -> Column:
    """An instant as local time with its true offset, like ``2025-07-04 09:30:00-04:00``.

    The offset keeps the repeated autumn hour unambiguous: the text reads back as the same instant.
    """
    formatted = F.to_csv(
        F.struct(to_writable_timestamp(name, zone)), local_timestamp_write_options(zone)
    )
    return F.when(F.isnotnull(identifier(name)), formatted)


def hour_start(name: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.expr(
        f"timestamp_seconds(floor(unix_seconds({identifier(name)}) / 3600) * 3600)"
    )


def elapsed_seconds(start_col: str, end_col: str) -> Column:
    """Return the elapsed seconds between two timestamps, unaffected by DST transitions."""
    return F.expr(
        f"unix_seconds({identifier(end_col)}) - unix_seconds({identifier(start_col)})"
    )
