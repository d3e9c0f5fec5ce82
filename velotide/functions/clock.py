"""Date and time helpers for local wall-clock timestamps.

Timestamps are stored in local time without a time zone. Spark's `date_trunc`, `date_format`,
`timestampdiff` and `unix_timestamp` convert such values through the session time zone, which shifts
them around DST transitions. The expressions here are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "America/New_York"
INTERVAL_MINUTES = 15
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Epoch seconds that fall in the years 1 to 9999 in every time zone, and so have a valid partition date.
EPOCH_RANGE = (-62_135_510_400, 253_402_214_400)

_UNIX_EPOCH = datetime(1970, 1, 1)

# The two timestamp formats that the station feed uses for a station's last contact.
_TWELVE_HOUR_PATTERN = r"\A\d{4}-\d\d-\d\d (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"
_ISO_PATTERN = r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def local_now(zone: str = LOCAL_ZONE) -> datetime:
    """Return the current time in `zone` as a naive datetime, truncated to the second."""
    return datetime.now(ZoneInfo(zone)).replace(tzinfo=None, microsecond=0)


def start_of_hour(moment: datetime) -> datetime:
    """Truncate `moment` to the hour."""
    return moment.replace(minute=0, second=0, microsecond=0)


def wall_clock(moment: datetime) -> Column:
    """Convert a naive datetime to a TIMESTAMP_NTZ literal."""
    if moment.tzinfo is not None:
        raise ValueError(f"expected a local time without a zone, got {moment}")
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(' ')}'")


def minutes(count: int) -> Column:
    """Return an interval literal of `count` minutes."""
    return F.expr(f"INTERVAL {count:d} MINUTES")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole wall-clock seconds from `start` to `end`."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def wall_seconds(timestamp: Column | str) -> Column:
    """Convert `timestamp` to wall-clock seconds since 1970-01-01."""
    return seconds_between(wall_clock(_UNIX_EPOCH), timestamp)


def from_wall_seconds(seconds: Column | str) -> Column:
    """Convert wall-clock seconds to a local timestamp; the inverse of `wall_seconds`."""
    return wall_clock(_UNIX_EPOCH) + _to_column(seconds).try_cast("interval second")


def wall_micros(timestamp: Column | str) -> Column:
    """Convert `timestamp` to wall-clock microseconds since 1970-01-01."""
    return F.unix_micros(to_event_time(timestamp))


def from_wall_micros(micros: Column | str) -> Column:
    """Convert wall-clock microseconds to a local timestamp; the inverse of `wall_micros`."""
    return wall_clock(_UNIX_EPOCH) + _to_column(micros) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def time_bucket(
    timestamp: Column | str, width_minutes: int = INTERVAL_MINUTES
) -> Column:
    """Return the start of the tumbling window that contains `timestamp`.

    Spark evaluates tumbling windows with plain integer arithmetic. As with any time window, only
    one is allowed per `select`, and rows with a null timestamp are dropped.
    """
    return F.window(timestamp, f"{width_minutes} minutes")["start"]


def hour_floor(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the hour; see `time_bucket` for caveats."""
    return time_bucket(timestamp, 60)


def subtract_hours(timestamp: Column | str, hours: int) -> Column:
    """Subtract `hours` wall-clock hours from `timestamp`. A negative value shifts it forward."""
    return _to_column(timestamp) - minutes(60 * hours)


def date_parts(timestamp: Column | str) -> Column:
    """Return a struct of the calendar `date`, `day` of month and `hour` of day."""
    return F.struct(
        F.to_date(timestamp).alias("date"),
        F.dayofmonth(timestamp).alias("day"),
        F.hour(timestamp).alias("hour"),
    )


def is_weekend(timestamp: Column | str) -> Column:
    """Check whether `timestamp` falls on a Saturday or Sunday."""
    return F.weekday(timestamp) >= 5


def epoch_to_local(epoch: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert epoch seconds to local time in `zone`. The result is ambiguous in the hour repeated when DST ends."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), from_wall_seconds(epoch))


def is_valid_epoch(epoch: Column | str) -> Column:
    """Check whether epoch seconds map to a valid partition date."""
    return _to_column(epoch).between(*EPOCH_RANGE)


def epoch_to_partition_time(epoch: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert a payload's fetch time to a local timestamp for partitioning, or to 1970-01-01 if it is invalid."""
    return F.when(is_valid_epoch(epoch), epoch_to_local(epoch, zone)).otherwise(
        wall_clock(_UNIX_EPOCH)
    )


def epoch_days_ago(epoch: Column | str, days: Column | str) -> Column:
    """Subtract exactly `days` times 24 hours from `epoch`, regardless of DST transitions."""
    return _to_column(epoch) - _to_column(days).cast("bigint") * SECONDS_PER_DAY


def format_timestamp(timestamp: Column | str) -> Column:
    """`time` as `2024-11-04 17:03:11`, dropping fractions of a second."""
    return F.substring_index(_to_column(timestamp).cast("string"), ".", 1)


def parse_contact_time(text: Column | str) -> Column:
    """Read `2024-11-04 05:03:11 PM` or `2024-11-04T17:03:11`; anything else is null."""
    text = _to_column(text)
    base_timestamp = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    am_pm_offset = text.endswith("PM").cast("int") - (
        F.substring(text, 12, 2) == "12"
    ).cast("int")
    offset_half_days = F.when(text.rlike(_TWELVE_HOUR_PATTERN), am_pm_offset).when(
        text.rlike(_ISO_PATTERN), 0
    )
    return base_timestamp + offset_half_days * minutes(12 * 60)


def to_event_time(timestamp: Column | str) -> Column:
    """Reinterpret a local timestamp as UTC, because watermarks don't support TIMESTAMP_NTZ."""
    return F.timestamp_seconds(
        (_to_column(timestamp) - wall_clock(_UNIX_EPOCH)).cast("decimal(18,6)")
    )


def from_event_time(event_time: Column | str) -> Column:
    """Convert an event time to a local timestamp; the inverse of `to_event_time`."""
    return from_wall_micros(F.unix_micros(event_time))
