"""Format and parse run timestamps in ids and file names. Always UTC, regardless of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_MINUTE_FORMAT = "%Y-%m-%d %H:%M"
_COMPARISON_SEPARATOR = " VS "


def _format_utc(moment: Column) -> Column:
    """Format a timestamp as ``2024-02-22 06:00:00``, with fractional seconds only if nonzero."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(moment), epoch).cast("string")


def minute_stamp(moment: Column) -> Column:
    """Format a timestamp as ``2024-02-22 06:00``, used to name legacy snapshot files and change reports."""
    return F.substring(_format_utc(moment), 1, 16)


def parse_minute_stamp(file_name: Column) -> Column:
    """Parse the timestamp prefix of a file name such as ``2024-02-22 06:00.csv``. Return null if there is none."""
    return F.try_to_timestamp(
        F.concat(F.substring(file_name, 1, 16), F.lit("Z")), F.lit("yyyy-MM-dd HH:mmX")
    )


def comparison_label(latest: Column, previous: Column) -> Column:
    """Return ``<latest> VS <previous>`` at minute precision, or null if either timestamp is null."""
    return F.concat(
        minute_stamp(latest), F.lit(_COMPARISON_SEPARATOR), minute_stamp(previous)
    )


def snapshot_id(moment: Column) -> Column:
    """Build a path-safe id such as ``20240222T060000Z``. Fractional seconds are kept so runs do not collide."""
    return F.concat(F.translate(_format_utc(moment), " -:", "T"), F.lit("Z"))


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC already."""
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def from_micros(micros: int) -> datetime:
    """Convert a ``unix_micros`` value to a UTC datetime; collected timestamps would use the driver's time zone."""
    return _EPOCH + timedelta(microseconds=micros)


def to_micros(moment: datetime) -> int:
    """Convert a datetime to epoch microseconds. Inverse of :func:`from_micros`."""
    return (as_utc(moment) - _EPOCH) // timedelta(microseconds=1)


def snapshot_id_of(moment: datetime) -> str:
    """Format a Python datetime like :func:`snapshot_id`."""
    return f"{as_utc(moment):%Y%m%dT%H%M%S.%f}".rstrip("0").rstrip(".") + "Z"


def time_of_snapshot_id(text: str) -> datetime:
    """Parse a snapshot id into a UTC datetime. Inverse of :func:`snapshot_id_of`."""
    return as_utc(
        datetime.strptime(
            text, "%Y%m%dT%H%M%S.%fZ" if "." in text else "%Y%m%dT%H%M%SZ"
        )
    )


def format_minute_stamp(moment: datetime) -> str:
    """Format a Python datetime like :func:`minute_stamp`."""
    return as_utc(moment).strftime(_MINUTE_FORMAT)


def minute_stamp_to_datetime(text: str) -> datetime | None:
    """Parse the output of :func:`format_minute_stamp` into a UTC datetime. Return ``None`` for any other text."""
    try:
        return as_utc(datetime.strptime(text, _MINUTE_FORMAT))
    except ValueError:
        return None


def format_comparison_folder(latest: datetime, previous: datetime) -> str:
    """Return the partition path for a pair of runs. HDFS forbids colons, so escape them as in any partition value."""
    label = format_comparison_label(latest, previous).replace(":", "%3A")
    return f"snapshot_id={snapshot_id_of(latest)}/comparison={label}"


def format_comparison_label(latest: datetime, previous: datetime) -> str:
    """Format a pair of Python datetimes like :func:`comparison_label`."""
    return (
        format_minute_stamp(latest)
        + _COMPARISON_SEPARATOR
        + format_minute_stamp(previous)
    )
