"""Date parsing and conversion. All times are UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    substring,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400

# Accept only yyyy-MM-dd or yyyy-MM-dd HH:mm:ss. Spark's casts allow many more formats.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"


def valid_day(text: Column) -> Column:
    """Parse ``text`` as a date, returning null if it is malformed or not a valid calendar date."""
    return when(text.rlike(_DATE_PATTERN), substring(text, 1, 10).try_cast("date"))


def valid_time(text: Column) -> Column:
    """Like :func:`valid_day`, but return a timestamp. Date-only values default to midnight."""
    timestamp_text = substring(concat(text, lit(" 00:00:00")), 1, 19)
    return when(
        text.rlike(_DATE_PATTERN),
        concat(timestamp_text, lit("Z")).try_cast("timestamp"),
    )


def start_of_day(date: Column) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(date).cast("long") * SECONDS_PER_DAY)


def to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def year_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(date.cast("string"), 1, 7)


def partition_year(text: Column) -> Column:
    """Return a review's year partition: the first four characters of its date, unvalidated."""
    return substring(text, 1, 4)
