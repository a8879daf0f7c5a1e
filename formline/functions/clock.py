"""Date, time and round-ordering expressions. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_START_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def match_date(localtime: Column) -> Column:
    """Parse the date from a `yyyy-MM-dd HH:mm:ss` or `yyyy-MM-dd` string, returning null for invalid input."""
    return F.when(
        localtime.rlike(_START_TIME_PATTERN),
        F.substring(localtime, 1, 10).try_cast("date"),
    )


def match_time(localtime: Column) -> Column:
    """Extract `HH:mm:ss` from a valid start time. It stays a string so a daylight-saving gap cannot shift it."""
    return F.when(
        match_date(localtime).isNotNull() & (F.length(localtime) > 10),
        F.substring(localtime, 12, 8),
    )


def round_index(year: Column, round_number: Column) -> Column:
    """Return a sort key that orders rounds across seasons, or null if the round is null."""
    return F.shiftleft(year.cast("long"), 32).bitwiseOR(
        round_number.cast("long") + 2**31
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`, both timestamps without a time zone."""
    return (end - start).cast("decimal(20,6)")
