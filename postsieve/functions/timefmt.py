"""UTC parsing and formatting that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"
MICROS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def parse_utc(c: Column, fmt: str) -> Column:
    """Parse text of exactly ``fmt`` as a UTC time; any other form gives null."""
    return F.when(F.length(c) == len(fmt), F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(fmt + "X")))


def format_utc(c: Column, fmt: str) -> Column:
    """Render a timestamp as UTC wall-clock text, in one of the two formats above.

    Built from the time since 1970, as Spark's own formatting goes through the
    session's time zone and its clock changes.
    """
    micros = F.unix_micros(c)
    second = F.floor(F.pmod(micros, F.lit(86_400_000_000)) / 1_000_000)
    parts = [utc_date(c).cast("string"), F.floor(second / 3600), F.floor(second / 60) % 60, second % 60]
    if fmt == MICROS_FORMAT:
        return F.when(c.isNotNull(), F.format_string("%s %02d:%02d:%02d.%06d", *parts, F.pmod(micros, F.lit(1_000_000))))
    return F.when(c.isNotNull(), F.format_string("%s %02d:%02d:%02d", *parts))


def utc_date(c: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_minute(c: Column) -> Column:
    """The start of a timestamp's UTC minute."""
    return F.timestamp_seconds(F.floor(F.unix_micros(c) / F.lit(60_000_000)) * 60)
