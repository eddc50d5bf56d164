"""Time parsing and UTC bucketing that do not depend on the session time zone.

Strings are parsed into instants by always handing the parser an explicit
offset, and buckets are computed from epoch seconds, so the results are the
same whatever ``spark.sql.session.timeZone`` the session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, a space or T, HH:mm:ss, an optional fraction of up to six digits
# and an optional Z or +-HH:MM offset.
LENIENT_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
)
# Exactly yyyy-MM-dd HH:mm:ss, as the store's ingest pattern demands.
STRICT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

_SECONDS_PER_DAY = 86400


def parse_lenient_time(text: Column) -> Column:
    """Parse an export's time string into an instant; null when it does not fit.

    No offset means UTC. The fraction is kept; impossible calendar values such
    as 30 February give null.
    """
    pat = LENIENT_TIME_PATTERN
    fraction = F.regexp_extract(text, pat, 3)
    offset = F.regexp_extract(text, pat, 4)
    normalized = F.concat(
        F.regexp_extract(text, pat, 1),
        F.lit(" "),
        F.regexp_extract(text, pat, 2),
        F.lit("."),
        F.rpad(F.substring(fraction, 2, 6), 6, "0"),
        F.when((offset == "") | (offset == "Z"), F.lit("+00:00")).otherwise(offset),
    )
    return F.when(
        F.regexp_like(text, F.lit(pat)),
        F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX")),
    )


def parse_strict_time(text: Column) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss`` as UTC; anything else gives null."""
    return F.when(
        F.regexp_like(text, F.lit(STRICT_TIME_PATTERN)),
        F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    )


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, rounding down (also before 1970)."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000))


def truncate_to_second(ts: Column) -> Column:
    """The instant with any fraction of a second dropped (rounding down)."""
    return F.timestamp_seconds(epoch_seconds(ts))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * 3600)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def format_utc_seconds(ts: Column) -> Column:
    """Render ``ts`` as ``yyyy-MM-dd HH:mm:ss`` in UTC, dropping any fraction."""
    secs = epoch_seconds(ts)
    day = F.floor(secs / _SECONDS_PER_DAY)
    sod = secs - day * _SECONDS_PER_DAY

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.lit(" "),
        two(F.floor(sod / 3600)),
        F.lit(":"),
        two(F.floor(sod / 60) % 60),
        F.lit(":"),
        two(sod % 60),
    )
