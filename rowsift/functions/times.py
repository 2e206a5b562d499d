"""Time expressions that do not depend on the session time zone.

Epoch seconds map to UTC days and hours by integer arithmetic, and the
air-quality time text is parsed field by field, so a job gives the same
answer whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TS_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def utc_day(epoch_s: Column) -> Column:
    """The UTC calendar date of an epoch second."""
    return F.date_from_unix_date(F.floor(epoch_s / F.lit(86400)).cast("int"))


def floor_to(epoch_s: Column, seconds: int) -> Column:
    """Epoch seconds rounded down to a multiple of ``seconds`` (64-bit)."""
    return (F.floor(epoch_s / F.lit(seconds)) * F.lit(seconds)).cast("bigint")


def strict_utc_epoch(ts_text: Column) -> Column:
    """Epoch seconds of 'yyyy-MM-dd HH:mm:ss' read as UTC, or null.

    Only that exact shape with a real calendar date and a time of day from
    00:00:00 to 23:59:59 counts; anything else ('N/A', a 'T' separator, an
    empty text) has no time.
    """
    shaped = ts_text.rlike(_TS_TEXT)

    def part(i: int) -> Column:
        return F.regexp_extract(ts_text, _TS_TEXT, i).cast("int")

    date = F.try_to_date(F.substring(ts_text, 1, 10), "yyyy-MM-dd")
    h, m, s = part(4), part(5), part(6)
    ok = shaped & date.isNotNull() & (h < 24) & (m < 60) & (s < 60)
    seconds = (F.unix_date(date).cast("bigint") * 86400 + h * 3600 + m * 60 + s)
    return F.when(ok, seconds)


def strict_utc_time(ts_text: Column) -> Column:
    """``strict_utc_epoch`` as a timestamp."""
    return F.timestamp_seconds(strict_utc_epoch(ts_text))
