"""Message stamps to wall-clock timestamps.

A stamp holds a date (day and month in either order, or year first), a time
``H:MM`` with optional seconds and an optional AM/PM marker.  Each row is
parsed on its own: day-first is used when it gives a real date, else
month-first, else the row gets a null timestamp and is dropped by callers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parley.functions import patterns as P
from parley.functions.text import once


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _year(raw: Column) -> Column:
    """Two-digit years 00-68 are 20xx, 69-99 are 19xx; others as written."""
    y = _int(raw)
    return (
        F.when(F.length(raw) == 2, F.when(y <= 68, y + 2000).otherwise(y + 1900))
        .otherwise(y)
    )


def stamp_to_ts(stamp, date_order: str = "dmy") -> Column:
    """Parse a stamp column into ``timestamp_ntz``; null when it is no date.

    ``date_order="dmy"`` reads first/second as day/month and falls back to
    month/day; ``"mdy"`` tries month/day first.
    """
    if date_order not in ("dmy", "mdy"):
        raise ValueError(f"date_order must be 'dmy' or 'mdy', not {date_order!r}")
    s = F.col(stamp) if isinstance(stamp, str) else stamp

    def parts(pattern: str, n: int) -> list[Column]:
        return [F.regexp_extract(s, pattern, i) for i in range(1, n + 1)]

    def numbers(p: Column) -> Column:
        is_ymd = p[0] != ""
        hour, marker = _int(p[6]), F.upper(p[9])
        second = F.when(p[8] == "", F.lit(0)).otherwise(_int(p[8]))
        return F.struct(
            is_ymd.alias("is_ymd"),
            _year(F.when(is_ymd, p[0]).otherwise(p[5])).alias("year"),
            _int(F.when(is_ymd, p[1]).otherwise(p[3])).alias("first"),
            _int(F.when(is_ymd, p[2]).otherwise(p[4])).alias("second"),
            F.when(marker == "", hour)
            .when((hour < 1) | (hour > 12), F.lit(None).cast("int"))
            .when(marker == "AM", hour % 12)
            .otherwise(hour % 12 + 12).alias("hour"),
            _int(p[7]).alias("minute"),
            # make_timestamp rolls a 60th second into the next minute; reject it.
            F.when(second <= 59, second).alias("sec"),
        )

    def timestamp(n: Column) -> Column:
        def make(month: str, day: str) -> Column:
            return F.try_make_timestamp_ntz(n["year"], n[month], n[day], n["hour"], n["minute"], n["sec"])

        month_first, day_first = make("first", "second"), make("second", "first")
        tries = (day_first, month_first) if date_order == "dmy" else (month_first, day_first)
        return F.when(n["is_ymd"], month_first).otherwise(F.coalesce(*tries))

    found = F.array(*parts(P.STAMP_YMD_RE, 3), *parts(P.STAMP_DMY_RE, 3), *parts(P.STAMP_TIME_RE, 4))
    return F.when(s.rlike(P.STAMP_GAP_RE), once(once(found, numbers), timestamp))
