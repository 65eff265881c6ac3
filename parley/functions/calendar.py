"""Calendar fields derived from a message timestamp, with no time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parley.schema import MONTHS, WEEKDAYS


def iso_weekday(ts="ts") -> Column:
    """1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(F.col(ts) if isinstance(ts, str) else ts) + 5) % 7) + 1


def weekday_name(ts="ts") -> Column:
    """Full English weekday name, such as Monday."""
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), iso_weekday(ts))


def month_name(month_num: Column) -> Column:
    """Full English month name for 1..12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTHS]), month_num)


def hour_period(hour: Column, padded: bool = True) -> Column:
    """The one-hour bucket ``HH-HH`` of an hour, wrapping 23 to 00."""
    nxt = (hour + 1) % 24
    if padded:
        return F.format_string("%02d-%02d", hour, nxt)
    return F.concat_ws("-", hour.cast("string"), nxt.cast("string"))


def calendar_columns(ts="ts") -> dict[str, Column]:
    """The calendar fields every activity view groups by."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return {
        "only_date": F.to_date(t),
        "year": F.year(t),
        "month_num": F.month(t),
        "month": month_name(F.month(t)),
        "day": F.dayofmonth(t),
        "day_name": weekday_name(t),
        "hours": F.hour(t),
        "minute": F.minute(t),
    }


# Every hour bucket, 00-01 through 23-00.
PERIODS = tuple(f"{h:02d}-{(h + 1) % 24:02d}" for h in range(24))
