"""Calendar columns derived from a zoneless planning time, and display names.

Weekdays count from Monday = 0 to Sunday = 6. Parts of day are coded
0 for hours 6-11, 1 for 12-17, 2 for 18-21 and 3 for 22-5. Business hours are
8 to 17 inclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January = 1.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]

# English weekday names, Monday = 0.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
                 "Saturday", "Sunday"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(names: list[str], first: int, code: Column | str) -> Column:
    pairs = []
    for i, name in enumerate(names):
        pairs += [F.lit(i + first), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), _col(code).cast("int"))


def month_name(month: Column | str) -> Column:
    """1-12 to the English month name, anything else to null."""
    return _lookup(MONTH_NAMES, 1, month)


def weekday_name(weekday: Column | str) -> Column:
    """0 (Monday) to 6 (Sunday) to the English name, anything else to null."""
    return _lookup(WEEKDAY_NAMES, 0, weekday)


def weekday_order(name: Column | str) -> Column:
    """Sort key of an English weekday name: Monday 1 ... Sunday 7, else 0."""
    return F.array_position(F.array(*[F.lit(d) for d in WEEKDAY_NAMES]), _col(name))


def weekday_index(ts: Column | str) -> Column:
    """Day of week of a time, Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(ts))


def part_of_day_of_hour(hour: Column | str) -> Column:
    h = _col(hour)
    return (F.when(h < 6, 3).when(h < 12, 0).when(h < 18, 1)
            .when(h < 22, 2).otherwise(3).cast("int"))


def is_business_hour_of_hour(hour: Column | str) -> Column:
    return _col(hour).between(8, 17)


def is_weekend(ts: Column | str) -> Column:
    return weekday_index(ts) >= 5


def is_month_end(ts: Column | str) -> Column:
    d = F.to_date(_col(ts))
    return d == F.last_day(d)


def is_month_start(ts: Column | str) -> Column:
    return F.dayofmonth(_col(ts)) == 1


def calendar_of(ts: Column | str) -> dict[str, Column]:
    """The stored calendar columns as derived from a planning time."""
    t = _col(ts)
    return {
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "hour": F.hour(t),
        "day_of_week": weekday_index(t),
        "part_of_day": part_of_day_of_hour(F.hour(t)),
        "is_business_hour": is_business_hour_of_hour(F.hour(t)),
        "is_weekend": is_weekend(t),
    }
