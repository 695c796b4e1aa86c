"""Calendar expressions: order-time parsing, weeks, months and weekdays."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts of the order time in the delivery log: ISO text and the dotted
# day-first form, each matched against the whole value.
ORDER_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "dd.MM.yyyy HH:mm")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_order_time(col: Column | str, formats: tuple[str, ...] = ORDER_TIME_FORMATS) -> Column:
    """Timestamp of a text value in the first format that reads the whole value, else NULL."""
    c = _c(col)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in formats])


def as_of_date(as_of: str | _dt.date | None) -> Column:
    """The reporting date used to close open intervals; the run date when None."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def month_start(col: Column | str) -> Column:
    """First day of the value's month, as a date."""
    return F.trunc(_c(col).cast("date"), "month")


def whole_months_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    return F.months_between(month_start(later), month_start(earlier)).cast("int")


def weekday_number(col: Column | str) -> Column:
    """Day of week with Monday = 1 ... Sunday = 7."""
    return (F.weekday(_c(col)) + 1).cast("int")


def day_name(col: Column | str) -> Column:
    """English day name, e.g. ``Monday``."""
    return F.date_format(_c(col), "EEEE")


def week_end(col: Column | str) -> Column:
    """The Sunday that ends the value's Monday-to-Sunday week."""
    return F.next_day(F.date_sub(_c(col).cast("date"), 1), "Sun")


def iso_week(col: Column | str) -> Column:
    """ISO-8601 week number."""
    return F.weekofyear(_c(col))
