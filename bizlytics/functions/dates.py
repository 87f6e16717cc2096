"""Date expressions: day-first text dates, weekday names and week labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bizlytics.functions.text import col_of

# d/m/yy with '/', '-' or a space between the parts, leading zeros optional.
_DAY_FIRST = r"^([0-9]{1,2})[/ -]([0-9]{1,2})[/ -]([0-9]{2})$"

# Two-digit years below this pivot are 20xx, the rest 19xx.
CENTURY_PIVOT = 70


def day_first_date(c: Column | str) -> Column:
    """Text such as '6/4/20', '06/04/20' or '6-4-20' as a date; anything else gives NULL.

    Years 00-69 are read as 2000-2069 and 70-99 as 1970-1999; impossible dates such as
    '31/2/20' give NULL rather than an error.
    """
    t = col_of(c)
    parts = F.split(t, "[/ -]")
    day, month, yy = (parts[i].cast("int") for i in range(3))
    year = F.when(yy < CENTURY_PIVOT, yy + 2000).otherwise(yy + 1900)
    iso = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(t.rlike(_DAY_FIRST), F.try_to_date(iso, "yyyy-MM-dd"))


def padded_weekday(c: Column | str) -> Column:
    """Lower-case English weekday name padded with spaces to 9 characters ('monday   ')."""
    return F.rpad(F.lower(F.date_format(col_of(c), "EEEE")), 9, " ")


def weekday_sunday_zero(c: Column | str) -> Column:
    """Day of week numbered Sunday 0 to Saturday 6."""
    return (F.dayofweek(col_of(c)) - 1).cast("int")


def week_monday(c: Column | str) -> Column:
    """The Monday on or before the given date or timestamp, as a date."""
    return F.date_trunc("week", col_of(c)).cast("date")


def month_start(c: Column | str) -> Column:
    return F.trunc(col_of(c), "month")


def hour_start(c: Column | str) -> Column:
    """The start of the hour of a timestamp_ntz, as timestamp_ntz, independent of the session time zone."""
    t = col_of(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
