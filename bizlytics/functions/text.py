"""Column expressions that read the numbers, lists and timestamps that source systems send as text.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation,
and none of them raises on malformed input: text that does not read gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of "no value" used by the order systems: a real NULL, the empty string and the word null.
MISSING_SPELLINGS = ("", "null")

_WHOLE_NUMBER = r"^[0-9]+$"
_DISTANCE = r"^([0-9]+(\.[0-9]+)?) *([kK][mM])?$"
_DURATION = r"^([0-9]+) *(minutes|minute|mins)?$"
_PICKUP_SECONDS = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
_PICKUP_MINUTES = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2})$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True for NULL, '' and 'null' (exact text)."""
    c = col_of(c)
    return c.isNull() | c.isin(*MISSING_SPELLINGS)


def is_present(c: Column | str) -> Column:
    """True when the text holds something other than a missing spelling (junk included)."""
    c = col_of(c)
    return c.isNotNull() & ~c.isin(*MISSING_SPELLINGS)


def is_delivered(pickup_time: Column | str = "pickup_time") -> Column:
    """A courier trip counts as delivered when its pickup text is neither NULL nor 'null'."""
    c = col_of(pickup_time)
    return c.isNotNull() & (c != F.lit("null"))


def split_trimmed(c: Column | str) -> Column:
    """Comma-separated text as an array of trimmed pieces, order and repeats kept."""
    return F.transform(F.split(col_of(c), ","), lambda p: F.trim(p))


def id_pieces(c: Column | str) -> Column:
    """Topping ids of a modifier list: whole-number pieces as bigint, other pieces ignored.

    Missing spellings give an empty array; repeats and order are kept.
    """
    c = col_of(c)
    pieces = F.filter(split_trimmed(c), lambda p: p.rlike(_WHOLE_NUMBER))
    ids = F.filter(F.transform(pieces, lambda p: p.try_cast("bigint")), lambda x: x.isNotNull())
    return F.when(is_present(c), ids).otherwise(F.array().cast("array<bigint>"))


def distance_km(c: Column | str) -> Column:
    """Kilometres from text such as '20km', '13.4 km', '10' or '7KM' as decimal(10,2); else NULL."""
    number = F.regexp_extract(F.trim(col_of(c)), _DISTANCE, 1)
    return F.when(number != "", number.try_cast("decimal(12,2)")).cast("decimal(10,2)")


def distance_centikm(c: Column | str) -> Column:
    """Distance in hundredths of a kilometre as bigint, for exact sums and averages."""
    return (distance_km(c) * F.lit(100)).cast("bigint")


def duration_minutes(c: Column | str) -> Column:
    """Whole minutes from '32 minutes', '27mins', '15 minute' or '15'; other text gives NULL."""
    number = F.regexp_extract(F.trim(col_of(c)), _DURATION, 1)
    return F.when(number != "", number.try_cast("int"))


def leading_whole_number(c: Column | str) -> Column:
    """The whole number at the start of the text, whatever follows it; NULL when there is none."""
    number = F.regexp_extract(col_of(c), r"^([0-9]+)", 1)
    return F.when(number != "", number.try_cast("bigint"))


def pickup_timestamp(c: Column | str) -> Column:
    """Pickup text 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM' as timestamp_ntz; other text NULL.

    One pattern test per format, then the fixed-width fields are cut out by position.
    """
    t = col_of(c)

    def field(pos: int, length: int) -> Column:
        return F.substring(t, pos, length).cast("int")

    date_time = (field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2))
    with_seconds = F.try_make_timestamp_ntz(*date_time, field(18, 2).cast("decimal(8,6)"))
    whole_minutes = F.try_make_timestamp_ntz(*date_time, F.lit(0).cast("decimal(8,6)"))
    return (
        F.when(t.rlike(_PICKUP_SECONDS), with_seconds)
        .when(t.rlike(_PICKUP_MINUTES), whole_minutes)
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (both timestamp_ntz); NULL if either is NULL."""
    return F.timestamp_diff("SECOND", col_of(start), col_of(end))
