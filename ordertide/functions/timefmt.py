"""Time and number formatting as Column expressions.

All calendar functions work on epoch milliseconds with the fixed UTC+8 offset
of the business zone, using integer arithmetic only. That keeps them inside
whole-stage codegen and independent of ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertide.config import BUSINESS_ZONE, DAY_MS, HOUR_MS, ZONE_OFFSET_MS

# Amounts below this have exact cents as a double.
EXACT_PRICE = 1e13
CYCLE_DAYS = 146_097
# Days since 1970 of 0001-01-01 and 9999-12-31.
FOUR_DIGIT_YEARS = (-719_162, 2_932_896)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column | str, n: int) -> Column:
    """Floor division, exact for every 64-bit integer."""
    c, n = _col(c), F.lit(n).cast("long")
    return F.call_function("div", c, n) - F.when(c % n < 0, 1).otherwise(0)


def floor_to(c: Column | str, n: int) -> Column:
    """Round ``c`` down to a multiple of ``n`` (also for negative values)."""
    c = _col(c)
    return c - F.pmod(c, F.lit(n).cast("long"))


def _local_time(ms: Column | str) -> Column:
    """Milliseconds since midnight, plus the zone offset: from 0 to less than two days."""
    return F.pmod(_col(ms), F.lit(DAY_MS).cast("long")) + F.lit(ZONE_OFFSET_MS)


def local_day(ms: Column | str) -> Column:
    """Days since 1970-01-01 in the business zone, for every 64-bit time."""
    return floor_div(ms, DAY_MS) + F.when(_local_time(ms) >= DAY_MS, 1).otherwise(0)


def local_date(ms: Column | str) -> Column:
    """``yyyy-MM-dd`` business date of an epoch-millisecond time; far years have more digits."""
    return day_text(local_day(ms))


def day_text(day: Column | str) -> Column:
    """The date of a day that ``local_day`` gives, as text.

    The calendar repeats every 400 years, so times beyond the range of Spark's
    dates (such as nanoseconds taken for milliseconds) are worked out within one
    such cycle.
    """
    day = _col(day)
    usual = F.date_format(F.date_from_unix_date(F.when(day.between(*FOUR_DIGIT_YEARS), day).cast("int")), "yyyy-MM-dd")
    within = F.date_from_unix_date(F.pmod(day, F.lit(CYCLE_DAYS).cast("long")).cast("int"))
    year = F.year(within) + floor_div(day, CYCLE_DAYS) * 400
    return F.coalesce(usual, F.concat(year.cast("string"), F.date_format(within, "-MM-dd")))


def zone_date(ms: Column | str, zone: str) -> Column:
    """``yyyy-MM-dd`` date of an epoch-millisecond time by the clocks of a time zone, with the rules that held at that moment.

    The business zone keeps its fixed offset throughout. Times before the year 1 or after 9999
    take the offset of the nearest year in between.
    """
    if zone == BUSINESS_ZONE:
        return local_date(ms)
    first, last = (F.lit(day * DAY_MS).cast("long") for day in FOUR_DIGIT_YEARS)
    within = F.greatest(F.least(_col(ms), last), first)
    offset = F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(within), zone)) - within
    return local_date(F.coalesce(F.try_add(_col(ms), offset - ZONE_OFFSET_MS), _col(ms)))


def local_hour(ms: Column | str) -> Column:
    """Hour 0..23 of the business-zone clock."""
    return floor_div(_local_time(ms) % DAY_MS, HOUR_MS).cast("int")


def local_midnight_ms(ms: Column | str) -> Column:
    """Epoch ms of the latest business-zone midnight at or before ``ms``."""
    return _col(ms) - _local_time(ms) % DAY_MS


def cents(price: Column | str) -> Column:
    """Order amount rounded half-up to cents as an exact decimal; 0 for amounts beyond ``EXACT_PRICE``.

    Summing decimals makes totals independent of partitioning and order.
    """
    price = _col(price)
    return F.when(F.abs(price) < EXACT_PRICE, F.round(price, 2)).otherwise(0.0).cast("decimal(38,2)")


def beyond_cents(price: Column | str) -> Column:
    """The amounts that ``cents`` leaves out; they have no exact cents, so they add up as doubles."""
    price = _col(price)
    return F.when(F.abs(price) >= EXACT_PRICE, price).otherwise(0.0)


def revenue(price: Column | str) -> Column:
    """Aggregate: the sum of order amounts."""
    return money(F.sum(cents(price))) + F.sum(beyond_cents(price))


def money(total: Column | str) -> Column:
    """Exact decimal total returned as a double."""
    return _col(total).cast("double")


def java_number(c: Column | str) -> Column:
    """Text of a number as Java's ``String.valueOf`` writes it.

    Spark's cast to string writes doubles the same way (``3300.0``, ``1.0E7``)
    and integers in plain decimal.
    """
    return _col(c).cast("string")
