"""Column helpers: names of months and days, exact money rounding, time spans.

All helpers build native Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from base64 import b64decode
from uuid import UUID

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first; used for month labels and pivot columns.
ENGLISH_MONTHS = ("January", "February", "March", "April", "May", "June", "July",
                  "August", "September", "October", "November", "December")

# English names of the ISO weekdays, Monday (1) to Sunday (7).
ENGLISH_DAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday",
                "Sunday")

# Order statuses of the order lifecycle; anything else is free text to audit.
KNOWN_STATUSES = ("CREATED", "RECEIVED", "SHIPPED", "COMPLETED", "CANCELLED")

# Outcomes a marketplace command can have.
OK = "OK"
FAILED = "FAILED"
SIGNIN_FAILED = "SIGNIN_FAILED"
SESSIONS_FULL = "SESSIONS_FULL"
NO_STOCK = "NO_STOCK"
PLAN_DOWNGRADE = "PLAN_DOWNGRADE"
EMPTY_CART = "EMPTY_CART"
OVERWEIGHT = "OVERWEIGHT"
OUTCOMES = (OK, FAILED, SIGNIN_FAILED, SESSIONS_FULL, NO_STOCK, PLAN_DOWNGRADE,
            EMPTY_CART, OVERWEIGHT)

_MICROS = 1_000_000

UUID_TEXT = r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def month_name(ts: Column) -> Column:
    """English name of the month of ``ts`` (independent of the JVM locale)."""
    return F.element_at(F.array(*[F.lit(m) for m in ENGLISH_MONTHS]), F.month(ts))


def iso_weekday(ts: Column) -> Column:
    """ISO day of the week, 1 = Monday ... 7 = Sunday."""
    return F.weekday(ts) + 1


def weekday_name(iso_day: Column) -> Column:
    return F.element_at(F.array(*[F.lit(d) for d in ENGLISH_DAYS]), iso_day)


def hour_of(ts: Column) -> Column:
    """``ts`` truncated to the hour, computed without any time-zone shift."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (zone-free for timestamp_ntz)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def whole_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (towards -inf)."""
    m = micros_between(start, end)
    return ((m - F.pmod(m, F.lit(_MICROS))) / F.lit(_MICROS)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double, fractions kept."""
    return micros_between(start, end).cast("double") / F.lit(float(_MICROS))


def exact_div(a: Column, b: Column) -> Column:
    """Exact integer quotient ``floor(a / b)`` of whole decimals, ``b > 0``.

    ``a - pmod(a, b)`` is a multiple of ``b``, so the decimal division that
    follows has no fractional part to round.
    """
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def exact_mean_2dp(total: Column, count: Column) -> Column:
    """Mean ``total / count`` rounded half away from zero to two decimals.

    ``total`` is an exact decimal sum with at most two fractional digits.
    Spark's ``avg`` rounds to six places first, which can round twice; here
    the mean is computed in whole cents with integer division, so the result
    is exact: ``sign * ((200 * |total| + n) div (2 * n)) / 100``.
    """
    cents = (F.abs(total) * F.lit(100)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    quotient = exact_div((cents * F.lit(2) + n).cast("decimal(38,0)"),
                         (n * F.lit(2)).cast("decimal(38,0)"))
    value = (quotient / F.lit(100)).cast("decimal(10,2)")
    return (F.when(count.isNull() | (count == 0), F.lit(None).cast("decimal(10,2)"))
            .when(total < 0, (-value).cast("decimal(10,2)"))
            .otherwise(value))


def packed_id(name: str) -> Column:
    """The id in column ``name`` in fewer characters: 22 for a UUID; any other text follows an equals sign."""
    col = F.col(name)
    packed = F.substring(F.base64(F.unhex(F.replace(col, F.lit("-"), F.lit("")))), 1, 22)
    return F.when(col.rlike(UUID_TEXT), packed).otherwise(F.concat(F.lit("="), col)).alias(name)


def unpacked_id(name: str) -> Column:
    """The id that ``packed_id`` made the text in column ``name`` of."""
    col = F.col(name)
    digits = F.lower(F.hex(F.unbase64(F.concat(col, F.lit("==")))))
    uuid = F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    return F.when(col.startswith("="), F.substr(col, F.lit(2))).otherwise(uuid).alias(name)


def unpack_id(packed: str) -> str:
    """``unpacked_id`` of one text."""
    return packed[1:] if packed.startswith("=") else str(UUID(bytes=b64decode(packed + "==")))
