"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth models: the mean radius used for great-circle (haversine) distances and
# the WGS-84 ellipsoid (semi-major axis in metres, flattening).
EARTH_RADIUS_KM = 6371.0
WGS84_A_M = 6378137.0
WGS84_F = 1 / 298.257223563

# A timestamp written as 'yyyy-MM-dd HH:mm:ss', found anywhere in a value.
TIMESTAMP_PATTERN = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
# Prose: two or more ASCII letters followed later on the same line by a space
# or one of . , ! ? ; :  -- the mark of a comment that slipped into a key column.
PROSE_PATTERN = r"[A-Za-z]{2,}[^\r\n]*[ .,!?;:]"
# A value that is exactly one 'yyyy-MM-dd HH:mm:ss' timestamp.
EXACT_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# Exactly five ASCII digits.
FIVE_DIGIT_ZIP_PATTERN = r"^[0-9]{5}\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up(value: str | Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero, exactly (decimal arithmetic)."""
    return F.round(col_(value), scale)


def money_quotient(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` rounded half up to cents as ``decimal(18,2)``.

    Division of a decimal by an integer stays decimal in Spark, so the rounding
    is exact and a value such as 2.01 / 2 gives 1.01, not a binary-float 1.00.
    """
    quotient = col_(numerator).cast("decimal(18,2)") / col_(denominator).cast("decimal(10,0)")
    return F.round(quotient, 2).cast("decimal(18,2)")


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed seconds from ``start`` to ``end`` / 86400, rounded half away from zero.

    Computed in decimal so that exactly 12 hours rounds up to one day and -12
    hours to minus one day; returned as double, null when either side is null.
    """
    seconds = F.timestamp_diff("SECOND", col_(start), col_(end))
    days = seconds.cast("decimal(20,0)") / F.lit(86400).cast("decimal(10,0)")
    return F.round(days, 0).cast("double")


def parse_text_timestamp(text: str | Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text to ``timestamp_ntz``; null when it does not parse."""
    c = col_(text)
    return F.when(c.rlike(EXACT_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def haversine_km(lat1: str | Column, lng1: str | Column, lat2: str | Column,
                 lng2: str | Column, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees.

    The haversine term is clamped to [0, 1] with ``when`` (``least`` would turn
    a null into 1); rounding error can push it a hair above 1 for antipodes.
    """
    p1, p2 = F.radians(col_(lat1)), F.radians(col_(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col_(lng2)) - F.radians(col_(lng1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def ellipsoid_distance_km(lat1: str | Column, lng1: str | Column, lat2: str | Column,
                          lng2: str | Column) -> Column:
    """Distance in km on the WGS-84 ellipsoid (Lambert's closed form).

    Lambert's formula corrects the great-circle angle between reduced
    latitudes for the ellipsoid's flattening; over tens of kilometres it agrees
    with the exact geodesic to well under a metre. Identical points give 0.
    """
    f = WGS84_F
    b1 = F.atan(F.lit(1 - f) * F.tan(F.radians(col_(lat1))))
    b2 = F.atan(F.lit(1 - f) * F.tan(F.radians(col_(lat2))))
    dlmb = F.radians(col_(lng2)) - F.radians(col_(lng1))
    h = F.pow(F.sin((b2 - b1) / 2), 2) + F.cos(b1) * F.cos(b2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    sigma = F.lit(2.0) * F.asin(F.sqrt(h))
    p = (b1 + b2) / 2
    q = (b2 - b1) / 2
    x = (sigma - F.sin(sigma)) * F.pow(F.sin(p), 2) * F.pow(F.cos(q), 2) / F.pow(F.cos(sigma / 2), 2)
    y = (sigma + F.sin(sigma)) * F.pow(F.cos(p), 2) * F.pow(F.sin(q), 2) / F.pow(F.sin(sigma / 2), 2)
    metres = F.lit(WGS84_A_M) * (sigma - F.lit(f / 2) * (x + y))
    return F.when(sigma == 0.0, F.lit(0.0)).otherwise(metres / 1000.0)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as double, null when the denominator is 0 or null."""
    return F.try_divide(col_(numerator).cast("double"), col_(denominator).cast("double"))


def zero_if_null_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Like :func:`safe_ratio` but 0 for a zero denominator (report convention)."""
    return F.coalesce(safe_ratio(numerator, denominator), F.lit(0.0))


SQRT_2PI = math.sqrt(2 * math.pi)
