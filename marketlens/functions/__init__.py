"""Reusable column expressions: money, time, distance and text patterns."""

from marketlens.functions.columns import (
    EARTH_RADIUS_KM,
    ellipsoid_distance_km,
    half_up,
    haversine_km,
    money_quotient,
    parse_text_timestamp,
    safe_ratio,
    whole_days_between,
    zero_if_null_ratio,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "ellipsoid_distance_km",
    "half_up",
    "haversine_km",
    "money_quotient",
    "parse_text_timestamp",
    "safe_ratio",
    "whole_days_between",
    "zero_if_null_ratio",
]
