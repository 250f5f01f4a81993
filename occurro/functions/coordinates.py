"""Coordinates stored as text, parsed to doubles with built-in expressions.

A usable coordinate is a plain decimal number: an optional sign, digits and an
optional fraction, nothing else (no spaces, decimal comma, exponent, NaN or
words). Latitude must lie in [-90, 90] and longitude in [-180, 180].
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_PLAIN_DECIMAL_GROUP = r"^([+-]?[0-9]+(?:\.[0-9]+)?)\z"


def plain_number(text: Column) -> Column:
    """The number written in ``text`` as a double, or null (one regex evaluation)."""
    return F.regexp_extract(text, _PLAIN_DECIMAL_GROUP, 1).try_cast("double")


def latitude(text: Column) -> Column:
    value = plain_number(text)
    return F.when(value.between(-90.0, 90.0), value)


def longitude(text: Column) -> Column:
    value = plain_number(text)
    return F.when(value.between(-180.0, 180.0), value)


def georeferenced(lat_text: Column, lng_text: Column) -> Column:
    """True when both coordinates are usable."""
    return latitude(lat_text).isNotNull() & longitude(lng_text).isNotNull()


def quarantine_reason(lat_text: Column, lng_text: Column) -> Column:
    """Why a pair of coordinates is unusable, or null when it is usable."""
    missing = (lat_text.isNull() | (lat_text == "") | lng_text.isNull() | (lng_text == ""))
    not_numeric = ~(lat_text.rlike(PLAIN_DECIMAL) & lng_text.rlike(PLAIN_DECIMAL))
    in_range = georeferenced(lat_text, lng_text)
    return (F.when(missing, F.lit("missing"))
            .when(not_numeric, F.lit("not_numeric"))
            .when(~in_range, F.lit("out_of_range")))
