"""Trait criteria such as ``bodyMass > 1 kg`` turned into Column predicates.

A criterion is ``<measurement> <operator> <value> [<unit>]`` split on white
space; further words are ignored. The measurement and unit words below are
short names for ontology URIs; other words stand for themselves.

Row values are decimal text (thousands commas are stripped). A value converts
to the criterion's unit when its unit is the same, or kg to g (x1000), or g to
kg (x0.001); converted values compare as decimals. A value that does not
convert fails every comparison, and matches a membership list only when the
criterion has no unit, on the raw text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import ROUND_CEILING, ROUND_FLOOR, Context, Decimal, InvalidOperation

from pyspark.sql import Column
from pyspark.sql import functions as F

OBO = "http://purl.obolibrary.org/obo/"
BODY_MASS = OBO + "VT_0001259"
GRAM = OBO + "UO_0000021"
KILOGRAM = OBO + "UO_0000009"

# Short names accepted in criteria for measurements and units.
MEASUREMENT_ALIASES = {"bodyMass": BODY_MASS}
UNIT_ALIASES = {"g": GRAM, "kg": KILOGRAM}

# Operator words: strictly greater, strictly less, and list membership.
GREATER = {"greaterThan", ">"}
LESS = {"lessThan", "<"}
MEMBER = {"in", "equals", "==", "="}

VALUE_TYPE = "decimal(30,12)"
# Type of values while they are converted and compared: more digits on both sides.
WIDE_TYPE = "decimal(38,16)"
# The largest value and the smallest step of that type.
WIDEST, STEP = Decimal("9999999999999999999999.9999999999999999"), Decimal("1e-16")
# Criteria kept as data: ``test`` is above, below, among, any or never.
CRITERIA_TYPE = (f"array<struct<measurement:string,test:string,numbers:array<{WIDE_TYPE}>,"
                 "words:array<string>,unit:string>>")
PLAIN_DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?"


@dataclass(frozen=True)
class Criterion:
    """One parsed criterion; ``operator`` None means the text had under three words."""

    text: str
    measurement: str | None
    operator: str | None
    values: tuple[str, ...]
    unit: str


def parse_criterion(text: str) -> Criterion:
    words = (text or "").split()
    if len(words) < 3:
        return Criterion(text, None, None, (), "")
    measurement = MEASUREMENT_ALIASES.get(words[0], words[0])
    unit = UNIT_ALIASES.get(words[3], words[3]) if len(words) > 3 else ""
    return Criterion(text, measurement, words[1], tuple(words[2].split("|")), unit)


def _decimal_literal(text: str) -> Decimal | None:
    if not re.fullmatch(PLAIN_DECIMAL, text):
        return None
    try:
        return Decimal(text)
    except InvalidOperation:
        return None


def numeric_value(value: Column) -> Column:
    """The row's value with commas removed, as a decimal, or null."""
    stripped = F.regexp_replace(value, ",", "")
    return F.when(stripped.rlike(f"^{PLAIN_DECIMAL}\\z"), stripped.try_cast(WIDE_TYPE))


def value_in_unit(value: Column, units_uri: Column, unit: str) -> Column:
    """The value converted to ``unit`` (a URI, '' for none), or null when it does not convert or fit."""
    return _converted(value, units_uri, unit).try_cast(VALUE_TYPE)


def _moved(value: Column, places: int) -> Column:
    """The decimal text ``value`` times ten to the power of ``places`` (3 or -3), without losing digits."""
    text = F.regexp_replace(value, ",", "")
    whole = F.regexp_extract(text, r"^[+-]?([0-9]+)", 1)
    part = F.regexp_extract(text, r"\.([0-9]+)\z", 1)
    if places > 0:
        part = F.rpad(part, F.greatest(F.length(part), F.lit(3)), F.lit("0"))
        digits = F.concat(whole, F.substring(part, 1, 3), F.lit("."), F.substring(part, F.lit(4), F.length(part)), F.lit("0"))
    else:
        whole = F.lpad(whole, F.greatest(F.length(whole), F.lit(4)), F.lit("0"))
        cut = F.length(whole) - 3
        digits = F.concat(F.substring(whole, F.lit(1), cut), F.lit("."), F.substring(whole, cut + 1, F.lit(3)), part)
    number = F.concat(F.when(text.startswith("-"), "-").otherwise(""), digits)
    return F.when(text.rlike(f"^{PLAIN_DECIMAL}\\z"), number.try_cast(WIDE_TYPE))


def _converted(value: Column, units_uri: Column, unit: str) -> Column:
    number = numeric_value(value)
    row_unit = F.coalesce(units_uri, F.lit(""))
    same = number
    if unit == GRAM:
        other = F.when(row_unit == KILOGRAM, _moved(value, 3))
    elif unit == KILOGRAM:
        other = F.when(row_unit == GRAM, _moved(value, -3))
    else:
        other = F.lit(None)
    return F.when(row_unit == F.lit(unit), same).otherwise(other).cast(WIDE_TYPE)


def criterion_predicate(c: Criterion, measurement_uri: Column, value: Column,
                        units_uri: Column) -> Column:
    """True when one trait row meets one criterion."""
    if c.operator is None:
        return F.lit(False)
    same_measurement = F.coalesce(measurement_uri == F.lit(c.measurement), F.lit(False))
    converted = _converted(value, units_uri, c.unit)
    if c.operator in GREATER or c.operator in LESS:
        bound = _decimal_literal(c.values[0]) if len(c.values) == 1 else None
        if bound is None:
            return F.lit(False)
        lit = F.lit(bound)
        test = converted > lit if c.operator in GREATER else converted < lit
        return same_measurement & F.coalesce(test, F.lit(False))
    if c.operator in MEMBER:
        numbers = [d for d in (_decimal_literal(v) for v in c.values) if d is not None]
        numeric_hit = F.lit(False)
        for d in numbers:
            numeric_hit = numeric_hit | F.coalesce(converted == F.lit(d), F.lit(False))
        if c.unit == "":
            raw_hit = F.coalesce(value.isin(list(c.values)), F.lit(False))
            test = F.when(converted.isNotNull(), numeric_hit).otherwise(raw_hit)
        else:
            test = converted.isNotNull() & numeric_hit
        return same_measurement & test
    return same_measurement


def criteria_predicate(criteria: Sequence[str], measurement_uri: Column, value: Column,
                       units_uri: Column) -> Column:
    """True when one trait row meets every criterion (an empty list accepts all)."""
    cond = F.lit(True)
    for text in criteria:
        cond = cond & criterion_predicate(parse_criterion(text), measurement_uri, value, units_uri)
    return cond


def _as_stored(number: Decimal, rounding: str) -> Decimal:
    """The nearest number of the wide type in the given direction, which compares alike with row values."""
    return max(-WIDEST, min(WIDEST, number)).quantize(STEP, rounding, Context(prec=60))


def stored_criteria(texts: Sequence[str] | None) -> list[tuple]:
    """Parsed criteria as rows of type ``CRITERIA_TYPE``."""
    out = []
    for c in map(parse_criterion, texts or ()):
        numbers = [d for d in map(_decimal_literal, c.values) if d is not None]
        if c.operator in GREATER or c.operator in LESS:
            above = c.operator in GREATER
            test = "never" if len(c.values) != 1 or not numbers else "above" if above else "below"
            numbers = [_as_stored(d, ROUND_FLOOR if above else ROUND_CEILING) for d in numbers]
        elif c.operator in MEMBER:
            test = "among"
            numbers = [_as_stored(d, ROUND_FLOOR) for d in numbers if d == _as_stored(d, ROUND_FLOOR)]
        else:
            test = "never" if c.operator is None else "any"
        out.append((c.measurement, test, numbers, list(c.values), c.unit))
    return out


def meets_stored_criteria(criteria: Column, measurement_uri: Column, value: Column, units_uri: Column) -> Column:
    """``criteria_predicate`` for a column of stored criteria."""
    row_unit = F.coalesce(units_uri, F.lit(""))

    def met(c):
        converted = (F.when(row_unit == c.unit, numeric_value(value))
                     .when((c.unit == GRAM) & (row_unit == KILOGRAM), _moved(value, 3))
                     .when((c.unit == KILOGRAM) & (row_unit == GRAM), _moved(value, -3)))
        among = (F.when(converted.isNotNull(), F.array_contains(c.numbers, converted))
                 .otherwise((c.unit == "") & F.array_contains(c.words, value)))
        test = (F.when(c.test == "above", converted > F.get(c.numbers, F.lit(0)))
                .when(c.test == "below", converted < F.get(c.numbers, F.lit(0)))
                .when(c.test == "among", among).otherwise(c.test == "any"))
        return F.coalesce((measurement_uri == c.measurement) & test, F.lit(False))

    return F.forall(criteria, met)
