"""Event dates of the stored tables agree with a plain-Python reading of the same rules."""

import calendar
import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from occurro.functions import temporal
from occurro.sources import tables

UTC = dt.timezone.utc
TIME = re.compile(r"(\d{2}):(\d{2})(?::(\d{2}(?:\.\d+)?))?(Z|[+-]\d{2}(?::?\d{2})?)?")
PERIOD = re.compile(r"P(?:(\d+)Y)?(?:(\d+)M)?(?:(\d+)W)?(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+(?:\.\d+)?)S)?)?")


def _zone(text):
    if not text or text == "Z":
        return UTC
    sign = -1 if text[0] == "-" else 1
    digits = text[1:].replace(":", "")
    hours, minutes = int(digits[:2]), int(digits[2:4] or 0)
    return dt.timezone(sign * dt.timedelta(hours=hours, minutes=minutes))


def _day(text):
    """The calendar day of a date part and whether it may carry a time."""
    if m := re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", text):
        return dt.date(int(m[1]), int(m[2]), int(m[3])), True
    if m := re.fullmatch(r"(\d{4})-(\d{1,2})", text):
        return dt.date(int(m[1]), int(m[2]), 1), False
    if m := re.fullmatch(r"(\d{4})", text):
        return dt.date(int(m[1]), 1, 1), False
    if m := re.fullmatch(r"(\d{4})(\d{2})(\d{2})", text):
        return dt.date(int(m[1]), int(m[2]), int(m[3])), True
    if m := re.fullmatch(r"(\d{4})-(\d{3})", text):
        day = dt.date(int(m[1]), 1, 1) + dt.timedelta(days=int(m[2]) - 1)
        if int(m[2]) < 1 or day.year != int(m[1]):
            raise ValueError
        return day, True
    if m := re.fullmatch(r"(\d{4})-W(\d{2})(?:-([1-7]))?", text):
        return dt.date.fromisocalendar(int(m[1]), int(m[2]), int(m[3] or 1)), True
    raise ValueError


def first_instant(text):
    date_text, sep, time_text = text.partition("T")
    day, may_have_time = _day(date_text)
    if not sep:
        return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)
    m = TIME.fullmatch(time_text)
    if not may_have_time or not m:
        raise ValueError
    seconds = float(m[3] or 0)
    whole = int(seconds)
    return dt.datetime(day.year, day.month, day.day, int(m[1]), int(m[2]), whole,
                       round((seconds - whole) * 1e6), tzinfo=_zone(m[4]))


def plus_period(start, text):
    m = PERIOD.fullmatch(text)
    if not m or not re.sub(r"[PTYMWDHS]", "", text):
        raise ValueError
    years, months, weeks, days, hours, minutes = (int(g or 0) for g in m.groups()[:6])
    seconds = float(m[7] or 0)
    total_months = start.month - 1 + months + 12 * years
    year, month = start.year + total_months // 12, total_months % 12 + 1
    moved = start.replace(year=year, month=month, day=min(start.day, calendar.monthrange(year, month)[1]))
    return moved + dt.timedelta(weeks=weeks, days=days, hours=hours, minutes=minutes, seconds=seconds)


def millis(moment):
    return round(moment.timestamp() * 1000)


def interval(text):
    if not text:
        return None
    parts = text.split("/")
    try:
        start = first_instant(parts[0])
        if len(parts) == 1:
            end = start
        elif len(parts) == 2:
            end = plus_period(start, parts[1]) if parts[1].startswith("P") else first_instant(parts[1])
        else:
            return None
    except (ValueError, OverflowError):
        return None
    return (millis(start), millis(end)) if start <= end else None


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_event_dates_match_plain_reading(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    values = tables.occurrences(spark, data_dir).select("eventDate").distinct()
    got = {r.eventDate: (r.start, r.end) for r in
           temporal.add_event_interval(values, F.col("eventDate")).collect()}
    assert len(got) > 50
    for text, (start, end) in got.items():
        want = interval(text)
        assert ((start, end) if start is not None else None) == want, text
