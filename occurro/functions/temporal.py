"""Event dates and snapshot days as epoch milliseconds, with built-in expressions.

Event dates come in many ISO 8601 shapes: partial (``1965``, ``1965-1``),
unpadded (``2016-01-1``), eight digits (``19650101``), ordinal (``1914-315``),
week (``1908-W23-1``), date-times with ``T`` (seconds and zone optional, UTC
by default), intervals of two of them joined by ``/`` and a date plus a period
(``1970-04-10/P10D``). The first instant of each part is built with
``try_make_timestamp``, so a bad calendar value gives null instead of an
error. A partial end means its first instant, so ``1965-1/1970`` ends at 0.
Reversed intervals, a space in place of ``T`` and any other text are invalid.

Parsing runs as a few derivation stages. Each stage adds columns through a
one-row generator, so later stages refer to earlier results by name and the
optimizer cannot inline the whole parse into every reference: the expression
stays linear in size and compiles into generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TIME = r"^([0-9]{2}):([0-9]{2})(?::([0-9]{2}(?:\.[0-9]+)?))?(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?\z"
_PERIOD = (r"^P(?:([0-9]+)Y)?(?:([0-9]+)M)?(?:([0-9]+)W)?(?:([0-9]+)D)?"
           r"(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?\z")
# Date shapes, tried in this order.
_DATE_KINDS = [
    ("ymd", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"),
    ("ym", r"^[0-9]{4}-[0-9]{1,2}\z"),
    ("y", r"^[0-9]{4}\z"),
    ("basic", r"^[0-9]{8}\z"),
    ("ordinal", r"^[0-9]{4}-[0-9]{3}\z"),
    ("week", r"^[0-9]{4}-W[0-9]{2}(?:-[1-7])?\z"),
]
# Shapes that may carry a time of day.
_FULL_DATES = ["ymd", "basic", "ordinal", "week"]

_DAY_PATTERNS = [r"^([0-9]{4})([0-9]{2})([0-9]{2})\z", r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"]


def derive(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a one-row generator (an optimizer barrier)."""
    fields = [c.alias(name) for name, c in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def _int(text: Column) -> Column:
    return F.when(text != "", text.try_cast("int"))


def _zone(text: Column) -> Column:
    """'Z' or '' to UTC; +hh, +hhmm and +hh:mm to +hh:mm."""
    digits = F.regexp_replace(text, ":", "")
    padded = F.when(F.length(digits) == 3, F.concat(digits, F.lit("00"))).otherwise(digits)
    offset = F.concat(F.substring(padded, 1, 3), F.lit(":"), F.substring(padded, 4, 2))
    return F.when((text == "") | (text == "Z"), F.lit("UTC")).otherwise(offset)


def _midnight(year: Column, month: Column, day: Column) -> Column:
    return F.try_make_timestamp(year, month, day, F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def _parse_part(df: DataFrame, src: str, p: str) -> DataFrame:
    """Adds ``{p}ts``: the first instant of the ISO date or date-time in ``src``."""
    text = F.col(src)
    kind = None
    for name, pattern in _DATE_KINDS:
        kind = (F.when(F.col(f"{p}d").rlike(pattern), F.lit(name)) if kind is None
                else kind.when(F.col(f"{p}d").rlike(pattern), F.lit(name)))
    df = derive(df, **{f"{p}d": F.regexp_extract(text, r"^([^T]*)", 1),
                       f"{p}t": F.regexp_extract(text, r"^[^T]*T(.*)\z", 1),
                       f"{p}hast": text.contains("T")})
    d, t, hast = F.col(f"{p}d"), F.col(f"{p}t"), F.col(f"{p}hast")
    parts = F.split(d, "-")
    df = derive(df, **{f"{p}k": kind, f"{p}parts": parts})
    k, parts = F.col(f"{p}k"), F.col(f"{p}parts")

    def part(i):
        return F.try_element_at(parts, F.lit(i))

    year = _int(F.substring(d, 1, 4))
    month = (F.when(k.isin("ymd", "ym"), _int(part(2)))
              .when(k == "basic", _int(F.substring(d, 5, 2))).otherwise(F.lit(1)))
    day = (F.when(k == "ymd", _int(part(3)))
            .when(k == "basic", _int(F.substring(d, 7, 2))).otherwise(F.lit(1)))
    ordinal = F.when(k == "ordinal", _int(part(2)))
    week = F.when(k == "week", _int(F.substring(part(2), 2, 2)))
    weekday = F.when(k == "week", F.coalesce(_int(part(3)), F.lit(1)))

    def g(i):
        return F.when(hast, F.regexp_extract(t, _TIME, i)).otherwise(F.lit(""))

    time_ok = ~hast | (k.isin(*_FULL_DATES) & t.rlike(_TIME))
    df = derive(df, **{f"{p}y": year, f"{p}m": month, f"{p}dd": day, f"{p}ord": ordinal,
                       f"{p}wk": week, f"{p}wd": weekday, f"{p}hh": g(1), f"{p}mi": g(2),
                       f"{p}ss": g(3), f"{p}zz": g(4), f"{p}tok": time_ok})
    y = F.col(f"{p}y")
    jan1 = F.to_date(_midnight(y, F.lit(1), F.lit(1)))
    jan4 = F.to_date(_midnight(y, F.lit(1), F.lit(4)))
    ord_day = F.date_add(jan1, F.col(f"{p}ord") - 1)
    week_day = F.date_add(F.date_sub(jan4, F.weekday(jan4)),
                          (F.col(f"{p}wk") - 1) * 7 + F.col(f"{p}wd") - 1)
    cal_day = F.to_date(_midnight(y, F.col(f"{p}m"), F.col(f"{p}dd")))
    the_day = (F.when(k == "ordinal", F.when((F.col(f"{p}ord") >= 1) & (F.year(ord_day) == y), ord_day))
                .when(k == "week", F.when((F.col(f"{p}wk") >= 1) & (F.col(f"{p}wk") <= 53)
                                          & (F.weekofyear(week_day) == F.col(f"{p}wk")), week_day))
                .when(k.isNotNull(), cal_day))
    df = derive(df, **{f"{p}day": the_day})
    hh, mi, ss = F.col(f"{p}hh"), F.col(f"{p}mi"), F.col(f"{p}ss")
    seconds = F.when(ss != "", ss.try_cast("decimal(16,6)")).otherwise(F.lit(0).cast("decimal(16,6)"))
    the_day = F.col(f"{p}day")
    ts = F.try_make_timestamp(F.year(the_day), F.month(the_day), F.dayofmonth(the_day),
                              F.coalesce(_int(hh), F.lit(0)), F.coalesce(_int(mi), F.lit(0)),
                              seconds, _zone(F.col(f"{p}zz")))
    return derive(df, **{f"{p}ts": F.when(F.col(f"{p}tok") & the_day.isNotNull(), ts)})


def _plus_period(start: Column, period: Column) -> Column:
    p = _PERIOD

    def part(i):
        """0 for a missing part, null for one beyond any date."""
        text = F.regexp_extract(period, p, i)
        return F.when(text == "", 0).otherwise(text.try_cast("int"))

    secs = F.regexp_extract(period, p, 7)
    seconds = F.when(secs != "", secs.try_cast("decimal(18,6)")).otherwise(F.lit(0).cast("decimal(18,6)"))
    has_value = F.regexp_replace(period, "[PTYMWDHS]", "") != ""
    interval = F.try_make_interval(part(1), part(2), part(3), part(4), part(5), part(6), seconds)
    return F.when(period.rlike(p) & has_value, F.try_add(start, interval))


def add_event_interval(df: DataFrame, text: Column, start: str = "start", end: str = "end") -> DataFrame:
    """Adds ``start`` and ``end`` epoch milliseconds of a valid event date, else nulls."""
    pieces = F.split(text, "/")
    df = derive(df, _ev_ok=text.isNotNull() & (text != ""), _ev_n=F.size(pieces),
                _ev_1=F.try_element_at(pieces, F.lit(1)), _ev_2=F.try_element_at(pieces, F.lit(2)))
    df = _parse_part(df, "_ev_1", "_ev_a_")
    df = _parse_part(df, "_ev_2", "_ev_b_")
    n, second, a_ts, b_ts = F.col("_ev_n"), F.col("_ev_2"), F.col("_ev_a_ts"), F.col("_ev_b_ts")
    end_ts = F.when(n == 1, a_ts).when(
        n == 2, F.when(second.startswith("P"), _plus_period(a_ts, second)).otherwise(b_ts))
    df = derive(df, _ev_end=end_ts)
    e = F.col("_ev_end")
    ok = F.col("_ev_ok") & (n <= 2) & a_ts.isNotNull() & e.isNotNull() & (a_ts <= e)
    df = derive(df, **{start: F.when(ok, F.unix_millis(a_ts)), end: F.when(ok, F.unix_millis(e))})
    return df.drop(*[c for c in df.columns if c.startswith("_ev_")])


def snapshot_timestamp(text: Column) -> Column:
    """UTC midnight of a ``yyyyMMdd`` or ``yyyy-MM-dd`` day, or null."""
    result = None
    for p in _DAY_PATTERNS:
        ts = F.when(text.rlike(p), F.try_make_timestamp(
            _int(_group(text, p, 1)), _int(_group(text, p, 2)), _int(_group(text, p, 3)),
            F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")))
        result = ts if result is None else F.coalesce(result, ts)
    return result


def snapshot_millis(text: Column) -> Column:
    """Epoch milliseconds of UTC midnight of the snapshot day, or null."""
    return F.unix_millis(snapshot_timestamp(text))


def snapshot_day(text: Column) -> Column:
    """The snapshot day written ``yyyyMMdd``, or null when unreadable."""
    return F.date_format(snapshot_timestamp(text), "yyyyMMdd")
