"""Row-level steps on occurrence tables: projection, filters and derived columns.

Everything here is a narrow transformation (no shuffle): filters and derived
columns are built-in expressions, so Catalyst fuses them with the Parquet scan
into one generated stage and prunes the columns nobody reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occurro.functions import coordinates, names, spatial, temporal, terms


def require_terms(df: DataFrame, required: Sequence[str]) -> bool:
    """True when every required term is present under some spelling."""
    return all(terms.find(df, t) for t in required)


def project_terms(df: DataFrame, required: Sequence[str], optional: Sequence[str] = ()) -> DataFrame:
    """Keep the known terms, under their bare names.

    Missing optional terms become typed nulls; when a required term is
    missing the result is empty (with the same columns) rather than an error.
    """
    cols = [terms.term_or_null(df, t).alias(t) for t in [*required, *optional]]
    projected = df.select(*cols)
    return projected if require_terms(df, required) else projected.limit(0)


def lat_lng(df: DataFrame) -> tuple[Column, Column]:
    """Validated latitude and longitude doubles; both null unless both are usable.

    These expressions repeat the parsing at every reference. Filters and
    derived columns should use ``with_point`` instead, which parses once.
    """
    lat_text = terms.term_or_null(df, "decimalLatitude")
    lng_text = terms.term_or_null(df, "decimalLongitude")
    lat = coordinates.latitude(lat_text)
    lng = coordinates.longitude(lng_text)
    both = lat.isNotNull() & lng.isNotNull()
    return F.when(both, lat), F.when(both, lng)


def with_point(df: DataFrame, lat: str = "_lat", lng: str = "_lng") -> DataFrame:
    """Adds validated ``lat`` and ``lng`` doubles, parsed once per row.

    Each coordinate is parsed by one regular expression in a first stage and
    range-checked in a second. The stages are one-row generators: a plain
    projection would be inlined by the optimizer into every later reference
    (a polygon test refers to the point dozens of times), repeating the parse.
    """
    lat_text = terms.term_or_null(df, "decimalLatitude")
    lng_text = terms.term_or_null(df, "decimalLongitude")
    staged = temporal.derive(df, _lat_raw=coordinates.plain_number(lat_text),
                             _lng_raw=coordinates.plain_number(lng_text))
    a, b = F.col("_lat_raw"), F.col("_lng_raw")
    ok = a.between(-90.0, 90.0) & b.between(-180.0, 180.0)
    return temporal.derive(staged, **{lat: F.when(ok, a), lng: F.when(ok, b)}).drop("_lat_raw", "_lng_raw")


def with_coordinates(df: DataFrame, lat: str = "lat", lng: str = "lng") -> DataFrame:
    return with_point(df, lat, lng)


def georeferenced(df: DataFrame) -> DataFrame:
    """Rows with usable coordinates, with ``lat`` and ``lng`` doubles added."""
    return with_coordinates(df).where(F.col("lat").isNotNull())


def filter_in_area(df: DataFrame, parsed: spatial.Area | None) -> DataFrame:
    """Rows whose usable point lies in the parsed area (none for None)."""
    if parsed is None:
        return df.limit(0)
    pts = with_point(df)
    return (pts.where(spatial.area_contains(parsed, F.col("_lat"), F.col("_lng")))
               .drop("_lat", "_lng"))


def filter_area(df: DataFrame, area: str | None) -> DataFrame:
    return filter_in_area(df, spatial.parse_area(area))


def filter_taxon_path(df: DataFrame, taxa: Sequence[str]) -> DataFrame:
    return df.where(names.path_has_segment(names.taxon_path(df), taxa))


def filter_taxon_ranks(df: DataFrame, taxa: Sequence[str]) -> DataFrame:
    return df.where(names.any_rank_equals(df, taxa))


def filter_taxa_in_area(df: DataFrame, taxa: Sequence[str], area: str | None) -> DataFrame:
    return filter_area(filter_taxon_path(df, taxa), area)


def identified(df: DataFrame, term: str = "occurrenceID") -> Column:
    c = terms.term_or_null(df, term)
    return c.isNotNull() & (c != "")


def with_event_interval(df: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """Adds ``start`` and ``end`` epoch milliseconds; both null for an invalid date."""
    return temporal.add_event_interval(df, terms.term_or_null(df, "eventDate"), start, end)


def with_species(df: DataFrame, out: str = "species") -> DataFrame:
    """Adds the canonical scientific name when it has at least two words.

    The canonical form is a derived column, so filters on the species don't repeat its regular expressions.
    """
    named = temporal.derive(df, _canonical=names.canonical_name(terms.term_or_null(df, "scientificName")))
    canonical = F.col("_canonical")
    return named.withColumn(out, F.when(names.word_count(canonical) >= 2, canonical)).drop("_canonical")


def with_day(df: DataFrame, out: str = "day", millis: str | None = None) -> DataFrame:
    """Adds the snapshot day (``yyyyMMdd``) and optionally its epoch milliseconds."""
    ts = temporal.snapshot_timestamp(F.col("date"))
    df = df.withColumn("_day_ts", ts).withColumn(out, F.date_format(F.col("_day_ts"), "yyyyMMdd"))
    if millis:
        df = df.withColumn(millis, F.unix_millis(F.col("_day_ts")))
    return df.drop("_day_ts")
