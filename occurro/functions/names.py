"""Scientific names: taxon paths, rank matching and canonical forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occurro.functions import terms

# Rank markers skipped inside a canonical name.
RANK_MARKERS = ["var.", "subsp.", "ssp.", "f."]

_MARKER_PATTERN = " (?:" + "|".join(m.replace(".", r"\.") for m in RANK_MARKERS) + ") "
# A capitalised first word, then words of lower-case letters or hyphens, each
# followed by a space or the end of the name.
_LEADING_WORDS = r"^(\p{Lu}\p{Ll}*(?: [\p{Ll}-]+)*)(?: |$)"


def taxon_path(df: DataFrame, ranks: Sequence[str] = terms.PATH_RANKS) -> Column:
    """The record's lineage: the rank values joined by '|', null as ''.

    Only ranks the table has take part, so a table without some rank columns
    still gets a path.
    """
    parts = [F.coalesce(terms.column(n), F.lit("")) for n in
             (terms.find(df, r) for r in ranks) if n]
    if not parts:
        return F.lit(None).cast("string")
    return F.concat_ws("|", *parts)


def has_rank_column(df: DataFrame, ranks: Sequence[str] = terms.PATH_RANKS) -> bool:
    return any(terms.find(df, r) for r in ranks)


def path_has_segment(path: Column, taxa: Sequence[str]) -> Column:
    """True when some '|'-separated segment of ``path`` equals a wanted name.

    Matching is exact. A name containing '|' can equal no segment, and an
    empty list matches nothing. The test is a plain substring search on the
    path framed by delimiters, which stays inside generated code.
    """
    return framed_has_segment(frame_path(path), taxa)


def frame_path(path: Column) -> Column:
    """The path with a delimiter at both ends, so every segment is '|name|'."""
    return F.concat(F.lit("|"), path, F.lit("|"))


def framed_has_segment(framed: Column, taxa: Sequence[str]) -> Column:
    """``path_has_segment`` on a path already framed by ``frame_path``."""
    wanted = [t for t in dict.fromkeys(taxa) if t is not None and "|" not in t]
    if not wanted:
        return F.lit(False)
    cond = None
    for name in wanted:
        hit = framed.contains(f"|{name}|")
        cond = hit if cond is None else cond | hit
    return cond


def any_rank_equals(df: DataFrame, taxa: Sequence[str],
                    ranks: Sequence[str] = terms.FILTER_RANKS) -> Column:
    """True when one of the rank columns equals a wanted name; null never matches.

    Each disjunct is a plain ``IN`` on a stored column, so Parquet can use it.
    """
    wanted = [t for t in dict.fromkeys(taxa) if t is not None]
    cols = [terms.column(n) for n in (terms.find(df, r) for r in ranks) if n]
    if not wanted or not cols:
        return F.lit(False)
    cond = None
    for c in cols:
        hit = c.isin(wanted)
        cond = hit if cond is None else cond | hit
    return cond


def normalise_spaces(name: Column) -> Column:
    """Trim spaces at both ends and collapse inner runs of spaces."""
    return F.trim(F.regexp_replace(name, " {2,}", " "))


def _canonical_single(name: Column) -> Column:
    """Canonical form of a normalised, non-hybrid name."""
    without_markers = F.regexp_replace(
        F.regexp_replace(F.concat(name, F.lit(" ")), _MARKER_PATTERN, " "),
        _MARKER_PATTERN, " ")
    leading = F.regexp_extract(F.rtrim(without_markers), _LEADING_WORDS, 1)
    return F.when(leading != "", leading).otherwise(name)


def canonical_name(name: Column) -> Column:
    """The name without authorship, as a key for joining names across sources.

    Rules: trim and collapse spaces; a hybrid (' x ') is canonicalised side by
    side; otherwise a capitalised first word and the following words made of
    lower-case letters or hyphens are kept, rank markers skipped, up to the
    first other word. A name whose first word is not capitalised is returned
    normalised but otherwise as it is. Null stays null.
    """
    norm = normalise_spaces(name)
    hybrid = F.array_join(F.transform(F.split(norm, " x "), _canonical_single), " x ")
    return F.when(norm.contains(" x "), hybrid).otherwise(_canonical_single(norm))


def word_count(text: Column) -> Column:
    return F.size(F.split(text, " "))


def species_name(name: Column) -> Column:
    """The canonical name when it has at least two words, else null."""
    canon = canonical_name(name)
    return F.when(word_count(canon) >= 2, canon)


def last_segment(path: Column) -> Column:
    """The last non-empty segment of a taxon path ('' when all are empty)."""
    segments = F.filter(F.split(path, r"\|"), lambda s: s != "")
    return F.coalesce(F.try_element_at(segments, F.lit(-1)), F.lit(""))


def path_key(path: Column) -> Column:
    """Join key of a checklist row: the canonical form of its last segment."""
    return canonical_name(last_segment(path))


def trimmed(text: Column) -> Column:
    """The text without white space at its ends."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")
