"""Darwin Core term names and column lookup.

A term may appear under its bare name (``genus``), a ``dwc:`` prefix or its
full URI, depending on how the table was loaded. Operators look a term up
under all three spellings, so one implementation serves every input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DWC = "http://rs.tdwg.org/dwc/terms/"
DCTERMS = "http://purl.org/dc/terms/"

# Rank columns that make up a taxon path, from the top of the lineage down.
PATH_RANKS = ["kingdom", "phylum", "class", "order", "family", "genus",
              "specificEpithet", "scientificName"]

# Rank columns compared one by one by the rank filter (no specificEpithet).
FILTER_RANKS = ["kingdom", "phylum", "class", "order", "family", "genus", "scientificName"]

# The identifier-valued terms that link a record to other identifiers.
IDENTIFIER_TERMS = ["bibliographicCitation", "identificationReferences", "ownerInstitutionCode",
                    "collectionCode", "occurrenceID", "associatedMedia", "catalogNumber",
                    "associatedSequences", "associatedOccurrences", "scientificNameID",
                    "namePublishedIn", "relatedResourceID"]


def spellings(term: str) -> list[str]:
    """The names under which a term may be stored."""
    namespace = DCTERMS if term == "bibliographicCitation" else DWC
    return [term, f"dwc:{term}", f"{namespace}{term}", f"{DWC}{term}"]


def find(df: DataFrame, term: str) -> str | None:
    """The column name that holds ``term`` in ``df``, or None."""
    present = set(df.columns)
    for name in spellings(term):
        if name in present:
            return name
    return None


def column(name: str) -> Column:
    """A column reference that survives dots and spaces in URIs."""
    return F.col(f"`{name}`")


def term_or_null(df: DataFrame, term: str) -> Column:
    """The term's column, or a typed null if the table lacks it."""
    name = find(df, term)
    return column(name) if name else F.lit(None).cast("string")
