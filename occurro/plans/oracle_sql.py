"""Plain SQL statements of what several jobs return, for cross-checking.

Each constant is standard SQL over the stored tables registered as views
under their own names, written for DuckDB. The statements use the jobs'
default parameters. Tests run both and compare the results as multisets.
"""

# A plain decimal number: optional sign, digits, optional fraction.
_DEC = r"'[+-]?[0-9]+(\.[0-9]+)?'"
_LAT = f"(CASE WHEN regexp_full_match(decimalLatitude, {_DEC}) THEN TRY_CAST(decimalLatitude AS DOUBLE) END)"
_LNG = f"(CASE WHEN regexp_full_match(decimalLongitude, {_DEC}) THEN TRY_CAST(decimalLongitude AS DOUBLE) END)"
_GEO = f"({_LAT} BETWEEN -90 AND 90 AND {_LNG} BETWEEN -180 AND 180)"
_PATH = ("concat_ws('|', coalesce(kingdom,''), coalesce(phylum,''), coalesce(class,''), coalesce(\"order\",''), "
         "coalesce(family,''), coalesce(genus,''), coalesce(specificEpithet,''), coalesce(scientificName,''))")
_DAY = ("(CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN TRY_STRPTIME(date, '%Y%m%d') "
        "WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(date, '%Y-%m-%d') END)")
_DAY_MS = f"epoch_ms({_DAY})"
_IDENT_TERMS = ["bibliographicCitation", "identificationReferences", "ownerInstitutionCode", "collectionCode",
                "occurrenceID", "associatedMedia", "catalogNumber", "associatedSequences",
                "associatedOccurrences", "scientificNameID", "namePublishedIn", "relatedResourceID"]
_LINKS = " UNION ALL ".join(
    f"SELECT gbifID AS start_id, 'refers' AS link_rel, {c} AS end_id FROM occurrence_snapshots "
    f"WHERE {c} IS NOT NULL AND {c} <> ''" for c in _IDENT_TERMS)
_ALL_LINKS = f"({_LINKS} UNION ALL SELECT start_id, link_rel, end_id FROM link_triples)"


def _canon_single(x: str) -> str:
    """Canonical form of one normalised, non-hybrid name (SQL text)."""
    stripped = (f"rtrim(regexp_replace(regexp_replace({x} || ' ', ' (?:var|subsp|ssp|f)\\. ', ' ', 'g'), "
                f"' (?:var|subsp|ssp|f)\\. ', ' ', 'g'))")
    lead = f"regexp_extract({stripped}, '^(\\p{{Lu}}\\p{{Ll}}*(?: [\\p{{Ll}}-]+)*)(?: |$)', 1)"
    return f"(CASE WHEN {lead} <> '' THEN {lead} ELSE {x} END)"


def _canon(x: str) -> str:
    """Canonical form of a scientific name (SQL text)."""
    norm = f"trim(regexp_replace({x}, ' {{2,}}', ' ', 'g'))"
    hybrid = f"array_to_string(list_transform(string_split({norm}, ' x '), lambda s: {_canon_single('s')}), ' x ')"
    return f"(CASE WHEN contains({norm}, ' x ') THEN {hybrid} ELSE {_canon_single(norm)} END)"


def _species(x: str) -> str:
    c = _canon(x)
    return f"(CASE WHEN len(string_split({c}, ' ')) >= 2 THEN {c} END)"


_OBO = "http://purl.obolibrary.org/obo/"
_NUM = "regexp_replace(value, ',', '', 'g')"
_GRAMS = (f"(CASE WHEN regexp_full_match({_NUM}, {_DEC}) THEN CASE coalesce(units_uri, '') "
          f"WHEN '{_OBO}UO_0000021' THEN TRY_CAST({_NUM} AS DECIMAL(30,12)) "
          f"WHEN '{_OBO}UO_0000009' THEN TRY_CAST({_NUM} AS DECIMAL(30,12)) * 1000 END END)")
_KILOGRAMS = (f"(CASE WHEN regexp_full_match({_NUM}, {_DEC}) THEN CASE coalesce(units_uri, '') "
              f"WHEN '{_OBO}UO_0000009' THEN TRY_CAST({_NUM} AS DECIMAL(30,12)) "
              f"WHEN '{_OBO}UO_0000021' THEN TRY_CAST({_NUM} AS DECIMAL(30,12)) * 0.001 END END)")
# Trait rows meeting the default criterion: body mass over one kilogram.
_HEAVY = f"(measurement_uri = '{_OBO}VT_0001259' AND {_KILOGRAMS} > 1)"
_LABEL = ("regexp_replace(coalesce(scientificName, '') || ' ' || coalesce(scientificNameAuthorship, ''), "
          "'^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')")


def _uuid5(x: str) -> str:
    h = f"sha1(unhex('90181196fecf5082a4c1411d4f314cda') || encode({x}))"
    variant = f"translate(substr({h}, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab')"
    return (f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-5' || substr({h}, 14, 3) || '-' || "
            f"{variant} || substr({h}, 18, 3) || '-' || substr({h}, 21, 12))")


_CELLS = (f"SELECT floor({_LAT})::INT AS cell_lat, floor({_LNG})::INT AS cell_lng, "
          f"{_species('scientificName')} AS species FROM occurrence_snapshots WHERE {_GEO}")
_KEY = _canon("list_filter(string_split(" + _PATH + ", '|'), lambda s: s <> '')[-1]")

SPECIES_CHECKLIST = f"""
SELECT {_PATH} AS taxon, count(*) AS recordcount
FROM occurrence_snapshots
WHERE {_GEO} AND {_LAT} BETWEEN -80 AND 80 AND {_LNG} BETWEEN -170 AND 170
  AND ('|' || {_PATH} || '|' LIKE '%|Animalia|%' OR '|' || {_PATH} || '|' LIKE '%|Plantae|%')
GROUP BY 1 ORDER BY 2 DESC, 1
"""

TAXON_RANK_FILTER = """
SELECT gbifID, date, source FROM occurrence_snapshots
WHERE kingdom IN ('Aves','Fungi','Chordata') OR phylum IN ('Aves','Fungi','Chordata')
   OR class IN ('Aves','Fungi','Chordata') OR "order" IN ('Aves','Fungi','Chordata')
   OR family IN ('Aves','Fungi','Chordata') OR genus IN ('Aves','Fungi','Chordata')
   OR scientificName IN ('Aves','Fungi','Chordata')
"""

GEOREFERENCED_RECORDS = f"""
SELECT gbifID, date, source, {_LAT} AS lat, {_LNG} AS lng FROM occurrence_snapshots WHERE {_GEO}
"""

RECORDS_IN_ENVELOPE = f"""
SELECT gbifID, date, source FROM occurrence_snapshots
WHERE {_GEO} AND {_LAT} BETWEEN -60 AND 60 AND ({_LNG} >= 100 OR {_LNG} <= -100)
"""

COORDINATE_QUARANTINE = f"""
SELECT gbifID, date, source, decimalLatitude, decimalLongitude,
  CASE WHEN decimalLatitude IS NULL OR decimalLatitude = '' OR decimalLongitude IS NULL OR decimalLongitude = ''
       THEN 'missing'
       WHEN NOT (regexp_full_match(decimalLatitude, {_DEC}) AND regexp_full_match(decimalLongitude, {_DEC}))
       THEN 'not_numeric'
       ELSE 'out_of_range' END AS reason
FROM occurrence_snapshots WHERE NOT coalesce({_GEO}, false)
"""

RECORD_FIRST_SEEN = f"""
SELECT gbifID, min({_DAY_MS}) AS first_added, max({_DAY_MS}) AS last_added,
       count(DISTINCT {_DAY}) AS snapshots
FROM occurrence_snapshots WHERE {_DAY} IS NOT NULL GROUP BY gbifID
"""

RECORDS_REMOVED = f"""
WITH d AS (SELECT gbifID, source, strftime({_DAY}, '%Y%m%d') AS day FROM occurrence_snapshots
           WHERE {_DAY} IS NOT NULL),
     latest AS (SELECT source, max(day) AS latest_day FROM d GROUP BY source)
SELECT r.gbifID, r.source, max(r.day) AS last_day, count(DISTINCT r.day) AS days_present
FROM d r JOIN latest l USING (source)
GROUP BY r.gbifID, r.source, l.latest_day HAVING max(r.day) < l.latest_day
"""

TAXON_COUNTS_PER_SNAPSHOT = f"""
SELECT strftime({_DAY}, '%Y%m%d') AS day, source, kingdom, count(*) AS rows, count(DISTINCT gbifID) AS records
FROM occurrence_snapshots WHERE {_DAY} IS NOT NULL GROUP BY 1, 2, 3
"""

CROSS_SOURCE_RECORDS = """
SELECT gbifID, count(DISTINCT source) AS sources, count(*) AS rows, count(DISTINCT date) AS days
FROM occurrence_snapshots GROUP BY gbifID HAVING count(DISTINCT source) >= 2
"""

SHARED_OCCURRENCE_IDS = """
SELECT occurrenceID, count(DISTINCT gbifID) AS records, count(*) AS rows
FROM occurrence_snapshots WHERE occurrenceID IS NOT NULL AND occurrenceID <> ''
GROUP BY occurrenceID HAVING count(DISTINCT gbifID) >= 2
"""

TAXONOMY_CONFLICTS = """
SELECT genus, count(DISTINCT family) AS families, list_sort(list(DISTINCT family)) AS family_list,
       count(*) AS rows
FROM occurrence_snapshots
WHERE genus IS NOT NULL AND genus <> '' AND family IS NOT NULL AND family <> ''
GROUP BY genus HAVING count(DISTINCT family) >= 2
"""

COLLECTION_HUB_REPORT = """
SELECT institutionCode, collectionCode, count(*) AS rows, count(DISTINCT gbifID) AS records,
       count(*) / (SELECT count(*) FROM occurrence_snapshots) AS row_share
FROM occurrence_snapshots GROUP BY 1, 2
"""

RECORD_LINKS_NAME_LABEL = """
SELECT gbifID AS id, coalesce(scientificName, '') || ' ' || coalesce(scientificNameAuthorship, '') AS link
FROM occurrence_snapshots
"""

RECORD_LINKS_ACCESSIONS = """
SELECT gbifID AS id,
  CASE WHEN len(regexp_extract_all(coalesce(associatedSequences, ''), '[a-zA-Z]{1,2}-?_?[0-9]{5,6}')) > 0
       THEN 'genbank:' || array_to_string(
            regexp_extract_all(coalesce(associatedSequences, ''), '[a-zA-Z]{1,2}-?_?[0-9]{5,6}'), '|')
       ELSE '' END AS link
FROM occurrence_snapshots
"""

ACCESSION_INDEX = """
WITH a AS (SELECT gbifID, unnest(list_distinct(regexp_extract_all(coalesce(associatedSequences, ''),
                                  '[a-zA-Z]{1,2}-?_?[0-9]{5,6}'))) AS accession
           FROM occurrence_snapshots)
SELECT accession, count(DISTINCT gbifID) AS records, count(*) AS rows FROM a GROUP BY accession
"""

IDENTIFIER_LINKS = _LINKS

IDENTIFIER_GRAPH_EDGES = f"""
SELECT DISTINCT start_id, link_rel, end_id FROM {_ALL_LINKS} l
WHERE start_id IS NOT NULL AND link_rel IS NOT NULL AND end_id IS NOT NULL
"""

IDENTIFIER_GRAPH_VERTICES = f"""
SELECT DISTINCT identifier FROM (
  SELECT start_id AS identifier FROM {_ALL_LINKS} a WHERE start_id IS NOT NULL AND end_id IS NOT NULL
  UNION ALL
  SELECT end_id FROM {_ALL_LINKS} b WHERE start_id IS NOT NULL AND end_id IS NOT NULL) v
"""

IDENTIFIER_IN_DEGREE = f"""
SELECT end_id AS identifier, count(*) AS in_edges, count(DISTINCT start_id) AS in_sources
FROM ({IDENTIFIER_GRAPH_EDGES}) e GROUP BY end_id
"""

DISTINCT_RECORDS_EXACT = """
SELECT source, date, count(*) AS rows, count(DISTINCT gbifID) AS records_est
FROM occurrence_snapshots GROUP BY source, date
"""

CANONICAL_NAMES = f"""
SELECT scientificName, {_canon('scientificName')} AS canonical, count(*) AS rows
FROM occurrence_snapshots WHERE scientificName IS NOT NULL GROUP BY scientificName
"""

NAME_AUTHORSHIP_VARIANTS = f"""
SELECT {_canon('scientificName')} AS canonical,
       count(DISTINCT CASE WHEN trim(scientificNameAuthorship) <> '' THEN trim(scientificNameAuthorship) END)
         AS authorships,
       count(*) AS rows
FROM occurrence_snapshots WHERE scientificName IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT CASE WHEN trim(scientificNameAuthorship) <> ''
                                      THEN trim(scientificNameAuthorship) END) >= 2
"""

GRID_SPECIES_RICHNESS = f"""
SELECT cell_lat, cell_lng, count(*) AS rows, count(DISTINCT species) AS species FROM ({_CELLS}) c GROUP BY 1, 2
"""

SPECIES_COOCCURRENCE = f"""
WITH i AS (SELECT DISTINCT cell_lat, cell_lng, species FROM ({_CELLS}) c WHERE species IS NOT NULL)
SELECT a.species AS species_a, b.species AS species_b, count(*) AS cells
FROM i a JOIN i b ON a.cell_lat = b.cell_lat AND a.cell_lng = b.cell_lng AND a.species < b.species
GROUP BY 1, 2
"""

TRAIT_VALUES_NORMALIZED = f"""
SELECT eol_page_id, scientific_name, measurement_uri, value, units_uri,
       CAST({_GRAMS} AS DECIMAL(30,12)) AS value_in_unit
FROM trait_records
"""

TRAIT_SUMMARY_PER_TAXON = f"""
SELECT trim(scientific_name) AS name, count(*) AS n, CAST(min({_GRAMS}) AS DECIMAL(30,12)) AS min_g,
       CAST(max({_GRAMS}) AS DECIMAL(30,12)) AS max_g, avg(CAST({_GRAMS} AS DOUBLE)) AS mean_g
FROM trait_records
WHERE measurement_uri = '{_OBO}VT_0001259' AND {_GRAMS} IS NOT NULL
  AND trim(scientific_name) IS NOT NULL AND trim(scientific_name) <> ''
GROUP BY 1
"""

TRAIT_MATCHES = f"""
SELECT eol_page_id, scientific_name, value, units_uri FROM trait_records WHERE {_HEAVY}
"""

TRAIT_TAXA = f"""
SELECT trim(scientific_name) AS name, count(*) AS rows FROM trait_records
WHERE {_HEAVY} AND trim(scientific_name) IS NOT NULL AND trim(scientific_name) <> '' GROUP BY 1
"""

CHECKLIST_WITH_TRAITS = f"""
WITH c AS ({SPECIES_CHECKLIST.strip().rsplit('ORDER BY', 1)[0]}),
     t AS (SELECT DISTINCT trim(scientific_name) AS name FROM trait_records
           WHERE {_HEAVY} AND trim(scientific_name) <> '')
SELECT taxon, recordcount FROM c
WHERE {_canon("list_filter(string_split(taxon, '|'), lambda s: s <> '')[-1]")} IN (SELECT name FROM t)
ORDER BY recordcount DESC, taxon
"""

UNMATCHED_TRAIT_NAMES = f"""
WITH k AS (SELECT DISTINCT {_KEY} AS key FROM occurrence_snapshots)
SELECT trim(scientific_name) AS name, count(*) AS trait_rows FROM trait_records
WHERE trim(scientific_name) IS NOT NULL AND trim(scientific_name) <> ''
  AND trim(scientific_name) NOT IN (SELECT key FROM k WHERE key IS NOT NULL)
GROUP BY 1
"""

RECORD_LINKS_NAME_UUID = f"""
SELECT gbifID AS id, 'gn:' || {_uuid5(_LABEL)} AS link FROM occurrence_snapshots
"""

NAME_UUID_DICTIONARY = f"""
SELECT label, 'gn:' || {_uuid5('label')} AS uuid, count(*) AS rows, count(DISTINCT gbifID) AS records
FROM (SELECT {_LABEL} AS label, gbifID FROM occurrence_snapshots) l GROUP BY label
"""

INVENTORY_COMPLETENESS = f"""
WITH f AS (SELECT DISTINCT floor({_LAT}) AS cell_lat, floor({_LNG}) AS cell_lng, {_species('scientificName')} AS species, gbifID
           FROM occurrence_snapshots WHERE {_GEO} AND {_species('scientificName')} IS NOT NULL),
s AS (SELECT cell_lat, cell_lng, species, count(*) AS n FROM f GROUP BY 1, 2, 3),
c AS (SELECT cell_lat, cell_lng, count(*) AS species, count(*) FILTER (n = 1) AS f1, count(*) FILTER (n = 2) AS f2
      FROM s GROUP BY 1, 2),
r AS (SELECT cell_lat, cell_lng, count(DISTINCT gbifID) AS records FROM f GROUP BY 1, 2),
e AS (SELECT *, species + f1 * (f1 - 1) / (2.0 * (f2 + 1)) AS estimated FROM c)
SELECT CAST(cell_lat AS INT) AS cell_lat, CAST(cell_lng AS INT) AS cell_lng, records, species, f1, f2,
       CAST(estimated AS DOUBLE) AS estimated, CAST(species / estimated AS DOUBLE) AS completeness
FROM e JOIN r USING (cell_lat, cell_lng)
"""

COORDINATE_OUTLIER_FLAGS_FIXED = f"""
WITH g AS (SELECT gbifID, date, source, {_species('scientificName')} AS species, {_LAT} AS lat, {_LNG} AS lng
           FROM occurrence_snapshots WHERE {_GEO}),
p AS (SELECT DISTINCT species, gbifID, lat, lng FROM g WHERE species IS NOT NULL),
m AS (SELECT species, quantile_disc(lng, 0.5) AS m FROM p GROUP BY 1),
t AS (SELECT g.*, m.m, CASE WHEN lng <= m - 180 THEN lng + 360 WHEN lng > m + 180 THEN lng - 360 ELSE lng END AS x
      FROM g LEFT JOIN m USING (species)),
q AS (SELECT species, quantile_disc(lat, 0.25) AS a1, quantile_disc(lat, 0.75) AS a3,
             quantile_disc(x, 0.25) AS x1, quantile_disc(x, 0.75) AS x3
      FROM (SELECT DISTINCT species, gbifID, lat, lng, x FROM t WHERE species IS NOT NULL) d GROUP BY 1)
SELECT gbifID, date, source, species, lat, lng,
       NOT (lat BETWEEN a1 - greatest(1, 3 * (a3 - a1)) AND a3 + greatest(1, 3 * (a3 - a1))
            AND x BETWEEN x1 - greatest(1, 3 * (x3 - x1)) AND x3 + greatest(1, 3 * (x3 - x1))) AS outlier
FROM t LEFT JOIN q USING (species)
"""


def _match_key(x: str) -> str:
    """Lower-case canonical form, whatever the case of the first word (SQL text)."""
    spaced = f"trim(regexp_replace({x}, ' {{2,}}', ' ', 'g'))"
    first = f"split_part({spaced}, ' ', 1)"
    capital = (f"(upper(substr({first}, 1, 1)) || lower(substr({first}, 2)) || substr({spaced}, length({first}) + 1))")
    return f"lower({_canon(capital)})"


FUZZY_TRAIT_NAME_MATCHING_FIXED = f"""
WITH k AS (SELECT DISTINCT {_KEY} AS taxon FROM occurrence_snapshots),
t AS (SELECT taxon, {_match_key('taxon')} AS tk FROM k WHERE taxon <> ''),
r AS (SELECT trim(scientific_name) AS name, count(*) AS trait_rows FROM trait_records GROUP BY 1),
n AS (SELECT name, trait_rows, {_match_key('name')} AS nk FROM r WHERE name <> ''),
d AS (SELECT name, taxon, levenshtein(nk, tk) AS edits, trait_rows FROM n JOIN t ON abs(length(nk) - length(tk)) <= 2)
SELECT name, taxon, edits, trait_rows FROM d WHERE edits <= 2
QUALIFY edits = min(edits) OVER (PARTITION BY name)
"""

RECORD_LINKS_TRAIT_PAGES = f"""
WITH p AS (SELECT {_canon('scientific_name')} AS name,
                  'eol:' || string_agg(DISTINCT eol_page_id, '|' ORDER BY eol_page_id) AS link
           FROM trait_records WHERE {_canon('scientific_name')} <> '' GROUP BY 1)
SELECT gbifID AS id, coalesce(link, '') AS link FROM occurrence_snapshots LEFT JOIN p ON {_canon('scientificName')} = p.name
"""


def _ring_sql(ring, lat: str, lng: str) -> tuple[str, str]:
    """(on_edge, odd_crossings) conditions of one closed ring, for SQL."""
    on, cross = [], []
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        on.append(f"(({x2 - x1}) * ({lat} - ({y1})) - ({y2 - y1}) * ({lng} - ({x1})) = 0 "
                  f"AND {lng} BETWEEN {min(x1, x2)} AND {max(x1, x2)} AND {lat} BETWEEN {min(y1, y2)} AND {max(y1, y2)})")
        if y1 != y2:
            cross.append(f"(CASE WHEN (({lat} < {y1}) <> ({lat} < {y2})) AND "
                         f"{lng} < {x1} + ({lat} - ({y1})) * ({x2 - x1} / {y2 - y1}) THEN 1 ELSE 0 END)")
    return "(" + " OR ".join(on) + ")", "((" + " + ".join(cross) + ") % 2 = 1)"


# The default polygon of the polygon filter: a box with a square hole.
_SHELL = [(-80.0, -40.0), (-80.0, 10.0), (-30.0, 10.0), (-30.0, -40.0), (-80.0, -40.0)]
_HOLE = [(-60.0, -20.0), (-60.0, -10.0), (-50.0, -10.0), (-50.0, -20.0), (-60.0, -20.0)]
_SHELL_ON, _SHELL_ODD = _ring_sql(_SHELL, _LAT, _LNG)
_HOLE_ON, _HOLE_ODD = _ring_sql(_HOLE, _LAT, _LNG)

RECORDS_IN_POLYGON = f"""
SELECT gbifID, date, source FROM occurrence_snapshots
WHERE {_GEO} AND ({_SHELL_ON} OR {_SHELL_ODD}) AND NOT ({_HOLE_ODD} AND NOT {_HOLE_ON})
"""

BY_QUERY = {
    "taxon_rank_filter": TAXON_RANK_FILTER,
    "georeferenced_records": GEOREFERENCED_RECORDS,
    "records_in_envelope": RECORDS_IN_ENVELOPE,
    "coordinate_quarantine": COORDINATE_QUARANTINE,
    "record_first_seen": RECORD_FIRST_SEEN,
    "records_removed": RECORDS_REMOVED,
    "taxon_counts_per_snapshot": TAXON_COUNTS_PER_SNAPSHOT,
    "cross_source_records": CROSS_SOURCE_RECORDS,
    "shared_occurrence_ids": SHARED_OCCURRENCE_IDS,
    "taxonomy_conflicts": TAXONOMY_CONFLICTS,
    "collection_hub_report": COLLECTION_HUB_REPORT,
    "identifier_links": IDENTIFIER_LINKS,
    "identifier_graph_edges": IDENTIFIER_GRAPH_EDGES,
    "identifier_graph_vertices": IDENTIFIER_GRAPH_VERTICES,
    "identifier_in_degree": IDENTIFIER_IN_DEGREE,
    "canonical_names": CANONICAL_NAMES,
    "name_authorship_variants": NAME_AUTHORSHIP_VARIANTS,
    "grid_species_richness": GRID_SPECIES_RICHNESS,
    "species_cooccurrence": SPECIES_COOCCURRENCE,
    "species_cooccurrence_min_cells": SPECIES_COOCCURRENCE,
    "inventory_completeness": INVENTORY_COMPLETENESS,
    "coordinate_outlier_flags_fixed": COORDINATE_OUTLIER_FLAGS_FIXED,
    "fuzzy_trait_name_matching_fixed": FUZZY_TRAIT_NAME_MATCHING_FIXED,
    "trait_values_normalized": TRAIT_VALUES_NORMALIZED,
    "trait_summary_per_taxon": TRAIT_SUMMARY_PER_TAXON,
    "trait_matches": TRAIT_MATCHES,
    "trait_taxa": TRAIT_TAXA,
    "checklist_with_traits": CHECKLIST_WITH_TRAITS,
    "unmatched_trait_names": UNMATCHED_TRAIT_NAMES,
    "records_in_polygon": RECORDS_IN_POLYGON,
}
