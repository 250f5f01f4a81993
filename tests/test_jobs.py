"""Jobs on small tables built by the tests, checked against plain-Python versions."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from occurro.operators import graph
from occurro.plans import checklists, collections, history, incremental
from occurro.streaming import jobs as streams

OCC_COLS = ["gbifID", "occurrenceID", "kingdom", "phylum", "class", "order", "family", "genus",
            "specificEpithet", "scientificName", "scientificNameAuthorship", "decimalLatitude",
            "decimalLongitude", "eventDate", "date", "source", "lastCrawled", "collectionCode",
            "institutionCode", "associatedSequences", "associatedOccurrences"]


def occ_row(gbif, occ_id, kingdom, genus, epithet, name, lat, lng, event, date, source="s1", auth=None):
    values = dict(gbifID=gbif, occurrenceID=occ_id, kingdom=kingdom, phylum="Chordata", **{"class": "Aves"},
                  order="Ord", family="Fam", genus=genus, specificEpithet=epithet, scientificName=name,
                  scientificNameAuthorship=auth, decimalLatitude=lat, decimalLongitude=lng, eventDate=event,
                  date=date, source=source, lastCrawled=f"{date}T00:00:00Z", collectionCode="C",
                  institutionCode="I", associatedSequences=None, associatedOccurrences=None)
    return tuple(values[c] for c in OCC_COLS)


def write_tables(spark, tables):
    folder = tempfile.mkdtemp(prefix="occurro-tables-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


OCC_SCHEMA = ", ".join(f"`{c}` string" for c in OCC_COLS)
TRAIT_SCHEMA = "eol_page_id string, scientific_name string, value string, measurement_uri string, units_uri string"
MASS = "http://purl.obolibrary.org/obo/VT_0001259"
KG = "http://purl.obolibrary.org/obo/UO_0000009"
G = "http://purl.obolibrary.org/obo/UO_0000021"


@pytest.fixture(scope="module")
def sample(spark):
    # Made-up records for the test, with repeats, a late snapshot and unusable coordinates.
    rows = [
        occ_row("1", "o1", "Animalia", "Balaena", "mysticetus", "Balaena mysticetus (Linnaeus, 1758)",
                "12.5", "11.0", "2001-05-01", "20150101"),
        occ_row("1", "o1", "Animalia", "Balaena", "mysticetus", "Balaena mysticetus (Linnaeus, 1758)",
                "12.5", "11.0", "2001-05-01", "20140101"),
        occ_row("2", "o2", "Animalia", "Netuma", "thalassina", "Netuma thalassina", "11.0", "12.0",
                "1965-1/1970", "20150101"),
        occ_row("2", "o2", "Animalia", "Netuma", "thalassina", "Netuma thalassina", "11.0", "12.0",
                "1965-1/1970", "20150101"),
        occ_row("3", "", "Animalia", "Unknownia", "sp", "Unknownia sp.", "12.0", "12.0", "2001", "20150101"),
        occ_row("4", "o4", "Plantae", "Dactylis", "glomerata", "Dactylis glomerata L.", "112.2", "12.0",
                "2001", "20150101"),
        occ_row("5", "o5", "Animalia", "Balaena", "mysticetus", "Balaena mysticetus", "n/a", "12.0",
                "2001", "20150101"),
        occ_row("6", "o6", "Animalia", "Balaena", "mysticetus", "Balaena mysticetus", "12.0", "30.0",
                "junk", "2015-01-01", source="s2"),
    ]
    trait_rows = [("p1", "Balaena mysticetus", "79691.17899", MASS, KG),
                  ("p2", "Netuma thalassina", "1,000", MASS, G),
                  ("p3", "Balaena mysticetus Linnaeus, 1758", "1", MASS, KG)]
    return write_tables(spark, {"occurrence_snapshots": (rows, OCC_SCHEMA),
                                "trait_records": (trait_rows, TRAIT_SCHEMA)})


def test_checklist_counts_and_order(spark, sample):
    got = [tuple(r) for r in checklists.species_checklist(
        spark, sample, ["Animalia"], "ENVELOPE(10,21,13,10)").collect()]
    assert got == [("Animalia|Chordata|Aves|Ord|Fam|Balaena|mysticetus|Balaena mysticetus (Linnaeus, 1758)", 2),
                   ("Animalia|Chordata|Aves|Ord|Fam|Netuma|thalassina|Netuma thalassina", 2),
                   ("Animalia|Chordata|Aves|Ord|Fam|Unknownia|sp|Unknownia sp.", 1)]
    assert checklists.species_checklist(spark, sample, [], "ENVELOPE(10,21,13,10)").count() == 0
    assert checklists.species_checklist(spark, sample, ["Animalia"], "ENVLOPE(1,2)").count() == 0


def test_checklist_with_traits(spark, sample):
    box = "ENVELOPE(10,21,13,10)"
    heavy = checklists.checklist_with_traits(spark, sample, ["Animalia"], box, ["bodyMass > 1025 g", "bodyMass > 1 kg"])
    assert [r.taxon.split("|")[-1] for r in heavy.collect()] == ["Balaena mysticetus (Linnaeus, 1758)"]
    assert checklists.checklist_with_traits(spark, sample, ["Animalia"], box, []).count() == 3


def test_collection_and_first_seen(spark, sample):
    box = "ENVELOPE(0,40,40,0)"
    rows = collections.occurrence_collection(spark, sample, ["Animalia"], box).collect()
    assert sorted((r.id, r.added) for r in rows) == [
        ("o1", 1388534400000), ("o1", 1420070400000), ("o2", 1420070400000), ("o2", 1420070400000)]
    first = {r.id: r for r in collections.occurrence_collection_first_seen(spark, sample, ["Animalia"], box).collect()}
    assert {k: v.added for k, v in first.items()} == {"o1": 1388534400000, "o2": 1420070400000}
    assert first["o2"].start == -157766400000 and first["o2"].end == 0
    assert first["o1"].lat == "12.5"


def test_first_seen_and_current(spark, sample):
    fs = {r.gbifID: (r.first_added, r.last_added, r.snapshots)
          for r in history.record_first_seen(spark, sample).collect()}
    assert fs["1"] == (1388534400000, 1420070400000, 2)
    cur = {r.gbifID: r.day for r in history.current_records(spark, sample).collect()}
    assert cur["1"] == "20150101" and cur["6"] == "20150101"


def _brute_diff(rows):
    """Plain-Python snapshot comparison per source."""
    from collections import defaultdict
    content = defaultdict(set)
    days = defaultdict(set)
    for gbif, source, day, payload in rows:
        content[(source, gbif, day)].add(payload)
        days[source].add(day)
    out = {}
    for source, ds in days.items():
        ordered = sorted(ds)
        for i, d in enumerate(ordered):
            prev = ordered[i - 1] if i else None
            now = {g for (s, g, dd) in content if s == source and dd == d}
            before = {g for (s, g, dd) in content if s == source and dd == prev} if prev else set()
            added = len(now - before)
            removed = len(before - now)
            both = now & before
            changed = sum(1 for g in both if content[(source, g, d)] != content[(source, g, prev)])
            out[(source, d)] = (prev, added, removed, changed, len(both) - changed)
    return out


def test_snapshot_diff_matches_brute_force(spark):
    # Made-up snapshots: a removal, a change, a return after a gap and a repeat.
    spec = [("a", "s", "20140101", "x"), ("b", "s", "20140101", "y"), ("c", "s", "20140101", "z"),
            ("a", "s", "20150101", "x"), ("b", "s", "20150101", "y2"), ("a", "s", "20150101", "x"),
            ("c", "s", "20160101", "z"), ("a", "s", "20160101", "x"), ("d", "t", "20160101", "w")]
    rows = [occ_row(g, "o" + g, "Animalia", "G", "e", p, "1", "1", "2001", d, source=s) for g, s, d, p in spec]
    folder = write_tables(spark, {"occurrence_snapshots": (rows, OCC_SCHEMA)})
    got = {(r.source, r.day): (r.previous_day, r.added, r.removed, r.changed, r.unchanged)
           for r in history.snapshot_diff(spark, folder).collect()}
    assert got == _brute_diff([(g, s, d, p) for g, s, d, p in spec])
    versions = sorted((r.gbifID, r.valid_from, r.valid_to) for r in history.record_version_history(spark, folder).collect())
    assert versions == [("a", "20140101", None), ("b", "20140101", "20150101"), ("b", "20150101", "20160101"),
                        ("c", "20140101", None), ("d", "20160101", None)]


def _brute_pagerank(edges, tol=1e-4):
    verts = {v for e in edges for v in e}
    out = {v: [b for a, b in edges if a == v] for v in verts}
    rank = {v: 0.15 for v in verts}
    delta = dict(rank)
    while any(d > tol for d in delta.values()):
        got = {v: 0.0 for v in verts}
        for v in verts:
            if delta[v] > tol and out[v]:
                for b in out[v]:
                    got[b] += delta[v] / len(out[v])
        delta = {v: 0.85 * got[v] for v in verts}
        rank = {v: rank[v] + delta[v] for v in verts}
    return rank


def test_pagerank(spark):
    star = [("src1", "dst1"), ("src2", "dst1"), ("src4", "dst1"), ("src5", "dst1"), ("src3", "dst2"),
            ("src6", "dst2")]
    links = spark.createDataFrame([(a, "refers", b) for a, b in star], graph.LINK_SCHEMA)
    ranks = {r.identifier: r.rank for r in graph.pagerank(graph.graph_vertices(links), graph.graph_edges(links)).collect()}
    assert ranks["dst1"] == pytest.approx(0.66) and ranks["src1"] == pytest.approx(0.15)
    assert ranks["dst2"] == pytest.approx(0.405)
    cyc = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "a"), ("e", "a")]
    links = spark.createDataFrame([(a, "r", b) for a, b in cyc] + [("z", None, "y")], graph.LINK_SCHEMA)
    ranks = {r.identifier: r.rank for r in graph.pagerank(graph.graph_vertices(links), graph.graph_edges(links)).collect()}
    want = _brute_pagerank(cyc)
    for v, r in want.items():
        assert ranks[v] == pytest.approx(r, rel=1e-9)
    assert ranks["z"] == pytest.approx(0.15) and ranks["y"] == pytest.approx(0.15)


def test_components_and_closure(spark):
    links = spark.createDataFrame([("b", "r", "a"), ("c", "r", "b"), ("x", "r", "y"), ("q", None, "p")],
                                  graph.LINK_SCHEMA)
    comps = {r.identifier: (r.component, r.size) for r in
             graph.connected_components(graph.graph_vertices(links), graph.graph_edges(links)).collect()}
    assert comps == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "x": ("x", 2), "y": ("x", 2),
                     "p": ("p", 1), "q": ("q", 1)}
    edges = spark.createDataFrame([("1", "2"), ("2", "3"), ("3", "1"), ("3", "4")], "from_id string, to_id string")
    got = {(r.from_id, r.to_id): r.hops for r in graph.transitive_closure(edges).collect()}
    assert got[("1", "4")] == 3 and got[("1", "1")] == 3 and got[("3", "1")] == 1 and ("4", "1") not in got
    assert len(got) == 12


def test_incremental_first_seen_is_idempotent(spark, sample):
    store = tempfile.mkdtemp(prefix="occurro-store-")
    first = {r.gbifID: r.first_added for r in incremental.incremental_first_seen(spark, sample, store).collect()}
    again = {r.gbifID: r.first_added for r in incremental.incremental_first_seen(spark, sample, store).collect()}
    want = {r.gbifID: r.first_added for r in history.record_first_seen(spark, sample).collect()}
    assert first == again == want


def test_streams_restart_without_double_counting(spark, sample):
    store = tempfile.mkdtemp(prefix="occurro-stream-")
    box = "ENVELOPE(0,40,40,0)"
    one = {r.taxon: r.recordcount for r in streams.checklist_stream(spark, sample, ["Animalia"], box, store=store).collect()}
    two = {r.taxon: r.recordcount for r in streams.checklist_stream(spark, sample, ["Animalia"], box, store=store).collect()}
    batch = {r.taxon: r.recordcount for r in checklists.species_checklist(spark, sample, ["Animalia"], box).collect()}
    assert one == two == batch
    fs = {r.gbifID: r.first_added for r in streams.first_seen_stream(spark, sample).collect()}
    assert fs == {r.gbifID: r.first_added for r in history.record_first_seen(spark, sample).collect()}


def test_kingdom_classifier_holdout(spark):
    # Made-up lineages: each phylum belongs to one kingdom; some rows lack a usable kingdom.
    lineages = [("Animalia", "Chordata"), ("Plantae", "Tracheophyta"), ("Fungi", "Ascomycota"),
                ("Chromista", "Ochrophyta")]
    rows = []
    for i in range(400):
        kingdom, phylum = lineages[i % 4]
        row = list(occ_row(str(i), f"o{i}", kingdom, f"G{i % 7}", "e", "G e", "1", "1", "2001", "20150101"))
        row[OCC_COLS.index("phylum")] = phylum
        rows.append(tuple(row))
    for i, k in enumerate([None, "", "animalia", "Plantae "]):
        row = list(occ_row(f"u{i}", "x", k, "G1", "e", "G e", "1", "1", "2001", "20150101"))
        row[OCC_COLS.index("phylum")] = "Ochrophyta"
        rows.append(tuple(row))
    from occurro.plans import quality
    folder = write_tables(spark, {"occurrence_snapshots": (rows, OCC_SCHEMA)})
    out = quality.kingdom_classifier(spark, folder, model_out=os.path.join(tempfile.mkdtemp(), "model"))
    assert quality.kingdom_classifier.last_accuracy >= 0.95
    assert sorted((r.gbifID, r.predicted) for r in out.collect()) == [
        ("u0", "Chromista"), ("u1", "Chromista"), ("u2", "Chromista"), ("u3", "Chromista")]


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_trait_names_match_brute_force(spark):
    from occurro.plans import traits as trait_jobs
    # Made-up names with case, authorship, a dropped letter, a swapped letter and a stray character.
    taxa = ["Balaena mysticetus", "Netuma thalassina", "Keus raalis", "Cheion paoides", "Ab cd"]
    names = ["Balaena mysticetus", "balaena  mysticetus (Linnaeus, 1758)", "Netuma thalasina", "Keus paalis",
             "Ch�eion paoides", "Ab ce", "Xy zz", "Abc d"]
    occ_rows = [occ_row(str(i), f"o{i}", "Animalia", t.split()[0], t.split()[1], t, "1", "1", "2001", "20150101")
                for i, t in enumerate(taxa)]
    trait_rows = [(f"p{i}", n, "1", MASS, KG) for i, n in enumerate(names)]
    folder = write_tables(spark, {"occurrence_snapshots": (occ_rows, OCC_SCHEMA),
                                  "trait_records": (trait_rows, TRAIT_SCHEMA)})
    got = {(r.name, r.taxon_key, r.match) for r in trait_jobs.fuzzy_trait_name_matching(spark, folder).collect()}

    def norm(s):
        s = reference_canonical_lower(s)
        return s

    want = set()
    for n in names:
        for t in taxa:
            a, b = norm(n), norm(t)
            if _lev(a, b) <= 1:
                kind = "exact" if n.strip() == t else ("normalised" if a == b else "typo")
                want.add((n.strip(), t, kind))
    assert got == want
    assert ("Keus paalis", "Keus raalis", "typo") in got


def reference_canonical_lower(name):
    import re
    from tests.test_functions import reference_canonical
    text = re.sub(r"[^\w -]|[\d_]", "", reference_canonical(name).lower())
    return " ".join(text.split())


def test_ranks_of_stored_graph_match_plain_recurrence(spark, small_dir):
    from occurro.plans import graph as graph_jobs
    edges = [(r.start_id, r.end_id) for r in graph_jobs.identifier_graph_edges(spark, small_dir).collect()]
    vertices = {r.identifier for r in graph_jobs.identifier_graph_vertices(spark, small_dir).collect()}
    want = _brute_pagerank(edges)
    got = {r.identifier: r.rank for r in graph_jobs.identifier_ranks_all(spark, small_dir).collect()}
    assert set(got) == vertices
    for v in vertices:
        assert got[v] == pytest.approx(want.get(v, 0.15), rel=1e-9, abs=1e-12), v
    top = graph_jobs.rank_identifiers(spark, small_dir).collect()
    expected = sorted(got.items(), key=lambda kv: (-kv[1], kv[0]))[:1000]
    assert [r.identifier for r in top] == [k for k, _ in expected]


def test_streams_over_late_files_and_a_restart(spark, sample):
    from occurro.plans import graph as graph_jobs
    rows = spark.read.parquet(os.path.join(sample, "occurrence_snapshots.parquet"))
    folder = tempfile.mkdtemp(prefix="occurro-arrivals-")
    table = os.path.join(folder, "occurrence_snapshots.parquet")
    # The later snapshot arrives first; the earlier one comes in a second delivery.
    rows.where("date <> '20140101'").repartition(3).write.parquet(table)
    stores = {name: tempfile.mkdtemp(prefix=f"occurro-{name}-") for name in ("fs", "cl", "co", "ln", "ar")}
    box = "ENVELOPE(0,40,40,0)"

    def run_all():
        return (streams.first_seen_stream(spark, folder, store=stores["fs"]),
                streams.checklist_stream(spark, folder, ["Animalia"], box, store=stores["cl"]),
                streams.collection_stream(spark, folder, ["Animalia"], box, store=stores["co"]),
                streams.identifier_links_stream(spark, folder, store=stores["ln"]),
                streams.snapshot_arrival_stream(spark, folder, store=stores["ar"]))

    early = {r.gbifID: r.first_added for r in run_all()[0].collect()}
    assert early["1"] == 1420070400000
    rows.where("date = '20140101'").write.mode("append").parquet(table)
    first, checklist, collection, links, arrivals = run_all()
    assert {r.gbifID: r.first_added for r in first.collect()} == {
        r.gbifID: r.first_added for r in history.record_first_seen(spark, sample).collect()}
    assert {(r.taxon, r.recordcount) for r in checklist.collect()} == {
        (r.taxon, r.recordcount) for r in checklists.species_checklist(spark, sample, ["Animalia"], box).collect()}
    assert {(r.id, r.added) for r in collection.collect()} == {
        (r.id, r.added) for r in collections.occurrence_collection_first_seen(
            spark, sample, ["Animalia"], box).collect()}
    assert sorted(tuple(r) for r in links.collect()) == sorted(
        tuple(r) for r in graph_jobs.identifier_links(spark, sample).collect())
    assert {(r.source, r.day): r.rows for r in arrivals.collect()} == {
        ("s1", "20150101"): 6, ("s1", "20140101"): 1, ("s2", "20150101"): 1}


@pytest.mark.parametrize("name", ["first_seen_stream", "checklist_stream", "collection_stream", "snapshot_arrival_stream"])
def test_waiting_files_share_a_batch(spark, sample, name):
    folder = tempfile.mkdtemp(prefix="occurro-arrivals-")
    rows = spark.read.parquet(os.path.join(sample, "occurrence_snapshots.parquet"))
    rows.repartition(5).write.parquet(os.path.join(folder, "occurrence_snapshots.parquet"))
    stores = [tempfile.mkdtemp(prefix="occurro-stream-") for _ in range(2)]
    together = getattr(streams, name)(spark, folder, store=stores[0])
    one_by_one = getattr(streams, name)(spark, folder, store=stores[1], files_per_trigger=1)
    assert sorted(together.collect(), key=repr) == sorted(one_by_one.collect(), key=repr)
    together, one_by_one = ([x for x in os.listdir(f"{store}/checkpoint/commits") if x.isdigit()] for store in stores)
    assert len(together) == 1 < len(one_by_one)


def test_incremental_deltas_and_compaction(spark, sample):
    from occurro.plans import incremental as inc
    store = tempfile.mkdtemp(prefix="occurro-store-")
    rows = spark.read.parquet(os.path.join(sample, "occurrence_snapshots.parquet"))
    days = [r.date for r in rows.select("date").distinct().orderBy(F.desc("date")).collect()]
    for i in range(inc.COMPACT_EVERY + 2):
        day = days[i % len(days)]
        inc.merge_batch(spark, store, rows.where(F.col("date") == day), f"s{i}", day)
    kinds = [r.kind for r in spark.read.parquet(f"{store}/_merged").orderBy("version").collect()]
    assert kinds[0] == "full" and "delta" in kinds and kinds.count("full") == 2
    got = {r.gbifID: r.first_added for r in inc.current_table(spark, store).collect()}
    assert got == {r.gbifID: r.first_added for r in history.record_first_seen(spark, sample).collect()}
    assert inc.merge_batch(spark, store, rows, "s0", days[0]) is False


def test_hubs_and_full_cells_are_dealt_without_changing_results(spark, small_dir, monkeypatch):
    """A made-up star holds a third of all links; small shares must give what one share gives."""
    from occurro.operators import graph as ops
    from occurro.plans import reports
    rows = [("hub", "refers", f"leaf{i}") for i in range(60)] + [(f"n{i}", "refers", f"n{i + 1}") for i in range(120)]
    links = spark.createDataFrame(rows, "start_id string, link_rel string, end_id string")
    edges, vertices = ops.graph_edges(links), ops.graph_vertices(links)

    def results():
        ranks = {r.identifier: round(r.rank, 9) for r in ops.pagerank(vertices, edges).collect()}
        parts = {tuple(r) for r in ops.connected_components(vertices, edges).collect()}
        return ranks, parts, {tuple(r) for r in reports.species_cooccurrence(spark, small_dir).collect()}

    whole = results()
    monkeypatch.setattr(ops, "SHARE_OF_EDGES", 7)
    monkeypatch.setattr(reports, "SHARE_OF_SPECIES", 3)
    assert results() == whole
    assert ("leaf3", "hub", 61) in whole[1] and ("n120", "n0", 121) in whole[1]


@pytest.mark.parametrize("job", ["pagerank", "connected_components"])
def test_rounds_move_numbers_instead_of_identifiers(spark, monkeypatch, job):
    kept, save = [], graph._checkpoint
    monkeypatch.setattr(graph, "_checkpoint", lambda df: kept.append(df.columns + [t for _, t in df.dtypes]) or save(df))
    links = spark.createDataFrame([(f"n{i}", "refers", f"n{i + 1}") for i in range(20)], "start_id string, link_rel string, end_id string")
    assert getattr(graph, job)(graph.graph_vertices(links), graph.graph_edges(links)).count() == 21
    assert len(kept) > 3 and sum("string" in x for x in kept) == 1
