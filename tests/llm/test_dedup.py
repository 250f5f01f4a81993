"""Duplicate removal against brute-force versions on small texts made up for the tests."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
import xxhash

from occurro.llm import exact_dedup, line_dedup, simhash_dedup, substring_dedup
from occurro.llm.components import components

SCHEMA = "doc_id bigint, text string, lang string, simhash int, code int"


def made_texts(seed=5, n=120):
    """Random texts with copies, near copies, shared passages and odd values."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdeghilmnorst") for _ in range(r.randint(1, 7))) for _ in range(400)] + ["ñandú", "日本", "A,"]
    line = lambda k: " ".join(r.choice(words) for _ in range(k))
    passage = line(45)
    out = [None, "", " \n\t", "one", "\x00", "a " * 200, "a " * 200]
    while len(out) < n:
        kind = r.random()
        if kind < 0.15 and len(out) > 20:
            out.append(r.choice(out[7:]))
        elif kind < 0.3 and len(out) > 20:
            old = r.choice(out[7:]).split(" ")
            old[r.randrange(len(old))] = r.choice(words)
            out.append(" ".join(old))
        elif kind < 0.4:
            out.append(line(r.randint(1, 30)) + "\n" + passage[r.randint(0, 40):] + " " + line(5))
        else:
            out.append("\n".join(line(r.randint(1, 40)) for _ in range(r.randint(1, 6))))
    return out


@pytest.fixture(scope="module")
def rows():
    return [(i, t, None if i % 7 else "en", i, 0) for i, t in enumerate(made_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def union_find(nodes, links):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def test_components_of_chains_hubs_and_loops(spark):
    r = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 180)] + [(7, 7), (300, 299), (299, 300)]
    links += [(r.randrange(400, 500), r.randrange(400, 500)) for _ in range(60)]
    want = union_find({x for p in links for x in p if p[0] != p[1]}, links)
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == want
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, docs, rows):
    prints = {r[0]: plain_simhash(r[1]) for r in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = union_find(prints, links)
    got = simhash_dedup.near_duplicate_documents(docs).collect()
    assert {r["doc_id"]: r["simhash"] % 2 ** 64 for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == want


def test_simhash_buckets_split_into_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "PART_SIZE", 20)
    r = random.Random(1)
    codes = [sum(1 << b for b in r.sample(range(64), r.randint(0, 3))) ^ (k << 40) for k in (0, 7, 900) for _ in range(90)]
    rows = [(i, c - 2 ** 64 if c >= 2 ** 63 else c) for i, c in enumerate(codes)] + [(None, 0), (3, 12345)]
    links = [(a, b) for a in range(270) for b in range(a) if (codes[a] ^ codes[b]).bit_count() <= 3]
    got = simhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, simhash bigint")).collect()
    want = union_find(range(270), links)
    assert len(got) == 272 and all(r["component_id"] == want[r["doc_id"]] for r in got if r["doc_id"] not in (None, 3))


@pytest.mark.parametrize("limit", [2000, 3])
def test_exact_duplicates(spark, docs, rows, monkeypatch, limit):
    monkeypatch.setattr(exact_dedup, "HOT_ROWS", limit)
    spaced = [(i, re.sub(r"[ \t-\r]+", " ", t or "")) for i, t, *_ in rows]
    groups = {}
    for i, t in spaced:
        groups.setdefault(t, []).append(i)
    want = {(i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
            for i, t in spaced}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()} == want


def test_exact_duplicates_of_odd_rows(spark):
    rows = [(None, "x"), (2, "x"), (2, "x"), (None, None), (5, "")]
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sum(r["kept"] for r in got) == 2 and {r["keep_id"] for r in got} == {2, 5} and len(got) == 5
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3, 4, 5])
def test_lines_within_few_edits(spark, edits):
    r = random.Random(8)
    base = ["".join(r.choice("abcdeñ ") for _ in range(n)) for n in (20, 21, 22, 30, 37, 64)]
    lines = []
    for b in base:
        for _ in range(12):
            x = list(b)
            for _ in range(r.randint(0, edits + 2)):
                at = r.randrange(len(x))
                x[at:at + r.randint(0, 1)] = r.choice(["", "x", "é", "a"])
            lines.append("".join(x))
    r.shuffle(lines)
    rows = [(i, "\n".join(lines[i * 4:i * 4 + 4] + ["", "short"])) for i in range(18)] + [(90, None), (91, ""), (None, "short")]
    seen, want = [], {}
    for i, t in rows[:-3]:
        kept = []
        for x in t.split("\n"):
            if not x or not any(x == y or min(len(x), len(y)) >= 20 and distance(x, y) <= edits for y in seen):
                kept.append(x)
            seen += [x] if x else []
        want[i] = "\n".join(kept)
    want |= {90: None, 91: "", None: "short"}
    got = line_dedup.deduplicate_lines(spark.createDataFrame(rows, "doc_id bigint, text string"), edits).collect()
    assert {r["doc_id"]: r["text"] for r in got} == want
    assert line_dedup.deduplicate_lines(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_rows_that_share_an_id_lose_only_their_own_lines(spark):
    first, second, third = ("the first line of some length", "another line that nobody repeats", "a third one, which has a near copy")
    rows = [(1, first), (3, first), (3, second), (2, third + "!"), (3, third), (4, "short\n" + second), (5, "x"), (5, "x")]
    got = line_dedup.deduplicate_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"], r["text"], r["n_removed"]) for r in got) == [
        (1, first, 0), (2, third + "!", 0), (3, "", 1), (3, "", 1), (3, second, 0), (4, "short", 1), (5, "x", 0), (5, "x", 0)]


def plain_passages(rows, size):
    seen, out = set(), {}
    for i, t in sorted((i, t) for i, t, *_ in rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        covered = set()
        for s in range(len(words) - size + 1):
            if (w := tuple(words[s:s + size])) in seen:
                covered.update(range(s, s + size))
            seen.add(w)
        out[i] = len(words), len(covered), " ".join(w for k, w in enumerate(words) if k not in covered)
    return out


@pytest.mark.parametrize("common,size", [(200_000, 20), (2, 20), (200_000, 8)])
def test_repeated_passages(spark, docs, rows, monkeypatch, common, size):
    monkeypatch.setattr(substring_dedup, "COMMON", common)
    got = substring_dedup.remove_repeated_passages(docs, size).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"] or "") for r in got} == plain_passages(rows, size)


def test_passages_of_odd_rows(spark):
    text = " ".join(map(str, range(40)))
    rows = [(4, text), (4, text), (None, text), (9, "x " + text), (1, None)]
    got = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(((r["doc_id"] or 0), r["n_removed"]) for r in got) == [(0, 0), (1, 0), (4, 0), (4, 0), (9, 40)]
    assert substring_dedup.remove_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


@pytest.mark.parametrize("period", [1, 2, 7, 15])
def test_passages_that_repeat_within_one_text(spark, period):
    # Every document has words of its own, so that only the text itself holds the earlier passage.
    rows = [(i, " ".join(f"w{i}x{k % period}" for k in range(20 + period + i % 4))) for i in range(40)]
    got = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got} == plain_passages(rows, 20)


@pytest.mark.parametrize("size", [5, 8, 20])
def test_passages_of_single_short_documents(size):
    for n in range(size + 6):
        text = " ".join(["word"] * n).encode()
        batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([text])], names=["id", "text"])
        times = [x for b in substring_dedup._phrases(iter([batch]), size) for x in b.column(2).to_pylist()]
        assert times == ([n - size + 1] if n >= size else [])
        wanted = pa.RecordBatch.from_arrays([*batch.columns, *(pa.array([[]], pa.list_(pa.int64())) for _ in "ab")],
                                            names=["id", "text", "phrases", "common"])
        assert sum(b.num_rows for b in substring_dedup._suffix_rows(iter([wanted]), size)) == 0
