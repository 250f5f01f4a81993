"""Phrases whose words keep company, counted through Rabin-Karp fingerprints.

Prefix polynomials over a text's words give every run of words a fingerprint in
one numpy step. The shuffle adds up fingerprints, each with a pointer to one
occurrence, and a second, independent fingerprint keeps phrases apart that
share the first. Longer runs are counted only where all shorter ones inside
them are frequent. At the end the pointers lead back to the texts, where frequent
phrases are read, checked against both fingerprints and cut into their parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from occurro.llm.common import _BYTE_CODES, PHRASE_BASE, WORD_BASE, chunks, span_hashes, stored, texts

# Words end at blanks; phrases do not run across the other marks.
BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
SECOND_WORD_BASE, SECOND_PHRASE_BASE = 0xA0761D6478BD642F, 0xE7037ED1A0B428DB
LONGEST = 4
# Frequent phrases mark their slot in a bitmap of fixed size that every task receives. Slots
# shared by chance let more phrases be counted than need be, but never fewer.
SLOT_BITS = 26
# Runs that a task adds up before it passes them on, and rows that it passes on at a time.
PENDING_RUNS, PASSED_ROWS = 1_000_000, 50_000
# Parts in which each language's phrases are ranked first.
SHARES = 64
COUNTS = "fp bigint, second int, size int, count bigint, doc bigint, at int"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[list(BREAKS)] = True
_IS_GAP = _IS_BREAK.copy()
_IS_GAP[list(BLANKS)] = True


class _Words:
    """The words of some texts: their bytes, the text and the piece they stand in, and two codes each."""

    def __init__(self, column: list[bytes], langs: np.ndarray):
        self.data = _LOWER[np.frombuffer(b"\n".join(column) + b"\n", np.uint8)]
        gap = np.concatenate([[True], _IS_GAP[self.data]])
        self.starts = np.flatnonzero(gap[:-1] & ~gap[1:])
        self.ends = np.flatnonzero(~gap[:-1] & gap[1:])
        self.piece = np.cumsum(_IS_BREAK[self.data], dtype=np.int64)[self.starts]
        firsts = np.cumsum([0] + [len(x) + 1 for x in column])
        self.text = np.searchsorted(firsts, self.starts, "right") - 1
        self.first_words = np.searchsorted(self.starts, firsts)
        values = _BYTE_CODES[self.data]
        self.codes = [span_hashes(values, self.starts, self.ends, base) for base in (WORD_BASE, SECOND_WORD_BASE)]
        self.langs = langs.view(np.uint64)

    def runs(self, size: int) -> np.ndarray:
        """Where runs of ``size`` words start that lie within one piece."""
        return np.flatnonzero(self.piece[:max(0, len(self.piece) - size + 1)] == self.piece[size - 1:])

    def fingerprints(self, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Both fingerprints of the runs of ``size`` words at ``at``; the first one differs between languages."""
        first = span_hashes(self.codes[0], at, at + size, PHRASE_BASE) + self.langs[self.text[at]]
        second = span_hashes(self.codes[1], at, at + size, SECOND_PHRASE_BASE)
        return first, (second >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _marked(bitmap: np.ndarray, first: np.ndarray) -> np.ndarray:
    slot = first >> np.uint64(64 - SLOT_BITS)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _added_up(pending: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Runs with equal fingerprints as one row, with the first one's place."""
    first, second, size, count, doc, at = (np.concatenate(x) for x in zip(*pending))
    pending.clear()
    order = np.argsort(first, kind="stable")
    first, second = first[order], second[order]
    begins = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])])[:len(first)])
    rows = order[begins]
    total = np.add.reduceat(count[order], begins) if len(begins) else count
    columns = first[begins].view(np.int64), second[begins], size[rows], total, doc[rows], at[rows]
    for i in range(0, len(rows), PASSED_ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(x[i:i + PASSED_ROWS]) for x in columns],
                                         names=["fp", "second", "size", "count", "doc", "at"])


def _counted(batches: Iterator[pa.RecordBatch], sizes: list[int], inner: int, bitmap: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Counts of the runs of the given sizes whose runs of ``inner`` words are all marked.

    With single words, a row of size 0 counts all words of each language.
    """
    pending, rows = [], 0
    for batch in chunks(batches, "text"):
        docs, langs = (batch.column(i).to_numpy() for i in (0, 1))
        words = _Words(texts(batch), langs)
        starts = np.arange(max(0, len(words.starts) - inner + 1))
        marked = None if bitmap is None else _marked(bitmap, words.fingerprints(starts, inner)[0])
        for size in sizes:
            at = words.runs(size)
            if marked is not None:
                for k in range(size - inner + 1):
                    at = at[marked[at + k]]
            first, second = words.fingerprints(at, size)
            text = words.text[at]
            pending.append((first, second, np.full(len(at), size, np.int32), np.ones(len(at), np.int64), docs[text],
                            (at - words.first_words[text]).astype(np.int32)))
            rows += len(at)
        if sizes == [1]:
            of, total = np.unique(langs[words.text], return_counts=True)
            zero = np.zeros(len(of), np.int32)
            pending.append((of.view(np.uint64), zero, zero, total.astype(np.int64), of, zero))
        if rows >= PENDING_RUNS:
            yield from _added_up(pending)
            rows = 0
    if pending:
        yield from _added_up(pending)


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """The slots of all fingerprints, as 64-bit words."""
    slot = F.shiftrightunsigned("fp", 64 - SLOT_BITS)
    found = (frequent.select(F.shiftright(slot, 6).cast("int").alias("word"), slot.bitwiseAND(63).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow())
    out = np.zeros(1 << SLOT_BITS - 6, np.uint64)
    out[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return out


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases at the pointers, with every shorter run inside them (low, high) and its fingerprints."""
    for batch in chunks(batches, "text"):
        words = _Words(texts(batch), batch.column(1).to_numpy())
        out = []
        for text, lang, pointers in zip(range(batch.num_rows), batch.column(3).to_pylist(), batch.column(4).to_pylist()):
            first, end = words.first_words[text:text + 2]
            out += [(lang, p["fp"], p["second"], p["size"], p["count"], first + p["at"]) for p in pointers if first + p["at"] + p["size"] <= end]
        if not out:
            continue
        langs, fp, second, size, count, at = zip(*out)
        fp, second, size, count, at = (np.array(x) for x in (fp, second, size, count, at))
        for n in range(2, LONGEST + 1):
            rows = np.flatnonzero(size == n)
            if not len(rows):
                continue
            # Texts may share a key by chance: only the one that holds the phrase is read.
            whole = words.fingerprints(at[rows], n)
            rows = rows[(whole[0].view(np.int64) == fp[rows]) & (whole[1] == second[rows])]
            here = at[rows]
            phrases = [b" ".join(words.data[a:b].tobytes() for a, b in zip(words.starts[i:i + n], words.ends[i:i + n])) for i in here]
            spans = [(low, high) for low in range(n) for high in range(low + 1, n + 1) if high - low < n]
            parts = [words.fingerprints(here + low, high - low) for low, high in spans]
            shape = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(spans))
            within = pa.StructArray.from_arrays(
                [pa.array(np.tile(np.array([s[0] for s in spans], np.int32), len(rows))),
                 pa.array(np.tile(np.array([s[1] for s in spans], np.int32), len(rows))),
                 pa.array(np.stack([p[0].view(np.int64) for p in parts], 1).ravel()),
                 pa.array(np.stack([p[1] for p in parts], 1).ravel())], names=["low", "high", "fp", "second"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([langs[i] for i in rows], pa.string()), pa.array(fp[rows]), pa.array(second[rows], pa.int32()),
                 pa.array(size[rows], pa.int32()), pa.array(count[rows]), pa.array(phrases, pa.binary()),
                 pa.ListArray.from_arrays(shape, within)],
                names=["lang", "fp", "second", "size", "a", "phrase", "parts"])


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, most: int | None = None, id_col: str = "doc_id",
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): phrases of 2 to 4 words that hold together, best first.

    ``a`` counts the phrase within a language, ``n`` all its words. Of the ways
    to cut a phrase in two, the weakest counts: ``l`` and ``r`` count its parts and
    the score is 2,000,000 a / (l + r), rounded down; equally weak cuts are settled
    by the shorter first part. A phrase needs ``least`` occurrences and is left out
    if a longer such phrase holds it in ``covered`` percent of its occurrences or more.
    ``most`` keeps only the first phrases of each language.

    A-Z become small letters. Null texts have no words; a null language is
    ``und``. Repeated rows count each time, and null ids do not matter.
    """
    rows = docs.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("doc"), F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                       F.col(text_col).cast("binary").alias("text"))
    lang_code = F.xxhash64("lang")
    plain = rows.select("doc", lang_code.alias("lang_code"), "text")

    def frequent(sizes: list[int], inner: int, marks: DataFrame | None) -> DataFrame:
        shared = None if marks is None else docs.sparkSession.sparkContext.broadcast(_bitmap(marks))  # of fixed size
        runs = plain.mapInArrow(lambda b: _counted(b, sizes, inner, shared and shared.value), COUNTS)
        # The tasks have added up their runs, so rows are dealt before Spark adds them up too, which saves a large hash
        # table on either side. Any occurrence will do; both firsts come from the same row.
        total = runs.repartition("fp").groupBy("fp", "second", "size").agg(F.sum("count").alias("count"), F.first("doc").alias("doc"), F.first("at").alias("at"))
        return stored(total.where((F.col("count") >= least) | (F.col("size") == 0)), "phrases")

    single = frequent([1], 1, None)
    pairs = frequent([2], 1, single.where("size = 1"))
    longer = frequent(list(range(3, LONGEST + 1)), 2, pairs)
    pointers = (pairs.union(longer).groupBy("doc")
                .agg(F.collect_list(F.struct("fp", "second", "size", "count", "at")).alias("pointers")))
    # Rows repeated as a whole lead to the same phrases.
    phrases = stored(rows.join(pointers, "doc").select("doc", lang_code.alias("lang_code"), "text", "lang", "pointers")
                     .mapInArrow(_read, "lang string, fp bigint, second int, size int, a bigint, phrase binary, "
                                        "parts array<struct<low: int, high: int, fp: bigint, second: int>>")
                     .dropDuplicates(["fp", "second"]), "phrase-texts")
    counts = single.where("size = 1").union(pairs).union(longer).select("fp", "second", F.col("count").alias("part_count"))
    parts = phrases.select(F.struct("fp", "second").alias("whole"), "size", "a", F.explode("parts").alias("part")).select("whole", "size", "a", "part.*")
    cuts = parts.where("low = 0 OR high = size").join(counts, ["fp", "second"])
    by_cut = cuts.groupBy("whole").agg(*(
        F.max(F.when(F.col("low" if side == "r" else "high") == k, F.when(F.col("low") == 0 if side == "l" else F.col("high") == F.col("size"),
                                                                         F.col("part_count")))).alias(f"{side}{k}")
        for k in range(1, LONGEST) for side in "lr"))
    score = "CAST(2000000 * CAST(a AS decimal(20,0)) AS decimal(38,0)) div CAST(l{0} + r{0} AS decimal(20,0))"
    weakest = F.array_min(F.array_compact(F.array(*(
        F.when(F.col(f"r{k}").isNotNull() & F.col(f"l{k}").isNotNull(),
               F.struct(F.expr(score.format(k)).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
        for k in range(1, LONGEST)))))
    held = parts.where("high - low > 1").groupBy("fp", "second").agg(F.max("a").alias("within"))
    totals = single.where("size = 0").select(F.col("fp").alias("lang_code"), F.col("count").alias("n"))
    best = (phrases.join(held, ["fp", "second"], "left").where(F.col("within").isNull() | (100 * F.col("within") < covered * F.col("a")))
            .withColumn("whole", F.struct("fp", "second")).join(by_cut, "whole").withColumn("weakest", weakest)
            .withColumn("phrase", F.col("phrase").cast("string")).select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    if most is not None:  # a language's first phrases are among the first of each of its shares
        share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))).orderBy(*order)
        best = best.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    ranked = ranked if most is None else ranked.where(F.col("rank") <= most)
    return (ranked.withColumn("lang_code", lang_code).join(totals, "lang_code")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
