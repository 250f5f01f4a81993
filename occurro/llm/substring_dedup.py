"""Remove word passages that occur earlier, by suffix trees over prefix partitions.

Of the texts' suffixes only the first ``size`` words matter. Each suffix belongs
to the smallest five-word phrase in them, so its partition is named by a prefix
of variable length, and neighbouring suffixes mostly travel in one row. Phrases
that occur once are sorted out first, since no passage there can repeat; very
common ones are split further, by the suffix's whole first ``size`` words. A
task sorts the suffixes of a partition; neighbours with a common prefix of
``size`` words hang under one deep node of the partition's suffix tree, and all
leaves but the earliest are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occurro.llm.common import chunks, phrase_codes, word_codes

PHRASE = 5
# Phrases that occur more often than this make partitions too large for one tree.
COMMON = 200_000
# Suffixes in one row.
MOST_STARTS = 64


class _Suffixes:
    """Runs of neighbouring suffixes with one phrase, for the texts of a batch."""

    def __init__(self, column: pa.Array, size: int):
        self.codes, firsts = word_codes(column)
        phrases = phrase_codes(self.codes, PHRASE)
        count = max(0, len(self.codes) - size + 1)
        # The smallest phrase of each suffix, and the first place where it stands there.
        low, place, width, span = phrases, np.arange(len(phrases)), 1, size - PHRASE + 1
        while count and width < span:
            step = min(width, span - width)
            later = low[step:] < low[:len(low) - step]
            low, place = (np.where(later, x[step:], x[:len(x) - step]) for x in (low, place))
            width += step
        low = low[:count].view(np.int64)
        text = np.repeat(np.arange(len(column)), np.diff(firsts))[:count]
        whole = np.arange(count) + size <= firsts[text + 1]
        at = np.flatnonzero(whole)
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (low[at[1:]] != low[at[:-1]]) | (text[at[1:]] != text[at[:-1]])
        begins = np.flatnonzero(new)
        self.starts, self.lengths = at[begins], np.diff(begins, append=len(at))
        self.text, self.phrase = text[self.starts], low[self.starts]
        self.offsets = self.starts - firsts[self.text]
        # Equal suffixes of one run have their phrase at different places.
        moved = new.copy()
        moved[1:] |= place[at[1:]] != place[at[:-1]]
        self.places = np.add.reduceat(moved, begins, dtype=np.int64) if len(begins) else begins


def _phrases(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """(phrase, id, times) for each text's phrases; times counts the places where one stands."""
    for batch in chunks(batches):
        s = _Suffixes(batch.column(1), size)
        order = np.lexsort((s.phrase, s.text))
        text, phrase = s.text[order], s.phrase[order]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (phrase[1:] != phrase[:-1])])[:len(order)])
        if len(new):
            yield pa.RecordBatch.from_arrays(
                [pa.array(phrase[new]), batch.column(0).take(pa.array(text[new])), pa.array(np.add.reduceat(s.places[order], new))],
                names=["phrase", "id", "times"])


def _suffix_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """(part, id, at, words) for the suffixes whose phrase repeats somewhere."""
    for batch in chunks(batches):
        batch = batch.filter(batch.column(2).is_valid())
        if not batch.num_rows:
            continue
        s = _Suffixes(batch.column(1), size)

        def among(column: pa.Array) -> np.ndarray:
            owner = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False))
            wanted = np.array(column.flatten().to_numpy(zero_copy_only=False), np.int64)
            return np.isin(s.phrase + s.text * 0x9E3779B97F4A7C1, wanted + owner * 0x9E3779B97F4A7C1)

        repeats, common = among(batch.column(2)), among(batch.column(3))
        step = np.where(common, 1, MOST_STARTS)[repeats]
        starts, lengths, row = s.starts[repeats], s.lengths[repeats], np.flatnonzero(repeats)
        pieces = -(-lengths // step)
        of = np.repeat(np.arange(len(starts)), pieces)
        moved = (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * step[of]
        begins = starts[of] + moved
        words = np.minimum(step[of], lengths[of] - moved) + size - 1
        row = row[of]
        part = np.where(common[row], phrase_codes(s.codes, size)[begins].view(np.int64), s.phrase[row])
        short = (s.codes >> np.uint64(32)).astype("<u4")
        ends = np.cumsum(words)
        flat = short[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(begins - (ends - words), words)]
        offsets = pa.array(np.concatenate([[0], 4 * ends]).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), batch.column(0).take(pa.array(s.text[row])), pa.array(s.offsets[row] + moved),
             pa.Array.from_buffers(pa.binary(), len(part), [None, offsets.buffers()[1], pa.py_buffer(flat.tobytes())])],
            names=["part", "id", "at", "words"])


def _repeats(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """(id, low, high) word spans that occur earlier. Rows come sorted by part, id and place.

    Of the part that goes on in the next batch, only one leaf for each node is kept.
    """
    kept = None
    for batch in batches:
        if not batch.num_rows:
            continue
        parts, ids, at = (batch.column(i).to_numpy() for i in range(3))
        words = batch.column(3).cast(pa.large_binary())
        flat = np.frombuffer(b"".join(words.to_pylist()), "<u4")
        counts = np.array([len(x) for x in words.to_pylist()]) // 4
        starts = counts - size + 1
        row = np.repeat(np.arange(len(parts)), starts)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(starts) - starts, starts)
        label = np.empty((len(row), size + 2), "<u4")
        label[:, :2] = parts.view("<u4").reshape(-1, 2)[row]
        label[:, 2:] = np.lib.stride_tricks.sliding_window_view(flat, size)[(np.cumsum(counts) - counts)[row] + inside]
        who, place = ids[row], at[row] + inside
        before = 0
        if kept is not None:
            before = len(kept[1])
            label, who, place = (np.concatenate(x) for x in zip(kept, (label, who, place)))
        order = np.argsort(label.view(f"S{4 * size + 8}").ravel(), kind="stable")
        ordered = label[order]
        node = np.ones(len(order), bool)
        node[1:] = (ordered[1:] != ordered[:-1]).any(1)
        first = np.empty(len(order), int)
        first[order] = order[np.maximum.accumulate(np.where(node, np.arange(len(order)), 0))]
        last = (label[:, :2] == label[-1, :2]).all(1) & (first == np.arange(len(first)))
        kept = label[last], who[last], place[last]
        repeat = (who > who[first]) | (who == who[first]) & (place > place[first])
        found = np.flatnonzero(repeat[before:]) + before
        if len(found):
            new = np.ones(len(found), bool)
            new[1:] = (np.diff(who[found]) != 0) | (np.diff(place[found]) != 1)
            begins = np.flatnonzero(new)
            ends = np.append(begins[1:], len(found)) - 1
            yield pa.RecordBatch.from_arrays([pa.array(who[found[begins]]), pa.array(place[found[begins]]),
                                              pa.array(place[found[ends]] + size)], names=["id", "low", "high"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without their spans, words joined by single spaces."""
    for batch in chunks(batches):
        out = []
        for text, lows, highs in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
            words = (text or b"").split()
            kept = words
            if lows:
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, lows, 1)
                np.add.at(edge, highs, -1)
                kept = [w for w, covered in zip(words, np.cumsum(edge).tolist()) if not covered]
            out.append((b" ".join(kept) if lows or text is not None else None, len(words), len(words) - len(kept)))
        text, total, removed = zip(*out)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(text, pa.binary()), pa.array(total, pa.int64()),
                                          pa.array(removed, pa.int64())], names=["id", "text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, size: int = 20, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """(id, text, n_words, n_removed): texts without the words of any repeated ``size``-word window.

    A window repeats when the same words also start earlier: in a text with a
    smaller id, or before it in the same text. Windows are judged on the input.
    White space becomes single spaces; a null text stays null, an empty one
    empty. Ids are integers. Rows with a null id take no part and keep their
    words; rows that repeat an id count as one text, so they lose nothing to each other.
    """
    if size < PHRASE:
        raise ValueError(f"size must be {PHRASE} at least")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    known = texts.where("id IS NOT NULL")
    phrases = known.mapInArrow(lambda b: _phrases(b, size), "phrase bigint, id bigint, times bigint")
    repeated = phrases.groupBy("phrase").agg(F.sum("times").alias("times")).where("times > 1")
    wanted = (phrases.select("phrase", "id").join(repeated, "phrase").groupBy("id")
              .agg(F.collect_list("phrase").alias("phrases"),
                   F.collect_list(F.when(F.col("times") > COMMON, F.col("phrase"))).alias("common")))
    # Both joins with the texts are left joins on the id, so they share one shuffle of the texts.
    suffixes = (known.join(wanted, "id", "left").select("id", "text", "phrases", "common")
                .mapInArrow(lambda b: _suffix_rows(b, size), "part bigint, id bigint, at bigint, words binary"))
    spans = (suffixes.repartition("part").sortWithinPartitions("part", "id", "at")
             .mapInArrow(lambda b: _repeats(b, size), "id bigint, low bigint, high bigint")
             .groupBy("id").agg(F.collect_list("low").alias("lows"), F.collect_list("high").alias("highs")))
    none = F.lit(None).cast("array<bigint>")
    joined = (known.join(spans, "id", "left").select("id", "text", "lows", "highs")
              .union(texts.where("id IS NULL").select("id", "text", none, none)))
    return (joined.mapInArrow(_cut, "id bigint, text binary, n_words bigint, n_removed bigint")
            .select(F.col("id").alias(id_col), F.col("text").cast("string").alias(text_col), "n_words", "n_removed"))
