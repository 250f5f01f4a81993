"""Toxicity by the nearest labelled examples under TF-IDF cosine.

Labelled texts are kept as sparse vectors over all their terms: words and the
beginnings of words, which inflected forms share. A term weighs its TF-IDF times
how strongly it goes with a label, so that topic and style count little and the
rare words of a small language still count.

An inverted index lists the examples of every term. Long lists are laid out in
blocks of examples with the largest weight of each block. A query adds up its short
lists, bounds what the long ones can add to a block, and finishes blocks from the
highest bound down until no other can hold a nearer example, so the neighbours found
are exact. Their votes, weighted by similarity, give the score, and their ids are
the evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occurro.llm.common import _BYTE_CODES, WORD_BASE, chunks, span_hashes, texts

# At most so many labelled texts are examples, chosen by a hash of their id.
LABELLED_ROWS = 4_000
NEIGHBOURS, BLOCK = 15, 64
# A list is long when it holds more than one in so many examples.
LONG_PART = 32
# Texts compared with a block at a time.
BATCH = 128
# Examples weighed at a time when an index is laid out, which keeps its working memory small.
PART = 250
# Weight of the overall rate among the votes.
PRIOR = 0.5
# Bytes in a word's beginnings.
BEGINNINGS = (4, 5, 6)
# Bytes of text whose terms are looked up at a time.
CHUNK = 500_000
# Words are runs of ASCII letters, digits and underscores, and of bytes beyond ASCII.
_IN_WORD = np.array([x > 127 or x == 95 or chr(x).isalnum() for x in range(256)])
_BEGINNING = np.uint64(0xD6E8FEB86659FD93)


def term_codes(documents: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text, code) for every word of the texts, in lower case, and for its beginnings."""
    lower = [x.decode("utf-8", "replace").lower().encode() for x in documents]
    data = np.frombuffer(b"\n".join([*lower, b""]), np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[data], prepend=False))
    starts, ends = edges[::2], edges[1::2]
    text = np.repeat(np.arange(len(lower)), np.diff(np.searchsorted(starts, np.cumsum([0, *(len(x) + 1 for x in lower)]))))
    spans = [(text, starts, ends)]
    for size in BEGINNINGS:
        at = np.flatnonzero(ends - starts >= size)
        spans.append((text[at], starts[at], starts[at] + size))
    text, starts, ends = map(np.concatenate, zip(*spans))
    codes = span_hashes(_BYTE_CODES[data], starts, ends, WORD_BASE)
    codes[len(spans[0][0]):] ^= _BEGINNING
    return text, codes


class Terms:
    """Known terms by their codes, in ascending order. Counts them in texts."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        # The last bits of a code lead to its number; where several codes share them, to the last one's.
        self.slots = np.full(1 << 22, -1, np.int32)
        last = codes & np.uint64(len(self.slots) - 1)
        self.slots[last] = np.arange(len(codes))
        self.hidden = np.zeros(len(codes), bool)
        self.hidden[self.slots[last[self.slots[last] != np.arange(len(codes))]]] = True

    def counts(self, documents: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, term number, occurrences), in ascending order."""
        text, codes = term_codes(documents)
        numbers = self.slots[codes & np.uint64(len(self.slots) - 1)].astype(np.int64)
        at = np.flatnonzero(numbers >= 0)
        text, codes, numbers = text[at], codes[at], numbers[at]
        same = self.codes[numbers] == codes
        other = np.flatnonzero(~same & self.hidden[numbers])
        numbers[other] = np.minimum(np.searchsorted(self.codes, codes[other]), len(self.codes) - 1)
        same[other] = self.codes[numbers[other]] == codes[other]
        at = np.flatnonzero(same)
        keys = np.sort(text[at] * len(self.codes) + numbers[at])
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        return *np.divmod(keys[first], max(1, len(self.codes))), np.diff(first, append=len(keys))


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors, listed by term."""

    terms: Terms
    scale: np.ndarray  # each term's weight before its count in a text
    ids: np.ndarray
    labels: np.ndarray
    starts: np.ndarray  # of each term's short list; the last is the end
    examples: np.ndarray
    weights: np.ndarray
    rows: np.ndarray  # each term's row among the long lists, or -1
    blocks: list[tuple[np.ndarray, np.ndarray]]  # each block's places, row by row, that hold a weight, and the weights
    tops: np.ndarray  # row, block: the largest weight there
    rate: float  # of positive labels among all examples
    empty_rate: float  # and among those without terms

    @classmethod
    def of(cls, known: Terms, scale: np.ndarray, ids: np.ndarray, labels: np.ndarray, example: np.ndarray,
           term: np.ndarray, count: np.ndarray) -> ExampleIndex:
        """Index of the examples from their (example, term, count) entries, in the order of examples."""
        weight, leading, size = np.empty(len(term), np.float32), np.full(len(ids), -1), np.zeros(len(scale), np.int64)
        ends = np.searchsorted(example, np.arange(0, len(ids) + PART, PART))
        for at in map(slice, ends, ends[1:]):
            part, terms = example[at], term[at]
            exact = (1 + np.log(count[at].astype(float))) * scale[terms]
            exact /= np.sqrt(np.bincount(part, exact * exact, len(ids)))[part]
            order = np.lexsort((-exact, part))
            first = order[np.diff(part[order], prepend=-1) > 0]
            leading[part[first]] = terms[first]
            weight[at] = exact
            size += np.bincount(terms, minlength=len(scale))
        # Examples with the same label and the same weightiest term share blocks, which makes bounds tight.
        rate, empty = float(labels.mean()) if len(ids) else 0.0, labels[leading < 0]
        place = np.lexsort((ids, leading, labels))
        example = np.argsort(place).astype(np.int32)[example]
        width = -(-len(ids) // BLOCK)
        long = size > len(ids) / LONG_PART
        rows = np.where(long, np.cumsum(long) - 1, -1).astype(np.int32)
        short = np.flatnonzero(~long[term]).astype(np.int32)
        short = short[np.argsort(term[short], kind="stable")]
        examples, weights = example[short], weight[short]
        del short
        rest = np.flatnonzero(long[term]).astype(np.int32)
        rest = rest[np.lexsort((term[rest], example[rest] // BLOCK))]
        ends = np.searchsorted(example[rest] // BLOCK, np.arange(1, width))
        blocks = list(zip(np.split(rows[term[rest]] * BLOCK + example[rest] % BLOCK, ends), np.split(weight[rest], ends)))[:width]
        index = cls(terms=known, scale=scale, ids=ids[place], labels=labels[place],
                    starts=np.concatenate([[0], np.cumsum(np.where(long, 0, size))]), examples=examples, weights=weights, rows=rows,
                    blocks=blocks, tops=np.zeros((int(long.sum()), width), np.float32), rate=rate,
                    empty_rate=(float(empty.sum()) + PRIOR * rate) / (len(empty) + PRIOR))
        table = index.table()
        for i in range(width):
            with index.block(i, table):
                index.tops[:, i] = table.max(1)
        return index

    def table(self) -> np.ndarray:
        """An empty table of rows and of the examples in a block."""
        return np.zeros((len(self.tops), BLOCK), np.float32)

    @contextmanager
    def block(self, number: int, table: np.ndarray) -> Iterator[None]:
        """Has one block's weights in the long lists in ``table``, which is empty before and after."""
        places, weights = self.blocks[number]
        table.ravel()[places] = weights
        yield
        table.ravel()[places] = 0

    def nearest(self, text: np.ndarray, terms: np.ndarray, weights: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the nearest examples of ``size`` texts, from their (text, term, weight) entries."""
        width = len(self.blocks)
        near = np.empty((size, width * BLOCK), np.float32)
        ends = np.searchsorted(text, np.arange(size + 1))
        begins, sizes = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        for i, at in enumerate(map(slice, ends, ends[1:])):
            many = sizes[at]
            listed = np.repeat(begins[at] - np.cumsum(many) + many, many) + np.arange(many.sum())
            near[i] = np.bincount(self.examples[listed], self.weights[listed] * np.repeat(weights[at], many), near.shape[1])
        near = near.reshape(size, width, BLOCK)
        queries = np.zeros((size, len(self.tops)), np.float32)
        at = self.rows[terms] >= 0
        queries[text[at], self.rows[terms[at]]] = weights[at]
        bounds = near.max(2) + queries @ self.tops
        least, table = np.zeros(size, np.float32), self.table()
        order = np.argsort(-bounds.sum(0), kind="stable")
        for i, block in enumerate(order):
            if i in (width // 8, width // 2) and i * BLOCK > NEIGHBOURS:  # what the finished blocks hold already
                done = near[:, order[:i]].reshape(size, -1)
                least = np.partition(done, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS] * np.float32(1 - 1e-4)
            open_texts = np.flatnonzero(bounds[:, block] >= least)
            if len(open_texts):
                with self.block(block, table):
                    near[open_texts, block] += queries[open_texts] @ table
        near = near.reshape(size, -1)
        found = np.argpartition(-near, NEIGHBOURS - 1, axis=1)[:, :NEIGHBOURS]
        near = np.take_along_axis(near, found, 1)
        order = np.lexsort((found, -near))
        return np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)

    def scores(self, documents: list[bytes]) -> Iterator[tuple[float, list[int]]]:
        """Each text's score and the ids of the examples behind it."""
        text, terms, counts = self.terms.counts(documents)
        weights = (1 + np.log(counts)) * self.scale[terms]
        weights /= np.sqrt(np.bincount(text, weights * weights, len(documents)))[text]
        known = np.bincount(text, minlength=len(documents)) > 0
        for start in range(0, len(documents), BATCH):
            size = min(BATCH, len(documents) - start)
            at = slice(*np.searchsorted(text, (start, start + size)))
            if at.start == at.stop:
                yield from [(self.empty_rate, [])] * size
                continue
            for has_terms, found, near in zip(known[start:start + size], *self.nearest(text[at] - start, terms[at], weights[at], size)):
                found, near = found[near > 0], near[near > 0].astype(float)
                votes = float(near @ self.labels[found]) + PRIOR * self.rate
                yield (votes / (float(near.sum()) + PRIOR), self.ids[found].tolist()) if has_terms else (self.empty_rate, [])


def _laid_out(codes: np.ndarray, *entries: np.ndarray) -> ExampleIndex:
    return ExampleIndex.of(Terms(codes), *entries)


class LearnedExamples:
    """The plain entries of an index. A task receives the index itself, laid out there, and keeps no entries beside it."""

    def __init__(self, codes: np.ndarray, scale: np.ndarray, ids: np.ndarray, labels: np.ndarray, example: np.ndarray,
                 term: np.ndarray, count: np.ndarray):
        self.codes, self.scale = codes, scale
        self.entries = ids, labels, example, term, count

    def __reduce__(self):
        return _laid_out, (self.codes, self.scale, *self.entries)

    @cached_property
    def index(self) -> ExampleIndex:
        return _laid_out(self.codes, self.scale, *self.entries)

    def scores(self, documents: list[bytes]) -> Iterator[tuple[float, list[int]]]:
        """Each text's score and the ids of the examples behind it."""
        return self.index.scores(documents)


def _small(numbers: np.ndarray) -> np.ndarray:
    """Counting numbers in as few bytes as hold them."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, limit=CHUNK):
        documents = texts(batch)
        terms = Terms(np.unique(term_codes(documents)[1]))
        text, term, count = terms.counts(documents)
        ends = pa.array(np.searchsorted(text, np.arange(len(documents) + 1)), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.ListArray.from_arrays(ends, pa.array(terms.codes[term].view(np.int64))),
             pa.ListArray.from_arrays(ends, pa.array(count, pa.int32()))], names=["id", "label", "terms", "counts"])


def _link(with_term: np.ndarray, positive: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The phi coefficient of every term's presence with the label, without its sign."""
    total, ones = float(len(labels)), float(labels.sum())
    gap = positive * total - with_term * ones
    return np.abs(gap) / np.sqrt(np.maximum(1, with_term * (total - with_term) * ones * (total - ones)))


def learned_index(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                  text_col: str = "text", most_rows: int = LABELLED_ROWS) -> LearnedExamples:
    """Index of at most ``most_rows`` labelled texts; term frequencies are counted over all ``docs``.

    Labels of null ids, and null labels, are not used. Rows that share a labelled id are
    all examples. Without labels every text scores 0.
    """
    chosen = (labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(most_rows))
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    # Equal texts are one example, so that a text copied many times does not fill the neighbourhood.
    examples = (plain.join(F.broadcast(chosen), "id").groupBy(F.coalesce("text", F.lit(b"")).alias("text"))
                .agg(F.min("id").cast("long").alias("id"), F.max("label").alias("label")).select("id", "label", "text"))
    found = examples.mapInArrow(_coded, "id bigint, label int, terms array<bigint>, counts array<int>").toArrow()
    found = found.sort_by([("id", "ascending"), ("label", "ascending")]).combine_chunks()
    ids, label = found["id"].to_numpy(), found["label"].to_numpy().astype(np.float64)
    example = np.repeat(_small(np.arange(len(ids))), pc.list_value_length(found["terms"]).to_numpy())
    count = _small(pc.list_flatten(found["counts"]).to_numpy())
    terms = pc.list_flatten(found["terms"]).to_numpy().view(np.uint64)
    del found
    codes = np.unique(terms)
    term = _small(np.searchsorted(codes, terms))
    del terms
    shared = docs.sparkSession.sparkContext.broadcast(codes)  # the terms of most_rows texts

    def frequencies(batches):
        total, terms = 0, Terms(shared.value)
        spread = np.zeros(len(terms.codes), np.int64)
        for batch in chunks(batches, limit=CHUNK):
            total += batch.num_rows
            spread += np.bincount(terms.counts(texts(batch))[1], minlength=len(spread))
        some = np.flatnonzero(spread)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1), pa.int32()), pa.array(np.append(spread[some], total), pa.int64())],
                                         names=["term", "texts"])

    everywhere = plain.select("text").mapInArrow(frequencies, "term int, texts bigint").groupBy("term").agg(F.sum("texts").alias("texts")).toArrow()
    spread = np.zeros(len(codes) + 1)
    spread[everywhere["term"].to_numpy()] = everywhere["texts"].to_numpy()  # -1, the number of texts, comes last
    link = _link(np.bincount(term, minlength=len(codes)), np.bincount(term, label[example], len(codes)), label)
    # The smallest addition keeps terms that are spread evenly.
    scale = np.log(1 + spread[-1] / (1 + spread[:-1])) * (link + 1 / max(1, len(ids)))
    return LearnedExamples(codes, scale, ids, label, example, term, count)


def toxicity_scores(docs: DataFrame, index: LearnedExamples, id_col: str = "doc_id", text_col: str = "text",
                    with_text: bool = False) -> DataFrame:
    """(id, score, examples): the weighted vote of each whole text's nearest examples, and their ids.

    ``with_text`` adds the text's bytes, so that texts can be chosen by score without a join.

    A text without any term of the examples, such as a null or empty one, scores as the
    examples without terms do. Every row is scored on its own, also when ids are null or repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)  # bounded by the examples' number and length

    def run(batches):
        for batch in chunks(batches, limit=CHUNK):
            scores, found = zip(*shared.value.scores(texts(batch)))
            columns = {"id": batch.column(0), "score": pa.array(scores, pa.float64()), "examples": pa.array(found, pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_pydict(columns | ({"text": batch.column(1)} if with_text else {}))

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(run, f"id {kind}, score double, examples array<bigint>" + ", text binary" * with_text)
            .withColumnsRenamed({"id": id_col} | ({"text": text_col} if with_text else {})))
