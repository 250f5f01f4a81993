"""Document quality from a conditional random field over lines.

A chain of two states, bad and good, runs over a text's lines. A line's own
features and those of its neighbours speak for its state, and neighbouring
lines tend to share one. Forward-backward sums give each line's probability of
being good; their mean by line length, put on the scale of the labels, is the
document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occurro.llm.common import chunks
from occurro.llm.text_stats import Lines

# At most so many labelled texts are used to fit the model.
LABELLED_ROWS = 2000
OWN = 10
FEATURES = 3 * OWN + 3


def line_features(lines: Lines) -> np.ndarray:
    """A row for each line: its own features, those of the lines before and after, and whether these exist."""
    c = {k: v.astype(float) for k, v in lines.counts.items()}
    chars, words = np.maximum(c["chars"], 1), np.maximum(c["words"], 1)
    distinct = lines.distinct_words() / words
    own = np.stack([
        np.minimum(c["symbols"] / words, 3), c["upper"] / chars, c["digits"] / chars, np.minimum(c["marks"] / words, 3),
        np.minimum(chars / words, 30) / 10, np.log1p(c["words"]) / 5, 1 - distinct, (c["words"] > 8) * (1 - distinct) ** 2 * 4,
        lines.repeats.astype(float), (c["chars"] == 0).astype(float)], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    joined = lines.text[1:] == lines.text[:-1]
    before[1:], after[:-1] = own[:-1] * joined[:, None], own[1:] * joined[:, None]
    ends = np.stack([np.ones(len(own)), np.append(0, joined), np.append(joined, 0)], axis=1)
    return np.concatenate([own, before, after, ends], axis=1)


def marginals(lean: np.ndarray, firsts: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected count of each pair of neighbouring states.

    ``lean`` is each line's log-odds, ``ties`` the weights of state pairs. All texts advance together.
    """
    counts = np.diff(firsts)
    order = np.argsort(-counts, kind="stable")
    begins, counts = firsts[:-1][order], counts[order]
    emit = np.stack([-lean, lean], axis=1) / 2
    emit = np.exp(emit - np.abs(lean)[:, None] / 2)
    tie = np.exp(ties - ties.max())
    steps = int(counts.max(initial=0))
    active = np.searchsorted(-counts, -np.arange(steps), "left") if steps else []
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    for k in range(steps):
        at = begins[:active[k]] + k
        here = emit[at] * (ahead[at - 1] @ tie if k else 1)
        ahead[at] = here / np.maximum(here.sum(1, keepdims=True), 1e-300)
    pairs = np.zeros((2, 2))
    for k in range(steps - 1, 0, -1):
        at = begins[:active[k]] + k
        later = emit[at] * back[at]
        both = ahead[at - 1][:, :, None] * tie * later[:, None, :]
        pairs += (both / np.maximum(both.sum((1, 2), keepdims=True), 1e-300)).sum(0)
        here = later @ tie.T
        back[at - 1] = here / np.maximum(here.sum(1, keepdims=True), 1e-300)
    both = ahead * back
    return both[:, 1] / np.maximum(both.sum(1), 1e-300), pairs


@dataclass
class LineModel:
    """Weights of the line features and of neighbouring states, and the scale of the document score."""

    weights: np.ndarray
    ties: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)

    def raw(self, features: np.ndarray, firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log-odds of the texts' mean probability of a good line, weighted by length."""
        good, _ = marginals(features @ self.weights, firsts, self.ties)
        weight = lengths + 1e-3
        sums = np.concatenate([np.zeros((1, 2)), np.cumsum(np.stack([good * weight, weight], 1), axis=0)])
        part, whole = (sums[firsts[1:]] - sums[firsts[:-1]]).T
        mean = np.clip(part / np.maximum(whole, 1e-9), 1e-4, 1 - 1e-4)
        return np.log(mean / (1 - mean))

    def scores(self, features: np.ndarray, firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        slope, base = self.scale
        return 1 / (1 + np.exp(-np.clip(slope * self.raw(features, firsts, lengths) + base, -30, 30)))


def fit(features: np.ndarray, firsts: np.ndarray, lengths: np.ndarray, labels: np.ndarray, steps: int = 60,
        penalty: float = 2.0) -> LineModel:
    """Fit the chain to texts whose lines all bear the text's label, then the scale to the labels.

    Each text counts alike, however many lines it has: its likelihood is divided by their number.
    """
    counts = np.diff(firsts)
    label = np.repeat(labels.astype(float), counts)
    share = np.repeat(1 / np.maximum(counts, 1), counts)
    model = LineModel(np.zeros(features.shape[1]), np.zeros((2, 2)))
    paired = np.maximum(counts - 1, 0).sum()
    same = np.zeros((2, 2))
    for k in (0, 1):
        same[k, k] = np.maximum(counts[labels == k] - 1, 0).sum()
    first = second = np.zeros(features.shape[1] + 4)
    for t in range(1, steps + 1):
        good, pairs = marginals(features @ model.weights, firsts, model.ties)
        slope = np.concatenate([features.T @ ((label - good) * share) / len(labels) - penalty * model.weights / len(labels),
                                ((same - pairs) / max(1, paired) - 0.05 * model.ties).ravel()])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        move = 0.15 * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-8)
        model.weights, model.ties = model.weights + move[:-4], model.ties + move[-4:].reshape(2, 2)
    raw, w = model.raw(features, firsts, lengths), np.zeros(2)
    design = np.stack([raw, np.ones(len(raw))], axis=1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        w = w + np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + np.eye(2) * 0.1, design.T @ (labels - p) - 0.1 * w)
    model.scale = float(w[0]), float(w[1])
    return model


def learned_model(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                  text_col: str = "text", most_rows: int = LABELLED_ROWS) -> LineModel:
    """A model from at most ``most_rows`` labelled texts, chosen by a hash of their id. Without labels all score one half."""
    chosen = (labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(most_rows))

    def run(batches):
        for batch in chunks(batches):
            lines = Lines(batch.column(1))
            values = np.concatenate([lines.counts["chars"][:, None], line_features(lines)], axis=1).astype("<f4")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([values[a:b].tobytes() for a, b in zip(lines.firsts, lines.firsts[1:])], pa.binary())],
                names=["label", "lines"])

    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).join(F.broadcast(chosen), "id")
            .select("label", "text").mapInArrow(run, "label int, lines binary").collect())
    if not rows:
        return LineModel(np.zeros(FEATURES), np.zeros((2, 2)), (0.0, 0.0))
    tables = [np.frombuffer(r["lines"], "<f4").reshape(-1, FEATURES + 1) for r in rows]
    flat = np.concatenate(tables).astype(float)
    firsts = np.concatenate([[0], np.cumsum([len(t) for t in tables])])
    return fit(flat[:, 1:], firsts, flat[:, 0], np.array([r["label"] for r in rows]))


def quality_scores(docs: DataFrame, model: LineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score): the probability that a text's label is 1; a null text counts as one empty line."""
    def run(batches):
        for batch in chunks(batches):
            lines = Lines(batch.column(1))
            score = model.scores(line_features(lines), lines.firsts, lines.counts["chars"])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col))
