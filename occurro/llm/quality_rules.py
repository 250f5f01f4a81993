"""Quality rules: fixed limits, then a decision list learned from labelled statistics.

Sequential covering learns one rule at a time: a conjunction of thresholds is
grown on two thirds of the labelled rows, pruned on the rest, and the rows it
covers are set aside. The list becomes one ordered Spark expression, which
names every threshold and runs without Python.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occurro.llm.common import chunks
from occurro.llm.text_stats import Lines

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks"]
# What rules may test: a share of one count in another.
SHARES = {
    "word_length": ("word_chars", "n_words"), "symbols": ("n_symbols", "n_words"), "upper": ("n_upper", "word_chars"),
    "digits": ("n_digits", "word_chars"), "marks": ("n_marks", "n_words"), "repeats": ("n_repeat_words", "n_words"),
    "dup_lines": ("n_dup_lines", "n_lines"), "words_a_line": ("n_words", "n_lines"),
}
# At most so many labelled rows are used for learning; which ones depends on a hash of their id.
LABELLED_ROWS = 20_000

Rule = list[tuple[str, str, float]]


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, counts): the columns of COUNTS for every whole text; null counts as empty."""
    def run(batches):
        for batch in chunks(batches):
            lines = Lines(batch.column(1))
            c = lines.counts
            values = [*(lines.by_text(x) for x in (c["words"], c["chars"], c["symbols"], lines.repeats)),
                      lines.repeated_words(), np.diff(lines.firsts), *(lines.by_text(c[x]) for x in ("upper", "digits", "marks"))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in values)], names=["id", *COUNTS])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(run, f"id {kind}, " + ", ".join(f"{c} bigint" for c in COUNTS)).withColumnRenamed("id", id_col))


def base_failed() -> Column:
    """Texts too short to judge, or mostly repeating themselves."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def share(name: str) -> Column:
    part, whole = SHARES[name]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _covers(rule: Rule, x: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(x.values()))), bool)
    for name, side, limit in rule:
        out &= x[name] > limit if side == ">" else x[name] <= limit
    return out


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray, least_precision: float = 0.8, least_rows: int = 5,
                most_rules: int = 20) -> list[Rule]:
    """Rules that cover bad rows, strongest first. Without bad rows there are none."""
    rules: list[Rule] = []
    left, grow = np.ones(len(bad), bool), np.arange(len(bad)) % 3 > 0
    while len(rules) < most_rules and (bad & left & grow).sum() >= least_rows:
        rule: Rule = []
        covered = left & grow
        while (~bad & covered).any() and len(rule) < 4:
            p, n = (bad & covered).sum(), (~bad & covered).sum()
            best = (1e-9, None)
            for name, values in x.items():
                own = values[covered]
                for limit in np.unique(np.quantile(own, np.linspace(0, 1, 41))):
                    for side, hit in ((">", own > limit), ("<=", own <= limit)):
                        good = (bad[covered] & hit).sum()
                        if good >= least_rows:
                            gain = good * (np.log2(good / hit.sum()) - np.log2(p / (p + n)))
                            best = max(best, (gain, (name, side, float(limit))), key=lambda b: b[0])
            if best[1] is None:
                break
            rule.append(best[1])
            covered &= _covers(rule[-1:], x)
        check = left & ~grow

        def worth(r: Rule) -> float:
            hit = check & _covers(r, x)
            return ((bad & hit).sum() - (~bad & hit).sum()) / max(1, hit.sum())

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule.pop()
        hit = left & _covers(rule, x)
        if not rule or (bad & hit).sum() < least_rows or (bad & hit).sum() < least_precision * hit.sum() \
                or worth(rule) < 2 * least_precision - 1:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for rows that no rule rejects, as one ordered conditional expression."""
    out = F.when(F.lit(False), False)
    for rule in rules:
        test = F.lit(True)
        for name, side, limit in rule:
            test = test & (share(name) > limit if side == ">" else share(name) <= limit)
        out = out.when(test, False)
    return out.otherwise(True)


def learned_rules(counts: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                  most_rows: int = LABELLED_ROWS) -> list[Rule]:
    """The decision list for rows labelled 0, from at most ``most_rows`` labelled rows. No labels, no rules."""
    known = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("label"))
    rows = (counts.where(~base_failed()).join(known, id_col).orderBy(F.xxhash64(id_col), id_col).limit(most_rows)
            .select("label", *(share(s).alias(s) for s in SHARES)).toPandas())
    return learn_rules({s: rows[s].to_numpy(float) for s in SHARES}, rows["label"].to_numpy() == 0) if len(rows) else []


def judged(counts: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds ``base_failed`` and ``kept``."""
    return counts.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & verdict(rules))
