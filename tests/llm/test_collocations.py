"""Phrase mining against a plain count; the texts are made up for the test."""

import random
import re
from collections import Counter

from occurro.llm import collocations


def plain_collocations(rows, least, most):
    """The same report from dictionaries of word tuples."""
    counts, totals = {}, Counter()
    for _, text, lang in rows:
        f = counts.setdefault(lang or "und", Counter())
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            totals[lang or "und"] += len(words)
            f.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = Counter()
        for p, a in chosen.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    held[p[i:i + n]] = max(held[p[i:i + n]], a)
        found = []
        for p, a in chosen.items():
            if 100 * held[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:most])]
    return sorted(out)


def test_phrases_equal_a_plain_count(spark):
    r = random.Random(3)
    vocabulary = ["New", "york", "city", "éé", "x#1", "of", "the", "and", "a b", "Ünder", "日本"]
    rows = [(None, None, "en"), (1, "", None), (1, "one, two", None), (2, "the " * 400, "en"), (2, "the " * 400, "en"), (5, " \t\n.,", "en")]
    for i in range(300):
        words = r.choices(vocabulary, range(11, 0, -1), k=r.randint(0, 40))
        text = "".join(w + r.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for w in words)
        rows.append((r.choice([None, i, 7]), text + r.choice(["", "new York city"]), r.choice(["en", "en", "de", None])))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").selectExpr("*", "1 AS a", "2 AS score").repartition(5)
    for most in (50, 2000):
        got = sorted(tuple(x) for x in collocations.collocations(docs, least=8, most=most).collect())
        assert got == plain_collocations(rows, 8, most)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_texts_of_the_tables(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = [(x["doc_id"], x["text"], x["lang"]) for x in docs.collect()]
    assert sorted(tuple(x) for x in collocations.collocations(docs, most=2000).collect()) == plain_collocations(rows, 30, 2000)
