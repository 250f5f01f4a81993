"""Quality, toxicity, tokens, packing and licences on small texts made up for the tests."""

import base64
import math
import os
import pickle
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from occurro.llm import byte_bpe, license_scan, packing, quality_crf, quality_rules, toxicity
from occurro.llm.tokens import SPLIT_PATTERN

ODD = [None, "", " ", "a  b\n c", " x  y\t", "\n\n hi there  ", "日本語 ñandú 123's <|endoftext|>", "ab" * 3000 + " " * 70, "same", "same"]


@pytest.fixture(scope="module")
def corpus():
    """Plain texts labelled 1, shouting ones labelled 0; toxic ones hold an invented slur with changing endings."""
    r = random.Random(2)
    word = lambda: "".join(r.choice("aeioulmnrst") for _ in range(r.randint(2, 8)))
    rows = []
    for i in range(400):
        quality, toxic = i % 4 > 0, i % 5 == 0
        lines = [[word() for _ in range(r.randint(8, 20))] for _ in range(r.randint(2, 6))]
        if toxic:
            lines[-1][3] = "grubbo" + r.choice(["", "s", "la", "nten"])
        text = "\n".join(" ".join(x) for x in lines)
        rows.append((i, text if quality else re.sub(r"\b(\w+)", lambda m: m[1].upper() + "#!!", text), int(quality), int(toxic)))
    return rows


def test_tokens_are_those_of_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, byte_bpe.read_ranks(path).splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id bigint, text string").withColumn("ids", F.lit(1))
    got = {r["doc_id"]: r for r in byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()}
    for i, text in enumerate(ODD):
        assert got[i]["ids"] == plain.encode_ordinary(text or "") and got[i]["decoded"] == (text or "").encode()


def test_tokens_near_an_edit():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoder = byte_bpe._encoder(byte_bpe.read_ranks(path))[0]
    text = b"thequickbrownfoxjumpsoverthelazydog" * 9
    last = encoder.extend(text, [])
    for start, end, new in [(0, 0, b"zz"), (100, 130, b""), (200, 201, b"QQ"), (300, 315, b"end")]:
        changed, entries = encoder.replaced(text, last, start, end, new)
        assert entries == encoder.extend(changed, []) and b"".join(encoder.bytes[t] for t in encoder.tokens(changed, entries)) == changed


def test_short_pieces_need_few_prefixes():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoder = byte_bpe._encoder(byte_bpe.read_ranks(path))[0]
    plain = tiktoken.Encoding("plain", pat_str="(?s).+", mergeable_ranks=encoder.ranks, special_tokens={})
    r, worked_out, size = random.Random(5), 0, 0
    for _ in range(3_000):
        piece = "".join(r.choice(["ción", "en", "th", "ing", "ñ", "ue", "sch", "a", "\u4e2d", "ou", "x"]) for _ in range(r.randint(1, 30)))
        encoder.heads.clear()
        assert encoder.encode(piece.encode()) == plain.encode_ordinary(piece)
        if len(piece.encode()) <= byte_bpe.SHORT_BYTES:
            worked_out, size = worked_out + len(encoder.heads), size + len(piece.encode())
    assert worked_out < size / 2


def test_packing_places_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD * 6)] + [(None, "x"), (3, "y")], "doc_id bigint, text string")
    pieces = packing.token_pieces(docs, path, capacity=64).cache()
    rows = packing.pack(pieces, capacity=64, unit=4).collect()
    assert len(rows) == pieces.count() and sum(r["length"] for r in rows) == sum(r["length"] for r in pieces.collect())
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0) and len(r["ids"]) == 4 * r["length"]
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 64
    assert packing.pack(packing.token_pieces(docs.limit(0), path)).count() == 0


def test_patterns_waste_little():
    r = np.random.default_rng(1)
    sizes = np.clip(r.lognormal(3, 0.8, 20_000), 1, 128).astype(int)
    demand = dict(zip(*[x.tolist() for x in np.unique(sizes, return_counts=True)]))
    plan = packing.cutting_patterns(demand, 128)
    held = {}
    for times, pattern in plan:
        assert sum(s * n for s, n in pattern.items()) <= 128
        for s, n in pattern.items():
            held[s] = held.get(s, 0) + times * n
    assert held == demand and sum(t for t, _ in plan) <= 1.01 * sizes.sum() / 128 + 1


def test_quality_rules_and_line_model(spark, corpus):
    docs = spark.createDataFrame([(i, t) for i, t, *_ in corpus] + [(900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q, _ in corpus if i % 5] + [(900, None)], "doc_id bigint, quality int")
    truth = {i: bool(q) for i, _, q, _ in corpus}
    counts = quality_rules.text_counts(docs).cache()
    rules = quality_rules.learned_rules(counts, labels)
    judged = {r["doc_id"]: r for r in quality_rules.judged(counts, rules).collect()}
    assert rules and all(judged[i]["kept"] == good for i, good in truth.items() if not judged[i]["base_failed"])
    assert judged[900]["n_words"] == 0 and not judged[901]["kept"]
    model = quality_crf.learned_model(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in quality_crf.quality_scores(docs, model).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == truth[i] for i in truth if i % 5 == 0]) > 0.95
    none = quality_crf.learned_model(docs, labels.limit(0))
    assert {r["score"] for r in quality_crf.quality_scores(docs, none).collect()} == {0.5}


def test_toxicity_of_held_out_texts(spark, corpus):
    docs = spark.createDataFrame([(i, t) for i, t, *_ in corpus] + [(900, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, t) for i, *_, t in corpus if i % 3], "doc_id bigint, toxic int")
    index = toxicity.learned_index(docs, labels)
    scores = {r["doc_id"]: r for r in toxicity.toxicity_scores(docs, index).collect()}
    assert np.mean([(scores[i]["score"] >= 0.5) == t for i, *_, t in corpus if i % 3 == 0]) > 0.95
    assert scores[900]["score"] < 0.5 and scores[0]["examples"]


def test_nearest_examples_are_those_of_a_plain_cosine(spark, corpus):
    docs = spark.createDataFrame([(i, t) for i, t, *_ in corpus], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, t) for i, *_, t in corpus if i % 3], "doc_id bigint, toxic int")
    index = toxicity.learned_index(docs, labels)

    def counted(text):
        words = re.findall(r"\w+", text.lower())
        return Counter(words + [w[:n] + "*" for w in words for n in toxicity.BEGINNINGS if len(w) >= n])

    def vector(text):
        counts = {t: n for t, n in counted(text).items() if t in scale}
        weights = {t: (1 + math.log(n)) * scale[t] for t, n in counts.items()}
        length = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / length for t, w in weights.items()}

    # The same weights, worked out term by term.
    examples = [(i, counted(t), y) for i, t, _, y in corpus if i % 3]
    everywhere = Counter(t for _, text, *_ in corpus for t in counted(text))
    ones, total, scale = sum(y for *_, y in examples), len(examples), {}
    for term in {t for _, counts, _ in examples for t in counts}:
        has = [term in counts for _, counts, _ in examples]
        link = abs(np.corrcoef(has, [y for *_, y in examples])[0, 1]) if 0 < sum(has) < total else 0
        scale[term] = math.log(1 + len(corpus) / (1 + everywhere[term])) * (link + 1 / total)
    assert len(scale) == len(index.scale) and 0 < ones < total
    vectors = {i: vector(t) for i, t, *_ in corpus}
    texts = [(i, t) for i, t, *_ in corpus if i % 3 == 0]
    for (i, _), (score, found) in zip(texts, index.scores([t.encode() for _, t in texts])):
        cosines = {j: sum(w * vectors[j].get(t, 0) for t, w in vectors[i].items()) for j, *_ in examples}
        nearest = sorted(cosines.values(), reverse=True)[:toxicity.NEIGHBOURS]
        assert np.allclose([cosines[j] for j in found], nearest, atol=1e-4)


def test_lists_are_laid_out_only_where_texts_are_scored(spark, corpus):
    docs = spark.createDataFrame([(i, t) for i, t, *_ in corpus], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, t) for i, *_, t in corpus], "doc_id bigint, toxic int")
    learned = toxicity.learned_index(docs, labels)
    assert toxicity.toxicity_scores(docs, learned).count() == len(corpus)
    assert not hasattr(learned, "blocks") and "index" not in vars(learned)


def test_laid_out_lists_take_room_for_their_weights_only():
    terms, examples = 2_000, 640
    example, term = map(np.ravel, np.meshgrid(np.arange(examples), np.arange(terms), indexing="ij"))
    at = np.flatnonzero((example + term) % 20 == 0)  # every term is in one of 20 examples, which makes its list long
    learned = toxicity.LearnedExamples(np.arange(terms, dtype=np.uint64), np.ones(terms), np.arange(examples), np.arange(examples) % 2.0,
                                       example[at], term[at], np.ones(len(at), int))
    index = pickle.loads(pickle.dumps(learned))  # as a task receives it
    assert len(index.tops) == terms and not hasattr(index, "entries")
    assert sum(x.nbytes for block in index.blocks for x in block) == 8 * len(at)


def test_toxicity_without_rows_labels_or_terms(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (1, "so it is"), (2, "?!"), (None, "x " * 1_500_000)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id bigint, toxic int")
    for some_docs, some_labels in [(docs, labels), (docs, labels.limit(0)), (docs.limit(0), labels)]:
        index = toxicity.learned_index(some_docs, some_labels)
        assert [r["score"] for r in toxicity.toxicity_scores(docs, index).collect()] == [0] * 5


def test_licences_of_a_tree(spark):
    files = [("a/LICENSE", license_scan.TEMPLATES[3][1]), ("a/b/x.py", "print(1)"), ("a/b/c/LICENSE.txt", "Licensed under the Apache License, Version 2.0."),
             ("a/b/c/y.py", None), ("a/z.py", "x\n# This work is licensed under the GNU General Public License, version 3.\n"),
             ("q/none.py", ""), (None, "x"), ("a/b/x.py", "print(1)")]
    got = {r["path"]: (r["licence"], r["found_in"]) for r in license_scan.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/x.py": ("MIT", "a/LICENSE"), "a/b/c/LICENSE.txt": ("Apache-2.0", "a/b/c/LICENSE.txt"),
                   "a/b/c/y.py": ("Apache-2.0", "a/b/c/LICENSE.txt"), "a/z.py": ("GPL-3.0", "a/z.py"), "q/none.py": (None, None), None: (None, None)}


def test_every_template_is_its_own_licence(spark):
    files = [(f"{i}/LICENSE", text) for i, (_, text) in enumerate(license_scan.TEMPLATES)]
    got = {r["path"]: r["licence"] for r in license_scan.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {f"{i}/LICENSE": name for i, (name, _) in enumerate(license_scan.TEMPLATES)}


def test_licence_texts_that_mention_other_licences(spark):
    # Headings as published, over a shortened text made up for the test.
    heads = {"GPL-1.0": "GNU GENERAL PUBLIC LICENSE\n  Version 1, February 1989", "GPL-2.0": "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991",
             "GPL-3.0": "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007", "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE\n Version 2, June 1991",
             "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999", "MPL-1.1": "MOZILLA PUBLIC LICENSE\n  Version 1.1",
             "MPL-2.0": "Mozilla Public License Version 2.0\n=====", "Apache-2.0": "Apache License\n  Version 2.0, January 2004",
             "CC0-1.0": "Creative Commons Legal Code\n\nCC0 1.0 Universal"}
    body = "\n\n Some terms.\n\nUse the GNU Lesser General Public License, version 3\nLicensed under the AGPL v3\nReleased under the MIT License\n"
    files = [(f"{name}/COPYING", f"\n   {head}{body}") for name, head in heads.items()]
    got = {r["path"]: r["licence"] for r in license_scan.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {f"{name}/COPYING": name for name in heads}


@pytest.mark.parametrize("table", ["sf0.001", "sf0.1"])
def test_licence_lines_of_the_tables(spark, data_root, table):
    known = {"This work is licensed under the GNU General Public License, version 3.": "GPL-3.0", "Released under the MIT License.": "MIT",
             "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under the Apache License, Version 2.0.": "Apache-2.0"}
    docs = spark.read.parquet(f"{data_root}/{table}/documents.parquet").select(F.col("doc_id").cast("string").alias("path"), "text")
    want = {r["path"]: {known[x] for x in r["text"].split("\n") if re.search(license_scan.NOTICE, x)}
            for r in docs.where(F.col("text").rlike(license_scan.NOTICE)).collect()}
    got = {r["path"]: r["licence"] for r in license_scan.scan_licences(docs).where("licence IS NOT NULL").collect()}
    assert want and got.keys() == want.keys() and all(got[path] in names for path, names in want.items())


@pytest.mark.parametrize("files", [100, 50_000])
def test_notices_with_common_words_in_tables_of_any_size(spark, files):
    # Other files hold the common words of the notice, and some its licence.
    other = F.when(F.col("id") % 50 == 0, "Released under the MIT License").otherwise("this project is made of many parts")
    docs = spark.range(files).select(F.concat("id", F.lit(".txt")).alias("path"), other.alias("text"))
    notice = spark.createDataFrame([("x.py", "This project is released under the MIT License")], "path string, text string")
    got = license_scan.scan_licences(docs.union(notice)).where("path = 'x.py'").first()
    assert got["licence"] == "MIT" and got["score"] > 0.9
