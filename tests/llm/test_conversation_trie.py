"""The prefix trie against a plain walk over all beginnings; all chat turns are made up for the test."""

import hashlib
import random

from occurro.llm.conversation_trie import prefix_trie


def plain_trie(rows, ids=()):
    """Every node of the trie, from a dictionary of turn tuples."""
    convs = {i: [] for i in ids}
    for c, turn, role, text in sorted((x for x in rows if x[0] is not None),
                                      key=lambda x: (x[0], x[1] is not None, x[1] or 0, x[2] or "", x[3] or "")):
        convs.setdefault(c, []).append((role or "", text or ""))
    members, ends = {}, {}
    for c, turns in sorted(convs.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(str(c))
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children.get(path, [])
        leaves[path] = sum(leaves[x] for x in below) or 1
        saved[path] = sum(saved[x] for x in below) + (len(path[-1][1]) * (len(members[path]) - 1) if path else 0)
    return sorted(((m[0], len(p), members[p[:-1]][0] if p else None, len(m), len(children.get(p, [])), leaves[p], saved[p],
                    hashlib.sha256(",".join(ends.get(p, [])).encode()).hexdigest()) for p, m in members.items()), key=repr)


def found(df):
    return sorted((tuple(x) for x in df.collect()), key=repr)


def test_nodes_equal_a_plain_walk(spark):
    r = random.Random(5)
    rows = [(None, 0, "user", "lost"), (900, None, None, None), (900, None, "user", "é"), (901, 3, "user", "x" * 100_000), (902, 0, "user", "x" * 100_000)]
    for c in range(400):
        n = r.choice([1, 2, 3, 5, 8, 13])
        rows += [(c, t, r.choice([None, "user", "user", "assistant"]), r.choice(["a", "b", "", None, "日本"])) for t in range(n)]
    rows += [(c, t, "user", "same") for c in range(1000, 1300) for t in range(4)] + [(c, t, "user", str(t)) for c in (2000, 2001) for t in range(700 + c % 2)]
    rows += rows[:50]
    r.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").selectExpr("*", "1 AS name", "2 AS depth").repartition(7)
    assert found(prefix_trie(turns)) == plain_trie(rows)
    more = spark.createDataFrame([(5,), (5000,), (5001,), (None,)], "conv_id bigint")
    assert found(prefix_trie(turns, more)) == plain_trie(rows, [5, 5000, 5001])
    assert found(prefix_trie(turns.limit(0))) == [] and found(prefix_trie(turns.limit(0), more)) == plain_trie([], [5, 5000, 5001])
