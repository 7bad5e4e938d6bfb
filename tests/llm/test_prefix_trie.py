"""The tree of conversation beginnings against a plain dictionary of all prefixes.  All turns are made up."""

import hashlib
import random

from deskpulse.llm.prefix_trie import trie_report

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def expected_trie(conversations):
    nodes = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    children = {}
    for prefix in nodes:
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)
    totals = {}
    for prefix in sorted(nodes, key=len, reverse=True):
        below = [totals[c] for c in children.get(prefix, [])]
        words = len(prefix[-1][1].split()) if prefix else 0
        totals[prefix] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(nodes[prefix]) - 1) * words)
    rows = []
    for prefix, members in nodes.items():
        ended = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(prefix))
        rows.append((min(members), len(prefix), min(nodes[prefix[:-1]]) if prefix else None, len(members), len(children.get(prefix, [])),
                     *totals[prefix], hashlib.sha256(ended.encode()).hexdigest()))
    return sorted(rows, key=str)


def report(spark, conversations, turnless=()):
    rows = [(c, i, role or None, text or None, "other") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in turnless], "conv_id long") if turnless else None
    return sorted(map(tuple, trie_report(spark.createDataFrame(rows, SCHEMA), ids).collect()), key=str)


def test_tree_equals_all_prefixes(spark):
    rng = random.Random(2)
    turns = [("user", "a b"), ("user", "a  b"), ("", ""), ("assistant", "a b c"), ("user a", "b")]
    conversations = {c: [rng.choice(turns) for _ in range(rng.randrange(1, 7))] for c in range(-20, 150)}
    for c in range(200, 230):
        conversations[c] = conversations[5]
    turnless = [300, 301, 5]
    assert report(spark, conversations, turnless) == expected_trie(conversations | {300: [], 301: []})


def test_long_conversations(spark):
    long = [("user", f"turn {i}") for i in range(120)]
    conversations = {9: long, 3: long, 4: long[:11] + [("user", "end")], 5: [("user", "other")] + long[1:], 6: long[:1]}
    assert report(spark, conversations) == expected_trie(conversations)


def test_odd_tables(spark):
    df = spark.createDataFrame([(1, None, "r", "second"), (1, None, "q", "first"), (1, 0, "q", "third"), (None, 0, "q", "nobody's")],
                               "conv_id long, turn long, role string, text string")
    got = sorted(map(tuple, trie_report(df).collect()), key=lambda r: r[1])
    assert [r[:7] for r in got] == [(1, 0, None, 1, 1, 1, 0), (1, 1, 1, 1, 1, 1, 0), (1, 2, 1, 1, 1, 1, 0), (1, 3, 1, 1, 0, 1, 0)]
    assert trie_report(df.limit(0)).count() == 0
