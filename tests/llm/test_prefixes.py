"""The conversation trie against one built in plain Python, on small conversations made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

from lakeprep.llm.prefixes import conversation_trie, digest_of_lists
from lakeprep.llm.queries import shared_openings

SCHEMA = "conv_id long, turn int, role string, text string, depth string, path string"


def expected(rows, also=()):
    """{(least member, depth): (parent, n_convs, n_children, n_leaves, saved_words, conversations that end there)}"""
    turns = defaultdict(list, {c: [] for c in also})
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(own)] for c, own in turns.items()}
    members, children = defaultdict(list), defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^ \t-\r]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = (len(members[path]) - 1) * words + sum(saved[c] for c in children[path])
        if path:
            children[path[:-1]].append(path)
    return {(min(own), len(path)): (min(members[path[:-1]]) if path else None, len(own), len(children[path]), leaves[path], saved[path],
                                    sorted(c for c in own if len(paths[c]) == len(path))) for path, own in members.items()}


def check(spark, rows, also=()):
    turns = spark.createDataFrame(rows, SCHEMA)
    found = shared_openings(turns, spark.createDataFrame([(c,) for c in also], "conv_id long")).collect()
    want = expected(rows, also)
    assert len(found) == len(want)
    for r in found:
        parent, *counts, ends = want[r["conv_id"], r["depth"]]
        assert (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"]) == (parent, *counts)
        assert r["ends_sha256"] == hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()


def test_shared_openings_with_many_copies(spark):
    rng = random.Random(4)
    rows = []
    for conv in range(900):
        # A third of all conversations are copies; the others branch at every turn.
        texts = ["hello there", "one two", "three"] if conv % 3 == 0 else [rng.choice(["hello there", "a b c", "", "d"]) for _ in range(rng.randint(1, 7))]
        rows += [(conv, i, "user" if i % 2 == 0 else "assistant", t, "x", "y") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    check(spark, rows)


def test_long_conversations_and_odd_rows(spark):
    long = [(c, i, "user", f"turn {i}" if i < 250 + c else "other", "x", "y") for c in (1, 2, 3) for i in range(300)]
    odd = [(4, None, None, None, None, None), (4, 1, "user", "b", None, None), (4, 1, "user", "a", None, None), (5, 1, "user", "a", None, None),
           (5, 1, "user", "a", None, None), (None, 1, "user", "a", None, None), (6, 0, "ab", "c", None, None), (7, 0, "a", "bc", None, None),
           (-8, 0, "user", "w " * 100_000, None, None)]
    check(spark, long + odd, also=[1, 9, 10])


def test_without_conversations_there_are_no_nodes(spark):
    nodes, ends = conversation_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0 and ends.count() == 0


def test_lists_are_digested_in_order(spark):
    rows = spark.createDataFrame([("a", 10), ("b", 3), ("a", -2), ("a", 9)], "name string, number long")
    found = {r["name"]: r["sha256"] for r in digest_of_lists(rows, "name", "number").collect()}
    assert found == {"a": hashlib.sha256(b"-2,9,10").hexdigest(), "b": hashlib.sha256(b"3").hexdigest()}
