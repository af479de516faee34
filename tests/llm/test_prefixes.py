"""The tree of beginnings against one built from all beginnings of all conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from tickframe.llm.prefixes import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int, weight string"


def plain_tree(rows, every=()):
    talks = {c: [] for c in every}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            talks.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in talks.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = sum(saved[n] for n in below) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
    ends = lambda n: hashlib.sha256(",".join(str(c) for c in sorted(members[n]) if talks[c] == n).encode()).hexdigest()
    return {(min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]), leaves[n], saved[n], ends(n)) for n in members}


def tree(spark, rows, every=None):
    turns = spark.createDataFrame([(*r, 9, "own") for r in rows], SCHEMA)
    found = prefix_tree(turns, None if every is None else spark.createDataFrame([(c,) for c in every], "conv_id long"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def made_up_talks():
    """Made-up chat turns: few different ones, so that many conversations begin alike."""
    rng = random.Random(8)
    rows = []
    for c in range(120):
        rows += [(c, t, rng.choice(["user", "assistant"][:1 + t % 2]), rng.choice(["hi", "héllo", ""])) for t in range(rng.randrange(1, 6))]
    rows += [(200 + c, t, "user", "same") for c in range(60) for t in range(4)]  # copies
    rows += [(300, t, "user", str(t)) for t in range(2_000)]  # a long one
    rows += [(400, None, None, None), (400, None, "user", None), (400, 1, "user", "x"), (400, 1, "user", "x"), (400, 1, "a", "y"), (None, 1, "user", "lost")]
    rng.shuffle(rows)
    return rows


def test_equals_plain_tree(spark):
    assert tree(spark, made_up_talks()) == plain_tree(made_up_talks())


def test_conversations_without_turns(spark):
    rows = [(3, 1, "user", "a"), (4, 1, "user", "a"), (4, 2, "user", "b")]
    assert tree(spark, rows, [1, 2, 2, 3, 4]) == plain_tree(rows, [1, 2, 3, 4])


@pytest.mark.parametrize("every", [None, [], [5, 12]])
def test_no_turns(spark, every):
    assert tree(spark, [], every) == (plain_tree([], every) if every else set())
