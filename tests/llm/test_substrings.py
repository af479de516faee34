"""Repeated passages: planted ones are found, clean texts aren't, and odd rows."""

import random

import numpy as np

from tickframe.llm.substrings import LEAST_PASSAGE, cuts, repeated_passages


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvwé", k=rng.randint(2, 9))) for _ in range(n))


def test_planted_passages(docs):
    """Every document from 100 on holds one of five made-up passages at a random place."""
    rng = random.Random(1)
    passages = [prose(rng, 60) for _ in range(5)]
    rows = [(i, prose(rng, 200)) for i in range(100)]
    for i in range(100, 160):
        text = prose(rng, rng.randint(0, 150))
        at = rng.randint(0, len(text))
        rows.append((i, text[:at] + passages[i % 5] + text[at:]))
    table = docs(rows + [(900, None), (901, ""), (None, None), (902, "x" * 100_000)]).selectExpr("*", "1 as digest", "2 as start")
    found = repeated_passages(table).collect()
    assert {r.doc_id for r in found} == set(range(105, 160))
    texts = dict(rows)
    for r in found:
        assert r.first_doc_id == 100 + r.doc_id % 5
        part = texts[r.doc_id].encode()[r.start:r.start + r.size]
        passage = passages[r.doc_id % 5]
        # Letters beside the passage may agree by chance.
        assert passage in part.decode() and r.size < len(passage.encode()) + 10


def test_no_passage_of_the_least_length_is_lost(docs):
    """600 made-up passages, each in two documents, against the places where they were put."""
    rng, rows, planted = random.Random(4), [], {}
    for i in range(600):
        passage = prose(rng, 60)
        while len(passage.encode()) > LEAST_PASSAGE:
            passage = passage[:-1]
        passage = passage.ljust(LEAST_PASSAGE - len(passage.encode()) + len(passage), "z")
        for doc_id in (i, 1000 + i):
            before = prose(rng, rng.randint(0, 60))
            rows.append((doc_id, before + passage + prose(rng, rng.randint(0, 60))))
        planted[doc_id] = len(before.encode())
    found = {r.doc_id: r for r in repeated_passages(docs(rows)).collect()}
    assert found.keys() == planted.keys()
    for doc_id, start in planted.items():
        r = found[doc_id]
        assert r.start <= start and r.start + r.size >= start + LEAST_PASSAGE and r.size < LEAST_PASSAGE + 20


def test_copies_and_repeats_within_a_text(docs):
    rng = random.Random(2)
    text, line = prose(rng, 80), prose(rng, 60)
    found = repeated_passages(docs([(3, text), (1, text), (1, text), (7, line + ". " + prose(rng, 50) + ". " + line)])).collect()
    assert [(r.start, r.size, r.first_doc_id) for r in found if r.doc_id == 3] == [(0, len(text.encode()), 1)]
    assert {r.doc_id for r in found} == {3, 7}
    assert repeated_passages(docs([])).collect() == []


def test_cuts_resist_shifts():
    data = np.random.default_rng(3).integers(97, 122, 20_000).astype(np.uint8)
    moved = {c - 7 for c in cuts(np.r_[np.full(7, 120, np.uint8), data])}
    assert len(moved & set(cuts(data))) > 0.98 * len(moved)
