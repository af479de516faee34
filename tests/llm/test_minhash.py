"""Near-duplicate classes against a comparison of all pairs of shingle sets."""

import random
import re

import numpy as np
import pytest

from tickframe.llm import minhash
from tickframe.llm.minhash import near_duplicates


def plain_set(text, k=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {" ".join(words[i:i + k]) for i in range(len(words) - k + 1)} or ({" ".join(words)} if words else set())


def plain_classes(rows, percent):
    sets = [plain_set(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return {(d, len(s), least[find(i)], d == least[find(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True))}


def odd_rows():
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(2_000)]
    passage = " ".join(rng.choices(words, k=60))
    texts = [None, "", " \n\t", "One", "one", "one two", "É one two three\x1cfour five", "a b c d e f g", "a b c d e f g h", "long " * 50_000]
    for size in (12, 40, 150, 700):
        for _ in range(6):
            base = rng.choices(words, k=size)
            texts.append(" ".join(base))
            for _ in range(8):  # near copies of all degrees
                copy = list(base)
                for _ in range(rng.randrange(1 + size // 40 * 2)):
                    copy[rng.randrange(size)] = rng.choice(words)
                texts.append(" ".join(copy) + rng.choice(["", "", " end"]))
    texts += [" ".join(rng.choices(words, k=40)) + " " + passage for _ in range(60)]  # share a passage only
    texts += [texts[20]] * 30
    return list(zip(rng.sample(range(5_000), len(texts)), texts, strict=True))


@pytest.mark.parametrize("percent", [80, 85])
def test_equals_comparison_of_all_pairs(docs, percent):
    rows = odd_rows()
    expected = plain_classes(rows, percent)
    assert 100 < len({c for _, _, c, _ in expected}) < len(rows) - 60
    assert {tuple(r) for r in near_duplicates(docs(rows), 5, percent).collect()} == expected


def test_groups_in_blocks(docs, monkeypatch):
    """A chain of near copies, each like the next but not like the first, across many blocks."""
    monkeypatch.setattr(minhash, "BLOCK_MEMBERS", 9)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(words[i:i + 200])) for i in range(60)]
    assert {tuple(r) for r in near_duplicates(docs(rows), 5, 85).collect()} == plain_classes(rows, 85)


def test_counts_of_common_values():
    rng = np.random.default_rng(3)
    members = [np.unique(rng.integers(0, 400, rng.integers(1, 300))).astype(np.uint64) for _ in range(90)]
    expected = [[0 if i == j else len(np.intersect1d(a, b)) for j, b in enumerate(members)] for i, a in enumerate(members)]
    assert (minhash.common_values(members) == expected).all()


def test_empty_table_and_repeated_rows(docs):
    assert near_duplicates(docs([])).collect() == []
    text = "a b c d e f"
    rows = near_duplicates(docs([(2, text), (2, text), (None, text), (5, ""), (None, None)])).collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, [(2, 2, 2, True), (2, 2, 2, True), (None, 2, 2, False), (5, 0, 5, True), (None, 0, None, True)]))
