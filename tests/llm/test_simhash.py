"""SimHash classes against a plain comparison of all pairs."""

import random
import re
import tracemalloc

import numpy as np
import xxhash

from tickframe.llm import simhash
from tickframe.llm.simhash import links_in_slot, masks_by_slot, near_duplicates, near_links, text_fingerprint


def plain_fingerprint(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    grams = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints, bits=4):
    parent = list(range(len(ids)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                parent[root(i)] = root(j)
    least = {}
    for i, d in enumerate(ids):
        least[root(i)] = min(least.get(root(i), d), d)
    return [least[root(i)] for i in range(len(ids))]


def odd_texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    base = [" ".join(rng.choices(words, k=120)) for _ in range(12)]
    texts = [None, "", " \t\n", "One", "one two", "é É one two three\x1cfour five", *base]
    for text in base:  # near copies, made by changing one or two words
        for _ in range(4):
            changed = text.split()
            for _ in range(rng.randint(1, 2)):
                changed[rng.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed))
    return texts + base[:3] * 20 + ["long " * 60_000]


def test_fingerprints_and_components(docs):
    texts = odd_texts()
    ids = random.Random(4).sample(range(1000), len(texts))
    prints = [plain_fingerprint(t) for t in texts]
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(docs(list(zip(ids, texts, strict=True)))).collect()}
    expected = plain_components(ids, prints)
    assert got == {i: (p, c) for i, p, c in zip(ids, prints, expected, strict=True)}
    assert len(set(expected)) < len(set(prints))


def test_links_over_long_chains(spark):
    """A chain of fingerprints, each 4 bits from the next, is one class; 5 bits apart aren't linked."""
    chain = [0]
    for i in range(15):
        chain.append(chain[-1] ^ (0b1111 << 4 * i))
    apart = [0xAAAA_AAAA_0000_FFFF, 0xAAAA_AAAA_0000_FFFF ^ 0b11111]
    signed = [p - 2**64 if p >= 2**63 else p for p in chain + apart]
    links = near_links(spark.createDataFrame([(p,) for p in signed], "fp long"), 4).collect()
    pairs = {frozenset((r.a % 2**64, r.b % 2**64)) for r in links}
    assert {frozenset(x) for x in zip(chain, chain[1:], strict=False)} <= pairs
    assert frozenset(apart) not in pairs


def test_long_text_in_blocks():
    text = " ".join(str(i * 7919 % 1000) for i in range(150_000))
    assert text_fingerprint(text, 4) == plain_fingerprint(text)


def test_empty_table_and_repeated_rows(docs):
    assert near_duplicates(docs([])).collect() == []
    rows = near_duplicates(docs([(2, "a b c d e"), (2, "a b c d e"), (None, "a b c d e"), (1, None), (5, "")])).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in rows) == [("1", 1), ("2", 2), ("2", 2), ("5", 1), ("None", 2)]


def test_fingerprints_travel_to_few_slots():
    """The variants of a fingerprint lie in few slots, however many slots there are."""
    for slots in (64, 4096, 2**16):
        _, masks = masks_by_slot(slots, 2)
        assert sum(map(len, masks.values())) == 1 + 64 + 64 * 63 // 2
        assert len(masks) <= 137


def test_links_of_crowded_slots(monkeypatch):
    """Slots expanded in many blocks give all links, and take no more memory for more fingerprints."""
    monkeypatch.setattr(simhash, "BLOCK_VARIANTS", 2000)
    rng = np.random.default_rng(5)
    prints = np.unique(rng.integers(0, 2**64, 40, dtype=np.uint64)[:, None] ^ (np.uint64(1) << rng.integers(0, 64, (40, 12), dtype=np.uint64)))
    links = np.concatenate([links_in_slot(prints, slot, 64, 4) for slot in range(64)])
    assert (np.bitwise_count(links[:, 0] ^ links[:, 1]) <= 4).all()
    parent = {int(p): int(p) for p in prints}
    for a, b in links.tolist():
        old, new = parent[a], parent[b]
        parent = {p: new if root == old else root for p, root in parent.items()}
    least = {root: min(p for p in parent if parent[p] == root) for root in set(parent.values())}
    assert [least[parent[p]] for p in prints.tolist()] == plain_components(prints.tolist(), prints.tolist())


def test_memory_of_a_slot_is_bounded():
    peaks = []
    for n in (200_000, 800_000):
        prints = np.random.default_rng(6).integers(0, 2**64, n, dtype=np.uint64)
        tracemalloc.start()
        links_in_slot(prints, 0, 64, 4)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0] < 400e6
