"""Benchmark items in documents: whole copies, paraphrases, clean texts and odd rows."""

import random

from tickframe.llm import contamination
from tickframe.llm.contamination import LEAST_ALONE, LEAST_ANSWER, LEAST_WITH_ANSWER, common_length, drop_contaminated, find_items, item_blocks, words_of

RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(3, 8))) for _ in range(3000)]
COMMON = ["the", "of", "and", "to", "a", "in"]


def prose(n, rng):
    return [rng.choice(COMMON) if rng.random() < 0.4 else rng.choice(WORDS) for _ in range(n)]


def table(docs):
    """Made-up documents around made-up items: 0-19 hold a copy, 20-39 a paraphrase, others nothing."""
    rng = random.Random(6)
    items = [prose(rng.randint(15, 90), rng) for _ in range(20)]
    rows = []
    for i in range(200):
        text = prose(rng.randint(5, 400), rng)
        if i < 40:
            copy = list(items[i % 20])
            if i >= 20:
                for at in range(3, len(copy), 7):
                    copy[at] = "other"
            at = rng.randint(0, len(text))
            text[at:at] = copy
        rows.append((i, ", ".join(text).upper() if i % 2 else " ".join(text)))
    return docs(rows + [(900, None), (901, ""), (902, "!? " * 1000), (0, rows[0][1]), (903, "the " * 100_000)]), [" ".join(i) for i in items]


def test_copies_and_paraphrases_are_found(spark, docs):
    rows, items = table(docs)
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, ""), (0, items[0])], "item_id long, text string")
    found = find_items(rows, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i % 20) for i in range(40)]
    extra = rows.selectExpr("*", "1 as matches")
    kept = drop_contaminated(extra, benchmark)
    assert kept.columns == extra.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(40, 200), 900, 901, 902, 903]


def test_copies_of_long_items_are_found(spark, docs, monkeypatch):
    """Made-up items of several passages' length, each copied whole into two documents."""
    monkeypatch.setattr(contamination, "BLOCK_PARTS", 150, raising=False)
    rng = random.Random(7)
    items = [prose(n, rng) for n in (65, 128, 200, 300, 400, 500, 700, 1000) for _ in range(2)]
    items.append(prose(10_000, rng))  # more parts than a block takes
    rows = []
    for i in range(2 * len(items)):
        text = prose(rng.randint(0, 400), rng)
        at = rng.randint(0, len(text))
        text[at:at] = items[i % len(items)]
        rows.append((i, " ".join(text)))
    rows += [(1000 + i, " ".join(prose(600, rng))) for i in range(100)]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = find_items(docs(rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i % len(items)) for i in range(2 * len(items))]
    assert all(r.item_share == 1 for r in found)


def test_empty_tables(spark, docs):
    rows, items = table(docs)
    assert find_items(rows, spark.createDataFrame([], "item_id long, text string")).collect() == []
    assert find_items(docs([]), spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect() == []


def test_common_length():
    item, words = [1, 2, 3, 2, 5], [2, 9, 3, 3, 2, 1, 5, 5]
    mask = {w: sum(1 << i for i, x in enumerate(item) if x == w) for w in item}
    assert common_length(mask, len(item), words) == 4


def test_paraphrases_are_found_like_by_the_sequence_check(spark, docs):
    """Made-up items with up to 30 % of their content words replaced, against a check of every document."""
    rng = random.Random(8)
    items = [prose(rng.randint(20, 60), rng) for _ in range(200)]
    rows = []
    for i in range(400):
        copy = [rng.choice(WORDS) if w not in COMMON and rng.random() < (0.2, 0.3)[i % 2] else w for w in items[i // 2]]
        text = prose(rng.randint(0, 300), rng)
        at = rng.randint(0, len(text))
        text[at:at] = copy
        rows.append((i, " ".join(text)))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_items(docs(rows), benchmark).collect()}
    block = next(item_blocks(benchmark))
    want = set()
    for doc_id, text in rows:
        item = block.ids.index(doc_id // 2)
        share, answer = block.check(item, [block.words.get(w, 0) for w in words_of(text)])
        if share >= LEAST_ALONE or share >= LEAST_WITH_ANSWER and answer >= LEAST_ANSWER:
            want.add((doc_id, doc_id // 2))
    assert len(want) > 300 and len(want & found) >= 0.95 * len(want)
