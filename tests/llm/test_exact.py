"""Exact duplicates against a plain grouping, with odd rows and colliding digests."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from tickframe.llm import fuse
from tickframe.llm.exact import drop_duplicates, label_duplicates

TEXTS = [None, "", " ", "\t\n", "a b", "a  b", "a\nb", "a b", " a b", "A b", "a b", "é" * 5, "x\x1cy", "long " * 50_000, "long  " * 50_000, *(f"text {i % 37}" for i in range(300))]


def norm(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(norm(t), []).append(i)
    return sorted((i, min(groups[norm(t)]), len(groups[norm(t)]), i == min(groups[norm(t)]), norm(t)) for i, t in rows)


def test_classes_match_plain_grouping(docs):
    rows = [(i * 7 % 1009, t) for i, t in enumerate(TEXTS)]
    got = label_duplicates(docs(rows)).select("doc_id", "duplicate.*").withColumn("sha", F.lower(F.hex("digest"))).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept, r.sha) for r in got) == [
        (*e[:4], hashlib.sha256(e[4].encode()).hexdigest()) for e in expected(rows)]


def test_bytes_decide_when_digests_collide(docs):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    got = label_duplicates(docs(rows), digest=lambda text: F.encode(F.length(text).cast("string"), "utf-8")).select("doc_id", "duplicate.*").collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == [e[:4] for e in expected(rows)]


def test_repeated_rows_leave_one(docs):
    table = docs([(1, "same"), (1, "same"), (2, "same"), (1, "other"), (None, None), (None, "")]).withColumn("digest", F.lit("own")).withColumn("duplicate", F.lit("own"))
    kept = drop_duplicates(table)
    assert kept.columns == table.columns
    assert sorted((str(r.doc_id), norm(r.text), r.digest) for r in kept.collect()) == [("1", "other", "own"), ("1", "same", "own"), ("None", "", "own")]
    assert drop_duplicates(docs([])).collect() == []


def test_fuse_filter():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 10, 100, 5000, 100_000):
        keys = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
        content = fuse.build(keys)
        assert fuse.may_contain(content, keys).all()
        assert fuse.may_contain(content, rng.integers(0, 2**63, 20_000).astype(np.uint64)).mean() < 0.01
    assert len(content) < 1.3 * n
