"""Licence lookup: equal forms match, other texts don't, and the plan has no Python."""

import textwrap
from pathlib import Path

import pytest

import tickframe.llm
from tickframe.llm.licence_texts import BSD_3, BSD_END, MIT, SHORT
from tickframe.llm.licences import find_licences, known_licences, licence_matches


def test_forms(spark, docs):
    texts = [
        "Copyright (c) 2020 Someone\n" + MIT.replace("\n\n", "\n"),  # made-up holder
        "Some text.\nRELEASED under the MIT licence\nMore text.",
        "MIT was mentioned: released under the MIT License, they said.",
        "Licensed under the Apache License, Version 2.0",
        None, "", "\n\n\n", "x" * 200_000, "word\n" * 50_000,
        "First part.\n\n" + MIT.split("\n\n")[0] + "\n\nLast part.",
    ]
    own = spark.createDataFrame([("own", MIT.split("\n\n")[0]), ("zzz", "Released under the MIT Licence!"), (None, None), ("empty", "")], "licence string, text string")
    table = docs([*enumerate(texts), (3, texts[3])]).selectExpr("*", "'x' as digest", "'x' as licence", "'x' as unit")
    got = sorted(tuple(r) for r in find_licences(table, known_licences(spark).union(own)).collect())
    assert got == [(0, "line", 1, "own"), (0, "text", 0, "MIT"), (1, "line", 1, "MIT"), (3, "text", 0, "Apache-2.0"), (3, "text", 0, "Apache-2.0"), (9, "line", 2, "own"), (9, "paragraph", 1, "own")]
    assert find_licences(docs([]), own).collect() == find_licences(table, own.limit(0)).collect() == []


def test_long_licences_and_headings(spark, docs):
    files = Path(tickframe.llm.__file__).parent / "licence_files"
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"]
    texts = [(files / f"{n}.txt").read_text() for n in names]
    texts.append("BSD 3-Clause License\n\nCopyright (c) 2020, Someone\n\n" + BSD_3 + BSD_END)  # made-up holder
    texts.append(texts[0][:texts[0].index("APPENDIX")])
    found = find_licences(docs([*enumerate(texts)]), known_licences(spark)).where("unit = 'text'").collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [*enumerate([*names, "BSD-3-Clause", "Apache-2.0"])]


@pytest.mark.parametrize("holder", ["Copyright (c) 2020 Someone", "Copyright Jane van Made-Up", "© 2021 Someone, all rights reserved"])
def test_texts_wrapped_at_any_width(spark, docs, holder):
    """Wrapped lines that begin with "copyright" belong to the text; made-up holders don't."""
    fill = lambda text, width: "\n\n".join(textwrap.fill(p, width) for p in text.split("\n\n"))
    names, widths = list(SHORT), range(60, 101)
    rows = [(i * 1000 + w, f"{holder}\nAll rights reserved.\n\n{fill(SHORT[n], w)}") for i, n in enumerate(names) for w in widths]
    found = find_licences(docs(rows), known_licences(spark)).where("unit = 'text'").collect()
    assert sorted((r.doc_id, r.licence) for r in found) == sorted((i * 1000 + w, n) for i, n in enumerate(names) for w in widths)


def test_every_notice_of_the_documents(spark, sf_mid):
    found = licence_matches(spark, sf_mid)
    plan = found._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    lines = spark.read.parquet(f"{sf_mid}/documents.parquet").selectExpr("doc_id", "explode(split(text, '\n')) as line").where("line rlike '(?i)licen[sc]e'")
    assert {r.doc_id for r in found.collect()} == {r.doc_id for r in lines.collect()}
