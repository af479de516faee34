"""Personal data against the plain patterns, and words that disclose it. All data is made up."""

import random
import re

from pyspark.sql import functions as F

from tickframe.llm.private import entities, find_private, luhn, near_words, sanitise

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")), "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                out.append((kind, m.start(), m.end()))
    return out


def test_entities_match_plain_patterns():
    rng = random.Random(1)
    pieces = ["a", "é", "@", ".", "-", " ", "+", "1", "25", "256", "007", "(", ")", "x@y.zz", "1.2.3.4", "+1 (555) 010-9999", "4111 1111 1111 1111", "4111111111111111", "\n"]
    for _ in range(30_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert [e[:3] for e in entities(text)] == plain(text), repr(text)
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    for long in ("9" * 300_000, "a" * 300_000 + "@", "1." * 100_000, "+1" + "(" * 200_000):
        entities(long)


def test_disclosing_words_and_odd_rows(docs):
    rows = [(i, f"Please ask Zebulon about number {i} or write to zeb@made.example for more words of text") for i in range(5)]
    rows += [(10 + i, f"Please ask about number {i} or write more words of text to me for it") for i in range(200)]
    table = docs(rows + [(900, None), (901, ""), (0, rows[0][1]), (None, "call +1 555 010 9999")]).selectExpr("*", "1 as row", "2 as spans")
    found = find_private(table).collect()
    assert len(found) == 209
    texts = dict(rows)
    for r in found:
        named = [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] if r.doc_id in texts else r.spans
        assert named == ([("email", "zeb@made.example"), ("term", "Zebulon")] if r.doc_id is not None and r.doc_id < 5 else named if r.doc_id is None else []), named
    clean = find_private(docs(rows)).join(docs(rows), "doc_id").where("doc_id = 1").select(sanitise("text", F.col("spans")).alias("text")).first().text
    assert clean == "Please ask  about number 1 or write to [email] for more words of text"
    assert find_private(docs([])).collect() == []


def test_words_that_disclose_a_kind_of_entity(docs):
    """Made-up addresses that stand in one document each, all near the same word."""
    rows = [(i, f"Send it to mailbox user{i}@made.example today") for i in range(5)]
    rows += [(10 + i, "Send it to me today") for i in range(200)]
    found = {r.doc_id: r.spans for r in find_private(docs(rows)).collect()}
    assert all([(s.kind, rows[i][1][s.start:s.end]) for s in found[i]] == [("email", f"user{i}@made.example"), ("term", "mailbox")] for i in range(5))
    assert not any(found[10 + i] for i in range(200))


def test_disclosing_words_far_from_the_entity(docs):
    """A made-up name is marked further on in the text too, and where the address isn't named."""
    far = "and so on " * 10
    rows = [(i, f"Ask Zebulon at zeb@made.example {far} said Zebulon") for i in range(20)]
    rows += [(50, "Nobody saw Zebulon and so on"), *((100 + i, f"Ask at said {far}") for i in range(400))]
    found = {r.doc_id: [rows_text[s.start:s.end] for s in r.spans if s.kind == "term"] for r in find_private(docs(rows)).collect() for rows_text in [dict(rows)[r.doc_id]]}
    assert all(found[i] == ["Zebulon", "Zebulon"] for i in range(20)) and found[50] == ["Zebulon"]
    assert not any(found[100 + i] for i in range(400))


def test_words_near_many_entities_lie_outside_all_of_them():
    # Made-up addresses, so many that comparing each word with each of them would take minutes.
    text = "call " + " ".join(f"u{i}@a.com or +1 555 0100 {i:04d} x" for i in range(20_000))
    found = entities(text)
    near = near_words(text, found)
    assert {n["term"] for n in near} == {"call", "or", "x"}
