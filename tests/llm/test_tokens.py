"""Token ids and counts against the tokenizers library."""

import math
import os
import random

from tokenizers import Tokenizer, models, pre_tokenizers

from tickframe.llm import token_counts as unigram
from tickframe.llm.bpe import bpe_round_trip, decode, encode_documents, read_vocabulary
from tickframe.llm.token_counts import count_tokens, read_pieces, token_counts

LETTERS = "abte  \n\t'sé1.漢字😀▁<|endoftext|>\x00́"


def odd_texts():
    rng = random.Random(1)
    made = ["".join(rng.choices(LETTERS, k=rng.randint(0, 80))) for _ in range(2000)]
    return [None, "", " ", "  ", "<|endoftext|>", "a<|endoftext|> b", "the" * 20_000, "It's  the\r\n end. ", " lead", *made]


def test_ids_and_round_trip(spark, docs):
    texts = odd_texts()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = encode_documents(docs(list(enumerate(texts))))
    got = {r.doc_id: (r.ids, r.text) for r in ids.select("*", decode(spark, "ids", read_vocabulary()).alias("text")).collect()}
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (expected, tokenizer.decode(expected, skip_special_tokens=False)), repr(text)[:200]


def test_counts(spark, docs, sf_small):
    pieces = list(read_pieces())
    tokenizer = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    texts = odd_texts() + [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs(list(enumerate(texts)))).collect()}
    wrong = [(t, got[i]) for i, t in enumerate(texts) if got[i] != len(tokenizer.encode(t or "", add_special_tokens=False).ids)]
    assert not wrong, (len(wrong), wrong[0])


def test_queries_cover_every_document(spark, docs, sf_small):
    n = spark.read.parquet(f"{sf_small}/documents.parquet").count()
    rows = bpe_round_trip(spark, sf_small).collect()
    assert len(rows) == n == token_counts(spark, sf_small).count()
    assert count_tokens(docs([])).collect() == encode_documents(docs([])).collect() == []


def test_probabilities_of_a_unigram_model_count(monkeypatch):
    class Model:  # made up: a file's scores are its own unless they only rank its pieces
        scores = [0.0, -1.5, -2.25]
        get_piece_size = lambda self: 3
        id_to_piece = lambda self, i: "abc"[i]
        get_score = lambda self, i: self.scores[i]

    monkeypatch.setattr(unigram.sentencepiece, "SentencePieceProcessor", lambda model_file: Model())
    assert read_pieces("own") == (("a", 0.0), ("b", -1.5), ("c", -2.25))
    Model.scores = [0.0, -1.0, -2.0]
    ranked = [math.exp(s) for _, s in read_pieces("own")]
    assert math.isclose(sum(ranked), 1) and ranked == sorted(ranked, reverse=True)
