"""Byte-level BPE: encoding texts to token ids and decoding ids to texts.

A text is cut into units at white space, units into words by the vocabulary's
split pattern, and words into tokens by merges. Short words are merged side by
side: each row of an array holds the parts of one word, a second array holds
the rank of every adjacent pair, and each step finds the smallest rank of each
row, deletes that boundary and looks up the ranks of the two neighbours. Words
over ``SHORT_WORD`` bytes keep their pairs in a heap, which stays fast for
texts without spaces.

Null texts count as empty and give no tokens. Strings of special tokens in a
text become those tokens, as the ``tokenizers`` library has it by default.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
import os
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tickframe.llm.shared import documents, list_array, text_list

SHORT_WORD = 64
CACHED_UNITS = 800_000
NO_MERGE = np.iinfo(np.int32).max

#: The published split pattern of this kind of vocabulary.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Unicode white space.
SPACE = "\t-\r \x85\xa0  -     　"
UNITS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves, the others for the letters
    from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE tokenizer file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        ids, merges = spec["model"]["vocab"], spec["model"]["merges"]
        letters = byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.size = 1 + max([*ids.values(), *special.values()])
        self.token_bytes = [b""] * self.size
        for token, i in ids.items():
            self.token_bytes[i] = token.encode() if token in special else bytes(byte_of[c] for c in token)
        for token, i in special.items():
            self.token_bytes[i] = token.encode()
        self.first_ids = np.array([ids[c] for c in letters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.units: dict[str, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of token ids; NO_MERGE where the pair doesn't merge."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.ranks[at], NO_MERGE)

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """Token ids (int32 bytes) of words of like length, merged side by side.

        Arrays hold one row for each position and one column for each word, so
        every step runs over whole rows.
        """
        width, n = max(map(len, words)), len(words)
        sizes = np.array([len(w) for w in words])
        parts = np.full((n, width + 1), -1, np.int64)
        parts[:, :width][np.arange(width) < sizes[:, None]] = self.first_ids[np.frombuffer(b"".join(words), np.uint8)]
        parts = np.ascontiguousarray(parts.T)
        ranks = self.rank(parts[:-1], parts[1:])
        done, words_at = parts.copy(), np.arange(n)
        while True:
            least, best = ranks[0].copy(), np.zeros(len(words_at), np.int64)
            for i in range(1, width):
                best[ranks[i] < least] = i
                np.minimum(least, ranks[i], out=least)
            going = least < NO_MERGE
            if not going.all():
                done[:, words_at[~going]] = parts[:, ~going]
                words_at, parts, ranks, best, least = words_at[going], parts[:, going], ranks[:, going], best[going], least[going]
                if not len(words_at):
                    break
            each = np.arange(len(words_at))
            parts[best, each] = self.merged[least]
            for i in range(1, width):
                after = best < i
                np.copyto(parts[i], parts[i + 1], where=after)
                if i < width - 1:
                    np.copyto(ranks[i], ranks[i + 1], where=after)
            left, middle, right = np.maximum(best - 1, 0), parts[best, each], parts[best + 1, each]
            ranks[best, each] = self.rank(middle, right)
            ranks[left, each] = np.where(best > 0, self.rank(parts[left, each], middle), ranks[left, each])
        done = done.T
        flat = done[done >= 0].astype(np.int32).tobytes()
        ends = [0, *(4 * np.cumsum((done >= 0).sum(1))).tolist()]
        return [flat[a:b] for a, b in itertools.pairwise(ends)]

    def merge_long(self, word: bytes) -> bytes:
        """Token ids (int32 bytes) of one word, by a heap of pairs."""
        ids = self.first_ids[np.frombuffer(word, np.uint8)]
        first = self.rank(ids[:-1], ids[1:])
        parts, ends = ids.tolist(), len(ids)
        after, before = [*range(1, ends + 1)], [*range(-1, ends - 1)]
        heap = [(int(first[i]), i, parts[i], parts[i + 1]) for i in np.flatnonzero(first < NO_MERGE).tolist()]
        heapq.heapify(heap)
        pair_rank = self.pair_rank
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= ends or parts[j] != right:
                continue
            parts[i], parts[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[i] < ends:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < ends and (r := pair_rank.get(parts[a] * self.size + parts[b])) is not None:
                    heapq.heappush(heap, (r, a, parts[a], parts[b]))
        return np.array([p for p in parts if p >= 0], np.int32).tobytes()

    @functools.cached_property
    def pair_rank(self) -> dict[int, int]:
        return dict(zip(self.keys.tolist(), self.ranks.tolist(), strict=True))

    def learn_units(self, units: set[str]) -> None:
        """Encodes new units and remembers them."""
        split = regex.compile(WORDS).findall
        order, words, counts = list(units), [], []
        for unit in order:
            words += (found := split(unit))
            counts.append(len(found))
        by_width: dict[int, list[str]] = {}
        ids: dict[str, bytes] = {}
        for word in set(words):
            by_width.setdefault(-(-len(word.encode()) // 4), []).append(word)
        for width, alike in by_width.items():
            for start in range(0, len(alike), 50_000):
                block = alike[start:start + 50_000]
                plain = [w.encode() for w in block]
                merged = self.merge_short(plain) if 4 * width <= SHORT_WORD else map(self.merge_long, plain)
                ids.update(zip(block, merged, strict=True))
        tokens = map(ids.__getitem__, words)
        self.units.update((u, b"".join(itertools.islice(tokens, n))) for u, n in zip(order, counts, strict=True))

    def encode_plain(self, texts: list[str]) -> list[bytes]:
        """Token ids (int32 bytes) of texts without special tokens."""
        out, start = [], 0
        while start < len(texts):
            cut, size = [], 0
            while start < len(texts) and (not cut or size < 2_000_000):
                cut.append(UNITS.findall(texts[start]))
                size += len(texts[start])
                start += 1
            needed = set(itertools.chain.from_iterable(cut))
            new = needed.difference(self.units)
            if len(self.units) + len(new) > CACHED_UNITS:  # what this block doesn't use goes
                self.units = {u: self.units[u] for u in needed.difference(new)}
            self.learn_units(new)
            known = self.units
            out += [b"".join([known[u] for u in units]) for units in cut]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.special_pattern:
            return self.encode_plain(texts)
        special = {t: np.int32(i).tobytes() for t, i in self.special.items()}
        pieces = [self.special_pattern.split(t) for t in texts]
        plain = iter(self.encode_plain([p for row in pieces for p in row[::2]]))
        return [b"".join(next(plain) if k % 2 == 0 else special[p] for k, p in enumerate(row)) for row in pieces]

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids; broken UTF-8 gives replacement characters, unknown ids nothing."""
        known = ids[(ids >= 0) & (ids < self.size)]
        return b"".join(map(self.token_bytes.__getitem__, known.tolist())).decode("utf-8", "replace")


@functools.lru_cache(2)
def vocabulary(content: str) -> Vocabulary:
    """One vocabulary for each file content and Python process."""
    return Vocabulary(content)


def read_vocabulary(path: str | None = None) -> str:
    """Content of a tokenizer file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode(spark: SparkSession, text: str | Column, content: str) -> Column:
    """Column of token ids (array of int) of a text column."""
    shared = spark.sparkContext.broadcast(content)  # a vocabulary file: a few MB, whatever the corpus

    @arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        rows = vocabulary(shared.value).encode(text_list(texts))
        values = pa.array(np.frombuffer(b"".join(rows), np.int32))
        return list_array(np.array([len(r) // 4 for r in rows], np.int64), values)

    return ids(text)


def decode(spark: SparkSession, ids: str | Column, content: str) -> Column:
    """Column of texts of a column of token ids; null ids count as none."""
    shared = spark.sparkContext.broadcast(content)

    @arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        known = vocabulary(shared.value)
        return pa.array([known.decode(np.asarray(row.values.drop_null()) if row.is_valid else np.array([], np.int32)) for row in rows], pa.string())

    return texts(ids)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the tokens of every whole text."""
    return docs.select("doc_id", encode(docs.sparkSession, "text", read_vocabulary(path)).alias("ids"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the token ids of every document and of the text decoded from them."""
    tokens = encode_documents(documents(spark, tables_dir))
    joined = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(joined, 256).alias("ids_sha256"),
        F.sha2(decode(spark, "ids", read_vocabulary()), 256).alias("decoded_sha256"))
