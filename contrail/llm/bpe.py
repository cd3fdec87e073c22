"""Byte-pair encoding and decoding of text columns.

A word's encoding follows from one fact: its last token, together with the
encoding of what stands before that token. So every prefix of a word needs
only its own last token, and words that begin alike share those states. The
distinct words of a batch form a trie; walking it depth first computes each
shared prefix once. The trie is held as the sorted list of words: the part a
word shares with the one before it is the path that the walk keeps.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.text import slices

#: How byte-level vocabularies cut text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
KEPT_WORDS = 150_000  # encoded words remembered; beyond it the older half goes
KEPT_PAIRS = 1_000_000  # pairs of tokens remembered; a vocabulary's usual ones are far fewer
NEVER = 1 << 60


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the
    others as the letters from U+0100 on, in byte order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes and decodes with a byte-level vocabulary in the JSON format of
    the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        self.ids = {raw(token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.texts = [b""] * (max([*self.ids.values(), *self.special.values()]) + 1)
        for text, i in [*self.ids.items(), *((s.encode(), i) for s, i in self.special.items())]:
            self.texts[i] = text
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.texts))]
        self.lengths = [*map(len, self.texts)]
        self.merged: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = (raw(x) for x in (merge.split(" ") if isinstance(merge, str) else merge))
            a, b = self.ids[left], self.ids[right]
            self.merged[a, b] = rank
            self.parts.setdefault(self.ids[left + right], (a, b, rank))
        self.reach: dict[bytes, int] = {}  # by its last three bytes: the longest such token
        for text in self.ids:
            self.reach[text[-3:]] = max(len(text), self.reach.get(text[-3:], 0))
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.words = {s: self.packed[i] for s, i in self.special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """What stood at a token's left (0) or right (1) end while it was
        merged, each with the rank of the merge that consumed it."""
        found, until = [], NEVER
        while True:
            found.append((token, until))
            if token not in self.parts:
                return found
            until, token = self.parts[token][2], self.parts[token][side]

    def follows(self, a: int, b: int) -> bool:
        """Whether token b can stand after token a: no merge across their
        border came before the merges that made them. Of equal merges the one
        further left comes first."""
        if (known := self.neighbours.get((a, b))) is None:
            known = not any(
                (rank := self.merged.get((x, y), NEVER)) < x_until and rank <= y_until and rank < NEVER
                for x, x_until in self._edge(a, 1) for y, y_until in self._edge(b, 0))
            self.neighbours[a, b] = known
        return known

    def encode_words(self, words: Iterable[str]) -> None:
        """Encode distinct words and remember them."""
        ids, follows, reach, known = self.ids, self.follows, self.reach.get, self.neighbours.get
        packed, lengths = self.packed, self.lengths
        before, last = b"", [-1]  # last[i]: the last token of the path's first i bytes
        for raw, word in sorted((w.encode("utf-8", "surrogatepass"), w) for w in words):
            shared, most = 0, min(len(before), len(raw))
            while shared < most and before[shared] == raw[shared]:
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(raw) + 1):
                tail = end - 3 if end > 3 else 0
                for start in range(max(0, end - reach(raw[tail:end], 2)), end):
                    if (part := raw[start:end]) in ids:
                        token = ids[part]
                        if not start or (known((last[start], token)) if (last[start], token) in self.neighbours else follows(last[start], token)):
                            last.append(token)
                            break
                else:
                    raise ValueError("the vocabulary lacks single bytes")
            tokens, end = [], len(raw)
            while end:
                tokens.append(packed[last[end]])
                end -= lengths[last[end]]
            tokens.reverse()
            self.words[word] = b"".join(tokens)
            before = raw

    def _words(self, text: str) -> list[str]:
        if not self.cut:
            return WORDS.findall(text)
        first, *rest = self.cut.split(text)
        words = WORDS.findall(first)
        for special, plain in zip(rest[::2], rest[1::2], strict=True):
            words += [special, *WORDS.findall(plain)]
        return words

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit numbers."""
        cut = [self._words(text) for text in texts]
        self.forget()
        self.encode_words(set().union(*cut).difference(self.words))
        return [b"".join(map(self.words.__getitem__, words)) for words in cut]

    def forget(self) -> None:
        """Give up the older half of too many words, and too many pairs."""
        if len(self.words) > KEPT_WORDS:
            newer = islice(self.words.items(), len(self.words) // 2, None)
            self.words = {s: self.packed[i] for s, i in self.special.items()} | dict(newer)
        if len(self.neighbours) > KEPT_PAIRS:
            self.neighbours.clear()

    def decode(self, tokens: bytes) -> str:
        """The text of packed token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.texts.__getitem__, np.frombuffer(tokens, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(2)
def codec(path: str) -> BytePairCodec:
    return BytePairCodec(path)


def encode(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode whole texts: (key, n_tokens, token_ids), one row per input row.

    `vocabulary` is a file that every executor can open under this path.
    token_ids packs the ids as little-endian unsigned 32-bit numbers. Null and
    empty texts have no tokens; a vocabulary's special strings inside a text
    become their special ids. Rows with equal or null keys stay apart, other
    columns are left out."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows, "text"):
            packed = codec(vocabulary).encode_batch([t or "" for t in batch.column("text").to_pylist()])
            yield pa.record_batch([batch.column("key"), pa.array([len(x) // 4 for x in packed], pa.int64()), pa.array(packed, pa.binary())], ["key", "n_tokens", "token_ids"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(batches, f"key {kind}, n_tokens long, token_ids binary").withColumnRenamed("key", key)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Replace token_ids by the text they stand for (null: empty), and a column
    that is already named text."""
    encoded = encoded.select([name for name in encoded.columns if name != "text"])
    at = encoded.columns.index("token_ids")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [codec(vocabulary).decode(x or b"") for x in part.column(at).to_pylist()]
                yield part.set_column(at, "text", pa.array(texts, pa.string()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" if f.name != "token_ids" else "text string" for f in encoded.schema)
    return encoded.mapInArrow(batches, schema)


def round_trip(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, decode the tokens again, and return digests of
    both: doc_id, n_tokens, ids_sha256 and decoded_sha256.

    `vocabulary` defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    tokens = encode(docs, vocabulary).withColumn("ids_sha256", F.sha2("token_ids", 256))
    return decode(tokens, vocabulary).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
