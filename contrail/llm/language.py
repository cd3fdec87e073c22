"""The languages of a document, as a mixture.

Every word has a likelihood in each learned language, from the n-grams in it.
Expectation-maximisation finds the proportions of languages that explain a
document's words best; a language counts only if it improves the likelihood by
more than a further parameter costs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.grams import FOLDED, LETTERS, gram_codes
from contrail.llm.text import slices, spans, text_bytes

SIZE = 4  # bytes
BITS = 17
SAMPLE = 20_000  # labelled documents to learn from at most
STEPS = 6
PIECE = 1 << 18  # text bytes whose likelihoods are held at once
UNKNOWN = "und"


def _codes(column: pa.Array) -> tuple[np.ndarray, ...]:
    data, offsets = text_bytes(column)
    folded = FOLDED[data]
    starts, ends, first = spans(folded, offsets, LETTERS)
    # A word's n-grams start at the space before it.
    return gram_codes(np.concatenate([[0x20], folded]).astype(np.uint8), SIZE, BITS), starts, ends, first


@dataclass
class LanguageModel:
    languages: list[str]
    likelihood: np.ndarray  # [n-gram code, language]: logarithms

    def _fit(self, odds: np.ndarray, text: np.ndarray, first: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Proportions after some steps from `share`, and their likelihoods.
        odds: of each word by language; first: each text's first word."""
        n = np.diff(np.append(first, len(text)))[:, None]
        for _ in range(STEPS):
            parts = odds * share[text]
            parts /= parts.sum(1, keepdims=True)
            share = np.add.reduceat(parts, first, axis=0) / n
        return share, np.add.reduceat(np.log((odds * share[text]).sum(1) + 1e-30), first)

    def proportions(self, column: pa.Array) -> np.ndarray:
        """[text, language]: shares of the words, 0 for languages that the
        text does not have. Texts without words have no shares."""
        codes, starts, ends, first = _codes(column)
        out = np.zeros((len(column), len(self.languages)))
        if not len(starts):
            return out
        total = np.cumsum(self.likelihood[codes], axis=0, dtype=np.float64)
        word = total[ends - 1] - np.where(starts[:, None] > 0, total[starts - 1], 0)
        odds = np.exp(word - word.max(1, keepdims=True)) + 1e-12
        filled = np.flatnonzero(np.diff(first))
        text = np.repeat(np.arange(len(filled)), np.diff(first)[filled])
        share, likely = self._fit(odds, text, first[filled], np.full((len(filled), odds.shape[1]), 1 / odds.shape[1]))
        best = share.copy()
        n = np.diff(first)[filled]
        value = likely - (len(self.languages) - 1) / 2 * np.log(n + 1)
        mixed = np.arange(len(filled))
        # Leave out the rarest language again and again.
        for kept in range(len(self.languages) - 1, 0, -1):
            share[np.arange(len(share)), np.where(share > 0, share, 2).argmin(1)] = 0
            share /= share.sum(1, keepdims=True)
            if kept == 1:
                likely = np.add.reduceat(np.log((odds * share[text]).sum(1) + 1e-30), first[filled])
            else:
                share, likely = self._fit(odds, text, first[filled], share)
            now = likely - (kept - 1) / 2 * np.log(n + 1)
            better = mixed[now >= value]
            best[better], value[better] = share[better], now[better]
        out[filled] = best
        return out


def fit(docs: DataFrame, limit: int = SAMPLE) -> LanguageModel:
    """Learn n-gram likelihoods from at most `limit` documents with a `lang`,
    chosen by a hash of doc_id."""
    sample = docs.where("lang IS NOT NULL").select("doc_id", "lang").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = docs.where("lang IS NOT NULL").select("doc_id", "lang", F.col("text").cast("string").alias("text")).join(F.broadcast(sample.dropDuplicates(["doc_id"]).select("doc_id")), "doc_id").select("lang", "text")

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in slices(parts, "text"):
            lang = np.array(batch.column("lang").to_pylist(), object)
            for name in set(lang.tolist()):
                codes, starts, ends, _ = _codes(batch.column("text").filter(pa.array(lang == name)))
                inside = np.zeros(len(codes) + 1, np.int32)
                np.add.at(inside, starts, 1)
                np.add.at(inside, ends, -1)
                counts[name] = counts.get(name, 0) + np.bincount(codes[np.cumsum(inside)[:-1] > 0], minlength=1 << BITS)
        if counts:
            yield pa.record_batch([pa.array([*counts]), pa.array([pa.compress(x.astype(np.int64).tobytes(), codec="zstd", asbytes=True) for x in counts.values()], pa.binary())], ["lang", "counts"])

    totals: dict[str, np.ndarray] = {}
    for row in rows.repartition(16).mapInArrow(count, "lang string, counts binary").collect():  # one row for each language and part
        totals[row.lang] = totals.get(row.lang, 0) + np.frombuffer(pa.decompress(bytes(row.counts), decompressed_size=8 << BITS, codec="zstd", asbytes=True), np.int64)
    names = sorted(totals)
    if not names:
        return LanguageModel([UNKNOWN], np.zeros((1 << BITS, 1), np.float32))
    counts = np.stack([totals[x] for x in names], 1) + 0.1
    return LanguageModel(names, np.log(counts / counts.sum(0)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, languages map<string,double>): the language
    of most words of each whole text, its share, and all languages found.

    A null text, or one without any letter, is UNKNOWN with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows, "text", PIECE):
            names = shared.value.languages
            share = shared.value.proportions(batch.column("text"))
            data, offsets = text_bytes(batch.column("text"))
            ascii_letters = np.concatenate([[0], np.cumsum((data | 0x20) - 0x61 < 26)])[offsets]
            known = np.diff(ascii_letters) > 0
            for i in np.flatnonzero(~known & (share.max(1) > 0)).tolist():
                known[i] = any(map(str.isalpha, batch.column("text")[i].as_py()))
            share[~known] = 0
            best = share.argmax(1)
            found = [[(names[j], float(row[j])) for j in np.flatnonzero(row)] for row in share]
            yield pa.record_batch([batch.column("doc_id"), pa.array([names[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist(), strict=True)], pa.string()), pa.array(share.max(1)), pa.array(found, pa.map_(pa.string(), pa.float64()))],
                                  ["doc_id", "lang_pred", "score", "languages"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(batches, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, languages map<string,double>")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Identify every document's language with a model that has not seen the
    `lang` of a third of them: doc_id, held_out, lang_pred, score, languages."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return identify(docs, fit(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
