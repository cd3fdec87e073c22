"""The best documents for each of many search items, by the words they share.

Items are multiplied with documents as dense matrices: a tile of items over its
own compact vocabulary, times the impacts of those words in a tile of documents.
All numbers are whole and every partial sum stays below 2**53, where doubles are
exact, so scores do not depend on the order of additions. Tasks keep the best
documents that they have seen for each item; only those are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.text import LOWER, WORD_BYTES, distinct, slices, spans, text_bytes, word_hashes

BEST = 20
BLOCK = 4 << 20  # bytes of item text searched for in one pass over the documents
ITEMS, WORDS, DOCS = 256, 4_096, 1_024  # sizes of the tiles
LIMB = 20  # bits of a weight multiplied at once: 4,096 words * 2**20 * 10**6 < 2**53
IMPACT, LENGTH_SHARE = 1_000_000, 25


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and each text's first word (n + 1)."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, first = spans(data, offsets, WORD_BYTES)
    return word_hashes(data, starts, ends), first


def _counted(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, counts = np.unique(pairs, return_counts=True)
    return values, counts.astype(np.int64)


class Vocabulary:
    """The distinct words of some items, numbered in the order of their hashes."""

    def __init__(self, texts: list[str | None]):
        words, first = _words(pa.array(texts, pa.string()))
        self.hashes = distinct(words)
        item = np.repeat(np.arange(len(texts)), np.diff(first))
        pairs, self.times = _counted(item * max(len(self.hashes), 1) + np.searchsorted(self.hashes, words))
        self.item, self.word = np.divmod(pairs, max(len(self.hashes), 1))

    def found(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each text's number of words; then text, word and occurrences of the
        vocabulary's words in the texts, in that order."""
        words, first = _words(column)
        lengths = np.diff(first)
        if not len(self.hashes):
            return lengths, *(np.zeros(0, np.int64),) * 3
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        known = np.flatnonzero(self.hashes[at] == words)
        pairs, times = _counted(np.searchsorted(first, known, "right") * len(self.hashes) - len(self.hashes) + at[known])
        return lengths, *np.divmod(pairs, len(self.hashes)), times


@dataclass
class Corpus:
    """What scores need to know of all documents."""

    documents: int  # with at least one word
    words: int
    holding: np.ndarray  # documents that hold each word of the vocabulary

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * n + 1))) for n in self.holding.tolist()], np.int64)

    def impacts(self, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Of a word that occurs `times` in a text of so many words."""
        sizes, which = np.unique(lengths, return_inverse=True)
        longer = [100 - LENGTH_SHARE + LENGTH_SHARE * n * self.documents // self.words for n in sizes.tolist()]
        return 1000 * IMPACT * times // (1000 * times + 12 * np.array(longer, np.int64)[which])


def _survey(docs: DataFrame, vocabulary: Vocabulary) -> Corpus:
    """Counts over all documents; each task sends one row for a word."""
    shared, size = docs.sparkSession.sparkContext.broadcast(vocabulary), len(vocabulary.hashes)

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 2, np.int64)
        for batch in slices(rows, "text"):
            lengths, _, word, _ = shared.value.found(batch.column("text"))
            totals[:size] += np.bincount(word, minlength=size)
            totals[size:] += (lengths > 0).sum(), lengths.sum()
        seen = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(seen), pa.array(totals[seen])], ["word", "n"])

    totals = np.zeros(size + 2, np.int64)
    for row in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():  # a row for each word of the items
        totals[row.word] = row.n
    return Corpus(int(totals[size]), int(totals[size + 1]), totals[:size])


class Search:
    """Items in tiles: for each, its words, and its weights for these words."""

    def __init__(self, vocabulary: Vocabulary, corpus: Corpus, items: int):
        self.vocabulary, self.corpus, self.items, self.width = vocabulary, corpus, items, WORDS
        weight = corpus.weights()[vocabulary.word] * vocabulary.times
        self.tiles = []
        for start in range(0, items, ITEMS):
            inside = slice(*np.searchsorted(vocabulary.item, [start, start + ITEMS]))
            self.tiles.append((start, vocabulary.item[inside] - start, vocabulary.word[inside], weight[inside]))

    def scores(self, text: np.ndarray, word: np.ndarray, impact: np.ndarray, texts: int) -> Iterator[tuple[int, np.ndarray]]:
        """First item, and [item, text] scores, of each tile of items."""
        for start, item, of, weight in self.tiles:
            total = np.zeros((min(ITEMS, self.items - start), texts), np.int64)
            words = distinct(of)
            for first in range(0, len(words), self.width):
                tile = words[first:first + self.width]
                mine, theirs = (np.flatnonzero((w >= tile[0]) & (w <= tile[-1])) for w in (of, word))
                at = np.minimum(np.searchsorted(tile, word[theirs]), len(tile) - 1)
                hit = tile[at] == word[theirs]
                impacts = np.zeros((len(tile), texts))
                impacts[at[hit], text[theirs[hit]]] = impact[theirs[hit]]
                left, shift = weight[mine], 0
                while left.any():
                    weights = np.zeros((len(total), len(tile)))
                    weights[item[mine], np.searchsorted(tile, of[mine])] = left & ((1 << LIMB) - 1)
                    total += (weights @ impacts).astype(np.int64) << shift
                    left, shift = left >> LIMB, shift + LIMB
            yield start, total


class _Best:
    """The best documents of each item so far. Documents that tie with the last
    one stay until their ids decide."""

    def __init__(self, items: int, best: int, kind: pa.DataType):
        self.best, self.kept = best, pa.table({"item": pa.array([], pa.int32()), "doc_id": pa.array([], kind), "score": pa.array([], pa.int64())})
        self.least, self.new, self.waiting = np.ones(items, np.int64), [], 0

    def add(self, start: int, total: np.ndarray, ids: pa.Array) -> None:
        item, text = np.nonzero(total >= self.least[start:start + len(total), None])
        self.new.append(pa.table({"item": pa.array((item + start).astype(np.int32)), "doc_id": ids.take(pa.array(text)), "score": pa.array(total[item, text])}))
        self.waiting += len(item)
        if self.waiting > 4 * self.best * len(self.least) or self.waiting > 1_000_000:
            self.settle()

    def settle(self) -> pa.Table:
        rows = pa.concat_tables([self.kept, *self.new])
        rows = rows.take(pc.sort_indices(rows, [("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")]))
        item = rows.column("item").to_numpy()
        place = np.arange(len(item)) - np.searchsorted(item, item)
        self.kept, self.new, self.waiting = rows.filter(pa.array(place < self.best)), [], 0
        full = np.flatnonzero(place == self.best - 1)
        self.least[item[full]] = rows.column("score").to_numpy()[full]
        return self.kept


def _search_block(docs: DataFrame, texts: list[str | None], best: int) -> DataFrame:
    """(item int, doc_id, score): each task's best documents for each text."""
    vocabulary = Vocabulary(texts)
    search = Search(vocabulary, _survey(docs, vocabulary), len(texts))
    shared = docs.sparkSession.sparkContext.broadcast(search)

    def find(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, top = shared.value, None
        for batch in slices(rows, "text"):
            top = top or _Best(search.items, best, batch.column("doc_id").type)
            lengths, text, word, times = search.vocabulary.found(batch.column("text"))
            impact = search.corpus.impacts(times, lengths[text])
            for start in range(0, batch.num_rows, DOCS):
                inside = slice(*np.searchsorted(text, [start, start + DOCS]))
                if inside.start < inside.stop:
                    ids = batch.column("doc_id").slice(start, DOCS)
                    for first, total in search.scores(text[inside] - start, word[inside], impact[inside], len(ids)):
                        top.add(first, total, ids)
        if top:
            yield from top.settle().combine_chunks().to_batches()

    return docs.mapInArrow(find, f"item int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank int, doc_id, score long): the `best` documents with a
    score above 0 for each item, the highest first, equal scores by doc_id.

    Words are runs of digits, letters and anything beyond ASCII, A-Z
    lower-cased. A word scores by its occurrences in the item, its rarity in the
    documents and its share of the document. Null and empty texts have no words
    and find or match nothing. Rows with one item_id, null included, are one item
    with the words of all its different texts; document rows that repeat a
    doc_id are ranked each for itself, and those without one come last of equal
    scores. Items are searched for in blocks of about BLOCK bytes, so the driver
    and the tasks never hold more of them; each block reads the documents twice."""
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    whole = (items.select("item_id", F.col("text").cast("string").alias("text")).where("text IS NOT NULL").groupBy("item_id")
             .agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text")))
    blocks = (whole.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK + 1
    kind = items.schema["item_id"].dataType.simpleString()
    found = None
    for i in range(blocks):
        block = whole.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).collect()
        ids = docs.sparkSession.createDataFrame([(n, r.item_id) for n, r in enumerate(block)], f"item int, item_id {kind}")
        part = _search_block(rows, [r.text for r in block] or [""], best)
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        top = part.withColumn("rank", rank).where(F.col("rank") <= best).join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")
        found = top if found is None else found.unionByName(top)
    return found


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The documents closest to each benchmark item."""
    return search(*(spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "benchmark")))
