"""Finding and removing documents that hold benchmark passages.

Each task builds suffix arrays over its own documents and looks every suffix
of the benchmark items up in them by binary search. Documents never move; the
items do, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.text import LOWER, WORD_BYTES, distinct, slices, spans, text_bytes, window_hashes, word_hashes

WINDOW = 10
BLOCK = 16 << 20  # bytes of benchmark text looked up at once
SPARSE = 4  # the suffix arrays hold only suffixes that begin like some item's


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, first = spans(data, offsets, WORD_BYTES)
    return word_hashes(data, starts, ends), first


class Items:
    """The suffixes of benchmark items, ready to be looked up."""

    def __init__(self, ids: list[str], texts: list[str | None], window: int):
        self.ids, self.window = ids, window
        words, first = self.words, self.first = _words(pa.array(texts, pa.string()))
        self.vocabulary = np.unique(words)
        lengths = np.diff(first)
        widths = np.minimum(lengths, window)
        suffixes = np.where(lengths > 0, lengths - widths + 1, 0)
        self.item = np.repeat(np.arange(len(ids)), suffixes)
        self.start = first[self.item] + np.arange(len(self.item)) - np.repeat(np.cumsum(suffixes) - suffixes, suffixes)
        self.width = widths[self.item]
        inside = np.arange(window)[None] < self.width[:, None]
        at = np.minimum(self.start[:, None] + np.arange(window)[None], max(len(words) - 1, 0))
        keys = np.where(inside, self.numbers(words)[at], 0) if len(words) else np.zeros((0, window), np.uint32)
        self.least = self.packed(keys)
        self.most = self.packed(np.where(inside, keys, 0xFFFFFFFF))
        self.begins = {}
        for size in np.unique(np.minimum(self.width, SPARSE)).tolist():
            grams = np.unique(window_hashes(words, size)[self.start[np.minimum(self.width, SPARSE) == size]])
            seen = np.zeros(1 << 20, bool)
            seen[grams >> np.uint64(44)] = True
            self.begins[size] = grams, seen

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """The items' words from 1 on; a number beyond them for all others."""
        at = np.minimum(np.searchsorted(self.vocabulary, words), max(len(self.vocabulary) - 1, 0))
        return np.where(self.vocabulary[at] == words, at + 1, len(self.vocabulary) + 1).astype(np.uint32)

    def packed(self, keys: np.ndarray) -> np.ndarray:
        """Rows of numbers as byte strings that sort like the rows."""
        return np.ascontiguousarray(keys, ">u4").view(f"S{4 * self.window}").ravel()

    def suffix_array(self, words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions, and the first words there, of the suffixes that begin
        like a suffix of an item, in order. ends: where each word's text ends."""
        found = []
        for size, (grams, seen) in self.begins.items():
            hashes = window_hashes(words, size)
            at = np.flatnonzero(seen[hashes >> np.uint64(44)])
            near = np.minimum(np.searchsorted(grams, hashes[at]), len(grams) - 1)
            found.append(at[grams[near] == hashes[at]])
        at = distinct(np.concatenate(found)) if found else np.zeros(0, np.int64)
        if not len(at):
            return at, self.least[:0]
        columns = at[:, None] + np.arange(self.window)[None]
        keys = np.where(columns < ends[at][:, None], self.numbers(words[np.minimum(columns, len(words) - 1)].ravel()).reshape(columns.shape), 0)
        packed = self.packed(keys)
        order = np.argsort(packed, kind="stable")
        return at[order], packed[order]

    def find(self, column: pa.Array) -> tuple[np.ndarray, list[tuple[int, list[tuple[int, int]], list[str], int]]]:
        """Numbers of words of all texts; for those with matches: the text,
        the runs of matched words, the items, the longest match in words."""
        words, first = _words(column)
        lengths = np.diff(first)
        text = np.repeat(np.arange(len(column)), lengths)
        places, keys = self.suffix_array(words, first[1:][text])
        low, high = np.searchsorted(keys, self.least, "left"), np.searchsorted(keys, self.most, "right")
        found = np.flatnonzero(high > low)
        if not len(found):
            return lengths, []
        # Suffixes with equal first words have the same places: each such range counts once.
        ranges, which = np.unique(np.stack([low[found], high[found], self.width[found]], 1), axis=0, return_inverse=True)
        sizes = ranges[:, 1] - ranges[:, 0]
        of = np.repeat(np.arange(len(ranges)), sizes)
        at = places[ranges[of, 0] + np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)]
        width = ranges[of, 2]

        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + width, -1)
        covered = np.concatenate([[False], np.cumsum(cover[:-1]) > 0, [False]])
        starts = covered[1:-1] & (~covered[:-2] | (np.arange(len(words)) == first[text]))
        stops = covered[1:-1] & (~covered[2:] | (np.arange(len(words)) == first[1:][text] - 1))
        begins, ends = np.flatnonzero(starts), np.flatnonzero(stops) + 1

        spans_of: dict[int, list[tuple[int, int]]] = {}
        for t, b, e in zip(text[begins].tolist(), begins.tolist(), ends.tolist(), strict=True):
            spans_of.setdefault(t, []).append((b - int(first[t]), e - int(first[t])))
        holders = np.unique(np.stack([which.ravel(), self.item[found]], 1), axis=0)  # ranges and items
        edges = np.searchsorted(holders[:, 0], np.arange(len(ranges) + 1))
        items_of: dict[int, set[int]] = {}
        for t, r in np.unique(np.stack([text[at], of], 1), axis=0).tolist():
            items_of.setdefault(t, set()).update(holders[edges[r]:edges[r + 1], 1].tolist())
        widest = np.zeros(len(column), np.int64)
        np.maximum.at(widest, text[at], width)
        return lengths, [(t, spans_of[t], [self.ids[x] for x in items], self.longest(words[first[t]:first[t + 1]], items, int(widest[t]))) for t, items in items_of.items()]

    def longest(self, words: np.ndarray, items: set[int], known: int) -> int:
        """How many consecutive words, `known` at least, a text shares with any
        of the items. Where a longer run matches, so do the shorter ones in it."""
        texts = [self.words[self.first[i]:self.first[i + 1]] for i in items]
        most = min(len(words), max(map(len, texts)))
        while known < most:
            size = (known + most + 1) // 2
            theirs = np.concatenate([window_hashes(x, size) for x in texts])
            if np.isin(theirs, window_hashes(words, size)).any():
                known = size
            else:
                most = size - 1
        return known


def _block_count(items: DataFrame) -> int:
    return (items.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0) // BLOCK + 1


def _blocks(items: DataFrame, window: int, blocks: int) -> Iterator[Items]:
    """The benchmark in blocks of about BLOCK bytes, one at a time."""
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string").alias("text"))
    for i in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()
        yield Items([r.item_id for r in rows], [r.text for r in rows], window)


def matches(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where documents hold benchmark passages: doc_id, n_words, spans (runs
    of matched words, from 0, ends excluded), item_ids, longest_match.

    Words are runs of digits, letters and anything beyond ASCII, A-Z
    lower-cased. A passage matches if `window` consecutive words of an item,
    or all words of a shorter item, stand in the document. Null and empty
    texts have no words and match nothing; repeated items count once. One row
    per document row, also where doc_ids are null or repeated. A benchmark of
    several blocks needs a checkpoint folder that all executors share."""
    parts, blocks = [], _block_count(items)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string").alias("text"))
    if blocks > 1:
        rows = rows.checkpoint()  # every block sees the same row numbers
    for block in _blocks(items, window, blocks):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def batches(texts: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(texts, "text"):
                words, found = shared.value.find(batch.column("text"))
                where: list = [[] for _ in range(batch.num_rows)]
                which: list = [[] for _ in range(batch.num_rows)]
                longest = np.zeros(batch.num_rows, np.int64)
                for text, runs, ids, most in found:
                    where[text], which[text], longest[text] = [{"start": a, "end": b} for a, b in runs], sorted(set(ids)), most
                yield pa.record_batch([batch.column("row"), batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(where, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(which, pa.list_(pa.string())), pa.array(longest)],
                                      ["row", "doc_id", "n_words", "spans", "item_ids", "longest_match"])

        parts.append(rows.mapInArrow(batches, f"row long, doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, spans array<struct<start:long,end:long>>, item_ids array<string>, longest_match long"))
    if len(parts) == 1:
        return parts[0].drop("row")
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    # Overlapping spans of several blocks become one.
    joined = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))), F.expr("cast(array() as array<struct<start:long,end:long>>)"),
        lambda done, x: F.when((F.size(done) > 0) & (F.element_at(done, -1)["end"] >= x["start"]),
                               F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(x))))
    return every.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), joined.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"), F.max("longest_match").alias("longest_match")).drop("row")


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without any match (see `matches`), columns as they are."""
    out = docs
    for block in _blocks(items, window, _block_count(items)):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(rows: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(rows, "text"):
                keep = np.ones(batch.num_rows, bool)
                keep[[x[0] for x in shared.value.find(batch.column("text"))[1]]] = False
                yield batch.filter(pa.array(keep))

        out = out.mapInArrow(clean, docs.schema)
    return out


def document_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's benchmark matches in numbers: doc_id, n_words, n_hit
    (matched words), n_items, items_sha256 (of the items' ids in order,
    joined by commas), contaminated, longest_match."""
    found = matches(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return (found.withColumn("n_hit", hit)
            .select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "longest_match"))
