"""Removal of passages that repeat text of earlier documents.

Every `width` consecutive words of a document are a window. Windows are
compared by way of their minimiser, the least hash of the short word groups in
them: equal windows have equal minimisers. Consecutive windows mostly share
one, so they travel together, as one packed piece of text, to the bucket of
that minimiser, where sorting finds the equal ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.ids import numbered
from contrail.llm.text import NOT_SPACE, mix, slices, spans, text_bytes, window_hashes, window_minima, word_hashes

WIDTH = 50
PACKED = 4 << 20  # text bytes whose pieces are compressed together
GROUP = 5  # words whose hash can be a minimiser
BUCKET = 1_000_000  # windows sorted in one bucket, on average
HOT = 10_000  # a minimiser in more pieces than this, and in over a millionth of all, has its windows sent one by one


class Pieces:
    """The windows of some texts, cut where the minimiser changes."""

    def __init__(self, column: pa.Array, width: int):
        self.data, offsets = text_bytes(column)
        self.starts, self.ends, self.first = spans(self.data, offsets, NOT_SPACE)
        self.words = word_hashes(self.data, self.starts, self.ends)
        text = np.repeat(np.arange(len(column)), np.diff(self.first))
        windows = np.arange(len(self.words)) + width <= self.first[1:][text]
        at = np.flatnonzero(windows)
        least = window_minima(window_hashes(self.words, min(GROUP, width)), max(width - GROUP + 1, 1))[at]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (least[1:] != least[:-1])])) if len(at) else at
        self.begin, self.minimiser = at[new], least[new]
        self.windows = np.diff(np.append(new, len(at)))
        self.text = text[self.begin]
        self.word = self.begin - self.first[self.text]


def _window_digests(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    return window_hashes(words, width, 1), window_hashes(words, width, 2)


def _pack(pieces: Pieces, chosen: np.ndarray, docs: np.ndarray, width: int) -> bytes:
    """Some pieces as one compressed block: lengths, documents, places, text."""
    a, b = pieces.starts[pieces.begin[chosen]], pieces.ends[pieces.begin[chosen] + pieces.windows[chosen] + width - 2]
    text = b"".join([pieces.data[x:y].tobytes() for x, y in zip(a.tolist(), b.tolist(), strict=True)])
    head = np.concatenate([[len(chosen)], b - a, docs[pieces.text[chosen]], pieces.word[chosen]]).astype("<i8").tobytes()
    raw = head + text
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpack(block: bytes) -> tuple[np.ndarray, ...]:
    raw = pa.decompress(block[8:], decompressed_size=int.from_bytes(block[:8], "little"), codec="zstd", asbytes=True)
    n = int(np.frombuffer(raw, "<i8", 1)[0])
    lengths, docs, word = np.frombuffer(raw, "<i8", 3 * n, 8).reshape(3, n)
    return np.frombuffer(raw, np.uint8, offset=8 + 24 * n), np.concatenate([[0], np.cumsum(lengths)]), docs, word


def _repeats(blocks: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a bucket: document, first and end word of runs of windows that a
    document with a smaller id has too."""
    parts = []
    for data, offsets, docs, word in map(_unpack, blocks):
        starts, ends, first = spans(data, offsets, NOT_SPACE)
        words = word_hashes(data, starts, ends)
        windows = np.diff(first) - width + 1
        piece = np.repeat(np.arange(len(docs)), windows)
        inside = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = first[piece] + inside
        one, two = _window_digests(words, width)
        parts.append((one[at], two[at], docs[piece], word[piece] + inside))
    one, two, doc, word = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(one, kind="stable")
    same = one[order][1:] == one[order][:-1]
    if (same & (two[order][1:] != two[order][:-1])).any():  # different windows with an equal first hash
        order = np.lexsort((two, one))
        same = one[order][1:] == one[order][:-1]
    same &= two[order][1:] == two[order][:-1]
    groups = np.flatnonzero(np.concatenate([[True], ~same]))
    least = np.minimum.reduceat(doc[order], groups)
    late = np.zeros(len(doc), bool)
    late[order] = doc[order] > np.repeat(least, np.diff(np.append(groups, len(doc))))
    doc, word = doc[late], word[late]
    if not len(doc):
        return doc, word, word
    new = np.flatnonzero(np.concatenate([[True], (np.diff(doc) != 0) | (np.diff(word) != 1)]))
    last = np.append(new[1:], len(doc)) - 1
    return doc[new], word[new], word[last] + width


def repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc_id, start, end): runs of words, from 0, end excluded, all of whose
    windows also start in a document with a smaller doc_id. Runs may overlap.

    Words are runs of anything but ASCII white space, taken as they are. A
    doc_id is a whole number here. Rows without a doc_id take no part; shorter texts have no windows."""
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces by minimiser, and all pieces and windows."""
        for batch in slices(parts, "text"):
            found = Pieces(batch.column("text"), width)
            values, n = np.unique(found.minimiser, return_counts=True)
            last = np.arange(len(values) + 1) == len(values)
            yield pa.record_batch([pa.array(np.append(values.view(np.int64), 0), mask=last), pa.array(np.append(n, len(found.begin)).astype(np.int64)), pa.array(np.where(last, found.windows.sum(), 0).astype(np.int64))],
                                  ["minimiser", "pieces", "windows"])

    counts = rows.mapInArrow(count, "minimiser long, pieces long, windows long").groupBy("minimiser").agg(F.sum("pieces").alias("pieces"), F.sum("windows").alias("windows"))
    often = counts.where(f"minimiser IS NULL OR pieces > {HOT}").checkpoint()
    total = often.where("minimiser IS NULL").first()
    buckets = (total.windows if total else 0) // BUCKET + 1
    # A millionth of all pieces each: at most a million numbers.
    hot = np.sort(np.array([r.minimiser for r in often.where(F.col("minimiser").isNotNull() & (F.col("pieces") > (total.pieces if total else 0) / 1_000_000)).collect()], np.int64)).view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(np.sort(hot))

    def is_hot(minimiser: np.ndarray) -> np.ndarray:
        known = shared.value
        return np.zeros(len(minimiser), bool) if not len(known) else known[np.minimum(np.searchsorted(known, minimiser), len(known) - 1)] == minimiser

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(parts, "text", PACKED):
            found, ids = Pieces(batch.column("text"), width), batch.column("doc_id").to_numpy()
            usual = np.flatnonzero(~is_hot(found.minimiser))
            bucket = (mix(found.minimiser[usual]) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            groups = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            blocks = [_pack(found, usual[x], ids, width) for x in np.split(order, groups[1:])] if len(order) else []
            yield pa.record_batch([pa.array(bucket[order][groups]), pa.array(blocks, pa.binary())], ["bucket", "block"])

    def sort(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, blocks = None, []
        for batch in parts:
            for bucket, block in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if bucket != current and blocks:
                    yield table(_repeats(blocks, width))
                    blocks = []
                current = bucket
                blocks.append(block.as_py())
        if blocks:
            yield table(_repeats(blocks, width))

    def table(columns: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(x.astype(np.int64)) for x in columns], ["doc_id", "start", "end"])

    usual = rows.mapInArrow(pack, "bucket long, block binary").repartition("bucket").sortWithinPartitions("bucket").mapInArrow(sort, "doc_id long, start long, end long")
    return usual.unionByName(_hot_repeats(rows, is_hot, width)) if len(hot) else usual


def _hot_repeats(rows: DataFrame, is_hot: Callable[[np.ndarray], np.ndarray], width: int) -> DataFrame:
    """The same for windows with a very common minimiser: they are grouped one
    by one, by their own hashes, so they spread over all tasks."""

    def windows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(parts, "text"):
            found, ids = Pieces(batch.column("text"), width), batch.column("doc_id").to_numpy()
            chosen = np.flatnonzero(is_hot(found.minimiser))
            n = found.windows[chosen]
            piece = np.repeat(chosen, n)
            inside = np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
            one, two = (x[found.begin[piece] + inside].view(np.int64) for x in _window_digests(found.words, width)) if len(piece) else (np.zeros(0, np.int64),) * 2
            yield pa.record_batch([pa.array(one), pa.array(two), pa.array(ids[found.text[piece]]), pa.array(found.word[piece] + inside)], ["one", "two", "doc_id", "start"])

    hot = rows.mapInArrow(windows, "one long, two long, doc_id long, start long")
    least = hot.groupBy("one", "two").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most").drop("most")
    return hot.join(least, ["one", "two"]).where("doc_id > least").select("doc_id", "start", (F.col("start") + width).alias("end"))


def drop_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc struct, text string, n_words long, n_removed long): the input row,
    its words that no repeated passage covers, joined by single spaces, and
    the numbers of words before and removed. Null texts count as empty. Rows
    that repeat a doc_id count as the same document. A doc_id may have any type
    that can be ordered."""
    rows = numbered(docs)
    spans_of = repeated_passages(rows.select("doc_id", "doc.text"), width).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = rows.join(spans_of, "doc_id", "left").select("doc", "spans", F.col("doc.text").cast("string").alias("text"))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(parts, "text"):
            texts, before, gone = [], [], []
            for text, cut in zip(batch.column("text").to_pylist(), batch.column("spans"), strict=True):
                words = (text or "").encode().split()
                before.append(len(words))
                if cut.is_valid:
                    cover = np.zeros(len(words) + 1, np.int64)
                    np.add.at(cover, np.minimum(cut.values.field(0).to_numpy(), len(words)), 1)
                    np.add.at(cover, np.minimum(cut.values.field(1).to_numpy(), len(words)), -1)
                    words = [w for w, n in zip(words, np.cumsum(cover).tolist(), strict=False) if not n]
                texts.append(b" ".join(words).decode())
                gone.append(before[-1] - len(words))
            yield pa.record_batch([batch.column("doc"), pa.array(texts, pa.string()), pa.array(before, pa.int64()), pa.array(gone, pa.int64())], ["doc", "text", "n_words", "n_removed"])

    return rows.mapInArrow(batches, f"doc {rows.schema['doc'].dataType.simpleString()}, text string, n_words long, n_removed long")


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document without its repeated passages: doc_id,
    n_words, n_removed, kept_sha256."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc.doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
