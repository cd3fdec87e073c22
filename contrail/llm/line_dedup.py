"""Removal of lines that repeat across documents.

Only hashes of lines travel: they are range-partitioned and sorted by hash,
document and position, so each line's holders pass by in order, and a common
line may spread over many partitions. What goes back to a document is a
compressed bitmap of the lines to keep.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.ids import numbered
from contrail.llm.text import LOWER, NOT_SPACE, slices, spans, text_bytes, word_hashes

LEAST_CHARS = 20
LEAST_DOCS = 3


def _line_keys(column: pa.Array, least_chars: int) -> tuple[np.ndarray, ...]:
    """Text number, line number and two hashes of each line that, stripped of
    ASCII white space, has at least `least_chars` code points."""
    data, offsets = text_bytes(column)
    breaks = np.flatnonzero(data == 0x0A)
    begins = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    doc = np.repeat(np.arange(len(column)), 1 + np.diff(np.searchsorted(breaks, offsets)))
    stops = np.empty_like(begins)
    stops[:-1] = begins[1:]
    stops[-1:] = len(data)
    line = np.arange(len(doc)) - np.searchsorted(doc, doc)

    starts, ends, _ = spans(data, offsets, NOT_SPACE)
    first, last = np.searchsorted(starts, begins), np.searchsorted(starts, stops)
    full = last > first
    doc, line, a, b = doc[full], line[full], starts[first[full]], ends[last[full] - 1]
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = chars[b] - chars[a] >= least_chars
    doc, line, a, b = doc[long], line[long], a[long], b[long]
    data = LOWER[data]
    return doc, line, word_hashes(data, a, b).view(np.int64), word_hashes(data, a, b, 1).view(np.int64)


def _lines(docs: DataFrame, least_chars: int) -> DataFrame:
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows, "text"):
            doc, line, h1, h2 = _line_keys(batch.column("text"), least_chars)
            yield pa.record_batch([pa.array(h1), pa.array(h2), batch.column("doc_id").take(pa.array(doc)), pa.array(line.astype(np.int32))], ["h1", "h2", "doc_id", "line"])

    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(batches, "h1 long, h2 long, doc_id long, line int")


def _ranked(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """The partition's lines in order with, for each, the rank of its document
    among the line's documents (from 1), and whether another line begins."""
    before = None  # the last row: hashes, document, rank
    for batch in rows:
        if not batch.num_rows:
            continue
        h1, h2, doc, line = (batch.column(i).to_numpy() for i in range(4))
        begins, newer = np.ones((2, len(doc)), bool)
        begins[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        newer[1:] = begins[1:] | (doc[1:] != doc[:-1])
        seen = 0
        if before and before[:2] == (h1[0], h2[0]):
            begins[0], newer[0], seen = False, before[2] != doc[0], before[3]
        count = np.cumsum(newer)
        run = np.cumsum(begins)
        starts = np.flatnonzero(begins)
        offset = np.concatenate([[-seen], count[starts] - 1])
        rank = count - offset[run]
        yield h1, h2, doc, line, rank, begins
        before = h1[-1], h2[-1], doc[-1], int(rank[-1])


def repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_docs: int = LEAST_DOCS) -> DataFrame:
    """(doc_id, keep binary): the documents that lose lines, each with a
    compressed bitmap of the lines to keep (see `line_mask`).

    Lines are equal if they are after stripping ASCII white space and
    lower-casing A-Z. A line of at least `least_chars` code points held by at
    least `least_docs` documents stays only in the one with the largest
    doc_id, a whole number here. Rows without a doc_id take no part; rows that repeat a doc_id
    count as the same document. Needs a shared checkpoint folder."""
    order = ["h1", "h2", F.col("doc_id").desc()]
    lines = _lines(docs, least_chars).repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()

    def edges(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The partition's first and last line with their numbers of documents."""
        first, last = None, None
        for h1, h2, _, _, rank, begins in _ranked(rows):
            cuts = np.flatnonzero(begins)
            if last and len(cuts) and not first:
                first = last if cuts[0] == 0 else (h1[0], h2[0], rank[cuts[0] - 1])
            if not first and len(cuts) > 1:
                first = h1[0], h2[0], rank[cuts[1] - 1]
            last = h1[-1], h2[-1], rank[-1]
        found = [x for x in (first, last) if x]
        if found:
            yield pa.record_batch([pa.array([int(x[i]) for x in found], pa.int64()) for i in range(3)], ["h1", "h2", "docs"])

    # Two small rows for each partition: the lines that may go on in the next.
    ends = lines.mapInArrow(edges, "h1 long, h2 long, docs long").withColumn("part", F.spark_partition_id()).collect()
    parts: dict[tuple[int, int], dict[int, int]] = {}
    for row in ends:
        parts.setdefault((row.h1, row.h2), {})[row.part] = row.docs
    spread: dict[int, list[tuple[int, int, bool, int]]] = {}  # by partition: hashes, whether the line begins there, all its documents
    for (h1, h2), docs_in in parts.items():
        for part in docs_in if len(docs_in) > 1 else ():
            spread.setdefault(part, []).append((h1, h2, part == min(docs_in), sum(docs_in.values())))

    def dropped(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        across = spread.get(TaskContext.get().partitionId(), [])
        held = []  # of the last line, while it has too few documents: at most their lines
        for h1, h2, doc, line, rank, begins in _ranked(rows):
            run = np.cumsum(begins)
            holders = np.maximum.reduceat(rank, np.unique(np.concatenate([[0], np.flatnonzero(begins)])))
            holders = holders[run - run[0]]
            later = rank > 1
            for a, b, opens, all_docs in across:
                here = (h1 == a) & (h2 == b)
                holders[here] = all_docs
                later[here] |= not opens
            enough = holders >= least_docs
            if begins[0]:
                held = []
            goes = later & enough
            if enough[0] and held:
                yield from held
                held = []
            yield pa.record_batch([pa.array(doc[goes]), pa.array(line[goes])], ["doc_id", "line"])
            if not enough[-1]:
                rest = later & (run == run[-1])
                held = [*(held if run[-1] == run[0] else []), pa.record_batch([pa.array(doc[rest]), pa.array(line[rest])], ["doc_id", "line"])]

    def bitmaps(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            packed = []
            for x in batch.column("lines"):
                keep = np.ones(int(np.max(x.values.to_numpy())) // 8 * 8 + 8, bool)  # whole bytes
                keep[x.values.to_numpy()] = False
                packed.append(zlib.compress(np.packbits(keep).tobytes(), 1))
            yield pa.record_batch([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "keep"])

    gone = lines.mapInArrow(dropped, "doc_id long, line int")
    return gone.groupBy("doc_id").agg(F.collect_list("line").alias("lines")).mapInArrow(bitmaps, "doc_id long, keep binary")


def line_mask(keep: bytes | None, n_lines: int) -> np.ndarray:
    """Which of a text's lines stay. Lines beyond the bitmap do."""
    mask = np.ones(n_lines, bool)
    if keep is not None:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:n_lines].astype(bool)
        mask[:len(bits)] = bits
    return mask


def drop_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_docs: int = LEAST_DOCS) -> DataFrame:
    """(doc struct, text string, n_lines long, n_dropped long): the input row,
    its text without repeated lines, and the numbers of lines before and
    dropped. Null and empty texts are one empty line and come out empty. A
    doc_id may have any type that can be ordered."""
    rows = numbered(docs)
    keep = repeated_lines(rows.select("doc_id", "doc.text"), least_chars, least_docs)
    rows = rows.join(keep, "doc_id", "left").select("doc", "keep", F.col("doc.text").cast("string").alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(parts, "text"):
            texts, before, gone = [], [], []
            for text, bitmap in zip(batch.column("text").to_pylist(), batch.column("keep").to_pylist(), strict=True):
                lines = (text or "").split("\n")
                before.append(len(lines))
                if bitmap is None:
                    texts.append(text or "")
                    gone.append(0)
                else:
                    mask = line_mask(bitmap, len(lines))
                    texts.append("\n".join([x for x, stays in zip(lines, mask.tolist(), strict=True) if stays]))
                    gone.append(int((~mask).sum()))
            yield pa.record_batch([batch.column("doc"), pa.array(texts, pa.string()), pa.array(before), pa.array(gone)], ["doc", "text", "n_lines", "n_dropped"])

    return rows.mapInArrow(batches, f"doc {kind}, text string, n_lines long, n_dropped long")


def document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document without its repeated lines: doc_id, n_lines,
    n_dropped, kept_sha256."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
