"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits agree on some of their blocks entirely.
Each distinct fingerprint is therefore filed under combinations of its blocks,
fingerprints filed together are compared, and links become components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.components import components
from contrail.llm.text import LOWER, NOT_SPACE, distinct, slices, spans, text_bytes

SHINGLE = 3
DISTANCE = 3
BUCKET = 20_000  # fingerprints compared in one task at most, twice over
PIECE = 200_000  # shingles whose bits are held at once


def _fingerprints(column: pa.Array, width: int) -> np.ndarray:
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, first = spans(data, offsets, NOT_SPACE)
    out = np.zeros(len(column), np.uint64)
    if not len(starts):
        return out
    # The words once more, with exactly one space after each.
    lengths = ends - starts + 1
    after = np.cumsum(lengths)
    source = np.repeat(starts - (after - lengths), lengths) + np.arange(after[-1])
    joined = data[np.minimum(source, len(data) - 1)]
    joined[after - 1] = 0x20
    joined = joined.tobytes()
    begins, stops = after - lengths, after - 1

    words = np.diff(first)
    shingles = np.where(words > 0, np.maximum(words - width + 1, 1), 0)
    doc = np.repeat(np.arange(len(column)), shingles)
    at = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    to = np.minimum(at + width, first[doc + 1]) - 1
    ones = np.zeros((len(column), 64), np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(doc), PIECE):
        part = doc[i:i + PIECE]
        hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(begins[at[i:i + PIECE]].tolist(), stops[to[i:i + PIECE]].tolist(), strict=True)), np.uint64, len(part))
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        new = np.flatnonzero(np.diff(part, prepend=-1))
        ones[part[new]] += np.add.reduceat(bits, new, axis=0, dtype=np.int32)
    set_bits = (2 * ones > shingles[:, None]).astype(np.uint8)
    return np.packbits(set_bits, axis=1, bitorder="little").view("<u8").ravel().astype(np.uint64)


def fingerprints(docs: DataFrame, width: int = SHINGLE, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, fingerprint long): the 64-bit SimHash of each whole text.

    Words are runs of anything but ASCII white space, A-Z lower-cased; `width`
    consecutive words, joined by spaces, are hashed with XXH64 (seed 42),
    repeats included. A shorter text is one shingle; a null text or one
    without words has fingerprint 0. A bit is set if it is set in over half
    of the hashes."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows, "text"):
            yield pa.record_batch([batch.column("key"), pa.array(_fingerprints(batch.column("text"), width).view(np.int64))], ["key", "fingerprint"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(batches, f"key {rows.schema['key'].dataType.simpleString()}, fingerprint long").withColumnRenamed("key", key)


def _block_keys(fingerprint: str, distance: int) -> Column:
    """All ways to agree on two of distance + 2 blocks: fingerprints within
    `distance` bits agree on at least two blocks."""
    edges = [64 * i // (distance + 2) for i in range(distance + 3)]
    blocks = [F.shiftrightunsigned(F.shiftleft(fingerprint, 64 - b), 64 - b + a) for a, b in zip(edges, edges[1:], strict=False)]
    return F.array(*[
        F.struct(F.lit(i).alias("kind"), F.shiftleft(blocks[x], 32).bitwiseOR(blocks[y]).alias("bits"))
        for i, (x, y) in enumerate(combinations(range(distance + 2), 2))])


def _spanning_links(values: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links within `distance` bits that connect all that such links connect:
    fewer than there are values, however many pairs are close."""
    rest = distinct(values)
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            value = reached.pop()
            near = np.bitwise_count(rest ^ value) <= distance
            if near.any():
                reached.extend(rest[near])
                yield from ((int(value), int(x)) for x in rest[near])
                rest = rest[~near]


def links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """(a, b) links between distinct fingerprints that differ in at most
    `distance` bits; they connect exactly what all such pairs connect.

    Fingerprints filed under one key are compared in parts of about BUCKET,
    part against part, so no task holds a whole crowded key."""
    filed = prints.select("fingerprint", F.explode(_block_keys("fingerprint", distance)).alias("block"))
    shared = filed.groupBy("block").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BUCKET).cast("int")
    slot = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda t: F.struct(F.least(slot, t).alias("x"), F.greatest(slot, t).alias("y")))
    groups = (filed.join(shared, "block")
              .select("block", "fingerprint", F.explode(pairs).alias("pair"))
              .groupBy("block", "pair").agg(F.collect_list("fingerprint").alias("members")).select("members"))

    def compare(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [pair for group in batch.column(0) for pair in _spanning_links(group.values.to_numpy(), distance)]
            yield pa.record_batch([pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], ["a", "b"])

    return groups.mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE, distance: int = DISTANCE, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, fingerprint long, component_id): documents linked by fingerprints
    that differ in at most `distance` bits share the least key of all that
    they reach. Rows without a key are part of the chains but never name one.
    Needs a checkpoint folder that all executors share."""
    prints = fingerprints(docs, width, text, key).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("least"))
    roots = components(links(distinct.select("fingerprint"), distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = rooted.join(names, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(key, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Keep of each group of near duplicates the document with the least
    doc_id, once. Different texts under one doc_id are documents of their own.
    Documents without a doc_id stay. The columns stay as they are.

    The choice is made on ids and a hash of each text; texts are only looked up."""
    named = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64(F.col("text").cast("string")).alias("content"), F.col("text").cast("string").alias("text"))
    keys = named.select(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "content")).alias("key"), "text")
    groups = near_duplicate_groups(keys, width, distance, key="key")
    first = groups.where("key = component_id").groupBy("key.doc_id", "key.content").agg(F.count("*").alias("copies")).checkpoint()
    found = named.drop("text").join(first, ["doc_id", "content"], "left").where("copies IS NOT NULL OR doc_id IS NULL")
    if first.where("copies > 1").isEmpty():
        return found.select("row.*")
    repeated = found.where("copies > 1").dropDuplicates(["doc_id", "content"])
    return found.where("copies IS NULL OR copies = 1").unionByName(repeated).select("row.*")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal digits and its group of
    near duplicates: doc_id, fingerprint, component_id."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
