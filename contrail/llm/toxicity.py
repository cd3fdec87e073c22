"""A toxicity filter that learns from labelled documents.

A document is the set of its character n-grams. A linear classifier weighs
them after scaling each by its naive Bayes log-count ratio, the logarithm of
how much commoner it is in toxic documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.grams import FOLDED, gram_codes
from contrail.llm.text import distinct, slices, text_bytes

SIZES = (4, 6, 8)  # bytes
BITS = 20
FEATURES = 4_096  # the most telling n-grams that the classifier weighs
REGULARIZATION = 0.0003
PIECE = 1 << 18  # text bytes whose n-grams are held at once
SAMPLE = 20_000  # labelled documents to learn from at most
THRESHOLD = 0.3


def _features(column: pa.Array, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature of each distinct n-gram of each text. of: the
    feature of an n-gram's code, or -1."""
    data, offsets = text_bytes(column)
    folded = FOLDED[data]
    found = []
    for size in SIZES:
        feature = of[gram_codes(folded, size, BITS)]
        at = np.flatnonzero(feature >= 0)
        text = np.searchsorted(offsets, at, "right") - 1
        inside = at + size <= offsets[text + 1] + 1  # may take in one byte after the end, as a space
        found.append(distinct(text[inside] * (1 << 32) + feature[at[inside]]))
    pairs = distinct(np.concatenate(found))
    return pairs >> 32, pairs & 0xFFFFFFFF


@dataclass
class ToxicityModel:
    feature: np.ndarray  # of each n-gram code, or -1
    weight: np.ndarray  # of each feature
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        text, feature = _features(column, self.feature)
        return 1 / (1 + np.exp(-self.bias - np.bincount(text, self.weight[feature], len(column))))


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> DataFrame:
    """(text, toxic double): at most `limit` labelled documents, chosen by a
    hash of doc_id, so in no order that the data has."""
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("double").alias("toxic"))


def fit(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> ToxicityModel:
    """Learn from the documents that `labels` (doc_id, toxic 0 or 1) covers.
    Without labels of both kinds every score is the share of toxic ones."""
    sample = labelled_sample(docs, labels, limit).repartition(16).checkpoint()
    everything = np.arange(1 << BITS, dtype=np.int32)

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n = np.zeros((2, 1 << BITS), np.int32), [0, 0]
        for batch in slices(rows, "text", PIECE):
            toxic = batch.column("toxic").to_numpy() > 0
            text, code = _features(batch.column("text"), everything)
            for kind in (0, 1):
                counts[kind] += np.bincount(code[toxic[text] == kind], minlength=1 << BITS).astype(np.int32)
                n[kind] += int((toxic == kind).sum())
        if sum(n):
            yield pa.record_batch([pa.array([n[0]]), pa.array([n[1]]), pa.array([pa.compress(counts.tobytes(), codec="zstd", asbytes=True)], pa.binary())], ["clean", "toxic", "counts"])

    counts, n = np.zeros((2, 1 << BITS), np.int64), np.zeros(2)
    for row in sample.mapInArrow(count, "clean long, toxic long, counts binary").collect():  # one row for each of the 16 parts
        counts += np.frombuffer(pa.decompress(bytes(row.counts), decompressed_size=8 << BITS, codec="zstd", asbytes=True), np.int32).reshape(2, -1)
        n += row.clean, row.toxic
    if not n.all():
        share = (n[1] + 1e-3) / (n.sum() + 2e-3)
        return ToxicityModel(np.full(1 << BITS, -1, np.int32), np.zeros(1), float(np.log(share / (1 - share))))

    rate = (counts + 1) / (n[:, None] + 2)
    ratio = np.log(rate[1] / rate[0])
    telling = np.abs(rate[1] - rate[0]) / np.sqrt(rate.mean(0) * (1 - rate.mean(0)) + 1e-9)
    chosen = np.sort(np.argsort(-telling, kind="stable")[:FEATURES])
    feature = np.full(1 << BITS, -1, np.int32)
    feature[chosen] = np.arange(len(chosen))
    scale = ratio[chosen]

    vector = F.udf(lambda found: SparseVector(len(scale), found, scale[found]), VectorUDT())

    def features(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows, "text", PIECE):
            text, found = _features(batch.column("text"), feature)
            bounds = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.record_batch([batch.column("toxic"), pa.ListArray.from_arrays(pa.array(bounds), pa.array(found.astype(np.int32)))], ["label", "features"])

    vectors = sample.mapInArrow(features, "label double, features array<int>").select("label", vector("features").alias("features"))
    model = LogisticRegression(regParam=REGULARIZATION, standardization=False, maxIter=40).fit(vectors)
    return ToxicityModel(feature, model.coefficients.toArray() * scale, float(model.intercept))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, toxicity double from 0 to 1) for every row, from its whole
    text alone. Null and empty texts get the score of a text without n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows, "text", PIECE):
            yield pa.record_batch([batch.column("doc_id"), pa.array(shared.value.scores(batch.column("text")))], ["doc_id", "toxicity"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(batches, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, toxicity double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below `threshold`, columns as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows, "text", PIECE):
            yield batch.filter(pa.array(shared.value.scores(batch.column("text")) < threshold))

    return docs.mapInArrow(clean, docs.schema)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with a model that has not seen the labels of a
    quarter of them: doc_id, held_out, score, predicted (1 from THRESHOLD on)."""
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score(docs, fit(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
