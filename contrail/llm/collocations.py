"""Phrases whose words stand together more often than chance explains.

Counting follows the stripes pattern: each pair of words keys an associative
counter of the words that come next, with an entry for the end of a piece of
text. Merged elementwise over all documents, one stripe gives how often its pair
occurs (the sum of its entries), how often each extension does, and the most
frequent extension, which tells whether the pair only lives inside it.

Tasks count blocks of words and send the stripes packed, in buckets, so that a
merging task holds one bucket at a time. Stripes of pairs of very frequent words
are spread over all buckets by their next word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.text import LOWER, byte_set, distinct, mix, slices, spans, text_bytes, window_hashes, word_hashes

LEAST = 10  # occurrences of a phrase
SHARE = 50  # per cent of a phrase's occurrences inside a longer one that make it redundant
BEST = 2_000
NO_LANGUAGE = "und"
WORDS = 1_000_000  # words counted at once, and entries that a bucket should hold
FREQUENT = 100_000  # words at most whose pairs are spread over buckets
_BREAKS = byte_set(*((ord(c), ord(c)) for c in ".,;:!?"), (0x0A, 0x0D))
_WORD_BYTES = ~(_BREAKS | byte_set((0x20, 0x20), (0x09, 0x09)))
_END = np.uint64(0)  # stands for the next word at the end of a piece

_STRIPES = "bucket long, first binary, second binary, sizes binary, next binary, counts binary"


def _runs(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts."""
    new = np.ones(len(sorted_columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in sorted_columns])
    return np.flatnonzero(new)


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Word numbers, which differ between languages, the number of the piece
    of text each word is in, its bounds, its row, and all bytes."""
    data, offsets = text_bytes(batch.column("text"))
    data = LOWER[data]
    starts, ends, first = spans(data, offsets, _WORD_BYTES)
    row = np.repeat(np.arange(batch.num_rows), np.diff(first))
    names = batch.column("lang").dictionary_encode()
    salts = word_hashes(*_joined(names.dictionary.to_pylist()), kind=1)
    numbers = mix(word_hashes(data, starts, ends) ^ salts[names.indices.to_numpy()][row])
    numbers[numbers == _END] = 1
    piece = np.cumsum(_BREAKS[data])[starts] + row if len(starts) else row
    return numbers, piece, starts, ends, row, data


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(pa.array([f"{t} " for t in texts], pa.string()))
    return data, offsets[:-1], offsets[1:]


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string").alias("text"))


def word_counts(docs: DataFrame) -> DataFrame:
    """(number, lang, word, n): occurrences of each word in each language. The
    row without a word counts all words of the language."""

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        texts: list[tuple[int, str, str | None]] = []

        def packed() -> pa.RecordBatch:
            columns = [pa.array([t[0] for t in texts], pa.int64()), pa.array([t[1] for t in texts], pa.string()), pa.array([t[2] for t in texts], pa.string()), pa.array([seen[t[0]] for t in texts], pa.int64())]
            return pa.record_batch(columns, ["number", "lang", "word", "n"])

        for batch in slices(rows, "text", 8 << 20):
            numbers, _, starts, ends, row, data = _words(batch)
            lang = batch.column("lang")
            values, at, counts = np.unique(numbers.view(np.int64), return_index=True, return_counts=True)
            text = data.tobytes()
            for value, n, i in zip(values.tolist(), counts.tolist(), at.tolist(), strict=True):
                if value in seen:
                    seen[value] += n
                else:
                    seen[value] = n
                    texts.append((value, lang[int(row[i])].as_py(), text[starts[i]:ends[i]].decode()))
            names = lang.dictionary_encode()
            for i, n in enumerate(np.bincount(names.indices.to_numpy()[row], minlength=len(names.dictionary)).tolist()):
                if n:
                    yield pa.record_batch([pa.array([0]), pa.array([names.dictionary[i].as_py()]), pa.array([None], pa.string()), pa.array([n])], ["number", "lang", "word", "n"])
            if len(texts) > WORDS // 2:
                yield packed()
                seen, texts = {}, []
        if texts:
            yield packed()

    found = _rows(docs).mapInArrow(count, "number long, lang string, word string, n long")
    return found.groupBy("number", "lang", "word").agg(F.sum("n").alias("n"))


def _stripes(first: np.ndarray, second: np.ndarray, after: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Counts of (first, second, next) merged into stripes: starts of stripes,
    then first, second, next and counts of all entries, in order."""
    key = mix(mix(first) + second)
    order = np.lexsort((after, key))
    first, second, after, key = first[order], second[order], after[order], key[order]
    new = _runs(key, first, second, after)
    counts = np.add.reduceat(counts[order], new) if len(new) else counts
    return _runs(key[new], first[new], second[new]), first[new], second[new], after[new], counts


def packed_stripes(docs: DataFrame, buckets: int, frequent: np.ndarray) -> DataFrame:
    """The stripes of each block of words, one packed row for each bucket."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def pack(parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        numbers, piece = (np.concatenate(x) for x in zip(*parts, strict=True))
        pair = np.flatnonzero(piece[1:] == piece[:-1])
        third = np.append(numbers, _END)[pair + 2]
        third[np.append(piece, -1)[pair + 2] != piece[pair]] = _END
        _, first, second, after, counts = _stripes(numbers[pair], numbers[pair + 1], third, np.ones(len(pair), np.int64))
        both = np.isin(first, shared.value) & np.isin(second, shared.value)
        bucket = mix(mix(first + np.uint64(1)) ^ second ^ np.where(both, mix(after), _END)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        first, second, after, counts, bucket = first[order], second[order], after[order], counts[order], bucket[order]
        stripe = _runs(bucket, first, second)
        sizes = np.diff(np.append(stripe, len(first)))
        edges = _runs(bucket)
        for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(first)], strict=True):
            mine = slice(*np.searchsorted(stripe, [a, b]))
            columns = [first[stripe[mine]], second[stripe[mine]], sizes[mine].astype(np.uint32), after[a:b], counts[a:b].astype(np.uint32)]
            yield pa.record_batch([pa.array([int(bucket[a])]), *(pa.array([c.tobytes()], pa.binary()) for c in columns)], ["bucket", "first", "second", "sizes", "next", "counts"])

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, pieces = [], 0, 0
        for batch in slices(rows, "text", 4 << 20):
            numbers, piece, *_ = _words(batch)
            if len(numbers):
                parts.append((numbers, piece + pieces))
                size, pieces = size + len(numbers), pieces + int(piece[-1]) + 1
            if size >= WORDS:
                yield from pack(parts)
                parts, size = [], 0
        if parts:
            yield from pack(parts)

    return _rows(docs).mapInArrow(count, _STRIPES)


def merged_stripes(packed: DataFrame, buckets: int, frequent: np.ndarray, least: int = LEAST) -> DataFrame:
    """(first, second, next, n, most): the entries of merged stripes that reach
    `least`. A row without a next word has the sum of a stripe, or of its part
    in a bucket, and its most frequent extension there."""
    shared = packed.sparkSession.sparkContext.broadcast(frequent)

    def merge(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        read = lambda name, kind: np.concatenate([np.frombuffer(x.as_py(), kind) for batch in rows for x in batch.column(name)])
        sizes = read("sizes", np.uint32)
        stripe, first, second, after, counts = _stripes(np.repeat(read("first", np.uint64), sizes), np.repeat(read("second", np.uint64), sizes), read("next", np.uint64), read("counts", np.uint32).astype(np.int64))
        total, most = np.add.reduceat(counts, stripe), np.maximum.reduceat(np.where(after != _END, counts, 0), stripe)
        partial = np.isin(first[stripe], shared.value) & np.isin(second[stripe], shared.value)
        kept = (total >= least) | partial
        stripe, total, most = stripe[kept], total[kept], most[kept]
        often = np.flatnonzero((counts >= least) & (after != _END))
        columns = [np.concatenate([a[stripe], a[often]]).view(np.int64) for a in (first, second)]
        following = pa.array(np.concatenate([stripe * 0, after[often].view(np.int64)]), mask=np.arange(len(stripe) + len(often)) < len(stripe))
        return pa.record_batch([*map(pa.array, columns), following, pa.array(np.concatenate([total, counts[often]])), pa.array(np.concatenate([most, often * 0]))], ["first", "second", "next", "n", "most"])

    def buckets_in_turn(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in rows:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                if held and held[0].column("bucket")[0] != row.column("bucket")[0]:
                    yield merge(held)
                    held = []
                held.append(row)
        if held:
            yield merge(held)

    dealt = packed.repartition(min(buckets, 100_000), "bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(buckets_in_turn, "first long, second long, next long, n long, most long")


def _score(left: str, right: str) -> Column:
    """Millionths of how often the parts of a phrase meet: whole numbers of up
    to 38 digits, rounded down. The quotient is at most a million."""
    a, l, r = (F.col(name).cast("decimal(15,0)") for name in ("a", left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), l * r)


def phrases(docs: DataFrame, least: int = LEAST, share: int = SHARE, best: int = BEST) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the `best` phrases of two or
    three words of each language.

    Words are separated by spaces and tabs, A-Z lower-cased; no phrase crosses
    one of .,;:!? or a line break. a, l and r count the phrase and the two parts
    of its weakest cut, n all words of the language; score is a*a/(l*r) in
    millionths. Only phrases that occur `least` times count, and a pair is left
    out if one phrase of three words holds `share` per cent of its occurrences.
    Equal scores are ordered by a, then by phrase. A null language is
    NO_LANGUAGE, a null text is empty, and each row counts, also where rows
    repeat. Needs a checkpoint folder that all executors share."""
    words = word_counts(docs).where(F.col("word").isNull() | (F.col("n") >= least)).checkpoint()
    sizes = words.where("word IS NULL").select("lang", F.col("n").alias("words"))
    words = words.where("word IS NOT NULL").select("number", "lang", "word", "n")
    total = sizes.agg(F.sum("words")).first()[0] or 0
    buckets = total // WORDS + 1
    often = words.where(F.col("n") >= max(WORDS // 4, total // FREQUENT)).select("number").collect()  # at most FREQUENT rows
    frequent = np.array([r.number for r in often], np.int64).view(np.uint64)
    stripes = merged_stripes(packed_stripes(docs, buckets, frequent), buckets, frequent, least).checkpoint()

    triples = stripes.where("next IS NOT NULL").select("first", "second", F.col("next").alias("third"), F.col("n").alias("a"))
    before = triples.groupBy(F.col("second").alias("first"), F.col("third").alias("second")).agg(F.max("a").alias("most_before"))
    pairs = (stripes.where("next IS NULL").groupBy("first", "second").agg(F.sum("n").alias("a"), F.max("most").alias("most")).where(F.col("a") >= least)
             .join(words.select(F.col("number").alias("first"), "lang", F.col("word").alias("word1"), F.col("n").alias("n1")), "first")
             .join(words.select(F.col("number").alias("second"), F.col("word").alias("word2"), F.col("n").alias("n2")), "second").checkpoint())
    longer = F.greatest("most", F.coalesce("most_before", F.lit(0)))
    two = (pairs.join(before, ["first", "second"], "left").where((longer < least) | (100 * longer < share * F.col("a")))
           .select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", F.col("n1").alias("l"), F.col("n2").alias("r"), _score("n1", "n2").alias("score")))
    ahead = pairs.select("first", "second", "lang", "word1", "word2", "n1", F.col("a").alias("n12"))
    behind = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("word2").alias("word3"), F.col("n2").alias("n3"), F.col("a").alias("n23"))
    cut = triples.join(ahead, ["first", "second"]).join(behind, ["second", "third"]).withColumns({"early": _score("n1", "n23"), "late": _score("n12", "n3")})
    early = F.col("early") <= F.col("late")
    three = cut.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", F.when(early, F.col("n1")).otherwise(F.col("n12")).alias("l"),
                       F.when(early, F.col("n23")).otherwise(F.col("n3")).alias("r"), F.least("early", "late").alias("score"))
    top = two.unionByName(three).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for keys in (["lang", "part"], ["lang"]):  # a frequent language is first ranked in parts
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase"))
        top = top.withColumn("rank", rank).where(F.col("rank") <= best)
    return top.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score")


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of each language in the stored documents."""
    return phrases(spark.read.parquet(f"{tables}/documents.parquet"))
