"""Document fingerprints from the words that follow common words.

Menus, captions and lists hold few articles and prepositions, running text is
full of them. So a text is described by its spot signatures: short chains of
content words that follow such common words. The fingerprint is their set, and
the likeness of two texts is the Jaccard similarity of their sets. Texts that
are alike have sets of similar length, which differ in few chains. Dealt into
more parts than that, such sets have a whole part in common, so only sets that
do are compared when all are searched.
Everything here is built from Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.components import components

CHAIN = 3  # content words in a chain at most
SIMILARITY = 0.8
BUCKET = 10_000  # sets with a part in common that a task compares with as many others
FREQUENT = 1_000  # commonest parts, at which sets meet only if they have few others
CROWDED = 30  # sets with a part in common that are compared in all pairs at once
LEADERS = 8  # sets of a crowded part that its others are compared with first
SMALL = 1_000_000  # rows of a few numbers each that are sent to all executors at most
ROUNDING = 1e-9
#: The commonest words of English, French, German and Spanish.
COMMON_WORDS = (
    "a an and are as at be but by for from has have he her his in is it its not of on or she that the their they this to was were which will with you "
    "au aux avec ce dans des du elle en est et il la le les mais ne nous ou par pas pour que qui sa se ses son sur une un vous "
    "als auch auf aus bei das dem den der die ein eine einen er es für ich im ist mit nach nicht sich sie sind so und von war wie wir zu zum zur "
    "al como con de del el ella ellos era esta este las lo los más no o para pero por se sin su sus una y").split()


def _any_word(words: list[str]) -> str:
    """A pattern for any of the words that looks at their first letter once."""
    ends: dict[str, list[str]] = {}
    for word in dict.fromkeys(words):
        ends.setdefault(word[0], []).append(word[1:])
    return "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in ends.items())


def signatures(text: Column) -> Column:
    """The sorted distinct hashes of a text's chains, as 32-bit numbers.

    Long runs of content words make several chains. Case and punctuation do
    not count. A text without content words, such as an empty or a null one,
    has one chain, which tells only how many common words it has."""
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]++", " "), F.lit(" "))
    anchored = F.regexp_replace(plain, f" (?:{_any_word(COMMON_WORDS)})(?= )", " |")
    chains = F.regexp_extract_all(anchored, F.lit(rf"[^ |]++(?: [^ |]++){{0,{CHAIN - 1}}}+|^[ |]++$"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(chains, lambda chain: F.hash(chain))))


def fingerprint(signature: Column) -> Column:
    """A signature set as text: eight hexadecimal digits for each number."""
    return F.lower(F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(2**32 - 1))), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """The Jaccard similarity of two signature sets, from 0 to 1."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def compare(rows: DataFrame) -> DataFrame:
    """Fingerprint documents and versions of them: doc_id, text, edited_text
    and next_text give doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next, the likeness of text to each
    of the others. Null texts count as empty."""
    size, digest = F.length(F.coalesce("text", F.lit(""))).cast("long"), F.sha2(F.coalesce("edited_text", F.lit("")), 256)
    signed = rows.select("doc_id", size.alias("n_chars"), digest.alias("edited_sha256"), *[signatures(F.col(c)).alias(c) for c in ("text", "edited_text", "next_text")])
    return signed.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("text")).alias("fingerprint"), fingerprint(F.col("edited_text")).alias("edited_fingerprint"),
        likeness(F.col("text"), F.col("edited_text")).alias("near_edited"), likeness(F.col("text"), F.col("next_text")).alias("near_next"))


def _sketch(signature: Column, words: Column) -> Column:
    """64 x words bits, each telling whether an odd number of chains falls on
    it. Sets differ in at least as many chains as their sketches do in bits."""
    def word(k: Column) -> Column:
        return F.aggregate(F.filter(signature, lambda x: F.pmod(x, words) == k), F.lit(0).cast("long"), lambda bits, x: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), (F.hash(x).bitwiseAND(63)))))
    return F.transform(F.sequence(F.lit(0), words - 1), word)


def small(rows: DataFrame) -> DataFrame:
    """The rows, stored, and sent to all executors in joins if they are few."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= SMALL else rows


def _near_in_length(threshold: float) -> Column:
    return F.least("a_size", "b_size") >= F.greatest("a_size", "b_size") * threshold - ROUNDING


def _may_be_alike(threshold: float) -> Column:
    """Whether lengths and sketches leave it open that the sets a and b are alike."""
    differ = F.aggregate(F.zip_with("a_bits", "b_bits", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, x: n + x)
    return _near_in_length(threshold) & (differ <= (F.col("a_size") + F.col("b_size")) * ((1 - threshold) / (1 + threshold)) + ROUNDING)


def _parts(sets: DataFrame, threshold: float) -> DataFrame:
    """(set, size, range, differ, parts, chains, bits) for each set and range of lengths in
    which it meets others: hashes of its parts and of its single chains, sorted, and a sketch
    of about as many bits as sets of that range have chains.

    Sets that are alike are in the same range or in the next one. In a range
    they differ in at most `differ` chains, and each chain can spoil one part."""
    length = F.floor(F.log("size") / (-math.log(threshold) * (1 + ROUNDING)))
    ranges = F.array_distinct(F.array(F.floor(length / 2), F.floor((length + 1) / 2)))
    longest, apart = F.pow(F.lit(1 / threshold), 2 * (F.col("range") + 1)), (1 - threshold) / (1 + threshold)
    most = F.floor(2 * longest * apart + ROUNDING)
    dealt = (sets.select("set", "size", "signature", F.explode(ranges).alias("range"))
             .withColumns({"differ": F.floor((F.col("size") + F.least(F.col("size") / threshold, longest)) * apart + ROUNDING).cast("int"), "n_parts": most + 2 + F.ceil(F.sqrt(most))})
             .where("differ > 0").withColumn("dealt", F.sort_array(F.transform("signature", lambda x: F.pmod(x.cast("long"), F.col("n_parts")) * 2**32 + x + 2**31))))
    part = F.transform("dealt", lambda x: F.shiftright(x, 32))
    starts = F.filter(F.sequence(F.lit(1), F.col("size")), lambda i: (i == 1) | (F.get("part", i - 1) != F.get("part", i - 2)))
    whole = F.transform("starts", lambda start, i: F.xxhash64("range", F.slice("dealt", start, F.coalesce(F.get("starts", i + 1), F.col("size") + 1) - start)))
    few = F.size("starts") <= F.col("differ")  # all parts may be spoilt
    single = F.when(few, F.transform("signature", lambda x: F.xxhash64("range", x))).otherwise(F.array().cast("array<long>"))
    return (dealt.withColumn("part", part).withColumn("starts", starts)
            .select("set", "size", "range", "differ", _sketch(F.col("signature"), F.ceil(F.col("n_parts") / 16).cast("int")).alias("bits"), F.sort_array(whole).alias("parts"), F.sort_array(single).alias("chains")))


def _first_parts(parts: DataFrame, threshold: float) -> DataFrame:
    """(set, range, part): each set's first parts in an order that all sets share, as
    many as it takes for sets that are alike to have one in common. The FREQUENT
    commonest parts of the corpus come last in that order. Sets with too few
    parts for that meet at single chains as well."""
    top = parts.select(F.explode(F.concat("parts", "chains")).alias("part")).agg(F.call_function("approx_top_k", F.col("part"), F.lit(FREQUENT), F.lit(20 * FREQUENT)).alias("top")).first().top
    frequent = F.lit([x["item"] for x in reversed(top or [])]).cast("array<long>")

    def first(names: str, needed: Column) -> Column:
        return F.slice(F.concat(F.array_except(names, frequent), F.array_intersect(frequent, F.col(names))), F.lit(1), needed.cast("int"))

    chains = first("chains", F.col("size") - F.ceil(F.col("size") * threshold - ROUNDING) + 1)
    return parts.select("set", "range", F.explode(F.concat(first("parts", F.col("differ") + 1), chains)).alias("part"))


def _links(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose whole sets are alike."""
    pairs = pairs.select("a", "b").distinct().checkpoint()
    paired = sets.join(small(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()), "set", "left_semi")
    one, other = (paired.select(F.col("set").alias(x), F.col("signature").alias(f"{x}_signature")) for x in "ab")
    both = pairs.join(one, "a").join(other, "b")
    return both.where(likeness(F.col("a_signature"), F.col("b_signature")) >= threshold - ROUNDING).select("a", "b")


def _rooted(shared: DataFrame, links: DataFrame) -> DataFrame:
    """The rows with the root of each set's component of `links`."""
    roots = small(components(links).select(F.col("node").alias("set"), "root"))
    return shared.drop("root").join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))


def similar_groups(docs: DataFrame, threshold: float = SIMILARITY, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, class_id, n_class) for each document that has others like it:
    documents whose signature sets have a Jaccard similarity of `threshold`
    (above 0, below 1) or more are linked, and all that links connect share the
    least key of them. n_class counts them.

    Sets meet at their first parts, made for ranges of lengths so that those
    alike have a range in common. Lengths and sketches rule out most pairs before
    whole sets are compared. Each set is compared with a leader of each of its
    parts first, and in crowded parts then with several more. Afterwards only sets
    that are not yet connected are compared, and within a part the largest
    connected group only with the sets outside it, so a large group of near
    copies does not give all its pairs. The most crowded parts are compared
    piece by piece.

    Rows without a key are left out, null texts count as empty, and rows that
    repeat a key count each; with other texts they may be in several classes.
    Equal sets are told by a 64-bit hash. Needs a checkpoint folder that all
    executors share."""
    signed = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), signatures(F.col(text)).alias("signature")).withColumn("set", F.xxhash64("signature"))
    equal = (signed.groupBy("set").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.any_value("signature").alias("signature"))
             .withColumn("size", F.size("signature")).checkpoint())
    sets = equal.select("set", "size", "signature")

    parts = _parts(sets, threshold).checkpoint()
    first = _first_parts(parts, threshold)
    counts = first.groupBy("part").agg(F.count("*").alias("n")).where("n > 1")
    shared = first.join(small(counts), "part").checkpoint()
    own = ["set", "size", "bits"]
    sketches = parts.select("range", *own)
    a, b = (sketches.select("range", *[F.col(c).alias(x if c == "set" else f"{x}_{c}") for c in own]) for x in "ab")
    leaders = shared.groupBy("part").agg(F.min("set").alias("b"))
    led = shared.join(small(leaders), "part").where("set != b").select(F.col("set").alias("a"), "b", "range").distinct()
    near = _links(led.join(a, ["a", "range"]).join(b, ["b", "range"]).where(_may_be_alike(threshold)), sets, threshold).checkpoint()
    rooted = _rooted(shared, near)
    apart = rooted.groupBy("part").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most").select("part")
    met = rooted.join(small(apart), "part").join(sketches, ["set", "range"]).checkpoint()
    a, b = ([F.col(c).alias(x if c == "set" else f"{x}_{c}") for c in [*own, "root"]] for x in "ab")
    may_link = (F.col("a_root") != F.col("b_root")) & _may_be_alike(threshold)
    crowded, order = met.where(F.col("n") > CROWDED), F.xxhash64("part", "set")
    leaders = crowded.groupBy("part", F.pmod(order, F.lit(LEADERS))).agg(F.min_by(F.struct(*b), order).alias("leader")).select("part", "leader.*")
    near = near.unionByName(_links(crowded.select("part", *a).join(leaders, "part").where(may_link), sets, threshold)).checkpoint()

    rooted = _rooted(met, near)
    held = rooted.groupBy("part", "root").agg(F.count("*").alias("held"))
    main = held.groupBy("part").agg(F.max_by("root", "held").alias("main"), F.count("*").alias("roots")).where("roots > 1").select("part", "main")
    filed = rooted.join(small(main), "part").withColumn("pieces", F.ceil(F.col("n") / BUCKET).cast("int"))
    piece, every = F.pmod("set", "pieces").cast("int"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    one = filed.where("root != main").select("part", "main", *a, piece.alias("a_piece"), every.alias("b_piece"))
    other = filed.select("part", *b, piece.alias("b_piece"), every.alias("a_piece"))
    rest = one.join(other, ["part", "a_piece", "b_piece"]).where(((F.col("a") < F.col("b")) | (F.col("b_root") == F.col("main"))) & may_link)

    joined = components(near.unionByName(_links(rest, sets, threshold))).select(F.col("node").alias("set"), "root")
    rooted = equal.select("set", "id", "n").join(joined, "set", "left").withColumn("root", F.coalesce("root", "set"))
    named = rooted.groupBy("root").agg(F.min("id").alias("class_id"), F.sum("n").alias("n_class")).where("n_class > 1")
    found = rooted.join(named, "root").select("set", "class_id", "n_class")
    return signed.select("id", "set").join(found, "set").select(F.col("id").alias(key), "class_id", "n_class")
