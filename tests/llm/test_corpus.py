"""Text operators against direct computations in Python, on small made-up rows."""

import collections
import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from contrail.llm import bpe, chat, decontaminate, language, line_dedup, passage_dedup, simhash, spot_signatures, toxicity

from ..conftest import tables

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
COMMON = "this common line stands in many documents"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Invented texts: copies, near copies, shared lines and passages, nulls."""
    r = random.Random(5)
    words = ["alpha", "Beta", "gamma", "délta", "eps", "zeta,", "eta", "theta"] + [f"w{i}" for i in range(300)]
    long = [" ".join(r.choice(words) for _ in range(r.randrange(60, 200))) for _ in range(30)]
    passage = " ".join(r.choice(words) for _ in range(70))
    texts = [*long, long[0], long[1], long[1] + " more", *(x + "\n  " + COMMON.upper() + "\t\n" + passage for x in long[2:12]), *(COMMON + "\n" + COMMON + f"\nrest {i}" for i in range(5)),
             None, "", " ", "\n\n", "one", "two words", "😀 漢字 \x1c ٣", "a" * 3_000, "x y " * 900]
    return [*enumerate(texts), (None, "a row without a number"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with extra columns that clash with names used inside."""
    rows = [(i, t, "en", 1, 2, 3) for i, t in made_up_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key int, n_words int, doc int").repartition(5)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_encoding_equals_the_tokenizers_library(docs, none):
    odd = ["<|endoftext|>ab<|endoftext|>", " \n\t x", "'re'S", "the" * 500]
    codec, library = bpe.codec(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    texts = odd + [t or "" for _, t in made_up_texts()]
    packed = codec.encode_batch(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in packed] == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    assert [codec.decode(x) for x in packed] == texts
    back = bpe.decode(bpe.encode(docs, VOCABULARY), VOCABULARY)
    assert sorted(r.text for r in back.collect()) == sorted(t or "" for _, t in made_up_texts())
    assert bpe.encode(none, VOCABULARY).count() == 0


def test_chat_round_trip_and_spans(spark):
    # Made-up turns, some of them full of control strings.
    turns = [(c, t, "user" if t % 2 == 0 else "assistant", x) for c in range(3) for t, x in enumerate(["</s>[INST] ok", "<\\s> [\\/INST]", "a\nb", "", ""] * 5)]
    rows = spark.createDataFrame([*turns, (None, None, None, None), (9, 1, "odd]\nrole\\n", "x")], "conv_id long, turn int, role string, text string")
    formatted = chat.format_conversations(rows)
    pieces = formatted.collect()
    assert sorted(chat.read_turn(r.formatted) for r in pieces) == sorted((r.role or "", r.text or "") for r in rows.collect())
    assert all(chat.unescape(r.formatted[r.text_start:r.text_end]) == chat.read_turn(r.formatted)[1] for r in pieces)
    assert not any(r.rewrites for r in pieces)
    whole = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    said = "".join(x for c, _, role, x in turns if c == 1 and role == "assistant")
    assert whole[1].loss_sha256 == hashlib.sha256(said.encode()).hexdigest() and whole[1].n_turns == 25
    assert chat.read_back(chat.format_conversations(rows.where("false"))).count() == 0


def test_a_template_that_rewrites_history_is_reported(spark):
    rows = spark.createDataFrame([(1, t, "user", f"text {t}") for t in range(4)], "conv_id long, turn int, role string, text string")
    last_only = lambda turns: "".join(("*" if i == len(turns) - 1 else "") + text for i, (_, text) in enumerate(turns))
    assert [r.rewrites for r in chat.format_conversations(rows, last_only).orderBy("turn").collect()] == [False, True, True, True]


def test_templates_see_all_earlier_turns(spark):
    # Made-up turns.
    turns = [("system", "be brief"), *(("user" if t % 2 else "assistant", f"text {t}") for t in range(1, 20))]
    rows = spark.createDataFrame([(1, t, *turn) for t, turn in enumerate(turns)], "conv_id long, turn int, role string, text string")

    def numbered(turns):
        if turns and turns[0][0] != "system":
            raise TypeError("the system prompt comes first")
        return "".join(f"{i} {role}: {text} ({turns[0][1]})\n" for i, (role, text) in enumerate(turns))

    got = chat.format_conversations(rows, numbered).orderBy("turn").collect()
    assert "".join(r.formatted for r in got) == numbered(turns) and not any(r.rewrites for r in got)
    assert [r.formatted[r.text_start:r.text_end] for r in got[1:]] == [text for _, text in turns[1:]]
    first_changes = lambda turns: ("long " if len(turns) > 12 else "") + "".join(text for _, text in turns)
    assert [r.turn for r in chat.format_conversations(rows, first_changes).collect() if r.rewrites] == [12]


def test_near_duplicates(docs, none):
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).where("doc_id IS NOT NULL").collect()}
    prints = {}
    for i, text in made_up_texts():
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[k:k + 3]), 42) for k in range(max(1, len(w) - 2))] if w else []
        if i is not None:
            prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {i: (r.fingerprint % 2**64, r.component_id) for i, r in got.items()} == {i: (p, root[i]) for i, p in prints.items()}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*root.values(), None}
    assert simhash.drop_near_duplicates(none).count() == 0


def test_crowded_blocks_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 5)
    prints = spark.createDataFrame([(x,) for x in [*range(64), *(1000 << 40 | 1 << i for i in range(30))]], "fingerprint long")
    roots = simhash.components(simhash.links(prints)).collect()
    assert len(roots) == 92 and {r.root for r in roots} == {0, 1000 << 40 | 1}


@pytest.mark.parametrize("window", [10, 3])
def test_benchmark_matches(spark, docs, none, window, monkeypatch):
    texts = dict(made_up_texts())
    items = [("a", texts[3][20:200]), ("b", texts[3][20:200]), ("c", "two, WORDS!"), ("d", None), ("e", ""), (None, "one"), ("a", texts[3][20:200])]
    passages = collections.defaultdict(set)
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for item, text in items:
        w = pattern.findall(lower(text))
        n = min(window, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            passages[tuple(w[k:k + n])].add(item or "")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    want = {}
    for i, text in made_up_texts():
        w, hit, found = pattern.findall(lower(text)), set(), set()
        for n in {*map(len, passages)}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in passages:
                    hit.update(range(k, k + n))
                    found |= passages[tuple(w[k:k + n])]
        if i is not None:
            want[i] = len(w), hit, found
    for block in (decontaminate.BLOCK, 100):  # one block, several
        monkeypatch.setattr(decontaminate, "BLOCK", block)
        got = {r.doc_id: (r.n_words, {x for s in r.spans for x in range(s.start, s.end)}, {*r.item_ids}) for r in decontaminate.matches(docs, benchmark, window).where("doc_id IS NOT NULL").collect()}
        assert got == want
        clean = decontaminate.drop_contaminated(docs, benchmark, window)
        assert {r.doc_id for r in clean.collect()} - {None} == {i for i, (_, hit, _) in want.items() if not hit}
    assert decontaminate.matches(none, benchmark).count() == 0
    assert decontaminate.drop_contaminated(docs, benchmark.where("false")).count() == docs.count()


def test_repetitive_texts_are_matched_quickly():
    items = decontaminate.Items(["a", "b"], ["no " * 1_000, "no " * 30 + "yes"], 10)
    start = time.perf_counter()
    lengths, found = items.find(pa.array(["no " * 20_000 + "yes", "no " * 12, "yes no"]))
    assert time.perf_counter() - start < 2
    assert lengths.tolist() == [20_001, 12, 2]
    assert [(t, x, sorted(ids), longest) for t, x, ids, longest in found] == [(0, [(0, 20_001)], ["a", "b"], 1_000), (1, [(0, 12)], ["a", "b"], 12)]


def test_longest_matches(spark):
    """The longest run of words that a document shares with any item it holds."""
    r = random.Random(4)
    text = lambda n: [r.choice("abcd") for _ in range(n)]
    items, docs = [text(r.randrange(2, 40)) for _ in range(12)], [text(r.randrange(1, 90)) for _ in range(40)]
    docs += [text(5) + x + text(5) for x in items]
    within = lambda part, whole: any(whole[i:i + len(part)] == part for i in range(len(whole) - len(part) + 1))
    rows = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(docs)], "doc_id long, text string")
    got = decontaminate.matches(rows, spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string"), 6).collect()
    for row in got:
        doc, want = docs[row.doc_id], 0
        for x in items:
            for n in range(min(6, len(x)), len(x) + 1):
                if any(within(x[i:i + n], doc) for i in range(len(x) - n + 1)):
                    want = max(want, n)
        assert row.longest_match == want


@pytest.mark.parametrize("block", [decontaminate.BLOCK, 10])
def test_rows_with_one_number_are_matched_apart(spark, block, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK", block)
    docs = spark.createDataFrame([(1, "one two"), (1, "x three four"), (None, "one two"), (None, "y")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "one two"), ("b", "three four")], "item_id string, text string")
    got = [(r.doc_id or 0, r.n_words, [tuple(x) for x in r.spans], r.item_ids) for r in decontaminate.matches(docs, items).collect()]
    assert sorted(got) == [(0, 1, [], []), (0, 2, [(0, 2)], ["a"]), (1, 2, [(0, 2)], ["a"]), (1, 3, [(1, 3)], ["b"])]


@pytest.mark.parametrize("hot", [10_000, 2])
def test_repeated_passages(docs, none, hot, monkeypatch):
    monkeypatch.setattr(passage_dedup, "HOT", hot)
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in made_up_texts() if i is not None}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    got = {r.doc.doc_id: (r.text, r.n_removed) for r in passage_dedup.drop_repeated_passages(docs).collect()}
    for i, w in words.items():
        gone = {x for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for x in range(k, k + 50)}
        assert got[i] == (" ".join(x for k, x in enumerate(w) if k not in gone), len(gone))
    assert passage_dedup.drop_repeated_passages(none).count() == 0


def test_a_thinly_spread_passage_counts_as_common(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "HOT", 5)
    found, hot_repeats = [], passage_dedup._hot_repeats
    monkeypatch.setattr(passage_dedup, "_hot_repeats", lambda *args: found.append(1) or hot_repeats(*args))
    passage = " ".join(f"word{i}" for i in range(60))
    docs = spark.range(12, numPartitions=12).select(F.col("id").alias("doc_id"), F.lit(passage).alias("text"))
    assert {r.doc_id for r in passage_dedup.repeated_passages(docs).collect()} == {*range(1, 12)} and found


def test_repeated_lines(docs, none):
    holders = collections.defaultdict(set)
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    for i, text in made_up_texts():
        for line in (text or "").split("\n") if i is not None else ():
            holders[key(line)].add(i)
    got = {r.doc.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    for i, text in made_up_texts():
        if i is not None:
            assert got[i] == "\n".join(x for x in (text or "").split("\n") if len(key(x)) < 20 or len(holders[key(x)]) < 3 or i == max(holders[key(x)]))
    assert line_dedup.drop_repeated_lines(none).count() == 0


def test_different_texts_under_one_number_stay(spark):
    r = random.Random(6)
    text = lambda: " ".join(f"w{r.randrange(500)}" for _ in range(80))
    a, b, c, d = (text() for _ in range(4))
    rows = spark.createDataFrame([(1, a), (1, b), (1, b), (2, a), (3, c), (3, c), (None, d), (None, d)], "doc_id long, text string").withColumn("content", F.lit(5))
    kept = [(x.doc_id or 0, x.text) for x in simhash.drop_near_duplicates(rows).collect()]
    assert sorted(kept) == sorted([(1, a), (1, b), (3, c), (0, d), (0, d)])


def test_text_numbers_order_documents(docs):
    """Ids that sort like the numbers, but are no numbers."""
    named = docs.withColumn("doc_id", F.format_string("doc-%05d", "doc_id")).where("doc_id NOT LIKE '%null'")
    for drop in (line_dedup.drop_repeated_lines, passage_dedup.drop_repeated_passages):
        want = {f"doc-{r.doc.doc_id:05}": r.text for r in drop(docs.where("doc_id IS NOT NULL")).collect()}
        assert {r.doc.doc_id: r.text for r in drop(named).collect()} == want


def test_the_pipeline_takes_text_numbers(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(f"{tables('sf0.001')}/{name}.parquet")
        table = table if name == "benchmark" else table.withColumn("doc_id", F.concat(F.lit("d"), "doc_id"))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.schema["doc_id"].dataType.simpleString() == "string" and out.count() > 100


def test_decoding_replaces_a_text_column(docs):
    tokens = bpe.encode(docs, VOCABULARY).withColumn("text", F.lit("other"))
    assert bpe.decode(tokens, VOCABULARY).columns.count("text") == 1


def test_encoding_forgets_only_the_older_words(monkeypatch):
    monkeypatch.setattr(bpe, "KEPT_WORDS", 20)
    codec = bpe.BytePairCodec(VOCABULARY)
    texts = [f"word{i} <|endoftext|> again" for i in range(100)]
    packed = [codec.encode_batch([t])[0] for t in texts]
    assert [codec.decode(x) for x in packed] == texts and len(codec.words) < 40


def test_a_common_line_may_spread_over_partitions(spark):
    r = random.Random(3)
    lines = [f"{COMMON} {i}" for i in range(2)]
    texts = [(i, "\n".join(r.choice(lines) for _ in range(r.randrange(4)))) for i in range(300)]
    got = {x.doc.doc_id: x.text for x in line_dedup.drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string").repartition(6)).collect()}
    last = {line: max(i for i, t in texts if line in t.split("\n")) for line in lines}
    assert got == {i: "\n".join(x for x in t.split("\n") if not x or last[x] == i) for i, t in texts}


def test_toxicity_on_unseen_documents(spark):
    docs, labels = (spark.read.parquet(f"{tables('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit(docs, labels.where(~unseen))
    rows = toxicity.score(docs, model).join(labels.where(unseen), "doc_id").select("toxicity", "toxic").collect()
    found = [r.toxic for r in rows if r.toxicity >= toxicity.THRESHOLD]
    assert sum(found) / len(found) > 0.9 and sum(found) / sum(r.toxic for r in rows) > 0.8


def test_toxicity_without_labels_or_texts(docs, none, spark):
    model = toxicity.fit(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int").where("false"))
    assert all(0 <= r.toxicity <= 1 for r in toxicity.score(docs, model).collect())
    assert toxicity.score(none, model).count() == 0


def test_languages_on_unseen_documents(spark, none):
    docs = spark.read.parquet(f"{tables('sf0.01')}/documents.parquet")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit(docs.where(~unseen))
    rows = language.identify(docs, model).join(docs.where(unseen).select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    # A made-up text in two languages, one text without letters, and a null.
    texts = {r.lang: r.text for r in docs.where("length(text) BETWEEN 900 AND 2000 AND lang IN ('en', 'de')").collect()}
    odd = spark.createDataFrame([(1, texts["en"] + "\n" + texts["de"]), (2, "12 — 😀"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify(odd, model).collect()}
    assert {*got[1].languages} == {"en", "de"} and got[2].lang_pred == got[3].lang_pred == language.UNKNOWN
    assert language.identify(none, model).count() == 0


def test_spot_signatures(spark):
    a = "The cat sat on the old mat. A dog barked at the postman, and the postman ran to his van."
    rows = [(1, a, a.upper().replace(".", "!"), a.replace("postman", "milkman")), (2, None, "", "the of and"), (3, "no anchors here whatsoever", "other content words entirely", a)]
    got = {r.doc_id: r for r in spot_signatures.compare(spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_text string")).collect()}
    assert got[1].near_edited == 1 and got[1].fingerprint == got[1].edited_fingerprint and 0.2 < got[1].near_next < 1
    assert got[2].near_edited == 1 and got[2].near_next == 0 and got[3].near_edited == got[3].near_next == 0
    assert all(len(r.fingerprint) % 8 == 0 and r.fingerprint for r in got.values())


@pytest.mark.parametrize(("threshold", "bucket", "frequent"), [(0.8, 10_000, 1_000), (0.5, 3, 5)])
def test_groups_of_similar_signature_sets(spark, docs, none, threshold, bucket, frequent, monkeypatch):
    monkeypatch.setattr(spot_signatures, "BUCKET", bucket)
    monkeypatch.setattr(spot_signatures, "FREQUENT", frequent)
    # Made-up near copies: texts of 8, 60 and 900 sentences with some of them replaced.
    r = random.Random(8)
    copies = []
    for size in (8, 60, 900):
        base = [f"the {r.choice('abcdef')}{i} was seen" for i in range(size)]
        copies += [(size * 1_000 + k, " ".join(f"the x{k}{i} was seen" if r.random() < k / 150 else x for i, x in enumerate(base))) for k in range(25)]
    rows = docs.select("doc_id", "text", "key").unionByName(spark.createDataFrame([*copies, (7, copies[0][1])], "doc_id long, text string").withColumn("key", F.lit(1)))
    found = [(x.doc_id, frozenset(x.s)) for x in rows.where("doc_id IS NOT NULL").select("doc_id", spot_signatures.signatures(F.col("text")).alias("s")).collect()]
    root = {s: s for _, s in found}

    def top(s):
        while root[s] != s:
            s = root[s]
        return s

    for a in root:
        for b in root:
            if len(a & b) >= threshold * len(a | b):
                root[top(a)] = top(b)
    groups = collections.defaultdict(list)
    for i, s in found:
        groups[top(s)].append(i)
    want = sorted((i, min(ids), len(ids)) for ids in groups.values() if len(ids) > 1 for i in ids)
    got = sorted(tuple(x) for x in spot_signatures.similar_groups(rows, threshold).collect())
    assert len(want) > 50 and len(groups) > 20 and got == want
    assert spot_signatures.similar_groups(none).count() == 0


def test_near_copies_do_not_meet_in_all_pairs(spark, monkeypatch):
    # Made-up near copies of one text: each has 6 of 100 sentences replaced.
    r, n, compared, links = random.Random(3), 200, [], spot_signatures._links
    rows = []
    for k in range(n):
        own = set(r.sample(range(100), 6))
        rows.append((k, " ".join(f"the x{k}y{i} was seen" if i in own else f"the b{i} was seen" for i in range(100))))

    def counted(pairs, *rest):
        compared.append(pairs.select("a", "b").distinct().count())
        return links(pairs, *rest)

    monkeypatch.setattr(spot_signatures, "_links", counted)
    got = spot_signatures.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == n and {(x.class_id, x.n_class) for x in got} == {(0, n)}
    assert sum(compared) < 8 * n


def test_near_copies_that_few_leaders_reach_do_not_meet_in_all_pairs(spark, monkeypatch):
    # Made-up near copies of one text: most have 9 of 100 sentences replaced and are alike only to those with 2.
    r, n, met, links = random.Random(3), 400, [], spot_signatures._links
    rows = []
    for k in range(n):
        own = set(r.sample(range(100), 2 if r.random() < 0.1 else 9))
        rows.append((k, " ".join(f"the x{k}y{i} was seen" if i in own else f"the b{i} was seen" for i in range(100))))

    def counted(pairs, *rest):
        met.append(pairs.count())
        return links(pairs, *rest)

    monkeypatch.setattr(spot_signatures, "_links", counted)
    got = spot_signatures.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == n and {(x.class_id, x.n_class) for x in got} == {(0, n)}
    assert sum(met) < 20 * n


def test_pipeline_keeps_columns_and_encodes_what_is_left(spark):
    docs = spark.read.parquet(f"{tables('sf0.01')}/documents.parquet")
    lines = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert lines.schema.names == docs.schema.names and lines.where("n_chars != length(text)").count() == 0
    out = corpus_pipeline.run(spark, tables("sf0.01"))
    assert out.columns == ["doc_id", "n_tokens", "token_ids"] and 0.6 < out.count() / docs.count() < 1
