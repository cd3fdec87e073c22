"""Lexical search, phrases and URL verdicts against direct computations in
Python, on small made-up rows."""

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from contrail.llm import collocations, lexical_search, url_filter


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Invented texts over few words, with copies, nulls and odd characters."""
    r = random.Random(3)
    words = ["red", "Red", "fox", "of", "the", "élan", "x1", "漢字", "a-b", "run", "new", "york", "city"] + [f"w{i}" for i in range(40)]
    rows = [" ".join(r.choices(words, [9] * 13 + [1] * 40, k=r.randrange(1, 90))) for _ in range(150)]
    rows = [re.sub(" ", lambda m: r.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "! "]), x) for x in rows]
    rows += [rows[0]] * 25 + ["new york city"] * 12 + ["Old new york"] * 3 + [None, "", " ", ".;\n", "the", "THE the", "x " * 3_000]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "fr", None, "und"][i % 4 if i % 5 else 0], 1, 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, word int, score int, item int").repartition(4)


def ranked(texts, item, best):
    """Scores by the definition, one document after the other."""
    term = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    counted = {i: collections.Counter(term.findall(lower(t))) for i, t in texts if t}
    counted = {i: c for i, c in counted.items() if c}
    total, words = len(counted), sum(c.total() for c in counted.values())
    found = []
    for i, c in counted.items():
        m = 75 + 25 * c.total() * total // words
        score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * sum(w in o for o in counted.values()) + 1))) * (1_000_000_000 * c[w] // (1000 * c[w] + 12 * m)) for w in term.findall(lower(item)) if w in c)
        if score > 0:
            found.append((-score, i))
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:best], 1)]


def test_search_ranks_like_a_direct_computation(spark, docs, texts, monkeypatch):
    # Small tiles, so that items, words and documents fill several of them.
    monkeypatch.setattr(lexical_search, "DOCS", 16)
    items = [("a", "the red fox"), ("b", "New York, new york; city"), ("c", None), ("d", "nothing known"), ("e", "the " * 900_000 + "fox"), ("f", "漢字 élan W1 w2 w3"), (None, "w5 w6"), ("b", "New York, new york; city")]
    table = spark.createDataFrame(items, "item_id string, text string").withColumn("rank", F.lit(0))
    got = collections.defaultdict(list)
    for r in lexical_search.search(docs, table).orderBy("rank").collect():
        got[r.item_id].append((r["rank"], r.doc_id, r.score))
    expected = {}
    for i, t in items:
        if i != "e" and (found := ranked([*enumerate(texts)], t, 20)):
            expected[i] = found
    long = ranked([*enumerate(texts)], "the fox", 1_000)
    assert {i: x for i, x in got.items() if i != "e"} == expected
    assert len(got["e"]) == 20 and {x[1] for x in got["e"]} <= {x[1] for x in long}
    assert got["e"][0][2] > 2**32
    assert lexical_search.search(docs.where("false"), table).count() == lexical_search.search(docs, table.where("false")).count() == 0


def test_search_in_blocks_changes_nothing(docs, spark, monkeypatch):
    items = spark.createDataFrame([(i, f"w{i} red w{i + 1} fox") for i in range(30)], "item_id long, text string")
    whole = sorted(lexical_search.search(docs, items, 5).collect())
    for name, value in (("BLOCK", 100), ("ITEMS", 2), ("WORDS", 3)):
        monkeypatch.setattr(lexical_search, name, value)
    assert sorted(lexical_search.search(docs, items, 5).collect()) == whole


def strongest(rows, best):
    """Phrases by the definition."""
    f, n = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                f.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    often = {p: a for p, a in f.items() if len(p) > 2 and a >= 10}
    found = collections.defaultdict(list)
    for (lang, *p), a in often.items():
        if len(p) == 2 and any(100 * b >= 50 * a and (list(q[1:3]) == p or list(q[2:]) == p) for q, b in often.items() if len(q) == 4 and q[0] == lang):
            continue
        score, _, left, right = min((1_000_000 * a * a // (f[lang, *p[:k]] * f[lang, *p[k:]]), k, f[lang, *p[:k]], f[lang, *p[k:]]) for k in range(1, len(p)))
        found[lang].append((-score, -a, " ".join(p).encode(), left, right))
    return {(lang, rank, p.decode(), -a, left, right, n[lang], -score) for lang, x in found.items() for rank, (score, a, p, left, right) in enumerate(sorted(x)[:best], 1)}


@pytest.mark.parametrize("words", [2_000_000, 200])
def test_phrases_equal_a_direct_count(docs, words, monkeypatch):
    # With few words in a block there are many buckets and spread stripes.
    monkeypatch.setattr(collocations, "WORDS", words)
    rows = [(r.lang, r.text) for r in docs.collect()]
    got = {tuple(r) for r in collocations.phrases(docs, best=40).collect()}
    assert got == strongest(rows, 40) and any(r[2].count(" ") == 2 for r in got)
    assert collocations.phrases(docs.where("false")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 900_000_000_000_001, 900_000_000_000_003, 999_999_999_999_999
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(collocations._score("l", "r").alias("score")).first()
    assert row.score == 1_000_000 * a * a // (left * right)


def test_urls_follow_the_longest_rule(spark):
    cases = {
        "https://m.example.org/en/2?x=1": ("m.example.org", "/en/2", "org/", "allow"),
        "http://Example.ORG/en/17#top": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://a.b.example.org/es/": ("a.b.example.org", "/es/", "example.org/es/", "block"),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
        "ftp://x.com/de/1://y.org/": ("x.com", "/de/1://y.org/", "com/de/", "block"),
        "http://x.org?a=/de/": ("x.org", "", None, None),
        "http://x.net/EN/a": ("x.net", "/EN/a", None, None),
        "no address": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = spark.createDataFrame([(i, url, "x", "y") for i, url in enumerate(cases)], "page_id long, url string, host string, score string")
    got = {r.page_id: r for r in url_filter.judge(rows).collect()}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")
    assert url_filter.judge(rows.where("false")).count() == 0
    assert {r.verdict for r in url_filter.judge(rows.where("page_id = 7")).collect()} == {"allow"}


def test_the_url_filter_learns_what_labels_have_in_common(spark):
    """Blocked addresses of this test are long, full of digits and parameters,
    or lie on one host ending; the filter has to find them among unseen hosts."""
    r = random.Random(9)
    rows = []
    for i in range(3_000):
        kind = r.randrange(3)
        name = "".join(r.choices("abcdefgh", k=6))
        url = [f"https://{name}.net/{name[:3]}/{r.choice('xyz')}", f"https://{name}.net/{r.randrange(10**12)}/a?x={i}&y={r.random()}", f"http://{name}.bad/{name}"][kind]
        rows.append((i, url, kind > 0))
    table = spark.createDataFrame(rows, "i int, url string, blocked boolean")
    model = url_filter.fit(table.where("i % 3 > 0"))
    judged = url_filter.blocked_likelihood(table.where("i % 3 = 0"), model).select((F.col("blocked") == (F.col("score") >= 0.5)).cast("int").alias("right"))
    assert judged.agg(F.avg("right")).first()[0] > 0.97


def test_entropy(spark):
    row = spark.createDataFrame([("aabb", ""), ("abcd", None)], "a string, b string").select(url_filter._entropy(F.col("a")).alias("e")).collect()
    assert [round(r.e, 9) for r in row] == [1.0, 2.0]
