"""Allow or block web addresses, by rules and by a filter learnt from them.

A rule names a host and the start of a path and decides every URL below it.
All other URLs are judged by gradient-boosted trees over what the address looks
like: lengths, depth, digits, entropy, parameters, and how often addresses with
the same ending of the host, or the same first part of the path, are blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: Verdict, and the host and start of the path that it holds for.
RULES = [
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
]

SAMPLE = 20_000  # labelled URLs to learn from at most
TREES, DEPTH = 20, 5
THRESHOLD = 0.5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ENDINGS = ("zone", "domain", "section")
_SHAPE = ("url_length", "host_length", "path_length", "depth", "digit_share", "entropy", "parameters")


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the path, A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, without parameters and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as (verdict, rule), or null. A rule fits its
    host and all subdomains where the path starts like the rule's. The rules
    are a list kept by hand: each URL is compared with one after the other."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, _, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(f"/{start}")
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character: equal characters are neighbours once sorted, and
    the length of each run gives its share."""
    characters = F.array_sort(F.filter(F.split(text, ""), lambda c: c != ""))
    start = F.struct(F.lit("").alias("last"), F.lit(0.0).alias("run"), F.lit(0.0).alias("sum"))
    done = lambda a: a["sum"] + F.when(a["run"] > 0, a["run"] * F.log2(a["run"])).otherwise(0.0)
    runs = F.aggregate(characters, start, lambda a, c: F.struct(
        c.alias("last"), F.when(a["last"] == c, a["run"] + 1.0).otherwise(1.0).alias("run"),
        F.when(a["last"] == c, a["sum"]).otherwise(done(a)).alias("sum")), done)
    n = F.length(text)
    return F.when(n > 0, F.log2(n) - runs / n).otherwise(0.0)


def _described(urls: DataFrame, url: str = "url") -> DataFrame:
    """`urls` with the features of the address itself, and the endings whose
    statistics are looked up."""
    text = F.coalesce(F.col(url), F.lit(""))
    host, path = host_of(F.col(url)), path_of(F.col(url))
    query = F.regexp_extract(text, r"\?([^#]*)", 1)
    shape = {
        "url_length": F.length(text), "host_length": F.length(host), "path_length": F.length(path),
        "depth": F.size(F.filter(F.split(path, "/"), lambda x: x != "")),
        "digit_share": F.length(F.regexp_replace(text, "[^0-9]", "")) / F.greatest(F.length(text), F.lit(1)),
        "entropy": _entropy(text),
        "parameters": F.size(F.filter(F.split(query, "&"), lambda x: x != "")),
    }
    endings = {"zone": F.substring_index(host, ".", -1), "domain": F.concat(F.lit("."), F.substring_index(host, ".", -2)),
               "section": F.concat(F.lit("/"), F.get(F.split(path, "/"), F.lit(1)))}
    return urls.withColumns({**{k: v.cast("double") for k, v in shape.items()}, **{k: F.coalesce(v, F.lit("")) for k, v in endings.items()}})


@dataclass
class UrlFilter:
    trees: GBTClassificationModel | None  # none where all labels were alike
    endings: DataFrame  # ending, blocked_share, seen: at most 3 * SAMPLE rows
    share: float  # of blocked URLs among the labelled ones

    def _vectors(self, described: DataFrame) -> DataFrame:
        columns = list(_SHAPE)
        for name in _ENDINGS:
            known = self.endings.select(F.col("ending").alias(name), F.col("blocked_share").alias(f"{name}_blocked"), F.col("seen").alias(f"{name}_seen"))
            described = (described.join(F.broadcast(known), name, "left")
                         .withColumns({f"{name}_blocked": F.coalesce(f"{name}_blocked", F.lit(self.share)), f"{name}_seen": F.coalesce(f"{name}_seen", F.lit(0.0))}))
            columns += [f"{name}_blocked", f"{name}_seen"]
        return VectorAssembler(inputCols=columns, outputCol="features").transform(described)


def fit(labelled: DataFrame, limit: int = SAMPLE) -> UrlFilter:
    """Learn from (url, blocked boolean). At most `limit` URLs are used, chosen
    by a hash. Half of them give the statistics of endings, the others grow the
    trees, which so see statistics that their own labels had no part in.
    Without labels every URL is allowed; labels all alike decide every URL."""
    half = F.pmod(F.xxhash64("url", F.lit(1)), F.lit(2)) == 0
    sample = (labelled.select("url", F.col("blocked").cast("double").alias("label")).where("url IS NOT NULL AND label IS NOT NULL")
              .orderBy(F.xxhash64("url"), "url", "label").limit(limit))
    described = _described(sample.withColumn("half", half)).repartition(8, "url").sortWithinPartitions("url", "label").checkpoint()
    n, blocked = described.agg(F.count("*"), F.sum("label")).first()
    share = (blocked or 0.0) / n if n else 0.0
    endings = (described.where("half").select("label", F.explode(F.array(*_ENDINGS)).alias("ending")).groupBy("ending")
               .agg(((F.sum("label") + share) / (F.count("*") + 1)).alias("blocked_share"), F.log1p(F.count("*")).alias("seen")))
    model = UrlFilter(None, endings.coalesce(1).checkpoint(), share)
    if 0 < share < 1:
        grown = model._vectors(described.where("NOT half")).select("features", "label")
        if grown.select("label").distinct().count() == 2:
            model.trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.2, seed=7).fit(grown)
    return model


def blocked_likelihood(urls: DataFrame, model: UrlFilter, url: str = "url") -> DataFrame:
    """`urls` with `score`, from 0 to 1: how likely each address is blocked."""
    if model.trees is None:
        return urls.withColumn("score", F.lit(float(model.share)))
    rows = urls.select(F.struct(*urls.columns).alias("row"), F.col(url).alias("url"))
    judged = model.trees.transform(model._vectors(_described(rows)))
    return judged.select("row.*", vector_to_array("probability")[1].alias("score"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, model: UrlFilter | None = None, key: str = "page_id") -> DataFrame:
    """(key, host, path, rule, verdict, score) for every row of `pages`.

    A rule's verdict holds where one fits; all other URLs are blocked if their
    score reaches THRESHOLD. Without a `model` one learns from the URLs that the
    rules decide. A null URL, or one without `://`, has an empty host and path,
    fits no rule and is scored like any other. Repeated rows stay apart; other
    columns are left out."""
    rows = pages.select(F.col(key).alias("key"), F.col("url").cast("string").alias("url"))
    ruled = rows.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}).withColumn("found", rule_of(F.col("host"), F.col("path"), rules))
    if model is None:
        model = fit(ruled.where("found IS NOT NULL").select("url", (F.col("found.verdict") == BLOCK).alias("blocked")))
    learnt = F.when(F.col("score") >= THRESHOLD, BLOCK).otherwise(ALLOW)
    return blocked_likelihood(ruled, model).select(
        F.col("key").alias(key), "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", learnt).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge the address of every stored page."""
    return judge(spark.read.parquet(f"{tables}/pages.parquet"))
