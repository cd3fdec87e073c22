"""Jobs whose result SQL cannot state simply, checked against direct
computations in Python over the same tables."""

import collections
import csv
import io

import numpy as np
import pandas as pd
import pytest

from contrail.plans import analytics, history, line_jobs, network
from tests.conftest import tables


def _flights(scale):
    return pd.read_parquet(f"{tables(scale)}/flights.parquet")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pagerank_solves_its_equation(spark, scale):
    f = _flights(scale)
    nodes = sorted(set(f.origin) | set(f.dest))
    idx = {c: i for i, c in enumerate(nodes)}
    flown = f[(f.cancelled == 0) & (f.origin != f.dest)]
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), c in flown.groupby(["origin", "dest"]).size().items():
        w[idx[a], idx[b]] = c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        r = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
    got = {row.airport: row.rank for row in network.airport_network_rank(spark, tables(scale)).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    for c in nodes:
        assert got[c] == pytest.approx(r[idx[c]], rel=1e-7, abs=1e-12)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_fewest_stops_matches_breadth_first_search(spark, scale):
    f = _flights(scale)
    flown = f[(f.cancelled == 0) & (f.origin != f.dest)]
    adj = collections.defaultdict(set)
    for a, b in zip(flown.origin, flown.dest):
        adj[a].add(b)
    expected = {}
    for s in list(adj):
        seen, frontier, d = {s}, [s], 0
        while frontier:
            d += 1
            nxt = []
            for u in frontier:
                for v in adj[u]:
                    if v not in seen:
                        seen.add(v)
                        nxt.append(v)
                        expected[(s, v)] = d
            frontier = nxt
    got = {(r.origin, r.dest): r.legs for r in
           network.fewest_stops_between_airports(spark, tables(scale)).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_error_bound(spark, scale):
    f = _flights(scale)
    f = f[f.arr_delay.notna()]
    got = analytics.approx_delay_quantiles_by_carrier(spark, tables(scale)).collect()
    assert {r.carrier for r in got} == set(f.carrier)
    for r in got:
        v = f[f.carrier == r.carrier].arr_delay.to_numpy()
        assert r.n_flights == len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert x in set(v.astype(int))
            assert (v < x).sum() <= (q + 0.01) * len(v)
            assert (v <= x).sum() >= (q - 0.01) * len(v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_tails_within_error_bound(spark, scale):
    f = _flights(scale)
    f = f[f.tail_num.notna() & ~f.tail_num.isin(["0", "UNKNOW"])]
    exact = f.groupby(["carrier", "year"]).agg(n=("tail_num", "size"), d=("tail_num", "nunique"))
    got = analytics.approx_distinct_tails_by_carrier_year(spark, tables(scale)).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact.loc[(r.carrier, r.year)]
        assert r.n_rows == e.n
        if e.d < 100:
            assert r.n_tails == e.d
        else:
            assert abs(r.n_tails - e.d) <= 0.05 * e.d


def _parse_release(lines):
    rows = []
    for line_no, line in lines:
        text = line[:-1] if line.endswith("\r") else line
        if not text.strip():
            continue
        fields = next(csv.reader(io.StringIO(text), strict=True))
        raw = _raw_fields(text)
        if raw is None or len(fields) != 7 or fields[0].lower() == "iata":
            continue
        vals = [None if (f == "NA" and not r.startswith('"')) else f for f, r in zip(fields, raw)]

        def num(f, r):
            if f is None:
                return None
            try:
                return float(f)
            except ValueError:
                return None
        rows.append((line_no, *vals[:5], num(vals[5], raw[5]), num(vals[6], raw[6])))
    return rows


def _raw_fields(text):
    """Split CSV text into raw fields (quotes kept); None if malformed."""
    out, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j = i + 1
            while True:
                k = text.find('"', j)
                if k < 0:
                    return None
                if k + 1 < n and text[k + 1] == '"':
                    j = k + 2
                    continue
                break
            out.append(text[i:k + 1])
            i = k + 1
        else:
            k = i
            while k < n and text[k] not in ',"':
                k += 1
            if k < n and text[k] == '"':
                return None
            out.append(text[i:k])
            i = k
        if i == n:
            return out
        if text[i] != ",":
            return None
        i += 1
        if i == n:
            out.append("")
            return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_airport_release_parse_matches_csv_reader(spark, scale):
    src = pd.read_parquet(f"{tables(scale)}/airport_lines.parquet")
    expected = _parse_release(zip(src.line_no, src.line))
    got = [tuple(r) for r in line_jobs.airport_release_parse(spark, tables(scale)).collect()]

    def key(r):
        return tuple("" if v is None else str(v) for v in r)
    assert sorted(got, key=key) == sorted(expected, key=key)


@pytest.mark.parametrize("scale", ["odd"])
def test_airport_release_upsert(spark, scale, scratch):
    src = pd.read_parquet(f"{tables(scale)}/airport_lines.parquet")
    parsed = _parse_release(zip(src.line_no, src.line))
    newest = {}
    for r in sorted(parsed):
        newest[r[1]] = r
    current = pd.read_parquet(f"{tables(scale)}/airports.parquet")
    expected = [(*r[1:], "release") for r in newest.values()]
    for r in current.itertuples(index=False):
        if r.iata not in newest:
            expected.append((r.iata, r.airport, r.city, r.state, r.country,
                             None if pd.isna(r.lat) else r.lat, None if pd.isna(r.lon) else r.lon,
                             "previous"))
    got = [tuple(r) for r in history.airport_release_upsert(spark, tables(scale), scratch + "/t").collect()]

    def key(r):
        return tuple("" if v is None else str(v) for v in r)
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_distinct_tails_estimate_regime(spark):
    from pyspark.sql import functions as F

    from contrail.operators.sketches import distinct_tails

    # Made-up tail numbers for the test, far more per group than the tables hold.
    rows = spark.range(0, 400_000).select(
        F.when(F.col("id") % 4 == 0, "AA").otherwise("BB").alias("carrier"),
        F.lit(2008).alias("year"),
        F.concat(F.lit("N"), (F.col("id") % 60_000).cast("string")).alias("tail_num"))
    exact = {(r.carrier, r.year): r.n for r in
             rows.groupBy("carrier", "year").agg(F.count_distinct("tail_num").alias("n")).collect()}
    for r in distinct_tails(rows).collect():
        assert abs(r.n_tails - exact[(r.carrier, r.year)]) <= 0.05 * exact[(r.carrier, r.year)]
