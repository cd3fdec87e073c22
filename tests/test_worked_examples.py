"""Results worked out by hand for a few made-up rows."""

from pyspark.sql import functions as F

from contrail.operators import aircraft, cancellations, delays, history, requests
from contrail.sources.tables import FLIGHT_FIELDS


def test_travel_recommendations(spark):
    rows = [("AA", "JFK", 900, 1, 1, 10, 0), ("AA", "JFK", 2400, 1, 1, 20, 0), ("AA", "LAX", 900, 2, 1, None, 1),
            ("BB", "LAX", 900, 2, 2, 0, 0), ("BB", "LAX", 900, 2, 2, 40, 0)]
    flights = spark.createDataFrame(
        rows, "carrier string, dest string, crs_dep_time int, day_of_week int, month int, arr_delay int, cancelled int")
    got = {r.aspect: (r.choice, r.score) for r in delays.travel_recommendations(flights, 2).collect()}
    assert got == {"carrier": ("AA", 15.0), "airport": ("JFK", 15.0), "hour": ("9", 50 / 3),
                   "day_of_week": ("1", 15.0), "month": ("1", 15.0), "carrier_cancellation": ("BB", 0.0)}


def test_load_lag(spark):
    rows = [(2003, 1, "2003-02-01 00:00:00"), (2003, 1, "2003-04-01 23:59:59"), (2003, 1, "2003-04-02 00:00:00")]
    flights = spark.createDataFrame(rows, "year int, month int, t string").selectExpr("year", "month", "timestamp(t) loaded_at")
    assert [tuple(r) for r in history.load_lag(flights).collect()] == [(2003, 1, 3, 1, 60)]


def test_rolling_airport_delay(spark):
    rows = [("JFK", 2003, 1, 1, 10), ("JFK", 2003, 1, 1, 20), ("JFK", 2003, 1, 30, 60), ("JFK", 2003, 1, 31, 0), ("JFK", 2003, 1, 31, None)]
    flights = spark.createDataFrame(rows, "dest string, year int, month int, day_of_month int, arr_delay int")
    got = {str(r.flight_date): (r.n_day, r.avg_day, r.n_30d, r.avg_30d) for r in delays.rolling_airport_delay(flights).collect()}
    assert got == {"2003-01-01": (2, 15.0, 2, 15.0), "2003-01-30": (1, 60.0, 3, 30.0), "2003-01-31": (1, 0.0, 2, 30.0)}


def flights_of(spark, **columns):
    """Made-up flights: lists of values by column, all other columns null."""
    names = list(columns)
    n = len(columns[names[0]])
    types = dict(FLIGHT_FIELDS) | {"source_file": "string", "loaded_at": "string"}
    rows = [tuple(columns[c][i] if c in columns else None for c in types) for i in range(n)]
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in types.items())).withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))


def test_corrections(spark):
    # Flight 1 was restated twice and loaded once more unchanged, flight 2 was only loaded twice, flight 3 once.
    flights = flights_of(
        spark, year=[2003] * 7, month=[1] * 7, day_of_month=[5] * 7, carrier=["AA"] * 7, origin=["JFK"] * 7, flight_num=[1, 1, 1, 1, 2, 2, 3],
        arr_delay=[10, 20, 30, 10, 5, 5, 7], cancelled=[0, 0, 1, 0, 0, 0, 0], source_file=["a", "a", "b", "a", "a", "b", "a"],
        loaded_at=["2003-02-01", "2003-02-02", "2003-02-03", "2003-02-03", "2003-02-01", "2003-02-02", "2003-02-01"])
    got = [(r.flight_num, r.n_versions, str(r.first_loaded_at)[:10], str(r.last_loaded_at)[:10], r.arr_delay_before, r.arr_delay_after, r.cancelled_before, r.cancelled_after)
           for r in history.corrections(flights).collect()]
    assert got == [(1, 3, "2003-02-01", "2003-02-03", 10, 30, 0, 1)]


def test_storm_days(spark):
    # JFK: 3 of 5 (a null flag counts), LAX: 2 of 5, ORD: 4 of 4.
    flags = [1, 1, None, 0, 0] + [1, 1, 0, 0, 0] + [1] * 4
    flights = flights_of(spark, year=[2003] * 14, month=[1] * 14, day_of_month=[5] * 14, origin=["JFK"] * 5 + ["LAX"] * 5 + ["ORD"] * 4, cancelled=flags)
    assert [(r.origin, str(r.flight_date), r.n_rows, r.n_cancelled, r.cancel_rate) for r in cancellations.storm_days(flights).collect()] == [("JFK", "2003-01-05", 5, 3, 0.6)]


def test_requests_resolve_to_airports(spark):
    # Made-up requests and airports; two airports share the city Paris.
    airports = spark.createDataFrame([("BOS", "Boston"), ("CDG", "Paris"), ("ORY", "paris"), ("XXX", None)], "iata string, city string")
    asked = spark.createDataFrame([(1, " aa ", "007", "bos", " BOSTON "), (2, "AA", "7a", "jfk", "Paris"), (3, " ", "7", "Boston", "bos1"), (4, None, None, None, None)],
                                  "request_id long, carrier string, flight_num string, origin string, dest string")
    got = {r.request_id: (r.carrier, r.flight_num, r.origin_code, r.dest_code, r.valid) for r in requests.resolve_requests(asked, airports).collect()}
    assert got == {1: ("AA", 7, "BOS", "BOS", True), 2: ("AA", None, "JFK", None, False), 3: (None, 7, "BOS", None, False), 4: (None, None, None, None, False)}


def test_delay_propagation(spark):
    # The second leg was loaded twice; the later version counts. One leg was cancelled, one tail number is a placeholder.
    flights = flights_of(
        spark, year=[2003] * 6, month=[1] * 6, day_of_month=[5] * 6, carrier=["AA"] * 6, flight_num=[1, 2, 2, 3, 4, 5], origin=["JFK", "BOS", "BOS", "LAX", "ORD", "ORD"],
        tail_num=["N1"] * 5 + ["UNKNOW"], crs_dep_time=[600, 900, 900, 1200, 1000, 1100], arr_delay=[15, 1, None, 9, 4, 4], dep_delay=[0, 2, 12, 8, 3, 3], cancelled=[0, 0, 0, 0, 1, 0],
        source_file=["a"] * 6, loaded_at=["2003-02-01", "2003-02-01", "2003-02-02"] + ["2003-02-01"] * 3)
    got = sorted((r.leg_no, r.flight_num, r.prev_arr_delay, r.dep_delay) for r in aircraft.delay_propagation(aircraft.flown_legs(flights)).collect())
    assert got == [(2, 2, 15, 12), (3, 3, None, 8)]
