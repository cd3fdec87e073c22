"""Joins against the airport dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.sources.tables import AIRPORT_COLUMNS

def join_airports(keyed: DataFrame, airports: DataFrame, key: str = "dest",
                  keyed_is_bounded: bool = False) -> DataFrame:
    """Inner equi-join of ``keyed[key]`` to ``airports.iata``, exact text.

    A key without an airport row vanishes; a code listed twice in airports
    gives two rows. Pass ``keyed_is_bounded`` when the keyed side has a
    fixed size (such as a top-k result) so it is broadcast without a check."""
    side = F.broadcast(keyed) if keyed_is_bounded else keyed
    a = airports.select(*AIRPORT_COLUMNS)
    return side.join(a, side[key] == a["iata"], "inner")
