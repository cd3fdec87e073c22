"""The whole delay study over plain text files.

Nothing but files goes from step to step: on-time lines and an airport list
come in as text, and every result is saved as text that the next step reads.
The fields that the sums need are taken out of the lines once and stored
beside the results, so that the large text files are read twice only: for the
fields and for the cancelled lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.delays import total_arrival_delay
from contrail.operators.joins import join_airports
from contrail.operators.ranking import top_k
from contrail.plans import line_jobs as J
from contrail.sinks.writers import materialize, ordered, report_text, write_lines
from contrail.sources import flight_lines as L
from contrail.sources.airport_lines import read_airport_csv
from contrail.sources.saved_totals import read_exact_totals, total_text

# Calendar fields with their position in a line and the number of output files.
CALENDAR = {"month": (L.MONTH, 12), "day_of_month": (L.DAY_OF_MONTH, 31), "day_of_week": (L.DAY_OF_WEEK, 7)}


def run_study(spark: SparkSession, flight_files: str, airport_files: str, out: str, k: int = 25) -> DataFrame:
    """Run all analyses over text files and return the worst-airports report.

    Writes below ``out``, which must be new:

    - ``totals``: summed arrival delay of every destination, ``code<TAB>total``;
    - ``top``: the ``k`` largest of them, in the same form;
    - ``report``: these joined to the airport list, ordered by code;
    - ``carriers``: the delay summary of each carrier;
    - ``month``, ``day_of_month``, ``day_of_week``: calendar totals;
    - ``cancellations``: the cancelled lines in four bins, with their counts.

    A code that the airport list has several times gives a row for each, one
    that it lacks gives none and is not replaced."""
    lines = L.read_lines(spark, flight_files)
    fields = materialize(J.positions(lines, arr_delay=L.ARR_DELAY, dep_delay=L.DEP_DELAY, dest=L.DEST, carrier=L.CARRIER,
                                     **{name: at for name, (at, _) in CALENDAR.items()}), f"{out}/fields")
    totals = total_arrival_delay(fields, "dest")
    write_lines(totals.select(total_text(F.col("dest"), F.col("total_arr_delay")).alias("value")), f"{out}/totals")

    largest = [F.desc("total"), F.asc("code")]
    top = top_k(read_exact_totals(spark, f"{out}/totals"), largest, k, "delay_rank")
    write_lines(ordered(top, ["delay_rank"], bounded=True).select(total_text(F.col("code"), F.col("total")).alias("value")), f"{out}/top")

    ranked = top_k(read_exact_totals(spark, f"{out}/top"), largest, k, "delay_rank").withColumnRenamed("total", "total_arr_delay")
    report = join_airports(ranked, read_airport_csv(spark, airport_files), "code", keyed_is_bounded=True).select(*J.REPORT_COLUMNS)
    write_lines(report_text(ordered(report, ["iata", "delay_rank"], bounded=True)), f"{out}/report")

    J.write_carrier_summary(fields, f"{out}/carriers")
    for name, (_, n) in CALENDAR.items():
        J.write_calendar_totals(fields.where(F.col(name).isNotNull()), name, n, f"{out}/{name}")
    J.cancellation_reason_bins(spark, None, f"{out}/cancellations", lines=lines)
    return report
