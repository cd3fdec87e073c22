"""The classic jobs over plain text files give what they give over tables."""

import os

import pytest

from contrail.plans import line_jobs as J
from contrail.sources.airport_lines import read_airport_csv
from contrail.sources.flight_lines import read_lines
from contrail.sources.saved_totals import read_saved_totals
from tests.conftest import tables


def _rows(df):
    # Text files end some lines with \r\n, which reading them takes off.
    return sorted(tuple(str(v).removesuffix("\r") for v in r) for r in df.drop("source_file", "line_no").collect())


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """A tables folder and the same tables as text files."""
    folder, root = tables("sf0.001"), str(tmp_path_factory.mktemp("text"))
    spark.read.parquet(f"{folder}/flight_lines.parquet").select("line").write.text(f"{root}/flights")
    spark.read.parquet(f"{folder}/report_lines.parquet").select("line").write.text(f"{root}/totals")
    spark.read.parquet(f"{folder}/airports.parquet").selectExpr(
        "concat_ws(',', concat('\"', iata, '\"'), "
        + ", ".join(f"coalesce(concat('\"', replace({c}, '\"', '\"\"'), '\"'), 'NA')" for c in ("airport", "city", "state", "country"))
        + ", coalesce(string(lat), 'NA'), coalesce(string(lon), 'NA'))").write.text(f"{root}/airports")
    return folder, root


@pytest.mark.parametrize("job", [J.airport_delay_report, J.carrier_delay_summary, J.monthly_delay_files,
                                 J.day_of_month_delay_files, J.day_of_week_delay_files, J.cancellation_reason_bins])
def test_job_over_text(spark, scratch, landed, job):
    folder, root = landed
    extra = {"airport_list": read_airport_csv(spark, f"{root}/airports")} if job is J.airport_delay_report else {}
    got = job(spark, None, os.path.join(scratch, "text"), lines=read_lines(spark, f"{root}/flights"), **extra)
    assert _rows(got) == _rows(job(spark, folder, os.path.join(scratch, "table")))


def test_saved_totals_over_text(spark, scratch, landed):
    folder, root = landed
    got = J.saved_totals_airport_report(spark, None, scratch + "/text", totals=read_saved_totals(spark, f"{root}/totals"),
                                        airport_list=read_airport_csv(spark, f"{root}/airports"))
    assert got.count() == J.saved_totals_airport_report(spark, folder, scratch + "/table").count()
