"""Every job that has a SQL statement of its result agrees with it, on a
regular data scale and on the copy with nulls, repeats and odd keys."""

import importlib
import inspect

import pytest

from tests.conftest import tables
from tests.oracle import check

MODULES = ["contrail.plans.analytics", "contrail.plans.cancellations", "contrail.plans.line_jobs",
           "contrail.plans.history", "contrail.plans.requests", "contrail.plans.network",
           "contrail.plans.streams"]


def _pairs():
    out = []
    for name in MODULES:
        try:
            mod = importlib.import_module(name)
        except ModuleNotFoundError:
            continue
        for attr, sql in vars(mod).items():
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if inspect.isfunction(fn):
                    out.append(pytest.param(fn, sql, id=fn.__name__))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", _pairs())
def test_job_matches_sql(spark, job, sql, scale):
    folder = tables(scale)
    check(job(spark, folder), sql, folder)
