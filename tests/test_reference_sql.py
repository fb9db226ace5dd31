"""Each job with reference SQL returns the same rows as that SQL run in DuckDB."""

import os

import pytest

from compare import data_root, diff_rows, duck_rows
from deskpulse.plans import demand, measures, profiling, reports, trends, warehouse, workforce
from deskpulse.plans.demand_sql import demand_sql
from deskpulse.plans.reference_sql import reference_sql
from deskpulse.plans.workforce_sql import workforce_sql

MODULES = (warehouse, profiling, measures, reports, trends, workforce, demand)
STATEMENTS = reference_sql() | workforce_sql() | demand_sql()

PREVIEWS = {"preview_table": warehouse.preview_staged_contacts, "preview_surveys": warehouse.preview_staged_surveys,
            "preview_reasons": warehouse.preview_staged_reasons}


def job(name):
    if name in PREVIEWS:
        return PREVIEWS[name]
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    cols, want = duck_rows(path, STATEMENTS[name])
    got = [tuple(r) for r in job(name)(spark, path).select(*cols).collect()]
    assert diff_rows(got, want) == []
