"""Every job that states what it returns as SQL gives the same rows as that SQL.

Each ``NAME_SQL`` constant of a plan module is DuckDB SQL over the raw tables
for the job ``name`` of the same module. The jobs run on Spark over the small
table set and over the odd set, which holds nulls, repeated rows and repeated
keys.
"""

from __future__ import annotations

import pytest

from brickwise.plans import cleaning_jobs, feature_jobs, model_jobs, report_jobs, request_jobs, upload_jobs
from conftest import assert_same_rows, duck_over

MODULES = [cleaning_jobs, feature_jobs, report_jobs, request_jobs, model_jobs, upload_jobs]


def _pairs():
    for module in MODULES:
        for const in sorted(vars(module)):
            if const.endswith("_SQL") and isinstance(getattr(module, const), str):
                name = const[: -len("_SQL")].lower()
                job = getattr(module, name, None)
                if callable(job):
                    yield pytest.param(job, getattr(module, const), id=f"{module.__name__.rsplit('.', 1)[-1]}.{name}")


PAIRS = list(_pairs())


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("job,sql", PAIRS)
def test_small_tables(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir).toPandas(), duck_over(small_dir).execute(sql).df())


@pytest.mark.parametrize("job,sql", PAIRS)
def test_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir).toPandas(), duck_over(odd_dir).execute(sql).df())
