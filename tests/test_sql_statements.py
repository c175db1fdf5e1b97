"""Each job that has a plain-SQL statement of its result matches it on DuckDB."""

from __future__ import annotations

import pytest

from playlog.jobs import audit, insights, listening, load, statement_sql, statement_names

from compare import assert_same

JOB_MODULES = [load, listening, audit, insights]


def _job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", statement_names())
def test_job_matches_its_sql_statement(spark, sf001, name):
    assert_same(_job(name)(spark, sf001), sf001, statement_sql(name))
