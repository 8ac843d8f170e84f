"""Tests that each job with a reference SQL file returns the same result as running that SQL in DuckDB."""

from __future__ import annotations

from pathlib import Path

import pytest

import firmatlas
from firmatlas.jobs import find_jobs
from firmatlas.verification import build_expected_sql, has_expected_sql
from tests.comparing import assert_matches_sql

JOBS = {name: job for name, job in find_jobs().items() if has_expected_sql(job)}

# Run the edge-case data in a different time zone, and disable auto-broadcast to cover the shuffle joins large tables use.
SPARK_CONF_OVERRIDES = {
    "awkward": {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
}


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_expected_sql(spark, settings, request, name, tables):
    source = request.getfixturevalue(tables)
    with settings(SPARK_CONF_OVERRIDES.get(tables, {})):
        assert_matches_sql(
            JOBS[name](spark, source), source, build_expected_sql(JOBS[name])
        )


def test_every_sql_file_has_matching_job():
    package_dir = Path(firmatlas.__file__).parent
    sql_paths = [
        *package_dir.glob("plans/*/*.sql"),
        *package_dir.glob("streaming/*.sql"),
    ]
    assert {
        path.stem
        for path in sql_paths
        if path.parent.name not in ("estimates", "models")
    } == set(JOBS)
