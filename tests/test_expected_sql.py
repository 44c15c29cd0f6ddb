"""Each job with an expected-result statement returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from fleetsync.plans import jobs
from fleetsync.plans.expected_sql import expected_sql
from tests.compare import duck, first_difference, rows_of, same_rows

# Statements stating a job other than their own name.
JOB_OF = {"stream_quarantine": None, "stream_offline_alerts": None, "monthly_maintenance": "monthly_maintenance"}

NAMES = sorted(n for n in expected_sql() if JOB_OF.get(n, n) is not None)


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sf001(spark, sf01, name):
    job = getattr(jobs, name)
    got = rows_of(job(spark, sf01))
    want = duck(sf01, expected_sql()[name])
    assert same_rows(got, want), first_difference(got, want)


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_odd(spark, odd, name):
    job = getattr(jobs, name)
    got = rows_of(job(spark, odd))
    want = duck(odd, expected_sql()[name])
    assert same_rows(got, want), first_difference(got, want)
