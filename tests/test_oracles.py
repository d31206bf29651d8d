"""Every job with an oracle SQL constant (``<NAME>_SQL`` beside ``<name>``) equals it.

Runs on the smallest tables and on the odd tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import pytest

from oracle import assert_same
from pulseframe.plans import corrections, downloads, goals, habits, intraday, loading, logbook, refresh, reports, series

MODULES = [loading, reports, series, intraday, logbook, goals, refresh, corrections, downloads, habits]


def _pairs():
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                job = getattr(module, name, None)
                if callable(job):
                    yield pytest.param(job, getattr(module, attr), id=name)


PAIRS = list(_pairs())


def test_every_job_module_has_oracles():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_sql_small(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_sql_odd(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)
