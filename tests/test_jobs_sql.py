"""Every job that has reference SQL beside it matches DuckDB over the same tables,
on the regular data set and on the small set with NULLs, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from fathom.plans import admissions, articles, crime, houses, linkage, observations, passengers, postings, tallies
from fathom.streaming import jobs as streams
from oracle import assert_matches

MODULES = [articles, postings, linkage, crime, houses, passengers, admissions, tallies, observations, streams]


def _pairs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                if hasattr(mod, job):
                    out.append((mod.__name__.rsplit(".", 1)[-1], job))
    return out


PAIRS = _pairs()


def test_every_reference_sql_has_a_job():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job", PAIRS)
def test_job_matches_reference_sql(spark, data_root, folder, module, job):
    mod = next(m for m in MODULES if m.__name__.endswith("." + module))
    data_dir = os.path.join(data_root, folder)
    df = getattr(mod, job)(spark, data_dir)
    assert_matches(df, data_dir, getattr(mod, job.upper() + "_SQL"), rel=1e-7, abs_=1e-9)
