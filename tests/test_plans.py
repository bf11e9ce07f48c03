"""Plan properties: no Python evaluation in the returned plans, pruned scans, pushed filters."""

from __future__ import annotations

import os

import pytest

from fathom.operators import numbering
from fathom.plans import admissions, articles, crime, houses, linkage, observations, passengers, postings, tallies
from fathom.sources.storage import write_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JOBS = [
    articles.rank_languages, articles.word_count_dump, articles.approx_distinct_words,
    postings.best_answer_score, postings.question_score_quartiles, postings.answers_poisson,
    postings.assign_clusters, postings.sample_per_language, linkage.linkage_feature_ranking,
    crime.crime_two_feature_fit, houses.price_ranks, houses.area_price_correlation, houses.price_density_curve,
    passengers.passenger_features, passengers.survival_split, admissions.admission_predict,
    tallies.tally_frequency_iqr, tallies.tally_range_probability, observations.sample_lines_coefficients,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_threshold_filter_reaches_scan(spark, data_root, monkeypatch):
    """The rows are stored before they are numbered, so the filter must be in the plan of what is stored."""
    stored = []

    def store(df, path):
        stored.append(_plan(df))
        return write_table(df, path)

    monkeypatch.setattr(numbering, "write_table", store)
    houses.most_expensive_sales(spark, os.path.join(data_root, "sf0.01"))
    assert len(stored) == 1 and "GreaterThanOrEqual(price,2000000.0)" in stored[0]


def test_scan_reads_only_needed_columns(spark, data_root, monkeypatch):
    stored = []

    def store(df, path):
        stored.append(_plan(df))
        return write_table(df, path)

    monkeypatch.setattr(numbering, "write_table", store)
    passengers.oldest_passengers(spark, os.path.join(data_root, "sf0.01"))
    scan = next(line for line in stored[0].splitlines() if "FileScan parquet" in line)
    assert "fare" not in scan and "ticket" not in scan and "cabin" not in scan
