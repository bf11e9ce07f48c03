"""Distances of crime rates from their centre against NumPy."""

from __future__ import annotations

import os

import numpy as np
import pytest

from fathom.plans import crime

CRIMES = ["homicides", "rapes", "assaults", "robberies"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distances_equal_numpy(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = crime.agency_reports(spark, data_dir).toPandas().dropna(subset=["population", *CRIMES])
    rows = rows[rows["population"] > 0]
    rates = rows[CRIMES].to_numpy(float) / rows[["population"]].to_numpy(float)
    off = rates - rates.mean(axis=0)
    want = np.einsum("ij,jk,ik->i", off, np.linalg.inv(off.T @ off / len(off)), off)
    found = crime.crime_anomalies(spark, data_dir).toPandas().set_index(["report_year", "agency_code"])
    assert len(found) == len(rows)
    found = found.loc[list(zip(rows["report_year"], rows["agency_code"], strict=True))]
    assert found["distance"].to_numpy() == pytest.approx(want, rel=1e-6)
    assert found["distance"].sum() == pytest.approx(4 * len(rows), rel=1e-9)
    assert (found["is_anomaly"] == (found["distance"] > 18.47)).all()


def test_too_few_reports_have_no_distance(spark, data_root, monkeypatch):
    few = crime.agency_reports(spark, os.path.join(data_root, "sf0.01")).dropna(subset=["population", *CRIMES]).where("population > 0").limit(4).toPandas()
    table = spark.createDataFrame(few)
    monkeypatch.setattr(crime, "agency_reports", lambda *_, **__: table)
    assert {(r.distance, r.is_anomaly) for r in crime.crime_anomalies(spark, "").collect()} == {(None, None)}
