"""Energy and money summaries against plain pandas sums over the tables they are built from."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from gridledger.plans import finance, ingest

RANGE = ("2025-03-01 00:00:00", "2025-04-01 00:00:00")
METRICS = {"generation": "pv_yield_kwh", "import": "imported_energy_kwh", "export": "exported_energy_kwh",
           "reported_inverter_consumption": "consumed_energy_kwh"}


@pytest.fixture(scope="module")
def canonical(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    return folder, ingest.workbook_intervals_job(spark, folder).toPandas()


def _inside(df):
    start, end = (dt.datetime.fromisoformat(t) for t in RANGE)
    return df[(df["interval_start"] >= start) & (df["interval_end"] <= end)]


def test_monthly_financial_summary(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    half_hours = finance.half_hour_benefit_job(spark, folder).toPandas()
    included = half_hours[half_hours["included"]]
    included = included.assign(period=included["settlement_start_local"].dt.strftime("%Y-%m"))
    expected = included.groupby(["site_id", "period"]).agg(
        benefit=("total_financial_benefit", "sum"), generation=("generation_kwh", "sum"), n=("site_id", "size"))
    got = finance.monthly_financial_summary(spark, folder).collect()
    assert len(got) == len(expected)
    for row in got:
        want = expected.loc[(row["site_id"], row["period"])]
        assert abs(row["total_financial_benefit"] - want["benefit"]) < 1e-6
        assert abs(row["generation_kwh"] - want["generation"]) < 1e-6
        assert row["included_intervals"] == want["n"]


def test_lifetime_summary(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    half_hours = finance.half_hour_benefit_job(spark, folder).toPandas()
    for row in finance.lifetime_financial_summary(spark, folder).collect():
        rows = half_hours[half_hours["site_id"] == row["site_id"]]
        included = rows[rows["included"]]
        assert row["confirmed_financial_benefit"] == pytest.approx(round(included["total_financial_benefit"].sum(), 2),
                                                                   abs=0.006)
        assert row["excluded_intervals"] == len(rows) - len(included)
        assert row["energy_coverage_percentage"] == pytest.approx(len(included) / len(rows) * 100, abs=1e-4)
        assert row["total_financial_benefit_status"] == ("confirmed" if len(included) else "no_supported_intervals")
