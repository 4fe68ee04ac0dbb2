"""Stored benchmarks, time zone names, telemetry errors, and moments that follow the data."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
import tempfile
from zoneinfo import available_timezones

import pytest
from pyspark.sql import functions as F

from gridledger.functions.timezones import zone_is_valid
from gridledger.operators import telemetry as tm
from gridledger.plans import live
from gridledger.streaming import weather as ws

BENCHMARK = "site_id long, annual_kwh double, monthly_kwh map<string,double>, retrieved_at timestamp, payload_id long"


def test_benchmarks_end_up_the_same_in_any_order(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    batches = [[(1, 10.0, {"01": 1.0}, day(1), 1), (2, 20.0, {}, day(5), 2)], [(1, 11.0, {"01": 2.0}, day(3), 3)], [(1, 12.0, {}, day(3), 4), (2, 21.0, {}, day(4), 5)]]
    for order in itertools.permutations(batches):
        root = tempfile.mkdtemp(prefix="gridledger-benchmarks-")
        assert ws.current_benchmarks(spark, root) is None
        for batch in [*order, order[0]]:
            ws.store_benchmarks(spark.createDataFrame(batch, BENCHMARK), root)
        assert {r.site_id: r.annual_kwh for r in ws.current_benchmarks(spark, root).collect()} == {1: 12.0, 2: 20.0}


def test_only_zone_names_are_valid(spark):
    wrong = ["+01:00", "GMT+1", "UTC+2", "Z", "UT", "europe/london", " Europe/London", "", "Nowhere/City", None]
    names = sorted(available_timezones() - {"localtime", "Factory", "ROC"})  # Java can't convert times of the last
    rows = spark.createDataFrame([(n,) for n in [*names, *wrong]], "name string").select("name", zone_is_valid(F.col("name")).alias("ok"))
    assert {r.name for r in rows.collect() if not r.ok} == set(wrong)


def test_only_unsuccessful_answers_are_errors(spark):
    # Made-up payloads.
    at = dt.datetime(2025, 6, 1, 12)
    good = {"uploadTime": "2025-06-01 13:00:00", "acpower": 100}
    answers = [{"success": True, "code": 200, "result": good}, {"success": False, "code": 0, "result": good}, {"result": good, "errorCode": 7}]
    rows = spark.createDataFrame([(i, 1, at, json.dumps(a)) for i, a in enumerate(answers)], "arrival_id long, site_id long, received_at timestamp, payload string")
    sites = spark.createDataFrame([(1, "Europe/London")], "site_id long, timezone string")
    found = {r.arrival_id: r.asDict() for r in tm.normalize_telemetry(rows, sites).collect()}
    assert ["api_error" in map(str, found[i].values()) for i in range(3)] == [False, True, False]


def test_moments_follow_the_data(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    job = live.LiveJob(spark, folder)
    assert job.last_telemetry == str(spark.read.parquet(f"{folder}/telemetry_payloads.parquet").agg(F.max("received_at").cast("string")).first()[0])
    last = job.payback.financial.ingest.canonical.agg(F.max("date")).first()[0]
    assert job.day_after_history == str(last + dt.timedelta(days=1))
