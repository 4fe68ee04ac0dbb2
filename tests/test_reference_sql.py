"""Spark jobs against independent DuckDB SQL over the same landed tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from gridledger.plans import finance, ingest, reference_sql, tariffs

JOBS = {
    "workbook_manifest": ingest.workbook_manifest,
    "relevant_products": tariffs.relevant_products,
    "scenario_eligibility_events": tariffs.scenario_eligibility_events,
    "account_agreements": finance.account_agreements,
    "scenario_tariff_codes": tariffs.scenario_tariff_codes,
}


def _normal(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def duckdb_rows(tables_dir: str, sql: str, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in os.listdir(tables_dir):
        if file.endswith(".parquet"):
            con.execute(f"CREATE VIEW {file[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{file}')")
    df = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return sorted((tuple(_normal(v) for v in row) for row in df), key=_key)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_root, tables, name):
    folder = os.path.join(data_root, tables)
    got_df = JOBS[name](spark, folder)
    got = sorted((tuple(_normal(v) for v in row) for row in got_df.collect()), key=_key)
    expected = duckdb_rows(folder, reference_sql(name), got_df.columns)
    assert got == expected
