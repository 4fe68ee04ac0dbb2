"""Shared fixtures: one local Spark session and small landed-table folders built by the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

REPO_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
# Python workers must import the package too.
os.environ["PYTHONPATH"] = REPO_ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")



@pytest.fixture(scope="session")
def spark():
    from gridledger.session import local_session

    session = local_session("gridledger-tests", cores="*", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridledger-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


SITE_SCHEMA = pa.schema([
    ("site_id", pa.int64()), ("site_name", pa.string()), ("public_region", pa.string()),
    ("timezone", pa.string()), ("panel_count", pa.int32()), ("panel_rating_kw", pa.float64()),
    ("installed_capacity_kwp", pa.float64()), ("azimuth_deg", pa.float64()), ("roof_pitch_deg", pa.float64()),
    ("nominal_capacity_kwh", pa.float64()), ("usable_capacity_kwh", pa.float64()),
    ("minimum_soc_percent", pa.float64()), ("maximum_soc_percent", pa.float64()),
    ("initial_soc_kwh", pa.float64()), ("charge_power_limit_kw", pa.float64()),
    ("discharge_power_limit_kw", pa.float64()), ("charge_efficiency", pa.float64()),
    ("discharge_efficiency", pa.float64()), ("grid_charging_allowed", pa.bool_()),
    ("battery_export_allowed", pa.bool_()), ("installation_cost_gbp", pa.float64()),
    ("installation_date", pa.date32()), ("discount_rate_annual", pa.float64()),
])
FILE_SCHEMA = pa.schema([
    ("file_path", pa.string()), ("site_id", pa.int64()), ("content_sha256", pa.string()),
    ("size_bytes", pa.int64()), ("modified_at", pa.timestamp("us", tz="UTC")), ("sheet_name", pa.string()),
    ("title", pa.string()), ("header", pa.list_(pa.string())),
])
ROW_SCHEMA = pa.schema([
    ("file_path", pa.string()), ("row_number", pa.int32()), ("site_id", pa.int64()),
    ("cells", pa.list_(pa.string())),
])
STANDARD_HEADER = ["No.", "Update time", "Daily PV Yield(kWh)", "Daily inverter output (kWh)",
                   "Daily exported energy(kWh)", "Daily consumed(kWh)", "Daily imported energy(kWh)"]


def site_row(site_id: int, timezone: str = "Europe/London", **overrides) -> dict:
    """A valid site with a battery; the values are made up for the tests."""
    row = dict(site_id=site_id, site_name=f"Made-up Roof {site_id}", public_region="C", timezone=timezone,
               panel_count=20, panel_rating_kw=0.25, installed_capacity_kwp=5.0, azimuth_deg=210.0,
               roof_pitch_deg=25.0, nominal_capacity_kwh=10.0, usable_capacity_kwh=8.0, minimum_soc_percent=25.0,
               maximum_soc_percent=75.0, initial_soc_kwh=4.0, charge_power_limit_kw=2.0,
               discharge_power_limit_kw=4.0, charge_efficiency=0.8, discharge_efficiency=0.5,
               grid_charging_allowed=True, battery_export_allowed=False, installation_cost_gbp=1000.0,
               installation_date=dt.date(2020, 6, 15), discount_rate_annual=0.1)
    row.update(overrides)
    return row


def workbook(site_id: int, name: str, readings, header=STANDARD_HEADER, sha: str | None = None):
    """One report file and its rows; ``readings`` are (time text, pv, inverter, exported, consumed, imported)."""
    path = f"site-{site_id}/{name}"
    file = dict(file_path=path, site_id=site_id, content_sha256=sha or hashlib.sha256(path.encode()).hexdigest(),
                size_bytes=1000, modified_at=dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc), sheet_name="Sheet1",
                title="Plant Report", header=list(header))
    rows = [dict(file_path=path, row_number=3 + i, site_id=site_id, cells=[str(i + 1), *[str(v) for v in r]])
            for i, r in enumerate(readings)]
    return file, rows


def write_tables(folder: str, **tables) -> str:
    """Write each ``name=(schema, rows)`` as ``<folder>/<name>.parquet`` and return the folder."""
    for name, (schema, rows) in tables.items():
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture
def table_folder():
    return tempfile.mkdtemp(prefix="gridledger-tables-")
