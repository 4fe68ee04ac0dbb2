"""Typed access to the landed Parquet tables.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``.  The stored
schema is checked before use: ``read.schema(...)`` would silently turn a
missing column into NULLs, so a missing required column raises instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns each landed table must carry (the rest are optional).
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "sites": ("site_id", "timezone", "panel_count", "panel_rating_kw", "installed_capacity_kwp",
              "azimuth_deg", "roof_pitch_deg", "installation_cost_gbp", "installation_date",
              "discount_rate_annual", "public_region"),
    "report_files": ("file_path", "site_id", "content_sha256", "size_bytes", "modified_at",
                     "sheet_name", "title", "header"),
    "report_rows": ("file_path", "row_number", "site_id", "cells"),
    "telemetry_payloads": ("arrival_id", "site_id", "received_at", "payload"),
    "account_payloads": ("payload_id", "site_id", "received_at", "endpoint", "payload"),
    "rate_pages": ("page_id", "site_id", "direction", "tariff_code", "rate_kind", "endpoint",
                   "received_at", "http_status", "payload"),
    "weather_payloads": ("payload_id", "site_id", "kind", "endpoint", "retrieved_at", "payload"),
    "capital_events": ("event_id", "site_id", "event_date", "amount_gbp", "category"),
    "tariff_products": ("product_code", "display_name", "direction", "is_variable", "is_prepay",
                        "is_business", "available_from", "available_to", "retrieved_at"),
    "tariff_scenarios": ("scenario_name", "display_name", "import_product_code",
                         "export_product_code", "eligibility_status", "standing_charge_p_per_day",
                         "is_baseline", "list_order"),
    "scenario_rates": ("rate_id", "tariff_code", "rate_kind", "valid_from", "valid_to",
                       "value_inc_vat", "payment_method"),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """Path pattern for a streaming read: matches the table whether it is one file or a folder of files."""
    return table_path(tables_dir, name) + "*"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table and check that its required columns exist."""
    df = spark.read.parquet(table_path(tables_dir, name))
    missing = [c for c in REQUIRED_COLUMNS.get(name, ()) if c not in df.columns]
    if missing:
        raise ValueError(f"table {name!r} lacks required columns: {missing}")
    return df


class Tables:
    """Lazy accessor: ``Tables(spark, dir).report_rows`` reads that table once per instance."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in REQUIRED_COLUMNS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]
