"""Jobs over a folder of landed tables: each public function takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pathlib import Path

# Queries whose result is also stated as DuckDB SQL over the same tables, in ``<name>.sql`` beside the plans.
REFERENCE_SQL_QUERIES = ("workbook_manifest", "relevant_products", "scenario_eligibility_events", "account_agreements",
                         "scenario_tariff_codes")


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what query ``name`` returns, read from the file beside the plans."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
