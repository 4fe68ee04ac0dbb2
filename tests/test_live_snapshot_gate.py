"""The release gate over landed tables: what it returns and what it writes."""

from __future__ import annotations

from gridledger.plans import live


def test_every_site_is_released_or_held(spark, small_tables, tmp_path):
    gate = live.live_snapshot_gate(spark, small_tables, output_dir=f"file://{tmp_path}/out").collect()
    assert sorted(r.site_id for r in gate) == sorted(r.site_id for r in spark.read.parquet(f"{small_tables}/sites.parquet").collect())
    released, held = ({r.site_id for r in spark.read.parquet(f"file://{tmp_path}/out/{name}").collect()} for name in ("released", "held"))
    assert released | held == {r.site_id for r in gate} and not released & held
    assert {r.site_id for r in gate if not r.releasable} <= held
