"""gridledger: Spark jobs for fleets of homes with solar panels and batteries.

The package turns landed inverter workbooks, account and tariff API payloads,
weather payloads and live telemetry into validated energy intervals, valued
half-hours, payback projections, tariff comparisons, forecast evaluations and
privacy-checked public summaries. Every operator is a ``DataFrame -> DataFrame``
function keyed by ``site_id``; the heavy lifting is left to Catalyst.
"""

__all__ = ["session"]
