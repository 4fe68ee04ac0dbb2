"""Which rate counts and what it is worth, by value on made-up agreements, rates and half-hours."""

from __future__ import annotations

import datetime as dt

import pytest

from gridledger.operators import finance, rates, scenarios

RATE = ("site_id long, agreement_id string, direction string, tariff_code string, rate_type string, value_inc_vat double, "
        "valid_from timestamp, valid_to timestamp, payment_method string")
AGREEMENT = "site_id long, agreement_id string, direction string, valid_from timestamp, valid_to timestamp"


def _day(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 4, day, hour, minute)


def test_direct_debit_comes_before_a_cheaper_price(spark):
    rows = [(1, "a", "import", "T", kind, price, _day(start), None, method) for start, kind, price, method in (
        (1, "standard", 30.0, "DIRECT_DEBIT"), (1, "standard", 20.0, None), (1, "standard", 10.0, "NON_DIRECT_DEBIT"),
        (2, "standard", 25.0, None), (2, "standard", 24.0, None), (2, "standard", 9.0, "NON_DIRECT_DEBIT"),
        (3, "night", 7.0, None), (3, "day", 7.0, None))]
    found = rates.selected_rates(spark.createDataFrame(rows, RATE)).orderBy("valid_from").collect()
    assert [(r.rate_type, r.value_inc_vat) for r in found] == [("standard", 30.0), ("standard", 24.0), ("day", 7.0)]


def test_rates_end_with_their_agreement(spark):
    agreements = spark.createDataFrame([(1, "a", "import", _day(2), _day(10)), (1, "b", "import", _day(10), None)], AGREEMENT)
    selected = spark.createDataFrame(
        [(1, "a", "import", "T", "standard", 1.0, _day(1), None, None), (1, "a", "import", "T", "standard", 2.0, _day(10), None, None),
         (1, "b", "import", "U", "standard", 3.0, _day(5), _day(20), None), (2, "c", "import", "V", "standard", 4.0, _day(1), None, None)], RATE)
    clipped = rates.clip_rates_to_agreements(selected, agreements).orderBy("value_inc_vat").collect()
    # The second rate starts when its agreement has ended; site 2 has no agreements to clip to.
    assert [(r.value_inc_vat, r.valid_from, r.valid_to) for r in clipped] == [
        (1.0, _day(2), _day(10)), (3.0, _day(10), _day(20)), (4.0, _day(1), None)]


def test_half_hours_are_worth_what_the_rates_in_force_say(spark):
    starts = [_day(1, 10), _day(1, 10, 30), _day(1, 11), _day(3)]
    slots = spark.createDataFrame([(1, s, s + dt.timedelta(minutes=30), 2.0, 4.0) for s in starts],
                                  "site_id long, settlement_start_utc timestamp, settlement_end_utc timestamp, export_kwh double, self_consumed_kwh double")
    known = spark.createDataFrame(
        [(1, "i", "import", "T", "standard", 10.0, _day(1), _day(1, 10, 30), None), (1, "i", "import", "T", "standard", 20.0, _day(1, 10, 30), None, None),
         (1, "e", "export", "X", "standard", 5.0, _day(1), _day(1, 11, 15), None)], RATE)
    windows = finance.export_agreement_windows(spark.createDataFrame([(1, "e", "export", _day(1), _day(2))], AGREEMENT))
    found = finance.value_half_hours(finance.asof_rates(slots, known), windows).orderBy("settlement_start_utc").collect()
    assert [(r.avoided_import_value, r.export_income) for r in found] == [
        pytest.approx((0.4, 0.1)), pytest.approx((0.8, 0.1)), (0.0, 0.0), (0.0, 0.0)]
    # The export rate ends inside the third half-hour, and the agreement before the fourth.
    assert [r.export_gap_reason for r in found] == ["covered", "covered", "agreement_existed_rate_missing", "before_export_agreement"]


def test_only_comparable_scenarios_are_ranked(spark):
    rows = [("dear", "eligible", 9.0, 100.0, 2), ("cheap", "eligible", -3.0, 99.0, 3), ("tied", "eligible", 9.0, 100.0, 1),
            ("gaps", "eligible", -9.0, 98.9, 4), ("closed", "historical_only", -8.0, 100.0, 5)]
    table = spark.createDataFrame(
        [(1, scenarios.REPRESENTATIVE, name, "replay", net, status, covered, order, 1.0, 2.0, 90 if name != "dear" else 89)
         for name, status, net, covered, order in rows],
        "site_id long, comparison_basis string, scenario_name string, strategy string, net_electricity_cost_gbp double, eligibility_status string, "
        "tariff_coverage_percentage double, list_order int, difference_vs_baseline_gbp double, annualised_difference_vs_baseline_gbp double, "
        "_covered_days long")
    found = {r.scenario_name: (r.rank, r.published_difference_gbp, r.published_annualised_difference_gbp)
             for r in scenarios.rank_scenarios(table).collect()}
    assert found == {"cheap": (1, 1.0, 2.0), "tied": (2, 1.0, 2.0), "dear": (3, 1.0, None), "gaps": (None, None, None),
                     "closed": (None, 1.0, 2.0)}
