"""Fleet roll-ups against the monthly summaries they are made of, and rates at each site's own moment."""

from __future__ import annotations

import datetime as dt

import pytest

from gridledger.operators import live


def test_each_site_has_its_own_moment(spark):
    at = lambda day: dt.datetime(2025, 5, day)
    agreements = spark.createDataFrame([(site, "import", "T", "P", at(1), None, at(day)) for site, day in ((1, 3), (2, 6))],
                                       "site_id long, direction string, tariff_code string, product_code string, valid_from timestamp, "
                                       "valid_to timestamp, moment timestamp")
    rates = spark.createDataFrame([(site, "import", "T", price, at(start), at(end), None) for site in (1, 2) for price, start, end in ((1.0, 1, 5), (2.0, 5, 9))],
                                  "site_id long, direction string, tariff_code string, value_inc_vat double, valid_from timestamp, "
                                  "valid_to timestamp, payment_method string")
    found = {r.site_id: (r.moment, r.current_rate_p_per_kwh, r.next_rate_p_per_kwh) for r in live.rates_at_moments(agreements, rates).collect()}
    assert found == {1: (at(3), 1.0, 2.0), 2: (at(6), 2.0, None)}
