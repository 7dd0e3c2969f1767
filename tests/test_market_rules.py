"""Test the city market reports against hand-computed results for boundary cases."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from bidyard.plans import market_reports
from tests.support.tables import assert_same_rows, write_tables

CITIES = ["Elm", "ELM ", " Elm"]

# city, customer, year, total due, line totals
ORDERS = [
    ("Elm", 1, 2022, 10, []),
    ("Elm", 2, 2023, 20, [10, 10]),
    ("Elm", 3, 2024, 30, [31]),
    ("ELM ", 1, 2022, 8, [5]),
    ("ELM ", 4, 2023, 2, [2]),
    (" Elm", 1, 2021, 0, [0]),
]

EXPECTED = {
    market_reports.city_growth: [
        ("Elm", 10, 20, 30, "growing", 3.0),
        ("ELM ", 8, 2, 0, "declining", 0.0),
        (" Elm", 0, 0, 0, "mixed", None),
    ],
    market_reports.city_customer_concentration: [
        ("Elm", 3, 60, 0.5, 0.5, 1),
        ("ELM ", 2, 10, 0.8, 0.8, 1),
        (" Elm", 1, 0, None, None, None),
    ],
    market_reports.reconcile_city_revenue: [
        ("Elm", 60, 51, 9, 1, 1),
        ("ELM ", 10, 7, 3, 0, 0),
        (" Elm", 0, 0, 0, 0, 0),
    ],
    market_reports.city_demand_ignoring_case: [
        ("elm", 70, 5, 4, 2),
        (" elm", 0, 1, 1, 1),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_market_report(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path,
        state_provinces=[(1, "North", "US")],
        addresses=[
            (address_id, None, city, 1, "") for address_id, city in enumerate(CITIES)
        ],
        customer_accounts=[(customer_id,) for customer_id in range(5)],
        order_headers=[
            (
                order_id,
                customer_id,
                CITIES.index(city),
                datetime(year, 1, 1),
                Decimal(total_due),
                datetime(year, 1, 2),
            )
            for order_id, (city, customer_id, year, total_due, _) in enumerate(ORDERS)
        ],
        order_details=[
            (order_id, 1, 1, Decimal(amount))
            for order_id, order in enumerate(ORDERS)
            for amount in order[-1]
        ],
    )
    assert_same_rows(
        job(spark, data_dir).drop("state_name", "state_key"), EXPECTED[job]
    )
