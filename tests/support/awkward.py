"""Generate small synthetic tables with a high rate of edge cases.

Values have low cardinality so that timestamps, prices and revenues frequently tie. The data includes
orphaned foreign keys, misspelled statuses, multiple active auctions per product and duplicate rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from bidyard.operators.auctions import terms

START = datetime(2024, 11, 22, 12)
MAX_AMOUNT = Decimal("999999999999999.9999")
PRODUCT_IDS = range(1, 25)
CUSTOMER_IDS = range(100, 160)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    tables = {
        **_generate_catalogue_tables(rng),
        **_generate_auction_tables(rng),
        "auction_calls": _generate_calls(rng),
        **_generate_sales_tables(rng),
    }
    return {**tables, "product_launches": _generate_launches(rng)}


def _random_timestamp(rng: Random, n_intervals: int = 96) -> datetime:
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1]))
    return START + timedelta(minutes=30) * rng.randrange(n_intervals) + jitter


def _price(rng: Random, low: int = 4, high: int = 11) -> Decimal:
    return rng.randrange(low, high) + Decimal(
        rng.choice(["0", "0", "0", "0.03", "0.05", "0.5", "0.95"])
    )


def _generate_catalogue_tables(rng: Random) -> dict[str, list]:
    def make_product(product_id: int) -> tuple:
        price = (
            Decimal(rng.choice(["10", "10", "10", "10", "0", "9.9999", "8.0001"]))
            if product_id > 3
            else Decimal(10)
        )
        end_dates = [
            (
                rng.choice([START, datetime(2030, 1, 1)])
                if product_id % modulus == 0
                else None
            )
            for modulus in (7, 9)
        ]
        name = rng.choice([None, f"Comet {product_id}", f"Lark {product_id}"])
        return (
            product_id,
            name,
            price,
            rng.choice([True, False, None]),
            *end_dates,
            [None, 1, 2, 3, 4, 5, 9][product_id % 7],
        )

    categories = ["Bikes", "Bikes", "Components", "Clothing", "Accessories"]
    return {
        "products": [make_product(product_id) for product_id in PRODUCT_IDS],
        "subcategories": [
            (subcategory_id, None, subcategory_id, name)
            for subcategory_id, name in enumerate(categories, 1)
        ],
        "customer_accounts": [
            (customer_id, customer_id if customer_id >= 120 else None)
            for customer_id in CUSTOMER_IDS
        ],
    }


def _generate_auction_tables(rng: Random) -> dict[str, list]:
    def make_auction(auction_id: int) -> tuple:
        product_id = rng.choice([*PRODUCT_IDS, 1, 1, 2, 2, 3, 7, 99])
        statuses = [
            *terms.AUCTION_STATUSES[1:],
            terms.CANCELLED,
            terms.FINISHED_BY_TIME,
            "active",
            "Active ",
        ]
        status = rng.choice(
            statuses + [terms.ACTIVE] * (8 if product_id < 9 or product_id == 99 else 0)
        )
        started_at = datetime(rng.choice([2022, 2023, 2024]), 11, rng.choice([1, 2]))
        last_price = rng.choice([None, _price(rng, 6, 8)])
        price_cap = Decimal(rng.choice([10, 10, 10, 7, 0]))
        expires_at = _random_timestamp(rng) - timedelta(hours=6)
        return (
            auction_id,
            product_id,
            _price(rng, 4, 8),
            last_price,
            started_at,
            expires_at,
            status,
            price_cap,
        )

    auctions = [make_auction(auction_id) for auction_id in range(1, 121)]

    def make_bid(bid_id: int) -> tuple:
        auction_id, _, _, last_price, *_, price_cap = rng.choice(
            auctions + auctions[:2] * 20
        )
        amount = rng.choice(
            [
                last_price or price_cap,
                last_price or price_cap,
                price_cap,
                _price(rng),
                _price(rng),
            ]
        )
        status = rng.choice([*terms.BID_STATUSES, terms.ACTIVE, terms.ACTIVE, "winner"])
        customer_id = rng.choice([*CUSTOMER_IDS, *[100] * 15, 999])
        return (
            bid_id,
            rng.choice([auction_id] * 30 + [777]),
            customer_id,
            amount,
            status,
            _random_timestamp(rng, 8),
        )

    # Config versions cover zero and negative bid increments, and a price cap below the opening price.
    config_versions = [
        (6, "0.5", "1.00"),
        (14, "0", "0.90"),
        (20, "1", "1.00"),
        (36, "-0.5", "0.55"),
        (39, "0.05", "1.10"),
    ]
    return {
        "auctions": auctions,
        "bids": [make_bid(bid_id) for bid_id in range(1, 501)],
        "auction_config": [
            (
                START + timedelta(hours=hours),
                Decimal(increment),
                Decimal(cap_ratio),
                Decimal("0.65"),
                Decimal("0.45"),
            )
            for hours, increment, cap_ratio in rng.sample(
                config_versions, len(config_versions)
            )
        ],
    }


def _generate_calls(rng: Random) -> list[tuple]:
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    # A negative delay simulates clock skew, with the caller's clock running ahead.
    delays = [timedelta(0)] * 12 + [
        hour / 2,
        hour,
        hour + microsecond,
        20 * hour,
        -9 * hour,
    ]
    ops = (
        [terms.BID] * 60
        + [terms.LIST] * 14
        + [terms.HISTORY] * 10
        + [terms.CANCEL] * 3
        + [terms.SWEEP, "BID", ""]
    )

    def randomly_nullify(value: object, keep_probability: float = 0.93) -> object:
        return value if rng.random() < keep_probability else None

    def make_call(call_id: int) -> tuple:
        called_at = _random_timestamp(rng)
        amount = rng.choice(
            [_price(rng)] * 20 + [Decimal(0), Decimal(-3), MAX_AMOUNT - 5]
        )
        return (
            call_id,
            called_at,
            called_at + rng.choice(delays),
            rng.choice(ops),
            randomly_nullify(rng.choice([*PRODUCT_IDS[:10], *[1] * 6, 2, 2, 98, 99])),
            randomly_nullify(rng.choice([*CUSTOMER_IDS[:25], *[100] * 12, 999])),
            randomly_nullify(amount, 0.55),
            randomly_nullify(called_at + hour * rng.randrange(-1, 9), 0.7),
            randomly_nullify(_random_timestamp(rng, 30)),
            randomly_nullify(_random_timestamp(rng)),
            rng.choice([True, False, None]),
        )

    calls = [make_call(call_id) for call_id in rng.sample(range(1000, 9000), 1500)]
    calls += rng.choices(calls, k=100)
    rng.shuffle(calls)
    return calls


def _generate_launches(rng: Random) -> list[tuple]:
    def make_launch() -> tuple:
        delay = timedelta(
            days=rng.randrange(32), microseconds=rng.choice([0, 0, 1, -1])
        )
        return rng.choice([*PRODUCT_IDS[:12], 99]), rng.choice(
            [datetime(2024, 11, 16) + delay] * 9 + [None]
        )

    return [make_launch() for _ in range(30)] * 2


def _generate_sales_tables(rng: Random) -> dict[str, list]:
    cities = [
        "Alder",
        "alder",
        "Alder ",
        " Alder",
        "Zo\u00eb",
        "Zoe\u0308",
        "",
        'Elm, "Old"\r\nTown',
    ]
    # These two values sort in opposite orders by code point and by UTF-16 code unit.
    cities += ["\uff21", "\U0001f6b2"]
    cities += [f"Town {index}" for index in range(12)]
    postal_codes = [
        "00100",
        "01100",
        "02100",
        "02200",
        "04200-1",
        "500",
        "52000",
        "99900",
        "",
        "N/A",
        " 123",
        "12",
        "１２３４５",
    ]
    states = [
        (1, "North", "US"),
        (2, "South", "US"),
        (3, "North", "CA"),
        (4, "south ", "US"),
        (5, "West", "us"),
    ]

    def make_address(address_id: int) -> tuple:
        address_line = rng.choice([None, "", " 1 Made-up Lane\n", "back\\slash"])
        state_ids = [1, 1, 2, 2, 3, 4, 5, 9]
        city, state_id = (
            ("Town 0", 1)
            if address_id % 8 == 0
            else (rng.choice(cities), rng.choice(state_ids))
        )
        return address_id, address_line, city, state_id, rng.choice(postal_codes)

    def make_order(order_id: int) -> tuple:
        year_starts = [datetime(year, 1, 1) for year in (2019, 2022, 2023, 2024)]
        boundary_times = [
            year_start - timedelta(microseconds=offset)
            for year_start in year_starts
            for offset in (0, 1)
        ]
        # The last timestamp does not exist in time zones that observe US daylight saving time.
        ordered_at = rng.choice([*boundary_times, datetime(2024, 3, 10, 2, 30)])
        total_due = Decimal(
            rng.choice(["100"] * 8 + ["200"] * 4 + ["0", "-100", "-300.0001", "0.0001"])
        )
        customer_id = rng.choice([*CUSTOMER_IDS, *list(CUSTOMER_IDS[:20]) * 4, 999])
        address_id = rng.randrange(1, 165)
        delay = timedelta(days=rng.choice([0, 1, 400]))
        return (
            order_id,
            customer_id,
            address_id,
            ordered_at,
            total_due,
            ordered_at + delay,
        )

    def make_order_line() -> tuple:
        amount = Decimal(rng.choice(["0", "33.333333", "100", "-0.000001"]))
        return rng.randrange(1, 640), rng.choice([*PRODUCT_IDS, 99]), None, amount

    store_ids = [rng.randrange(118, 162) for _ in range(130)]
    return {
        "state_provinces": states,
        "addresses": [make_address(address_id) for address_id in range(1, 161)],
        "store_addresses": [
            (
                store_id,
                rng.choice([f"Store {store_id}"] * 9 + ["Renamed"]),
                rng.choice([*range(1, 40, 2), 999]),
                None,
            )
            for store_id in store_ids
        ],
        "order_headers": [make_order(order_id) for order_id in range(1, 601)],
        "order_details": [make_order_line() for _ in range(1000)],
    }
