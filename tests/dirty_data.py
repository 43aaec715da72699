"""Generators for small synthetic tables with a high rate of dirty and edge-case rows.

Low-cardinality values and coarse timestamps make ties, duplicates and boundary cases common. The
data is skewed towards one customer ID and one order ID, and the dates span a DST transition.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import item

FIRST_DAY = date(2024, 2, 25)
FILE_DAYS = [
    FIRST_DAY + timedelta(days=n) for n in (0, 1, 2, 7, 14, 21, 28, 30, 35, 36)
]
CITIES = ["Alby"] * 8 + [
    "alby",
    "Alby ",
    'Bel; "Nord"',
    "Two\r\nLines",
    "Œuf",
    "😀",
    "ﬁ",
    "",
    None,
]
CHANNELS = ["app"] * 4 + ["web"] * 4 + ["Web", " a;b ", "", None]
STATUSES = (
    ["paid"] * 14 + ["pending"] * 3 + ["cancelled", "failed", "Paid", "paid ", None]
)
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 23:59:60",
    "2024-03-01 10:00",
    "2024-03-01 10:00:00.5",
    "2024-03-01T10:00:00Z",
    " 2024-03-01",
    "2024-03-01\n",
    "2024-3-1",
    "0000-01-01",
    "01/03/2024 10h00",
]


def generate_dirty_tables(seed):
    """Generate rows for the order feed, order resends, customers, snapshots and refunds."""
    rng = random.Random(seed)
    orders = _orders(rng, FILE_DAYS, 150)
    resends = [
        {
            **row,
            "items": [
                line_item for line_item in row["items"] or [] if _is_accepted(line_item)
            ],
        }
        for row in orders
        if row["batch_date"] == FILE_DAYS[1] and rng.random() < 0.9
    ]
    resends += [
        {**row, "payment_status": "failed"} for row in _orders(rng, FILE_DAYS[3:4], 3)
    ]
    resends += _orders(rng, [FILE_DAYS[4], FIRST_DAY + timedelta(days=3)], 40)
    return {
        "order_feed": rng.sample(orders, len(orders)),
        "order_resends": resends,
        "customers": _generate_customers(rng),
        "customer_snapshots": _generate_snapshots(rng),
        "refunds": _refunds(rng, orders),
    }


def _is_accepted(line):
    return (
        line is not None and line["unit_price"] is not None and line["unit_price"] >= 0
    )


def _random_timestamp(rng, batch_date):
    days_late = rng.choice([0] * 8 + [-1, 1, 7, 9])
    seconds = rng.choice([0, 2, 2, 6, 23]) * 3600 + rng.choice([0, 0, 600, 601, 1800])
    return datetime.combine(batch_date, datetime.min.time()) + timedelta(
        -days_late, seconds
    )


def _random_basket(rng):
    def random_line_item():
        if rng.random() < 0.02:
            return None
        sku = rng.choice(
            ["s1"] * 6 + [f"s{n}" for n in range(12)] + ["S1", 'é;"\n', "", None]
        )
        price = rng.choice(
            [1.5] * 6 + [0.5, 0.49, 4.5, 4.51, 2.35, 9.99, 0, -1.5, None]
        )
        return item(rng.choice([1, 1, 1, 2, 3, 7, 0, -2, None]), price, sku)

    if rng.random() < 0.02:
        return None
    return [random_line_item() for _ in range(rng.choice([0, 1, 1, 2, 3, 6]))]


def _orders(rng, batch_dates, orders_per_day):
    rows = []
    for batch_date in batch_dates:
        for position in range(orders_per_day):
            ts = _random_timestamp(rng, batch_date)
            raw_timestamps = [str(ts)] * 10 + [
                ts.isoformat(),
                str(ts.date()),
                rng.choice(INVALID_TIMESTAMPS),
            ]
            row = {
                "order_id": rng.choice(
                    [f"o{rng.randrange(3000)}"] * 20 + ["hot"] * 7 + ["", None]
                ),
                "customer_id": rng.choice(
                    [f"c{rng.randrange(45)}"] * 15 + ["guest"] * 9 + [None]
                ),
                "channel": rng.choice(CHANNELS),
                "created_at": rng.choice(raw_timestamps),
                "payment_status": rng.choice(STATUSES),
                "items": _random_basket(rng),
            }
            if rows and rng.random() < 0.2:
                changed_field = rng.choice(list(row))
                row = {**rng.choice(rows[-200:]), changed_field: row[changed_field]}
            rows.append(
                {**row, "batch_date": batch_date, "order_pos": position * 3 - 5}
            )
    rows[0].update(
        order_id="hot", customer_id="guest", payment_status="paid", items=[item(9, 9)]
    )
    return rows


def _random_customer(rng, customer_id):
    return {
        "customer_id": customer_id,
        "first_name": rng.choice(["Ana", "ANA ", "Bé", "Be", "NULL", "", None]),
        "last_name": rng.choice(["Roux", "Vey", "O'Neil"]),
        "email": rng.choice(
            [f"m{rng.randrange(150)}@shop.example"] * 5 + [" M1@shop.example", None]
        ),
        "city": rng.choice(CITIES),
        "is_active": rng.choice([True] * 7 + [False, None]),
    }


def _generate_customers(rng):
    ids = (
        [f"c{n}" for n in range(40)]
        + [f"c{rng.randrange(40)}" for _ in range(12)]
        + [None, ""]
    )
    rows = [_random_customer(rng, customer_id) for customer_id in ids]
    return [
        *rows,
        *rows[:3],
        {**_random_customer(rng, "guest"), "city": "Alby", "is_active": True},
    ]


def _generate_snapshots(rng):
    customers, rows = _generate_customers(rng), []
    for day_offset in (1, 7, 20, 29, 50):
        for position, record in enumerate(customers):
            if rng.random() < 0.25:
                changed_field = rng.choice(list(record)[1:])
                record[changed_field] = _random_customer(rng, None)[changed_field]
            if rng.random() < 0.85:
                snapshot_date = FIRST_DAY + timedelta(days=day_offset)
                rows.append(
                    {**record, "snapshot_date": snapshot_date, "row_pos": position * 2}
                )
    return rng.sample(rows, len(rows))


def _refunds(rng, orders):
    rows = []
    for _ in range(600):
        order = rng.choice(orders)
        delay = timedelta(
            rng.choice([0, 1, 1, 7, 12]), microseconds=rng.choice([0] * 5 + [1])
        )
        created_at = _random_timestamp(rng, order["batch_date"]) + delay
        amount = Decimal(
            rng.choice(["-1.00", "-1.00", "-0.35", "-12.40", "3.00", "0.00"])
        )
        rows.append(
            {
                "refund_id": rng.choice([f"r{rng.randrange(500)}"] * 15 + [None]),
                "order_id": rng.choice([order["order_id"]] * 20 + ["nowhere"]),
                "amount": rng.choice([amount] * 15 + [None]),
                "reason": rng.choice(
                    ["late", " Late ", "LATE", "\tlate", "é\nÉ", " ", "", None]
                ),
                "created_at": rng.choice([created_at] * 15 + [None]),
            }
        )
    return rows + rows[:30]
