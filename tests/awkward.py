"""Small edge-case marketplace datasets. All data is synthetic, including the corrupt lines."""

import random
from datetime import date, datetime, timedelta, timezone

from platewise import schema

NAMES = [
    "Asha",
    "Asha ",
    'Bo "B", Jr.',
    "back\\slash",
    "two\nlines",
    "Zoë 🛵",
    "\uffee",
    "",
    None,
]
CITIES = ["Avel", "Avel", "Avel", "avel", "Brom", "Brom ", "Élan", "", None]
CUISINES = ["Biryani", "Fast Food", "Cafe", "cafe", "", None]
METHODS = ["UPI", "UPI", "upi", "Cash on Delivery", "", None]
STATUSES = ["Delivered"] * 8 + [
    "Cancelled",
    "Cancelled",
    "Failed",
    "delivered",
    "Delivered ",
    None,
]
TIMES = [
    "00:00:00",
    "12:00:00",
    "14:59:59",
    "15:00:00",
    "20:30:00",
    "22:59:59",
    "23:59:59",
]
BAD_TIMES = ["24:00:00", "7:05:00", "12:00:00\n", "12:00", "١٢:00:00", "", None]
VALUES = [
    0,
    0.01,
    1,
    1.01,
    150,
    176.5,
    499.99,
    500,
    500,
    1000,
    1500,
    -250.5,
    123456.78,
    None,
]
MINUTES = [0, 10, 10.1, 30, 45, 45.1, 60, 60.1, 9999.9, -5, None, None]
RATINGS = [0, 1, 3, 3.7, 3.7, 4.3, 4.3, 5, 9.9, None]
DAYS = [
    *(date(2023, 1, 31) + timedelta(days=29 * step) for step in range(0, 21, 3)),
    *map(date.fromisoformat, ["2024-02-29", "2024-09-02", "2024-09-30", "2024-10-01"]),
    *map(date.fromisoformat, ["2024-11-01", "2024-11-02", "2024-12-03", "2024-12-04"]),
    *map(date.fromisoformat, ["2024-12-31", "2025-03-01", "1500-02-28"]),
]

# Valid and invalid raw CSV field values, keyed by column type.
GOOD_FIELDS = {
    "varchar": [
        "x",
        "",
        '""',
        '"a,b"',
        '"say ""hi"""',
        '""""',
        " pad ",
        "back\\",
        "🛵" * 20,
    ],
    "date": ["2024-02-29", "0001-01-01", '"9999-12-31"', "1582-10-10", ""],
    "time": ["00:00:00", '"23:59:59"', ""],
    "int": ["7", "007", "-0", "2147483647", "-2147483648", ""],
    "decimal": [
        "4",
        "4.0",
        "04.449",
        "4.45",
        "-4.455",
        "-0.001",
        "1." + "9" * 60,
        "99.94",
        "",
    ],
}
BAD_FIELDS = {
    "varchar": ["y" * 101, '"' + 'z""' * 3000 + '"'],
    "date": [
        "2023-02-29",
        "0000-01-01",
        "2024-1-1",
        " 2024-01-01",
        "2024-01-01T",
        "2024",
    ],
    "time": ["24:00:00", "7:05 PM", "12:00:00 "],
    "int": ["2147483648", "1.0", "+1", "1e3", "9" * 50, "٣"],
    "decimal": [
        "1e2",
        ".5",
        "5.",
        "+5",
        " 5",
        "NaN",
        "99999999.995",
        "9" * 50,
        '"1,000"',
    ],
}


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 4) + [rows[0]] * 20
    rng.shuffle(rows)
    return rows


def _random_foreign_key(
    rng: random.Random, prefix: str, parent_count: int
) -> str | None:
    """Return a skewed foreign key: a third hit the first parent, and a few are null or orphaned."""
    uniform_key = f"{prefix}{rng.randrange(parent_count)}"
    return rng.choices([f"{prefix}0", uniform_key, None, "unknown"], [6, 10, 1, 1])[0]


def _random_order(rng: random.Random, order_id: str) -> dict:
    return {
        "order_id": order_id,
        "customer_id": _random_foreign_key(rng, "C", 30),
        "restaurant_id": _random_foreign_key(rng, "R", 25),
        "order_date": rng.choice([*DAYS, None]),
        "order_time": rng.choice(TIMES * 3 + BAD_TIMES),
        "order_value": rng.choice(VALUES),
        "payment_method": rng.choice(METHODS),
        "order_status": "Delivered" if order_id == "O0" else rng.choice(STATUSES),
    }


def _random_export_line(rng: random.Random, table: schema.Table) -> str:
    key_columns = {table.key, *(parent.key for parent in table.parents)}
    fields = []
    for column, declared_type in table.types.items():
        base_type = declared_type.partition("(")[0]
        if column in key_columns:
            fields.append("" if rng.random() < 0.15 else f"K{rng.randrange(60)}")
        else:
            fields.append(
                rng.choice(
                    (BAD_FIELDS if rng.random() < 0.07 else GOOD_FIELDS)[base_type]
                )
            )
    line = ",".join(fields)
    malformed_lines = [
        line + ",",
        line[: len(line) // 2],
        '"' + line,
        line + 'a"b',
        '"a"b' + line,
    ]
    non_data_lines = ["", " ", ",".join(table.columns)]
    return rng.choice(malformed_lines + non_data_lines) if rng.random() < 0.15 else line


def _random_export_lines(rng: random.Random) -> list[dict]:
    rows = []
    for table in schema.CORE_TABLES:
        lines = [_random_export_line(rng, table) for _ in range(90)]
        lines += [line.replace(",4,", ",4.00,") for line in rng.choices(lines, k=30)]
        file_names = [f"{table.name}.csv", "_shared 100%=name", "007"]
        for file_index, file_name in enumerate(file_names):
            header = ",".join(table.columns) if file_index else "an,odd,header"
            for line_no, text in enumerate(
                [header, *lines[file_index :: len(file_names)]], start=1
            ):
                location = {
                    "table_name": table.name,
                    "file_name": file_name,
                    "line_no": line_no,
                }
                rows.append({"line_id": len(rows), **location, "line_text": text})
    unknown_table_row = {**rows[-1], "line_id": len(rows), "table_name": "Orders"}
    return [*rows, unknown_table_row]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_timestamp() -> datetime:
        return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(
            days=rng.randrange(6)
        )

    customers = [
        {
            "customer_id": f"C{i}",
            "customer_name": pick(NAMES),
            "city": pick(CITIES) if i else "Avel",
            "signup_date": pick([*DAYS, None]),
            "loyalty_tier": pick(["Bronze", "Gold", "Platinum", "gold", None]),
            "avg_order_value": pick(VALUES),
            "preferred_payment_method": pick(METHODS),
        }
        for i in range(34)
    ]
    restaurants = [
        {
            "restaurant_id": f"R{i}",
            "restaurant_name": pick(NAMES),
            "city": pick(CITIES),
            "cuisine": pick(CUISINES),
            "avg_prep_time_minutes": pick([5, 12, 30, 0, -3, 2147483647, None]),
            "rating": pick([*RATINGS, -1]),
            "price_category": pick(["Budget", "Mid-range", "Premium", "budget", None]),
        }
        for i in range(28)
    ]
    partners = [
        {
            "partner_id": f"P{i}",
            "partner_name": pick(NAMES),
            "city": pick(CITIES[:5] + [None]),
            "experience_years": pick([0, 1.5, 10, 999.9, -90, -999.9, None]),
            "vehicle_type": pick(["Bike", "Bike", "Scooter", "bike", None]),
            "join_date": pick([*DAYS, None]),
            "avg_rating": pick(RATINGS),
        }
        for i in range(64)
    ]
    deliveries = [
        {
            "delivery_id": f"D{i}",
            "order_id": _random_foreign_key(rng, "O", 300),
            "partner_id": _random_foreign_key(rng, "P", 60),
            "distance_km": pick([0, 0, 0.05, 1, 2.25, 9, 999.99, -1, None]),
            "delivery_time_minutes": pick(MINUTES),
            "delivery_rating": pick(RATINGS),
            "restaurant_rating": pick(RATINGS),
        }
        for i in range(450)
    ]
    updates = [
        {
            "update_id": i,
            "updated_at": random_timestamp(),
            "received_at": random_timestamp(),
            "is_deleted": rng.random() < 0.25,
            **_random_order(rng, f"O{rng.randrange(260, 330)}"),
        }
        for i in range(200)
    ]
    calendar = [
        {
            "calendar_date": day,
            "event_name": pick(["Lamp Night", "", None, None]),
            "event_multiplier": pick([1.25, 1.45, 9.99, 0, -1, None, None]),
            "is_rainy": pick([True, False, None]),
        }
        for day in DAYS[2:]
    ]
    profiles = ["desk", "night", "DESK", "", None]
    preferences = [
        ("desk", "Cafe"),
        ("desk", "Biryani"),
        ("night", "Biryani"),
        ("night", "Nowhere"),
    ]
    return {
        "customers": customers,
        "restaurants": restaurants,
        "delivery_partners": partners,
        "orders": _with_duplicates(
            rng, [_random_order(rng, f"O{i}") for i in range(300)]
        ),
        "deliveries": _with_duplicates(rng, deliveries),
        "order_updates": _with_duplicates(rng, updates),
        "order_requests": [
            {
                "request_id": i,
                "city": pick([*CITIES, "Nowhere"]),
                "profile": pick(profiles),
            }
            for i in range(300)
        ],
        "calendar_days": calendar,
        "cuisine_preferences": [
            {"profile": profile, "cuisine": cuisine} for profile, cuisine in preferences
        ],
        "export_lines": _random_export_lines(rng),
    }


def make_blank_tables() -> dict[str, list[dict]]:
    """Return minimal tables linked by one delivered order, with other optional columns null."""
    order = {
        "order_id": "O",
        "customer_id": "",
        "restaurant_id": "",
        "order_status": "Delivered",
    }
    update_metadata = {
        "update_id": 1,
        "updated_at": "2024-01-01",
        "received_at": "2024-01-01",
    }
    line = {
        "table_name": "orders",
        "file_name": "",
        "line_no": 2,
        "line_text": ",,,,,,,",
    }
    return {
        "customers": [{"customer_id": ""}],
        "restaurants": [{"restaurant_id": ""}],
        "delivery_partners": [{"partner_id": ""}],
        "orders": [order, {"order_id": "bare"}],
        "deliveries": [{"delivery_id": "D", "order_id": "O", "partner_id": ""}],
        "order_updates": [{**update_metadata, "is_deleted": False, "order_id": "new"}],
        "order_requests": [{"request_id": 1}],
        "calendar_days": [{"calendar_date": "2024-01-01"}],
        "export_lines": [{"line_id": 1, **line}],
    }
