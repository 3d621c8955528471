"""A small random shop in which nearly every row is odd. All its names, contacts and texts are made up for the tests.

Values are drawn from both sides of every threshold, ids come from short ranges so that they repeat and dangle,
and any column may be null unless the source rules that out.
"""

from datetime import date, datetime, time, timedelta
from random import Random

from tillhouse.run import DEFAULT_RUN_DATE

LARGE_ID = 2**40 + 7
DAY_OFFSETS = (
    -9,
    0,
    1,
    2,
    3,
    7,
    9,
    14,
    15,
    16,
    30,
    31,
    44,
    45,
    61,
    62,
    75,
    90,
    91,
    92,
    105,
    181,
    188,
    362,
    365,
    366,
    500,
)
SAMPLE_DATES = [DEFAULT_RUN_DATE - timedelta(days) for days in DAY_OFFSETS]
SAMPLE_TIMESTAMPS = [
    datetime.combine(day, time_of_day)
    for day in SAMPLE_DATES
    for time_of_day in (time.min, time.max)
]
AMOUNTS = [
    "-2.50",
    0,
    "0.01",
    "0.05",
    1,
    "1.60",
    "0.23",
    "49.99",
    50,
    "99.99",
    100,
    150,
    "150.01",
    500,
    1000,
    5000,
]
QUANTITIES = [-3, 0, 0, 1, 1, 2, 3, 4, 9, 10, 30, 31]
NAMES = [
    "",
    " ",
    " ann-marie ",
    "O'NEIL",
    "éLODIE\tdu  pont",
    'jo "x.y" b,c',
    "ЖУК ок",
    "two\nlines",
    "a\\b",
    "🙂z",
]
LABELS = ["Tools", " tools", "HAND SAWS", "hand saws ", "Été", ""]
EMAILS = [
    "",
    " ",
    "A@shop.example",
    " a@shop.example ",
    "5550101",
    *(f"user{n}@shop.example" for n in range(25)),
]
PHONES = [
    "",
    "n/a",
    "000-000",
    "(555) 0101",
    "555.0101",
    "٥٥٥",
    *(f"555 01{n}" for n in range(10, 30)),
]
CHANNELS = ["newsletter", "Newsletter ", "search_ads", "direct", ""]
STATUSES = [
    " Delivered ",
    "cancelled",
    "CANCELLED",
    "shipped",
    "returned",
    "completed",
    "pending\t",
]
MOVEMENT_TYPES = [
    "sale",
    "sale",
    " SALE",
    "restock",
    "Restock ",
    "adjustment",
    "return",
    "damaged",
    "lost",
    "",
]
REFERENCES = [
    "ORD-000003",
    " ord-7 ",
    "ORD-12",
    "ORD-5\n",
    "ORD-",
    f"ORD-{'9' * 19}",
    "ORD-٣",
    "PO-4",
]
REVIEW_TEXTS = [
    "",
    " half-BROKEN ",
    "unbroken, refunded",
    "Refund!\nterrible",
    "ébroken broken2",
    "broKen",
    "🙂refund",
]
EXPORT_HEADERS = [
    "customer_id,email,created_at,updated_at,first_name",
    'first_name,"customer_id",loyalty_points,extra,email,created_at,updated_at,customer_lifetime_value,date_of_birth',
]
EXPORT_FIELD_VALUES = {
    "customer_id": [*map(str, range(1, 30)), "", " 4", "9" * 20, '"5"'],
    "first_name": [
        "",
        '""',
        '"a,""b"""',
        "  pad ",
        "zoë",
        "zoë",
        "al",
        "al",
        'st"ray',
        '"open',
    ],
    "email": ["", "x@shop.example", "Y@shop.example"],
    "created_at": [
        *["2025-03-09 17:05:00"] * 12,
        "2025-03-09T17:05:00",
        "2025-03-09 24:00:00",
    ],
    "updated_at": [
        "",
        "2025-06-30 00:00:00",
        "2025-07-01 00:00:00",
        "2020-01-01 00:00:00",
    ],
    "loyalty_points": [*["", "0", "-3", "12"] * 3, "1.0"],
    "customer_lifetime_value": [*["", "7", "-1.5", "2.25"] * 3, "2.255", "1e3"],
    "date_of_birth": [*["", "2024-02-29"] * 6, "2023-02-29", "2023-2-1"],
    "extra": ["", "x"],
}


def generate_edge_case_sources(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every source table, keyed by table name."""
    rng = Random(seed)

    def generate_rows(count: int, **value_pools) -> list[dict]:
        return [
            {
                column: None if rng.random() < 0.06 else rng.choice(pool)
                for column, pool in value_pools.items()
            }
            for _ in range(count)
        ]

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 8)

    def with_sequential_ids(column: str, rows: list[dict]) -> list[dict]:
        return [row | {column: row_id} for row_id, row in enumerate(rows, start=-2)]

    customer_ids, order_ids, product_ids = (
        [*range(-1, count), LARGE_ID] for count in (25, 120, 14)
    )
    flags = [True, True, True, False]
    transactions = generate_rows(
        700,
        product_id=product_ids,
        transaction_type=MOVEMENT_TYPES,
        quantity=[*[-2, 0, 1, 2, 3] * 8, 400],
        unit_cost=[*["0.10", "0.11"] * 20, 90],
        transaction_date=SAMPLE_DATES,
        reference_id=REFERENCES,
        notes=NAMES,
    )
    return {
        "raw_customers": with_duplicates(
            generate_rows(
                45,
                customer_id=customer_ids,
                first_name=NAMES,
                last_name=NAMES,
                email=EMAILS,
                phone=PHONES,
                date_of_birth=["1990-12-31", "2001-01-01"],
                created_at=SAMPLE_TIMESTAMPS,
                updated_at=SAMPLE_TIMESTAMPS[2:6],
                customer_lifetime_value=AMOUNTS,
                acquisition_channel=CHANNELS,
            )
        ),
        "raw_orders": with_duplicates(
            generate_rows(
                180,
                order_id=order_ids,
                customer_id=[*customer_ids, *[1, 1, 2] * 3],
                order_date=SAMPLE_DATES,
                order_status=[*["delivered"] * 6, *STATUSES],
                **dict.fromkeys(
                    ["total_amount", "shipping_cost", "tax_amount", "discount_amount"],
                    AMOUNTS,
                ),
                payment_method=LABELS,
                shipping_address=[*NAMES, "cr\rlf\r\nend"],
                created_at=SAMPLE_TIMESTAMPS,
            )
        ),
        "raw_order_items": with_duplicates(
            generate_rows(
                900,
                order_item_id=range(700),
                order_id=order_ids,
                product_id=product_ids,
                quantity=QUANTITIES,
                **dict.fromkeys(
                    ["unit_price", "line_total", "discount_applied"], AMOUNTS
                ),
                created_at=SAMPLE_TIMESTAMPS,
            )
        ),
        "raw_products": with_duplicates(
            generate_rows(
                30,
                product_id=product_ids,
                **dict.fromkeys(["product_name", "brand", "sku"], NAMES),
                **dict.fromkeys(["product_category", "product_subcategory"], LABELS),
                **dict.fromkeys(["price", "cost"], AMOUNTS),
                is_active=[*flags, *[True] * 8],
                created_at=SAMPLE_TIMESTAMPS,
                updated_at=SAMPLE_TIMESTAMPS[:2],
            )
        ),
        "raw_marketing_campaigns": with_duplicates(
            generate_rows(
                70,
                campaign_id=range(50),
                campaign_name=NAMES,
                campaign_type=["email", " Email", "search", "other", "radio"],
                **dict.fromkeys(["start_date", "end_date"], SAMPLE_DATES),
                **dict.fromkeys(["budget", "spend"], AMOUNTS),
                **dict.fromkeys(
                    ["impressions", "clicks", "conversions"], [-1, 0, 1, 23, 128, 160]
                ),
                created_at=SAMPLE_TIMESTAMPS,
            )
        ),
        "raw_categories": with_sequential_ids(
            "category_id",
            generate_rows(
                24,
                category_name=LABELS,
                department=LABELS,
                created_at=SAMPLE_DATES,
                parent_category_id=[*range(-2, 23), None, None],
            ),
        ),
        "raw_reviews": with_duplicates(
            generate_rows(
                150,
                review_id=range(130),
                product_id=product_ids,
                customer_id=customer_ids,
                rating=range(-1, 7),
                **dict.fromkeys(["review_title", "review_text"], REVIEW_TEXTS),
                review_date=SAMPLE_DATES,
            )
        ),
        "raw_suppliers": with_sequential_ids(
            "supplier_id",
            generate_rows(
                16,
                **dict.fromkeys(["supplier_name", "country"], NAMES),
                contact_email=EMAILS,
                lead_time_days=[0, 7, 8, 14, 15],
                reliability_score=[
                    "-0.01",
                    0,
                    "0.85",
                    "0.86",
                    "0.90",
                    "0.91",
                    1,
                    "1.01",
                ],
                is_preferred=[True, False],
                **dict.fromkeys(
                    ["contract_start_date", "contract_end_date"], SAMPLE_DATES[:4]
                ),
            ),
        ),
        "raw_product_suppliers": with_sequential_ids(
            "product_supplier_id",
            generate_rows(
                50,
                product_id=product_ids,
                supplier_id=range(15),
                unit_cost=AMOUNTS,
                minimum_order_quantity=QUANTITIES,
                is_primary_supplier=flags,
                effective_date=SAMPLE_DATES[:2],
            ),
        ),
        "raw_inventory_transactions": with_duplicates(
            _assign_load_batches(transactions, rng)
        ),
        "raw_inventory_snapshots": with_sequential_ids(
            "snapshot_id",
            generate_rows(
                260,
                product_id=product_ids,
                snapshot_date=SAMPLE_DATES,
                **dict.fromkeys(
                    ["quantity_on_hand", "quantity_reserved", "quantity_available"],
                    QUANTITIES,
                ),
                **dict.fromkeys(["reorder_point", "reorder_quantity"], QUANTITIES),
            ),
        ),
        "customer_export_lines": _generate_export_lines(rng),
        "raw_campaign_touches": with_duplicates(
            with_sequential_ids(
                "touch_id",
                generate_rows(
                    900,
                    campaign_id=range(50),
                    customer_id=customer_ids,
                    touched_at=SAMPLE_TIMESTAMPS,
                ),
            )
        ),
    }


def _assign_load_batches(transactions: list[dict], rng: Random) -> list[dict]:
    """Assign recurring ids and on-time or late load timestamps, keeping one version per id and load batch."""
    versions = {}
    for transaction in transactions:
        load_date = (
            transaction["transaction_date"] or rng.choice(SAMPLE_DATES)
        ) + timedelta(rng.choice([0, 0, 1, 14, 40]))
        key = {
            "transaction_id": rng.randrange(500),
            "loaded_at": datetime.combine(load_date, time.min),
        }
        versions[tuple(key.values())] = transaction | key
    return list(versions.values())


def _generate_export_lines(rng: Random) -> list[dict]:
    """Generate CSV export lines in two layouts, some deliberately malformed. The first file has no leading header."""
    lines = []
    for file_index in range(6):
        header = EXPORT_HEADERS[file_index % 2]
        columns = header.replace('"', "").split(",")
        records = [
            ",".join(rng.choice(EXPORT_FIELD_VALUES[column]) for column in columns)
            for _ in range(25)
        ]
        file_lines = [header, *records, header, "", "1,2"]
        file_metadata = {
            "file_name": f"export_{file_index}.csv",
            "landed_at": str(date(2025, rng.randint(4, 6), 1)),
        }
        lines += [
            file_metadata | {"line_no": line_no, "line_text": text}
            for line_no, text in enumerate(file_lines, start=1)
        ]
    return lines[1:]
