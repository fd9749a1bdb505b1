"""Small shop datasets for tests. All names, emails and phone numbers are synthetic, and many are deliberately invalid."""

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwork.sources import tables
from tillwork.sources.tables import Table

type Rows = Sequence[Mapping[str, object]]

# Extraction timestamp of the test data. Tests run with the clock frozen at this instant.
EXTRACTED_AT = datetime(2024, 7, 1, 12, tzinfo=UTC)
EXTRACT_DATE = EXTRACTED_AT.date()

NAMES = [
    "ANA RUIZ",
    "li wei",
    "Bo McKel",
    "Ida Lund",
    "ana de sol",
    " Al Bo",
    "Éva Nagy",
    "Jo Ann\n",
    "",
    "x" * 101,
]
EMAILS = [
    None,
    "",
    " ",
    "none",
    "a.b@c",
    "@.",
    "É@x.example",
    "é@x.example",
    " é@x.example",
    "a@b\n.c",
    "😀" * 101,
]
PHONES = [
    None,
    "",
    "n/a",
    "000-0000",
    "555-0100",
    "(555) 0100",
    "12345",
    "٥٥٥٠١٠٠",
    "5" * 21,
]
SEGMENTS = ["Consumer", "Trade", "trade", "", None, "s" * 51]
TIERS = [
    "Platinum",
    "Gold",
    "Silver",
    "Bronze",
    "gold",
    "Gold,Silver",
    "",
    None,
    "t" * 21,
]
PLACES = ["xa", " Zu ", " qb", "QB", "\tqb", None, "p" * 51]
PRODUCT_NAMES = [
    "rake",
    "Rake",
    " rake",
    "élan mat",
    "3 pans",
    "😀 ball",
    "",
    "n" * 151,
]
CATEGORIES = ["Toys", "PET GOODS", " Toys", "toys ", "éclairs", " ", "", None, "c" * 51]
SUPPLIERS = ["Acme", " Acme ", "\tAcme", None, "s" * 101]
STATUSES = (
    ["Delivered"] * 6
    + ["Pending"] * 3
    + ["Cancelled", "Failed", "Refunded", "Incomplete", "delivered", None]
)
AMOUNTS = [None, "0", "-5.50", "0.01", "10.05", "1000", "1000.01", "2500", "5000"]
DISCOUNTS = [
    None,
    "0",
    "0",
    "-1",
    "5",
    "5.01",
    "10",
    "12.50",
    "15",
    "15.01",
    "30",
    "30.01",
    "100",
]
AGES = [None, -3, 0, 6, 7, 30, 31, 60, 61, 90, 91, 180, 181, 365, 366]
QUANTITIES = [None, -2, 0, 1, 1, 2, 3, 100, 101]
VALID_DATE_STRINGS = [None, "2024-02-29", "2024-06-30"]
DATE_STRINGS = VALID_DATE_STRINGS * 12 + [
    "2023-02-29",
    "2024-6-3",
    "2024-06-09 ",
    "2024-06-09\n",
    "0000-00-00",
    "",
]
VALID_NUMBER_STRINGS = [None, "7", "007.50", "-0.005", "12.3449", "999.994"]
NUMBER_STRINGS = VALID_NUMBER_STRINGS * 8 + [
    "999.995",
    "99999999.995",
    "1e3",
    "7.",
    ".5",
    "+1",
    " 4",
    "4\n",
    "1,5",
    "",
]


def write_table(path: Path, table: Table, rows: Rows) -> None:
    """Write rows to a single Parquet file. Columns missing from a row are written as null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)), path
    )


def write_shop(output_dir: Path, rows_by_table: Mapping[Table, Rows]) -> str:
    """Write an extract and return its path. Tables that aren't provided are written empty."""
    for table in (*tables.STORED_TABLES, *tables.FEED_TABLES):
        write_table(
            output_dir / f"{table.name}.parquet", table, rows_by_table.get(table, [])
        )
    return str(output_dir)


def days_ago(days: int | None) -> date | None:
    return None if days is None else EXTRACT_DATE - timedelta(days=days)


def generate_edge_case_tables(seed: int = 1) -> dict[Table, list[dict]]:
    """Generate shop tables with nulls, ties, boundary values, orphaned foreign keys and skewed keys."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_ids(count: int) -> list[int]:
        return rng.sample(range(2**40, 2**40 + 3 * count), count)

    def random_fk(parent_ids: list[int]) -> int | None:
        return rng.choices(
            [parent_ids[0], choice(parent_ids), None, -7], weights=[10, 18, 1, 1]
        )[0]

    def random_decimal(candidates: list[str | None]) -> Decimal | None:
        text = choice(candidates)
        return text and Decimal(text)

    def random_amount() -> Decimal | None:
        return (
            random_decimal(AMOUNTS)
            if rng.random() < 0.6
            else Decimal(rng.randrange(150_000)) / 100
        )

    def random_date() -> date | None:
        return days_ago(choice(AGES) if rng.random() < 0.6 else rng.randrange(400))

    def random_timestamp():
        return EXTRACTED_AT - timedelta(
            hours=12 * choice([-1, 0, 1, 2, 15, 60, 61]), microseconds=choice([0, 0, 1])
        )

    def random_customer() -> list:
        email = (
            choice(EMAILS)
            if rng.random() < 0.4
            else f"p{rng.randrange(300)}@shop.example"
        )
        phone = (
            choice(PHONES) if rng.random() < 0.3 else f"555-1{rng.randrange(300):03d}"
        )
        return [choice(NAMES), email, phone, choice(SEGMENTS)]

    def random_location_and_tier() -> list:
        return [choice(PLACES), choice(PLACES), choice(TIERS)]

    def random_product() -> list:
        labels = [choice(PRODUCT_NAMES), choice(CATEGORIES), choice(CATEGORIES)]
        return [
            *labels,
            random_amount(),
            random_amount(),
            choice(SUPPLIERS),
            choice([None, -1, 0, 0, 5, 5, 2**31 - 1]),
        ]

    def random_product_change() -> list:
        product_id = random_fk(product_ids)
        if product_id in catalog and rng.random() < 0.3:
            return [product_id, *catalog[product_id]]
        name, category, subcategory, _, *rest = random_product()
        name = choice([name] * 9 + [None])
        unrounded_price = random_decimal([None, "1.005", "1.0149", "-2.345"])
        return [product_id, name, category, subcategory, unrounded_price, *rest]

    def random_omitted_fields(*fields: str) -> list[str] | None:
        return choice([None, [], list(fields), [choice(fields)]])

    customer_ids = random_ids(150)
    product_ids = random_ids(120)
    order_ids = random_ids(600)
    catalog = {product_id: random_product() for product_id in product_ids}
    table_specs = {
        tables.CUSTOMERS: (
            customer_ids,
            lambda _: [*random_customer(), random_date(), *random_location_and_tier()],
        ),
        tables.PRODUCTS: (
            product_ids,
            lambda product_id: [
                *catalog[product_id],
                choice([random_timestamp(), None]),
            ],
        ),
        tables.ORDERS: (
            order_ids,
            lambda _: [
                random_fk(customer_ids),
                random_date(),
                random_date(),
                choice(PLACES),
                choice(STATUSES),
                random_amount(),
                random_decimal(DISCOUNTS),
            ],
        ),
        tables.ORDER_ITEMS: (
            random_ids(1700),
            lambda _: [
                random_fk(order_ids),
                random_fk(product_ids),
                choice(QUANTITIES),
                random_amount(),
                random_amount(),
                random_amount(),
            ],
        ),
        tables.PRICE_HISTORY: (
            random_ids(300),
            lambda _: [
                random_fk(product_ids),
                random_amount(),
                random_amount(),
                random_date(),
                choice(PLACES),
            ],
        ),
        tables.QUALITY_LOG: (
            random_ids(200),
            lambda _: [
                choice(NAMES),
                choice(CATEGORIES),
                choice([None, 0, 800, 3]),
                choice([None, 1, 2, 41]),
                choice(["Critical", "High", "Medium", "Low", "low", None]),
                "made up",
                choice([random_timestamp()] * 9 + [None]),
            ],
        ),
        tables.NEW_CUSTOMERS: (
            random_ids(400),
            lambda _: [
                random_timestamp(),
                choice([*NAMES, None]),
                *random_customer()[1:],
                choice(DATE_STRINGS),
                *random_location_and_tier(),
                random_omitted_fields("loyalty_tier"),
            ],
        ),
        tables.NEW_ORDERS: (
            random_ids(400),
            lambda _: [
                random_timestamp(),
                random_fk(customer_ids),
                choice(DATE_STRINGS),
                choice(DATE_STRINGS),
                choice(PLACES),
                choice(STATUSES),
                choice(NUMBER_STRINGS),
                choice(NUMBER_STRINGS),
                random_omitted_fields("order_status", "discount_percent"),
            ],
        ),
        tables.NEW_ORDER_ITEMS: (
            random_ids(300),
            lambda _: [
                random_timestamp(),
                random_fk(order_ids),
                random_fk(product_ids),
                choice([*QUANTITIES, 2**31 - 1]),
            ],
        ),
        tables.PRODUCT_CHANGES: (
            random_ids(300),
            lambda _: [random_timestamp(), *random_product_change(), choice(PLACES)],
        ),
        tables.DISCOUNT_REQUESTS: (
            random_ids(700),
            lambda _: [random_timestamp(), random_fk(order_ids)],
        ),
    }
    rows_by_table = {
        table: [
            dict(zip(table.columns, [key, *make_values(key)], strict=True))
            for key in keys
        ]
        for table, (keys, make_values) in table_specs.items()
    }
    for feed in tables.FEED_TABLES:
        rows_by_table[feed] += rng.choices(rows_by_table[feed], k=40)
    # Two line items whose sum overflows the declared type of the order's total_amount.
    for line in rows_by_table[tables.ORDER_ITEMS][:2]:
        line.update(order_id=order_ids[1], line_total=Decimal("99999999.99"))
    rows_by_table[tables.ORDERS][1].update(
        order_status="Delivered", total_amount=Decimal("123.45")
    )
    return rows_by_table
