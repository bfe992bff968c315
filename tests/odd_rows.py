"""Generate a small source dataset with data quality issues. All rows, addresses and malformed values are synthetic."""

import datetime
import random

from tillhouse.functions.cleaning import ColumnKind
from tillhouse.sources.tables import RAW_TABLES

EXTRACT_DATES = (
    datetime.date(2025, 1, 6),
    datetime.date(2025, 7, 7),
    datetime.date(2026, 1, 5),
)

SAMPLE_VALUES = {
    "store_type": ["super market", "LIQUOR", "Pop-up"],
    "region": ["North", "north", "Öst", "𝔖outh"],
    "category": ["dairy", "BAKERY", "Pantry", "Garden"],
    "gender": ["m", "Female", "OTHER", "x"],
    "membership_type": ["gold", "SILVER", "Platinum", "Platinum", "tin"],
    "email": [
        "a@one.test",
        "A@ONE.test",
        "b@two.test",
        "c@three.test",
        "no-at.test",
        "@x.y",
        "d@e",
    ],
    "promotion_type": ["Discountt", "seasonal", "Bundle"],
    "channel_name": ["store", "E-Commerce", "mobile app", "Home Delivery", "Kiosk"],
    "channel_group": ["Online", "online", "Offline"],
    "currency": ["aud", "USD", "usd", "NZD"],
    "order_status": ["Recieved", "fulfilled", "delivred"],
    "delivery_status": ["DELIVRED", "delivered", "in_transit"],
    "po_status": ["recieved", "Ordered", "lost"],
    "birth_year": [
        "1900",
        "1960",
        "1961",
        "1981.9",
        "1997",
        "2011",
        "2026",
        "1899",
        "2027",
        "9999999999",
    ],
    ColumnKind.TEXT: [
        "Plain",
        "plain",
        'Comma, "quote" and \\',
        "two\nlines",
        "cr\r\nlf",
        "NULL",
        "#x",
        "Ünï|çode",
    ],
    ColumnKind.ID: ["vic", "NSW"],
    ColumnKind.NUM: [
        "0",
        "1",
        "+5",
        "007",
        ".5",
        "5.",
        "125e-2",
        "19.995",
        "33.3333",
        "250",
        "1e2",
        "0.000001",
    ],
    ColumnKind.INT: ["0", "3", "12.7", "-0.5", "45", "3000000000"],
    ColumnKind.FLAG: ["Y", "yes", "TRUE", "n", "0", "1.0"],
}
SAMPLE_DATES = [
    datetime.date.fromisoformat(day)
    for day in (
        "2024-02-29",
        "2024-12-31",
        "2025-01-01",
        "2025-03-31",
        "2025-06-30",
        "2025-07-01",
        "2025-07-01",
        "2025-12-31",
    )
]
DATE_FORMATS = ("%Y-%m-%d", "%d/%m/%Y", "%m-%d-%Y", "%Y/%m/%d", "%d-%b-%Y", "%d-%B-%Y")
DIRTY_VALUES = [
    None,
    None,
    "",
    " \t",
    "-4",
    "n/a",
    "31/02/2025",
    "1900-01-01",
    "unknown",
    "None",
]
MASTER_ID_COUNT = 8


def generate_dirty_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for each required table. Row IDs are random, can be negative and do not follow extract order."""
    rng = random.Random(seed)
    tables = [table for table in RAW_TABLES if not table.optional]
    row_counts = {
        table: (
            300 if any(name.endswith("_id") for name in list(table.kinds)[1:]) else 30
        )
        for table in tables
    }
    id_counts = {
        table.id_column: 200 if row_count > 100 else MASTER_ID_COUNT
        for table, row_count in row_counts.items()
    }

    def generate_value(name: str, kind: ColumnKind) -> str | None:
        if rng.random() < 0.06:
            return rng.choice(DIRTY_VALUES)
        if name in id_counts:
            id_suffix = 0 if rng.random() < 0.2 else rng.randrange(id_counts[name])
            text = rng.choice([str.upper, str.lower])(f"{name[:3]}{id_suffix}")
        elif kind is ColumnKind.DATE:
            text = rng.choice(SAMPLE_DATES).strftime(rng.choice(DATE_FORMATS))
        elif name == "discount_amount":
            text = rng.choice(["0", "0", ".5", "5"])
        else:
            text = rng.choice(SAMPLE_VALUES.get(name, SAMPLE_VALUES[kind]))
        return f"\u00a0{text}\n" if rng.random() < 0.1 else text

    return {
        table.name: [
            {"source_row_id": row_id, "extract_date": rng.choice(EXTRACT_DATES)}
            | {name: generate_value(name, kind) for name, kind in table.kinds.items()}
            for row_id in rng.sample(range(-(2**61), 2**61), row_count)
        ]
        for table, row_count in row_counts.items()
    }
