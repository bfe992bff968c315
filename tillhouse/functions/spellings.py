"""Standardization of categorical values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard values for each categorical column. Source values are matched case-insensitively.
STANDARD_VALUES = {
    "store_type": ("Supermarket", "Liquor", "Express", "Online Hub"),
    "product_category": (
        "Dairy",
        "Bakery",
        "Frozen",
        "Fresh Produce",
        "Meat & Seafood",
        "Beverages",
        "Household",
        "Pantry",
        "Misc",
    ),
    "promotion_type": (
        "Percentage Discount",
        "Clearance",
        "Seasonal",
        "Free Delivery",
        "Loyalty Points",
    ),
    "channel_name": (
        "Store",
        "eCommerce",
        "Click & Collect",
        "Home Delivery",
        "Mobile App",
    ),
    "order_status": ("received", "processing", "fulfilled", "cancelled"),
    "delivery_status": ("delivered", "in transit", "failed"),
    "po_status": ("received", "ordered", "cancelled"),
}

# Known misspellings in the source data (lowercase), mapped to their standard values.
MISSPELLINGS = {
    "store_type": {"super market": "Supermarket"},
    "promotion_type": {"discountt": "Percentage Discount"},
    "channel_name": {"e-commerce": "eCommerce"},
    "order_status": {"recieved": "received"},
    "delivery_status": {"delivred": "delivered"},
    "po_status": {"recieved": "received"},
}


def build_lowercase_map(values: Iterable[str]) -> dict[str, str]:
    """Key each value by its lowercase form, for case-insensitive lookups."""
    return {value.lower(): value for value in values}


def get_default_value_map(group: str) -> dict[str, str]:
    """Return a map from each known lowercase spelling in ``group`` to its standard value."""
    return build_lowercase_map(STANDARD_VALUES[group]) | MISSPELLINGS.get(group, {})


def standardize_value(column: str, value_map: Mapping[str, str]) -> Column:
    """Look up the lowercased column value in ``value_map``, returning null if there is no match."""
    entries = ", ".join(
        f"{raw_value!r}, {standard_value!r}"
        for raw_value, standard_value in value_map.items()
    )
    return F.expr(f"try_element_at(map({entries}), lower({column}))")


def normalize_status(column: str, group: str) -> Column:
    """Lowercase a status and correct known misspellings. Nulls become 'unknown'."""
    return F.coalesce(
        standardize_value(column, MISSPELLINGS[group]),
        F.lower(column),
        F.lit("unknown"),
    )
