"""Test reports, dashboard KPIs and measures on the TINY_SHOP dataset against manually calculated values."""

import datetime

import pytest

from tests.support import assert_same_rows, collect_sorted_rows, write_source
from tests.tiny_shop import TINY_SHOP
from tillhouse.analytics import dashboard, measures
from tillhouse.plans.load import load_warehouse

REQUESTS = [
    (
        ["online_orders"],
        ["category"],
        {},
        [("Bakery", 3), ("Dairy", 3), ("Unknown", 3)],
    ),
    (
        ["net_sales", "on_time_rate"],
        ["region", "fulfilment_center_name"],
        {"fulfilment_center_name": ["Depot"]},
        [
            ("North", "Depot", 150.0, 2 / 3),
            ("South", "Depot", 150.0, 2 / 3),
            ("Unknown", "Depot", None, 2 / 3),
        ],
    ),
    (
        ["shrinkage_gauge_maximum"],
        ["channel_name", "month"],
        {"channel_group": ["Offline"]},
        [
            ("Store", 1, 0.05),
            ("Store", 2, 0.05),
        ],
    ),
    (
        ["net_sales", "online_orders"],
        ["channel_name", "category"],
        {"category": ["Dairy"]},
        [
            ("Store", "Dairy", 100.0, None),
            ("eCommerce", "Dairy", 150.0, 2),
            ("Phone", "Dairy", None, 1),
        ],
    ),
    (["total_stock_loss"], ["delivery_partner"], {}, [("Bike", 6.0), ("Van", 6.0)]),
    (
        [
            "online_orders",
            "fulfilment_rate",
            "deliveries",
            "avg_delay_hours",
            "avg_transaction_value",
        ],
        ["month"],
        {},
        [
            (1, 1, 1.0, 2, 24.0, 75.0),
            (2, 2, 0.5, 1, 0.0, 150.0),
        ],
    ),
]


@pytest.fixture(scope="module")
def raw_shop(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("shop"), **TINY_SHOP)


@pytest.fixture(scope="module")
def shop(spark, raw_shop, tmp_path_factory) -> str:
    return load_warehouse(
        spark, raw_shop, str(tmp_path_factory.mktemp("warehouse"))
    ).root.path


@pytest.mark.parametrize("location", ["shop", "raw_shop"])
@pytest.mark.parametrize("names, by, slicers, expected", REQUESTS)
def test_adhoc_measures_match_expected_values(
    spark, request, location, names, by, slicers, expected
):
    result_df = measures.bi_adhoc_measures(
        spark, request.getfixturevalue(location), names, by, slicers
    )
    assert_same_rows(result_df.collect(), expected)


def test_rejects_cross_join_only_when_both_sides_are_large(spark, shop, monkeypatch):
    monkeypatch.setattr(measures, "MOST_REPEATS", 1)
    assert (
        measures.bi_adhoc_measures(
            spark, shop, ["online_orders"], ["product_id"]
        ).count()
        == 3
    )
    with pytest.raises(ValueError, match="product_id does not reach"):
        measures.bi_adhoc_measures(
            spark, shop, ["online_orders"], ["product_id", "customer_id"]
        )


def test_dashboard_kpis_for_single_month(spark, shop):
    february_filter = dashboard.Selection(
        (datetime.date(2025, 2, 1), datetime.date(2025, 2, 28))
    )
    kpis_df = dashboard.dashboard_overview_page(spark, shop, february_filter).filter(
        "panel = 'kpi'"
    )
    assert dict(collect_sorted_rows(kpis_df, "measure", "value")) == pytest.approx(
        {
            "net_sales": 150,
            "transactions": 1,
            "gross_margin_pct": 50,
            "online_order_value": 35,
            "fulfilment_rate_pct": 50,
            "on_time_delivery_pct": 200 / 3,
            "shrinkage_pct": 1,
        }
    )
