"""Test reports against their reference SQL, on a loaded warehouse and directly on dirty or empty raw tables."""

import datetime

import pytest

from tests.support import assert_same_rows, get_reference_rows
from tillhouse.analytics import dashboard, measures


def test_empty_filter_selection_returns_all_fact_rows(
    spark, sample_warehouse, sample_source
):
    filtered_df = dashboard.dashboard_filters(
        spark, sample_warehouse, dashboard.Selection()
    )
    row_counts = dict(filtered_df.groupBy("dataset").count().collect())
    assert row_counts == {
        name: len(get_reference_rows(sample_source, f"cube_{name}"))
        for name in row_counts
    }
    assert len(row_counts) == 4


def test_filters_propagate_one_way_from_orders_to_deliveries(
    spark, sample_warehouse, sample_source
):
    deliveries = get_reference_rows(sample_source, "flat_deliveries")
    status = deliveries[0]["order_status"]
    partner = deliveries[0]["delivery_partner"]
    result_df = measures.bi_adhoc_measures(
        spark,
        sample_warehouse,
        ["online_orders", "deliveries", "shrinkage_gauge_maximum"],
        [],
        {"order_status": [status], "delivery_partner": [partner]},
    )
    assert_same_rows(
        result_df.collect(),
        [
            (
                sum(
                    row["order_status"] == status
                    for row in get_reference_rows(sample_source, "order_facts")
                ),
                sum(
                    (row["order_status"], row["delivery_partner"]) == (status, partner)
                    for row in deliveries
                ),
                0.05,
            )
        ],
    )


@pytest.mark.parametrize(
    "names, by",
    [(["turnover"], []), (["net_sales"], ["colour"]), (["net_sales"], ["provider"])],
)
def test_unsupported_measure_or_grouping_raises_value_error(
    spark, sample_warehouse, names, by
):
    with pytest.raises(ValueError, match=(by or names)[0]):
        measures.bi_adhoc_measures(spark, sample_warehouse, names, by)
