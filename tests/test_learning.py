"""Test that models beat baselines on holdout data, avoid data leakage, and handle dirty or empty input."""

import datetime

import numpy
import pandas
import pytest

from tests.odd_rows import generate_dirty_rows
from tests.support import (
    LARGE_DATA_CONF,
    get_reference_rows,
    collect_sorted_rows,
    settings,
    write_source,
)
from tillhouse.learning.demand import FIRST_FORECAST_DAY, category_demand_forecast
from tillhouse.learning.late_delivery import late_delivery_model
from tillhouse.learning.recommendations import product_recommendations
from tillhouse.learning.segments import customer_value_clusters

MODELS = [
    customer_value_clusters,
    late_delivery_model,
    category_demand_forecast,
    product_recommendations,
]


@pytest.fixture(scope="module")
def source_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


def area_under_roc(is_late, scores) -> float:
    num_late = is_late.sum()
    return (scores.rank()[is_late == 1].sum() - num_late * (num_late + 1) / 2) / (
        num_late * (len(scores) - num_late)
    )


def test_late_delivery_model_beats_carrier_baseline_auc(spark, source_dir):
    deliveries = pandas.DataFrame(
        get_reference_rows(source_dir, "load_fact_delivery_performance")
    )
    train = deliveries[deliveries.promised_date_key < 20250701]
    scored = (
        late_delivery_model(spark, source_dir)
        .toPandas()
        .merge(deliveries, on="delivery_id")
    )
    assert sorted(scored.delivery_id) == sorted(
        set(deliveries.delivery_id) - set(train.delivery_id)
    )
    assert (scored.is_late == 1 - scored.on_time_flag).all()
    assert scored.late_probability.between(0, 1).all()

    on_time_rate = scored.delivery_partner.map(
        train.groupby("delivery_partner").on_time_flag.mean()
    )
    baseline_scores = 1 - on_time_rate.fillna(train.on_time_flag.mean())
    assert area_under_roc(scored.is_late, scored.late_probability) > area_under_roc(
        scored.is_late, baseline_scores
    )


def test_forecast_uses_four_year_old_sales(spark, tmp_path):
    def run_forecast(*days_ago):
        source = write_source(
            tmp_path,
            raw_sales_transactions=[
                dict(
                    transaction_id=f"t{offset}",
                    transaction_date=str(
                        FIRST_FORECAST_DAY - datetime.timedelta(offset)
                    ),
                    quantity="1",
                    gross_sale="1",
                    sales_cost="1",
                )
                for offset in days_ago
            ],
        )
        return collect_sorted_rows(
            category_demand_forecast(spark, source),
            "forecast_date",
            "round(forecast_quantity, 6)",
        )

    assert run_forecast(*range(1, 29)) != run_forecast(*range(1, 29), 1500)


def test_recommendation_candidates_are_aggregated_and_ranked_without_shuffle(
    spark, odd_source, capsys
):
    with settings(spark, LARGE_DATA_CONF):
        product_recommendations(spark, odd_source).explain()
    above_generate, generate_node, _ = capsys.readouterr().out.partition(
        "Generate inline"
    )
    _, below_last_shuffle = above_generate.split("Exchange")
    assert (
        generate_node
        and "row_number" in below_last_shuffle
        and "HashAggregate" in below_last_shuffle
    )


def test_holdout_rows_do_not_leak_into_predictions(spark, odd_source, tmp_path):
    holdout_ids = {
        row["source_row_id"]
        for name, date_column, cutoff_date in (
            ("sale_rows", "transaction_date", FIRST_FORECAST_DAY),
            ("delivery_rows", "promised_delivery_date", datetime.date(2025, 7, 1)),
        )
        for row in get_reference_rows(odd_source, name)
        if not row["error_reason"] and row[date_column] >= cutoff_date
    }
    overrides = {
        "raw_sales_transactions": dict(quantity="900", product_id="pro1"),
        "raw_delivery_logs": dict(
            actual_delivery_date="2030-01-01",
            delivery_status="lost",
            delivery_time_minutes="9",
        ),
    }
    altered_source = write_source(
        tmp_path,
        **{
            name: [
                row | overrides[name] if row["source_row_id"] in holdout_ids else row
                for row in rows
            ]
            for name, rows in generate_dirty_rows().items()
        },
    )
    for model, label_columns in (
        (late_delivery_model, ["is_late"]),
        (category_demand_forecast, ["actual_quantity"]),
        (product_recommendations, []),
    ):
        before, after = (
            collect_sorted_rows(model(spark, source).drop(*label_columns))
            for source in (odd_source, altered_source)
        )
        assert before and [row[:-1] for row in before] == [row[:-1] for row in after]
        assert [row[-1] for row in before] == pytest.approx([row[-1] for row in after])


def test_single_customer_forms_one_cluster(spark, tmp_path):
    sale = dict(
        transaction_id="t",
        transaction_date="2025-01-01",
        customer_id="c",
        quantity="1",
        gross_sale="0",
    )
    source = write_source(
        tmp_path,
        raw_customers=[dict(customer_id="c", birth_year="1990")],
        raw_sales_transactions=[sale | dict(sales_cost="0")],
    )
    assert collect_sorted_rows(customer_value_clusters(spark, source)) == [
        ("C", 0, 1, 0.0, 0)
    ]
    assert set(
        collect_sorted_rows(
            category_demand_forecast(spark, source), "category", "forecast_quantity"
        )
    ) == {("Unknown", 0.0)}


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_predictions(spark, empty_source, model):
    assert model(spark, empty_source).isEmpty()
