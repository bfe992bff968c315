"""Test that loads avoid full shuffles when tables exceed the broadcast threshold. All rows are synthetic."""

import random
import re

import pytest

from tests.odd_rows import EXTRACT_DATES, generate_dirty_rows
from tests.support import (
    collect_sorted_rows,
    settings,
    measure_shuffle_write,
    write_source,
)
from tests.tiny_shop import TINY_SHOP
from tillhouse.model.schema import CUSTOMER, DELIVERIES, SALES
from tillhouse.model.staging import stage, valid_rows, whole_valid_rows
from tillhouse.operators.first_wins import can_mark_in_place
from tillhouse.plans.load import load_warehouse
from tillhouse.plans.partial import build_mart
from tillhouse.sources.raw import RawSource
from tillhouse.sources.tables import EXTRACT_DATE, ROW_ID
from tillhouse.warehouse.store import Warehouse

WIDE_SALES, CODE_BYTES = 300, 20_000
TOTAL_CODE_BYTES = WIDE_SALES * CODE_BYTES


@pytest.fixture(scope="module")
def outgrown(spark):
    """Return a session with broadcasts enabled but a threshold too low for even one bit per row."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    return session


def make_wide_sales(id_suffixes, **overrides) -> list[dict]:
    """Build sales rows with a ``payment_method_id`` long enough to dominate any shuffle that includes it."""
    rng = random.Random(1)
    base_sale = TINY_SHOP["raw_sales_transactions"][0] | overrides
    return [
        base_sale
        | dict(
            transaction_id=f"t{id_suffix}",
            payment_method_id=rng.randbytes(CODE_BYTES // 2).hex(),
        )
        for id_suffix in id_suffixes
    ]


@pytest.fixture
def sales_with_copies(outgrown, tmp_path):
    source_dir = write_source(
        tmp_path,
        raw_sales_transactions=make_wide_sales([*range(WIDE_SALES), 7, 7, "8 "]),
    )
    return RawSource(outgrown, source_dir).read(SALES.feed.raw)


def test_staging_shuffles_only_duplicate_candidates(outgrown, sales_with_copies):
    staged_rows = []
    _, shuffle_bytes = measure_shuffle_write(
        outgrown,
        lambda: staged_rows.extend(
            sorted(stage(sales_with_copies, SALES.feed).collect())
        ),
    )
    assert [row.error_reason for row in staged_rows] == [""] * WIDE_SALES + [
        "duplicate transaction_id;"
    ] * 3
    assert 0 < shuffle_bytes < TOTAL_CODE_BYTES / 10


@pytest.mark.parametrize("apart", [[], [EXTRACT_DATE]], ids=["together", "by_extract"])
@pytest.mark.parametrize(
    "feed", [SALES.feed, DELIVERIES.feed], ids=lambda feed: feed.name
)
def test_large_table_staging_matches_small_table_staging(
    spark, outgrown, tmp_path, feed, apart
):
    rows = [
        row | {ROW_ID: row_id}
        for row_id, row in enumerate(generate_dirty_rows()[feed.raw.name])
    ]
    source_dir = write_source(tmp_path, **{feed.raw.name: rows + rows[:5]})
    small_df, large_df = (
        RawSource(session, source_dir).read(feed.raw) for session in (spark, outgrown)
    )
    assert not can_mark_in_place(large_df, ROW_ID)
    assert collect_sorted_rows(stage(large_df, feed, apart)) == collect_sorted_rows(
        stage(small_df, feed, apart)
    )


def test_mart_deduplicates_without_shuffling_unique_rows(outgrown, sales_with_copies):
    deduped_rows = []
    _, shuffle_bytes = measure_shuffle_write(
        outgrown,
        lambda: deduped_rows.extend(
            whole_valid_rows(sales_with_copies, SALES.feed).collect()
        ),
    )
    assert sorted(row[ROW_ID] for row in deduped_rows) == list(range(1, WIDE_SALES + 1))
    assert 0 < shuffle_bytes < TOTAL_CODE_BYTES / 10


@pytest.mark.parametrize(
    "feed", [SALES.feed, DELIVERIES.feed], ids=lambda feed: feed.name
)
def test_whole_valid_rows_matches_valid_rows(outgrown, odd_source, feed):
    raw_df = RawSource(outgrown, odd_source).read(feed.raw)
    assert collect_sorted_rows(whole_valid_rows(raw_df, feed)) == collect_sorted_rows(
        valid_rows(raw_df, feed)
    )


@pytest.fixture
def overlapping_extracts(tmp_path) -> str:
    first_extract = make_wide_sales(range(3), extract_date=EXTRACT_DATES[0])
    second_extract = make_wide_sales(
        range(WIDE_SALES), extract_date=EXTRACT_DATES[1], customer_id="c2"
    )
    customers = [
        row | {EXTRACT_DATE: EXTRACT_DATES[0]} for row in TINY_SHOP["raw_customers"]
    ]
    return write_source(
        tmp_path / "raw",
        raw_sales_transactions=first_extract + second_extract,
        raw_customers=customers,
    )


def test_skips_already_loaded_ids_without_shuffling_new_rows(
    outgrown, overlapping_extracts, tmp_path
):
    options = dict(facts=[SALES], by_extract=True, mart_dir=str(tmp_path / "mart"))
    _, shuffle_bytes = measure_shuffle_write(
        outgrown, lambda: build_mart(outgrown, overlapping_extracts, **options)
    )
    stored_df = Warehouse(outgrown, options["mart_dir"]).read(SALES.table)
    assert collect_sorted_rows(stored_df, "transaction_id", EXTRACT_DATE) == sorted(
        (f"T{i}", EXTRACT_DATES[0 if i < 3 else 1]) for i in range(WIDE_SALES)
    )
    assert 0 < shuffle_bytes < TOTAL_CODE_BYTES / 10


def test_dimension_lookups_reuse_bucketing_of_later_extract(
    outgrown, overlapping_extracts, tmp_path
):
    options = dict(
        dimensions=[CUSTOMER],
        facts=[SALES],
        by_extract=True,
        mart_dir=str(tmp_path / "mart"),
    )
    _, shuffle_bytes = measure_shuffle_write(
        outgrown, lambda: build_mart(outgrown, overlapping_extracts, **options)
    )
    stored_df = Warehouse(outgrown, options["mart_dir"]).read(SALES.table)
    assert collect_sorted_rows(stored_df, "transaction_id", "customer_id") == sorted(
        (f"T{i}", "C1" if i < 3 else "C2") for i in range(WIDE_SALES)
    )
    assert 0 < shuffle_bytes < TOTAL_CODE_BYTES / 10


def test_load_writes_block_and_month_partitions_without_sorting(spark, tmp_path):
    sales = make_wide_sales(range(WIDE_SALES)) + make_wide_sales(
        ["late"], transaction_date="2024-12-31"
    )
    source_dir = write_source(tmp_path / "raw", raw_sales_transactions=sales)
    location = str(tmp_path / "warehouse")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        stored_df = load_warehouse(spark, source_dir, location).read(SALES.table)
    assert collect_sorted_rows(stored_df.groupBy("month_key").count()) == [
        (202412, 1),
        (202501, WIDE_SALES),
    ]

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [
        executions.apply(index).physicalPlanDescription()
        for index in range(executions.size())
    ]
    for table in (SALES.feed.transform_table, SALES.table):
        [write_plan] = [
            plan
            for plan in plans
            if f"Arguments: file:{location}/{table}/" in plan and "WriteFiles" in plan
        ]
        assert not re.search(r"\) Sort\b", write_plan)
