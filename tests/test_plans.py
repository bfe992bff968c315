"""Test the physical plan properties that keep jobs fast on large tables."""

import datetime
import re
from dataclasses import replace

import pytest

from tests.odd_rows import EXTRACT_DATES, generate_dirty_rows
from tests.support import LARGE_DATA_CONF, collect_sorted_rows, settings, write_source
from tillhouse.analytics.dashboard import FILTER_COLUMNS_BY_FACT, DEFAULT_SELECTION
from tillhouse.analytics.fulfilment import delivery_by_center
from tillhouse.analytics.measures import bi_monthly_measures, bi_sliced_delivery
from tillhouse.model.feeds import TRANSACTION_FEEDS
from tillhouse.model.schema import DELIVERIES, INVENTORY, ORDERS, SALES
from tillhouse.model.staging import stage, valid_rows, whole_valid_rows
from tillhouse.model.transform import transform
from tillhouse.plans import partial
from tillhouse.plans.load import open_batch
from tillhouse.plans.partial import load_tables
from tillhouse.quality import constraints, profile
from tillhouse.sources.raw import RawSource
from tillhouse.streaming.state import stage_micro_batch
from tillhouse.warehouse.facts import append_facts
from tillhouse.warehouse.star import open_star_schema
from tillhouse.warehouse.store import REBUILD, Batch

MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def plan(spark, capsys):
    def explain(df, mode="formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield explain


@pytest.fixture
def source_dir(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.mark.parametrize("feed", TRANSACTION_FEEDS, ids=lambda feed: feed.name)
def test_valid_rows_uses_one_shuffle_with_map_side_deduplication(
    spark, plan, source_dir, feed
):
    plan_text = plan(
        valid_rows(RawSource(spark, source_dir).read(feed.raw), feed), "simple"
    )
    assert plan_text.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_text)


@pytest.mark.parametrize("feed", TRANSACTION_FEEDS, ids=lambda feed: feed.name)
def test_staging_shuffles_full_rows_once_and_salts_hot_keys(
    spark, plan, source_dir, feed
):
    with settings(spark, LARGE_DATA_CONF):
        plan_text = plan(
            stage(RawSource(spark, source_dir).read(feed.raw), feed), "simple"
        )
    row_shuffle, *hot_key_shuffles = re.findall(r"- Exchange (.*)", plan_text)
    assert "_salt" in row_shuffle and all(
        shuffle.startswith("hashpartitioning(_key") for shuffle in hot_key_shuffles
    )
    assert "TakeOrderedAndProject" in plan_text and not re.search(
        "SortMergeJoin|SinglePartition", plan_text
    )


@pytest.mark.parametrize(
    "feed", [SALES.feed, DELIVERIES.feed], ids=lambda feed: feed.name
)
def test_staging_shuffles_only_ids_when_row_bitmap_fits_broadcast(
    spark, plan, tmp_path, feed
):
    rows = [
        row | {"source_row_id": row_id}
        for row_id, row in enumerate(generate_dirty_rows()[feed.raw.name], -100)
    ]
    raw_df = spark.read.parquet(
        f"{write_source(tmp_path, **{feed.raw.name: rows})}/{feed.raw.name}.parquet"
    )
    expected = collect_sorted_rows(stage(raw_df, feed))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        staged_df = stage(raw_df, feed)
        above_broadcast, broadcast_node, _ = plan(staged_df, "simple").partition(
            "BroadcastExchange"
        )
        assert broadcast_node and "Exchange" not in above_broadcast
        assert collect_sorted_rows(staged_df) == expected


def test_append_facts_partitions_by_month_without_shuffle(spark, tmp_path):
    df = spark.range(60, numPartitions=2).selectExpr(
        "string(id) AS transaction_id",
        "make_date(2025, id % 3 + 1, 1) AS transaction_date",
        "id DIV 30 AS task",
    )
    with Batch(spark, str(tmp_path), REBUILD) as batch:
        append_facts(batch, SALES, df)
    files_df = (
        batch.read(SALES.table)
        .selectExpr("input_file_name() AS file", "month_key", "task")
        .distinct()
    )
    assert files_df.count() == files_df.select("file").distinct().count() == 6


def test_small_table_is_staged_in_one_scan(spark, plan, source_dir):
    plan_text = plan(
        stage(RawSource(spark, source_dir).read(SALES.feed.raw), SALES.feed), "simple"
    )
    assert plan_text.count("FileScan") == plan_text.count("Exchange") == 1


def test_id_and_date_checks_prune_amount_columns(spark, plan, odd_source):
    star = open_star_schema(spark, odd_source)
    columns = ("transaction_id", "transaction_date", "store_id")
    assert "gross_sale" not in plan(star.cleaned(SALES.feed, *columns))
    assert collect_sorted_rows(
        star.cleaned(SALES.feed, *columns)
    ) == collect_sorted_rows(star.cleaned(SALES.feed), *columns)


def test_build_mart_cleans_facts_once_for_all_downstream_steps(
    spark, plan, odd_source, monkeypatch
):
    plans = []
    original_load_facts = partial.load_facts

    def load_facts_spy(batch, facts, transformed, key_scan):
        plans.append(plan(transformed(SALES.feed)))
        return original_load_facts(batch, facts, transformed, key_scan)

    monkeypatch.setattr(partial, "load_facts", load_facts_spy)
    partial.build_mart(spark, odd_source, facts=[SALES], calendar=True)
    assert plans and not any(
        "Exchange" in plan_text or "RLIKE" in plan_text for plan_text in plans
    )


def test_fact_key_constraints_are_checked_without_shuffling_by_key(
    spark, plan, sample_warehouse
):
    report_df = constraints._check_constraints(
        open_star_schema(spark, sample_warehouse).facts(SALES), SALES.key
    )
    assert f"hashpartitioning({SALES.key}" not in plan(report_df)
    assert collect_sorted_rows(report_df) == [
        ("not_null", SALES.key, 0),
        ("unique", SALES.key, 0),
    ]


def test_profiling_uses_more_tasks_when_source_exceeds_bytes_per_task(
    spark, data_dir, monkeypatch
):
    def run_profile(job_group):
        sc = spark.sparkContext
        tracker = spark.sparkContext.statusTracker()
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        rows = collect_sorted_rows(
            profile.raw_value_profile(spark, str(data_dir / "sf0.01"))
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return rows, sum(
            info.numCompletedTasks
            for info in map(tracker.getStageInfo, stage_ids)
            if info
        )

    expected, baseline_task_count = run_profile("roomy")
    monkeypatch.setattr(profile, "PROFILED_BYTES_PER_TASK", 16_384)
    rows, task_count = run_profile("tight")
    assert rows == expected and task_count > 1.5 * baseline_task_count


def test_period_and_year_filters_are_pushed_down_to_fact_scan(
    spark, plan, sample_warehouse
):
    star = open_star_schema(spark, sample_warehouse)
    for sales_df in (
        DEFAULT_SELECTION.rows(star, SALES, "net_sales"),
        star.select(SALES, "month", only={"year": [2025]}),
    ):
        assert "GreaterThanOrEqual(transaction_date,2025-01-01)" in plan(sales_df)


def test_dashboard_month_filter_prunes_partitions_in_every_fact_scan(
    spark, plan, sample_warehouse
):
    march_selection = replace(
        DEFAULT_SELECTION,
        period=(datetime.date(2025, 3, 1), datetime.date(2025, 3, 31)),
    )
    with settings(spark, LARGE_DATA_CONF):
        for fact in FILTER_COLUMNS_BY_FACT:
            plan_text = plan(
                march_selection.rows(
                    open_star_schema(spark, sample_warehouse), fact, "full_date"
                )
            )
            scans = [
                scan
                for scan in plan_text.split("\n\n")
                if "Location:" in scan and f"/{fact.table}/" in scan
            ]
            assert len(scans) > 1
            assert all(
                re.search(r"PartitionFilters: .*>= 202503.*<= 202503", scan)
                for scan in scans
            )


@pytest.mark.parametrize("report", [bi_sliced_delivery, bi_monthly_measures])
def test_raw_orders_are_deduplicated_once_for_orders_and_deliveries(
    spark, plan, source_dir, report
):
    with settings(spark, LARGE_DATA_CONF):
        plan_text = plan(report(spark, source_dir), "simple")
    assert (
        len(re.findall(r"WindowGroupLimit \[\S+ online_order_id.*Final", plan_text))
        == 1
    )


def test_batch_and_streaming_loads_do_not_shuffle_stored_ids(
    spark, plan, odd_source, tmp_path, monkeypatch
):
    captured_plans = []
    original_matching = Batch.matching

    def matching_spy(batch, table, *args, **kwargs):
        matched_df = original_matching(batch, table, *args, **kwargs)
        captured_plans.append((table, plan(matched_df, "simple")))
        return matched_df

    monkeypatch.setattr(Batch, "matching", matching_spy)
    with settings(spark, LARGE_DATA_CONF):
        for extract_date in EXTRACT_DATES[:2]:
            source = RawSource(spark, odd_source, extract_date)
            with open_batch(source, str(tmp_path), incremental=True) as batch:
                load_tables(batch, source, [], [ORDERS, DELIVERIES])
                stage_micro_batch(
                    batch, "stream", SALES.feed, source.read(SALES.feed.raw)
                )
    assert {table for table, _ in captured_plans} == {
        ORDERS.id_table,
        DELIVERIES.id_table,
        "stream_seen_sales",
    }
    for _, plan_text in captured_plans:
        above_stored_ids, bucketed_scan, _ = plan_text.partition("Bucketed: true")
        assert bucketed_scan and "Exchange" not in above_stored_ids


def test_warehouse_delivery_report_does_not_scan_orders(spark, plan, sample_warehouse):
    assert "fact_online_orders" not in plan(delivery_by_center(spark, sample_warehouse))


@pytest.mark.parametrize("feed", TRANSACTION_FEEDS, ids=lambda feed: feed.name)
def test_in_place_cleaning_codegen_stays_under_jit_limit(spark, plan, tmp_path, feed):
    rows = [{feed.id_column: str(i)} for i in range(100)]
    raw_df = spark.read.parquet(
        f"{write_source(tmp_path, **{feed.raw.name: rows})}/{feed.raw.name}.parquet"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        for df in (
            stage(raw_df, feed),
            transform(whole_valid_rows(raw_df, feed), feed),
        ):
            assert "getbit" in plan(df)
            method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(df, "codegen"))
            assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


@pytest.mark.parametrize(
    "feed", [SALES.feed, INVENTORY.feed], ids=lambda feed: feed.name
)
def test_prefiltered_cleaning_codegen_stays_under_jit_limit(
    spark, plan, odd_source, feed
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        raw_df = RawSource(spark, odd_source).read(feed.raw)
        for df in (
            stage(raw_df, feed),
            transform(whole_valid_rows(raw_df, feed), feed),
        ):
            assert "_bits" in plan(df)
            method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(df, "codegen"))
            assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_facts_without_dimensions_are_appended_without_materialising(
    spark, tmp_path, monkeypatch
):
    sale = dict(
        transaction_date="2025-01-02", quantity="1", gross_sale="2", sales_cost="1"
    )
    cases = [
        ("t1", 0, {}),
        ("t2", 0, {"quantity": "-1"}),
        (" T1", 1, {}),
        ("t2", 1, {}),
        ("t2", 1, {}),
        (None, 1, {}),
    ]
    rows = [
        sale
        | dict(transaction_id=sale_id, extract_date=EXTRACT_DATES[index])
        | overrides
        for sale_id, index, overrides in cases
    ]
    monkeypatch.setattr(
        partial, "materialise", lambda *_: pytest.fail("the cleaned rows were copied")
    )
    source_dir = write_source(tmp_path, raw_sales_transactions=rows)
    mart = partial.build_mart(spark, source_dir, facts=[SALES], by_extract=True)
    assert collect_sorted_rows(
        mart.read(SALES.table), "transaction_id", "source_row_id"
    ) == [("T1", 1), ("T2", 4)]
