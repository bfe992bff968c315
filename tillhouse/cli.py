"""The command line: land source files, load and check the warehouse, export it and run reports."""

from __future__ import annotations

import argparse
import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics import (
    cubes,
    customers,
    dashboard,
    fulfilment,
    measures,
    sales,
    sketches,
    supply,
)
from tillhouse.learning import demand, late_delivery, recommendations, segments
from tillhouse.plans import end_to_end, export, load, maintenance, validation
from tillhouse.quality import (
    checks,
    constraints,
    identity,
    losses,
    profile,
    reconciliation,
)
from tillhouse.session import session_builder
from tillhouse.sources.csv_files import fill_report, land_csv, read_csv
from tillhouse.sources.folders import Folder, current_snapshot, temporary_scratch
from tillhouse.sources.raw import SourceError
from tillhouse.streaming import jobs
from tillhouse.warehouse.store import Warehouse, WarehouseError, count_rows
from tillhouse.warehouse.value_map import (
    VALUE_MAP_TABLE,
    VALUE_MAP_SCHEMA,
    extend_value_map,
)

REPORTS = {
    report.__name__: report
    for report in (
        sales.executive_kpis,
        sales.monthly_sales_trend,
        sales.sales_by_channel,
        sales.online_vs_store,
        sales.channel_category_sales,
        sales.sales_by_region,
        sales.top_channel_categories,
        sales.sales_fiscal_rollup,
        sales.promotion_performance,
        customers.customer_segments_by_channel,
        customers.channel_membership_pivot,
        customers.customer_omnichannel_profile,
        fulfilment.order_status_summary,
        fulfilment.delivery_by_partner,
        fulfilment.delivery_by_center,
        fulfilment.delivery_by_status,
        supply.inventory_support,
        supply.top_inventory_variances,
        supply.inventory_variance_by_category,
        supply.supplier_performance,
        supply.product_month_drill_across,
        supply.inventory_continuity_breaks,
        supply.stock_roll_forward,
        cubes.cube_sales,
        cubes.cube_online_orders,
        cubes.cube_inventory,
        cubes.cube_delivery,
        cubes.cube_procurement,
        measures.bi_monthly_measures,
        measures.bi_sliced_delivery,
        measures.bi_channel_category_matrix,
        measures.bi_stock_loss,
        dashboard.dashboard_filter_options,
        sketches.approx_customer_reach,
        sketches.approx_delivery_time_quantiles,
        segments.customer_value_clusters,
        late_delivery.late_delivery_model,
        demand.category_demand_forecast,
        recommendations.product_recommendations,
        checks.issue_summary,
        checks.unknown_key_report,
        checks.negative_measure_report,
        checks.history_status_report,
        checks.version_usage,
        constraints.constraint_checks,
        constraints.key_checks,
        load.load_audit_log,
        load.batch_history,
        profile.raw_value_profile,
        profile.parse_dates,
        profile.standardise_values,
        profile.approx_hot_keys,
        identity.customer_identity_groups,
        losses.unresolved_references,
        losses.discarded_updates,
    )
}
DASHBOARD_PAGES = {
    "overview": dashboard.dashboard_overview_page,
    "customers": dashboard.dashboard_customer_page,
    "fulfilment": dashboard.dashboard_fulfilment_page,
    "rows": dashboard.dashboard_filters,
}
STREAMS = {
    "sales": jobs.start_sales_load,
    "customers": jobs.start_customer_history,
    "channel-totals": jobs.start_daily_channel_sales,
    "order-deliveries": jobs.start_order_delivery_match,
    "stock": jobs.start_stock_position,
}


@temporary_scratch()
def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show its result or write it as Parquet. It leaves no scratch tables behind."""
    args = _build_parser().parse_args(argv)
    spark = session_builder().getOrCreate()
    try:
        result = args.command(spark, args)
    except (SourceError, WarehouseError) as error:
        raise SystemExit(f"tillhouse: {error}") from None
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _land(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the source's CSV files to the raw tables."""
    return fill_report(
        land_csv(
            spark,
            args.csv_dir,
            args.source_dir,
            args.extract_date,
            not args.single_lines,
        )
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the raw tables, or one extract of them, as one batch."""
    batch = load.load_warehouse(
        spark,
        args.source_dir,
        args.warehouse_dir,
        args.incremental,
        args.extract_date,
        args.run_date,
    )
    return batch.recount(load.star_tables(batch))


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load each extract that the warehouse has not had yet, as a batch of its own."""
    load.load_new_extracts(spark, args.source_dir, args.warehouse_dir)
    return Warehouse(spark, args.warehouse_dir).batches().orderBy("batch_number")


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the small folders that frequent loads leave in each table."""
    warehouse = maintenance.compact_warehouse(spark, args.warehouse_dir)
    return warehouse.recount(warehouse.tables)


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the validation reports of a warehouse."""
    written = validation.validate_warehouse(spark, args.warehouse_dir, args.report_dir)
    return written.summary.withColumn("folder", F.lit(written.folder.path))


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export the reporting model's tables as CSV."""
    counts = count_rows(
        export.export_tables(spark, args.warehouse_dir, args.export_dir)
    )
    return counts.withColumn(
        "folder", F.lit(current_snapshot(Folder(spark, args.export_dir)).path)
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load each missing extract, and after each renew the reports and the export at their fixed paths."""
    return end_to_end.reporting_refresh(
        spark, args.source_dir, args.warehouse_dir, args.report_dir, args.export_dir
    )


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Account for every raw transaction row in a warehouse that was loaded extract by extract."""
    outcomes = reconciliation.load_reconciliation(
        spark, args.source_dir, args.warehouse_dir
    )
    return outcomes.orderBy("fact_table", "extract_date", "outcome")


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load, validate and export."""
    return end_to_end.warehouse_end_to_end(
        spark,
        args.source_dir,
        args.output_dir,
        args.incremental,
        args.skip_export,
        args.extract_date,
    )


def _extend_map(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add spellings to the value map from a CSV file of map_group, raw_value and standard_value."""
    extend_value_map(
        spark,
        args.warehouse_dir,
        read_csv(Folder(spark, args.csv_file), VALUE_MAP_SCHEMA),
    )
    return Warehouse(spark, args.warehouse_dir).read(VALUE_MAP_TABLE)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report on a warehouse, or straight on raw tables."""
    return REPORTS[args.name](spark, args.location)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute a dashboard page under a filter selection."""
    selection = dashboard.Selection(
        args.period, args.channel, args.region, args.category, args.membership
    )
    return DASHBOARD_PAGES[args.page](spark, args.location, selection)


def _measure(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Evaluate measures of the reporting model."""
    slicers = {name: values for name, *values in args.slice}
    return measures.bi_adhoc_measures(
        spark, args.location, args.measures, args.by, slicers
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over the tables and cube views of a warehouse."""
    return export.query_warehouse(spark, args.warehouse_dir, args.query)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load files as they arrive. order-deliveries takes the inbox of orders, then that of deliveries."""
    if args.max_bytes and args.job == "customers":
        raise SystemExit(
            "tillhouse: an extract of customers cannot be split by --max-bytes"
        )
    options = {"every": args.every} | (
        {"max_bytes": args.max_bytes} if args.max_bytes else {}
    )
    STREAMS[args.job](
        spark, *args.inbox_dirs, warehouse_dir=args.warehouse_dir, **options
    ).awaitTermination()
    return (
        Warehouse(spark, args.warehouse_dir)
        .batches()
        .orderBy("batch_number", ascending=False)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    day = {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"}

    def command(run, *positionals: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.strip("_").replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        sub.set_defaults(command=run)
        sub.add_argument(
            "--rows", type=int, default=100, help="how many rows of the result to show"
        )
        sub.add_argument(
            "--save",
            metavar="DIR",
            help="write the whole result to this new folder as Parquet",
        )
        for name in positionals:
            sub.add_argument(name)
        return sub

    landing = command(_land, "csv_dir", "source_dir")
    landing.add_argument("--extract-date", **day, help="for files without row ids")
    landing.add_argument(
        "--single-lines",
        action="store_true",
        help="no value has a line break, so files may be split",
    )
    one_batch = command(_load, "source_dir", "warehouse_dir")
    whole_run = command(_run, "source_dir", "output_dir")
    for sub in (one_batch, whole_run):
        sub.add_argument(
            "--incremental",
            action="store_true",
            help="keep the warehouse instead of rebuilding it",
        )
        sub.add_argument("--extract-date", **day, help="load only this extract")
    one_batch.add_argument(
        "--run-date", **day, help="the day on which new versions start"
    )
    whole_run.add_argument("--skip-export", action="store_true")
    command(_catch_up, "source_dir", "warehouse_dir")
    command(_refresh, "source_dir", "warehouse_dir", "report_dir", "export_dir")
    command(_reconcile, "source_dir", "warehouse_dir")
    command(_compact, "warehouse_dir")
    command(_validate, "warehouse_dir", "report_dir")
    command(_export, "warehouse_dir", "export_dir")
    command(_extend_map, "warehouse_dir", "csv_file")
    command(_sql, "warehouse_dir", "query")
    command(_report, "location").add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )

    page = command(_dashboard, "location")
    page.add_argument("page", choices=DASHBOARD_PAGES)
    page.add_argument("--period", nargs=2, **day)
    for name in ("channel", "region", "category", "membership"):
        page.add_argument(f"--{name}", nargs="+", default=(), metavar="VALUE")

    request = command(_measure, "location")
    request.add_argument("measures", nargs="+", choices=measures.MEASURES)
    request.add_argument("--by", nargs="+", default=(), metavar="ATTRIBUTE")
    request.add_argument(
        "--slice",
        nargs="+",
        action="append",
        default=[],
        metavar=("ATTRIBUTE", "VALUE"),
    )

    stream = command(_stream, "warehouse_dir")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("inbox_dirs", nargs="+")
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and poll, for example every '5 minutes'",
    )
    stream.add_argument(
        "--max-bytes",
        type=int,
        help="take a backlog in micro-batches of about this size",
    )
    return parser
