"""The warehouse load pipeline: stage and transform the feeds, load dimensions and facts, and write the logs."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.model.feeds import FEEDS, Feed
from tillhouse.model.schema import (
    CALENDAR_TABLE,
    CUSTOMER,
    DIMENSIONS,
    FACTS,
    PRODUCT,
    STORE,
    Dimension,
    Fact,
)
from tillhouse.model.staging import filter_valid, stage
from tillhouse.model.transform import transform
from tillhouse.operators.frames import literal_rows, union_all
from tillhouse.operators.sizes import fits_one_task
from tillhouse.session import (
    run_concurrently,
    bounded_tasks,
    map_concurrently,
    session_settings,
)
from tillhouse.sources.folders import scratch_folder, temporary_scratch
from tillhouse.sources.raw import RawSource
from tillhouse.sources.tables import EXTRACT_DATE
from tillhouse.warehouse.buckets import UNSORTED_WRITE_SETTINGS
from tillhouse.warehouse.dimensions import load_calendar, load_dimension
from tillhouse.warehouse.facts import load_facts
from tillhouse.warehouse.gate import CheckedBatch
from tillhouse.warehouse.logs import (
    ISSUE_LOG,
    AuditEntry,
    read_audit_log,
    log_audit,
    log_issues,
    staging_issues,
)
from tillhouse.warehouse.store import (
    INCREMENTAL,
    REBUILD,
    Batch,
    TableLayout,
    Warehouse,
)
from tillhouse.warehouse.value_map import VALUE_MAP_TABLE, get_or_create_value_map

TRANSFORM_PROCESS = "transform_layer"
# Bookmark that lists the extracts in load order, each with its row count at load time.
LOADED_EXTRACTS = "loaded_extracts"
# Each of these gets its own audit entry; all other dimensions share one.
MAIN_DIMENSIONS = (STORE, PRODUCT, CUSTOMER)


class WarehouseLoad:
    """Loads the full model in one batch. Independent tables are loaded concurrently."""

    def __init__(self, batch: Batch, source: RawSource):
        self.batch = batch
        self.source = source
        self.feeds = [feed for feed in FEEDS if source.offers(feed.raw)]
        self.dimensions = {
            dimension.feed: dimension
            for dimension in DIMENSIONS
            if dimension.feed in self.feeds
        }
        self.warnings: list[DataFrame] = []
        self.table_bytes = source.largest_bytes(feed.raw for feed in self.feeds)

    def run(self) -> None:
        spark = self.batch.spark
        with temporary_scratch(), bounded_tasks(
            spark, self.table_bytes
        ), session_settings(spark, UNSORTED_WRITE_SETTINGS):
            self.stage_and_load_dimensions()
            self.load_calendar_and_facts(FACTS)
            run_concurrently(spark, [self.write_logs, self.batch.check])
        loaded_counts = self.batch.bookmarks.setdefault(LOADED_EXTRACTS, {})
        loaded_counts |= {
            str(extract_date): row_count
            for extract_date, row_count in self.source.extract_rows.items()
        }

    def stage_and_load_dimensions(self) -> None:
        """Overwrite each feed's staging and transform tables, and merge the master feeds into their dimensions."""
        map_concurrently(
            self.batch.spark,
            self.feeds,
            partial(self._prepare, value_map=get_or_create_value_map(self.batch)),
        )

    def load_calendar_and_facts(self, facts: Sequence[Fact]) -> None:
        """Append new dates to the date dimension and new rows to ``facts``."""
        self.warnings, _ = run_concurrently(
            self.batch.spark,
            [
                partial(
                    load_facts,
                    self.batch,
                    facts,
                    lambda feed: self.batch.read_placed(feed.transform_table),
                ),
                partial(load_calendar, self.batch, self._transformed),
            ],
        )

    def write_logs(self) -> None:
        """Log rejected rows and failed lookups, then write an audit entry for each process."""
        reject_dfs = [
            staging_issues(self.batch.read(feed.staging_table), feed)
            for feed in self.feeds
        ]
        log_issues(self.batch, [*reject_dfs, *self.warnings])
        log_audit(self.batch, self._audit_entries())

    def _prepare(self, feed: Feed, value_map: DataFrame) -> None:
        self.batch.replace(feed.staging_table, stage(self.source.read(feed.raw), feed))
        valid_df = filter_valid(self.batch.read(feed.staging_table))
        transformed_df = self.batch.stamped(transform(valid_df, feed, value_map))
        self.batch.replace(
            feed.transform_table, transformed_df, layout=self._transform_layout(feed)
        )
        if feed in self.dimensions:
            load_dimension(
                self.batch,
                self.dimensions[feed],
                self._transformed(feed),
                list(self.source.extract_rows),
            )

    def _transform_layout(self, feed: Feed) -> TableLayout:
        """Choose a block layout if the feed needs dimension lookups and is expensive to shuffle."""
        has_dimensions = any(fact.feed is feed and fact.dimensions for fact in FACTS)
        if has_dimensions and not fits_one_task(self.batch.read(feed.staging_table)):
            return self.batch.in_blocks(self.batch.row_count(feed.staging_table))
        return TableLayout()

    def _transformed(self, feed: Feed) -> DataFrame:
        return self.batch.read(feed.transform_table)

    def _audit_entries(self) -> list[AuditEntry]:
        batch = self.batch
        issues_by_table = dict(
            batch.written(ISSUE_LOG).groupBy("source_table").count().collect()
        )

        def build_entry(target: Dimension | Fact) -> AuditEntry:
            source_table = target.feed.transform_table
            counts = (
                batch.row_count(source_table),
                batch.rows_added(target.table),
                issues_by_table.get(source_table, 0),
            )
            return AuditEntry(
                f"load_{target.table}", source_table, target.table, *counts
            )

        staged_count = sum(batch.row_count(feed.staging_table) for feed in self.feeds)
        valid_count = sum(batch.row_count(feed.transform_table) for feed in self.feeds)
        supporting = [
            build_entry(dimension)
            for dimension in self.dimensions.values()
            if dimension not in MAIN_DIMENSIONS
        ]
        supporting_counts = (
            sum(entry.rows_extracted for entry in supporting),
            sum(entry.rows_loaded for entry in supporting),
            0,
        )
        return [
            AuditEntry(
                TRANSFORM_PROCESS,
                "stg_*",
                "trf_*",
                staged_count,
                valid_count,
                staged_count - valid_count,
            ),
            *map(build_entry, MAIN_DIMENSIONS),
            AuditEntry(
                "load_supporting_dimensions",
                "trf_supporting",
                "supporting_dimensions",
                *supporting_counts,
            ),
            *map(build_entry, FACTS),
        ]


def open_batch(
    source: RawSource,
    warehouse_dir: str,
    incremental: bool = False,
    run_date: datetime.date | None = None,
) -> Batch:
    """Open a batch for loading ``source``. The value map is user-maintained, so a rebuild preserves it."""
    run_mode = INCREMENTAL if incremental else REBUILD
    run_date = run_date or max(source.extract_rows, default=source.extract_date)
    return CheckedBatch(
        source.spark,
        warehouse_dir,
        run_mode,
        run_date,
        source.location,
        [VALUE_MAP_TABLE],
    )


def load_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    incremental: bool = False,
    extract_date: datetime.date | None = None,
    run_date: datetime.date | None = None,
) -> Batch:
    """Load the raw tables, or a single extract, in one batch and return the resulting warehouse snapshot.

    A rebuild replaces any existing warehouse. An incremental load keeps it, versions changed dimension members and
    appends facts with new ids. New versions are effective from ``run_date``, by default the latest extract date.
    Nothing is changed if a source table or column is missing, or if a new row violates a constraint.
    """
    source = RawSource(spark, source_dir, extract_date)
    source.check(source.tables())
    source = source.surveyed(source.tables())
    with open_batch(source, warehouse_dir, incremental, run_date) as batch:
        WarehouseLoad(batch, source).run()
    return batch


def load_extracts(
    extracts: Iterable[RawSource], warehouse_dir: str, incremental: bool = False
) -> list[Batch]:
    """Load each extract in a separate batch. Unless ``incremental``, the first batch rebuilds the warehouse."""
    batches: list[Batch] = []
    for extract in extracts:
        with open_batch(extract, warehouse_dir, incremental or bool(batches)) as batch:
            WarehouseLoad(batch, extract).run()
        batches.append(batch)
    return batches


def load_new_extracts(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> list[Batch]:
    """Load each extract from ``find_pending_extracts`` in a separate batch. Safe to retry after a failure."""
    warehouse = Warehouse(spark, warehouse_dir)
    return load_extracts(
        find_pending_extracts(warehouse, source_dir),
        warehouse_dir,
        incremental=warehouse.exists,
    )


def find_pending_extracts(warehouse: Warehouse, source_dir: str) -> list[RawSource]:
    """Return extracts of any age that were never loaded or have gained rows since loading, earliest first."""
    loaded_counts = warehouse.bookmarks.get(LOADED_EXTRACTS, {})
    extracts = get_validated_extracts(warehouse.spark, source_dir)
    return [
        extract
        for extract in extracts
        if extract.extract_rows[extract.extract_date]
        > loaded_counts.get(str(extract.extract_date), 0)
    ]


def get_validated_extracts(spark: SparkSession, source_dir: str) -> list[RawSource]:
    """Validate that the source has all required tables and columns, then return its extracts, earliest first."""
    source = RawSource(spark, source_dir)
    source.check(source.tables())
    return source.extracts(source.tables())


def get_or_build_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Return the warehouse at ``location``, or build a scratch warehouse from the raw tables there."""
    warehouse = Warehouse(spark, location)
    return (
        warehouse
        if warehouse.exists
        else load_warehouse(spark, location, scratch_folder(spark, "warehouse").path)
    )


def star_tables(warehouse: Warehouse) -> list[str]:
    """Return the dimension and fact table names of a fully loaded warehouse."""
    dimensions = [
        dimension
        for dimension in DIMENSIONS
        if not dimension.feed.raw.optional or warehouse.has(dimension.table)
    ]
    return [CALENDAR_TABLE, *(target.table for target in (*dimensions, *FACTS))]


def transform_tables(warehouse: Warehouse) -> list[str]:
    """Return the transform table names of a fully loaded warehouse."""
    return [
        feed.transform_table
        for feed in FEEDS
        if not feed.raw.optional or warehouse.has(feed.transform_table)
    ]


def warehouse_rebuild(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse in one batch and return row counts for its transform, dimension and fact tables."""
    warehouse = load_warehouse(
        spark, source_dir, warehouse_dir or scratch_folder(spark, "warehouse").path
    )
    return warehouse.recount(transform_tables(warehouse) + star_tables(warehouse))


def warehouse_incremental_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the warehouse with one batch per extract and count the rows each batch added per dimension and fact."""
    warehouse = build_warehouse_by_extract(spark, source_dir, warehouse_dir)
    if not warehouse.exists:
        return literal_rows(
            spark,
            [],
            "extract_date date, table_name string, rows_added bigint, rows_total bigint",
        )
    tables = star_tables(warehouse)
    lineage_df = union_all(
        warehouse.read(table).selectExpr(
            "load_batch_id AS batch_id", f"'{table}' AS table_name"
        )
        for table in tables
    )
    batch_tables_df = warehouse.batches().withColumn(
        "table_name", F.explode(F.lit(tables))
    )
    counts_df = batch_tables_df.join(
        lineage_df.groupBy(lineage_df.columns).count(), lineage_df.columns, "left"
    ).selectExpr(
        "run_date AS extract_date", "table_name", "zeroifnull(count) AS rows_added"
    )
    running_total_window = Window.partitionBy("table_name").orderBy("extract_date")
    return counts_df.withColumn(
        "rows_total", F.sum("rows_added").over(running_total_window)
    )


def load_audit_log(spark: SparkSession, location: str) -> DataFrame:
    """Return the extracted, loaded and rejected row counts for each process in the latest load.

    For facts, the rejected count is the number of lookup warnings. Except for deliveries, those rows are still loaded.
    """
    audit_df = read_audit_log(get_or_build_warehouse(spark, location))
    latest_df = audit_df.filter(
        F.col("batch_id") == audit_df.select(F.max("batch_id")).scalar()
    )
    return latest_df.select(
        "process_name", "rows_extracted", "rows_loaded", "rows_rejected", "status"
    )


def batch_history(spark: SparkSession, location: str) -> DataFrame:
    """Return the warehouse's batches with their run mode, status and staging counts, latest first.

    If ``location`` holds raw tables, they are first loaded into a scratch warehouse, one batch per extract.
    """
    warehouse = Warehouse(spark, location)
    if not warehouse.exists:
        warehouse = build_warehouse_by_extract(spark, location)
    batches_df = warehouse.batches()
    staging_audit_df = read_audit_log(warehouse).filter(
        F.col("process_name") == TRANSFORM_PROCESS
    )
    counts_df = staging_audit_df.selectExpr(
        "batch_id", "rows_extracted", "rows_loaded AS rows_valid", "rows_rejected"
    )
    is_latest = (
        F.col("batch_number") == batches_df.select(F.max("batch_number")).scalar()
    )
    return (
        batches_df.join(counts_df, "batch_id", "left")
        .orderBy(F.desc("batch_number"))
        .select(
            F.col("run_date").alias("extract_date"),
            "batch_id",
            "run_mode",
            "status",
            is_latest.cast("int").alias("is_latest"),
            "rows_extracted",
            "rows_valid",
            "rows_rejected",
        )
    )


def build_warehouse_by_extract(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> Warehouse:
    """Build a warehouse with one batch per extract, in scratch space unless ``warehouse_dir`` is given."""
    warehouse_dir = warehouse_dir or scratch_folder(spark, "warehouse").path
    load_extracts(get_validated_extracts(spark, source_dir), warehouse_dir)
    return Warehouse(spark, warehouse_dir)
