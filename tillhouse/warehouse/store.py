"""A warehouse of Parquet tables with atomic batch commits.

A batch writes each table it modifies to new folders under ``<root>/<table>``, then commits by publishing a
snapshot that lists the folders of every table. Readers use the latest snapshot, so they never see a partial load,
and an interrupted load can safely be rerun. Existing files are never modified or deleted.
"""

from __future__ import annotations

import datetime
import math
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import ExitStack
from dataclasses import asdict, dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import literal_rows, union_all
from tillhouse.sources.folders import PARQUET_OPTIONS, Folder, scratch_folder
from tillhouse.warehouse.buckets import (
    BLOCK,
    FOLDER_COLUMN,
    PLACE,
    read_bucketed,
    with_row_positions,
    write_bucketed,
)
from tillhouse.warehouse.records import FAILED, RUNNING, SUCCESS, WarehouseMetadataStore

REBUILD, INCREMENTAL = "REBUILD", "INCREMENTAL"

# A batch compacts a table's folders once this many are similar in size and below SMALL_FOLDER_ROWS.
FOLDERS_PER_MERGE = 16
SMALL_FOLDER_ROWS = 20_000_000
# Target bucket size. A table is rebucketed when its average bucket exceeds four times this size.
ROWS_PER_BUCKET = 2_000_000
# Tables bucketed by BLOCK hold full-width rows; a task can sort this many without spilling.
FULL_WIDTH_ROWS_PER_BUCKET = 500_000


class WarehouseError(Exception):
    """Raised when the warehouse state does not allow the requested operation."""


class TableLayout(NamedTuple):
    """The physical layout of a table, partitioned or bucketed by at most one column.

    A ``partition`` column enables partition pruning. A ``flag`` column stores rows with values 0 and 1 in separate
    folders, which can be rewritten independently. Joins on a ``bucket_key`` do not shuffle the table. If that key is
    ``BLOCK``, the files also store each row's position, which only ``Batch.read_placed`` exposes.
    """

    partition: str | None = None
    flag: str | None = None
    bucket_key: str | None = None
    buckets: int = 0


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: row counts by folder, schema, highest assigned surrogate key and layout."""

    folders: dict[str, int]
    schema: str
    last_key: int
    layout: TableLayout

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(", ")]


class Warehouse:
    """The warehouse at ``location`` as of its latest successful batch; empty if there is none."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)
        self.records = WarehouseMetadataStore(self.root)
        state = self.records.state
        self.first_batch_number: int = state.get("first_batch_number", 0)
        self.tables = {
            name: StoredTable(**metadata | {"layout": TableLayout(*metadata["layout"])})
            for name, metadata in state.get("tables", {}).items()
        }
        self.bookmarks: dict[str, Any] = state.get("bookmarks", {})

    @property
    def exists(self) -> bool:
        return self.records.version > 0

    def has(self, table: str) -> bool:
        return table in self.tables

    def require(self, tables: Iterable[str]) -> None:
        """Raise ``WarehouseError`` if any of ``tables`` are missing, listing all of them."""
        missing_tables = [table for table in tables if not self.has(table)]
        if missing_tables:
            raise WarehouseError(
                f"the warehouse at {self.root.path} lacks {', '.join(missing_tables)}"
            )

    def read(self, table: str) -> DataFrame:
        self.require([table])
        return self.read_folders(table, self.tables[table].folders)

    def read_folders(self, table: str, folders: Iterable[str]) -> DataFrame:
        metadata = self.tables[table]
        paths = [(self.root / table / folder).path for folder in folders]
        if not paths:
            return literal_rows(self.spark, [], metadata.schema)
        reader = self.spark.read.schema(metadata.schema)
        if metadata.layout.partition or metadata.layout.flag:
            return (
                reader.option("basePath", (self.root / table).path)
                .parquet(*paths)
                .drop(FOLDER_COLUMN)
            )
        return reader.parquet(*paths)

    def flagged_folders(self, table: str) -> list[str]:
        """Return the partition folders where the ``TableLayout.flag`` column is 1."""
        metadata = self.tables[table]
        return [
            folder
            for folder in metadata.folders
            if folder.endswith(f"/{metadata.layout.flag}=1")
        ]

    def row_count(self, table: str) -> int:
        """Return the row count recorded at write time, without running a Spark job."""
        return sum(self.tables[table].folders.values())

    def recount(self, tables: Iterable[str]) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each table by scanning its data files."""
        return count_rows({table: self.read(table) for table in tables})

    def batches(self) -> DataFrame:
        """Return one row for each batch started since the last rebuild, with its latest status."""
        return self.records.batches().filter(
            F.col("batch_number") >= self.first_batch_number
        )


class Batch(Warehouse):
    """A load in progress, recorded as RUNNING. Its uncommitted writes are visible only to itself.

    As a context manager, it commits on a successful exit and is otherwise recorded as FAILED. A rebuild
    starts from an empty warehouse, except for the tables in ``keep``. Different tables may be written
    from different threads.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        run_mode: str,
        run_date: datetime.date | None = None,
        source: str | None = None,
        keep: Iterable[str] = (),
    ):
        super().__init__(spark, location)
        self.number = self.records.last_batch_number() + 1
        self.id = f"BATCH_{self.number:08d}"
        self.run_mode = run_mode
        self.source = source
        self.started_at = _utc_now()
        self.run_date = run_date or self.started_at.date()
        if run_mode == REBUILD:
            self.tables = {name: self.tables[name] for name in keep if self.has(name)}
            self.first_batch_number = self.number
            self.bookmarks = {}
        self.tables_before = dict(self.tables)
        self.new_folders: dict[str, list[str]] = {}
        self._writes: Counter[str] = Counter()
        self._open_tables = ExitStack()
        self.records.add(self._record(RUNNING))

    def __enter__(self) -> Batch:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        base_version = self.records.version
        try:
            if exc_type is None:
                self.check()
                for table in self.new_folders:
                    self._tidy(table)
                self._publish()
        finally:
            if self.records.version == base_version:
                self.records.add(self._record(FAILED))
            self._open_tables.close()

    def check(self) -> None:
        """Validate the batch before commit. Does nothing by default; subclasses raise to abort the commit."""

    def replace(
        self,
        table: str,
        rows: DataFrame,
        key: str | None = None,
        layout: TableLayout = TableLayout(),
    ) -> None:
        """Overwrite the table with ``rows``. ``key`` names its surrogate key column, if any."""
        self.tables[table] = self._write(table, rows, key, layout)
        self.new_folders[table] = list(self.tables[table].folders)

    def append(
        self,
        table: str,
        rows: DataFrame,
        key: str | None = None,
        layout: TableLayout = TableLayout(),
    ) -> None:
        """Append ``rows``, creating the table with ``layout`` if needed. New columns are null in existing rows."""
        existing = self.tables.get(table, StoredTable({}, "", 0, layout))
        appended = self._write(table, rows, key, existing.layout)
        self.tables[table] = replace(
            appended, folders=existing.folders | appended.folders
        )
        self.new_folders.setdefault(table, []).extend(appended.folders)

    def append_with_identity(
        self, table: str, rows: DataFrame, key: str, layout: TableLayout = TableLayout()
    ) -> None:
        """Append ``rows`` with generated ``key`` values that are unique and above all earlier ones, but may have gaps.

        The keys are generated by the write tasks and are only ever read back from the written files.
        This avoids an extra pass over the data, and a task retry cannot leave inconsistent keys.
        """
        surrogate_key = (
            F.monotonically_increasing_id() + (self.last_key(table) + 1)
        ).alias(key)
        self.append(table, rows.select(surrogate_key, "*"), key, layout)

    def bucketed_by(self, key: str, rows: int = 0) -> TableLayout:
        """Return a layout bucketed by ``key``, sized for about ``rows`` rows with at least one bucket per core."""
        num_buckets = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(rows / ROWS_PER_BUCKET),
        )
        return TableLayout(bucket_key=key, buckets=num_buckets)

    def in_blocks(self, rows: int) -> TableLayout:
        """Return a layout for ``replace``, bucketed by ``BLOCK`` and sized for about ``rows`` rows.

        Columns can then be joined onto the table without shuffling its rows.
        """
        num_buckets = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(rows / FULL_WIDTH_ROWS_PER_BUCKET),
        )
        return TableLayout(bucket_key=BLOCK, buckets=num_buckets)

    def read_placed(self, table: str) -> DataFrame:
        """Read the table, including ``PLACE`` and ``BLOCK`` if it uses the ``in_blocks`` layout.

        The result is valid until the batch ends.
        """
        metadata = self.tables[table]
        if metadata.layout.bucket_key != BLOCK:
            return self.read(table)
        return self._in_buckets(
            table,
            replace(
                metadata, schema=f"{metadata.schema}, {PLACE} bigint, {BLOCK} bigint"
            ),
        )

    def materialise_placed(
        self, rows: DataFrame, estimated_row_count: int
    ) -> DataFrame:
        """Write ``rows`` to scratch storage and read them back with row positions, like ``read_placed``."""
        scratch_root = scratch_folder(self.spark, "placed")
        folder_name = f"{FOLDER_COLUMN}={self.id}"
        df = with_row_positions(rows)
        num_buckets = self.in_blocks(estimated_row_count).buckets
        write_bucketed(df, scratch_root / folder_name, BLOCK, num_buckets)
        return self._open_tables.enter_context(
            read_bucketed(
                scratch_root, [folder_name], _get_schema_ddl(df), BLOCK, num_buckets
            )
        )

    def matching(self, table: str, rows: DataFrame, before: bool = False) -> DataFrame:
        """Semi-join a bucketed table to ``rows`` on its bucket key. If ``before`` is set, use the pre-batch snapshot.

        Only the keys of ``rows`` are shuffled, however large either side is. The result is valid until the batch ends.
        """
        metadata = (self.tables_before if before else self.tables)[table]
        key = metadata.layout.bucket_key
        num_buckets = metadata.layout.buckets
        return self._in_buckets(table, metadata).join(
            rows.select(key).repartition(num_buckets, key), key, "left_semi"
        )

    def repeats_added(self, table: str) -> DataFrame:
        """Count the duplicates this batch added to a bucketed table, as a single row with a ``repeats`` column.

        A row is a duplicate if an earlier batch loaded its key, or if it is not the first new row with that key.
        Null keys are ignored, and no keys are shuffled.
        """
        metadata = self.tables[table]
        key = self.tables[table].layout.bucket_key
        appended = replace(
            metadata,
            folders={
                folder: metadata.folders[folder] for folder in self.new_folders[table]
            },
        )
        new_keys_df = batch_keys_df = (
            self._in_buckets(table, appended).select(key).filter(F.isnotnull(key))
        )
        if table in self.tables_before:
            new_keys_df = batch_keys_df.join(
                self._in_buckets(table, self.tables_before[table]), key, "left_anti"
            )
        counts_df = batch_keys_df.selectExpr("count(*) AS rows").union(
            new_keys_df.distinct().selectExpr("-count(*)")
        )
        return counts_df.selectExpr("sum(rows) AS repeats")

    def rewrite(
        self,
        table: str,
        folders: Iterable[str],
        filter_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        layout: TableLayout | None = None,
    ) -> None:
        """Rewrite ``folders`` as a single folder after applying ``filter_fn``, which may only drop rows."""
        metadata, folders = self.tables[table], list(folders)
        rewritten = self._write(
            table,
            filter_fn(self.read_folders(table, folders)),
            None,
            layout or metadata.layout,
        )
        unchanged_folders = {
            folder: count
            for folder, count in metadata.folders.items()
            if folder not in folders
        }
        self.tables[table] = replace(
            metadata,
            folders=unchanged_folders | rewritten.folders,
            layout=rewritten.layout,
        )

    def compact(self, table: str, small_below: int) -> None:
        """Compact the folders that each have fewer than ``small_below`` rows into a single folder."""
        small_folders = [
            folder
            for folder, count in self.tables[table].folders.items()
            if count < small_below
        ]
        if len(small_folders) > 1:
            self.rewrite(table, small_folders)

    def written(self, table: str) -> DataFrame:
        """Return the rows that this batch added to the table."""
        return self.read_folders(table, self.new_folders[table])

    def rows_added(self, table: str) -> int:
        previous_metadata = self.tables_before.get(table)
        return self.row_count(table) - (
            sum(previous_metadata.folders.values()) if previous_metadata else 0
        )

    def last_key(self, table: str) -> int:
        return self.tables[table].last_key if self.has(table) else 0

    def stamped(
        self,
        rows: DataFrame,
        id_column: str = "load_batch_id",
        time_column: str = "loaded_at",
    ) -> DataFrame:
        """Add audit columns with this batch's ID and start time."""
        started_at = F.expr(f"timestamp '{self.started_at.isoformat()}'")
        return rows.withColumns({id_column: F.lit(self.id), time_column: started_at})

    def _in_buckets(self, table: str, metadata: StoredTable) -> DataFrame:
        key = metadata.layout.bucket_key
        num_buckets = metadata.layout.buckets
        read_context = read_bucketed(
            self.root / table, metadata.folders, metadata.schema, key, num_buckets
        )
        return self._open_tables.enter_context(read_context)

    def _write(
        self, table: str, rows: DataFrame, key: str | None, layout: TableLayout
    ) -> StoredTable:
        self._writes[table] += 1
        folder_name = f"{FOLDER_COLUMN}={self.id}-{self._writes[table]}"
        partition_column = layout.partition or layout.flag
        if partition_column:
            # Move the partition column to the end to match the order in which Spark reads it back.
            rows = rows.selectExpr(f"* EXCEPT ({partition_column})", partition_column)
        if layout.bucket_key not in (None, BLOCK):
            rows = rows.repartition(layout.buckets, layout.bucket_key)
        observation = Observation()
        metric_exprs = dict(
            row_count="count(*)",
            last_key=f"max({key or 0})",
            flagged=f"count_if({layout.flag or 0} = 1)",
        )
        observed_df = rows.observe(
            observation,
            *(F.expr(f"{sql} AS {metric}") for metric, sql in metric_exprs.items()),
        )
        if layout.bucket_key == BLOCK:
            observed_df = with_row_positions(observed_df)
        if layout.bucket_key:
            write_bucketed(
                observed_df,
                self.root / table / folder_name,
                layout.bucket_key,
                layout.buckets,
            )
        else:
            observed_df.write.options(**PARQUET_OPTIONS).parquet(
                (self.root / table / folder_name).path, partitionBy=partition_column
            )

        metrics = observation.get
        folders = {folder_name: metrics["row_count"]}
        if layout.flag:
            counts_by_flag = enumerate(
                [metrics["row_count"] - metrics["flagged"], metrics["flagged"]]
            )
            folders = {
                f"{folder_name}/{layout.flag}={flag}": count
                for flag, count in counts_by_flag
            }
        return StoredTable(
            {folder: count for folder, count in folders.items() if count},
            _get_schema_ddl(rows),
            max(self.last_key(table), metrics["last_key"] or 0),
            layout,
        )

    def _tidy(self, table: str) -> None:
        """Rebucket the table if its buckets are oversized; otherwise compact small folders by size tier.

        Each row is rewritten only a logarithmic number of times.
        """
        metadata = self.tables[table]
        row_count = self.row_count(table)
        if (
            metadata.layout.bucket_key
            and row_count > 4 * ROWS_PER_BUCKET * metadata.layout.buckets
        ):
            self.rewrite(
                table,
                metadata.folders,
                layout=self.bucketed_by(metadata.layout.bucket_key, row_count),
            )
            return
        folders_by_tier: dict[int, list[str]] = {}
        for folder, count in metadata.folders.items():
            if count < SMALL_FOLDER_ROWS:
                folders_by_tier.setdefault(
                    int(math.log(count, FOLDERS_PER_MERGE)), []
                ).append(folder)
        for tier_folders in folders_by_tier.values():
            if len(tier_folders) >= FOLDERS_PER_MERGE:
                self.rewrite(table, tier_folders)

    def _publish(self) -> None:
        state = {
            "first_batch_number": self.first_batch_number,
            "tables": {
                name: asdict(metadata) for name, metadata in sorted(self.tables.items())
            },
            "bookmarks": self.bookmarks,
        }
        try:
            self.records.publish(self._record(SUCCESS), state)
        except FileExistsError:
            raise WarehouseError(
                f"another load was published while {self.id} ran; run it again"
            ) from None

    def _record(self, status: str) -> dict:
        return {
            "batch_number": self.number,
            "batch_id": self.id,
            "run_mode": self.run_mode,
            "run_date": self.run_date.isoformat(),
            "source": self.source,
            "started_at": self.started_at.isoformat(),
            "completed_at": None if status == RUNNING else _utc_now().isoformat(),
            "status": status,
        }


def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each DataFrame, using one job with one small shuffle."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts_df = literal_rows(
        spark, [(name, 0) for name in tables], "table_name string, row_count bigint"
    )
    tagged_dfs = [
        df.selectExpr(f"'{name}' AS table_name", "1L AS row_count")
        for name, df in tables.items()
    ]
    return (
        union_all([zero_counts_df, *tagged_dfs])
        .groupBy("table_name")
        .agg(F.sum("row_count").alias("row_count"))
    )


def _get_schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"{column} {data_type}" for column, data_type in rows.dtypes)


def _utc_now() -> datetime.datetime:
    return datetime.datetime.now(datetime.UTC).replace(microsecond=0)
