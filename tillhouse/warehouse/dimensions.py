"""Load the calendar, SCD Type 2 and insert-only dimensions."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import build_calendar_columns, date_to_key
from tillhouse.model.feeds import FEEDS, Feed
from tillhouse.model.schema import CALENDAR_TABLE, UNKNOWN_KEY, Dimension
from tillhouse.model.transform import UNKNOWN
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import exclude_existing_keys
from tillhouse.operators.numbering import (
    BUCKET,
    repartition_by_bucket,
    assign_surrogate_keys,
)
from tillhouse.operators.sizes import fits_broadcast
from tillhouse.operators.versions import END, IS_CURRENT, START, compute_scd2_changes
from tillhouse.session import map_concurrently
from tillhouse.sources.tables import EXTRACT_DATE, ROW_ID
from tillhouse.warehouse.store import Batch, TableLayout, Warehouse

# The calendar's Unknown member (key 0) is derived from this date, with the overrides below.
UNKNOWN_DAY = datetime.date(1900, 1, 1)
UNKNOWN_DAY_VALUES = dict(
    date_key=UNKNOWN_KEY,
    month_name=UNKNOWN,
    week_number=0,
    day_of_week=UNKNOWN,
    day_of_week_number=0,
    fiscal_quarter=1,
)


def current_members(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Return the current row for each business key, including the Unknown member."""
    if not dimension.tracked:
        return warehouse.read(dimension.table)
    warehouse.require([dimension.table])
    return warehouse.read_folders(
        dimension.table, warehouse.flagged_folders(dimension.table)
    )


def load_dimension(
    batch: Batch,
    dimension: Dimension,
    transformed: DataFrame,
    extract_dates: Sequence[datetime.date] = (),
) -> None:
    """Merge transformed master data into the dimension table. Existing surrogate keys never change.

    For an SCD2 dimension, rows take effect on the batch's run date unless they have a ``START`` column, in which
    case one batch may contain several snapshots of a member. The load order of ``extract_dates`` is bookmarked
    to distinguish a replayed extract from a late-arriving one.
    """
    has_start_date = START in transformed.columns
    start_exprs = (
        [START if has_start_date else f"{date_to_key(batch.run_date)} AS {START}"]
        if dimension.tracked
        else []
    )
    known_members = transformed.filter(
        F.col(dimension.id_column) != dimension.unknown_id
    )
    incoming = known_members.selectExpr(
        f"bigint(NULL) AS {dimension.key}",
        *dimension.columns,
        *start_exprs,
        EXTRACT_DATE,
        ROW_ID,
    )
    if dimension.tracked:
        loaded_extracts = batch.bookmarks.setdefault(f"{dimension.table}_extracts", [])
        loaded_extracts += [
            str(day) for day in extract_dates if str(day) not in loaded_extracts
        ]
        _merge_history(
            batch, dimension, batch.stamped(incoming), loaded_extracts, has_start_date
        )
    else:
        _insert_new_members(batch, dimension, batch.stamped(incoming))


def _merge_history(
    batch: Batch,
    dimension: Dimension,
    incoming: DataFrame,
    loaded_extracts: list[str],
    has_start_date: bool,
) -> None:
    """Append new and newly expired SCD2 versions, and remove the rows they supersede from the current versions.

    Previously expired versions are neither read nor rewritten. Current versions are rewritten only if one has changed.
    """
    table = dimension.table
    key = dimension.key
    id_column = dimension.id_column
    table_exists = batch.has(table)
    last_key = batch.last_key(table)
    current_folders = batch.flagged_folders(table) if table_exists else []
    if table_exists:
        matched_members = current_members(batch, dimension).join(
            _select_join_keys(incoming, id_column), id_column, "left_semi"
        )
        incoming = incoming.unionByName(matched_members.drop(END, IS_CURRENT))
    versions = repartition_by_bucket(incoming, id_column)
    if table_exists or has_start_date:
        load_order = F.expr(
            f"nullif(find_in_set(string({EXTRACT_DATE}), '{','.join(loaded_extracts)}'), 0)"
        )
        versions = compute_scd2_changes(
            versions,
            [BUCKET, id_column],
            key,
            dimension.tracked,
            EXTRACT_DATE,
            load_order,
        )
    else:
        versions = versions.withColumn(END, F.lit(None).cast("int"))
    keyed = assign_surrogate_keys(
        versions, key, id_column, last_key, [START]
    ).selectExpr(*incoming.columns, END)
    if not table_exists:
        keyed = keyed.union(_unknown_member(batch, dimension, keyed))
    batch.append(
        table,
        keyed.withColumn(IS_CURRENT, F.expr(f"int({END} IS NULL)")),
        key,
        TableLayout(flag=IS_CURRENT),
    )

    if (
        table_exists
        and not (
            superseded := batch.written(table).filter(f"{key} <= {last_key}")
        ).isEmpty()
    ):
        batch.rewrite(
            table,
            current_folders,
            lambda current: current.join(
                _select_join_keys(superseded, key), key, "left_anti"
            ),
        )


def _select_join_keys(df: DataFrame, column: str) -> DataFrame:
    """Select the join key column and broadcast it if it fits, to avoid shuffling the dimension table."""
    keys = df.select(column)
    return F.broadcast(keys) if fits_broadcast(keys) else keys


def _insert_new_members(
    batch: Batch, dimension: Dimension, incoming: DataFrame
) -> None:
    if batch.has(dimension.table):
        new_members = exclude_existing_keys(
            incoming, batch.read(dimension.table), dimension.id_column
        ).selectExpr(*incoming.columns)
    else:
        new_members = incoming.unionByName(_unknown_member(batch, dimension, incoming))
    last_key = batch.last_key(dimension.table)
    keyed = assign_surrogate_keys(
        repartition_by_bucket(new_members, dimension.id_column),
        dimension.key,
        dimension.id_column,
        last_key,
    )
    batch.append(dimension.table, keyed, dimension.key)


def _unknown_member(
    batch: Batch, dimension: Dimension, template_df: DataFrame
) -> DataFrame:
    values = {dimension.key: UNKNOWN_KEY, START: 0, **dimension.unknown_values}
    columns = [
        F.lit(values.get(name)).cast(data_type).alias(name)
        for name, data_type in template_df.dtypes
    ]
    return batch.stamped(batch.spark.range(1, numPartitions=1).select(columns))


def load_calendar(
    batch: Batch,
    transformed: Callable[[Feed], DataFrame],
    feeds: Sequence[Feed] = FEEDS,
) -> None:
    """Insert the dates from the feeds' transformed rows that are missing from the calendar."""

    def select_dates(feed: Feed) -> DataFrame:
        return transformed(feed).selectExpr(
            f"explode(array({', '.join(feed.raw.date_columns)})) AS _day"
        )

    dates = union_all(
        map_concurrently(
            batch.spark, [feed for feed in feeds if feed.raw.date_columns], select_dates
        )
    )
    calendar = (
        dates.filter("_day IS NOT NULL")
        .distinct()
        .withColumns(build_calendar_columns("_day"))
    )
    if batch.has(CALENDAR_TABLE):
        calendar = calendar.join(batch.read(CALENDAR_TABLE), "date_key", "left_anti")
    else:
        unknown_day = batch.spark.range(1, numPartitions=1).select(
            F.lit(UNKNOWN_DAY).alias("_day")
        )
        overrides = {name: F.lit(value) for name, value in UNKNOWN_DAY_VALUES.items()}
        calendar = calendar.unionByName(
            unknown_day.withColumns(build_calendar_columns("_day") | overrides)
        )
    batch.append(CALENDAR_TABLE, batch.stamped(calendar.drop("_day")))
