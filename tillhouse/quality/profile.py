"""Data profiling for the raw tables: values that cleaning will drop or merge, and key skew."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import date_key
from tillhouse.functions.cleaning import PARSERS, ColumnKind, clean_text, parse_columns
from tillhouse.model.feeds import FEEDS
from tillhouse.model.transform import UNKNOWN
from tillhouse.operators.frames import literal_rows, union_all
from tillhouse.plans.load import open_batch
from tillhouse.session import bounded_tasks
from tillhouse.sources.folders import materialise, scratch_folder
from tillhouse.sources.raw import RawSource
from tillhouse.sources.tables import RAW_SALES, RawTable
from tillhouse.warehouse.store import Warehouse
from tillhouse.warehouse.value_map import VALUE_MAP_TABLE, get_or_create_value_map

HOT_KEY_COLUMNS = ("customer_id", "product_id", "store_id")
HOT_KEY_SHARE = 0.01
# Per-task sketches are merged into this many groups, so no single task has to merge them all.
MERGED_SKETCHES = 500
# Kept small because each task holds every distinct value it reads in memory, and ids are nearly unique.
PROFILED_BYTES_PER_TASK = 8 * 1024 * 1024


def raw_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the missing, padded, unparseable and distinct parsed values in each source column."""
    source = RawSource(spark, source_dir)
    tables = source.tables()
    columns = [(table, name) for table in tables for name in table.kinds]
    count_columns = (
        "row_count",
        "missing_values",
        "padded_values",
        "unreadable_values",
    )

    def unpivot_table(table: RawTable) -> DataFrame:
        exploded_df = source.read(table).selectExpr(
            f"posexplode(array({', '.join(table.kinds)})) AS (place, raw)"
        )
        return exploded_df.selectExpr(
            f"place + {columns.index((table, table.id_column))} AS column_number", "raw"
        )

    def get_column_numbers(kind: ColumnKind) -> list[int]:
        return [
            number
            for number, (table, name) in enumerate(columns)
            if table.kinds[name] is kind
        ]

    # Aggregate first so each distinct raw value is parsed only once.
    raw_counts_df = (
        union_all(map(unpivot_table, tables)).groupBy("column_number", "raw").count()
    )
    parsed_value = F.coalesce(
        *(
            F.when(
                F.expr(f"column_number IN {tuple(get_column_numbers(kind))}"),
                parse("text").cast("string"),
            )
            for kind, parse in PARSERS.items()
        )
    )
    value_counts_df = (
        raw_counts_df.withColumn("text", clean_text("raw"))
        .groupBy("column_number", parsed_value.alias("value"))
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(text IS NULL, count, 0)) AS missing_values"),
            F.expr("sum(if(text != raw, count, 0)) AS padded_values"),
        )
        .withColumn(
            "unreadable_values",
            F.expr("if(value IS NULL, row_count - missing_values, 0)"),
        )
    )
    profile_df = value_counts_df.groupBy("column_number").agg(
        *(F.sum(name).alias(name) for name in count_columns),
        F.count("value").alias("distinct_values"),
    )
    source_bytes = sum(source.folder(table).size() for table in tables)
    with bounded_tasks(spark, source_bytes, PROFILED_BYTES_PER_TASK, short_rows=True):
        profile_df = materialise(profile_df, "profile")
    column_names_df = literal_rows(
        spark,
        [(number, table.name, name) for number, (table, name) in enumerate(columns)],
        "column_number int, source_table string, column_name string",
    )
    return (
        column_names_df.join(profile_df, "column_number", "left")
        .drop("column_number")
        .fillna(0)
    )


def parse_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each distinct raw date string with its parsed date and date key, both null if it is unparseable."""
    source = RawSource(spark, source_dir)
    raw_dates_df = union_all(
        source.read(table).selectExpr(
            f"explode(array({', '.join(table.date_columns)})) AS raw_text"
        )
        for table in source.tables()
        if table.date_columns
    )
    raw_counts_df = (
        raw_dates_df.dropna().groupBy("raw_text").agg(F.count("*").alias("cells"))
    )
    parsed_df = parse_columns(
        raw_counts_df.withColumn("parsed_date", F.col("raw_text")),
        {"parsed_date": ColumnKind.DATE},
    )
    return parsed_df.select(
        "raw_text", "parsed_date", date_key("parsed_date").alias("date_key"), "cells"
    )


def standardise_values(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each distinct raw value in the coded columns with its standardised value.

    Values with ``is_mapped`` 0 are candidates for adding to the value map. The map is read from ``warehouse_dir``,
    which defaults to a new scratch warehouse.
    """
    source = RawSource(spark, source_dir)
    warehouse = Warehouse(
        spark, warehouse_dir or scratch_folder(spark, "value-map").path
    )
    if not warehouse.has(VALUE_MAP_TABLE):
        with open_batch(source, warehouse.root.path, incremental=True) as warehouse:
            get_or_create_value_map(warehouse)
    value_map_df = warehouse.read(VALUE_MAP_TABLE).withColumnRenamed(
        "raw_value", "spelling"
    )

    raw_values_df = union_all(
        source.read(feed.raw).selectExpr(
            f"'{feed.coded.group}' AS map_group",
            f"{feed.coded.is_status} AS is_status",
            f"{feed.coded.column} AS raw",
        )
        for feed in FEEDS
        if feed.coded
    )
    raw_counts_df = raw_values_df.groupBy(
        "map_group", "is_status", clean_text("raw").alias("raw_value")
    ).count()
    mapped_df = raw_counts_df.withColumn("spelling", F.lower("raw_value")).join(
        value_map_df, ["map_group", "spelling"], "left"
    )
    fallback_expr = f"coalesce(raw_value, '{UNKNOWN}')"
    return mapped_df.select(
        "map_group",
        "raw_value",
        F.expr(
            f"coalesce(standard_value, if(is_status, lower({fallback_expr}), {fallback_expr}))"
        ).alias("standard_value"),
        F.isnotnull("standard_value").cast("int").alias("is_mapped"),
        F.col("count").alias("row_count"),
    )


def approx_hot_keys(
    spark: SparkSession, source_dir: str, share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Find the customer, product and store ids that account for at least ``share`` of raw sales, e.g. a house card.

    Uses frequent-item sketches in a single pass, without shuffling the input rows. Estimation error and unreported
    counts total less than 5% of ``share``, and the threshold is lowered by that margin. As a result, no hot key is
    missed and no key below 0.9 * ``share`` is returned.
    """
    top_k = math.ceil(50 / share)
    max_items_tracked = math.ceil(100 / share)
    sales_df = parse_columns(
        RawSource(spark, source_dir).read(RAW_SALES),
        dict.fromkeys(HOT_KEY_COLUMNS, ColumnKind.ID),
    )
    sketches_df = materialise(
        sales_df.groupBy(
            (F.spark_partition_id() % MERGED_SKETCHES).alias("sketch")
        ).agg(
            F.count("*").alias("rows"),
            *(
                F.expr(f"approx_top_k({name}, {top_k}, {max_items_tracked})").alias(
                    name
                )
                for name in HOT_KEY_COLUMNS
            ),
        )
    )
    top_k_df = sketches_df.unpivot([], list(HOT_KEY_COLUMNS), "column_name", "items")
    items_df = top_k_df.selectExpr("column_name", "inline(items)")
    estimates_df = items_df.groupBy(
        "column_name", F.col("item").alias("key_value")
    ).agg(F.sum("count").alias("approx_rows"))
    return estimates_df.withColumn(
        "total_rows", sketches_df.select(F.sum("rows")).scalar()
    ).filter(f"key_value IS NOT NULL AND approx_rows >= {0.95 * share} * total_rows")
