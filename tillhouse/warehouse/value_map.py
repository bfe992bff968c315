"""A user-extensible lookup table that maps raw values to standard values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.cleaning import clean_text
from tillhouse.functions.spellings import STANDARD_VALUES, get_default_value_map
from tillhouse.operators.frames import literal_rows
from tillhouse.warehouse.store import INCREMENTAL, Batch

VALUE_MAP_TABLE = "map_standard_value"
VALUE_MAP_SCHEMA = "map_group string, raw_value string, standard_value string"
_VALUE_MAP_KEY_COLUMNS = ["map_group", "raw_value"]


def get_or_create_value_map(batch: Batch) -> DataFrame:
    """Return the value map table, seeding it with the default mappings if it does not exist."""
    if not batch.has(VALUE_MAP_TABLE):
        batch.replace(
            VALUE_MAP_TABLE, _build_default_value_map(batch.spark).coalesce(1)
        )
    return batch.read(VALUE_MAP_TABLE)


def extend_value_map(
    spark: SparkSession, warehouse_dir: str, mappings_df: DataFrame
) -> None:
    """Insert ``mappings_df`` (``VALUE_MAP_SCHEMA``) for later loads to use. Existing mappings are not overwritten."""
    normalised_df = mappings_df.withColumn(
        "raw_value", F.lower(clean_text("raw_value"))
    ).dropna()
    deduplicated_df = normalised_df.groupBy(*_VALUE_MAP_KEY_COLUMNS).agg(
        F.min("standard_value").alias("standard_value")
    )
    with Batch(spark, warehouse_dir, INCREMENTAL) as batch:
        existing_df = (
            batch.read(VALUE_MAP_TABLE)
            if batch.has(VALUE_MAP_TABLE)
            else _build_default_value_map(spark)
        )
        batch.replace(
            VALUE_MAP_TABLE,
            existing_df.unionByName(
                deduplicated_df.join(existing_df, _VALUE_MAP_KEY_COLUMNS, "left_anti")
            ).hint("rebalance"),
        )


def _build_default_value_map(spark: SparkSession) -> DataFrame:
    mappings = [
        (group, *mapping)
        for group in STANDARD_VALUES
        for mapping in get_default_value_map(group).items()
    ]
    return literal_rows(spark, mappings, VALUE_MAP_SCHEMA)
