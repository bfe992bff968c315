"""Source-to-target reconciliation: classify each raw transaction as rejected, loaded or skipped for a known reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.schema import (
    DELIVERIES,
    FACTS,
    INVENTORY,
    ORDERS,
    PROCUREMENT,
    SALES,
    Fact,
)
from tillhouse.model.staging import stage
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import lookup
from tillhouse.plans.load import LOADED_EXTRACTS
from tillhouse.plans.partial import get_or_build_mart
from tillhouse.session import map_concurrently
from tillhouse.sources.raw import RawSource
from tillhouse.sources.tables import EXTRACT_DATE, ROW_ID
from tillhouse.warehouse.store import Warehouse

# The main measure of each fact, as (staging column, fact table column).
AMOUNT_COLUMNS = {
    SALES: ("gross_sale", "total_sales_amount"),
    ORDERS: ("order_value", "order_value"),
    INVENTORY: ("closing_stock", "closing_stock"),
    DELIVERIES: ("delivery_time_minutes", "delivery_time_minutes"),
    PROCUREMENT: ("purchase_amount", "purchase_amount"),
}
_SUM_TYPE = "decimal(38,14)"


def load_reconciliation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return row counts and amounts per fact table, extract and ``outcome`` for a warehouse loaded extract by extract.

    A row is 'rejected' if it is invalid within its extract; 'loaded' if its extract inserted its id; 'already_loaded'
    if a previously loaded extract did; 'no_order' if it is a delivery whose order had not arrived yet; and otherwise
    'unexplained', which a correct load never produces. ``never_loaded_rows`` counts rows whose id no extract inserted.

    Does not modify the source or the warehouse. If ``warehouse_dir`` is omitted, a scratch warehouse is loaded first.
    """
    source = RawSource(spark, source_dir)
    if warehouse_dir:
        warehouse = Warehouse(spark, warehouse_dir)
    else:
        warehouse = get_or_build_mart(
            spark, source_dir, (), facts=FACTS, by_extract=True
        )
    warehouse.require(fact.table for fact in FACTS)
    outcomes_df = union_all(
        map_concurrently(
            spark, FACTS, lambda fact: _classify_load_outcomes(source, warehouse, fact)
        )
    )
    return outcomes_df.groupBy("fact_table", EXTRACT_DATE, "outcome").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("stored_by")).alias("never_loaded_rows"),
        F.expr(
            "double(zeroifnull(sum(if(outcome = 'loaded', stored_amount, staged_amount))))"
        ).alias("amount"),
    )


def _classify_load_outcomes(
    source: RawSource, warehouse: Warehouse, fact: Fact
) -> DataFrame:
    raw_df = source.read(fact.feed.raw)
    staged_amount, stored_amount = (
        f"cast({amount} AS {_SUM_TYPE})" for amount in AMOUNT_COLUMNS[fact]
    )
    load_order = ", ".join(
        f"date '{day}'" for day in warehouse.bookmarks.get(LOADED_EXTRACTS, ())
    )

    def loaded_in_same_or_earlier_extract(extract_column: str) -> str:
        position_template = (
            f"array_position(array({load_order}), {{}})" if load_order else "{}"
        )
        return f"{position_template.format(extract_column)} <= {position_template.format(EXTRACT_DATE)}"

    def join_fact_columns(df: DataFrame, target_fact: Fact, *columns: str) -> DataFrame:
        fact_df = warehouse.read(target_fact.table).selectExpr(
            target_fact.id_column, *columns
        )
        return lookup(
            df,
            fact_df,
            target_fact.id_column,
            ROW_ID,
            key_scan=lambda column: source.ids(fact.feed.raw, column),
        )

    staged_df = stage(raw_df, fact.feed, apart=[EXTRACT_DATE])
    staged_df = join_fact_columns(
        staged_df,
        fact,
        f"{EXTRACT_DATE} AS stored_by",
        f"{stored_amount} AS stored_amount",
    )
    outcome_conditions = {
        "rejected": "is_valid = 0",
        "loaded": f"stored_by = {EXTRACT_DATE}",
        "already_loaded": loaded_in_same_or_earlier_extract("stored_by"),
    }
    if fact.parent:
        staged_df = join_fact_columns(
            staged_df, fact.parent, f"{EXTRACT_DATE} AS order_stored_by"
        )
        outcome_conditions["no_order"] = (
            f"({loaded_in_same_or_earlier_extract('order_stored_by')}) IS NOT TRUE"
        )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{outcome}'"
        for outcome, condition in outcome_conditions.items()
    )
    return staged_df.selectExpr(
        f"'{fact.table}' AS fact_table",
        EXTRACT_DATE,
        f"CASE {when_clauses} ELSE 'unexplained' END AS outcome",
        "stored_by",
        "stored_amount",
        f"{staged_amount} AS staged_amount",
    )
