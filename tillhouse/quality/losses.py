"""Reports on data lost to load rules: references mapped to the Unknown member, and updates dropped as duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.feeds import TRANSACTION_FEEDS, Feed
from tillhouse.model.schema import DIMENSIONS, FACTS, Dimension, Fact
from tillhouse.model.staging import PASSES_RULES, filter_valid, clean_rows
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import lookup
from tillhouse.plans.staging import stage_tables
from tillhouse.sources.raw import RawSource
from tillhouse.sources.tables import ROW_ID
from tillhouse.warehouse.star import SourceStarSchema


def unresolved_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the master data to request from the source: ids in valid transactions that a rebuild would not load.

    ``cause`` is 'never sent', or 'rejected' if the id's first master row fails validation. ``facts`` counts the rows
    mapped to the Unknown member as a result, and ``first_date`` and ``last_date`` give their date range.
    """
    star = SourceStarSchema(RawSource(spark, source_dir))
    dimensions = list(filter(star.has, DIMENSIONS))

    def get_fact_references(fact: Fact) -> DataFrame:
        map_args = ", ".join(
            f"'{dim.table}', {dim.id_column}"
            for dim in fact.dimensions
            if dim in dimensions
        )
        return star.facts(fact).selectExpr(
            f"explode(map({map_args})) AS (dimension_name, member_id)",
            f"{fact.date_column} AS day",
        )

    def get_master_rows(dimension: Dimension) -> DataFrame:
        return clean_rows(
            star.source.read(dimension.feed.raw), dimension.feed
        ).selectExpr(
            f"'{dimension.table}' AS dimension_name",
            f"{dimension.id_column} AS member_id",
            ROW_ID,
            PASSES_RULES,
        )

    combined_df = union_all(
        [
            *(get_fact_references(fact) for fact in FACTS if fact.dimensions),
            *map(get_master_rows, dimensions),
        ]
    )
    unknown_ids = ", ".join(
        f"'{dimension.table}', '{dimension.unknown_id}'" for dimension in dimensions
    )
    id_stats_df = (
        combined_df.filter(f"member_id != map({unknown_ids})[dimension_name]")
        .groupBy("dimension_name", "member_id")
        .agg(
            F.min_by(PASSES_RULES, ROW_ID).alias("is_loaded"),
            F.count("day").alias("facts"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
    return id_stats_df.filter("facts > 0 AND is_loaded IS NOT TRUE").selectExpr(
        "dimension_name",
        "member_id",
        "if(is_loaded IS NULL, 'never sent', 'rejected') AS cause",
        "facts",
        "first_date",
        "last_date",
    )


def discarded_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the updates discarded by keep-first deduplication, for each column of each transaction table.

    ``resent_rows`` counts rows rejected only because they duplicate a valid row's id. ``changed_rows`` counts the
    subset that differ from the retained row in that column, such as an order resent with a later status.
    """
    staged_dfs = stage_tables(RawSource(spark, source_dir), TRANSACTION_FEEDS)
    return union_all(_count_resent_changes(df, feed) for feed, df in staged_dfs.items())


def _count_resent_changes(staged_df: DataFrame, feed: Feed) -> DataFrame:
    id_column, *columns = feed.raw.kinds
    duplicates_df = staged_df.filter(F.col("error_reason") == f"duplicate {id_column};")
    originals_df = filter_valid(staged_df).join(
        duplicates_df.select(id_column).distinct(), id_column, "left_semi"
    )
    pairs_df = lookup(
        duplicates_df,
        originals_df.select(id_column, F.struct(*columns).alias("kept")),
        id_column,
        ROW_ID,
        "inner",
    )
    counts_sql = ", ".join(
        f"struct('{name}', count(*), count_if({name} IS DISTINCT FROM kept.{name}))"
        for name in columns
    )
    return pairs_df.selectExpr(f"array({counts_sql}) AS counts").selectExpr(
        f"'{feed.raw.name}' AS source_table",
        "inline(counts) AS (column_name, resent_rows, changed_rows)",
    )
