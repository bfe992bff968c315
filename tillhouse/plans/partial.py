"""Load a subset of the model directly from the raw tables, to build a data mart or test a rule change.

Partial loads use the same steps as the warehouse load but do not persist staging or transform tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.feeds import FEEDS, Feed
from tillhouse.model.schema import CALENDAR_TABLE, Dimension, Fact
from tillhouse.model.staging import whole_valid_rows
from tillhouse.model.transform import transform
from tillhouse.operators.lookup import KeyScan
from tillhouse.operators.sizes import fits_one_task
from tillhouse.plans.load import open_batch
from tillhouse.session import (
    run_concurrently,
    bounded_tasks,
    map_concurrently,
    session_settings,
)
from tillhouse.sources.folders import materialise, scratch_folder, temporary_scratch
from tillhouse.sources.raw import RawSource
from tillhouse.warehouse.buckets import UNSORTED_WRITE_SETTINGS
from tillhouse.warehouse.dimensions import load_calendar, load_dimension
from tillhouse.warehouse.facts import large_dimensions, load_facts, member_keys
from tillhouse.warehouse.logs import log_issues
from tillhouse.warehouse.star import SourceStarSchema
from tillhouse.warehouse.store import Batch, Warehouse


def load_tables(
    batch: Batch,
    source: RawSource,
    dimensions: Sequence[Dimension],
    facts: Sequence[Fact],
    calendar: bool = False,
) -> None:
    """Load the dimensions and then the facts into a batch, and log the failed lookups.

    An existing date dimension is kept up to date. If ``calendar`` is set, it is loaded from all feeds.
    """
    star = SourceStarSchema(source)
    with_calendar = calendar or batch.has(CALENDAR_TABLE)
    fact_dfs: dict[Feed, DataFrame] = {}
    key_scans: dict[Feed, KeyScan] = {}

    def prepare_fact(fact: Fact) -> None:
        raw_df = source.read(fact.feed.raw)
        dimension_keys = member_keys(batch, fact)
        fact_df = transform(whole_valid_rows(raw_df, fact.feed), fact.feed)
        if not fits_one_task(raw_df) and large_dimensions(dimension_keys):
            fact_df = batch.materialise_placed(fact_df, raw_df.count())
        elif with_calendar or fact.parent or (dimension_keys and batch.has(fact.table)):
            fact_df = materialise(fact_df, "facts")
        else:
            key_scans[fact.feed] = partial(source.ids, fact.feed.raw)
        fact_dfs[fact.feed] = fact_df

    def get_transformed(feed: Feed) -> DataFrame:
        return fact_dfs[feed] if feed in fact_dfs else star.transformed(feed)

    def load_dimension_table(dimension: Dimension) -> None:
        load_dimension(
            batch,
            dimension,
            star.transformed(dimension.feed),
            list(source.extract_rows),
        )

    def load_fact_tables() -> None:
        warning_dfs = load_facts(batch, facts, get_transformed, key_scans.get)
        if warning_dfs:
            log_issues(batch, warning_dfs)

    calendar_feeds = (
        FEEDS
        if calendar
        else [
            target.feed
            for target in (*dimensions, *facts)
            if target.feed.raw.date_columns
        ]
    )
    table_bytes = source.largest_bytes(
        target.feed.raw for target in (*dimensions, *facts)
    )
    with temporary_scratch(), bounded_tasks(batch.spark, table_bytes), session_settings(
        batch.spark, UNSORTED_WRITE_SETTINGS
    ):
        map_concurrently(
            batch.spark, filter(star.has, dimensions), load_dimension_table
        )
        map_concurrently(batch.spark, facts, prepare_fact)
        if calendar_feeds and with_calendar:
            run_concurrently(
                batch.spark,
                [
                    load_fact_tables,
                    partial(load_calendar, batch, get_transformed, calendar_feeds),
                ],
            )
        else:
            load_fact_tables()


def build_mart(
    spark: SparkSession,
    source_dir: str,
    dimensions: Sequence[Dimension] = (),
    facts: Sequence[Fact] = (),
    calendar: bool = False,
    by_extract: bool = False,
    mart_dir: str | None = None,
) -> Warehouse:
    """Build a data mart with only the given tables, in scratch space unless ``mart_dir`` is given.

    All raw rows are loaded in a single batch, or in one batch per extract if ``by_extract`` is set.
    """
    source = RawSource(spark, source_dir)
    raw_tables = [
        target.feed.raw
        for target in (*dimensions, *facts)
        if source.offers(target.feed.raw)
    ]
    mart_dir = mart_dir or scratch_folder(spark, "mart").path
    extracts = source.extracts(raw_tables) if by_extract else []
    for index, batch_source in enumerate(extracts or [source]):
        with open_batch(batch_source, mart_dir, incremental=index > 0) as batch:
            load_tables(batch, batch_source, dimensions, facts, calendar)
    return batch


def get_or_build_mart(
    spark: SparkSession, location: str, dimensions: Sequence[Dimension], **options
) -> Warehouse:
    """Return the warehouse at ``location``, or run ``build_mart`` on the raw data there for the requested tables."""
    warehouse = Warehouse(spark, location)
    return (
        warehouse
        if warehouse.exists
        else build_mart(spark, location, dimensions, **options)
    )
