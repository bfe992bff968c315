"""Dry runs that log the issues a rebuild would encounter, without loading the data.

Entries are written to the issue log and error log in ``warehouse_dir``, which defaults to a scratch warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.feeds import FEEDS
from tillhouse.model.schema import FACTS
from tillhouse.model.staging import stage
from tillhouse.plans.load import open_batch
from tillhouse.session import map_concurrently
from tillhouse.sources.folders import scratch_folder
from tillhouse.sources.raw import RawSource
from tillhouse.sources.tables import ROW_ID
from tillhouse.warehouse.logs import ISSUE_LOG, log_issues, staging_issues
from tillhouse.warehouse.star import SourceStarSchema


def staging_issue_log(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Log and return one error per rejected row in every raw table, classified by its validation failures."""
    source = RawSource(spark, source_dir)
    return _write_issue_log(source, expected_rejects(source), warehouse_dir)


def lookup_issue_log(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Log and return one warning per valid transaction row whose dimension member or order would not be loaded."""
    source = RawSource(spark, source_dir)
    return _write_issue_log(source, expected_warnings(source), warehouse_dir).drop(
        ROW_ID
    )


def expected_rejects(source: RawSource) -> list[DataFrame]:
    """Return the staging issues for each raw table."""
    available_feeds = [feed for feed in FEEDS if source.offers(feed.raw)]
    return map_concurrently(
        source.spark,
        available_feeds,
        lambda feed: staging_issues(stage(source.read(feed.raw), feed), feed),
    )


def expected_warnings(source: RawSource) -> list[DataFrame]:
    """Return the lookup issues for each fact table."""
    return map_concurrently(
        source.spark, FACTS, SourceStarSchema(source).lookup_warnings
    )


def _write_issue_log(
    source: RawSource, issue_dfs: list[DataFrame], warehouse_dir: str | None
) -> DataFrame:
    with open_batch(
        source,
        warehouse_dir or scratch_folder(source.spark, "issues").path,
        incremental=True,
    ) as batch:
        log_issues(batch, issue_dfs)
    return batch.written(ISSUE_LOG).drop("issue_id", "batch_id", "created_at")
