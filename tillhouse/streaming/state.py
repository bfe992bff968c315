"""Streaming state persisted between micro-batches: seen ids for deduplication, and running aggregates."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.feeds import Feed
from tillhouse.model.staging import get_id_claims, stage_with_claimed_ids
from tillhouse.warehouse.store import Batch, Warehouse


def stage_micro_batch(
    batch: Batch, stream_name: str, feed: Feed, raw_df: DataFrame
) -> DataFrame:
    """Stage a micro-batch, detecting duplicates across it and all earlier micro-batches, and record its new ids."""
    seen_ids_table = f"{stream_name}_seen_{feed.name}"
    # Null ids count as duplicates of each other, so store them as an empty string, which no cleaned id can equal.
    id_claims_df = get_id_claims(raw_df, feed).fillna({feed.id_column: ""})
    if batch.has(seen_ids_table):
        id_claims_df = id_claims_df.join(
            batch.matching(seen_ids_table, id_claims_df).select(feed.id_column),
            feed.id_column,
            "left_anti",
        )
    batch.append(seen_ids_table, id_claims_df, layout=batch.bucketed_by(feed.id_column))
    return stage_with_claimed_ids(raw_df, feed, batch.written(seen_ids_table))


@dataclass(frozen=True)
class RunningSummary:
    """A merge-on-read aggregate table with one logical row per key. ``merges`` maps each column to its SQL aggregate.

    An upsert normally appends partial aggregates, which ``read`` merges. The table is compacted only once it has
    doubled since the last compaction, so the amortised cost scales with the micro-batch rather than the table.
    """

    table: str
    keys: tuple[str, ...]
    merges: Mapping[str, str]

    def upsert(self, batch: Batch, df: DataFrame) -> None:
        df = df.selectExpr(*self.keys, *self.merges)
        compacted_count_key = f"{self.table}_merged_rows"
        if batch.has(self.table):
            if batch.row_count(self.table) <= 2 * batch.bookmarks[compacted_count_key]:
                batch.append(self.table, self._merged(df))
                return
            df = df.unionByName(batch.read(self.table))
        batch.replace(self.table, self._merged(df))
        batch.bookmarks[compacted_count_key] = batch.row_count(self.table)

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self._merged(warehouse.read(self.table))

    def _merged(self, df: DataFrame) -> DataFrame:
        aggregates = [
            F.expr(f"{agg_function}({name})").alias(name)
            for name, agg_function in self.merges.items()
        ]
        merged_df = df.groupBy(*self.keys).agg(*aggregates)
        # Summing increases decimal precision, but all of the table's files must share the same schema.
        decimal_columns = [
            name
            for name, data_type in merged_df.dtypes
            if data_type.startswith("decimal")
        ]
        return merged_df.withColumns(
            {name: F.col(name).cast("decimal(38,10)") for name in decimal_columns}
        )
