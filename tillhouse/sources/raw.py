"""Reader for a folder of raw tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.cleaning import ColumnKind, parse_columns
from tillhouse.operators.frames import union_all
from tillhouse.operators.sizes import coalesce_if_tiny
from tillhouse.session import map_concurrently
from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import EXTRACT_DATE, RAW_TABLES, ROW_ID, RawTable


class SourceError(Exception):
    """Raised when the source is missing data that the job requires."""


@dataclass(frozen=True)
class RawSource:
    """The raw tables at ``location``, optionally filtered to a single extract.

    ``elsewhere`` overrides the paths of tables that another system stores in its own location.
    ``extract_rows`` is populated by ``surveyed`` with the row count of each extract, in date order.
    """

    spark: SparkSession
    location: str
    extract_date: datetime.date | None = None
    elsewhere: Mapping[RawTable, str] = field(default_factory=dict)
    extract_rows: Mapping[datetime.date, int] = field(default_factory=dict)

    def folder(self, table: RawTable) -> Folder:
        if table in self.elsewhere:
            return Folder(self.spark, self.elsewhere[table])
        return Folder(self.spark, self.location) / f"{table.name}.parquet"

    def offers(self, table: RawTable) -> bool:
        """Return True unless the table is optional and missing from this source."""
        return not table.optional or self.folder(table).exists()

    def tables(self) -> list[RawTable]:
        return [table for table in RAW_TABLES if self.offers(table)]

    def read(self, table: RawTable) -> DataFrame:
        df = coalesce_if_tiny(
            self.spark.read.schema(table.schema).parquet(self.folder(table).path)
        )
        return (
            df
            if self.extract_date is None
            else df.filter(F.col(EXTRACT_DATE) == self.extract_date)
        )

    def largest_bytes(self, tables: Iterable[RawTable]) -> int:
        """Return the on-disk size in bytes of the largest of the given tables."""
        return max(
            (self.folder(table).size() for table in tables if self.offers(table)),
            default=0,
        )

    def ids(self, table: RawTable, column: str) -> DataFrame:
        """Read and clean a single id column, as a cheap scan for detecting hot keys."""
        return parse_columns(
            self.read(table).select(ROW_ID, column), {column: ColumnKind.ID}
        )

    def surveyed(self, tables: Iterable[RawTable]) -> RawSource:
        """Return a copy of this source with ``extract_rows`` computed from the given tables."""
        counts_df = (
            union_all(self.read(table).select(EXTRACT_DATE) for table in tables)
            .groupBy(EXTRACT_DATE)
            .count()
        )
        return replace(self, extract_rows=dict(sorted(counts_df.collect())))

    def extracts(self, tables: Iterable[RawTable]) -> list[RawSource]:
        """Return one source per extract date in the given tables, in date order, each with its row count."""
        row_counts = self.surveyed(tables).extract_rows
        return [
            replace(self, extract_date=day, extract_rows={day: count})
            for day, count in row_counts.items()
        ]

    def check(self, tables: Iterable[RawTable]) -> None:
        """Raise ``SourceError`` listing any missing tables and columns. Reads only the Parquet footers."""
        missing = [
            name
            for names in map_concurrently(self.spark, tables, self._missing)
            for name in names
        ]
        if missing:
            raise SourceError(f"{self.location} lacks {', '.join(missing)}")

    def _missing(self, table: RawTable) -> list[str]:
        if not self.folder(table).exists():
            return [table.name]
        actual_columns = self.spark.read.parquet(self.folder(table).path).columns
        return [
            f"{table.name}.{name}"
            for name in (ROW_ID, EXTRACT_DATE, *table.kinds)
            if name not in actual_columns
        ]
