"""Star schema query layer for reports: facts joined to the requested calendar and dimension attributes."""

from __future__ import annotations

import datetime
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import CALENDAR_ATTRIBUTES, build_calendar_columns
from tillhouse.model.feeds import TRANSACTION_FEEDS, Feed
from tillhouse.model.schema import MONTH_KEY, UNKNOWN_KEY, Dimension, Fact
from tillhouse.model.staging import (
    clean_columns,
    clean_rows,
    valid_rows,
    whole_valid_rows,
)
from tillhouse.model.transform import transform
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import KeyScan, lookup
from tillhouse.operators.sizes import fits_broadcast
from tillhouse.sources.raw import RawSource
from tillhouse.sources.tables import ROW_ID
from tillhouse.warehouse.dimensions import current_members
from tillhouse.warehouse.facts import (
    resolve_dimension_keys,
    join_parent,
    dimension_lookup_warnings,
    orphan_warnings,
)
from tillhouse.warehouse.store import Warehouse

Period = tuple[datetime.date, datetime.date]


class StarSchema(ABC):
    """Interface for querying facts and dimensions, independent of the underlying data source."""

    spark: SparkSession
    for_views: bool = False

    @abstractmethod
    def has(self, dimension: Dimension) -> bool:
        """Return False for an optional dimension with no source table. Its id is then a degenerate dimension."""

    @abstractmethod
    def facts(self, fact: Fact) -> DataFrame:
        """Return the fact rows. A business key missing from ``members`` represents the Unknown member."""

    @abstractmethod
    def members(self, dimension: Dimension) -> DataFrame:
        """Return the current version of each member, excluding the Unknown member."""

    @abstractmethod
    def cleaned(self, feed: Feed, *columns: str) -> DataFrame:
        """Return the latest load's cleaned source rows, including invalid ones, limited to ``columns`` if given."""

    @abstractmethod
    def _link(
        self, dimension: Dimension, columns: Sequence[str]
    ) -> tuple[str, DataFrame] | None:
        """Return the join key and the dimension rows that provide ``columns``, or None if the facts already have them."""

    @abstractmethod
    def _scan(
        self,
        fact: Fact,
        columns: Sequence[str],
        date_column: str,
        periods: list[Period],
    ) -> tuple[DataFrame, KeyScan]:
        """Return facts with ``date_column`` in all ``periods`` and at least the inputs to ``columns``, and their ``KeyScan``."""

    def select(
        self,
        fact: Fact,
        *columns: str,
        only: Mapping[str, Sequence] | None = None,
        period: Period | None = None,
        date_column: str | None = None,
        unchecked: Sequence[str] = (),
    ) -> DataFrame:
        """Return the requested fact, calendar and dimension columns at the grain of the fact.

        Only dimensions that provide a required column are joined. ``only`` maps columns to their allowed values;
        an empty list applies no filter. ``period`` is an inclusive date range, with its bounds in either order.
        Calendar attributes and ``period`` use ``date_column``, which defaults to the fact's date column.
        Business keys in ``unchecked`` are passed through from ``facts``, for reports that aggregate before joining.
        """
        only = {name: list(values) for name, values in (only or {}).items() if values}
        required_columns = list(dict.fromkeys([*columns, *only]))
        report_date_column = date_column or fact.date_column

        periods = [tuple(sorted(period))] if period else []
        if years := sorted(
            min(max(int(year), datetime.MINYEAR), datetime.MAXYEAR)
            for year in only.get("year", ())
        ):
            # A date range predicate allows file skipping, whereas a filter on the derived year does not.
            periods.append(
                (datetime.date(years[0], 1, 1), datetime.date(years[-1], 12, 31))
            )
        df, key_scan = self._scan(
            fact, [*required_columns, *unchecked], report_date_column, periods
        )
        for dimension, join_key, members in self._joins(fact, required_columns, only):
            df = self._attach(df, dimension, join_key, members, key_scan)
        df = df.withColumns(
            build_calendar_columns(
                report_date_column,
                [name for name in required_columns if name in CALENDAR_ATTRIBUTES],
            )
        )
        for name, values in only.items():
            df = df.filter(F.col(name).isin(values))
        return df.selectExpr(*columns, *unchecked)

    def counted_rows(
        self,
        fact: Fact,
        group_keys: Sequence[str],
        measures: Mapping[Fact, Sequence[str]],
        only: Mapping[str, Sequence],
    ) -> DataFrame:
        """Return the fact's ``measures`` and a row count column named after its table, ready to sum by ``group_keys``.

        A child fact uses its parent's date column.
        """
        df = self.select(
            fact,
            *group_keys,
            *measures[fact],
            only=only,
            date_column=(fact.parent or fact).date_column,
        )
        return df.withColumn(fact.table, F.lit(1))

    def family_rows(
        self,
        child: Fact,
        group_keys: Sequence[str],
        measures: Mapping[Fact, Sequence[str]],
        only: Mapping[str, Sequence],
    ) -> DataFrame:
        """Combine ``counted_rows`` for a child fact and its parent. Group keys and filters must apply to the parent."""
        return union_all(
            self.counted_rows(fact, group_keys, measures, only)
            for fact in (child.parent, child)
        )

    def attributes(self, dimension: Dimension) -> DataFrame:
        """Return every member version a fact can reference, including the Unknown member, with report column names."""
        _, versions = self._link(dimension, dimension.columns)
        aliases = dimension.report_columns.items()
        unknown_exprs = [
            f"{_sql_literal(dimension.unknown_values[column])} AS {name}"
            for name, column in aliases
        ]
        known_members = versions.selectExpr(
            *(f"{column} AS {name}" for name, column in aliases)
        )
        return known_members.union(
            self.spark.range(1, numPartitions=1).selectExpr(*unknown_exprs)
        )

    def _joins(
        self,
        fact: Fact,
        required_columns: Sequence[str],
        filters: Mapping[str, Sequence],
    ) -> list[tuple[Dimension, str, DataFrame]]:
        """Order the joins to minimise shuffle size: filtered broadcast joins, shuffle joins, then other broadcast joins."""
        filtered_broadcast_joins = []
        shuffle_joins = []
        other_broadcast_joins = []
        for dimension in fact.reachable_dimensions:
            selected_columns = {
                name: column
                for name, column in dimension.report_columns.items()
                if name in required_columns
            }
            join_spec = (
                self._link(dimension, list(selected_columns.values()))
                if selected_columns and self.has(dimension)
                else None
            )
            if join_spec:
                join_key, dimension_df = join_spec
                alias_exprs = (
                    f"{column} AS member_{name}"
                    for name, column in selected_columns.items()
                )
                members = dimension_df.selectExpr(
                    join_key, *alias_exprs, "true AS _found"
                )
                has_filter = any(name in filters for name in selected_columns)
                join_group = (
                    shuffle_joins
                    if not fits_broadcast(members)
                    else (
                        filtered_broadcast_joins
                        if has_filter
                        else other_broadcast_joins
                    )
                )
                join_group.append((dimension, join_key, members))
        return filtered_broadcast_joins + shuffle_joins + other_broadcast_joins

    def _attach(
        self,
        df: DataFrame,
        dimension: Dimension,
        join_key: str,
        members: DataFrame,
        key_scan: KeyScan,
    ) -> DataFrame:
        joined = lookup(
            df, members, join_key, ROW_ID, key_scan=key_scan, on_demand=self.for_views
        )
        attribute_columns = {
            name: F.expr(
                f"if(_found, member_{name}, {_sql_literal(dimension.unknown_values[column])})"
            )
            for name, column in dimension.report_columns.items()
            if f"member_{name}" in members.columns
        }
        return joined.withColumns(attribute_columns).drop(*members.columns[1:])


class StoredStarSchema(StarSchema):
    """Star schema backed by a loaded warehouse. Facts reference the member versions that were current at load time.

    ``for_views`` is a performance hint that queries may read only a few selected columns. It does not affect results.
    """

    def __init__(self, warehouse: Warehouse, for_views: bool = False):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.for_views = for_views

    def has(self, dimension: Dimension) -> bool:
        return not dimension.feed.raw.optional or self.warehouse.has(dimension.table)

    def facts(self, fact: Fact) -> DataFrame:
        return self.warehouse.read(fact.table)

    def members(self, dimension: Dimension) -> DataFrame:
        return current_members(self.warehouse, dimension).filter(
            f"{dimension.key} != {UNKNOWN_KEY}"
        )

    def cleaned(self, feed: Feed, *columns: str) -> DataFrame:
        return self.warehouse.read(feed.staging_table).select(list(columns) or "*")

    def _link(
        self, dimension: Dimension, columns: Sequence[str]
    ) -> tuple[str, DataFrame] | None:
        return (
            None
            if columns == [dimension.id_column]
            else (dimension.key, self.warehouse.read(dimension.table))
        )

    def _scan(
        self,
        fact: Fact,
        columns: Sequence[str],
        date_column: str,
        periods: list[Period],
    ) -> tuple[DataFrame, KeyScan]:
        df = _filter_by_periods(self.facts(fact), date_column, periods)
        for period in periods if date_column == fact.date_column else ():
            df = df.filter(
                F.col(MONTH_KEY).between(
                    *(bound.year * 100 + bound.month for bound in period)
                )
            )
        return df, lambda column: df


class SourceStarSchema(StarSchema):
    """Star schema equivalent to a full rebuild, computed on demand from only the raw columns that a report needs.

    ``whole_rows`` is a performance hint that nearly all fact columns will be read. It does not affect results.
    """

    def __init__(self, source: RawSource, whole_rows: bool = False):
        self.spark = source.spark
        self.source = source
        self.whole_rows = whole_rows
        self._transformed: dict[Feed, DataFrame] = {}

    def transformed(self, feed: Feed) -> DataFrame:
        if feed not in self._transformed:
            select_valid_rows = (
                whole_valid_rows
                if self.whole_rows and feed in TRANSACTION_FEEDS
                else valid_rows
            )
            self._transformed[feed] = transform(
                select_valid_rows(self.source.read(feed.raw), feed), feed
            )
        return self._transformed[feed]

    def has(self, dimension: Dimension) -> bool:
        return self.source.offers(dimension.feed.raw)

    def facts(self, fact: Fact) -> DataFrame:
        return (
            self._with_parent(fact, self.facts(fact.parent))
            if fact.parent
            else self.transformed(fact.feed)
        )

    def family_rows(
        self,
        child: Fact,
        group_keys: Sequence[str],
        measures: Mapping[Fact, Sequence[str]],
        only: Mapping[str, Sequence],
    ) -> DataFrame:
        # Aggregate the child rows per parent and join them, to avoid cleaning the parent rows twice.
        parent_id = child.parent.id_column
        parents = self.counted_rows(
            child.parent, [parent_id, *group_keys], measures, only
        )
        sums = [F.sum(name).alias(name) for name in measures[child]]
        child_totals = (
            self.transformed(child.feed)
            .groupBy(parent_id)
            .agg(F.count("*").alias(child.table), *sums)
        )
        return parents.join(child_totals, parent_id, "left")

    def lookup_warnings(self, fact: Fact) -> DataFrame:
        """Return the lookup warnings that loading the fact would log."""
        df = self.transformed(fact.feed)
        key_scan = partial(self._key_scan, fact)
        if fact.parent:
            return orphan_warnings(df, fact, self.facts(fact.parent), key_scan)
        # No surrogate keys have been assigned, but a placeholder is enough to detect a match.
        dimension_keys = {
            dimension: self.members(dimension).selectExpr(
                dimension.id_column, f"1 AS {dimension.key}"
            )
            for dimension in fact.dimensions
            if self.has(dimension)
        }
        return dimension_lookup_warnings(
            resolve_dimension_keys(df, dimension_keys, key_scan), fact
        )

    def members(self, dimension: Dimension) -> DataFrame:
        return self.transformed(dimension.feed).filter(
            f"{dimension.id_column} != '{dimension.unknown_id}'"
        )

    def cleaned(self, feed: Feed, *columns: str) -> DataFrame:
        raw = self.source.read(feed.raw)
        return clean_columns(raw, feed, columns) if columns else clean_rows(raw, feed)

    def _link(
        self, dimension: Dimension, columns: Sequence[str]
    ) -> tuple[str, DataFrame]:
        return dimension.id_column, self.members(dimension)

    def _scan(
        self,
        fact: Fact,
        columns: Sequence[str],
        date_column: str,
        periods: list[Period],
    ) -> tuple[DataFrame, KeyScan]:
        df = self.transformed(fact.feed)
        if fact.parent:
            join_keys = [
                dimension.id_column
                for dimension in fact.parent.dimensions
                if dimension.report_columns.keys() & columns
            ]
            parents = self.facts(fact.parent)
            required_columns = {
                fact.parent.id_column,
                date_column,
                *join_keys,
                *columns,
            }
            df = self._with_parent(
                fact,
                parents.selectExpr(
                    *(name for name in parents.columns if name in required_columns)
                ),
            )
        return _filter_by_periods(df, date_column, periods), partial(
            self._key_scan, fact
        )

    def _with_parent(self, fact: Fact, parents: DataFrame) -> DataFrame:
        return join_parent(
            self.transformed(fact.feed), fact, parents, partial(self._key_scan, fact)
        )

    def _key_scan(self, fact: Fact, column: str) -> DataFrame:
        return self.source.ids(
            (fact if column in fact.feed.raw.kinds else fact.parent).feed.raw, column
        )


def open_star_schema(
    spark: SparkSession, location: str, whole_rows: bool = False
) -> StarSchema:
    """Open the star schema of the warehouse at ``location``, falling back to the raw tables there if none exists."""
    warehouse = Warehouse(spark, location)
    return (
        StoredStarSchema(warehouse)
        if warehouse.exists
        else SourceStarSchema(RawSource(spark, location), whole_rows)
    )


def _filter_by_periods(
    df: DataFrame, date_column: str, periods: Sequence[Period]
) -> DataFrame:
    for period in periods:
        df = df.filter(F.col(date_column).between(*period))
    return df


def _sql_literal(value: object) -> str:
    return "NULL" if value is None else repr(value)
