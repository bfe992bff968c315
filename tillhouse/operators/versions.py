"""SCD Type 2 history: turn incoming dimension records into versions with effective dates and a current flag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import date_key

START = "effective_start_date_key"
END = "effective_end_date_key"
IS_CURRENT = "is_current"
VERSION_COLUMNS = (START, END, IS_CURRENT)


def compute_scd2_changes(
    timeline: DataFrame,
    business_keys: Sequence[str],
    surrogate_key: str,
    tracked_cols: Sequence[str],
    extract_col: str,
    load_order: Column,
) -> DataFrame:
    """Return the new versions created by changes to ``tracked_cols``, and the stored versions that they expire.

    For each business key, ``timeline`` holds the stored current version, if any, and at most one incoming record
    per ``START``, with a null ``surrogate_key``. A business key therefore has no more rows than there are extracts.

    ``extract_col`` identifies a row's source extract, and ``load_order`` is that extract's position in the load
    sequence, or null. An incoming record is ignored as a replay if its extract precedes the stored version's in that
    sequence, or if it has the same extract and an earlier date. The same extract and date corrects the version and
    keeps its surrogate key. Any other change, even a backdated one, creates a version with a null surrogate key that
    starts at least one day after the previous version's start, so that the effective periods stay in order.
    """
    window = Window.partitionBy(*business_keys).orderBy("_order")
    attributes = F.struct(*tracked_cols)
    start = F.col(START)
    extract = F.col(extract_col)

    def get_stored_value(column: Column) -> Column:
        return F.first(F.when(F.isnotnull(surrogate_key), column)).over(window)

    is_replay = (load_order < get_stored_value(load_order)) | (
        extract == get_stored_value(extract)
    ) & (start < get_stored_value(start))
    ordered = timeline.withColumn(
        "_order", F.expr(f"if({surrogate_key} IS NULL, {START}, -1)")
    )
    without_replays = ordered.withColumn("_replay", is_replay).filter(
        "_replay IS NOT TRUE"
    )
    changes = without_replays.withColumn(
        "_same", attributes.eqNullSafe(F.lag(attributes).over(window))
    ).filter("NOT _same")

    version_id = F.struct(start, extract)
    versions = (
        changes.withColumns(
            {
                surrogate_key: F.coalesce(
                    surrogate_key,
                    F.when(
                        F.lag(version_id).over(window) == version_id,
                        F.lag(surrogate_key).over(window),
                    ),
                ),
                "_corrected": F.lead(version_id).over(window) == version_id,
            }
        )
        .filter("_corrected IS NOT TRUE")
        .withColumn("_place", F.row_number().over(window))
    )

    start_date = F.expr(
        f"make_date({START} DIV 10000, {START} DIV 100 % 100, {START} % 100)"
    )
    with_start_dates = versions.withColumn(
        "_day",
        F.date_add(F.max(F.date_sub(start_date, "_place")).over(window), "_place"),
    )
    with_end_dates = with_start_dates.withColumns(
        {START: date_key("_day"), END: F.lead(date_key("_day")).over(window)}
    )
    return with_end_dates.filter(f"_order >= 0 OR {END} IS NOT NULL").selectExpr(
        *timeline.columns, END
    )
