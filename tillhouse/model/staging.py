"""Staging: clean raw rows, detect duplicate ids and record each row's validation errors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.cleaning import ColumnKind, parse_columns
from tillhouse.functions.spellings import normalize_status
from tillhouse.model.feeds import Feed, Rule, required
from tillhouse.operators.first_wins import (
    can_mark_in_place,
    keep_first_rows,
    mark_first_in_place,
    mark_first_rows,
    mark_listed_rows,
    mark_lone_rows,
    should_avoid_shuffle,
)
from tillhouse.operators.frames import with_pushdown_barrier
from tillhouse.operators.sieve import split_by_possible_duplicates
from tillhouse.sources.tables import EXTRACT_DATE, ROW_ID

PASSES_RULES = "_sound"


def format_rule_errors(rules: Iterable[Rule]) -> Column:
    """Concatenate a row's validation errors, each followed by a semicolon. Empty if no rule fails."""
    error_cases = "".join(
        f", CASE WHEN {rule.broken} THEN '{rule.fault};' END" for rule in rules
    )
    return F.expr(f"concat_ws(' '{error_cases})")


def clean_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Parse and repair all rows, setting ``PASSES_RULES`` on those that pass row-level validation."""
    return _mark_passing_rows(_parse_and_repair(raw, feed, list(feed.raw.kinds)), feed)


def clean_columns(raw: DataFrame, feed: Feed, columns: Sequence[str]) -> DataFrame:
    """Clean only ``columns`` as ``clean_rows`` would, skipping validation to avoid reading the other columns."""
    return _parse_and_repair(raw.select(*columns), feed, columns)


def stage(raw: DataFrame, feed: Feed, apart: Sequence[str] = ()) -> DataFrame:
    """Clean all rows, add ``is_valid`` and list every validation error in ``error_reason``.

    Rows that differ in the ``apart`` columns are validated as separate batches.
    """
    rows = _parse_ids(raw, feed)
    keys = [feed.id_column, *apart]
    if can_mark_in_place(raw, ROW_ID):
        marked = _clean_and_mark_first(rows, feed, keys, _mark_in_place)
    elif should_avoid_shuffle(raw):
        unique, candidates = _split_duplicate_candidates(rows, keys)
        marked = _clean_and_mark_first(unique, feed, keys, mark_lone_rows).unionByName(
            _clean_and_mark_first(candidates, feed, keys, mark_first_rows)
        )
    else:
        marked = _clean_and_mark_first(rows, feed, keys, mark_first_rows)
    return _with_validation_result(marked, feed)


def _clean_and_mark_first(
    rows: DataFrame, feed: Feed, keys: Sequence[str], mark_fn: Callable[..., DataFrame]
) -> DataFrame:
    if feed.faulty_rows_claim_ids:
        return _parse_and_validate(mark_fn(rows, keys, ROW_ID, "_first"), feed)
    return mark_fn(
        _parse_and_validate(rows, feed), keys, ROW_ID, "_first", contends=PASSES_RULES
    )


def _mark_in_place(
    rows: DataFrame, keys: Sequence[str], row_id: str, flag: str, contends: str = "true"
) -> DataFrame:
    """Mark first rows and add a barrier, or codegen would fuse the adjacent steps into a method too long to compile."""
    return with_pushdown_barrier(
        mark_first_in_place(rows, keys, row_id, flag, contends), [flag]
    )


def _split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Apply ``split_by_possible_duplicates``, with a barrier so that later cleaning gets its own generated method."""
    return [
        with_pushdown_barrier(part, keys)
        for part in split_by_possible_duplicates(rows, keys)
    ]


def stage_with_claimed_ids(
    raw: DataFrame, feed: Feed, winning_claims: DataFrame
) -> DataFrame:
    """Like ``stage``, but some ids may belong to rows outside ``raw``.

    ``winning_claims`` holds the rows from ``get_id_claims`` that keep their id.
    """
    return _with_validation_result(
        _parse_and_validate(
            mark_listed_rows(_parse_ids(raw, feed), winning_claims, ROW_ID, "_first"),
            feed,
        ),
        feed,
    )


def _with_validation_result(rows: DataFrame, feed: Feed) -> DataFrame:
    is_duplicate = (
        "NOT _first" if feed.faulty_rows_claim_ids else f"{PASSES_RULES} AND NOT _first"
    )
    duplicate_rule = Rule(
        f"duplicate {feed.id_column}", is_duplicate, (feed.id_column,)
    )
    validated = rows.withColumn(
        "error_reason",
        format_rule_errors([required(feed.id_column), duplicate_rule, *feed.rules]),
    )
    return validated.selectExpr(
        *_staging_columns(feed),
        f"int({PASSES_RULES} AND _first) AS is_valid",
        "error_reason",
    )


def filter_valid(staged: DataFrame) -> DataFrame:
    """Return the valid rows of a staged table, without the validation columns."""
    return staged.filter("is_valid = 1").drop("is_valid", "error_reason")


def get_id_claims(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return each id with its first eligible ``ROW_ID``. Partial aggregation reduces duplicates before the shuffle."""
    eligible = (
        _parse_ids(raw, feed)
        if feed.faulty_rows_claim_ids
        else _passing_rows(raw, feed)
    )
    return eligible.groupBy(feed.id_column).agg(F.min(ROW_ID).alias(ROW_ID))


def valid_rows(raw: DataFrame, feed: Feed, apart: Sequence[str] = ()) -> DataFrame:
    """Return the rows that ``stage`` would mark valid, using one scan and one shuffle.

    Rows that differ in the ``apart`` columns are validated as separate batches.
    """
    return _first_passing_rows(
        _parse_ids(raw, feed), feed, [feed.id_column, *apart]
    ).selectExpr(*_staging_columns(feed))


def _first_passing_rows(rows: DataFrame, feed: Feed, keys: Sequence[str]) -> DataFrame:
    if feed.faulty_rows_claim_ids:
        return _parse_and_validate(keep_first_rows(rows, keys, [ROW_ID]), feed).filter(
            PASSES_RULES
        )
    return keep_first_rows(
        _parse_and_validate(rows, feed).filter(PASSES_RULES), keys, [ROW_ID]
    )


def whole_valid_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Like ``valid_rows``, for jobs that need all columns. Uses a second scan to avoid shuffling full rows."""
    if not should_avoid_shuffle(raw):
        return valid_rows(raw, feed)
    rows = _parse_ids(raw, feed)
    keys = [feed.id_column]
    if can_mark_in_place(raw, ROW_ID):
        return (
            _clean_and_mark_first(rows, feed, keys, _mark_in_place)
            .filter(f"{PASSES_RULES} AND _first")
            .select(_staging_columns(feed))
        )
    unique, candidates = _split_duplicate_candidates(rows, keys)
    return (
        _parse_and_validate(unique, feed)
        .filter(PASSES_RULES)
        .unionByName(_first_passing_rows(candidates, feed, keys))
        .select(_staging_columns(feed))
    )


def _staging_columns(feed: Feed) -> list[str]:
    return [ROW_ID, EXTRACT_DATE, *feed.raw.kinds]


def _parse_ids(raw: DataFrame, feed: Feed) -> DataFrame:
    return _parse_and_repair(
        raw,
        feed,
        [name for name, kind in feed.raw.kinds.items() if kind is ColumnKind.ID],
    )


def _passing_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    return _parse_and_validate(_parse_ids(raw, feed), feed).filter(PASSES_RULES)


def _parse_and_validate(rows: DataFrame, feed: Feed) -> DataFrame:
    """Finish cleaning and validate rows whose ids are already parsed. Filtering on the result does not reparse them.

    Columns checked by the rules are parsed first, then the rest, which a report may never need. Spark
    generates one Java method for each group; a single method would be too long for the JIT compiler.
    """
    rule_columns = list(
        dict.fromkeys(
            [feed.id_column, *(name for rule in feed.rules for name in rule.columns)]
        )
    )
    unparsed = [
        name for name, kind in feed.raw.kinds.items() if kind is not ColumnKind.ID
    ]
    rows = with_pushdown_barrier(
        _parse_and_repair(
            rows, feed, [name for name in unparsed if name in rule_columns]
        ),
        rule_columns,
    )
    return _mark_passing_rows(
        _parse_and_repair(
            rows, feed, [name for name in unparsed if name not in rule_columns]
        ),
        feed,
    )


def _mark_passing_rows(rows: DataFrame, feed: Feed) -> DataFrame:
    any_failed = " OR ".join(
        f"({rule.broken})" for rule in (required(feed.id_column), *feed.rules)
    )
    return rows.selectExpr("*", f"({any_failed}) IS NOT TRUE AS {PASSES_RULES}")


def _parse_and_repair(rows: DataFrame, feed: Feed, columns: Sequence[str]) -> DataFrame:
    if columns:
        rows = parse_columns(rows, {name: feed.raw.kinds[name] for name in columns})
    repairs = {
        name: F.expr(repair) for name, repair in feed.repairs.items() if name in columns
    }
    if feed.coded and feed.coded.is_status and feed.coded.column in columns:
        repairs[feed.coded.column] = normalize_status(
            feed.coded.column, feed.coded.group
        )
    return rows.withColumns(repairs) if repairs else rows
