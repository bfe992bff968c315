"""Data quality issue, ETL error and audit logging."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.model.feeds import Feed
from tillhouse.operators.frames import literal_rows, union_all
from tillhouse.sources.tables import ROW_ID
from tillhouse.warehouse.records import SUCCESS
from tillhouse.warehouse.store import Batch, Warehouse

ISSUE_LOG = "data_quality_issue"
ERROR_LOG = "etl_error_log"
AUDIT_LOG = "etl_audit_log"
STAGING_LAYER, LOOKUP_LAYER = "staging", "lookup"

# Checked in order: a rejected row gets the code of the first keyword that its error reason contains.
REJECT_CODES = {
    "missing": "MISSING_REQUIRED_KEY",
    "duplicate": "DUPLICATE_BUSINESS_KEY",
    "date": "INVALID_DATE",
    "invalid": "INVALID_MEASURE",
}
OTHER_REJECT_CODE = "STAGING_REJECT"
LOOKUP_CODE = "LOOKUP_NOT_FOUND"


class AuditEntry(NamedTuple):
    process_name: str
    source_table: str | None
    target_table: str
    rows_extracted: int
    rows_loaded: int
    rows_rejected: int


_AUDIT_SCHEMA = (
    "process_name string, source_table string, target_table string, "
    "rows_extracted bigint, rows_loaded bigint, rows_rejected bigint"
)


def staging_issues(staged: DataFrame, feed: Feed) -> DataFrame:
    """Return one error per rejected row, classified by reject code."""
    cases = " ".join(
        f"WHEN contains(error_reason, '{keyword}') THEN '{code}'"
        for keyword, code in REJECT_CODES.items()
    )
    code_sql = f"CASE {cases} ELSE '{OTHER_REJECT_CODE}' END"
    rejected = staged.filter("is_valid = 0").withColumn(
        "issue_message", F.col("error_reason")
    )
    return _build_issues(
        rejected, feed, feed.raw.name, STAGING_LAYER, code_sql, "ERROR"
    )


def lookup_issues(unmatched: DataFrame, feed: Feed, message: Column) -> DataFrame:
    """Return one warning per ``unmatched`` row. These rows are valid but reference a record that is not loaded."""
    with_message = unmatched.withColumn("issue_message", message)
    return _build_issues(
        with_message,
        feed,
        feed.transform_table,
        LOOKUP_LAYER,
        f"'{LOOKUP_CODE}'",
        "WARNING",
    )


def _build_issues(
    df: DataFrame,
    feed: Feed,
    source_table: str,
    layer: str,
    code_sql: str,
    severity: str,
) -> DataFrame:
    return df.selectExpr(
        f"'{source_table}' AS source_table",
        ROW_ID,
        f"{feed.id_column} AS source_id",
        f"'{layer}' AS layer_name",
        f"{code_sql} AS issue_code",
        "issue_message",
        f"'{severity}' AS severity",
    )


def log_issues(batch: Batch, issues: Iterable[DataFrame]) -> None:
    """Append a batch's issues to the issue log, then copy the written rows to the error log."""
    batch.append_with_identity(
        ISSUE_LOG,
        batch.stamped(union_all(issues), "batch_id", "created_at"),
        "issue_id",
    )
    errors = batch.written(ISSUE_LOG).selectExpr(
        "issue_id AS error_id",
        "batch_id",
        "source_table",
        ROW_ID,
        "source_id",
        "issue_code AS error_type",
        "issue_message AS error_description",
        "created_at AS error_date",
    )
    batch.append(ERROR_LOG, errors)


def log_audit(batch: Batch, entries: Sequence[AuditEntry]) -> None:
    """Append the row counts of a batch's processes to the audit log."""
    audit_rows = (
        literal_rows(batch.spark, entries, _AUDIT_SCHEMA)
        .coalesce(1)
        .withColumn("status", F.lit(SUCCESS))
    )
    batch.append_with_identity(
        AUDIT_LOG, batch.stamped(audit_rows, "batch_id", "created_at"), "audit_id"
    )


def read_audit_log(warehouse: Warehouse) -> DataFrame:
    """Return the audit log, which is empty until the first full load."""
    if warehouse.has(AUDIT_LOG):
        return warehouse.read(AUDIT_LOG)
    return literal_rows(
        warehouse.spark, [], f"{_AUDIT_SCHEMA}, status string, batch_id string"
    )
