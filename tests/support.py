"""Helpers to build small source datasets and compare results with their reference SQL definitions."""

import datetime
import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet

from tillhouse import definitions
from tillhouse.sources.tables import RAW_TABLES

FIRST_EXTRACT_DATE = datetime.date(2025, 1, 6)
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def build_raw_arrow_table(table, rows):
    """Build an Arrow table from dicts. By default, row IDs start at 1 and the extract date is FIRST_EXTRACT_DATE."""
    schema = pyarrow.schema(
        [
            ("source_row_id", pyarrow.int64()),
            ("extract_date", pyarrow.date32()),
            *((name, pyarrow.string()) for name in table.kinds),
        ]
    )
    rows_with_defaults = [
        {"source_row_id": row_id, "extract_date": FIRST_EXTRACT_DATE} | row
        for row_id, row in enumerate(rows, 1)
    ]
    assert all(set(row) <= set(schema.names) for row in rows_with_defaults)
    return pyarrow.Table.from_pylist(rows_with_defaults, schema)


def write_source(source_dir: Path, **rows_by_table) -> str:
    """Write the rows as Parquet source tables and return the directory. Omitted required tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table in RAW_TABLES:
        if table.name in rows_by_table or not table.optional:
            arrow_table = build_raw_arrow_table(
                table, rows_by_table.pop(table.name, [])
            )
            pyarrow.parquet.write_table(
                arrow_table, source_dir / f"{table.name}.parquet"
            )
    assert not rows_by_table
    return str(source_dir)


def run_sql(source_dir: str, query: str):
    """Run a DuckDB query over the tables in ``source_dir`` and return its column types and rows."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            if path.stem in query:
                connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(query)
        types = [
            _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
            for duckdb_type in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def get_reference_rows(source_dir: str, query_name: str) -> list[dict]:
    dtypes, rows = run_sql(source_dir, definitions.build_query(query_name))
    return [dict(zip(dict(dtypes), row)) for row in rows]


def assert_matches_reference(
    result_df,
    source_dir: str,
    query_name: str,
    *extra_dirs: Path,
    ordered: bool = False,
) -> None:
    dtypes, expected = run_sql(
        source_dir, definitions.build_query(query_name, *extra_dirs)
    )
    assert result_df.dtypes == dtypes
    assert_same_rows(result_df.collect(), expected, ordered)


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that the rows are equal, comparing floats with a small relative tolerance."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not ordered:
        actual.sort(key=_row_sort_key)
        expected.sort(key=_row_sort_key)
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(_values_match, *pair))
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def _row_sort_key(row):
    return [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def measure_shuffle_write(spark, action) -> tuple[int, int]:
    """Call ``action`` and return the number of shuffle records and bytes written."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.shuffleWriteBytes() for stage in stages
    )


@contextmanager
def settings(spark, values: dict):
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


# Disable auto-broadcast joins and partition coalescing so small tables exercise the large-table code paths.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
