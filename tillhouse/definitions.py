"""Reference implementations of the jobs in DuckDB SQL over the raw tables.

The ``sql`` directory next to each job has one file per result. These queries favour clarity over performance,
and the tests compare the Spark output against them. A file can reference another by name and use the macros
below; ``build_query`` expands it into a self-contained query.
"""

from __future__ import annotations

import re
from pathlib import Path

_WHITESPACE_PATTERN = r"[\s\p{Z}\x0b\x1c-\x1f\x85]+"
_YEAR_PATTERN = r"(\d\d\d[1-9]|\d\d[1-9]\d|\d[1-9]\d\d|[1-9]\d\d\d)"
_DATE_PATTERN = (
    rf"{_YEAR_PATTERN}\W\d\d?\W\d\d?|\d\d?\W(\d\d?|[A-Za-z]+)\W{_YEAR_PATTERN}"
)
# The six date formats used in the source data.
_DATE_FORMATS = ["%Y-%m-%d", "%d/%m/%Y", "%m-%d-%Y", "%Y/%m/%d", "%d-%b-%Y", "%d-%B-%Y"]

# Macros are expanded in order, so each can only reference those defined after it.
SQL_MACROS = {
    "read_id": "upper(read_text($1))",
    "read_date": f"""CASE WHEN regexp_full_match(read_text($1), '{_DATE_PATTERN}')
        THEN try_strptime(read_text($1), {_DATE_FORMATS})::DATE END""",
    "read_integer": "trunc(read_number($1))::BIGINT",
    "read_number": r"""CASE WHEN regexp_full_match(read_text($1), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(read_text($1) AS DECIMAL(24, 10)) END""",
    "read_flag": """CASE WHEN lower(read_text($1)) IN ('y', 'yes', 'true', '1') THEN 1
        WHEN lower(read_text($1)) IN ('n', 'no', 'false', '0') THEN 0 END""",
    "read_text": f"nullif(regexp_replace($1, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'), '')",
    "is_bad": "coalesce($1 < 0, true)",
    "day_key": "strftime($1, '%Y%m%d')::INTEGER",
    "mean_percent": "to_percent(sum($1), count($1))",
    "to_percent": "(100 * to_rate($1, $2))::DOUBLE",
    "mean_cents": "(0.01 * nearest_integer(100 * sum($1), count($1)))::DOUBLE",
    "sum_cents": "round(sum($1), 2)::DOUBLE",
    "to_rate": "(0.0001 * nearest_integer(10000 * ($1), $2))",
    "nearest_integer": "(sign($1) * ((2 * units(abs($1)) + units($2)) // nullif(2 * units($2), 0)))::DECIMAL(30, 0)",
    "units": "(($1) * 10000000000)::HUGEINT",
}

_NESTED_PATTERN = r"[^()]"
for _ in range(5):
    _NESTED_PATTERN = rf"(?:[^()]|\({_NESTED_PATTERN}*\))"
_ARGUMENT_PATTERN = rf"((?:[^(),]|\({_NESTED_PATTERN}*\))+)"


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the paths of the SQL files in this package and ``extra_dirs``, keyed by query name."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    return {
        path.stem: path
        for directory in search_dirs
        for path in sorted(directory.rglob("*.sql"))
    }


def build_query(name: str, *extra_dirs: Path) -> str:
    """Build a query from the named SQL file, including its dependencies as CTEs and expanding macros."""
    sql_files = find_sql_files(*extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in sql_files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    query = (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
    for macro_name, macro_body in SQL_MACROS.items():
        template = (
            macro_body.replace("\\", r"\\")
            .replace("$1", r"\g<1>")
            .replace("$2", r"\g<2>")
        )
        query = re.sub(
            rf"\b{macro_name}\({_ARGUMENT_PATTERN}(?:, {_ARGUMENT_PATTERN})?\)",
            template,
            query,
        )
    return query
