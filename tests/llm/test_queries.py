import pyarrow.parquet
import pytest

from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, run_sql
from tillhouse import definitions
from tillhouse.llm import queries

QUERIES_BY_SQL_NAME = {
    "source_targets": queries.source_mix,
    "exact_duplicates": queries.exact_dedup,
    "near_duplicates": queries.jaccard_join,
    "unrepeated_words": queries.substring_dedup,
}


@pytest.fixture(scope="module")
def odd_corpus_dir(corpus, tmp_path_factory) -> str:
    """Write the sample corpus plus each edge-case text twice: with a null source and with one too small for its weight."""
    first_id = max(row["doc_id"] for row in corpus) + 1
    output_dir = tmp_path_factory.mktemp("corpus")
    edge_cases = [
        (text, source)
        for text in EDGE_CASE_TEXTS
        for source in (None, f"only {len(text or '')}")
    ]
    rows = corpus + [
        dict(doc_id=first_id + i, text=text, source=source)
        for i, (text, source) in enumerate(edge_cases)
    ]
    pyarrow.parquet.write_table(
        pyarrow.Table.from_pylist(rows), output_dir / "documents.parquet"
    )
    return str(output_dir)


@pytest.mark.parametrize("name", QUERIES_BY_SQL_NAME)
def test_leading_columns_match_sql_definition(spark, odd_corpus_dir, name):
    expected_dtypes, expected_rows = run_sql(
        odd_corpus_dir, definitions.build_query(name)
    )
    result_df = QUERIES_BY_SQL_NAME[name](spark, odd_corpus_dir)
    assert result_df.dtypes[: len(expected_dtypes)] == expected_dtypes
    assert_same_rows(result_df.select(*dict(expected_dtypes)).collect(), expected_rows)
