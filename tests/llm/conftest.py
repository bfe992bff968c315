import pyarrow.parquet
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[dict]:
    return pyarrow.parquet.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
