import pytest

from tests.llm.texts import DOC_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(frame):
    return with_conflicting_columns(frame(DOC_SCHEMA, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(frame):
    return with_conflicting_columns(frame(DOC_SCHEMA, []))


@pytest.fixture
def data_dir(tmp_path):
    """Return a function that writes tables as Parquet to a temporary directory and returns its path."""

    def write_tables(**tables) -> str:
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables
