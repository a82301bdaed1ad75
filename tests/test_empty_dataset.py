"""Check that jobs that write data, iterate or fit models handle empty tables."""

import pytest

from skyledger.catalog import QUERIES
from skyledger.definitions import has_sql_definition
from tests.compare import connect_duckdb
from tests.rows import write_dataset


@pytest.fixture(scope="module")
def empty_dataset(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not has_sql_definition(name)]
)
def test_query_without_sql_definition_returns_no_rows(spark, empty_dataset, name):
    assert QUERIES[name](spark, empty_dataset).collect() == []
