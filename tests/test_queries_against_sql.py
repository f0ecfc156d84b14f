"""Compare every exact query with its DuckDB reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import userlake
from tests.support import LARGE_INPUT_SETTINGS, assert_same_rows, connect_duckdb
from userlake.duckdb_sql import load_sql
from userlake.registry import QUERIES

QUERIES_WITH_SQL = QUERIES.keys() & {
    path.stem for path in Path(userlake.__file__).parent.glob("*/sql/*.sql")
}

CASES = [
    (dataset, name)
    for dataset, names in {
        "data_dir": QUERIES_WITH_SQL,
        "awkward_dir": QUERIES_WITH_SQL,
        "empty_dir": QUERIES,
    }.items()
    for name in sorted(names)
]

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def check(spark, name, folder):
    actual = QUERIES[name](spark, folder)
    if name not in QUERIES_WITH_SQL:
        assert actual.collect() == []
        return
    expected = connect_duckdb(folder).sql(load_sql(name))
    assert_same_rows(actual, expected)
    assert [dtype for _, dtype in actual.dtypes] == [
        SPARK_TYPES.get(str(t), str(t).lower()) for t in expected.types
    ]


@pytest.fixture(scope="module")
def checks(request, spark, data_dir, awkward_dir, empty_dir):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    large_input_session = spark.newSession()
    for key, value in LARGE_INPUT_SETTINGS.items():
        large_input_session.conf.set(key, value)
    setups = {
        "data_dir": (spark, data_dir),
        "awkward_dir": (large_input_session, awkward_dir),
        "empty_dir": (spark, empty_dir),
    }

    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if item.module is request.module:
            dataset = item.callspec.params["tables"]
            name = item.callspec.params["name"]
            session, folder = setups[dataset]
            futures[dataset, name] = pool.submit(check, session, name, folder)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(checks, tables, name):
    checks[tables, name].result()
