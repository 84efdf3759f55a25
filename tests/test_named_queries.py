"""Compare each named query with its reference SQL on edge-case and empty input."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from minutegauge.catalog import named_queries, statement_files
from tests.comparing import (
    to_arrow_table,
    assert_same_rows,
    get_query_plan,
    run_statement,
)

QUERIES = named_queries()
CATALOGUE_PATH = Path(__file__).parents[1] / "docs" / "queries.md"

# These columns depend on wall-clock time, so the reference SQL cannot reproduce them.
RUN_DEPENDENT_COLUMNS = {
    "audit_timestamps": ["cleaned_at"],
    "bronze_ingest": ["extracted_ts"],
    "clean_events": ["cleaned_at"],
    "run_log": ["started_at", "duration_seconds"],
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module", params=["awkward_archive", "empty_archive"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def query_runs(request, spark, archive) -> Iterator[dict[str, Future]]:
    """Run selected queries concurrently in separate sessions, yielding (plan, rows) futures."""

    def run_query(name: str) -> tuple[str, pa.Table]:
        result_df = QUERIES[name](spark.newSession(), archive)
        return get_query_plan(result_df), to_arrow_table(result_df)

    tests = [
        test for test in request.session.items if "query_runs" in test.fixturenames
    ]
    selected_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(query_runs, archive, empty_archive, name):
    plan, actual = query_runs[name].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]

    for column in RUN_DEPENDENT_COLUMNS.get(name, []):
        assert actual[column].null_count == 0
        actual = actual.drop_columns(column)
    if archive != empty_archive:
        assert actual.num_rows > 0
    if name in statement_files():
        expected = run_statement(name, archive)
        assert actual.column_names == expected.column_names
        assert actual.schema.types == expected.schema.types
        assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_description_and_columns_match_docs(query_runs, name):
    _, actual = query_runs[name].result()
    description = QUERIES[name].__doc__.splitlines()[0]
    row = f"| `{name}` | {description} | {', '.join(actual.column_names)} |"
    assert row in CATALOGUE_PATH.read_text(encoding="utf-8").splitlines()
