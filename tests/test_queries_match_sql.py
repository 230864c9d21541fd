"""Check that every query with reference SQL matches it on typical, edge-case and empty tables."""

from __future__ import annotations

import importlib
import itertools
import os
import pkgutil
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cabtally import models, plans, streaming
from cabtally.operators import lookups
from cabtally.session import clone_session
from cabtally.workspace import get_shared_folder
from tests.comparing import assert_matches_sql, fetch_sql_rows

QUERIES_WITH_LOOKUPS = {
    "reports.year_locations",
    "saved_counts.merge_count_tables",
    "intake.redelivery_changes",
    "quality.pace_outliers",
    "locations.month_shares",
    "maps.peak_basins",
}


def discover_queries_with_sql() -> list:
    """Return test cases pairing each constant `NAME` in a module `x_sql` with the function `name_query` in `x`."""
    cases = []
    modules = (
        pkgutil.iter_modules(pkg.__path__, f"{pkg.__name__}.")
        for pkg in (models, plans, streaming)
    )
    for module_info in itertools.chain(*modules):
        if module_info.name.endswith("_sql"):
            module = importlib.import_module(module_info.name.removesuffix("_sql"))
            for name, sql in vars(importlib.import_module(module_info.name)).items():
                if query := getattr(module, f"{name.lower()}_query", None):
                    cases.append(
                        pytest.param(
                            query,
                            sql,
                            id=f"{module.__name__.split('.')[-1]}.{name.lower()}",
                        )
                    )
    return cases


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple, Future]]:
    """Yield a comparison future for each selected case, keyed by query, SQL and data directory.

    On small tables, single-threaded query planning dominates the runtime, so several queries run concurrently,
    each in its own session.
    """

    def compare(query, sql: str, data_dir: str) -> None:
        assert_matches_sql(query(clone_session(spark), data_dir), data_dir, sql)

    get_shared_folder(spark)
    selected = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    cases = [
        (case["query"], case["sql"], request.getfixturevalue(case["data_dir"]))
        for case in selected
    ]
    pool = ThreadPoolExecutor(min(os.cpu_count(), 6))
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), discover_queries_with_sql())
def test_query_matches_sql(comparisons, data_dir, query, sql):
    comparisons[query, sql, data_dir].result()


def test_every_reference_query_returns_rows_on_edge_cases(edge_dir):
    assert [
        case.id
        for case in discover_queries_with_sql()
        if not fetch_sql_rows(edge_dir, case.values[1])
    ] == []


@pytest.mark.parametrize(
    ("query", "sql"),
    [case for case in discover_queries_with_sql() if case.id in QUERIES_WITH_LOOKUPS],
)
def test_query_matches_sql_with_broadcast_disabled(
    spark, edge_dir, many_tasks, monkeypatch, query, sql
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    assert_matches_sql(query(spark, edge_dir), edge_dir, sql)
