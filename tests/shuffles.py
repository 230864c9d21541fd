"""Helpers for reading shuffle row counts from a query's physical plan."""

from __future__ import annotations

from collections.abc import Iterator


def iter_shuffle_row_counts(plan) -> Iterator[int]:
    """Yield the number of rows written by each shuffle in an executed physical plan."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan" or node_name.endswith("QueryStage"):
        yield from iter_shuffle_row_counts(
            plan.executedPlan() if node_name == "AdaptiveSparkPlan" else plan.plan()
        )
        return
    if node_name == "Exchange":
        yield plan.metrics().apply("shuffleRecordsWritten").value()
    for child_index in range(plan.children().size()):
        yield from iter_shuffle_row_counts(plan.children().apply(child_index))


def collect_shuffle_row_counts(df) -> list[int]:
    """Execute `df` and return the row count of each shuffle, from last to first."""
    assert df.collect()
    return list(iter_shuffle_row_counts(df._jdf.queryExecution().executedPlan()))
