"""Count the rows shuffled by a query or by each step of an iterative job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from cinefold.operators import graph


def _sum_shuffle_records(plan) -> int:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _sum_shuffle_records(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return _sum_shuffle_records(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_records = sum(
        _sum_shuffle_records(children.apply(i)) for i in range(children.size())
    )
    return child_records + (metric.get().value() if metric.isDefined() else 0)


def count_shuffled_rows(df) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""
    df.collect()
    return _sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def rows_shuffled_per_step() -> Iterator[list[int]]:
    """Yield a list that collects the shuffled row count for each ``graph.snapshot`` call."""
    shuffle_counts = []
    original_snapshot = graph.snapshot

    def count_and_snapshot(df, **metrics):
        shuffle_counts.append(count_shuffled_rows(df))
        return original_snapshot(df, **metrics)

    with patch.object(graph, "snapshot", count_and_snapshot):
        yield shuffle_counts
