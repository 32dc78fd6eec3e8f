"""Row caps that are part of a job's output, such as a training-input cap or
a preview."""

from __future__ import annotations

from pyspark.sql import DataFrame


def cap_rows(df: DataFrame, n: int, order: "list[str] | None" = None) -> DataFrame:
    """At most ``n`` rows; with ``order`` the first ``n`` in that order, so the
    cap is repeatable (Spark plans this as a top-n per task, not a full sort)."""
    return (df.orderBy(*order) if order else df).limit(n)
