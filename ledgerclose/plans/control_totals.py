"""Reconcile a job's output with its source using control totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ControlTotalError(RuntimeError):
    """Raised when the written totals do not match the source totals."""


def require_equal_totals(
    source_df: DataFrame, written_df: DataFrame, keys: Sequence[str]
) -> None:
    """Raise ``ControlTotalError`` unless all non-key columns have matching sums for each key."""
    measure_columns = [name for name in source_df.columns if name not in keys]
    differences = (
        written_df.unionByName(
            source_df.withColumns({name: -F.col(name) for name in measure_columns})
        )
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in measure_columns))
        .filter(" or ".join(f"{name} != 0" for name in measure_columns))
    )
    if sample_rows := differences.take(3):
        details = "; ".join(str(row.asDict()) for row in sample_rows)
        raise ControlTotalError(
            f"Written totals differ from the source, for example by {details}"
        )
