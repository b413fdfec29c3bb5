"""Running aggregates over groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerclose.sources.folders import materialize


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    aggregate: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add a running aggregate per group for each named value, including the current row.

    A plain window would sort each group in one task. Instead, the rows are range-partitioned into
    blocks of similar size, however skewed the groups are. Each block is seeded with one carry-over
    row that aggregates the preceding blocks, and is then accumulated independently.

    ``aggregate`` must give the same result when applied to partial aggregates, as ``sum``, ``min``
    and ``max`` do. ``order_by`` should leave no ties within a group.
    """
    # Range boundaries come from a sample, so materialize the blocks before they are read twice.
    blocks = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", F.spark_partition_id()
        )
    ).withColumns(dict(values))

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = (
        blocks.groupBy(*keys, "_block")
        .agg(*(aggregate(name).alias(name) for name in values))
        .select(
            *keys,
            "_block",
            F.count("*").over(preceding_window).alias("_blocks_carried"),
            *(aggregate(name).over(preceding_window).alias(name) for name in values),
        )
        .filter("_blocks_carried > 0")
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(F.asc_nulls_last("_blocks_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        blocks.unionByName(carry_over, allowMissingColumns=True)
        .withColumns({name: aggregate(name).over(running_window) for name in values})
        .filter("_blocks_carried is null")
        .drop("_block", "_blocks_carried")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` below ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000) each task keeps only
    its local top rows before the shuffle, so the size of a group does not matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
