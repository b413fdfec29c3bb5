"""Join and union helpers that tolerate skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerclose.sources.folders import materialize

# Rows per salt bucket. Joining two buckets yields a million pairs, which one task handles easily.
SLICE_ROWS = 1000

# This many narrow rows (a few numbers or codes) take tens of megabytes as a hash table.
MAX_BROADCAST_ROWS = 500_000


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null.

    Grouping the result compares the tables like a full outer join of their totals, but needs only
    one shuffle of partial sums and treats null keys as equal.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def join_aggregated(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a table that was just aggregated by the join keys.

    Spark would run this join in the aggregation's stage, where a skewed key cannot be split.
    The rebalance hint forces a stage boundary. Adaptive execution then knows the actual size of
    ``summary``, and either broadcasts it or shuffles both sides and splits the skewed partitions.
    """
    return df.join(summary.hint("rebalance"), list(keys), how)


def broadcast_if_small(
    materialized_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it has at most ``max_rows`` rows."""
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose key occurs in ``right``, treating nulls as equal."""
    right_keys = right.select(F.struct(*keys).alias("_key"))
    return left.join(right_keys, F.struct(*keys) == F.col("_key"), "left_semi")


def spread(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition even a small input across all shuffle partitions, ahead of a fan-out step."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_cols
    )


def find_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return keys with over ``SLICE_ROWS`` rows on either side, with each side's bucket count."""

    def bucket_count(side: str) -> Column:
        return F.greatest(F.ceil(F.count(side) / SLICE_ROWS), F.lit(1)).alias(
            f"{side}_slices"
        )

    return (
        union_tables(
            left.select(*keys, F.lit(True).alias("_left")),
            right.select(*keys, F.lit(True).alias("_right")),
        )
        .dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(bucket_count("_left"), bucket_count("_right"))
        .filter("_left_slices > 1 or _right_slices > 1")
    )


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    skewed_keys: DataFrame | None = None,
) -> DataFrame:
    """Left join with salting, for keys that may be heavily skewed on both sides.

    The cost of such a key is the product of its row counts, which adaptive execution cannot see.
    Both sides of each skewed key are therefore split into salt buckets, and each pair of buckets
    becomes its own join key. Other keys are not split. ``skewed_keys`` may supply a precomputed
    :func:`find_skewed_keys` result, for ``keys`` or for a prefix of them.
    """
    if skewed_keys is None:
        skewed_keys = materialize(find_skewed_keys(left, right, keys))
    skew_key_cols = [key for key in keys if key in skewed_keys.columns]
    has_null_key = F.expr(" or ".join(f"{key} is null" for key in keys))

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        batches = _batch_duplicates(df.filter(~has_null_key), f"{side}_copies")
        return (
            batches.join(skewed_keys, skew_key_cols, "left")
            .fillna(1, ["_left_slices", "_right_slices"])
            .withColumn(
                side, F.pmod(F.xxhash64(*batches.columns), F.col(f"{side}_slices"))
            )
            .withColumn(
                other_side,
                F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_slices") - 1)),
            )
        )

    salted_keys = [*keys, "_left", "_right"]
    joined = (
        spread(add_salt(left, "_left", "_right"), *salted_keys)
        .join(
            add_salt(right, "_right", "_left").drop("_right_slices"),
            salted_keys,
            "left",
        )
        # A key with several right buckets always has matches, even if one of its buckets is empty.
        .filter("_right_copies is not null or _right_slices = 1")
        .withColumn(
            "_copy",
            F.expr("explode(sequence(1, _left_copies * nvl(_right_copies, 1)))"),
        )
        .select(*dict.fromkeys([*left.columns, *right.columns]))
    )
    return union_tables(joined, left.filter(has_null_key))


def _batch_duplicates(df: DataFrame, count_col: str) -> DataFrame:
    """Collapse identical rows into numbered batches of at most ``SLICE_ROWS`` duplicates.

    This lets a hash-based salt separate identical rows. A random salt could too, but it would not
    be deterministic across task retries.
    """
    return (
        df.groupBy(df.columns)
        .agg(F.count("*").alias(count_col))
        .withColumn(
            "_lot", F.expr(f"explode(sequence(0, {count_col} - 1, {SLICE_ROWS}))")
        )
        .withColumn(
            count_col, F.least(F.col(count_col) - F.col("_lot"), F.lit(SLICE_ROWS))
        )
    )
