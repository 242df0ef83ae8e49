"""Order-dependent operations on groups too large for a single task.

A window function sends each group to one task, and there are only a few tiers. These operators instead split
the sorted rows into evenly sized range partitions, process each independently, and combine the results using
one summary row per partition.
"""

import operator
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from dashledger.functions.times import floor_div
from dashledger.sources.scratch import materialize

RANGE_PARTITION_ID = "slice"

_VALUES_PER_BAND = 1 << 16


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality.

    Spark can split a skewed key only if both sides are shuffled for the join itself. A plain join to an
    aggregate reuses that aggregate's partitioning; this one does not, so it is also useful for non-null keys.
    """
    aliases = {key: f"other_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()),
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def sum_preceding(value: Column | str, keys: Sequence[str], order_by: str) -> Column:
    """Return a running sum per group, excluding the current row. Use it on aggregated data, not raw rows."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(preceding_window), lit(0))


def partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Repartition into evenly sized ranges and add the partition id as ``slice``.

    Range boundaries are sampled and vary between executions, so materialize the result before reading the
    partition ids more than once.
    """
    return df.repartitionByRange(*order_by).withColumn(
        RANGE_PARTITION_ID, spark_partition_id()
    )


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 64-bit ``row_number`` for groups of any size. ``order_by`` should have no ties."""
    sorted_df = partition_by_range(df, [*keys, *order_by]).sortWithinPartitions(
        *keys, *order_by
    )
    indexed = materialize(
        sorted_df.withColumn("position", monotonically_increasing_id()), "sorted"
    )
    partition_stats = indexed.groupBy(*keys, RANGE_PARTITION_ID).agg(
        F.min("position").alias("start"), count("*").alias("size")
    )
    offsets = partition_stats.select(
        *keys,
        RANGE_PARTITION_ID,
        (sum_preceding("size", keys, RANGE_PARTITION_ID) + 1 - col("start")).alias(
            "shift"
        ),
    )
    joined = join_null_safe(indexed, offsets, [*keys, RANGE_PARTITION_ID])
    return joined.select(
        *df.columns, (col("position") + col("shift")).alias(output_col)
    )


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return one column per named quantile q, holding each group's integer value at rank ceil(q * n).

    ``histogram`` has one row per group and value, with its ``count``. Values are first counted in wide
    bands; only the few bands that contain a target rank are then searched value by value.
    """
    banded = histogram.withColumn("band", floor_div(col(value_col), _VALUES_PER_BAND))
    band_counts = banded.groupBy(*keys, "band").agg(F.sum("count").alias("size"))
    total = F.sum("size").over(Window.partitionBy(*keys))
    ranks_in_band = {
        name: -floor_div(-total * q.numerator, q.denominator)
        - sum_preceding("size", keys, "band")
        for name, q in quantiles.items()
    }
    contains_quantile = reduce(
        operator.or_, (col(name).between(1, col("size")) for name in quantiles)
    )
    target_bands = band_counts.withColumns(ranks_in_band).filter(contains_quantile)
    candidates = join_null_safe(banded, target_bands, [*keys, "band"]).withColumn(
        "below", sum_preceding("count", [*keys, "band"], value_col)
    )

    def get_quantile_value(name: str) -> Column:
        return F.min(
            when((col(name) - col("below")).between(1, col("count")), col(value_col))
        ).alias(name)

    return candidates.groupBy(*keys).agg(*map(get_quantile_value, quantiles))
