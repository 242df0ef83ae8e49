"""As-of joins: for each row, find the nearest timestamp before or after its own."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    expr,
    get,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from dashledger.operators.ordering import RANGE_PARTITION_ID, partition_by_range
from dashledger.sources.scratch import materialize

# Up to this many timestamps are inlined in the query plan to avoid a shuffle. Each daily run adds one timestamp.
MAX_INLINE_TIMESTAMPS = 20_000


def with_next_timestamp(
    df: DataFrame,
    time_col: str,
    timestamps: DataFrame,
    output_col: str,
    max_inline: int = MAX_INLINE_TIMESTAMPS,
) -> DataFrame:
    """Add ``output_col``: the earliest value in single-column ``timestamps`` at or after the non-null ``time_col``."""
    lookup_df = timestamps.select(unix_micros(timestamps[0]).alias("mark"))
    joined = _asof_join_forward(df, unix_micros(time_col), lookup_df, max_inline)
    return joined.select(*df.columns, timestamp_micros("next_mark").alias(output_col))


def with_previous_timestamp(
    df: DataFrame,
    time_col: str,
    timestamps: DataFrame,
    output_col: str,
    max_inline: int = MAX_INLINE_TIMESTAMPS,
) -> DataFrame:
    """Add ``output_col``: the latest timestamp strictly before ``time_col``, via a forward join on negated times."""
    lookup_df = timestamps.select((-unix_micros(timestamps[0])).alias("mark"))
    joined = _asof_join_forward(df, 1 - unix_micros(time_col), lookup_df, max_inline)
    return joined.select(
        *df.columns, timestamp_micros(-col("next_mark")).alias(output_col)
    )


def _asof_join_forward(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, max_inline: int
) -> DataFrame:
    lookup_df = lookup_df.dropna().distinct()
    lookup_values = [value for (value,) in lookup_df.take(max_inline + 1)]
    if len(lookup_values) <= max_inline:
        return df.withColumn("next_mark", _binary_search(lookup_values, join_key))
    return _asof_join_by_sort(df, join_key, lookup_df)


def _binary_search(values: list[int], target: Column) -> Column:
    """Binary search for the smallest value greater than or equal to ``target``."""
    sorted_values = expr(
        f"array({', '.join(f'{value}L' for value in sorted(values))})"
    ).cast("array<bigint>")
    strides = lit([1 << bit for bit in range(len(values).bit_length(), -1, -1)])

    def advance_index(index: Column, stride: Column) -> Column:
        return when(
            get(sorted_values, index + stride - 1) < target, index + stride
        ).otherwise(index)

    return get(sorted_values, aggregate(strides, lit(0), advance_index))


def _asof_join_by_sort(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Union and sort both sides. Rows with no match in their partition take the first lookup value of a later one."""
    combined = df.withColumn("position", join_key).unionByName(
        lookup_df.withColumn("position", col("mark")), allowMissingColumns=True
    )
    # Lookup values sort after rows with the same join key; the hash spreads those rows out to avoid skew.
    partitioned = partition_by_range(
        combined, ["position", "mark", xxhash64(*df.columns)]
    )
    desc_window = Window.partitionBy(RANGE_PARTITION_ID).orderBy(
        desc("position"), desc("mark")
    )
    local_match = F.min("mark").over(
        desc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    timeline = materialize(partitioned.withColumn("nearby", local_match), "timeline")
    is_lookup = col("mark").isNotNull()
    partition_mins = [
        value
        for _, value in timeline.filter(is_lookup)
        .groupBy(RANGE_PARTITION_ID)
        .agg(F.min("mark"))
        .collect()
    ]
    next_value = coalesce("nearby", _binary_search(partition_mins, col("position")))
    return timeline.filter(~is_lookup).withColumn("next_mark", next_value)
