"""Test that operators that split a large group across partitions match single-partition results."""

from bisect import bisect_left
from fractions import Fraction
from math import ceil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    desc,
    row_number,
    sort_array,
    timestamp_micros,
    unix_micros,
)

from dashledger.operators.asof import with_next_timestamp, with_previous_timestamp
from dashledger.operators.ordering import (
    RANGE_PARTITION_ID,
    exact_quantiles,
    partition_by_range,
    add_row_number,
)
from dashledger.plans import loads, loads_sql
from tests.support import assert_matches_sql, to_multiset, event, write_tables

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows have a null group key and a third share one value."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 1 THEN id % 7 END AS team",
        "CASE WHEN id % 3 = 0 THEN 5 ELSE xxhash64(id) % 400000 END AS value",
    )


def test_range_partitioning_splits_skewed_group(skewed):
    partition_sizes = (
        partition_by_range(skewed, ["team", "value", "id"])
        .groupBy(RANGE_PARTITION_ID)
        .count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 400


def test_add_row_number_matches_window_function(skewed):
    order_by = [desc("value"), "id"]
    expected = skewed.withColumn(
        "place", row_number().over(Window.partitionBy("team").orderBy(*order_by))
    )
    assert to_multiset(
        add_row_number(skewed, ["team"], order_by, "place")
    ) == to_multiset(expected)


def test_quantiles_are_exact(skewed):
    quantiles = {
        "low": Fraction(1, 1000),
        "median": Fraction(1, 2),
        "high": Fraction(19, 20),
        "top": Fraction(1),
    }
    teams = skewed.groupBy("team").agg(sort_array(collect_list("value"))).collect()
    expected = {
        (team, *(values[ceil(q * len(values)) - 1] for q in quantiles.values())): 1
        for team, values in teams
    }
    assert (
        to_multiset(
            exact_quantiles(
                skewed.groupBy("team", "value").count(), ["team"], "value", quantiles
            )
        )
        == expected
    )


@pytest.mark.parametrize("inline_instants", [0, 1000])
def test_asof_lookup_finds_adjacent_timestamps_with_search_and_sort_strategies(
    spark, skewed, inline_instants
):
    epoch_micros = range(-29_995, 200_000, 1000)
    timestamps_df = spark.range(
        epoch_micros.start, epoch_micros.stop, epoch_micros.step
    ).select(timestamp_micros("id"))
    df = skewed.withColumn("time", timestamp_micros("value"))
    df = with_previous_timestamp(df, "time", timestamps_df, "previous", inline_instants)
    df = with_next_timestamp(
        df, "time", timestamps_df.union(timestamps_df), "next", inline_instants
    )
    actual = df.select("value", unix_micros("previous"), unix_micros("next")).collect()
    assert len(actual) == 3000
    for value, *neighbors in actual:
        index = bisect_left(epoch_micros, value)
        assert neighbors == [None, *epoch_micros, None][index : index + 2]


def test_status_intervals_are_merged_across_partitions(spark, tmp_path):
    def at_minute(minute):
        return f"2025-10-01 {minute // 60:02}:{minute % 60:02}"

    events = [
        *(
            event("trash" if 300 <= n < 700 else "update", "steady", at_minute(n))
            for n in range(1000)
        ),
        *(
            event(
                "trash" if n % 3 else "update",
                "restless",
                at_minute(n // 2 * 2 if n % 5 else n),
            )
            for n in range(600)
        ),
        event("create", "quiet", at_minute(0)),
    ]
    data_dir = write_tables(tmp_path, audit_log=events + events[::7])
    assert_matches_sql(
        loads.status_intervals(spark, data_dir), data_dir, loads_sql.STATUS_INTERVALS
    )
