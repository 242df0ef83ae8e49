"""Salted joins for skewed join keys, using only the DataFrame API."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from dashledger.operators.ordering import join_null_safe

HOT_ROWS = 1 << 14
SALTS = 512


def join_salted(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a null-safe inner or left join of a skewed ``df`` to a ``table`` with few rows per key.

    The ``SALTS`` most frequent keys are treated as hot if they have over ``HOT_ROWS`` rows. Their rows are distributed
    across ``SALTS`` salts by hashing the ``salt_by`` column, and their rows in ``table`` are replicated for each salt.
    No key then sends much more than ``1 / SALTS`` of all rows to one task, with or without adaptive query execution.
    Only the hashes of the hot keys are collected to the driver, and the result does not depend on which keys are hot.

    ``counts`` holds the keys and their ``count`` in ``df``. Without it ``df`` is read twice, so materialize it first.
    """
    key_hash = xxhash64(*(col(key).cast(df.schema[key].dataType) for key in keys))
    counts = df.groupBy(*keys).count() if counts is None else counts
    hot_keys = (
        counts.filter(col("count") > HOT_ROWS).orderBy(desc("count")).limit(SALTS)
    )
    num_salts = when(
        key_hash.isin([row[0] for row in hot_keys.select(key_hash).collect()]), SALTS
    ).otherwise(1)
    salted_df = df.withColumn("salt", pmod(F.hash(salt_by), num_salts))
    replicated_df = table.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return join_null_safe(salted_df, replicated_df, [*keys, "salt"], how).drop("salt")
