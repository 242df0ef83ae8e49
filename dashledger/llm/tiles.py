"""Tiled search over a sharded index, with a bounded amount of data per task."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from dashledger.llm.skew import join_salted
from dashledger.llm.tables import store


def search_in_tiles(
    entries: DataFrame,
    index_payloads: DataFrame,
    query_payloads: DataFrame | None,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_weight: int,
) -> DataFrame:
    """Call ``search(indexed, queries)`` per tile, covering each (query, indexed row) pair in a shard exactly once.

    ``entries`` has one row (``shard``, ``is_query``, ``id``, ``weight``) per record indexed in a shard or query routed
    to it, and is read twice. The payload DataFrames hold the large columns, keyed by ``id``. If ``query_payloads`` is
    None, ``index_payloads`` is used for both sides and joined once. Each side of a shard is split into partitions of
    about ``tile_weight``; a *tile* pairs one partition from each side. This spreads a hot shard over many tiles.
    """
    is_query = col("is_query")
    shard_grids = entries.groupBy("shard").agg(
        ceil(F.sum(when(~is_query, col("weight"))) / tile_weight).alias("index_parts"),
        ceil(F.sum(when(is_query, col("weight"))) / tile_weight).alias("query_parts"),
        count("*").alias("count"),
    )
    shard_grids = store(shard_grids.dropna(), "grids")
    num_own_parts = when(is_query, col("query_parts")).otherwise(col("index_parts"))
    num_other_parts = when(is_query, col("index_parts")).otherwise(col("query_parts"))
    own_part = pmod(xxhash64("id", "shard"), num_own_parts)
    other_part = col("other_part")
    tiled_entries = (
        join_salted(entries, shard_grids, ["shard"], "id", counts=shard_grids)
        .withColumn("other_part", explode(sequence(lit(0), num_other_parts - 1)))
        .select(
            *entries.columns,
            when(is_query, other_part).otherwise(own_part).alias("index_part"),
            when(is_query, own_part).otherwise(other_part).alias("query_part"),
        )
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        indexed = tile.filter(pc.invert(tile["is_query"]))
        queries = tile.filter(tile["is_query"])
        return (
            search(indexed, queries) if len(indexed) and len(queries) else pa.table({})
        )

    if query_payloads is None:
        with_payloads = tiled_entries.join(index_payloads, "id")
    else:
        payloads = index_payloads.withColumn("is_query", lit(False)).union(
            query_payloads.withColumn("is_query", lit(True))
        )
        with_payloads = tiled_entries.join(payloads, ["id", "is_query"])
    return with_payloads.groupBy("shard", "index_part", "query_part").applyInArrow(
        search_tile, schema
    )
