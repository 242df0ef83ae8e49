"""Sharded set similarity search over shingle sets, using prefix filtering and DivideSkip.

Each set is a row of ``id``, ``size``, ``copies`` and the ``shingles`` it shares with other sets, rarest first.
It is indexed in one shard, and routed as a query only to shards with a candidate containing one of its rarest
shingles. Links (matching pairs) are counted and merged within each task, so a task emits each connected component as
a tree rather than as all of its pairs.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    greatest,
    lit,
    min_by,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from dashledger.functions.times import floor_div
from dashledger.llm.components import connected_components
from dashledger.llm.divide_skip import InvertedIndex
from dashledger.llm.ragged import from_list_array
from dashledger.llm.skew import join_salted
from dashledger.llm.tables import store
from dashledger.llm.tiles import search_in_tiles

# Minimum number of sets in a large component, and the number of independent draws used to sample its seed sets.
CROWD_SETS = 256
_PILOT_DRAWS = 16

# Minimum weight of a set, in shingles. This bounds the number of sets in a tile as well as its size in bytes.
_MIN_WEIGHT = 512
_FOUND = "id long, partner long, links long"


def ceil_fraction(fraction: Fraction, size: Column) -> Column:
    """Compute ``ceil(fraction * size)`` in exact integer arithmetic."""
    return -floor_div(-size * fraction.numerator, fraction.denominator)


def min_overlap_ratio(threshold: Fraction) -> Fraction:
    """Return the fraction of its shingles that a set must share to match a set of equal or larger size."""
    return 2 * threshold / (1 + threshold)


def all_links(sets: DataFrame, threshold: Fraction, tile_shingles: int) -> DataFrame:
    """Return rows of ``id``, a ``partner`` in the same connected component, and a partial count of its ``links``."""
    sets = sets.withColumn("crowd", lit(None).cast("long"))
    return _search_index(sets, sets, threshold, tile_shingles, one_way=True)


def connecting_links(
    sets: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Return enough links to reproduce the components of ``all_links``, without comparing all pairs in large ones.

    A few seed sets are sampled wherever many sets are indexed under one shingle. Searching these first identifies
    the large components, which are labelled in the ``crowd`` column. The full search then skips only pairs within the
    same large component, which are already connected.
    """
    prefix_shingles = sets.select(
        "id", explode(_prefix(min_overlap_ratio(threshold))).alias("shingle")
    )
    sample_hash = xxhash64("id", pmod("shingle", lit(_PILOT_DRAWS)))
    seed_candidates = prefix_shingles.groupBy("shingle").agg(
        min_by("id", sample_hash).alias("id"), count("*").alias("count")
    )
    seeds = store(
        seed_candidates.filter(col("count") >= CROWD_SETS).select("id").distinct(),
        "pilots",
    )
    if seeds.isEmpty():
        return all_links(sets, threshold, tile_shingles)
    unlabelled = sets.withColumn("crowd", lit(None).cast("long"))
    seed_links = store(
        _search_index(
            unlabelled.join(seeds, "id"),
            unlabelled,
            threshold,
            tile_shingles,
            one_way=False,
        ),
        "tied",
    )
    labelled = sets.join(
        store(_find_large_components(seed_links), "crowds"), "id", "left"
    )
    return seed_links.union(
        _search_index(labelled, labelled, threshold, tile_shingles, one_way=True)
    )


def _find_large_components(links: DataFrame) -> DataFrame:
    """Return the ``id`` of each set in a large component, with the component's smallest id as ``crowd``."""
    members = connected_components(links, "id", "partner").toDF("id", "crowd")
    large_components = (
        members.groupBy("crowd").count().filter(col("count") + 1 >= CROWD_SETS)
    )
    non_root_members = join_salted(
        members, large_components, ["crowd"], "id", "left_semi", counts=large_components
    )
    return non_root_members.union(
        large_components.select(col("crowd").alias("id"), "crowd")
    )


def _prefix(overlap_ratio: Fraction) -> Column:
    """Return a set's rarest shared shingles, enough to intersect the prefix of any match with the given overlap."""
    length = F.size("shingles") - ceil_fraction(overlap_ratio, col("size")) + 1
    return F.slice("shingles", 1, greatest(length, lit(0)).cast("int"))


def _explode_prefixes(
    sets: DataFrame, prefix: Column, threshold: Fraction
) -> DataFrame:
    """Explode each prefix into one row per ``shingle``, with a size bound for positional filtering.

    ``reach`` is the maximum size of a match that shares no rarer shingle. Such a pair overlaps in at most the rest of
    the list, and threshold ``t`` requires an overlap of ``t / (1 + t)`` times their combined size.
    """
    with_counts = sets.withColumn("n_shared", F.size("shingles").cast("long"))
    exploded = with_counts.select("*", posexplode(prefix).alias("place", "shingle"))
    max_overlap = col("n_shared") - col("place")
    max_combined_size = floor_div(
        max_overlap * (threshold.numerator + threshold.denominator), threshold.numerator
    )
    return exploded.withColumn("reach", max_combined_size - col("size"))


def _search_index(
    index_sets: DataFrame,
    query_sets: DataFrame,
    threshold: Fraction,
    tile_shingles: int,
    one_way: bool,
) -> DataFrame:
    """Index ``index_sets``, giving each large component its own shard, and search it with ``query_sets``.

    ``index_sets`` must be a subset of ``query_sets``, which supplies the shingles for both sides.
    Use ``one_way`` for a self-join: a query is only compared with earlier sets by (size, id), so each pair is seen once.
    """
    size = col("size")
    weight = greatest("size", lit(_MIN_WEIGHT)).alias("weight")
    total_weight = index_sets.agg(F.sum(weight)).first()[0] or 0
    num_shards = max(
        4 * total_weight // tile_shingles,
        4 * index_sets.sparkSession.sparkContext.defaultParallelism,
    )
    index_prefix = _prefix(min_overlap_ratio(threshold))
    shard = when(
        col("crowd").isNull(), pmod(get(index_prefix, 0), lit(num_shards))
    ).otherwise(xxhash64("crowd"))
    indexed = index_sets.filter(F.size(index_prefix) > 0).withColumn("shard", shard)
    shard_lookup = (
        _explode_prefixes(indexed, index_prefix, threshold)
        .groupBy("shingle", "shard", col("crowd").alias("held_crowd"))
        .agg(F.min(size).alias("smallest"), F.max("reach").alias("held_reach"))
    )
    probes = _explode_prefixes(query_sets, _prefix(threshold), threshold).select(
        "id", size, "crowd", weight, "shingle", "reach"
    )
    size_filter = (col("smallest") <= col("reach")) & (size <= col("held_reach"))
    is_same_component = (col("crowd") == col("held_crowd")).eqNullSafe(True)
    queries = join_salted(probes, shard_lookup, ["shingle"], "id").filter(
        size_filter & ~is_same_component
    )
    entries = indexed.select("shard", lit(False).alias("is_query"), "id", weight).union(
        queries.select("shard", lit(True), "id", "weight").distinct()
    )
    payloads = query_sets.select("id", "size", "copies", "shingles")
    search = partial(_search_tile, threshold=threshold, one_way=one_way)
    return search_in_tiles(
        store(entries, "entries"), payloads, None, search, _FOUND, tile_shingles
    )


def _search_tile(
    indexed: pa.Table, queries: pa.Table, threshold: Fraction, one_way: bool
) -> pa.Table:
    indexed = indexed.sort_by([("size", "ascending"), ("id", "ascending")])
    ids, sizes, copies = (indexed[name].to_numpy() for name in ("id", "size", "copies"))
    index = InvertedIndex(*from_list_array(indexed["shingles"]))
    components = np.arange(len(ids))
    link_counts = np.zeros(len(ids), dtype=np.int64)
    shingles, offsets = from_list_array(queries["shingles"])
    query_links = []
    query_metadata = zip(
        *(queries[name].to_pylist() for name in ("id", "size", "copies"))
    )
    for (query_id, size, query_copies), query_shingles in zip(
        query_metadata, np.split(shingles, offsets[1:-1])
    ):
        min_overlap = -(-size * threshold.numerator // threshold.denominator)
        max_size = size * threshold.denominator // threshold.numerator
        start, same_size_start, same_size_stop, max_size_stop = np.searchsorted(
            sizes, [min_overlap, size, size + 1, max_size + 1]
        )
        stop = (
            same_size_start
            + np.searchsorted(ids[same_size_start:same_size_stop], query_id)
            if one_way
            else max_size_stop
        )
        matches, overlaps = index.search(
            np.sort(query_shingles), min_overlap, start, stop
        )
        matches = matches[
            overlaps * threshold.denominator
            >= (size + sizes[matches] - overlaps) * threshold.numerator
        ]
        if len(matches):
            link_counts[matches] += query_copies
            components[np.isin(components, components[matches])] = components[
                matches[0]
            ]
            query_links.append((query_id, ids[matches].min(), copies[matches].sum()))
    roots = ids.copy()
    np.minimum.at(roots, components, ids)
    rows = np.vstack(
        [
            np.column_stack([ids, roots[components], link_counts])[link_counts > 0],
            *query_links,
        ]
    )
    return pa.table({"id": rows[:, 0], "partner": rows[:, 1], "links": rows[:, 2]})
