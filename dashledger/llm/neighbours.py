"""Approximate maximum inner product search (MIPS) using multiprobe p-stable LSH.

P-stable LSH works on Euclidean distance, so vectors are scaled into the unit ball and mapped onto the unit sphere
with one extra coordinate. There, the nearest neighbour of a normalized query has the largest inner product with it.
"""

import itertools
import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc,
    exists,
    forall,
    lit,
    size,
    sqrt,
    xxhash64,
)

from dashledger.llm.hashing import mix_bits
from dashledger.llm.pstable import HashTables
from dashledger.llm.ragged import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    flag_run_starts,
    to_list_array,
)
from dashledger.llm.tables import store
from dashledger.llm.tiles import search_in_tiles

logger = logging.getLogger(__name__)

_MAX_HASHES = 24
_MAX_PROBES = 128
_MIN_SHARDS_PER_TABLE = 4
_POINTS_PER_BATCH = 256
_PRODUCTS_PER_BATCH = 1 << 23
_ENTRY_SCHEMA = "shard long, is_query boolean, id long, weight int, buckets array<long>"
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class _VectorSpace:
    """The dimension and maximum norm of the vectors."""

    dimension: int
    radius: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        values, offsets = from_list_array(vectors)
        matrix = np.zeros((len(vectors), self.dimension))
        matrix[np.arange(self.dimension) < np.diff(offsets)[:, None]] = values
        return matrix

    def points(
        self, vectors: pa.Array | pa.ChunkedArray, are_queries: bool
    ) -> np.ndarray:
        matrix = self.matrix(vectors)
        matrix /= (
            np.linalg.norm(matrix, axis=1, keepdims=True)
            if are_queries
            else self.radius
        )
        return np.column_stack(
            [matrix, np.sqrt(np.maximum(1 - (matrix**2).sum(axis=1), 0))]
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    tables: int = 8,
    tuning_queries: int = 128,
    tile_values: int = 1 << 21,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query, excluding the query's own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Every vector is indexed in each of the
    ``tables`` hash tables. Bucket sizes and the probe count are tuned to reach ``recall`` on a sample of at most
    ``tuning_queries`` queries, against brute-force ground truth. Candidates from all hash tables are reranked by exact
    inner product in double precision. Queries with fewer than ``k`` candidates fall back to exact search. Each task
    holds about ``tile_values`` components of indexed vectors and the same number of query components.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller id. Vectors that are
    null, empty or zero, or have a null or non-finite component or a null id, are dropped. Shorter vectors are
    zero-padded, rows are deduplicated, and an empty input produces an empty result.
    """
    query_df = store(_filter_valid_vectors(queries).distinct(), "queries")
    indexed_df = store(
        _limit_duplicate_vectors(_filter_valid_vectors(vectors).distinct(), k + 1),
        "vectors",
    )
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    num_vectors, radius, dimension = indexed_df.agg(
        F.count("*"), F.max(norm), F.max(size("vector"))
    ).first()
    space = _VectorSpace(
        max(dimension or 1, query_df.agg(F.max(size("vector"))).first()[0] or 1), radius
    )
    tile_rows = max(tile_values // space.dimension, 1)
    search = partial(
        _search_top_k,
        indexed=indexed_df,
        asked=query_df,
        space=space,
        k=k,
        tile_rows=tile_rows,
    )

    sample_df = query_df.orderBy(xxhash64("id", lit(seed)), "id").limit(tuning_queries)
    ground_truth = (
        search(_build_exact_search_entries(indexed_df, sample_df))
        .join(query_df.toDF("query_id", "query"), "query_id")
        .join(indexed_df.toDF("vec_id", "vector"), "vec_id")
        .toArrow()
    )
    if not len(ground_truth):
        return search(_build_exact_search_entries(indexed_df, query_df))
    pairs = space.points(ground_truth["query"], are_queries=True), space.points(
        ground_truth["vector"], are_queries=False
    )
    hash_tables, num_probes = _tune_lsh(*pairs, recall, tables, seed)
    num_shards = max(_MIN_SHARDS_PER_TABLE, 2 * num_vectors // tile_rows)
    build_entries = partial(
        _build_lsh_entries,
        space=space,
        hashing=hash_tables,
        probes=num_probes,
        shards_per_table=num_shards,
    )
    entries = indexed_df.mapInArrow(
        partial(build_entries, are_queries=False), _ENTRY_SCHEMA
    ).union(
        query_df.mapInArrow(partial(build_entries, are_queries=True), _ENTRY_SCHEMA)
    )
    lsh_results = store(search(store(entries, "entries")), "found")

    fallback_ids = query_df.select("id").join(
        lsh_results.filter(col("rank") == k), col("id") == col("query_id"), "left_anti"
    )
    if not fallback_ids.count():
        return lsh_results
    complete_results = lsh_results.join(
        fallback_ids.toDF("query_id"), "query_id", "left_anti"
    )
    return complete_results.union(
        search(_build_exact_search_entries(indexed_df, fallback_ids))
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = df.filter(is_finite & exists("embedding", lambda value: value != 0))
    return valid_df.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    ).dropna()


def _limit_duplicate_vectors(df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids of each distinct vector.

    Ties go to smaller ids, so the other copies can never be in a result. Tasks prune them early.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        df.withColumn("place", row_number)
        .filter(col("place") <= max_copies)
        .drop("place")
    )


def _tune_lsh(
    queries: np.ndarray, neighbours: np.ndarray, recall: float, tables: int, seed: int
) -> tuple[HashTables, int]:
    """Choose the smallest buckets, then the fewest probes, that reach the target recall on the ground-truth pairs."""
    p90_distance = max(
        np.quantile(np.linalg.norm(queries - neighbours, axis=1), 0.9), 1e-3
    )
    distinct_queries, query_idx = np.unique(queries, axis=0, return_inverse=True)
    for width_exponent in itertools.count():
        for num_hashes in range(_MAX_HASHES, 0, -1):
            hash_tables = HashTables.draw(
                queries.shape[1],
                tables,
                num_hashes,
                2 ** (width_exponent + 1) * p90_distance,
                seed,
            )
            probe_keys = hash_tables.probes(
                distinct_queries, hash_tables.perturbations(_MAX_PROBES), _MAX_PROBES
            )
            is_hit = (
                probe_keys[query_idx] == hash_tables.buckets(neighbours)[..., None]
            ).any(axis=1)
            recalls = np.logical_or.accumulate(is_hit, axis=1).mean(axis=0)
            if recalls[-1] >= min(recall, 1):
                num_probes = int(np.searchsorted(recalls, min(recall, 1))) + 1
                logger.info(
                    "%d hashes and %d probes a table: recall %.3f",
                    num_hashes,
                    num_probes,
                    recalls[num_probes - 1],
                )
                return hash_tables, num_probes


def _build_lsh_entries(
    batches: Iterator[pa.RecordBatch],
    space: _VectorSpace,
    hashing: HashTables,
    probes: int,
    shards_per_table: int,
    are_queries: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per id and shard, with the bucket keys that the vector hashes to or the query probes."""
    perturbations = hashing.perturbations(_MAX_PROBES) if are_queries else None
    for batch in batches:
        for start in range(0, len(batch), _POINTS_PER_BATCH):
            chunk = batch[start : start + _POINTS_PER_BATCH]
            points = space.points(chunk["vector"], are_queries)
            keys = (
                hashing.probes(points, perturbations, probes)
                if are_queries
                else hashing.buckets(points)[..., None]
            )
            shard_offsets = np.arange(keys.shape[1])[:, None] * shards_per_table
            shards = (
                shard_offsets + (mix_bits(keys) % shards_per_table).astype(np.int64)
            ).ravel()
            ids = np.repeat(chunk["id"].to_numpy(), keys[0].size)
            order = np.lexsort((shards, ids))
            starts = np.flatnonzero(flag_run_starts(ids[order], shards[order]))
            yield pa.record_batch(
                {
                    "shard": shards[order[starts]],
                    "is_query": np.full(len(starts), are_queries),
                    "id": ids[order[starts]],
                    "weight": np.ones(len(starts), dtype=np.int32),
                    "buckets": to_list_array(
                        keys.ravel()[order], np.append(starts, len(order))
                    ),
                }
            )


def _build_exact_search_entries(indexed: DataFrame, asked: DataFrame) -> DataFrame:
    """Build entries for a brute-force search that compares each query with every vector, tile by tile."""
    entries = indexed.select("id", lit(False).alias("is_query")).union(
        asked.select("id", lit(True))
    )
    return entries.withColumns(
        {"shard": lit(0), "weight": lit(1), "buckets": array(lit(0))}
    )


def _search_top_k(
    entries: DataFrame,
    indexed: DataFrame,
    asked: DataFrame,
    space: _VectorSpace,
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Find up to ``k`` candidates per query in each tile and merge them into a global top ``k``."""
    candidates = search_in_tiles(
        entries,
        indexed,
        asked,
        partial(_rerank, space=space, k=k),
        _CANDIDATE_SCHEMA,
        tile_rows,
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    merged = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    ranked = merged.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _rerank(
    indexed: pa.Table, queries: pa.Table, space: _VectorSpace, k: int
) -> pa.Table:
    """Score each query against the vectors in its probed buckets and keep the top ``k``."""
    keys = from_list_array(indexed["buckets"])[0]
    order = np.argsort(keys)
    keys = keys[order]
    ids = indexed["id"].to_numpy()[order]
    vectors = space.matrix(indexed["vector"])[order]
    # Over-fetch, since self-matches may rank in the top k and are filtered out below.
    num_candidates = k + np.unique(ids, return_counts=True)[1].max()
    results = []
    chunk_size = max(_PRODUCTS_PER_BATCH // len(ids), 1)
    for start in range(0, len(queries), chunk_size):
        chunk = queries[start : start + chunk_size]
        query_ids, query_vectors = chunk["id"].to_numpy(), space.matrix(chunk["vector"])
        query_idx, vector_idx = _select_candidates(
            keys, vectors, chunk["buckets"], query_vectors, num_candidates, space.radius
        )
        is_not_self = ids[vector_idx] != query_ids[query_idx]
        query_idx, vector_idx = query_idx[is_not_self], vector_idx[is_not_self]
        # Unlike a matrix product, this gives identical vectors identical scores regardless of their position.
        splits = np.array_split(
            np.arange(len(vector_idx)), len(vector_idx) // _POINTS_PER_BATCH + 1
        )
        scores = np.concatenate(
            [
                (query_vectors[query_idx[split]] * vectors[vector_idx[split]]).sum(
                    axis=1
                )
                for split in splits
            ]
        )
        ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        top_k = np.lexsort((ids[vector_idx], -scores, query_idx))[ranks < k]
        columns = {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": ids[vector_idx[top_k]],
            "score": scores[top_k],
        }
        results.append(pa.table(columns))
    return pa.concat_tables(results)


def _select_candidates(
    keys: np.ndarray,
    vectors: np.ndarray,
    probes: pa.ChunkedArray,
    query_vectors: np.ndarray,
    count: int,
    radius: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Select each query's top ``count`` vectors from its probed buckets, plus any within rounding error of the cutoff.

    Returns parallel arrays of query and vector indices, ordered by query. The vectors must be sorted by their bucket
    ``keys``. Each bucket is scored against all the queries that probe it in a single matrix product.
    """
    probe_keys, offsets = from_list_array(probes)
    starts = np.searchsorted(keys, probe_keys)
    lengths = np.searchsorted(keys, probe_keys, side="right") - starts
    query_idx = offsets_to_segment_ids(offsets)
    score_offsets = lengths_to_offsets(lengths)
    scores = np.empty(score_offsets[-1])
    hits = np.flatnonzero(lengths)
    hits = hits[np.argsort(starts[hits])]
    for probe_idx in np.split(hits, np.flatnonzero(flag_run_starts(starts[hits])))[1:]:
        bucket = vectors[starts[probe_idx[0]] :][: lengths[probe_idx[0]]]
        scores[score_offsets[probe_idx, None] + np.arange(len(bucket))] = (
            query_vectors[query_idx[probe_idx]] @ bucket.T
        )
    tolerances = (
        4
        * query_vectors.shape[1]
        * np.finfo(float).eps
        * radius
        * np.linalg.norm(query_vectors, axis=1)
    )
    selected = []
    for (start, stop), tolerance in zip(
        itertools.pairwise(score_offsets[offsets].tolist()), tolerances
    ):
        query_scores = scores[start:stop]
        cutoff = (
            np.partition(query_scores, -count)[-count] - tolerance
            if len(query_scores) > count
            else -np.inf
        )
        selected.append(start + np.flatnonzero(query_scores >= cutoff))
    selected = np.concatenate(selected)
    probe_idx = np.searchsorted(score_offsets, selected, side="right") - 1
    return query_idx[probe_idx], starts[probe_idx] + selected - score_offsets[probe_idx]
