"""Exact Jaccard similarity self-join of documents on their word shingles, using T-occurrence search.

A set of ``n`` shingles can only match a set that shares at least ``T = ceil(similarity * n)`` of them. Spark prunes
the search space in three steps, none of which introduces false negatives:

1. Documents with fewer than ``T`` shingles that also occur in other documents are filtered out.
2. Identical sets are deduplicated and searched once, represented by the smallest id. So are sets with the same
   *signature*: equal-sized sets that differ only in unshared shingles, such as form letters with serial numbers.
3. Each set is indexed in one shard, keyed by its rarest shared shingle. As a query, it is routed only to shards
   that hold a smaller set containing one of its rarest shingles.

Candidates are selected by id, size and fingerprint, and only their shingles are materialized. Each shard then runs
its queries with DivideSkip; see ``set_search``.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    md5,
    sort_array,
    struct,
    unhex,
    when,
    zeroifnull,
)

from dashledger.llm import postings
from dashledger.llm.components import connected_components
from dashledger.llm.ragged import (
    lengths_to_offsets,
    flag_run_starts,
    sorted_distinct,
    to_list_array,
)
from dashledger.llm.set_search import (
    all_links,
    min_overlap_ratio,
    ceil_fraction,
    connecting_links,
)
from dashledger.llm.skew import join_salted
from dashledger.llm.tables import (
    one_file_per_task,
    deduplicate_by_id,
    store,
    select_texts,
)
from dashledger.llm.text import Words, iter_text_batches


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    tile_shingles: int = 1 << 19,
    count_links: bool = True,
) -> DataFrame:
    """Group documents into connected components, linking pairs whose Jaccard similarity is at least ``similarity``.

    Text is tokenized on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Shingles are compared by 64-bit hash, and the threshold is
    inclusive. Each task holds about ``tile_shingles`` index shingles and the same number of query shingles.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and
    ``n_links`` (the number of other documents it matches directly). Null and blank texts have no shingles and match
    nothing. Rows are deduplicated by id, keeping the text that sorts last. Rows with a null id and other columns are
    ignored, and empty input returns no rows.

    Counting links takes time proportional to the number of near-duplicate pairs with different signatures. Disabling
    ``count_links`` omits ``n_links`` and yields the same components, but handles a large cluster of close duplicates
    in linear time.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "a shingle needs a word, and the similarity must be above 0 and at most 1"
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = deduplicate_by_id(select_texts(documents))
    fingerprints = texts.mapInArrow(
        partial(_fingerprint_sets, shingle_words=shingle_words),
        "doc_id long, text_bytes long, size long, fingerprint binary",
    )
    fingerprints = store(fingerprints, "sets")
    unshared_counts = _count_unshared_shingles(
        texts, shingle_words, postings.estimate_bucket_count(fingerprints, "text_bytes")
    )
    candidates = store(
        _filter_candidates(fingerprints, unshared_counts, threshold), "candidates"
    )
    distinct_sets = store(_group_identical_sets(candidates), "classes")
    candidate_shingles = texts.join(
        distinct_sets.select(col("id").alias("doc_id")), "doc_id", "left_semi"
    ).mapInArrow(
        partial(_list_shingles, shingle_words=shingle_words),
        "id long, shingles array<long>",
    )
    shared_shingles = store(
        _get_shared_shingles(
            distinct_sets, store(candidate_shingles, "searched"), threshold
        ),
        "shared",
    )
    signature_groups = store(_group_by_signature(shared_shingles), "twins")
    find_links = all_links if count_links else connecting_links
    links = store(find_links(signature_groups, threshold, tile_shingles), "found")
    members = fingerprints.select("doc_id", "size", "fingerprint")
    components = _resolve_components(
        shared_shingles, signature_groups, links, threshold
    )
    result = join_salted(members, components, ["fingerprint"], "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def _build_shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    words = Words([text.lower() for text in texts])
    hashes, offsets = words.windows(np.clip(words.counts, 1, shingle_words))
    return [
        sorted_distinct(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])
    ]


def _count_unshared_shingles(
    texts: DataFrame, shingle_words: int, buckets: int
) -> DataFrame:
    """Count the shingles in each document that occur in no other document.

    Shingle hashes are truncated to 32 bits within a bucket. A collision makes a shingle appear shared, which can
    cost an extra search but does not affect the result.
    """

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in iter_text_batches(
            batches, postings.TEXT_BYTES_PER_BATCH
        ):
            shingle_sets = _build_shingle_sets(batch_texts, shingle_words)
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(),
                [len(shingle_set) for shingle_set in shingle_sets],
            )
            shingles, indices, is_shared = _unique_with_duplicate_flags(
                np.concatenate(shingle_sets)
            )
            bucket_ids = postings.assign_buckets(shingles, buckets)
            yield postings.pack_postings(
                bucket_ids,
                doc_ids[indices],
                shingles=shingles.astype(np.int32),
                is_shared=is_shared,
            )

    def count_unshared(table: pa.Table) -> pa.Table:
        doc_ids, shingles, shared_in_batch = postings.unpack_postings(
            table, "shingles", "is_shared"
        )
        _, indices, is_shared = _unique_with_duplicate_flags(shingles)
        unique_ids, counts = np.unique(
            doc_ids[indices[~is_shared & ~shared_in_batch[indices]]], return_counts=True
        )
        return pa.table(
            postings.pack_postings(
                postings.assign_buckets(unique_ids, buckets),
                unique_ids,
                counts=counts.astype(np.int32),
            )
        )

    shingle_postings = texts.mapInArrow(
        emit_postings,
        f"{postings.PACKED_SCHEMA}, shingles array<int>, is_shared array<boolean>",
    )
    partial_counts = shingle_postings.groupBy("bucket").applyInArrow(
        count_unshared, f"{postings.PACKED_SCHEMA}, counts array<int>"
    )
    total = aggregate("counts", lit(0), lambda acc, x: acc + x)
    return postings.group_by_document(partial_counts, "counts").select(
        "doc_id", total.alias("private")
    )


def _unique_with_duplicate_flags(
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct values, the index of one occurrence of each, and a mask of the duplicated ones."""
    order = np.argsort(values)
    starts = np.flatnonzero(flag_run_starts(values[order]))
    return values[order[starts]], order[starts], np.diff(starts, append=len(values)) > 1


def _fingerprint_sets(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's length in bytes and the size and fingerprint of its shingle set."""
    for batch, texts in iter_text_batches(batches):
        shingle_sets = _build_shingle_sets(texts, shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_bytes": [len(text) for text in texts],
                "size": [len(shingle_set) for shingle_set in shingle_sets],
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingle_set.tobytes())
                    for shingle_set in shingle_sets
                ],
            }
        )


def _list_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_batches(batches):
        shingle_sets = _build_shingle_sets(texts, shingle_words)
        shingles = to_list_array(
            np.concatenate(shingle_sets),
            lengths_to_offsets([len(shingle_set) for shingle_set in shingle_sets]),
        )
        yield pa.record_batch({"id": batch["doc_id"], "shingles": shingles})


def _filter_candidates(
    fingerprints: DataFrame, unshared_counts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep documents with enough shared shingles to reach the similarity threshold."""
    size = col("size")
    is_candidate = (size > 0) & (
        size - zeroifnull("private") >= ceil_fraction(threshold, size)
    )
    return (
        fingerprints.join(unshared_counts, "doc_id", "left")
        .filter(is_candidate)
        .select("doc_id", "size", "fingerprint")
    )


def _group_identical_sets(candidates: DataFrame) -> DataFrame:
    """Return one row per distinct set, with its smallest ``doc_id`` as ``id`` and its document count as ``copies``."""
    return candidates.groupBy("fingerprint", "size").agg(
        F.min("doc_id").alias("id"), count("*").alias("copies")
    )


def _get_shared_shingles(
    distinct_sets: DataFrame, candidate_shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add each distinct set's shared ``shingles``, rarest first, or null if there are too few to reach the threshold.

    Sets with the same size and shared shingles get the same ``signature``. A set that cannot reach the threshold
    uses its fingerprint as its signature.
    """
    exploded = candidate_shingles.select("id", explode("shingles").alias("shingle"))
    with one_file_per_task(candidate_shingles.sparkSession):
        frequencies = store(
            exploded.groupBy("shingle").count().filter(col("count") > 1), "frequencies"
        )
    rarest_first = sort_array(collect_list(struct("count", "shingle")))[
        "shingle"
    ].alias("shingles")
    ranked = (
        join_salted(exploded, frequencies, ["shingle"], "id", counts=frequencies)
        .groupBy("id")
        .agg(rarest_first)
    )
    is_candidate = array_size("shingles") >= ceil_fraction(threshold, col("size"))
    signature = unhex(md5(struct("size", "shingles").cast("string")))
    joined = distinct_sets.join(ranked, "id", "left")
    return joined.withColumns(
        {
            "signature": when(is_candidate, signature).otherwise(col("fingerprint")),
            "shingles": when(is_candidate, col("shingles")),
        }
    )


def _group_by_signature(shared_shingles: DataFrame) -> DataFrame:
    """Deduplicate candidate sets by signature, keeping the smallest ``id`` and summing ``copies``."""
    candidates = shared_shingles.filter(col("signature") != col("fingerprint"))
    counts = candidates.groupBy("signature").agg(
        F.min("id").alias("id"), F.sum("copies").alias("copies")
    )
    return counts.join(candidates.select("id", "size", "shingles"), "id")


def _resolve_components(
    shared_shingles: DataFrame,
    signature_groups: DataFrame,
    links: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Compute ``component_id`` and ``n_links`` for each fingerprint.

    Sets with the same signature have the same matches outside their group, but do not necessarily match each other.
    """
    groups = (
        signature_groups.withColumn(
            "are_linked",
            F.size("shingles")
            >= ceil_fraction(min_overlap_ratio(threshold), col("size")),
        )
        .select(
            "signature",
            "are_linked",
            col("id").alias("node"),
            col("copies").alias("twins"),
        )
        .join(
            links.groupBy(col("id").alias("node")).agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(connected_components(links, "id", "partner"), "node", "left")
    )
    component_id = when(
        col("are_linked") | (col("links") > 0), coalesce("root", "node")
    ).otherwise(col("id"))
    clique_size = when(col("are_linked"), col("twins")).otherwise(col("copies"))
    return join_salted(shared_shingles, groups, ["signature"], "id", "left").select(
        "fingerprint",
        component_id.alias("component_id"),
        (coalesce("links", lit(0)) + clique_size - 1).alias("n_links"),
    )
