"""Packed postings, for shuffling one entry per corpus word at a few bytes each.

A posting is a document id with associated values. One row per posting would be several times larger than the source
text, so each batch packs all its postings for a bucket into a single row of arrays. Spark groups the rows by bucket,
and the bucket count scales with the corpus so that each bucket fits in a task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from dashledger.llm.hashing import mix_bits
from dashledger.llm.ragged import from_list_array, flag_run_starts, to_list_array

TEXT_BYTES_PER_BATCH = 1 << 21
TEXT_BYTES_PER_BUCKET = 1 << 22
MIN_BUCKETS = 256

PACKED_SCHEMA = "bucket long, id_steps array<long>"


def estimate_bucket_count(documents: DataFrame, length_col: str | None = None) -> int:
    """Estimate the bucket count from the total text size. Pass ``length_col`` (in bytes) to avoid scanning the text."""
    text_bytes = (
        documents.agg(F.sum(length_col or octet_length("text"))).first()[0] or 0
    )
    return max(MIN_BUCKETS, text_bytes // TEXT_BYTES_PER_BUCKET)


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Hash-partition integer keys evenly across the buckets."""
    return (mix_bits(keys) % buckets).astype(np.min_scalar_type(buckets))


def pack_postings(
    buckets: np.ndarray, doc_ids: np.ndarray, **values: np.ndarray
) -> pa.RecordBatch:
    """Pack postings into one row per bucket. Ids are sorted and delta-encoded so that they compress well."""
    order = np.lexsort((doc_ids, buckets))
    buckets, doc_ids = buckets[order], doc_ids[order]
    starts = np.flatnonzero(flag_run_starts(buckets))
    deltas = np.diff(doc_ids, prepend=0)
    deltas[starts] = doc_ids[starts]
    offsets = np.append(starts, len(order))
    lists = {
        name: to_list_array(column[order], offsets) for name, column in values.items()
    }
    return pa.record_batch(
        {
            "bucket": buckets[starts].astype(np.int64),
            "id_steps": to_list_array(deltas, offsets),
            **lists,
        }
    )


def unpack_postings(packed: pa.Table, *value_cols: str) -> tuple[np.ndarray, ...]:
    """Decode packed rows into flat arrays: the document ids, followed by each of ``value_cols``."""
    deltas, offsets = from_list_array(packed["id_steps"])
    prefix_sums = np.cumsum(deltas)
    doc_ids = prefix_sums - np.repeat(
        (prefix_sums - deltas)[offsets[:-1]], np.diff(offsets)
    )
    return doc_ids, *(from_list_array(packed[name])[0] for name in value_cols)


def group_by_document(packed: DataFrame, value_col: str) -> DataFrame:
    """Collect ``value_col`` into one row per ``doc_id``. The postings must already be bucketed by document id."""

    def group_bucket(table: pa.Table) -> pa.Table:
        doc_ids, values = unpack_postings(table, value_col)
        order = np.argsort(doc_ids, kind="stable")
        starts = np.flatnonzero(flag_run_starts(doc_ids[order]))
        lists = to_list_array(values[order], np.append(starts, len(order)))
        return pa.table({"doc_id": doc_ids[order[starts]], value_col: lists})

    schema = (
        f"doc_id long, {value_col} {packed.schema[value_col].dataType.simpleString()}"
    )
    return packed.groupBy("bucket").applyInArrow(group_bucket, schema)
