"""Cross-document substring deduplication using Rabin-Karp hashes of word windows."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dashledger.llm import postings
from dashledger.llm.ragged import (
    from_list_array,
    offsets_to_segment_ids,
    flag_run_starts,
)
from dashledger.llm.tables import store, select_texts
from dashledger.llm.text import SPACE, Words, iter_text_batches

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"
_INTERVALS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched on the original input
    and treated as equal if their 64-bit hashes match. The first document with a passage keeps all its occurrences.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the merged ``removed`` intervals as 0-based,
    end-exclusive word positions, and the remaining ``text`` with its formatting preserved. Null text is treated as
    empty, and text shorter than a window is unchanged. Rows that share an id count as one document and are not
    deduplicated against each other. Rows with a null id and extra columns are ignored, and an empty input produces an
    empty result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_texts(documents)
    buckets = postings.estimate_bucket_count(texts)
    # A posting's bucket depends on its batch, so sort to ensure that a retried task builds the same batches.
    window_postings = texts.sortWithinPartitions("doc_id").mapInArrow(
        partial(_build_window_postings, window=window, buckets=buckets),
        f"{postings.PACKED_SCHEMA}, hashes array<long>, is_repeat array<boolean>",
    )
    duplicates = window_postings.groupBy("bucket").applyInArrow(
        lambda packed: _find_duplicate_windows(packed, buckets),
        f"{postings.PACKED_SCHEMA}, hashes array<long>",
    )
    texts_with_hashes = texts.join(
        store(postings.group_by_document(duplicates, "hashes"), "repeats"),
        "doc_id",
        "left",
    )
    return texts_with_hashes.mapInArrow(
        partial(_remove_duplicate_spans, window=window), _RESULT_SCHEMA
    )


def _build_window_postings(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield packed postings for the distinct windows of each document.

    Within a batch, only the first document containing a window is bucketed by the window's hash. The rest are known
    duplicates and are bucketed by document id, so even a passage repeated throughout the corpus causes no skew.
    """
    for batch, texts in iter_text_batches(batches, postings.TEXT_BYTES_PER_BATCH):
        hashes, offsets = Words(texts).windows(window)
        doc_ids = batch["doc_id"].to_numpy()[offsets_to_segment_ids(offsets)]
        order = np.lexsort((doc_ids, hashes))
        order = order[flag_run_starts(hashes[order], doc_ids[order])]
        hashes, doc_ids = hashes[order], doc_ids[order]
        is_repeat = ~flag_run_starts(hashes)
        bucket_ids = postings.assign_buckets(
            np.where(is_repeat, doc_ids, hashes), buckets
        )
        yield postings.pack_postings(
            bucket_ids, doc_ids, hashes=hashes, is_repeat=is_repeat
        )


def _find_duplicate_windows(packed: pa.Table, buckets: int) -> pa.Table:
    """Find the postings in a bucket whose window occurs in an earlier document, and rebucket them by document id."""
    doc_ids, hashes, is_repeat = postings.unpack_postings(packed, "hashes", "is_repeat")
    order = np.lexsort((doc_ids, hashes))
    hashes, doc_ids = hashes[order], doc_ids[order]
    is_first = flag_run_starts(hashes)
    is_duplicate = is_repeat[order] | (
        doc_ids > doc_ids[is_first][np.cumsum(is_first) - 1]
    )
    doc_ids = doc_ids[is_duplicate]
    return pa.table(
        postings.pack_postings(
            postings.assign_buckets(doc_ids, buckets),
            doc_ids,
            hashes=hashes[is_duplicate],
        )
    )


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_batches(batches):
        words = Words(texts)
        hashes, offsets = words.windows(window)
        duplicates, duplicate_offsets = from_list_array(batch["hashes"])
        removed = [
            (
                _merge_windows(
                    np.flatnonzero(np.isin(doc_hashes, doc_duplicates)), window
                )
                if len(doc_duplicates)
                else []
            )
            for doc_hashes, doc_duplicates in zip(
                np.split(hashes, offsets[1:-1]),
                np.split(duplicates, duplicate_offsets[1:-1]),
            )
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": [
                    sum(end - start for start, end in intervals)
                    for intervals in removed
                ],
                "removed": pa.array(removed, _INTERVALS_TYPE),
                "text": [
                    _remove_intervals(text, intervals).decode(errors="replace")
                    for text, intervals in zip(texts, removed)
                ],
            }
        )


def _merge_windows(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into word intervals. ``starts`` must be in ascending order."""
    is_interval_start = np.diff(starts, prepend=-np.inf) > window
    is_interval_end = np.diff(starts, append=np.inf) > window
    return list(
        zip(
            starts[is_interval_start].tolist(),
            (starts[is_interval_end] + window).tolist(),
        )
    )


def _remove_intervals(text: bytes, intervals: list[tuple[int, int]]) -> bytes:
    """Remove the given word intervals and their trailing whitespace from the text."""
    if not intervals:
        return text
    byte_values = np.frombuffer(text, dtype=np.uint8)
    in_word = (byte_values != SPACE) & (
        (byte_values < ord("\t")) | (byte_values > ord("\r"))
    )
    word_starts = np.append(
        np.flatnonzero(in_word & flag_run_starts(in_word)), len(text)
    )
    bounds = [0, *word_starts[np.ravel(intervals)], len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
