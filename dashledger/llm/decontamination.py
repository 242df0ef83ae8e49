"""Detect benchmark passages in training documents with spaced-seed hashing, allowing for word substitutions.

A *mask* such as ``11001010011`` hashes the words at its 1 positions and ignores the rest. Matching *seeds* in a
document and a benchmark item give a candidate alignment, which is then verified word by word.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from dashledger.llm.hashing import HASH_BASE
from dashledger.llm.ragged import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    reduce_segments,
    to_list_array,
)
from dashledger.llm.skew import join_salted
from dashledger.llm.tables import store, select_texts
from dashledger.llm.text import Tokens, iter_text_batches

# For any two substitutions in a 13-word window, at least one placement of one of these masks avoids both.
SEED_MASKS = ("111111", "11001010011")

_BLOOM_INDEX_BITS = 21
_SEEDED_SCHEMA = (
    "id long, words array<long>, seeds array<struct<seed: long, place: long>>"
)


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_substitutions: int = 2,
    min_item_words: int = 8,
    masks: Sequence[str] = SEED_MASKS,
) -> DataFrame:
    """Find document-item pairs that share ``window`` consecutive words with at most ``max_substitutions`` mismatches.

    Words are runs of letters and digits; case, punctuation and whitespace are ignored. Masks that could miss such an
    overlap raise ``ValueError``. Items shorter than the window must match exactly and in full, and items with fewer
    than ``min_item_words`` words are too common to indicate contamination. ``benchmark`` has ``item_id`` and ``text``.

    Returns ``doc_id``, ``item_id`` and the ``matched_words`` of their best alignment. Items are deduplicated by text,
    keeping the smallest id, which may be null. Null and empty texts never match, and duplicate rows count once.
    Documents with a null id and extra columns are ignored. If either input is empty, the result is empty.
    """
    _validate_lossless_masks(masks, window, max_substitutions)
    _validate_lossless_masks(masks, min_item_words, 0)
    items = benchmark.groupBy(col("text").cast("string").alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    items = store(items.withColumn("id", xxhash64("text")), "items")
    item_seeds = store(
        items.mapInArrow(
            partial(_extract_seeds, masks=masks, known=None), _SEEDED_SCHEMA
        ),
        "tests",
    )
    bloom = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )
    texts = select_texts(documents).withColumnRenamed("doc_id", "id")
    doc_seeds = store(
        texts.mapInArrow(
            partial(_extract_seeds, masks=masks, known=bloom), _SEEDED_SCHEMA
        ),
        "suspects",
    )

    verify = partial(
        _verify_alignments,
        window=window,
        max_substitutions=max_substitutions,
        min_item_words=min_item_words,
    )
    aligned = _align_candidates(doc_seeds, item_seeds, items.select("id", "item_id"))
    verified = aligned.mapInArrow(
        verify,
        aligned.select("doc_id", "item_id").schema.toDDL() + ", matched_words long",
    )
    return verified.groupBy("doc_id", "item_id").agg(
        F.max("matched_words").alias("matched_words")
    )


def flag_contaminated(documents: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, and the best ``item_id`` and ``matched_words`` per input row.

    Ties are broken by the smallest item id. Clean documents have a null ``item_id`` and zero ``matched_words``.
    """
    summaries = overlaps.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        min_by("item_id", struct(-col("matched_words"), "item_id")).alias("item_id"),
        F.max("matched_words").alias("matched_words"),
    )
    joined = (
        documents.select("doc_id")
        .join(summaries, "doc_id", "left")
        .fillna(0, ["n_items", "matched_words"])
    )
    return joined.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "matched_words",
    )


def _validate_lossless_masks(
    masks: Sequence[str], window: int, substitutions: int
) -> None:
    placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in masks
        for start in range(window - len(mask) + 1)
    ]
    for mismatch_positions in combinations(range(window), substitutions):
        if not any(
            placement.isdisjoint(mismatch_positions) for placement in placements
        ):
            raise ValueError(
                f"the masks miss {window} words with substitutions at {list(mismatch_positions)}"
            )


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a fixed-size (16 MiB) Bloom filter of the benchmark seeds. Each seed sets two bits in one 64-bit block."""
    seeds = item_seeds.select(explode("seeds.seed").alias("seed"))
    bits = expr(
        "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63))"
    )
    block_index = shiftrightunsigned("seed", 64 - _BLOOM_INDEX_BITS).alias("slot")
    blocks = seeds.groupBy(block_index).agg(bit_or(bits).alias("bits")).toArrow()
    bloom = np.zeros(1 << _BLOOM_INDEX_BITS, dtype=np.uint64)
    bloom[blocks["slot"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)
    return bloom


def _might_contain(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    blocks = bloom[(seeds >> (64 - _BLOOM_INDEX_BITS)).view(np.int64)]
    return (blocks >> (seeds & 63) & blocks >> (seeds >> 6 & 63) & 1).astype(bool)


def _compute_spaced_seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """Compute the seed hash at every position where the mask fits."""
    seeds = np.full(max(len(words) - len(mask) + 1, 0), int(mask, 2), dtype=np.uint64)
    for offset, bit in enumerate(mask):
        if bit == "1":
            seeds = seeds * np.uint64(HASH_BASE) + words[offset : offset + len(seeds)]
    return seeds


def _extract_seeds(
    batches: Iterator[pa.RecordBatch], masks: Sequence[str], known: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    """Yield word hashes and seeds for texts that have a seed. Seeds must pass the ``known`` Bloom filter, if given."""
    for batch, texts in iter_text_batches(batches):
        tokens = Tokens(texts)
        words = tokens.whole()
        row_ids = offsets_to_segment_ids(tokens.offsets)
        seeds, positions = [], []
        for mask in masks:
            hashes = _compute_spaced_seeds(words, mask)
            starts = (
                np.flatnonzero(_might_contain(known.value, hashes))
                if known
                else np.arange(len(hashes))
            )
            positions.append(starts[row_ids[starts] == row_ids[starts + len(mask) - 1]])
            seeds.append(hashes[positions[-1]])
        order = np.argsort(np.concatenate(positions))
        seeds = np.concatenate(seeds)[order].view(np.int64)
        positions = np.concatenate(positions)[order]
        entries = pa.StructArray.from_arrays(
            [seeds, positions - tokens.offsets[row_ids[positions]]], ["seed", "place"]
        )
        offsets = np.searchsorted(positions, tokens.offsets)
        columns = {
            "id": batch["id"],
            "words": to_list_array(words.view(np.int64), tokens.offsets),
            "seeds": to_list_array(entries, offsets),
        }
        yield pa.record_batch(columns).filter(np.diff(offsets) > 0)


def _align_candidates(
    doc_seeds: DataFrame, item_seeds: DataFrame, item_ids: DataFrame
) -> DataFrame:
    """Join documents to items on their seeds and return the aligned word slices for each candidate alignment."""
    doc_postings = doc_seeds.select(col("id").alias("doc_id"), inline("seeds"))
    item_postings = item_seeds.select("id", inline("seeds").alias("seed", "item_place"))
    shift = (col("place") - col("item_place")).cast("int")
    hits = join_salted(doc_postings, item_postings, ["seed"], "doc_id").select(
        "doc_id", "id", shift.alias("shift")
    )
    item_words = item_seeds.select("id", col("words").alias("item_words")).join(
        item_ids, "id"
    )
    hits = join_salted(store(hits.distinct(), "hits"), item_words, ["id"], "doc_id")
    hits = hits.join(doc_seeds.select(col("id").alias("doc_id"), "words"), "doc_id")
    doc_start = greatest("shift", lit(0))
    item_start = greatest(-col("shift"), lit(0))
    length = greatest(
        least(size("words") - doc_start, size("item_words") - item_start), lit(0)
    )
    return hits.select(
        "doc_id",
        "item_id",
        size("item_words").alias("item_length"),
        F.slice("words", doc_start + 1, length).alias("words"),
        F.slice("item_words", item_start + 1, length).alias("item_words"),
    )


def _verify_alignments(
    batches: Iterator[pa.RecordBatch],
    window: int,
    max_substitutions: int,
    min_item_words: int,
) -> Iterator[pa.RecordBatch]:
    """Keep alignments with enough matching words in some sliding window, or a full match of a long enough item."""
    for batch in batches:
        (words, offsets), (item_words, _) = from_list_array(
            batch["words"]
        ), from_list_array(batch["item_words"])
        match_cumsum = lengths_to_offsets(words == item_words)
        starts = np.flatnonzero(
            np.arange(len(words)) + window
            <= offsets[1:][offsets_to_segment_ids(offsets)]
        )
        is_window_match = np.zeros(len(words), dtype=bool)
        is_window_match[starts] = (
            match_cumsum[starts + window] - match_cumsum[starts]
            >= window - max_substitutions
        )
        match_counts = np.diff(match_cumsum[offsets])
        is_full_match = (match_counts == batch["item_length"].to_numpy()) & (
            match_counts >= min_item_words
        )
        results = batch.select(["doc_id", "item_id"]).append_column(
            "matched_words", pa.array(match_counts)
        )
        yield results.filter(
            is_full_match | reduce_segments(np.logical_or, is_window_match, offsets)
        )
