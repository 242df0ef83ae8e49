"""Byte-level BPE token counting, using vectorized merges over ragged arrays.

A batch of texts is split into pre-tokens, which are deduplicated and concatenated into one symbol array. Each
iteration merges the lowest-ranked pair of every pre-token in a single vectorized step. A pre-token is finished when
it has no mergeable pair, and its remaining symbols are its tokens.
"""

import json
import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from dashledger.llm.ragged import lengths_to_offsets, reduce_segments, flag_run_starts
from dashledger.llm.tables import select_texts
from dashledger.llm.text import (
    SPACE,
    to_code_points,
    iter_text_batches,
    map_code_points,
)

_BATCH_BYTES = 1 << 21
_NO_MERGE = np.iinfo(np.int32).max
_LETTER, _DIGIT, _MARK, _WHITE = range(4)

# English contraction suffixes that the byte-level pre-tokenizer splits off after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Count each text's tokens using a byte-level BPE vocabulary in the ``tokenizer.json`` format.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``; a special token that appears in the
    text counts as one token. The file is read on the driver, and its merges (a few megabytes at most) are
    broadcast.

    Returns one row per input row, including duplicates: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``. Null and
    empty texts count as zero, and long texts are not truncated. Rows with a null id and extra columns are ignored.
    Empty input returns no rows.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        _load_vocabulary(tokenizer_file)
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = _TokenCounter(**vocabulary.value)
        for batch, texts in iter_text_batches(batches, _BATCH_BYTES):
            sizes = [len(text) for text in texts]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": sizes,
                    "n_tokens": counter.count(texts),
                }
            )

    return select_texts(documents).mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def _load_vocabulary(path: str) -> dict:
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    ids = model["vocab"]
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return {
        "byte_symbols": np.array(
            [ids[character] for character in _build_byte_alphabet()], dtype=np.int32
        ),
        "merges": np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            dtype=np.int32,
        ),
        "special_strings": [token["content"].encode() for token in added_tokens],
    }


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-Unicode mapping: visible bytes map to themselves, the rest sequentially from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != SPACE else next(substitutes)
        for byte in range(256)
    ]


class _TokenCounter:
    def __init__(
        self,
        byte_symbols: np.ndarray,
        merges: np.ndarray,
        special_strings: Sequence[bytes],
    ):
        left, right, self._merged = merges.reshape(-1, 3).T.copy()
        self._pairs = pd.Index(_encode_pair_keys(left, right))
        self._byte_symbols = byte_symbols
        longest_first = sorted(special_strings, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    def count(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the number of tokens in each text."""
        split_texts = [self._special.split(text) for text in texts]
        offsets = lengths_to_offsets([len(segments) for segments in split_texts])
        pre_tokens, pre_token_offsets = _pre_tokenize(
            [segment for segments in split_texts for segment in segments]
        )
        encoded = pre_tokens.dictionary_encode()
        token_counts = self._surviving_symbols(encoded.dictionary)[
            encoded.indices.to_numpy()
        ]
        return (
            reduce_segments(np.add, token_counts, pre_token_offsets[offsets])
            + np.diff(offsets)
            - 1
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(_encode_pair_keys(left, right)).astype(np.int32)
        ranks[ranks < 0] = _NO_MERGE
        return ranks

    def _surviving_symbols(self, pre_tokens: pa.LargeBinaryArray) -> np.ndarray:
        """Count each pre-token's symbols after all merges. ``ranks[i]`` ranks pair ``(i, i + 1)`` in a pre-token."""
        token_counts = np.zeros(len(pre_tokens), dtype=np.int64)
        if not len(pre_tokens):
            return token_counts
        offsets = np.frombuffer(
            pre_tokens.buffers()[1], dtype=np.int64, count=len(pre_tokens) + 1
        )
        symbols = self._byte_symbols[
            np.frombuffer(pre_tokens.buffers()[2], dtype=np.uint8, count=offsets[-1])
        ]
        is_last = np.zeros(len(symbols), dtype=bool)
        is_last[offsets[1:] - 1] = True
        ranks = np.full(len(symbols), _NO_MERGE, dtype=np.int32)
        active = np.arange(len(pre_tokens))
        is_stale = ~is_last
        while len(active):
            stale_idx = np.flatnonzero(is_stale & ~is_last)
            ranks[stale_idx] = self._ranks(symbols[stale_idx], symbols[stale_idx + 1])
            ends = np.flatnonzero(is_last) + 1
            lengths = np.diff(ends, prepend=0)
            min_ranks = np.minimum.reduceat(ranks, ends - lengths)
            token_counts[active] = lengths
            active = active[min_ranks != _NO_MERGE]

            min_ranks = np.repeat(min_ranks, lengths)
            keep_mask = min_ranks != _NO_MERGE
            merge_idx = _select_non_overlapping(
                np.flatnonzero(keep_mask & (ranks == min_ranks))
            )
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            ranks[merge_idx], is_last[merge_idx], keep_mask[merge_idx + 1] = (
                _NO_MERGE,
                is_last[merge_idx + 1],
                False,
            )
            is_stale = np.zeros(len(symbols), dtype=bool)
            is_stale[merge_idx] = is_stale[merge_idx - 1] = True
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            is_last = is_last[keep_idx]
            is_stale = is_stale[keep_idx]
        return token_counts


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each pair as a unique integer. The multiplier exceeds every symbol id and is odd for better hashing."""
    return left.astype(np.int64) * 0x9E3779B1 + right


def _select_non_overlapping(positions: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs (e.g. in a run of one symbol) by keeping every other one, starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


def _classify_character(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_MARK, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _WHITE


def _pre_tokenize(texts: Sequence[bytes]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split texts into pre-tokens, whose boundaries no token crosses, and return them with per-text offsets.

    A pre-token is a contraction or a run of one character class. The last whitespace character before a word is
    split from its run: a space is attached to the word, and any other whitespace becomes its own pre-token.
    """
    code_points, text_offsets = to_code_points(texts)
    char_classes = map_code_points(code_points, _classify_character, np.uint8)
    is_text_boundary = np.zeros(len(code_points) + 1, dtype=bool)
    is_text_boundary[text_offsets] = True
    is_start = is_text_boundary | np.append(flag_run_starts(char_classes), True)

    before_word = np.flatnonzero(
        (char_classes[:-1] == _WHITE)
        & (char_classes[1:] != _WHITE)
        & ~is_text_boundary[1:-1]
    )
    is_start[before_word] = True
    is_start[before_word + 1] = code_points[before_word] != SPACE

    after_apostrophe = np.flatnonzero((code_points == ord("'")) & is_start[:-1]) + 1
    for suffix in _CONTRACTIONS:
        matches = after_apostrophe
        for i, letter in enumerate(suffix):
            matches = matches[~is_text_boundary[matches + i]]
            matches = matches[code_points[matches + i] == ord(letter)]
        is_start[matches], is_start[matches + len(suffix)] = False, True

    data = code_points.tobytes().decode("utf-32-le").encode()
    character_starts = np.append(
        np.flatnonzero(np.frombuffer(data, dtype=np.uint8) & 0xC0 != 0x80), len(data)
    )
    starts = np.flatnonzero(is_start)
    buffers = [None, pa.py_buffer(character_starts[starts]), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts) - 1, buffers
    ), np.searchsorted(starts, text_offsets)
