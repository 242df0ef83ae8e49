"""Vectorized character and word arrays for batches of texts. Null texts are treated as empty."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dashledger.llm.hashing import RabinKarp, mix_bits
from dashledger.llm.ragged import lengths_to_offsets, concat_ranges, flag_run_starts

SPACE = ord(" ")
BATCH_BYTES = 1 << 19


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield batch slices with their ``text`` as UTF-8 bytes. A slice exceeds ``max_bytes`` by at most one text."""
    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        slice_starts = np.flatnonzero(
            flag_run_starts(lengths_to_offsets(sizes)[:-1] // max_bytes)
        )
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch[start:end], [
                text or b"" for text in texts[start:end].to_pylist()
            ]


def to_code_points(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Decode texts into a flat code point array and per-text offsets. Invalid UTF-8 is replaced with U+FFFD."""
    strings = [text.decode(errors="replace") for text in texts]
    return np.frombuffer(
        "".join(strings).encode("utf-32-le"), dtype=np.uint32
    ), lengths_to_offsets(list(map(len, strings)))


def map_code_points(
    code_points: np.ndarray, function: Callable[[str], int], dtype: type = np.uint32
) -> np.ndarray:
    """Apply a function to every character, calling it only once per distinct code point."""
    counts = np.bincount(code_points)
    distinct_codes = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), dtype=dtype)
    lookup[distinct_codes] = [function(chr(code)) for code in distinct_codes]
    return lookup[code_points]


def fold_case(character: str, categories: str = "LMN") -> int:
    """Return the lowercase code point if the character is in the given Unicode categories, otherwise ``SPACE``."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in categories
        else SPACE
    )


class Words:
    """The words in a batch of texts, split on ASCII whitespace and compared byte for byte."""

    def __init__(self, texts: Sequence[bytes]):
        words = [text.split() for text in texts]
        self.counts = np.array(
            [len(text_words) for text_words in words], dtype=np.int64
        )
        self._offsets = lengths_to_offsets(self.counts)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)),
            np.uint64,
            self._offsets[-1],
        )
        self._hashes = RabinKarp(word_hashes)

    def windows(self, lengths: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return word n-gram hashes and per-text offsets. ``lengths`` gives n, either for all texts or per text."""
        counts = np.maximum(self.counts - lengths + 1, 0)
        starts = concat_ranges(self._offsets[:-1], counts)
        ends = concat_ranges(self._offsets[:-1] + lengths, counts)
        return mix_bits(self._hashes.between(starts, ends)).view(
            np.int64
        ), lengths_to_offsets(counts)


class Tokens:
    """The alphanumeric tokens in a batch of texts, compared case-insensitively."""

    def __init__(self, texts: Sequence[bytes]):
        code_points, self.text_starts = to_code_points([text + b" " for text in texts])
        normalized = map_code_points(code_points, fold_case)
        boundaries = np.flatnonzero(np.diff(normalized != SPACE, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self._hashes = RabinKarp(normalized)

    def __len__(self) -> int:
        return len(self.starts)

    def whole(self) -> np.ndarray:
        """Hash each full token."""
        return mix_bits(self._hashes.between(self.starts, self.ends))

    def prefixes(self, length: int) -> np.ndarray:
        """Hash the first ``length`` characters of each token."""
        return self._hashes.between(
            self.starts, np.minimum(self.starts + length, self.ends)
        )

    def suffixes(self, length: int) -> np.ndarray:
        """Hash the last ``length`` characters of each token."""
        return self._hashes.between(
            np.maximum(self.ends - length, self.starts), self.ends
        )
