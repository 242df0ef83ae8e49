"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dashledger.llm.ragged import (
    offsets_to_segment_ids,
    reduce_segments,
    flag_run_starts,
)
from dashledger.llm.tables import select_texts
from dashledger.llm.text import (
    SPACE,
    to_code_points,
    fold_case,
    iter_text_batches,
    map_code_points,
)

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 24

_BATCH_BYTES = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: a log prior and a row of hashed n-gram log probabilities for each language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int
    hash_bits: int


def train_language_model(
    examples: DataFrame,
    max_order: int = 4,
    hash_bits: int = 16,
    smoothing: float = 0.001,
) -> LanguageModel:
    """Train a model on the n-grams of 1 to ``max_order`` characters in each full ``text`` labelled with a ``lang``.

    Text is case-folded, and any character other than a letter or combining mark is a word boundary. Counts are
    pre-aggregated per task, so a dominant language costs no more to shuffle than a rare one. A ``smoothing`` fraction
    of each language's probability mass is spread uniformly over all n-grams. Rows with a null in either column are
    dropped, duplicate rows are all counted, and empty input yields a model with no languages. The matrix is collected
    to the driver and broadcast, so exceeding ``MAX_MODEL_CELLS`` cells raises ``ValueError``.
    """
    labelled = examples.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    max_languages = MAX_MODEL_CELLS >> hash_bits
    language_counts = (
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(language_counts) > max_languages:
        raise ValueError(
            f"{hash_bits} hash bits leave room for {max_languages} languages; use fewer bits"
        )
    languages = tuple(row["lang"] for row in language_counts)
    doc_counts = np.array([row["count"] for row in language_counts])

    count_ngrams = partial(
        _count_ngrams, languages=languages, max_order=max_order, hash_bits=hash_bits
    )
    cells = (
        labelled.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << hash_bits), dtype=np.float32)
    counts.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_probabilities = np.log(
        (1 - smoothing) * frequencies + smoothing / (1 << hash_bits)
    )
    return LanguageModel(
        languages,
        np.log(doc_counts / doc_counts.sum()),
        log_probabilities,
        max_order,
        hash_bits,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the most likely language (``lang_pred``) of each full text and its posterior probability (``score``).

    Returns one row per input row, including duplicates, with its ``doc_id``. The prediction is ``und`` with a score
    of 0 if the text is null or has no letters, or if the model has no languages. Ties go to the first language in
    code point order. Rows with a null id and other columns are ignored, and empty input returns no rows.
    """
    texts = select_texts(documents)
    if not model.languages:
        return texts.select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = LanguageModel(**broadcast_model.value)
        for batch, batch_texts in iter_text_batches(batches, _BATCH_BYTES):
            languages, scores = _classify(batch_texts, local_model)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
            )

    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def _to_padded_code_points(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return to_code_points([b" " + text + b" " for text in texts])


def _hash_ngrams(
    code_points: np.ndarray, max_order: int, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the feature index at every position and a validity mask.

    The mask excludes word-boundary unigrams and n-grams with two consecutive boundaries. The latter include every
    n-gram that spans two texts.
    """
    folded = map_code_points(code_points, partial(fold_case, categories="LM"))
    is_boundary = folded == SPACE
    is_valid_bigram = ~(is_boundary[:-1] & is_boundary[1:])
    hashes = folded * _HASH_MULTIPLIER
    is_valid = np.ones(len(folded), dtype=bool)
    yield hashes >> (32 - hash_bits), ~is_boundary
    for offset in range(1, max_order):
        hashes = ((hashes ^ hashes >> 15)[:-1] + folded[offset:]) * _HASH_MULTIPLIER
        is_valid = is_valid[:-1] & is_valid_bigram[offset - 1 :]
        yield hashes >> (32 - hash_bits), is_valid


def _count_ngrams(
    batches: Iterator[pa.RecordBatch],
    languages: Sequence[str],
    max_order: int,
    hash_bits: int,
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((len(languages), 1 << hash_bits), dtype=np.int64)
    for batch, texts in iter_text_batches(batches):
        texts_by_language = defaultdict(list)
        for language, text in zip(batch["lang"].to_pylist(), texts):
            texts_by_language[language].append(text)
        for language, language_texts in texts_by_language.items():
            for features, is_valid in _hash_ngrams(
                _to_padded_code_points(language_texts)[0], max_order, hash_bits
            ):
                totals[languages.index(language)] += np.bincount(
                    features[is_valid], minlength=1 << hash_bits
                )
    cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": cells, "n": totals.flat[cells]})


def _classify(
    texts: Sequence[bytes], model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Classify a batch by multiplying its sparse (CSR) n-gram count matrix by the model's log probability matrix."""
    code_points, offsets = _to_padded_code_points(texts)
    bits = model.hash_bits
    row_keys = (offsets_to_segment_ids(offsets) << bits).astype(
        np.min_scalar_type(len(texts) << bits)
    )
    ngrams = _hash_ngrams(code_points, model.max_order, bits)
    cells = np.sort(
        np.concatenate(
            [
                (row_keys[: len(features)] | features)[is_valid]
                for features, is_valid in ngrams
            ]
        )
    )
    starts = np.flatnonzero(flag_run_starts(cells))
    counts = np.diff(starts, append=len(cells)).astype(np.float64)
    cells = cells[starts].astype(np.int64)
    row_offsets = np.searchsorted(cells, np.arange(len(texts) + 1) << bits)
    columns = cells & (1 << bits) - 1

    log_likelihoods = [
        reduce_segments(np.add, counts * row[columns], row_offsets)
        for row in model.log_probabilities
    ]
    log_joint = np.array(log_likelihoods) + model.log_priors[:, None]
    posteriors = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
    has_letter = reduce_segments(
        np.logical_or, map_code_points(code_points, str.isalpha, bool), offsets
    )
    predictions = np.array(model.languages)[log_joint.argmax(axis=0)]
    return np.where(has_letter, predictions, UNDETERMINED), np.where(
        has_letter, posteriors, 0.0
    )
