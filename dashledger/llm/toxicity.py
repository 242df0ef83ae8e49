"""Toxic span tagging with a linear-chain conditional random field (CRF).

The tagger is trained on texts with labelled spans. If only document-level labels exist, use ``sample_examples`` and
``infer_spans`` to derive span labels. A document's score is a logistic function of its tokens' marginal probabilities.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from dashledger.llm import crf
from dashledger.llm.hashing import HASH_BASE, mix_bits
from dashledger.llm.ragged import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
    to_list_array,
)
from dashledger.llm.tables import store, select_texts
from dashledger.llm.text import Tokens, iter_text_batches

_HASH_BITS = 21
_PREFIX_LENGTHS = (3, 4, 5, 6)
_SUFFIX_LENGTHS = (4,)
_TAGGING_BATCH_BYTES = 1 << 17
_SPANS_SCHEMA = "spans array<struct<start: long, end: long>>"

# Default transition weights and calibration coefficients, chosen so that an untrained model flags nothing.
_DEFAULT_TRANSITION_WEIGHTS = np.array([0.0, -10.0] * 3)
_DEFAULT_CALIBRATION = np.array([-5.0, 0.0, 0.0])


class ToxicityModel(NamedTuple):
    """The CRF weights (8 MiB) and the calibration coefficients that map token marginals to a document score."""

    weights: np.ndarray
    coefficients: np.ndarray


def sample_examples(
    documents: DataFrame, labels: DataFrame, max_per_label: int = 2000
) -> DataFrame:
    """Sample up to ``max_per_label`` documents per class by id hash, with their full text and ``toxic`` label.

    ``labels`` has ``doc_id`` and ``toxic``. Null labels are skipped, and conflicting labels resolve to toxic.
    An example's ``weight`` is the number of labelled documents it represents.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    doc_labels = store(
        doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())

    def sample_class(is_toxic: bool) -> DataFrame:
        sampled = (
            doc_labels.filter(col("toxic") == is_toxic)
            .orderBy(xxhash64("doc_id"))
            .limit(max_per_label)
        )
        return sampled.withColumn(
            "weight", lit(max(class_counts.get(is_toxic, 0) / max_per_label, 1.0))
        )

    examples = select_texts(documents).join(
        broadcast(sample_class(True).union(sample_class(False))), "doc_id"
    )
    return store(examples.distinct(), "examples")


def infer_spans(
    examples: DataFrame,
    min_rate_ratio: float = 30.0,
    expected_false_cues: float = 0.1,
    max_cues: int = 1 << 16,
) -> DataFrame:
    """Add a ``spans`` column covering the tokens in toxic examples that match a *cue*.

    A cue is a word, prefix or suffix that is at least ``min_rate_ratio`` times as frequent in toxic as in clean text,
    and significant enough that only ``expected_false_cues`` false positives are expected by chance. Occurrences are
    deduplicated by their two neighbouring words, so that duplicates of a toxic document do not make all its rare
    words look toxic. Only the ``max_cues`` most significant cues are used.
    """
    contexts = examples.mapInArrow(
        _extract_token_contexts, "toxic boolean, context long, spellings array<long>"
    ).distinct()
    word_counts = contexts.groupBy("spellings").agg(
        count_if("toxic").alias("toxic"), count("*").alias("total")
    )
    sum_exprs = F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    cue_counts = store(
        word_counts.withColumn("cue", explode("spellings"))
        .groupBy("cue")
        .agg(*sum_exprs),
        "cues",
    )
    toxic_count, total_count, num_tests = cue_counts.agg(
        *sum_exprs, count_if(col("total") > 2)
    ).first()
    cues = np.zeros(0, dtype=np.int64)
    if num_tests and 0 < toxic_count < total_count:
        base_rate = toxic_count / total_count
        toxic = col("toxic")
        total = col("total")
        # By the Chernoff bound, these counts occur by chance with probability below exp(-llr) (log-likelihood ratio).
        llr = _log_likelihood_term(toxic, total * base_rate) + _log_likelihood_term(
            total - toxic, total * (1 - base_rate)
        )
        is_overrepresented = toxic / base_rate >= min_rate_ratio * (total - toxic) / (
            1 - base_rate
        )
        significant_cues = cue_counts.filter(
            is_overrepresented & (llr >= math.log(num_tests / expected_false_cues))
        )
        cues = (
            significant_cues.orderBy(llr.desc(), "cue")
            .limit(max_cues)
            .toArrow()["cue"]
            .to_numpy()
        )

    def add_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            tokens = Tokens(texts)
            tags = np.isin(_hash_words_and_affixes(tokens).view(np.int64), cues).any(
                axis=0
            ) & _expand_labels_to_tokens(batch, tokens)
            yield batch.append_column("spans", _tags_to_spans(tokens, tags))

    return examples.mapInArrow(add_spans, f"{examples.schema.toDDL()}, {_SPANS_SCHEMA}")


def train_toxicity_model(
    examples: DataFrame,
    penalty: float = 0.02,
    max_iter: int = 40,
    shard_bytes: int = 1 << 20,
) -> ToxicityModel:
    """Train a model on rows of ``doc_id``, ``text``, toxic ``spans`` (in code points), ``toxic`` and ``weight``.

    The tagger is fitted on each shard of about ``shard_bytes`` of text in a separate task, and the weights are
    averaged (Mann et al., 2009). A few values per row are then collected to the driver to calibrate the document
    score, so the input must be a bounded sample. Null spans are treated as empty. Without usable training data, the
    model flags nothing.
    """
    examples = store(examples, "labelled")
    weights = _fit_tagger(examples, penalty, max_iter, shard_bytes)
    tagged = _apply_tagger(
        examples.select("toxic", "weight", "text").dropna(), weights, threshold=1.0
    ).toArrow()
    doc_features = from_list_array(tagged["summary"])[0].reshape(
        -1, len(_DEFAULT_CALIBRATION)
    )
    labels = np.where(tagged["toxic"].to_numpy(), 1, -1)
    sample_weights = tagged["weight"].to_numpy()

    def logistic_loss(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        losses = np.logaddexp(0, -labels * (doc_features @ coefficients))
        delta = coefficients - _DEFAULT_CALIBRATION
        gradient = (sample_weights * labels * np.expm1(-losses)) @ doc_features
        return (
            sample_weights @ losses + penalty * (delta @ delta) / 2,
            gradient + penalty * delta,
        )

    return ToxicityModel(
        weights, crf.minimize_lbfgs(logistic_loss, _DEFAULT_CALIBRATION, max_iter)
    )


def tag_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Tag every token, without truncation, and score each text by the number and density of its toxic tokens.

    Returns one row per input row, including duplicates: ``doc_id``; ``score``, the probability that the document is
    toxic; ``predicted``, 1 if the score is at least ``threshold``; and ``spans``, the runs of tokens whose marginals
    are at least ``threshold``, as zero-based, end-exclusive code point offsets. Null texts and texts without tokens
    score the same as a text with no toxic tokens. Rows with a null id and extra columns are ignored. Empty input
    returns no rows.
    """
    logit = sum(
        col("summary")[i] * float(coefficient)
        for i, coefficient in enumerate(model.coefficients)
    )
    scored = _apply_tagger(
        select_texts(documents), model.weights, threshold
    ).withColumn("score", 1 / (1 + exp(-logit)))
    return scored.select(
        "doc_id",
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        "spans",
    )


def _fit_tagger(
    examples: DataFrame, penalty: float, max_iter: int, shard_bytes: int
) -> np.ndarray:
    num_shards = (
        examples.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // shard_bytes + 1

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        tokens = Tokens(
            [text or b"" for text in shard["text"].cast(pa.binary()).to_pylist()]
        )
        if not len(tokens):
            return pa.table({})
        feature_ids, features = np.unique(
            _extract_features(tokens), return_inverse=True
        )
        tags = _spans_to_tags(tokens, shard["spans"].combine_chunks())
        loss = partial(
            crf.loss_and_gradient,
            features=features,
            is_first=_flag_first_tokens(tokens),
            tags=tags,
            penalty=penalty,
        )
        fitted = crf.minimize_lbfgs(
            loss,
            np.append(_DEFAULT_TRANSITION_WEIGHTS, np.zeros(len(feature_ids))),
            max_iter,
        )
        return pa.table(
            {
                "slot": np.append(
                    np.arange(crf.NUM_TRANSITIONS), feature_ids + crf.NUM_TRANSITIONS
                ),
                "weight": fitted,
            }
        )

    sharded = examples.select(
        "doc_id",
        "text",
        "spans",
        pmod(F.hash("doc_id"), lit(num_shards)).alias("shard"),
    )
    shard_weights = (
        sharded.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "slot long, weight double")
    )
    # Sum as decimals so that the result does not depend on shard order.
    total = F.sum(col("weight").cast("decimal(8, 5)")).cast("float")
    sums = (
        shard_weights.groupBy("slot")
        .agg(total.alias("total"), count("*").alias("fits"))
        .toArrow()
    )
    weights = np.append(_DEFAULT_TRANSITION_WEIGHTS, np.zeros(1 << _HASH_BITS)).astype(
        np.float32
    )
    weights[sums["slot"].to_numpy()] = sums["total"].to_numpy() / sums[
        "fits"
    ].to_numpy().max(initial=1)
    return weights


def _apply_tagger(df: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """Replace ``text`` with its ``spans`` and a ``summary`` of its marginals: intercept, soft count and density."""
    broadcast_weights = df.sparkSession.sparkContext.broadcast(weights)
    passthrough_schema = df.drop("text").schema

    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches, _TAGGING_BATCH_BYTES):
            tokens = Tokens(texts)
            marginals = crf.compute_pairwise_marginals(
                broadcast_weights.value,
                _extract_features(tokens),
                _flag_first_tokens(tokens),
            )[:, 1].sum(axis=0)
            # Squaring stops small probabilities from accumulating over a long clean text. Rounding removes
            # floating-point noise that depends on the other texts in the batch.
            soft_counts = reduce_segments(np.add, marginals**2, tokens.offsets).round(6)
            densities = soft_counts / np.maximum(np.diff(tokens.offsets), 1)
            doc_features = np.column_stack(
                [np.ones(len(texts)), np.log1p(soft_counts), np.sqrt(densities)]
            )
            tagged = batch.drop_columns("text").append_column(
                "summary", pa.array(doc_features.tolist())
            )
            yield tagged.append_column(
                "spans", _tags_to_spans(tokens, marginals >= threshold)
            )

    return df.mapInArrow(
        tag_batches,
        f"{passthrough_schema.toDDL()}, summary array<double>, {_SPANS_SCHEMA}",
    )


def _hash_words_and_affixes(tokens: Tokens) -> np.ndarray:
    """Hash each token's word, prefixes and suffixes, returning one row per feature type."""
    hashes = [
        tokens.whole(),
        *map(tokens.prefixes, _PREFIX_LENGTHS),
        *map(tokens.suffixes, _SUFFIX_LENGTHS),
    ]
    return np.array(hashes) + np.arange(len(hashes), dtype=np.uint64)[:, None]


def _flag_first_tokens(tokens: Tokens) -> np.ndarray:
    is_first = np.zeros(len(tokens) + 1, dtype=bool)
    is_first[tokens.offsets] = True
    return is_first[:-1]


def _get_context_hashes(
    word_hashes: np.ndarray, tokens: Tokens
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each token's previous and next word within the same text."""
    is_first = _flag_first_tokens(tokens)
    return (
        np.where(is_first, 0, np.roll(word_hashes, 1)) - 1,
        np.roll(np.where(is_first, 0, word_hashes), -1) - 2,
    )


def _extract_features(tokens: Tokens) -> np.ndarray:
    token_hashes = _hash_words_and_affixes(tokens)
    hashes = np.vstack([token_hashes, *_get_context_hashes(token_hashes[0], tokens)])
    return (hashes * np.uint64(HASH_BASE) >> (64 - _HASH_BITS)).view(np.int64)


def _expand_labels_to_tokens(batch: pa.RecordBatch, tokens: Tokens) -> np.ndarray:
    return np.repeat(
        batch["toxic"].to_numpy(zero_copy_only=False), np.diff(tokens.offsets)
    )


def _extract_token_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_batches(batches):
        tokens = Tokens(texts)
        token_hashes = _hash_words_and_affixes(tokens)
        prev_hashes, next_hashes = _get_context_hashes(token_hashes[0], tokens)
        yield pa.record_batch(
            {
                "toxic": _expand_labels_to_tokens(batch, tokens),
                "context": (mix_bits(prev_hashes) + next_hashes).view(np.int64),
                "spellings": to_list_array(
                    token_hashes.T.ravel().view(np.int64),
                    np.arange(len(tokens) + 1) * len(token_hashes),
                ),
            }
        )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)


def _tags_to_spans(tokens: Tokens, tags: np.ndarray) -> pa.ListArray:
    """Convert runs of tagged tokens into a list of start and end offsets per text."""
    continues_span = tags & np.roll(tags, 1) & ~_flag_first_tokens(tokens)
    first_idx = np.flatnonzero(tags & ~continues_span)
    last_idx = np.flatnonzero(tags & ~np.roll(continues_span, -1))
    offsets = np.searchsorted(first_idx, tokens.offsets)
    text_starts = tokens.text_starts[offsets_to_segment_ids(offsets)]
    bounds = [
        tokens.starts[first_idx] - text_starts,
        tokens.ends[last_idx] - text_starts,
    ]
    return to_list_array(pa.StructArray.from_arrays(bounds, ["start", "end"]), offsets)


def _spans_to_tags(tokens: Tokens, spans: pa.ListArray) -> np.ndarray:
    """Return 1 for each token that overlaps a span, otherwise 0."""
    text_ids = offsets_to_segment_ids(
        lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    text_starts = tokens.text_starts[text_ids]
    text_ends = tokens.text_starts[text_ids + 1]
    bounds = [spans.flatten().field(name).to_numpy() for name in ("start", "end")]
    starts, ends = (text_starts + bounds).clip(text_starts, text_ends)
    first_idx = np.searchsorted(tokens.ends, starts, side="right")
    tags = np.zeros(len(tokens), dtype=np.int64)
    tags[
        concat_ranges(
            first_idx, np.maximum(np.searchsorted(tokens.starts, ends) - first_idx, 0)
        )
    ] = 1
    return tags
