"""Mix sources to target weights by Pareto order sampling (Rosén, 1997). Uses only built-in DataFrame functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from dashledger.llm.skew import join_salted
from dashledger.llm.tables import store
from dashledger.operators.ordering import join_null_safe, add_row_number

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_STRATA_PER_DOUBLING = 4
_RANDOM_BITS = 52


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = add_row_number(
        documents.select("source").distinct(), [], [asc_nulls_last("source")], "place"
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return sources.select(
        "source", weights[((col("place") - 1) % len(cycle)).cast("int")].alias("weight")
    )


def length_preference(midpoint_bytes: int = 2000) -> Column:
    """Return a preference score that rises from 0 towards 1 with text length, so short texts are upsampled least."""
    return octet_length("text") / (octet_length("text") + lit(float(midpoint_bytes)))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_copies: int = 2,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in a training mix.

    Sizes are word counts. A total of ``budget`` times the corpus size is allocated across sources according to
    ``weights``, a DataFrame of ``source`` and ``weight``. Each target is capped at ``max_copies`` times the source's
    size, and the excess is redistributed to the other sources. Every document first gets as many copies as the
    integer part of its source's sampling rate. The remainder is a fixed-size sample, in which a higher ``preference``
    (0 to 1) raises the probability of an extra copy. Sampling is stratified by document size to keep the sampled word
    count close to the target.

    Returns one row per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (sampled words) and
    ``copies``. The result is deterministic for a given input and ``seed``; ties go to the smaller id. Null and empty
    texts have size 0 and are never sampled. Null is treated as its own source, sources without a weight are not
    sampled, and a null preference defaults to 0. Duplicate rows count once, rows with a null id and other columns are
    ignored, and empty input returns no rows.
    """
    doc_sizes = documents.select(
        "doc_id",
        "source",
        coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
        least(greatest(lit(preference).cast("double"), lit(0.0)), lit(1.0)).alias(
            "preference"
        ),
    )
    doc_sizes = store(doc_sizes.dropna(subset="doc_id").distinct(), "sizes")
    source_stats = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        try_divide(F.sum(col("size") * col("preference")), F.sum("size")).alias(
            "usual_preference"
        ),
    )
    weighted_sources = join_null_safe(
        source_stats, weights.select("source", "weight"), ["source"], "left"
    ).fillna({"weight": 0})
    targets = _with_source_targets(
        store(weighted_sources, "sources"), budget, max_copies
    )
    probabilities = store(
        _with_inclusion_probabilities(
            join_salted(doc_sizes, targets, ["source"], "doc_id"), max_copies
        ),
        "chances",
    )

    stratum_keys = ["source", "stratum"]
    ranked = add_row_number(
        probabilities.withColumn("odds", _pareto_rank_key(seed)),
        stratum_keys,
        ["odds", "doc_id"],
        "rank",
    )
    with_sample_sizes = join_salted(
        ranked,
        _allocate_sample_sizes(probabilities),
        stratum_keys,
        "doc_id",
        "left",
        probabilities.groupBy(*stratum_keys).count(),
    )
    copies = coalesce(
        col("whole_copies") + (col("rank") <= col("sample_size")).cast("long"), lit(0)
    )
    return with_sample_sizes.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
    )


def _with_source_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    The words per unit of weight increase until the uncapped sources absorb the excess from the capped ones.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        remaining_words = F.sum("source_size") * budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = next_words_per_weight


def _with_inclusion_probabilities(documents: DataFrame, max_copies: int) -> DataFrame:
    """Split each source's sampling rate into whole copies and a per-document probability of one extra copy.

    Probabilities are biased towards preferred documents as far as the [0, 1] bounds allow. Their size-weighted mean
    is the fractional part of the rate, so the expected word count equals the target.
    """
    rate = least(try_divide("target", "source_size"), lit(max_copies))
    fraction = rate - floor(rate)
    preference_bias = least(fraction, 1 - fraction) * (
        col("preference") - col("usual_preference")
    )
    return documents.select(
        *("doc_id", "source", "size", "source_size", "target"),
        floor(rate).alias("whole_copies"),
        (fraction + preference_bias).alias("chance"),
        floor(log2("size") * _STRATA_PER_DOUBLING).alias("stratum"),
    )


def _pareto_rank_key(seed: int) -> Column:
    """Return the Pareto ranking variable: the odds of a uniform draw (hashed from the id) over the inclusion odds."""
    random_bits = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 64 - _RANDOM_BITS)
    uniform = (random_bits + 0.5) / (1 << _RANDOM_BITS)
    probability = col("chance")
    return coalesce(
        try_divide(uniform * (1 - probability), (1 - uniform) * probability),
        lit(float("inf")),
    )


def _allocate_sample_sizes(probabilities: DataFrame) -> DataFrame:
    """Compute a fixed sample size for each stratum before sampling.

    The expected sample size is rounded, and the rounding error in words is carried over to the stratum with the next
    shorter documents. Strata are logarithmic, so each source has at most 124.
    """
    strata = probabilities.filter(col("size") > 0).groupBy("source", "stratum")
    stratum_stats = strata.agg(
        count("*").alias("documents"),
        avg("size").alias("mean_size"),
        # Sum as decimal so the result does not depend on row order.
        F.sum((col("chance") * col("size")).cast("decimal(18, 3)"))
        .cast("double")
        .alias("words"),
    )
    longest_first = sort_array(
        collect_list(struct("stratum", "documents", "mean_size", "words")), asc=False
    )

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        target_words = acc["owed"] + stratum["words"]
        sample_size = least(
            greatest(F.round(target_words / stratum["mean_size"]).cast("long"), lit(0)),
            stratum["documents"],
        )
        allocations = array_append(
            acc["allotted"],
            struct(stratum["stratum"], sample_size.alias("sample_size")),
        )
        return struct(
            (target_words - sample_size * stratum["mean_size"]).alias("owed"),
            allocations.alias("allotted"),
        )

    empty_allocations = array().cast("array<struct<stratum: long, sample_size: long>>")
    initial_acc = struct(lit(0.0).alias("owed"), empty_allocations.alias("allotted"))
    strata_by_source = stratum_stats.groupBy("source").agg(
        longest_first.alias("strata")
    )
    return strata_by_source.select(
        "source", inline(aggregate("strata", initial_acc, allocate_stratum)["allotted"])
    )
