from collections import Counter

import pytest
from pyspark.sql.functions import col

from dashledger.llm.mixing import mix_sources
from dashledger.llm.queries import source_mix, training_mix
from tests.llm import plain
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_texts,
    sample,
    twice,
)


def assert_mix_matches_targets(mix_by_id, input_rows, tolerance):
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in input_rows:
        source_sizes[row["source"]] += len(plain.words(row["text"]))
    targets = plain.compute_capped_targets(source_sizes)
    for row in input_rows:
        mix_row = mix_by_id[row["doc_id"]]
        source = row["source"]
        assert (mix_row.size, mix_row.source_size) == (
            len(plain.words(row["text"])),
            source_sizes[source],
        )
        assert mix_row.target == pytest.approx(targets[source])
        assert mix_row.taken == mix_row.copies * mix_row.size
        assert (
            abs(mix_row.copies - targets[source] / source_sizes[source]) < 1
            if mix_row.size
            else mix_row.copies == 0
        )
        sampled_sizes[source] += mix_row.taken
    assert sampled_sizes == pytest.approx(targets, rel=tolerance)


def test_sample_mix_meets_source_targets_within_tolerance(spark, sample_dir):
    assert_mix_matches_targets(
        collect_by_id(source_mix(spark, sample_dir)),
        sample(sample_dir, "documents"),
        tolerance=0.02,
    )


def test_mix_with_edge_cases_and_skew_is_invariant_to_duplicates_and_partitioning(
    spark, many_slices
):
    texts = make_edge_case_texts() + ["word " * (20 + n % 300) for n in range(6000)]
    sources = (
        ["wordless"] * 3 + [None] * 8 + ["hot", "hot", "hot", "hot", "Z", "é"] * 1000
    )
    docs_df = documents(spark, texts, source=sources)
    mix_by_id = collect_by_id(training_mix(docs_df))
    assert_mix_matches_targets(mix_by_id, docs_df.collect(), tolerance=0.01)
    assert collect_by_id(training_mix(twice(docs_df).repartition(5))) == mix_by_id


def test_sample_size_is_fixed_and_inclusion_probability_follows_preference(spark):
    docs_df = documents(
        spark, ["two words"] * 4001, source=["a"] * 4000 + ["unweighted"]
    )
    weights_df = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    mix_by_id = collect_by_id(
        mix_sources(
            docs_df, weights_df, budget=1200 / 4001, preference=col("doc_id") % 2
        )
    )
    sampled_counts = Counter(
        doc_id % 2 for doc_id, row in mix_by_id.items() if row.copies
    )
    assert sampled_counts.total() == 1200
    assert [sampled_counts[0] / 2000, sampled_counts[1] / 2000] == pytest.approx(
        [0.15, 0.45], abs=0.025
    )
    assert mix_by_id[4000].target == mix_by_id[4000].copies == 0


def test_handles_empty_input_and_null_text(spark):
    assert training_mix(documents(spark, [])).isEmpty()
    assert training_mix(documents(spark, [None])).collect() == [(0, 0, 0, 0.0, 0, 0)]
