import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from dashledger.llm import set_search
from dashledger.llm.components import connected_components
from dashledger.llm.divide_skip import InvertedIndex
from dashledger.llm.jaccard_join import jaccard_join
from dashledger.llm.queries import near_duplicate_groups
from dashledger.llm.ragged import lengths_to_offsets
from dashledger.llm.tables import one_file_per_task, store
from tests.llm import plain
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_texts,
    generate_words,
    load_sample_texts,
    twice,
)
from tests.support import physical_plan, record_calls

_sets = st.sets(st.integers(0, 11), min_size=1) | st.sets(
    st.integers(0, 39), max_size=4
).map(set(range(40)).difference)


def collect_clusters(df):
    return {doc_id: row[1:] for doc_id, row in collect_by_id(df).items()}


def make_near_duplicates(seed, count, length, max_edits):
    rng = random.Random(seed)
    original = generate_words(seed, length)
    for _ in range(count):
        variant = original[: length - rng.randrange(4)]
        for _ in range(rng.randrange(max_edits + 1)):
            variant[rng.randrange(len(variant))] = rng.choice(
                ["e1", "e2", f"e{rng.random()}"]
            )
        yield " ".join(variant)


def make_templated_texts(length, count):
    return [" ".join([*generate_words(length, length), f"no{n}"]) for n in range(count)]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(_sets, min_size=1, max_size=30),
    _sets,
    st.integers(0, 8),
    st.integers(0, 5),
    st.integers(0, 5),
)
def test_divide_skip_matches_brute_force_overlap_search(
    sets, query, max_missing, skip_start, skip_end
):
    index = InvertedIndex(
        np.concatenate([sorted(tokens) for tokens in sets]),
        lengths_to_offsets([len(tokens) for tokens in sets]),
    )
    threshold = max(len(query) - max_missing, 1)
    start = min(skip_start, len(sets))
    stop = max(len(sets) - skip_end, 0)
    actual = dict(zip(*index.search(np.array(sorted(query)), threshold, start, stop)))
    assert actual == {
        n: len(sets[n] & query)
        for n in range(start, stop)
        if len(sets[n] & query) >= threshold
    }


def test_sample_clusters_match_all_pairs_reference(spark, sample_dir):
    assert collect_clusters(
        near_duplicate_groups(spark, sample_dir)
    ) == plain.compute_jaccard_clusters(load_sample_texts(sample_dir), 3, 0.9)


@pytest.mark.parametrize(("shingle_words", "similarity"), [(3, 0.9), (5, 0.8)])
def test_handles_edge_cases_duplicates_and_cluster_spanning_tiles(
    spark, shingle_words, similarity
):
    sliding_window_words = generate_words("drift", 300)
    texts = [
        *make_edge_case_texts(),
        *make_near_duplicates("large", 300, 90, 3),
        *make_near_duplicates("small", 20, 30, 2),
        *(
            text
            for length in (6, 10, 14, 30)
            for text in make_templated_texts(length, 4)
        ),
        *(" ".join(generate_words(length, length)) for length in (6, 10, 14)),
        *make_templated_texts(9, 3) * 2,
        *make_templated_texts(15, 3) * 2,
        *(
            " ".join(sliding_window_words[start : start + 80])
            for start in range(0, 200, 3)
        ),
        *(" ".join(generate_words(n, 25, 2)) for n in range(100)),
    ]
    random.Random(1).shuffle(texts)
    result_df = jaccard_join(
        twice(documents(spark, texts)), shingle_words, similarity, tile_shingles=30_000
    )
    assert collect_clusters(result_df) == plain.compute_jaccard_clusters(
        dict(enumerate(texts)), shingle_words, similarity
    )


def test_large_templated_cluster_avoids_pairwise_comparison(spark):
    result_df = jaccard_join(documents(spark, make_templated_texts(20, 100_000)))
    assert result_df.groupBy(
        "n_shingles", "component_id", "n_links"
    ).count().collect() == [(17, 0, 99_999, 100_000)]


def test_skipping_links_within_dense_groups_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(set_search, "CROWD_SETS", 4)
    sliding_window_words = generate_words("drift", 300)
    texts = [
        *make_edge_case_texts()[:9],
        *make_near_duplicates("close", 100, 200, 1),
        *make_near_duplicates("loose", 300, 90, 3),
        *(text for length in (10, 14, 30) for text in make_templated_texts(length, 6)),
        *(
            " ".join(sliding_window_words[start : start + 80])
            for start in range(0, 60, 2)
        ),
    ]
    random.Random(3).shuffle(texts)
    result_df = jaccard_join(
        documents(spark, texts), tile_shingles=30_000, count_links=False
    )
    assert collect_clusters(result_df) == {
        n: row[:2]
        for n, row in plain.compute_jaccard_clusters(
            dict(enumerate(texts)), 5, 0.8
        ).items()
    }


def test_skips_all_pairs_search_within_dense_group(spark, monkeypatch):
    search_calls = []
    words = generate_words("crowd", 300)
    monkeypatch.setattr(
        set_search,
        "search_in_tiles",
        record_calls(set_search.search_in_tiles, search_calls),
    )
    omitted_positions = [
        (first, second) for first in range(0, 150, 3) for second in range(150, 300, 3)
    ]
    texts = [
        " ".join(word for position, word in enumerate(words) if position not in omitted)
        for omitted in omitted_positions
    ]
    result_df = jaccard_join(documents(spark, texts), count_links=False)
    assert result_df.groupBy("component_id").count().collect() == [(0, 2500)]
    representative_search_df, full_search_df = (args[0] for args, _ in search_calls)
    assert representative_search_df.filter("NOT is_query").count() < 100
    assert full_search_df.filter("is_query").isEmpty()


def test_shingles_are_written_once_per_searched_set_and_scanned_once(
    spark, monkeypatch
):
    write_calls = []
    words = generate_words("copied", 60)
    monkeypatch.setattr(
        DataFrameWriter, "parquet", record_calls(DataFrameWriter.parquet, write_calls)
    )
    texts = [" ".join(words)] * 20 + [
        " ".join(words[1:]),
        " ".join(generate_words("alone", 60)),
        None,
        "",
    ]

    result_df = jaccard_join(
        twice(documents(spark, {None: texts[0], **dict(enumerate(texts))}))
    )

    assert collect_clusters(result_df) == plain.compute_jaccard_clusters(
        dict(enumerate(texts)), 5, 0.8
    )
    outputs = [(writer._df, path) for (writer, path), _ in write_calls]
    assert {
        spark.read.parquet(path).count()
        for df, path in outputs
        if "shingles" in df.columns
    } == {2}
    (search_plan,) = (physical_plan(df) for df, _ in outputs if "partner" in df.columns)
    assert (
        sum(
            "FileScan" in line and "shingles#" in line
            for line in search_plan.splitlines()
        )
        == 1
    )


def test_one_file_per_task_applies_only_inside_context(spark):
    stored_df = store(spark.range(100, numPartitions=20), "parts")
    with one_file_per_task(spark):
        assert stored_df.select("id").rdd.getNumPartitions() == 20
    assert stored_df.select("id").rdd.getNumPartitions() < 20


def test_positional_filter_prunes_candidate_shards(spark, monkeypatch):
    search_calls = []
    monkeypatch.setattr(
        set_search,
        "search_in_tiles",
        record_calls(set_search.search_in_tiles, search_calls),
    )
    similar_pair = [range(100, 120), range(100, 121)]
    disjoint_set = range(200, 220)
    pruned_pair = [range(304, 324), [*range(300, 305), *range(400, 415)]]
    rows = [
        (n, len(shingles), 1, list(shingles))
        for n, shingles in enumerate([*similar_pair, disjoint_set, *pruned_pair])
    ]
    sets_df = spark.createDataFrame(
        rows, "id long, size long, copies long, shingles array<long>"
    )

    links_df = set_search.all_links(sets_df, Fraction(4, 5), tile_shingles=30_000)

    assert sorted(links_df.collect()) == [(0, 0, 1), (1, 0, 1)]
    (entries_df,) = (args[0] for args, _ in search_calls)
    assert sorted(row.id for row in entries_df.filter("is_query").collect()) == [
        0,
        1,
        2,
        3,
        4,
    ]


@pytest.mark.parametrize("similarity", [0.5, 0.75, 1])
def test_finds_all_links_between_small_sets_near_threshold(spark, similarity):
    texts = [" ".join(generate_words(n, 1 + n % 16, 16)) for n in range(300)]
    result_df = jaccard_join(
        documents(spark, texts), shingle_words=1, similarity=similarity
    )
    assert collect_clusters(result_df) == plain.compute_jaccard_clusters(
        dict(enumerate(texts)), 1, similarity
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i j",
        "A b c d e f g h i",
        "k l m n o p q r s",
        "k l m n o p q r",
    ]
    actual = collect_clusters(
        jaccard_join(documents(spark, texts), shingle_words=1, similarity=0.9)
    )
    assert actual == {0: (10, 0, 1), 1: (9, 0, 1), 2: (9, 2, 0), 3: (8, 3, 0)}


def test_duplicate_doc_id_resolves_to_text_that_sorts_last(spark):
    min_text = " ".join(["a", *generate_words(1, 30)])
    max_text = " ".join(["z", *generate_words(2, 30)])
    docs_df = documents(spark, [min_text, max_text, min_text]).union(
        documents(spark, [max_text, None])
    )
    assert collect_clusters(jaccard_join(docs_df)) == {
        0: (27, 0, 1),
        1: (27, 0, 1),
        2: (27, 2, 0),
    }


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_connected_components_handles_long_path_star_and_self_loops(spark):
    path = random.Random(2).sample(range(1000), 60)
    edges = [
        *zip(path, path[1:]),
        *((2500, leaf) for leaf in range(2000, 3000)),
        (4000, 4000),
    ]
    neighbours = {node: [] for edge in edges for node in edge}
    for left, right in edges:
        neighbours[left].append(right)
        neighbours[right].append(left)
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    ).collect()
    assert sorted(actual) == sorted(
        pair
        for pair in plain.find_connected_components(neighbours).items()
        if pair[0] != pair[1]
    )
