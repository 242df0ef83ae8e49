import itertools
import random

import pytest

from dashledger.llm.decontamination import find_benchmark_overlaps, flag_contaminated
from dashledger.llm.queries import benchmark_contamination
from tests.llm import plain
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_texts,
    generate_words,
    sample,
    load_sample_texts,
    twice,
    add_conflicting_columns,
)


def benchmark(spark, items):
    return add_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def substitute_words(words, positions):
    return " ".join(
        "other" if position in positions else word
        for position, word in enumerate(words)
    )


def test_flags_sample_documents_that_contain_benchmark_items(spark, sample_dir):
    items = {row["item_id"]: row["text"] for row in sample(sample_dir, "benchmark")}
    actual = collect_by_id(benchmark_contamination(spark, sample_dir))
    assert any(row.contaminated for row in actual.values())
    for doc_id, text in load_sample_texts(sample_dir).items():
        if actual[doc_id].contaminated:
            assert plain.shares_passage(text, items[actual[doc_id].item_id])
        else:
            assert not any(item in text for item in items.values())


def test_matches_with_up_to_two_substitutions_but_not_three(spark):
    item = generate_words("item", 13)
    cases = [
        positions
        for count in range(4)
        for positions in itertools.combinations(range(13), count)
    ]
    docs = documents(
        spark,
        [f"before {substitute_words(item, positions)} after" for positions in cases],
    )
    actual = find_benchmark_overlaps(
        docs, benchmark(spark, [(7, " ".join(item))])
    ).collect()
    assert sorted(actual) == [
        (n, 7, 13 - len(positions))
        for n, positions in enumerate(cases)
        if len(positions) < 3
    ]


def test_partial_overlaps_match_brute_force_across_item_lengths(spark):
    rng = random.Random(4)
    items = [
        generate_words(length, length, 30) for length in (3, 7, 8, 12, 13, 14, 25, 40)
    ]
    spans = (
        substitute_words(
            rng.choice(items)[rng.randrange(3) :], rng.sample(range(40), 6)
        )
        for _ in range(150)
    )
    texts = [
        ", ".join(
            [*generate_words(n, n % 5, 30), span.upper(), *generate_words(n, n % 3, 30)]
        )
        for n, span in enumerate(spans)
    ]
    items = list(enumerate(map(" ".join, items)))
    actual = find_benchmark_overlaps(
        documents(spark, texts), benchmark(spark, items)
    ).collect()
    expected = [
        (n, key)
        for n, text in enumerate(texts)
        for key, item in items
        if plain.shares_passage(text, item)
    ]
    assert sorted(row[:2] for row in actual) == expected != []


def test_handles_edge_cases_and_duplicates_in_documents_and_benchmark(spark):
    item = " ".join(generate_words("item", 20))
    null_id_item = " ".join(generate_words("unnamed", 15))
    texts = [
        f"{make_edge_case_texts()[-1]} {item}",
        null_id_item,
        f"{null_id_item} {item}",
        *make_edge_case_texts(),
    ]
    docs = twice(documents(spark, texts))
    items = benchmark(
        spark,
        [(5, item), (4, item), (4, item), (None, null_id_item), (1, None), (2, "")],
    )
    actual = collect_by_id(
        flag_contaminated(docs, find_benchmark_overlaps(docs, items)), repeats=2
    )
    assert [actual[n][1:] for n in range(3)] == [
        (True, 1, 4, 20),
        (True, 1, None, 15),
        (True, 2, 4, 20),
    ]
    assert {actual[n][1:] for n in range(3, len(texts))} == {(False, 0, None, 0)}
    assert find_benchmark_overlaps(documents(spark, []), items).isEmpty()
    assert find_benchmark_overlaps(docs, benchmark(spark, [])).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap(spark):
    with pytest.raises(ValueError, match="miss 13 words"):
        find_benchmark_overlaps(
            documents(spark, []), benchmark(spark, []), max_substitutions=3
        )
