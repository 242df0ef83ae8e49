import hashlib

from dashledger.llm.queries import repeated_passages
from dashledger.llm.substring_dedup import remove_repeated_passages
from tests.llm import plain
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_texts,
    generate_words,
    load_sample_texts,
    twice,
)


def test_sample_output_matches_reference_implementation(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    actual = collect_by_id(repeated_passages(spark, sample_dir))
    for doc_id, expected_words in plain.remove_duplicate_spans(texts, 13).items():
        word_count = len(plain.words(texts[doc_id]))
        assert actual[doc_id][1:4] == (
            word_count,
            word_count - len(expected_words),
            hashlib.sha256(" ".join(expected_words).encode()).hexdigest(),
        )


def test_merges_windows_into_intervals_and_preserves_whitespace(spark):
    texts = {-5: "a b c d\na b c", 2**62: "x\ta b c d  y\nz b c d", 7: "A b c"}
    actual = collect_by_id(remove_repeated_passages(documents(spark, texts), window=3))
    assert actual[2**62][1:] == (10, 7, [(1, 5), (7, 10)], "x\ty\nz ")
    assert [actual[doc_id].text for doc_id in (-5, 7)] == [texts[-5], texts[7]]


def test_handles_edge_cases_duplicates_and_high_frequency_passage(spark):
    passage = generate_words("passage", 55)
    overlapping_texts = [
        " ".join(
            generate_words(n, n % 7, 2) + passage[n % 3 :] + generate_words(n, 30, 2)
        )
        for n in range(300)
    ]
    texts = dict(enumerate(make_edge_case_texts() + overlapping_texts))
    actual = collect_by_id(
        remove_repeated_passages(twice(documents(spark, texts))), repeats=2
    )
    assert {
        doc_id: plain.words(row.text) for doc_id, row in actual.items()
    } == plain.remove_duplicate_spans(texts, 13)


def test_handles_empty_input_null_text_and_null_id(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
    assert remove_repeated_passages(
        documents(spark, {1: None, None: "no id"})
    ).collect() == [(1, 0, 0, [], "")]
