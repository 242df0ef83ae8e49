import os
import random

import pytest
from tokenizers import Tokenizer

from dashledger.llm.queries import document_token_counts
from dashledger.llm.token_counts import count_tokens
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_texts,
    load_sample_texts,
    twice,
)

TEXT_FRAGMENTS = [
    *"aastdmlrve'''  \n\t\r1٣.!é漢😀\x00\x1c\x85  ́",
    "'re",
    "'ll",
    "'S",
    "<|endoftext|>",
]


def get_vocabulary_path(filename="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def count_tokens_reference(texts):
    strings = [text or "" for text in texts.values()]
    encodings = Tokenizer.from_file(get_vocabulary_path()).encode_batch_fast(
        strings, add_special_tokens=False
    )
    return {
        doc_id: (doc_id, len(text.encode()), len(encoding))
        for doc_id, text, encoding in zip(texts, strings, encodings)
    }


def test_sample_counts_match_reference_tokenizer(spark, sample_dir):
    expected = count_tokens_reference(load_sample_texts(sample_dir))
    assert collect_by_id(document_token_counts(spark, sample_dir)) == {
        n: (*row, row[2] > 1024) for n, row in expected.items()
    }


def test_counts_for_edge_cases_and_duplicates_match_reference_tokenizer(spark):
    rng = random.Random(6)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(4000)
    ]
    unicode_text = "".join(
        f"a{chr(code_point)} "
        for code_point in range(1, 0x20000, 7)
        if not 0xD800 <= code_point < 0xE000
    )
    long_runs = [
        "a" * 1001,
        "=" * 777,
        " " * 300,
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20_000)),
    ]
    texts = dict(
        enumerate([*make_edge_case_texts(), *random_texts, unicode_text, *long_runs])
    )
    assert collect_by_id(
        count_tokens(twice(documents(spark, texts)), get_vocabulary_path()), repeats=2
    ) == count_tokens_reference(texts)


def test_handles_empty_input_and_null_text(spark):
    assert count_tokens(documents(spark, []), get_vocabulary_path()).isEmpty()
    assert count_tokens(documents(spark, [None]), get_vocabulary_path()).collect() == [
        (0, 0, 0)
    ]


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), get_vocabulary_path("word_bpe_49k.json"))
