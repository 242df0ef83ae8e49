"""Tests for invariants shared by all document operators."""

import os
import re

import pytest
from pyspark.sql import DataFrameWriter

from dashledger.llm.decontamination import find_benchmark_overlaps
from dashledger.llm.jaccard_join import jaccard_join
from dashledger.llm.language import identify_languages, train_language_model
from dashledger.llm.line_dedup import drop_boilerplate_lines
from dashledger.llm.queries import training_mix
from dashledger.llm.substring_dedup import remove_repeated_passages
from dashledger.llm.token_counts import count_tokens
from dashledger.llm.toxicity import (
    infer_spans,
    sample_examples,
    tag_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import documents, generate_words
from tests.support import physical_plan, record_calls

NATIVE_OPERATORS = ("lines", "mixing")


def toxicity(table):
    examples = sample_examples(table, table.selectExpr("doc_id", "0 AS toxic"))
    return tag_toxicity(table, train_toxicity_model(infer_spans(examples)))


OPERATORS = {
    "lines": lambda table: drop_boilerplate_lines(table, min_pages=2).where(
        "n_lines_dropped > 0"
    ),
    "language": lambda table: identify_languages(table, train_language_model(table)),
    "toxicity": toxicity,
    "benchmark": lambda table: find_benchmark_overlaps(
        table, table.selectExpr("doc_id AS item_id", "text")
    ),
    "tokens": lambda table: count_tokens(
        table, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    ),
    "passages": remove_repeated_passages,
    "jaccard": jaccard_join,
    "mixing": training_mix,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_ignores_null_ids_and_uses_only_equi_joins(spark, monkeypatch, name):
    write_calls = []
    monkeypatch.setattr(
        DataFrameWriter, "parquet", record_calls(DataFrameWriter.parquet, write_calls)
    )
    text = " ".join(generate_words("any", 30))

    result = OPERATORS[name](documents(spark, {None: text, 1: text}, lang=["en", "en"]))

    assert [row.doc_id for row in result.collect()] == [1]
    plans = "\n".join(
        map(physical_plan, [result, *(args[0]._df for args, _ in write_calls)])
    )
    assert not re.search("CartesianProduct|NestedLoopJoin", plans)
    assert bool(re.search("Python|Pandas|Arrow", plans)) == (
        name not in NATIVE_OPERATORS
    )
