"""These tests use made-up words as placeholders for toxic terms."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import documents, generate_words


def write_corpus(corpus_dir, docs_df, toxicity_labels, benchmark_items):
    docs_df.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    label_columns = [
        pa.array(toxicity_labels, pa.int64()),
        pa.array(toxicity_labels.values(), pa.int32()),
    ]
    pq.write_table(
        pa.table(label_columns, ["doc_id", "toxic"]), corpus_dir / "labels.parquet"
    )
    benchmark_columns = [
        pa.array(range(len(benchmark_items)), pa.int64()),
        pa.array(benchmark_items, pa.string()),
    ]
    pq.write_table(
        pa.table(benchmark_columns, ["item_id", "text"]),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    def make_text(seed, *inserted_words):
        return " ".join(
            [
                *generate_words(seed, 40, 300),
                *inserted_words,
                *generate_words(f"{seed} again", 40, 300),
            ]
        )

    benchmark_item = " ".join(generate_words("item", 20))
    texts = {
        n: make_text(n, "grumbak", "snorfy") if n < 30 else make_text(n)
        for n in range(150)
    }
    texts |= {n: f"Accept our cookies\n{make_text(n)}" for n in range(150, 170)}
    texts |= {
        170: make_text(40),
        171: make_text(41) + " more",
        172: make_text(172, benchmark_item),
        173: None,
        174: "",
    }
    input_df = documents(spark, texts, source=[("a", "b", None)[n % 3] for n in texts])
    labels = {n: int(n < 30) for n in range(5, 160)}
    corpus_dir = write_corpus(
        tmp_path,
        input_df.union(input_df.filter("doc_id = 50")),
        labels,
        [benchmark_item],
    )

    docs_df, removed_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        output_df = spark.read.parquet(f"{corpus_dir}/{name}")
        assert output_df.schema == docs_df.schema
        removed_ids.append(
            sorted(
                row.doc_id
                for row in docs_df.select("doc_id")
                .exceptAll(output_df.select("doc_id"))
                .collect()
            )
        )
        docs_df = output_df
    assert removed_ids == [list(range(30)), [], [50, 170, 171], [172]]
    assert docs_df.filter("doc_id = 150").select("text", "n_chars").first() == (
        make_text(150),
        len(make_text(150)),
    )

    mix = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).collect()
    assert (
        len({(row.doc_id, row.copy_no) for row in mix}) == len(mix) in range(208, 213)
    )
    assert set(Counter(row.doc_id for row in mix).values()) == {1, 2}


def test_drop_near_duplicates_keeps_compared_row_per_id_and_all_null_id_rows(spark):
    rows = [
        ("b", "one", 1),
        ("a", "two", 1),
        ("b", "two", 1),
        (None, "three", None),
        (None, "four", None),
    ]
    docs_df = spark.createDataFrame(rows, "source string, text string, doc_id long")
    assert Counter(
        corpus_pipeline.drop_near_duplicates(spark, docs_df, "").collect()
    ) == Counter(rows[2:])


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents(spark, []), {}, [])
    ).isEmpty()
