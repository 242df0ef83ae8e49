"""Builders for small test corpora. All texts are synthetic, and the edge cases are deliberately malformed."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id size count score weight host line lines row bucket hashes spans copies rank target toxic dropped".split()


def generate_words(seed, length, vocab_size=5000):
    """Generate a deterministic list of synthetic words."""
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocab_size), k=length)
    ]


def make_edge_case_texts():
    long_text = " ".join(generate_words("long", 60_000))
    return [
        None,
        "",
        " \t\r\n",
        "one",
        "One",
        "!?",
        "a b\x1cc\x85d É é 😀",
        "x " * 300,
        "x " * 40,
        long_text,
        long_text,
    ]


def documents(spark, texts, lang=None, source=None):
    """Build a multi-partition DataFrame with conflicting extra columns from a list of texts or a dict keyed by ID."""
    texts = texts if isinstance(texts, dict) else dict(enumerate(texts))
    columns = [
        list(texts),
        list(texts.values()),
        lang or [None] * len(texts),
        source or [None] * len(texts),
    ]
    return add_conflicting_columns(
        spark.createDataFrame(pa.table(columns, schema=DOCUMENTS_SCHEMA))
    )


def add_conflicting_columns(df):
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def twice(df):
    return df.union(df)


def sample(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def load_sample_texts(data_dir):
    return {row["doc_id"]: row["text"] for row in sample(data_dir, "documents")}


def collect_by_id(df, repeats=1):
    """Collect rows into a dict keyed by the first column, expecting ``repeats`` identical rows per key."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows) == repeats * len(rows_by_id)
    assert all(row == rows_by_id[row[0]] for row in rows)
    return rows_by_id
