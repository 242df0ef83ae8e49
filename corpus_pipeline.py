"""Build a training mix from raw documents: toxicity filtering, line and near deduplication, decontamination, mixing.

Each stage consumes the previous stage's output. All but the last preserve their input columns, including extra ones.
Rows with null or empty text, or without an id, pass the filters but are excluded from the mix. Duplicate rows are
treated identically until near deduplication, which keeps one. Ties are broken by the smallest id, and an empty input
produces an empty mix.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, length, lit, sequence, struct

from dashledger.llm.decontamination import find_benchmark_overlaps
from dashledger.llm.jaccard_join import jaccard_join
from dashledger.llm.line_dedup import drop_boilerplate_lines
from dashledger.llm.queries import toxicity_model, training_mix
from dashledger.llm.tables import deduplicate_by_id, read_corpus_table, store
from dashledger.llm.toxicity import tag_toxicity


def _exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join on the rejected ids, materialized first so Spark can broadcast a small set and not shuffle the text."""
    rejected_ids = store(rejected_df.select("doc_id").distinct(), "rejected")
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted toxic by a model trained on the labelled documents in ``sf_dir``."""
    return _exclude_documents(
        docs, tag_toxicity(docs, toxicity_model(spark, sf_dir)).filter("predicted = 1")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source and recompute ``n_chars``. No documents are dropped."""
    other_columns = struct("*").dropFields("text").alias("rest")
    cleaned_df = drop_boilerplate_lines(
        docs.select("doc_id", "source", "text", other_columns)
    )
    row = (
        col("rest")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return cleaned_df.select(*(row[name].alias(name) for name in docs.columns))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    clusters_df = jaccard_join(docs, shingle_words=5, similarity=0.8, count_links=False)
    return _exclude_documents(
        deduplicate_by_id(docs), clusters_df.filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``."""
    return _exclude_documents(
        docs,
        find_benchmark_overlaps(docs, read_corpus_table(spark, sf_dir, "benchmark")),
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix with one row per sampled copy of a document, numbered from 1 in ``copy_no``."""
    sampled_df = training_mix(docs).filter("copies > 0")
    copies_df = sampled_df.select(
        "doc_id", explode(sequence(lit(1), "copies")).alias("copy_no")
    )
    return docs.drop("copy_no").join(copies_df, "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
