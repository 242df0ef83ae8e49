"""Queries that run each operator with its production settings on a folder of corpus tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, regexp_replace, sha2, trim

from dashledger.llm.decontamination import find_benchmark_overlaps, flag_contaminated
from dashledger.llm.html_extraction import extract_main_text
from dashledger.llm.jaccard_join import jaccard_join
from dashledger.llm.language import identify_languages, train_language_model
from dashledger.llm.line_dedup import drop_boilerplate_lines
from dashledger.llm.mixing import mix_sources, length_preference, assign_cyclic_weights
from dashledger.llm.neighbours import find_nearest_neighbours
from dashledger.llm.substring_dedup import remove_repeated_passages
from dashledger.llm.tables import is_held_out, read_corpus_table
from dashledger.llm.token_counts import count_tokens
from dashledger.llm.toxicity import (
    ToxicityModel,
    infer_spans,
    sample_examples,
    tag_toxicity,
    train_toxicity_model,
)

CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (3, 1, 2)

# DuckDB SQL equivalent of ``boilerplate_free_texts``.
BOILERPLATE_FREE_TEXTS_SQL = """
WITH split AS (
    SELECT doc_id, source, count(*) OVER (PARTITION BY source) AS pages, string_split(text, chr(10)) AS lines
    FROM documents),
lines AS (SELECT doc_id, source, pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
counted AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content,
           count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS holders
    FROM lines),
judged AS (SELECT doc_id, line, place, content <> '' AND holders >= 3 AND holders / pages > 0.02 AS goes FROM counted)
SELECT doc_id, source,
       if(d.text IS NULL, NULL, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS text,
       count(*) FILTER (d.text <> '') AS n_lines, count(*) FILTER (goes) AS n_lines_dropped
FROM documents d LEFT JOIN judged USING (doc_id) GROUP BY doc_id, source, d.text"""


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20, searching all embeddings."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def boilerplate_free_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines that repeat across documents from the same source."""
    cleaned = drop_boilerplate_lines(read_corpus_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_lines_dropped")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with a model fitted on the training split."""
    documents = read_corpus_table(spark, folder, "documents")
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in the training split."""
    labels = read_corpus_table(spark, folder, "labels").filter(~is_held_out())
    return train_toxicity_model(
        infer_spans(
            sample_examples(read_corpus_table(spark, folder, "documents"), labels)
        )
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the toxicity score and toxic spans of every document."""
    tagged = tag_toxicity(
        read_corpus_table(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    return tagged.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "spans"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    documents = read_corpus_table(spark, folder, "documents")
    overlaps = find_benchmark_overlaps(
        documents, read_corpus_table(spark, folder, "benchmark")
    )
    return flag_contaminated(documents, overlaps)


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length.

    ``tokenizer_folder`` defaults to ``$TOKENIZER_DIR``.
    """
    vocabulary_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    counts = count_tokens(
        read_corpus_table(spark, folder, "documents"), vocabulary_path
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every HTML page."""
    extracted = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's spans that duplicate earlier documents, with a SHA-256 digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, folder, "documents"), window=13
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        "removed",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return jaccard_join(
        read_corpus_table(spark, folder, "documents"), shingle_words=3, similarity=0.9
    )


def training_mix(documents: DataFrame) -> DataFrame:
    """Compute the copies of each document in a mix 1.5 times the corpus size, capped at two per document."""
    weights = assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return mix_sources(
        documents, weights, budget=1.5, max_copies=2, preference=length_preference()
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training mix from all documents."""
    return training_mix(read_corpus_table(spark, folder, "documents"))
