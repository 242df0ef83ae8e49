import duckdb
from pyspark.sql.functions import lit

from dashledger.llm.html_extraction import extract_host
from dashledger.llm.line_dedup import drop_boilerplate_lines
from dashledger.llm.queries import BOILERPLATE_FREE_TEXTS_SQL, boilerplate_free_texts
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    documents,
    make_edge_case_texts,
    twice,
)
from tests.support import to_multiset


def test_sample_output_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(BOILERPLATE_FREE_TEXTS_SQL).to_arrow_table()
    assert sum(expected["n_lines_dropped"].to_pylist()) > 0
    assert to_multiset(boilerplate_free_texts(spark, sample_dir)) == to_multiset(
        expected
    )


def test_drops_only_lines_above_per_host_frequency_threshold(spark):
    texts = [
        "Menu\nhalf\n\nown 0\nMenu",
        " Menu\r\nhalf\n\n",
        "Menu",
        "echo\necho\necho\n",
        "Menu\nalone",
    ]
    urls = [
        "https://a.example/1",
        "http://A.example:80/2",
        "a.example/3",
        "//a.example?4",
        "https://b.example/",
    ]
    actual = collect_by_id(
        drop_boilerplate_lines(
            documents(spark, texts, source=urls),
            extract_host("source"),
            0.5,
            min_pages=2,
        )
    )
    assert [
        (actual[n].text, actual[n].n_lines, actual[n].n_lines_dropped) for n in range(5)
    ] == [
        ("half\n\nown 0", 5, 2),
        ("half\n\n", 4, 1),
        ("", 1, 1),
        (texts[3], 4, 0),
        (texts[4], 2, 0),
    ]


def test_rows_with_same_doc_id_are_cleaned_independently(spark):
    site_df = documents(
        spark, ["Menu\nfirst", "Menu\nsecond", "Menu\nthird"], source=["a"] * 3
    )
    duplicate_ids_df = documents(
        spark, ["keep\nboth", "Menu\nsecond"], source=["a", "b"]
    )
    cleaned = (
        drop_boilerplate_lines(site_df.union(duplicate_ids_df))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(cleaned) == [
        (0, "first"),
        (0, "keep\nboth"),
        (1, "Menu\nsecond"),
        (1, "second"),
        (2, "third"),
    ]


def test_handles_edge_cases_and_duplicates_without_host(spark):
    many_lines = "\n".join(f"line {n}" for n in range(40_000))
    texts = [*make_edge_case_texts()[:3], f"Menu\n{many_lines}", "Menu"]
    docs_df = documents(spark, texts).withColumn("n_lines", lit("replaced"))
    actual = collect_by_id(drop_boilerplate_lines(twice(docs_df)), repeats=2)
    assert [actual[n].text for n in range(5)] == [*texts[:3], many_lines, ""]
    assert [actual[n].n_lines for n in range(5)] == [0, 0, 2, 40_001, 1]
    assert {actual[0][name] for name in CONFLICTING_COLUMNS} == {"extra"}
    assert drop_boilerplate_lines(documents(spark, [])).isEmpty()
