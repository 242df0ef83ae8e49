import pytest
from pyspark.sql.functions import spark_partition_id

from dashledger.llm import skew
from dashledger.llm.decontamination import find_benchmark_overlaps
from dashledger.llm.jaccard_join import jaccard_join
from dashledger.llm.line_dedup import drop_boilerplate_lines
from dashledger.llm.queries import training_mix
from dashledger.operators.ordering import join_null_safe
from tests.llm import plain
from tests.llm.corpus import collect_by_id, documents, generate_words
from tests.support import to_multiset


@pytest.fixture
def early_salting(monkeypatch):
    """Lower the hot-key threshold so that small test inputs trigger salting."""
    monkeypatch.setattr(skew, "HOT_ROWS", 3)
    monkeypatch.setattr(skew, "SALTS", 64)


def skewed_tables(spark):
    """Return a skewed DataFrame (1/3 of keys are 0, 1/3 are null) and a lookup table with a narrower key type."""
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(-1, 2000).selectExpr(
        "int(nullif(id, -1)) AS key", "explode(array('a', 'b')) AS value"
    )
    return skewed_df, lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, early_salting, how):
    skewed_df, lookup_df = skewed_tables(spark)
    salted_df = skew.join_salted(skewed_df, lookup_df, ["key"], "id", how)
    assert to_multiset(salted_df) == to_multiset(
        join_null_safe(skewed_df, lookup_df, ["key"], how)
    )


def test_salting_spreads_hot_keys_across_partitions_without_aqe(
    spark, configure, early_salting
):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 16,
        }
    )
    joined_df = skew.join_salted(*skewed_tables(spark), ["key"], "id", "left_semi")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 16
    assert max(partition_sizes) < 400


def test_drops_boilerplate_from_all_pages_of_hot_host(spark, early_salting):
    pages_df = documents(spark, [f"Home\nstory {n}\nAbout" for n in range(100)])
    cleaned = collect_by_id(drop_boilerplate_lines(pages_df).select("doc_id", "text"))
    assert {n: row.text for n, row in cleaned.items()} == {
        n: f"story {n}" for n in range(100)
    }


def test_detects_benchmark_overlap_shared_by_all_documents(spark, early_salting):
    item_words = generate_words("item", 15)
    contaminated_df = documents(
        spark, [" ".join([*generate_words(n, n), *item_words]) for n in range(40)]
    )
    benchmark_df = spark.createDataFrame(
        [("first", " ".join(item_words))], "item_id string, text string"
    )
    assert sorted(find_benchmark_overlaps(contaminated_df, benchmark_df).collect()) == [
        (n, "first", 15) for n in range(40)
    ]


def test_training_mix_meets_target_for_hot_source(spark, early_salting):
    mix = collect_by_id(training_mix(documents(spark, ["one two"] * 100)))
    assert (len(mix), sum(row.taken for row in mix.values())) == (100, 300)


def test_salting_preserves_links_between_exact_and_near_duplicates(
    spark, early_salting
):
    words = generate_words("original", 120)
    texts = (
        [" ".join(words)] * 20
        + [" ".join([*words, f"no{n}"]) for n in range(20)]
        + [None] * 10
    )
    texts += [
        " ".join(words[:position] + words[position + 1 :])
        for position in range(0, 120, 4)
    ]
    actual = {
        doc_id: row[1:]
        for doc_id, row in collect_by_id(jaccard_join(documents(spark, texts))).items()
    }
    assert actual == plain.compute_jaccard_clusters(dict(enumerate(texts)), 5, 0.8)
