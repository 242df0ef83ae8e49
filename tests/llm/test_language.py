import pytest

from dashledger.llm.language import identify_languages, train_language_model
from dashledger.llm.queries import document_languages
from tests.llm.corpus import collect_by_id, documents, sample, twice

ENGLISH = "the weather is rather fine this morning"
RUSSIAN = "сегодня утром стоит хорошая погода"


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = collect_by_id(document_languages(spark, sample_dir))
    held_out = [
        row
        for row in sample(sample_dir, "documents")
        if predictions[row["doc_id"]].held_out
    ]
    assert len(held_out) > 200
    assert sum(
        predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out
    ) >= 0.98 * len(held_out)
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_classifies_edge_cases_and_duplicates_using_full_text(spark):
    model = train_language_model(
        documents(spark, [ENGLISH, RUSSIAN, None, "xyz"], lang=["en", "ru", "de", None])
    )
    texts = [
        None,
        "",
        "12 !? ́",
        "THE WEATHER",
        "погода",
        f"{ENGLISH} " * 5000 + f"{RUSSIAN} " * 20_000,
    ]
    predictions = collect_by_id(
        identify_languages(twice(documents(spark, texts)), model), repeats=2
    )
    assert model.languages == ("en", "ru")
    assert [predictions[n].lang_pred for n in range(6)] == [
        "und",
        "und",
        "und",
        "en",
        "ru",
        "ru",
    ]
    assert [round(predictions[n].score, 3) for n in range(6)] == [0, 0, 0, 1, 1, 1]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs_df = documents(spark, [ENGLISH])
    tied_model = train_language_model(
        documents(spark, [ENGLISH, ENGLISH], lang=["b", "a"])
    )
    assert identify_languages(docs_df, tied_model).collect() == [(0, "a", 0.5)]
    assert identify_languages(
        docs_df, train_language_model(documents(spark, []))
    ).collect() == [(0, "und", 0.0)]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="room for 2 languages"):
        train_language_model(
            documents(spark, ["a", "b", "c"], lang=["a", "b", "c"]), hash_bits=23
        )
