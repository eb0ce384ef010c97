"""Test language identification on held-out texts."""

import pytest
from pyspark.sql.functions import col, lit

from loadcast.llm.language import LanguageModel, identify_languages
from loadcast.llm.sampling import sample_per_class
from tests.comparison import values
from tests.llm.texts import SYLLABLES, documents, prose, table, with_edge_case_rows

SCHEMA = "doc_id long, text string, lang string"
LANGUAGES = list(SYLLABLES) * 40


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [(i, prose(i, 80, lang), lang) for i, lang in enumerate(LANGUAGES)]
    return LanguageModel.fit(
        table(
            spark,
            [*rows, (900, None, "void"), (901, "123", "void"), (902, "x", None)],
            SCHEMA,
        )
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rows = [(i, prose(1000 + i, 12, lang)) for i, lang in enumerate(LANGUAGES)]
    predictions = values(
        identify_languages(documents(spark, rows), model),
        "doc_id",
        "lang_pred",
        "accepted",
    )
    assert predictions == [(i, lang, True) for i, lang in enumerate(LANGUAGES)]
    assert sorted(model.dictionaries) == sorted(SYLLABLES)


def test_prediction_uses_full_text_and_ignores_case(spark, model):
    rows = [
        (1, f"{prose(1, 1000)} {prose(2, 50_000, 'south')}"),
        (2, prose(3, 20, "east").upper()),
    ]
    assert values(
        identify_languages(documents(spark, rows), model), "doc_id", "lang_pred"
    ) == [
        (1, "south"),
        (2, "east"),
    ]


def test_rejects_unknown_language(spark, model):
    df = documents(
        spark, [(1, "".join(chr(0x4E00 + i * 7919 % 3000) for i in range(400)))]
    )
    [prediction] = identify_languages(df, model).collect()
    assert prediction.lang_pred in SYLLABLES
    assert not prediction.accepted


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = with_edge_case_rows([prose(1), prose(2), prose(3), "½ € — 😀"])
    predictions = identify_languages(documents(spark, rows), model).collect()
    ids_without_letters = [
        doc_id for doc_id, text in rows if not any(map(str.isalpha, text or ""))
    ]
    assert len(predictions) == len(rows)
    assert (
        sorted(row.doc_id for row in predictions if row.lang_pred == "und")
        == ids_without_letters
    )
    assert all(0 <= row.score <= 1 for row in predictions)


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ("und", False)), ([(1, "a", "north")], ("north", True))]
)
def test_handles_fewer_than_two_languages(spark, rows, verdict):
    model = LanguageModel.fit(table(spark, rows, SCHEMA))
    assert values(
        identify_languages(documents(spark, [(1, "text")]), model),
        "lang_pred",
        "accepted",
    ) == [verdict]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_sample_is_bounded_and_keeps_all_rare_class_rows(spark):
    df = spark.range(5000).select(
        col("id").alias("doc_id"), (col("id") < 7).alias("is_rare")
    )
    sample = values(sample_per_class(df, "is_rare", 100), "doc_id")
    assert sample[:7] == [(doc_id,) for doc_id in range(7)]
    assert 80 < len(sample) < 140
    assert sample == values(
        sample_per_class(df.repartition(5), "is_rare", 100), "doc_id"
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_sample_covers_all_languages_with_skewed_doc_id(spark, doc_id):
    rows = [(i, prose(i, 80, lang), lang) for i, lang in enumerate(LANGUAGES)]
    rows += [(doc_id, prose(seed, 20), "north") for seed in range(300)]
    fitted_model = LanguageModel.fit(
        table(spark, rows, SCHEMA), documents_per_language=20
    )
    assert sorted(fitted_model.dictionaries) == sorted(SYLLABLES)
    assert fitted_model == LanguageModel.fit(
        table(spark, rows[::-1], SCHEMA), documents_per_language=20
    )


def test_sample_is_deduplicated_by_doc_id(spark):
    df = spark.range(90).select(
        (col("id") % 3).alias("doc_id"), lit("north").alias("lang"), "id"
    )
    assert values(sample_per_class(df, "lang", 100), "doc_id", "id") == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]
