"""Language identification: held-out accuracy on the test tables, and odd rows made up for the tests."""

from souk.llm.language_id import identify_languages, learn_languages
from souk.llm.queries import predicted_languages
from tests.conftest import data_dir

DOCS = "doc_id long, text string, lang string, lang_score string"


def test_languages_of_held_out_documents(spark):
    path = data_dir("sf0.01")
    docs = spark.read.parquet(f"{path}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    held_out = predicted_languages(spark, path).where("held_out").join(docs, "doc_id")
    assert held_out.where("lang_pred = lang").count() >= 0.98 * held_out.count() > 0


def test_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en", "x"), (2, "der Hund und die Katze", "de", None), (3, "no language", None, None),
            (4, None, "fr", None), (5, "12 !?", "xx", None)]
    model = learn_languages(spark.createDataFrame(rows, DOCS))
    assert model.languages == ["de", "en"]
    asked = [(1, "The dog, the cat", "s", "x"), (2, "DIE KATZE " * 200_000, None, "x"), (3, None, None, None), (4, "", None, None),
             (5, " 12 \n", None, None), (None, "the", None, None), (1, "The dog, the cat", "s", "x")]
    found = identify_languages(spark.createDataFrame(asked, DOCS), model).collect()
    assert [r.lang_pred for r in found] == ["en", "de", "und", "und", "und", "en", "en"]
    assert all(0 <= r.lang_score <= 1 for r in found) and [r.lang_score for r in found[2:5]] == [0, 0, 0]


def test_no_documents(spark):
    none = spark.createDataFrame([], DOCS)
    model = learn_languages(none)
    assert model.languages == [] and identify_languages(none, model).count() == 0
    assert identify_languages(spark.createDataFrame([(1, "the", "en", "x")], DOCS), model).first().lang_pred == "und"
