import os

from corpus_pipeline import known_languages, one_of_each_group, without_personal_data
from tests.conftest import folder
from tests.llm.test_personal_data import texts_with_unsigned_numbers
from tests.llm.test_text_models import SENTENCES

SCHEMA = "doc_id bigint, text string, lang string"


def kept_ids(stage, spark, docs):
    return sorted(r.doc_id for r in stage(spark, docs, "").select("doc_id").collect())


def test_texts_stay_where_no_language_is_labelled(spark):
    texts = [SENTENCES["en"][0], "\u4e16\u754c", "12 + 34", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    assert kept_ids(known_languages, spark, docs) == [0, 1]


def test_predicted_language_decides(spark):
    # Sentences made up for the test.
    italian = ["il tempo era bello e sono andati al mare con tutti gli amici",
               "non c'è niente che renderebbe questa casa migliore di un tetto nuovo"]
    rows = [(s.rsplit(" ", n)[0], lang) for lang, both in {**SENTENCES, "it": italian}.items() for s in both for n in range(6)]
    wanted = [i for i, (_, lang) in enumerate(rows) if lang != "it"]
    # The last two have no label: one is wanted, one is in a script that no labelled text has.
    rows += [("they went to the house with all their friends", None), ("они пошли к морю со всеми друзьями", None)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA)
    assert kept_ids(known_languages, spark, docs) == [*wanted, len(rows) - 2]


def test_clean_documents_stay(spark):
    docs = spark.read.parquet(os.path.join(folder("sf0.01"), "documents.parquet"))
    with_letters = docs.filter(docs.text.rlike(r"\p{L}")).count()
    assert known_languages(spark, docs, "").count() >= 0.998 * with_letters


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "abcd")
    rows = [(1, a), (1, a), (None, a), (2, b), (3, b), (3, c), (None, d), (None, d), (5, b + " more")]
    docs = spark.createDataFrame([(*r, "en") for r in rows], SCHEMA)
    found = [(r.doc_id, r.text) for r in one_of_each_group(spark, docs, "").collect()]
    assert sorted(found, key=lambda r: r[1]) == [(1, a), (2, b), (3, c), (None, d)]


def test_numbers_stay_that_are_no_surer_than_required(spark):
    docs = texts_with_unsigned_numbers(spark).selectExpr("1L AS doc_id", "text")
    clean = without_personal_data(spark, docs, "").filter("text LIKE 'call%'")
    texts = {r.text for r in clean.collect()}
    assert "call (205) 555-0105 now" in texts and "call [PHONE] now" in texts
