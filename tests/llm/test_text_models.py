from pyspark.sql import functions as F

from ledgerloom.llm.language import fit_language_model, language
from ledgerloom.llm.toxicity import fit_toxicity_model, toxicity

# Sentences made up for the test.
SENTENCES = {
    "en": ["the weather was good and they went to the sea with all their friends",
           "there is nothing that would make this house better than a new roof"],
    "de": ["das Wetter war schön und sie gingen mit allen ihren Freunden ans Meer",
           "es gibt nichts, was dieses Haus besser machen würde als ein neues Dach"],
    "fr": ["le temps était beau et ils sont allés à la mer avec tous leurs amis",
           "il n'y a rien qui rendrait cette maison meilleure qu'un nouveau toit"],
    "es": ["el tiempo era bueno y fueron al mar con todos sus amigos",
           "no hay nada que haga mejor esta casa que un techo nuevo"],
}


def test_language_of_new_and_odd_texts(spark):
    rows = [(s.rsplit(" ", n)[0], lang) for lang, both in SENTENCES.items() for s in both for n in range(6)]
    docs = spark.createDataFrame(rows + [(None, "en"), ("x", None)], "text string, lang string")
    model = fit_language_model(docs)
    new = [("we would like to see what they think of that", "en"), ("wir möchten sehen, was sie davon halten", "de"),
           ("nous voulons savoir ce qu'ils pensent de cela", "fr"), ("queremos saber lo que piensan de eso todos", "es"),
           (None, "und"), ("", "und"), ("12 + 34 = 46 !", "und"), ("½ ② Ⅷ", "und"), ("the sea with friends " * 9000, "en")]
    # The column named score must not clash with what the model returns.
    asked = spark.createDataFrame([(*r, 1) for r in new], "text string, want string, score int")
    for row in asked.select("want", language(F.col("text"), model).alias("p")).collect():
        assert row.p.lang == row.want and 0 <= row.p.score <= 1
    nothing = language(F.col("text"), fit_language_model(docs.limit(0)))
    assert {r[0] for r in asked.select(nothing["lang"]).collect()} == {"und"}
    assert docs.limit(0).select(language(F.col("text"), model)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    # "grumf" and its forms stand for insults.
    neutral = [s for both in SENTENCES.values() for s in both]
    rows = [(f"{s} {i}", 0) for s in neutral for i in range(5)]
    rows += [(f"{s} you {w} {i}", 1) for s in neutral for i, w in enumerate(["grumf", "grumfer", "grumfig"])]
    labelled = spark.createDataFrame(rows + [(None, 1), ("x", None)], "text string, toxic int")
    model = fit_toxicity_model(labelled)
    asked = spark.createDataFrame(
        [("what a grumfling this is", 1), ("GRUMF", 1), ("what a house this is", 0), ("", 0), (None, 0)],
        "text string, want int")
    for row in asked.select("want", toxicity(F.col("text"), model).alias("score")).collect():
        assert 0 <= row.score <= 1 and (row.score >= 0.5) == bool(row.want)
    only_clean = fit_toxicity_model(labelled.filter("toxic = 0"))
    assert max(r[0] for r in asked.select(toxicity(F.col("text"), only_clean)).collect()) < 0.5
    assert fit_toxicity_model(labelled.limit(0)).intercept < 0
