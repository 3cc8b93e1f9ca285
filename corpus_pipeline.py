"""Prepares a corpus of documents for training a language model.

Five stages run one after another, each over everything that the one before it kept. A stage
takes documents with the columns doc_id and text and returns them with the same columns; the
last returns tokens. Every stage is written as Parquet and read again, so a lost executor
costs no more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.benchmark_hits import benchmark_hits, benchmark_passes
from ledgerloom.llm.byte_pairs import decoded_text, token_ids
from ledgerloom.llm.language import fit_language_model, language
from ledgerloom.llm.near_duplicates import near_duplicates
from ledgerloom.llm.personal_data import fit_proposal_model, redacted, with_personal_data
from ledgerloom.llm.queries import vocabulary
from ledgerloom.plans.materialize import materialize
from ledgerloom.session import new_run_folder


# Languages that the training data is meant to hold, and the score below which a text counts as none of
# them. Texts in other scripts score lower than even very short ones in these languages.
WANTED_LANGUAGES = ("de", "en", "es", "fr")
LEAST_LANGUAGE_SCORE = 0.4


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose predicted language is wanted and sure enough. Where no document has
    a label to learn languages from, all texts with letters stay. Null texts go."""
    model = fit_language_model(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language(F.col("text"), model)
    return (docs.withColumn("predicted_language", found)
            .filter(F.col("predicted_language.lang").isin(*WANTED_LANGUAGES)
                    & (F.col("predicted_language.score") >= LEAST_LANGUAGE_SCORE))
            .select(docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row, one with the smallest id, of every group of near duplicates.

    Rows are told apart by a key of their own, so ids may be null or occur more than once.
    """
    keyed = materialize(docs.withColumn("row_key", F.monotonically_increasing_id()))
    ids = keyed.select("row_key", "doc_id")
    groups = near_duplicates(keyed, "row_key").select(F.col("doc_id").alias("row_key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = groups.join(ids, "row_key").groupBy("component_id").agg(first.alias("row_key")).select("row_key")
    return keyed.join(kept, "row_key", "left_semi").select(docs.columns)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that hold a passage of a benchmark item."""
    passes = benchmark_passes(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.filter(F.size(benchmark_hits(F.col("text"), passes)["hits"]) == 0)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind, such as ``[EMAIL]``. ``n_chars`` follows the text."""
    found = with_personal_data(docs, fit_proposal_model(docs))
    clean = found.withColumn("text", redacted(F.col("text"), F.col("personal_data")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and whether they decode to exactly its text."""
    words = vocabulary()
    encoded = docs.select("doc_id", "text", token_ids(F.col("text"), words).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids",
                          (decoded_text(F.col("ids"), words) == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each_group),
    ("benchmarks", free_of_benchmarks),
    ("personal data", without_personal_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of the documents in ``sf_dir`` that all stages keep."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
