"""One query per operator: each reads a folder's tables and applies the operator to all rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import benchmark_hits as benchmark
from ledgerloom.llm import (byte_pairs, chunked_tokens, collocations, language, near_duplicates, toxicity, url_filter,
                            vector_search)
from ledgerloom.llm.main_text import main_text
from ledgerloom.llm.personal_data import KINDS, fit_proposal_model, with_personal_data

VOCABULARY_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
PHRASES_PER_LANGUAGE = 2_000

SITE_RULES = (
    url_filter.SiteRule("block", "net"),
    url_filter.SiteRule("allow", "example.net", "/en/"),
    url_filter.SiteRule("block", "example.com", "/de/"),
    url_filter.SiteRule("allow", "org", "/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return vector_search.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    passes = benchmark.benchmark_passes(_table(spark, folder, "benchmark"))
    found = _table(spark, folder, "documents").select(
        "doc_id", benchmark.benchmark_hits(F.col("text"), passes).alias("found"))
    n_hit = benchmark.hit_words(F.col("found"))
    return found.select("doc_id", "found.n_words", n_hit.alias("n_hit"),
                        F.size("found.items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"),
                                           likeness=near_duplicates.Likeness(shingle_words=2))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model fitted on four fifths of them."""
    documents = _table(spark, folder, "documents")
    model = language.fit_language_model(documents.filter(~held_out()))
    return documents.select("doc_id", held_out().alias("held_out"),
                            language.language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, by a model fitted on labelled ones among four fifths. Labels are
    sampled by id first, so only the sampled documents' texts are looked up."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").filter(~held_out()).select("doc_id", "toxic")
    sampled = toxicity.sampled_labels(labels)
    model = toxicity.fit_toxicity_model(documents.select("doc_id", "text").join(F.broadcast(sampled), "doc_id"))
    return documents.select("doc_id", held_out().alias("held_out"),
                            toxicity.toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return _table(spark, folder, "pages").select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of each web page is allowed or blocked, and by which site rule."""
    pages = _table(spark, folder, "pages").select(
        "page_id", url_filter.host_of(F.col("url")).alias("host"), url_filter.path_of(F.col("url")).alias("path"),
        url_filter.vocabulary_hits(F.col("url")).alias("hits"))
    fitting = url_filter.site_rule(F.col("host"), F.col("path"), SITE_RULES)
    return pages.withColumn("fitting", fitting).select(
        "page_id", "host", "path", F.col("fitting.rule").alias("rule"),
        F.coalesce("fitting.verdict", url_filter.vocabulary_verdict(F.col("hits"))).alias("verdict"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: counts and spans by rule, and all spans."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = with_personal_data(documents, fit_proposal_model(documents)).select("doc_id", "personal_data")

    def spans(kind: str, which: str) -> Column:
        return F.transform(F.col("personal_data")[kind][which],
                           lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    def listed(which: str) -> Column:
        return F.array_join(F.concat(*[spans(kind, which) for kind in KINDS]), ",")

    counts = [F.size(F.col("personal_data")[kind]["rules"]).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("rules"), 256).alias("base_sha256"),
                        listed("all").alias("spans"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of each document, and digests of its token ids and of the text they decode to."""
    words = vocabulary()
    encoded = _table(spark, folder, "documents").select(
        "doc_id", byte_pairs.token_ids(F.col("text"), words).alias("ids"))
    decoded = encoded.select("doc_id", "ids", byte_pairs.decoded_text(F.col("ids"), words).alias("decoded"))
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases of two or three words that belong together most."""
    found = collocations.strongest(collocations.collocations(_table(spark, folder, "documents")), PHRASES_PER_LANGUAGE)
    return found.select(F.col("label").alias("lang"), F.col("rank").cast("bigint").alias("rank"),
                        "phrase", "a", "l", "r", "n", "score")


def document_ranked_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of each document by a table of ranks, and digests of its packed ids and of the bytes they decode to."""
    ranks = byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    ids = F.col("ids")
    return chunked_tokens.token_ids(_table(spark, folder, "documents"), ranks).select(
        "doc_id", F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(chunked_tokens.packed_ids(ids, ranks), 256).alias("ids_sha256"),
        F.sha2(chunked_tokens.decoded_bytes(ids, ranks), 256).alias("decoded_sha256"))
