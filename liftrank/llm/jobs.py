"""The corpus operators applied to a folder of tables: each job takes ``(spark, folder)``.

``folder`` holds ``documents.parquet``, ``pages.parquet`` and ``labels.parquet``.
Intermediate tables go to the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftrank.llm.bpe import decode_bpe, encode_bpe
from liftrank.llm.exact_dedup import content_keys, exact_duplicates
from liftrank.llm.html_text import extract_main_text
from liftrank.llm.language import fit_languages, identify_language
from liftrank.llm.line_dedup import repeated_lines
from liftrank.llm.ngram_join import near_duplicates
from liftrank.llm.packing import pack_documents
from liftrank.llm.quality import fit_quality, score_quality
from liftrank.llm.syncmers import compare_with_edits
from liftrank.llm.toxicity import fit_toxicity, score_toxicity
from liftrank.llm.url_trust import Rule, judge_urls
from liftrank.sources.tables import read_table

URL_RULES = (
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
)


def bpe_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    docs = read_table(spark, folder, "documents")
    encoded = docs.select("doc_id", encode_bpe(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode_bpe(F.col("ids")), 256).alias("decoded_sha256"),
    )


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_documents(read_table(spark, folder, "documents"))


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return exact_duplicates(content_keys(read_table(spark, folder, "documents")).checkpoint())


def fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, held against an edited copy and against the next document."""
    return compare_with_edits(read_table(spark, folder, "documents"))


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL allowed or blocked, by rule or by its host's standing in the link graph."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from the toxicity model, to measure it on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, from a model that saw no held-out label."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(~is_held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score_toxicity(F.col("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.sentences")


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being of good quality, and whether it is kept."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", score_quality(F.col("text"), F.col("lang"), F.col("source"), model).alias("score"))
    return scored.withColumn("kept", F.col("score") >= 0.5)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near-duplicates, and how many documents it is linked with."""
    return near_duplicates(read_table(spark, folder, "documents"))


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with lines that repeat earlier ones, and the places of those lines in it."""
    return repeated_lines(read_table(spark, folder, "documents"))


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, from references that hold no held-out document."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    references = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), references).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
