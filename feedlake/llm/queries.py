"""Corpus jobs over a folder of tables, each with production parameters.

Every function takes ``(spark, tables_dir)`` and covers all rows and whole texts of
its tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import fingerprints, language, mixing, near_duplicates, near_vectors, packing, personal_data, repeated_lines, toxicity, url_filter, vector_codes, warc
from feedlake.session import job_dir

#: Hosts and paths with a fixed verdict; the longest that fits a URL decides.
URL_RULES = [
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary() -> packing.Vocabulary:
    """The byte-pair vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return packing.read_vocabulary(f"{file}.tiktoken", f"{file}.json")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to a web archive and list what reading it back gives."""
    path = job_dir(spark, "web-archive")
    warc.write_archive(_table(spark, tables_dir, "pages"), path)
    return warc.page_records(warc.read_archive(spark, path))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and a half-replaced version of it."""
    return fingerprints.edit_fingerprints(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document."""
    return language.languages_of(_table(spark, tables_dir, "documents"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link embeddings of one label with a cosine of 0.93 or more."""
    return near_vectors.near_vectors(_table(spark, tables_dir, "embeddings"), threshold=0.93)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in every document."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(documents, personal_data.train_tagger(spark))
    return found.select("row.doc_id", *[f"n_{k}" for k in personal_data.KINDS], "base_sha256", "spans")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    documents = _table(spark, tables_dir, "documents")
    return toxicity.score_toxicity(documents, toxicity.train_toxicity_model(documents, _table(spark, tables_dir, "labels")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), vocabulary())


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every document its slot in a mix where a source weighs the square root of its text."""
    sized = _table(spark, tables_dir, "documents").select("doc_id", "source", F.char_length("text").alias("n_chars"))
    return mixing.mix_sources(sized).select("document.doc_id", "document.source", "block", "slot", "place")


def judged_pages(spark: SparkSession, tables_dir: str, listed: DataFrame) -> DataFrame:
    """Allow or block every page by ``URL_RULES`` and a list of unwanted URLs."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), listed, URL_RULES)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), width=3, percent=85)


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compress all embeddings to 16 codebook entries each."""
    return vector_codes.compress_vectors(_table(spark, tables_dir, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines that five or more documents share, and give a digest of what is left of each text."""
    kept = repeated_lines.drop_repeated_lines(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
