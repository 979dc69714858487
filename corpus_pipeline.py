"""Prepare a document table for training: from raw rows to packed sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the one before kept.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import language, mixing, near_duplicates, packing, personal_data
from feedlake.llm.queries import vocabulary
from feedlake.llm.storage import Workspace


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a recognisable language; fill in missing language labels.

    Null and empty texts have no language and go. Repeated rows are judged one by one.
    """
    return language.in_known_languages(docs, language.train_language_model(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies.

    Every row counts on its own, so texts that share an id, or have none, are told apart.
    Null and empty texts are no copies of each other and stay.
    """
    # The numbers are stored, so that all steps see the same ones.
    numbered = Workspace(spark, "numbered-documents").keep(
        docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "documents"
    )
    groups = near_duplicates.near_duplicates(numbered, id_col="row", text_col="document.text")
    return numbered.join(groups.where("not kept").select("row"), "row", "left_anti").select("document.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind.

    Every row stays, repeated ones too. A null text becomes an empty one.
    """
    found = personal_data.find_personal_data(docs, personal_data.train_tagger(spark), mask=True)
    cleaned = found.select("row.*", F.col("masked").alias("text"))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in an order that mixes the sources to their target weights.

    Every row stays. Rows without a source count as one source.
    """
    return mixing.in_mixed_order(mixing.mix_sources(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the stored documents into training sequences, in the order in which they are stored.

    A null or empty text is just an end token; repeated rows are packed one by one.
    """
    return packing.pack_documents(docs, vocabulary(), place=F.struct("_metadata.file_name", "_metadata.row_index"))


STAGES = [
    ("languages", known_languages),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored and read again."""
    space = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = space.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
