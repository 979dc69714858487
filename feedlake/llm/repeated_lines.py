"""Removal of lines that many documents share, such as menus, licences and footers.

Documents are exploded into normalised lines, of which only hashes are shuffled. Lines
found in too many documents are dropped by their position in each text; the other lines
stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.llm.skew import join_facts
from feedlake.llm.storage import Workspace

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPACE = " \t\n\x0b\f\r"
_KEY = ["key_1", "key_2"]


def line_key(line: Column) -> Column:
    """A line without outer ASCII white space, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _UPPER.lower())


def _hashed_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Position and 128-bit key hash of every line that is long enough to count."""
    lines = texts.select("doc", "text_hash", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    lines = lines.where(F.char_length(F.btrim("line", F.lit(_SPACE))) >= min_chars).withColumn("key", line_key(F.col("line")))
    return lines.select("doc", "text_hash", "position", F.xxhash64("key").alias("key_1"), F.xxhash64(F.lit(1), "key").alias("key_2"))


def _cut(text: str | None, dropped: Sequence[int] | None) -> str | None:
    if text is None:
        return None
    gone = set(dropped)
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)


@F.pandas_udf(T.StringType())
def _without_lines(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    """The other lines of each text; a null text stays null."""
    return pd.Series(map(_cut, texts, dropped), dtype=object)


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = 40, min_documents: int = 5, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Drop lines that at least ``min_documents`` documents hold from all but one of them.

    Returns one row per document: the id, ``n_lines`` (before dropping), ``n_dropped``
    and ``text`` (the other lines, unchanged and in order).

    Lines are cut at line feeds and compared without outer white space and with A-Z in
    lower case; those shorter than ``min_chars`` code points always stay. The document
    with the largest id keeps a repeated line, however often it has it. A null or empty
    text is one empty line. Rows that share an id count as one document, and each row
    gets its own text back. Rows without an id keep all lines and count for nothing. Other
    columns are ignored; an empty table gives no rows.
    """
    space = Workspace(documents.sparkSession, "repeated-lines")
    texts = documents.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    lines = space.keep(_hashed_lines(texts.where("doc is not null"), min_chars), "lines")
    # Distinct documents are counted by line and document first, so a very common line loads no task.
    repeated = space.keep(
        lines.groupBy(*_KEY).agg(F.count_distinct("doc").alias("n_documents"), F.count("*").alias("n"), F.max("doc").alias("keeper"))
        .where(F.col("n_documents") >= min_documents).select(*_KEY, "n", "keeper"),
        "repeated",
    )
    dropped = (
        join_facts(lines, repeated, _KEY, "n").where("doc <> keeper")
        .groupBy("doc", "text_hash").agg(F.collect_set("position").alias("dropped"))
    )
    # Only texts that lose lines go through Python.
    cut = _without_lines(F.when(F.col("dropped").isNotNull(), F.col("text")), "dropped")
    return texts.join(dropped, ["doc", "text_hash"], "left").select(
        F.col("doc").alias(id_col),
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
        F.coalesce(cut, "text").alias("text"),
    )
