"""Writing messages as a file archive: ``<root>/topics/<topic>/partition=<n>/``.

Values are written one per line and read back unchanged (``archive_line``). Each topic gets its own folder,
so the layout matches what a sink connector produces and each topic can be
read (and pruned by partition) on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from feedlake.functions import archive_line
from feedlake.sources.files import topic_path


def write_archive(messages: DataFrame, root: str, topics: Sequence[str], records_per_file: int = 100_000) -> None:
    """Write each topic's ``(partition, value)`` messages under its own folder.

    ``records_per_file`` caps the lines per file. The historical connector
    wrote one record per file; large files are much cheaper to list and read,
    so the default is large. Writes append, as an archive only grows.
    """
    for topic in topics:
        (
            messages.where(F.col("topic") == topic)
            .select(archive_line(F.col("value")).alias("value"), "partition")
            .write.mode("append")
            .option("maxRecordsPerFile", records_per_file)
            .partitionBy("partition")
            .text(topic_path(root, topic))
        )
