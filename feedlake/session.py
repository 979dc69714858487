"""Session settings the jobs rely on, and where they keep their own files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Messages carry datetimes as zone-less ISO text meant as UTC, and reports
    group by calendar year in UTC, so every job runs with a UTC session.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Only a local session without one gets a fresh folder of its
    own; on a cluster the setting must name shared storage.
    """
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder)"
        )
    path = tempfile.mkdtemp(prefix="feedlake-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/feedlake-jobs/{job}-{uuid.uuid4().hex[:12]}"


_SHIPPED_KEY = "feedlake.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make the ``feedlake`` package importable by Python workers.

    Jobs that run Python on executors (HTTP senders, stateful stream
    operators) need it. On a cluster the package is shipped with the
    application (``spark-submit --py-files feedlake.zip`` or the cluster's
    library settings), and this does nothing. In local mode it zips the
    package once per session into the session's shared folder and adds it
    with ``addPyFile``.
    """
    if spark.conf.get(_SHIPPED_KEY, "false") == "true":
        return
    if not (spark.sparkContext.master or "").startswith("local"):
        return
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = job_dir(spark, "pyfiles").removeprefix("file:")
    os.makedirs(folder, exist_ok=True)
    archive = os.path.join(folder, "feedlake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("feedlake", os.path.relpath(full, package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, "true")


def size_shuffles(spark: SparkSession, input_bytes: int, partition_bytes: int = 256 * 1024 * 1024) -> int:
    """Size shuffles for an input of ``input_bytes`` and turn on adaptive execution.

    Starts each shuffle with enough partitions for ``partition_bytes`` each
    (at least 200), lets adaptive execution coalesce small ones and split
    skewed join partitions at runtime, and returns the partition count. Call
    it once per application before running jobs over a large archive; the
    jobs never change these settings themselves.
    """
    partitions = max(200, -(-input_bytes // partition_bytes))
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(partition_bytes))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return partitions
