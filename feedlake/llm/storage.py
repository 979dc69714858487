"""Intermediate tables of multi-step jobs, kept on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.session import job_dir, ship_package


class Workspace:
    """A fresh folder of one run for tables that later steps read more than once.

    A table that is written and read again survives the loss of an executor and
    ends the plan that made it. ``discard`` removes a table that this workspace
    wrote itself once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        ship_package(spark)
        self.spark = spark
        self.root = job_dir(spark, job)
        self._paths: dict[int, str] = {}
        self._count = 0

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the stored table."""
        self._count += 1
        path = f"{self.root}/{self._count:03d}-{name}"
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = path
        return stored

    def discard(self, *tables: DataFrame | None) -> None:
        """Delete tables that ``keep`` returned."""
        for table in tables:
            path = self._paths.pop(id(table), None)
            if path:
                where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)
