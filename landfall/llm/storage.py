"""Tables that a job writes to the shared folder, to be read more than once.

A written table ends a plan's lineage: a lost executor costs a task that reads
it again, not the work that made it. It also gives later joins its true size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.session import run_folder


class Scratch:
    """A new folder below the session's checkpoint folder for one run's tables."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.folder = run_folder(spark, name)
        self._count = 0

    def keep(self, table: DataFrame) -> DataFrame:
        """Write a table once and return it as read back."""
        path = f"{self.folder}/{self._count:03d}"
        self._count += 1
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)
