"""Intermediate tables in the folder that all executors share.

Work that feeds several later steps is written once as Parquet, so that a lost executor costs a
reread, not a recomputation. Files stay under ``spark.checkpoint.dir`` until that folder is cleaned,
except for those dropped by the job that wrote them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``; if unset, a folder in the warehouse."""
    context = spark.sparkContext
    return spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints"


class Staging:
    """A fresh folder for the tables of one run."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
        self.tables = 0

    def save(self, df: DataFrame, compression: str = "snappy") -> DataFrame:
        """Write the rows and read them back."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        df.write.parquet(path, compression=compression)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, df: DataFrame) -> None:
        """Delete a table that ``save`` of this object returned and nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        for file in df.inputFiles()[:1]:
            path = jvm.org.apache.hadoop.fs.Path(file).getParent()
            if self.folder.rsplit("/", 1)[1] == path.getParent().getName():
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
