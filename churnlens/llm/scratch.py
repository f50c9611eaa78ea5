"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import new_run_dir


class Scratch:
    """Tables that one run writes, reads back and may drop again.

    Writing cuts the lineage: a lost executor costs the tasks it ran, never
    the steps before the table. All tables lie under one fresh folder in
    `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, kind: str):
        self.spark = spark
        self.root = new_run_dir(spark, f"llm-{kind}")
        self._count = 0

    def path(self, name: str) -> str:
        self._count += 1
        return f"{self.root}/{self._count:03d}-{name}"

    def save(self, df: DataFrame, name: str, **options: str) -> DataFrame:
        path = self.path(name)
        df.write.options(**options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, df: DataFrame) -> None:
        """Delete a table that `save` of this run wrote and nothing reads any more."""
        folders = {f.rsplit("/", 1)[0] for f in df.inputFiles()}
        jvm = self.spark.sparkContext._jvm
        for folder in folders:
            if f"/{self.root.split('://')[-1].lstrip('/')}/" in folder:
                target = jvm.org.apache.hadoop.fs.Path(folder)
                target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def with_keys(rows: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """The rows as one column `_row`, with keys beside it that can't clash with any column of theirs."""
    return rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("_row"), *[k.alias(name) for name, k in keys.items()])


def fold_bucket(key: Column, folds: int = 5) -> Column:
    """The fold of a row: CRC-32 of its key written as text, modulo `folds`."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path for Python code in tasks; any scheme that pyarrow knows (file, hdfs, s3, gs)."""
    if uri.startswith("file:"):
        uri = "file:///" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)
