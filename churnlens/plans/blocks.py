"""Training rows as cached numpy blocks, which every pass of every fit reads.

Fits that differ in their settings or in the fold they hold out look at the same rows,
so they are made together: one pass serves all of them, and the number of Spark jobs
is that of a single fit. Only sums leave the tasks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import new_run_dir

# Feature values that are worth a task of their own, counted once for each fit, and
# those a task may hold.
VALUES_PER_TASK = 1_000_000
MOST_VALUES = 8_000_000


@dataclass
class Task:
    """One model to fit: its settings, on all rows but those of the fold ``held``."""
    params: dict
    held: int | None = None

    def drawn(self, folds: np.ndarray) -> np.ndarray:
        return np.ones(len(folds), bool) if self.held is None else folds != self.held


def blocks_of(rows: DataFrame, width: int, fits: int) -> RDD:
    """(features, churned, fold) arrays of some thousand rows each; ``width`` is the number of features.

    Fits read them in hundreds of short passes, so there are no more tasks than
    can run at once, unless a task would hold too much.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    values = rows.count() * width
    spread = rows.repartition(max(1, min(values * fits // VALUES_PER_TASK, cores), values // MOST_VALUES), "customer_id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = pc.list_flatten(batch["x"]).to_numpy(zero_copy_only=False)
                parts = (x, batch["label"].to_numpy(), batch["fold"].to_numpy().astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in parts], ["x", "label", "fold"])

    packed = (spread.sortWithinPartitions("customer_id").select(vector_to_array("features").alias("x"), "label", "fold")
              .mapInArrow(pack, "x binary, label binary, fold binary"))
    return packed.rdd.map(lambda r: (np.frombuffer(r["x"]).reshape(-1, width), np.frombuffer(r["label"]) == 1.0,
                                     np.frombuffer(r["fold"], np.int32)))


def held_out_scores(spark: SparkSession, scored: RDD) -> DataFrame:
    """Rows (fit, actual, score) from (fit, churned, scores) arrays."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                score = np.frombuffer(r["score"])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(score), r["fit"], np.int32)),
                                                  pa.array(np.frombuffer(r["actual"], bool)), pa.array(score)], ["fit", "actual", "score"])

    packed = scored.map(lambda r: (r[0], bytearray(r[1].tobytes()), bytearray(r[2].tobytes())))
    return spark.createDataFrame(packed, "fit int, actual binary, score binary").mapInArrow(
        unpack, "fit int, actual boolean, score double")


def spark_model(spark: SparkSession, model_class: type, params: dict, extra: dict, tables: dict[str, DataFrame]):
    """A Spark model with the given content, by way of the files Spark saves such a model in."""
    path = new_run_dir(spark, "fitted")
    metadata = {"class": f"org.apache.spark.ml.classification.{model_class.__name__}", "timestamp": 0, "sparkVersion": spark.version,
                "uid": f"{model_class.__name__}_{path[-8:]}", "paramMap": params, "defaultParamMap": {}, **extra}
    spark.createDataFrame([(json.dumps(metadata),)], "value string").coalesce(1).write.text(f"{path}/metadata")
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}")
    return model_class.load(path)
