"""Running Structured Streaming jobs to completion and reading their sink tables.

Sinks are ``foreachBatch`` writers that tag each micro-batch's output with its batch
id and overwrite only that batch's folder. A batch replayed after a failure therefore
replaces its own earlier output instead of adding to it (exactly-once results on top
of at-least-once delivery). Update-mode aggregations write the changed keys of each
batch; the current table is the row with the highest batch id per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.sources.files import _exists


class BatchTaggedSink:
    """``foreachBatch`` sink writing ``transform(batch, batch_id)`` to ``path/batch_id=<id>``."""

    def __init__(self, path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
        self.path = path
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = self.transform(batch, batch_id) if self.transform else batch
        out.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


def run_available(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", name: str | None = None) -> None:
    """Process everything available now through ``sink``, checkpointing progress and
    state in ``checkpoint``; a later run with the same checkpoint resumes after it."""
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batch outputs under ``path`` with their ``batch_id``; empty when no batch ran."""
    if not _exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch_id int")
    return spark.read.schema(f"{schema}, batch_id int").parquet(path)


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """The current table of an update-mode sink: per key, the row of the highest batch."""
    values = [c for c in batches.columns if c not in keys and c != "batch_id"]
    best = F.max_by(F.struct(*values), F.col("batch_id"))
    return batches.groupBy(*keys).agg(best.alias("_b")).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in values])
