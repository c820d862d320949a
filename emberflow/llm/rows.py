"""Shared steps of the text operators: row identity and intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from emberflow.session import work_path

#: Rows without a doc_id rank after all others.
NO_ID = 2 ** 63 - 1

#: Texts handed to Python at a time. Spark's default of 10,000 long texts takes much memory.
TEXTS_AT_ONCE = 500
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Make sure that Python workers get at most ``TEXTS_AT_ONCE`` rows at a time."""
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= TEXTS_AT_ONCE:
        spark.conf.set(BATCH_SETTING, TEXTS_AT_ONCE)


def with_identity(docs: DataFrame) -> DataFrame:
    """(row, id, text_hash): every row packed into one column, safe from name clashes, with
    the two values that tell rows apart. Only exact repeats share both."""
    return docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(NO_ID)).alias("id"),
                       F.xxhash64("text").alias("text_hash"))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so later steps don't repeat
    its work and a lost executor loses none of it."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with its text replaced, and n_chars, where there is one, counted anew."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed
