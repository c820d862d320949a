"""Loading the input tables: one Parquet file per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberflow.session import use_utc


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``; scans stay lazy so filters and column
    pruning reach the Parquet reader."""
    use_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))


def load_all(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, base_dir, n) for n in names]
