"""File sources and sinks: delimited, CSV, JSON and Parquet reads; write modes,
format copies, compaction, clustered layouts, nested-record round trips and
catalogue tables."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


@dataclass
class DelimitedRead:
    rows: DataFrame
    rejected: DataFrame


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = "|", header: bool = False) -> DelimitedRead:
    """Read delimited text with a declared schema; lines that do not fit the schema
    (wrong field count, unparseable values) go to ``rejected`` with their raw text.

    Parsing is the CSV reader's own (PERMISSIVE with a corrupt-record column), so
    quoting and type conversion run in the JVM.
    """
    with_bad = f"{schema}, _corrupt_record string"
    parsed = (spark.read.schema(with_bad).option("sep", sep).option("header", header)
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
              .option("nullValue", "").option("emptyValue", "").csv(path))
    names = [f.name for f in spark.createDataFrame([], schema).schema.fields]
    # Cache the parsed rows: the corrupt-record column may only be queried on a materialised scan.
    parsed = parsed.persist()
    good = parsed.where(F.col("_corrupt_record").isNull()).select(*names)
    bad = parsed.where(F.col("_corrupt_record").isNotNull()).select(F.col("_corrupt_record").alias("line"))
    return DelimitedRead(good, bad)


EMPTY_MARK = "\u0001"


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and inferred column types; an empty unquoted field is null and
    a quoted empty field is empty text.

    The reader maps both kinds of empty field to null unless the quoted one is read
    as a marker, which is then turned back into empty text in text columns.
    """
    df = (spark.read.option("header", True).option("inferSchema", True)
          .option("emptyValue", EMPTY_MARK).csv(path))
    return df.select(*[F.when(F.col(c) == EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
                       if t == "string" else F.col(c) for c, t in df.dtypes])


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with inferred types; absent fields read as null."""
    return spark.read.json(path)


def read_merged(spark: SparkSession, root: str) -> DataFrame:
    """Parquet folders with evolving columns as one table; ``key=value`` folder names
    become a column."""
    return spark.read.option("mergeSchema", True).parquet(root)


@dataclass
class ModeStep:
    step: int
    mode: str
    outcome: str
    row_count: int


def write_with_modes(df: DataFrame, path: str, modes: list[str]) -> list[ModeStep]:
    """Write ``df`` to one path once per mode, recording what each write did.

    ``error`` fails when the path exists; ``ignore`` skips silently, so whether it
    wrote is told by the path existing before the write.
    """
    spark = df.sparkSession
    steps = []
    for i, mode in enumerate(modes, start=1):
        existed = _exists(spark, path)
        try:
            df.write.mode("errorifexists" if mode == "error" else mode).parquet(path)
            outcome = "skipped" if (mode == "ignore" and existed) else "written"
        except AnalysisException:
            outcome = "failed"
        steps.append(ModeStep(i, mode, outcome, spark.read.parquet(path).count()))
    return steps


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def data_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Data files under ``path`` (recursively), skipping markers and hidden files."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(hpath, True)
    out = []
    while it.hasNext():
        p = it.next().getPath()
        name = p.getName()
        if name.startswith("_") or name.startswith(".") or not name.endswith(suffix):
            continue
        out.append(p.toString())
    return out


def copy_format(df: DataFrame, path: str, fmt: str, codec: str) -> DataFrame:
    """Write one copy in ``fmt`` with compression ``codec`` and read it back with the
    source schema."""
    writer = df.write.option("compression", codec)
    reader = df.sparkSession.read.schema(df.schema)
    if fmt == "csv":
        writer = (writer.option("header", True).option("nullValue", "").option("emptyValue", '""')
                  .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
        reader = reader.option("header", True).option("nullValue", "").option("emptyValue", "")
    writer.format(fmt).save(path)
    return reader.format(fmt).load(path)


def same_multiset(a: DataFrame, b: DataFrame) -> DataFrame:
    """One boolean row: do ``a`` and ``b`` hold exactly the same rows, repeats and nulls included?

    Rows are counted per distinct value on both sides and compared with a full
    outer join (null-safe), so no side is collected.
    """
    cols = a.columns
    ca = a.groupBy(*cols).agg(F.count(F.lit(1)).alias("_na"))
    cb = b.groupBy(*cols).agg(F.count(F.lit(1)).alias("_nb"))
    cond = [ca[c].eqNullSafe(cb[c]) for c in cols]
    joined = ca.join(cb, cond, "full")
    return joined.agg(F.coalesce(F.bool_and(F.col("_na").eqNullSafe(F.col("_nb"))), F.lit(True)).alias("same"))


def compact(spark: SparkSession, source: str, target: str, files: int, fmt: str = "parquet") -> DataFrame:
    """Rewrite the table at ``source`` into at most ``files`` files at ``target``.

    ``coalesce`` merges input partitions without a shuffle; it never raises the count.
    """
    df = spark.read.format(fmt).load(source)
    df.coalesce(files).write.format(fmt).save(target)
    return spark.read.format(fmt).load(target)


def write_clustered(df: DataFrame, path: str, cluster_by: str, sort_by: str, partitions: int | None = None) -> None:
    """Write files that each hold one ``cluster_by`` value, rows ascending by ``sort_by``.

    Range partitioning on (cluster, sort) spreads a large cluster over several
    tasks; folder partitioning splits files by value; the sort inside each task is
    kept by the writer because it already orders by the folder column. A folder name
    can't tell empty text from null, so empty text is written as a mark, which
    :func:`read_clustered` turns back.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if df.schema[cluster_by].dataType.typeName() == "string":
        df = df.withColumn(cluster_by, F.when(F.col(cluster_by) == "", EMPTY_MARK).otherwise(F.col(cluster_by)))
    (df.repartitionByRange(n, F.col(cluster_by), F.col(sort_by))
     .sortWithinPartitions(cluster_by, sort_by)
     .write.partitionBy(cluster_by).parquet(path))


def read_clustered(spark: SparkSession, path: str, schema: StructType, cluster_by: str) -> DataFrame:
    """The rows that :func:`write_clustered` wrote, with the columns of ``schema``."""
    df = spark.read.schema(schema).parquet(path).select(*schema.names)
    if schema[cluster_by].dataType.typeName() != "string":
        return df
    return df.withColumn(cluster_by, F.when(F.col(cluster_by) == EMPTY_MARK, "").otherwise(F.col(cluster_by)))


def nest_record(df: DataFrame, key: str, struct_name: str, struct_fields: list[str], keep: list[str]) -> DataFrame:
    """Pack ``struct_fields`` into one struct column beside the key and kept columns."""
    return df.select(key, F.struct(*struct_fields).alias(struct_name), *keep)


def save_partitioned_table(df: DataFrame, table: str, path: str, partition_by: str) -> None:
    """Save ``df`` as a catalogue table at ``path``, one folder per ``partition_by`` value."""
    df.write.partitionBy(partition_by).option("path", path).saveAsTable(table)


def save_bucketed_table(df: DataFrame, table: str, path: str, bucket_by: str, buckets: int) -> None:
    """Save ``df`` as a catalogue table at ``path`` in ``buckets`` buckets by ``bucket_by``,
    one file each. Tables with as many buckets join on that column without a shuffle."""
    (df.repartition(buckets, bucket_by).write.bucketBy(buckets, bucket_by).sortBy(bucket_by)
     .option("path", path).saveAsTable(table))


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def file_name(path: str) -> str:
    return os.path.basename(local_path(path))
