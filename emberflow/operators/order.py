"""Positional operators: dense global indexes, top-n per key, bottom/top k.

A dense 0..N-1 index over a total order must not run as one unpartitioned window
(that is a single task). ``dense_index`` range-partitions by the order, numbers rows
inside each sorted partition, and adds each partition's offset, which comes from the
per-partition row counts (one small row per partition).

The numbered, range-partitioned rows are read twice (for the counts and for the
result). Range boundaries come from a sample whose outcome can differ between two
evaluations, so the rows are checkpointed once to the shared checkpoint folder:
both reads see the same partitions, and a lost executor cannot change them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberflow.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _stable(ranged: DataFrame) -> DataFrame:
    """Materialise numbered rows once in the checkpoint folder (reliable, not local)."""
    checkpoint_root(ranged.sparkSession)
    return ranged.checkpoint(eager=True)


def dense_index(df: DataFrame, order: list[Column], name: str = "idx",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 0..N-1 following ``order`` (a total order, or ties interchangeable)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    ranged = _stable(ranged)
    # One row per partition: how many rows precede it. Bounded by the partition count.
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + F.col("_pos"))
            .drop("_mid", "_pid", "_pos", "_off"))


def top_n_per_key(df: DataFrame, keys: list[str], order: list[Column], n: int,
                  position: str = "position") -> DataFrame:
    """The first n rows of each key group by ``order``, numbered 1..n.

    ``row_number() <= n`` plans as a partial group limit before the shuffle, so a
    hot key ships at most n rows per map task rather than all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= n)


def first_k(df: DataFrame, order: list[Column], k: int, position: str = "position") -> DataFrame:
    """The k first rows of ``df`` by ``order`` (top-k without a full sort), numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def previous_row(df: DataFrame, keys: list[str], order: list[Column], carry: list[str],
                 partitions: int | None = None) -> DataFrame:
    """Attach, for each row, the ``carry`` columns of the previous row of the same key
    in ``order`` (as ``prev_<name>``); the first row of a key gets nulls.

    A window partitioned by key would put a hot key's whole history in one task.
    Here rows are range-partitioned on (keys, order), so a hot key spreads over
    several partitions; the predecessor is found inside each partition, and the
    first row of a partition takes the last row of the preceding non-empty one
    (a table of one row per partition, broadcast).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    full = [F.col(k).asc() for k in keys] + list(order)
    ranged = (df.repartitionByRange(n, *full).sortWithinPartitions(*full)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    ranged = _stable(ranged)
    packed = F.struct(*[F.col(c) for c in keys + carry])
    inside = ranged.withColumn("_prev", F.lag(packed).over(Window.partitionBy("_pid").orderBy("_pos")))
    tails = (ranged.groupBy("_pid").agg(F.max_by(packed, F.col("_pos")).alias("_tail"))
             .select("_pid", F.lag("_tail").over(Window.orderBy("_pid")).alias("_before")))
    joined = inside.join(F.broadcast(tails), "_pid", "left")
    prev = F.when(F.col("_pos") == 0, F.col("_before")).otherwise(F.col("_prev"))
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & prev[k].eqNullSafe(F.col(k))
    out = joined.withColumn("_p", F.when(same_key, prev))
    return out.select(*df.columns, *[F.col("_p")[c].alias(f"prev_{c}") for c in carry])


def running_sums(df: DataFrame, order: list[Column], columns: list[str],
                 partitions: int | None = None) -> DataFrame:
    """Add ``cum_<c>`` (running sum in ``order``, current row included) and ``total_<c>``
    for each column, without a single-task global window: sums run inside
    range partitions and each partition adds the totals of the partitions before it."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    ranged = _stable(ranged)
    w = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(c).over(w).alias(f"_l_{c}") for c in columns])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    per_part = ranged.groupBy("_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in columns])
    offsets = per_part.select("_pid", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                        for c in columns],
                              *[F.sum(f"_t_{c}").over(Window.partitionBy()).alias(f"total_{c}") for c in columns])
    out = local.join(F.broadcast(offsets), "_pid")
    return out.select(*df.columns, *[(F.col(f"_l_{c}") + F.col(f"_o_{c}")).alias(f"cum_{c}") for c in columns],
                      *[f"total_{c}" for c in columns])
