"""Feature preparation in two steps, fit and transform.

Scaling reduces the data to a few numbers per column and is then a plain column
expression, so scoring stays inside whole-stage codegen. Categories have an index table
that is joined to the rows, so a column may have any number of values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberflow.operators.order import dense_index

def parse_number(text: Column) -> Column:
    """Text parsed as a decimal number; '?', empty or unparseable text gives null."""
    return text.try_cast("double")


@dataclass
class OneHotIndex:
    """The slot of every category value, kept as a table (feature, value, slot) however many there are.

    Slots count from 0 for each column, in ascending order of its values; ``sizes`` has
    the number of values of each column.
    """

    columns: list[str]
    slots: DataFrame
    sizes: list[int]

    def encode(self, df: DataFrame, output: str) -> DataFrame:
        """``df`` with a sparse vector of the columns' slots side by side, 1 where a row has the value.

        A null or a value that the index lacks leaves its column's slots at 0.
        """
        slot_columns = [f"_slot_{i}" for i in range(len(self.columns))]
        hot_columns = [f"_hot_{i}" for i in range(len(self.columns))]
        encoded = df
        for i, (column, slot, size) in enumerate(zip(self.columns, slot_columns, self.sizes)):
            known = self.slots.where(F.col("feature") == i).select(F.col("value").alias("_value"), F.col("slot").alias(slot))
            encoded = (encoded.join(known, F.col(column) == F.col("_value"), "left").drop("_value")
                       .withColumn(slot, F.coalesce(slot, F.lit(size)).cast("double")))
        # The slot after a column's last value stands for all others, and the encoder drops it.
        others = df.sparkSession.range(1).select(*[F.lit(float(n)).alias(c) for n, c in zip(self.sizes, slot_columns)])
        encoder = OneHotEncoder(inputCols=slot_columns, outputCols=hot_columns, dropLast=True).fit(others)
        joined = VectorAssembler(inputCols=hot_columns, outputCol=output).transform(encoder.transform(encoded))
        return joined.drop(*slot_columns, *hot_columns)


def one_hot_index(df: DataFrame, columns: list[str]) -> OneHotIndex:
    """Give every distinct value of ``columns``, which share one type, a slot."""
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("feature"), F.col(c).alias("value")) for i, c in enumerate(columns)]))
    distinct = df.select(values.alias("_pair")).select("_pair.*").where(F.col("value").isNotNull()).distinct()
    # Every column joins the index, so it is stored once.
    placed = dense_index(distinct, [F.col("feature"), F.col("value")], "place").checkpoint()
    spans = {row["feature"]: row for row in
             placed.groupBy("feature").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size")).collect()}
    first = F.array(*[F.lit(spans[i]["first"] if i in spans else 0) for i in range(len(columns))])
    return OneHotIndex(columns, placed.select("feature", "value", (F.col("place") - first[F.col("feature")]).alias("slot")),
                       [spans[i]["size"] if i in spans else 0 for i in range(len(columns))])


def moments(df: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and sample standard deviation of each column, in one pass."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                 *[F.stddev_samp(c).alias(f"s_{c}") for c in columns]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def scaled(col: str, mean: float, sd: float, with_mean: bool = True, with_std: bool = True) -> Column:
    x = F.col(col).cast("double")
    centred = x - F.lit(mean) if with_mean else x
    if not with_std:
        return centred
    if not sd:
        return F.lit(0.0)
    return centred / F.lit(sd)


def standardized(df: DataFrame, keep: list[str], columns: list[str], with_mean: bool = True,
                 with_std: bool = True, fit_on: DataFrame | None = None) -> DataFrame:
    """Columns scaled by mean and sample deviation learned on ``fit_on`` (default: ``df``)."""
    stats = moments(fit_on if fit_on is not None else df, columns)
    return df.select(*keep, *[scaled(c, *stats[c], with_mean, with_std).alias(c) for c in columns])
