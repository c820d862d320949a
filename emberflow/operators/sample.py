"""Sampling operators: stratified Bernoulli samples and exact-size strata."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberflow.operators.join import broadcast_if_small
from emberflow.operators.order import dense_index


def fraction_of(key: Column, fractions: dict[str, float], default: float | None = None) -> Column:
    """The sampling fraction of a stratum: from the map, else ``default`` (null: not sampled)."""
    pairs = []
    for k, v in fractions.items():
        pairs += [F.lit(k), F.lit(float(v))]
    looked_up = F.try_element_at(F.create_map(*pairs), key) if pairs else F.lit(None).cast("double")
    return F.coalesce(looked_up, F.lit(default).cast("double")) if default is not None else looked_up


def stratified_sample(df: DataFrame, key: str, fractions: dict[str, float], default: float | None = None,
                      seed: int = 5) -> DataFrame:
    """Keep each row independently with its stratum's fraction (seeded)."""
    f = fraction_of(F.col(key), fractions, default)
    return df.where(F.rand(seed) < F.coalesce(f, F.lit(0.0)))


def stratified_exact(df: DataFrame, key: str, identity: str, fractions: dict[str, float],
                     default: float | None = None, seed: int = 5) -> DataFrame:
    """Exactly ceil(n_k x f_k) rows of each stratum k, drawn by a seeded hash of ``identity``.

    Rows get a pseudo-random rank key; a dense index over (stratum, key) is range
    partitioned, so a dominant stratum spreads over many tasks; each stratum keeps
    the rows whose index lies within its first ceil(n f) positions.
    """
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(identity)))
    indexed = dense_index(keyed, [F.col(key).asc_nulls_first(), F.col("_h").asc(), F.col(identity).asc()], "_i")
    # Stratum size and first position in one aggregate of the indexed rows.
    sizes = indexed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.min("_i").alias("_first"))
    take = F.ceil(F.col("_n") * F.coalesce(fraction_of(F.col(key), fractions, default), F.lit(0.0)) - F.lit(1e-9))
    bounds = broadcast_if_small(sizes.select(key, "_first", take.alias("_take")))
    out = indexed.join(bounds, key).where(F.col("_i") - F.col("_first") < F.col("_take"))
    return out.drop("_h", "_i", "_first", "_take")


def exact_take(n: int, fraction: float) -> int:
    return math.ceil(n * fraction - 1e-9)
