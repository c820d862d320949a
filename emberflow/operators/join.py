"""Join helpers: size-checked broadcast, cogroup from bounded partials, skew split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows
    and at most ``max_bytes`` bytes, measured as the JSON text of its rows (an upper
    estimate of the serialised size for the narrow rows that get broadcast).

    The check reads at most ``max_rows + 1`` rows in one small aggregate; beyond
    either bound the side is returned unhinted and Spark plans a shuffle join (or AQE
    converts it at run time).
    """
    width = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    probe = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("b")).first()
    if probe["n"] <= max_rows and (probe["b"] or 0) <= max_bytes:
        return F.broadcast(df)
    return df


def sorted_values_with_repeats(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Per key, the array of all ``value`` entries (nulls and repeats kept) sorted ascending,
    nulls first.

    Built from (key, value, count) partials: the map side combines repeats, and the
    per-key state holds one entry per distinct value rather than one per row.
    """
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n"))))
                 .alias("_vc"))
            .select(key, F.flatten(F.transform("_vc", lambda e: F.array_repeat(e["v"], e["n"].cast("int"))))
                    .alias(alias)))


def cogroup_two(left: DataFrame, right: DataFrame, key: str, left_name: str, right_name: str) -> DataFrame:
    """One row per key of either side with both per-key arrays; a missing side is empty."""
    joined = left.join(right, key, "full")
    return joined.select(key,
                         F.coalesce(left_name, F.array().cast(left.schema[left_name].dataType)).alias(left_name),
                         F.coalesce(right_name, F.array().cast(right.schema[right_name].dataType)).alias(right_name))


def hot_keys(df: DataFrame, key: str, share: float = 0.01, fraction: float = 0.01, seed: int = 3) -> list:
    """Keys holding at least ``share`` of the rows of ``df``, estimated from a seeded
    sample; at most 1 / share keys can qualify, so the list is small by construction."""
    counts = df.select(key).sample(False, fraction, seed).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return []
    return [r[0] for r in counts.where(F.col("_n") >= share * total).select(key).collect()]


def skew_aware_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner", share: float = 0.01,
                    fraction: float = 0.01) -> DataFrame:
    """Join on ``key`` with hot keys split off: their left rows meet a broadcast of the
    matching right rows (checked to be small), so no reducer receives a hot key's rows;
    the remaining keys use an ordinary shuffle join. AQE's skew-join split is a second line."""
    hot = hot_keys(left, key, share, fraction)
    if not hot:
        return left.join(right, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    hot_right = right.where(is_hot)
    small = broadcast_if_small(hot_right)
    return (left.where(is_hot).join(small, key, how)
            .unionByName(left.where(~is_hot).join(right.where(~is_hot), key, how)))
