"""Jobs over hourly bike rentals: global and descriptive statistics, pivots, feature
encodings and scaling, code decoding, target transforms and regression metrics."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.functions.catalog import (FEELS_MAX_C, HUMIDITY_PCT, SEASONS, TEMP_MAX_C, WEATHER, WEEKDAYS,
                                         WIND_MAX_KMH, decode)
from emberflow.ml.features import one_hot_index, standardized
from emberflow.ml.metrics import regression_summary
from emberflow.operators.aggregate import describe
from emberflow.sources.tables import load

CALENDAR = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit"]
WEATHER_MEASURES = ["temp", "atemp", "hum", "windspeed"]


def bikes(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "bike_hours")


def global_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, sum, min, max and mean of rentals in one pass."""
    b = bikes(spark, base_dir)
    return (b.agg(F.count(F.lit(1)).alias("rows"), F.sum("cnt").cast("bigint").alias("cnt_sum"),
                  F.min("cnt").alias("cnt_min"), F.max("cnt").alias("cnt_max"))
            .withColumn("cnt_mean", F.col("cnt_sum") / F.col("rows")))


GLOBAL_AGGREGATES_SQL = """
SELECT count(*)::BIGINT AS rows, sum(cnt)::BIGINT AS cnt_sum, min(cnt) AS cnt_min, max(cnt) AS cnt_max,
       sum(cnt) / count(*) AS cnt_mean FROM bike_hours
"""


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population and sample statistics of rental counts."""
    return describe(bikes(spark, base_dir), "cnt")


DESCRIBE_NUMERIC_SQL = """
SELECT count(cnt)::BIGINT AS n, avg(cnt) AS mean, stddev_pop(cnt) AS stdev_pop, stddev_samp(cnt) AS stdev_samp,
       var_pop(cnt) AS variance_pop, var_samp(cnt) AS variance_samp, min(cnt)::DOUBLE AS min, max(cnt)::DOUBLE AS max
FROM bike_hours
"""


def pivot_multi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rentals by season and weather, with sum and mean per cell (fixed weather list)."""
    b = bikes(spark, base_dir)
    return (b.groupBy("season").pivot("weathersit", [1, 2, 3, 4])
            .agg(F.sum("cnt").cast("bigint").alias("sum"), F.avg("cnt").alias("avg")))


PIVOT_MULTI_SQL = """
SELECT season,
  sum(cnt) FILTER (WHERE weathersit = 1)::BIGINT AS "1_sum", avg(cnt) FILTER (WHERE weathersit = 1) AS "1_avg",
  sum(cnt) FILTER (WHERE weathersit = 2)::BIGINT AS "2_sum", avg(cnt) FILTER (WHERE weathersit = 2) AS "2_avg",
  sum(cnt) FILTER (WHERE weathersit = 3)::BIGINT AS "3_sum", avg(cnt) FILTER (WHERE weathersit = 3) AS "3_avg",
  sum(cnt) FILTER (WHERE weathersit = 4)::BIGINT AS "4_sum", avg(cnt) FILTER (WHERE weathersit = 4) AS "4_avg"
FROM bike_hours GROUP BY season
"""


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar columns one-hot encoded with all k slots per column, concatenated."""
    b = bikes(spark, base_dir)
    encoded = one_hot_index(b, CALENDAR).encode(b, "encoded")
    return encoded.select("instant", vector_to_array("encoded").alias("encoded"))


ONE_HOT_SQL = """
WITH v AS (SELECT """ + ", ".join(f"list(DISTINCT {c} ORDER BY {c}) AS {c}_v" for c in CALENDAR) + """ FROM bike_hours)
SELECT instant, flatten([""" + ", ".join(
    f"list_transform({c}_v, lambda x: CASE WHEN x = {c} THEN 1.0 ELSE 0.0 END)" for c in CALENDAR) + """]) AS encoded
FROM bike_hours, v
"""


def standardize(spark: SparkSession, base_dir: str, with_mean: bool = True, with_std: bool = True) -> DataFrame:
    """Weather measures scaled to zero mean and unit sample deviation (either optional)."""
    b = bikes(spark, base_dir)
    return standardized(b, ["instant"], WEATHER_MEASURES, with_mean, with_std)


STANDARDIZE_SQL = """
WITH s AS (SELECT """ + ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in WEATHER_MEASURES) + """ FROM bike_hours)
SELECT instant, """ + ", ".join(
    f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in WEATHER_MEASURES) + """
FROM bike_hours, s
"""


def decode_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar and weather codes as labels; normalised weather in physical units."""
    b = bikes(spark, base_dir)
    return b.select("instant", decode(F.col("season"), SEASONS).alias("season_label"),
                    decode(F.col("weathersit"), WEATHER).alias("weather_label"),
                    decode(F.col("weekday"), WEEKDAYS).alias("day_label"),
                    (F.col("temp") * TEMP_MAX_C).alias("temp_c"), (F.col("atemp") * FEELS_MAX_C).alias("feels_c"),
                    (F.col("hum") * HUMIDITY_PCT).alias("humidity_pct"),
                    (F.col("windspeed") * WIND_MAX_KMH).alias("wind_kmh"))


DECODE_CODES_SQL = """
SELECT instant,
  CASE season WHEN 1 THEN 'spring' WHEN 2 THEN 'summer' WHEN 3 THEN 'fall' WHEN 4 THEN 'winter' END AS season_label,
  CASE weathersit WHEN 1 THEN 'clear' WHEN 2 THEN 'mist' WHEN 3 THEN 'light_rain' WHEN 4 THEN 'heavy_rain' END AS weather_label,
  CASE weekday WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
               WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' END AS day_label,
  temp * 41.0 AS temp_c, atemp * 50.0 AS feels_c, hum * 100.0 AS humidity_pct, windspeed * 67.0 AS wind_kmh
FROM bike_hours
"""


def transform_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """ln(cnt + 1), sqrt(cnt) and the inverse exp(log) - 1 of the rental target."""
    b = bikes(spark, base_dir)
    log_cnt = F.log1p(F.col("cnt"))
    return b.select("instant", "cnt", log_cnt.alias("log_cnt"), F.sqrt("cnt").alias("sqrt_cnt"),
                    F.expm1(log_cnt).alias("back"))


TRANSFORM_TARGET_SQL = """
SELECT instant, cnt, ln(cnt + 1) AS log_cnt, sqrt(cnt) AS sqrt_cnt, exp(ln(cnt + 1)) - 1 AS back FROM bike_hours
"""


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """MSE, RMSE, MAE and RMSLE of the stand-in prediction p = registered against cnt."""
    b = bikes(spark, base_dir).select(F.col("registered").cast("double").alias("prediction"),
                                      F.col("cnt").cast("double").alias("label"))
    return regression_summary(b, "prediction", "label")


REGRESSION_METRICS_SQL = """
SELECT count(*)::BIGINT AS n, avg((registered - cnt)^2) AS mse, sqrt(avg((registered - cnt)^2)) AS rmse,
       avg(abs(registered - cnt)) AS mae,
       sqrt(avg(CASE WHEN registered > -1 AND cnt > -1 THEN (ln(registered + 1) - ln(cnt + 1))^2 END)) AS rmsle,
       count(*) FILTER (WHERE NOT (registered > -1 AND cnt > -1))::BIGINT AS log_skipped
FROM bike_hours
"""
