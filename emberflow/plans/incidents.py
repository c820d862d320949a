"""Jobs over police incident records: shares, all-pairs counts, top categories,
stratified samples and a district-clustered, pdid-sorted file layout."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberflow.operators.order import top_n_per_key
from emberflow.operators.sample import stratified_exact, stratified_sample
from emberflow.session import work_path
from emberflow.sources.files import read_clustered, write_clustered
from emberflow.sources.tables import load

DEFAULT_FRACTIONS = {"LARCENY/THEFT": 0.5}
DEFAULT_FRACTION = 0.1


def incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "incidents")


def value_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents per district (null is its own group) and each district's share."""
    d = incidents(spark, base_dir).distinct()
    counts = d.groupBy("pddistrict").agg(F.count(F.lit(1)).alias("n"))
    # The window holds one row per district.
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


VALUE_SHARE_SQL = """
WITH d AS (SELECT DISTINCT * FROM incidents), c AS (SELECT pddistrict, count(*) AS n FROM d GROUP BY pddistrict)
SELECT pddistrict, n::BIGINT AS n, n / sum(n) OVER () AS share FROM c
"""


def join_cross(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (district, category) pair with its incident count, zeros included.

    The output is by definition all pairs of the two distinct lists, so it is built
    as their product; the counts come from one grouped pass and a left join.
    """
    d = incidents(spark, base_dir).distinct()
    districts = d.where(F.col("pddistrict").isNotNull()).select("pddistrict").distinct()
    categories = d.select("category").distinct()
    counts = d.groupBy("pddistrict", "category").agg(F.count(F.lit(1)).alias("n"))
    grid = districts.crossJoin(categories)
    return (grid.join(counts, ["pddistrict", "category"], "left")
            .select("pddistrict", "category", F.coalesce("n", F.lit(0)).alias("n")))


JOIN_CROSS_SQL = """
WITH d AS (SELECT DISTINCT * FROM incidents),
g AS (SELECT * FROM (SELECT DISTINCT pddistrict FROM d WHERE pddistrict IS NOT NULL), (SELECT DISTINCT category FROM d)),
c AS (SELECT pddistrict, category, count(*) AS n FROM d GROUP BY 1, 2)
SELECT g.pddistrict, g.category, coalesce(c.n, 0)::BIGINT AS n FROM g LEFT JOIN c USING (pddistrict, category)
"""


@dataclass
class IncidentReport:
    top: DataFrame
    categories: DataFrame


def incident_report_of(rows: DataFrame, fields: tuple[str, ...] = ("category", "resolution"),
                       n: int = 10) -> IncidentReport:
    """Top-n values of each field by count (ties by value), and the distinct categories."""
    d = rows.distinct()
    stacked = d.select(F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value"))
                                          for f in fields])))
    counts = (stacked.where(F.col("value").isNotNull())
              .groupBy("field", "value").agg(F.count(F.lit(1)).alias("n")))
    top = top_n_per_key(counts, ["field"], [F.col("n").desc(), F.col("value").asc()], n, "rank")
    return IncidentReport(top.select("field", "value", "n", F.col("rank").cast("int")),
                          d.select("category").where(F.col("category").isNotNull()).distinct())


def incident_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent categories and resolutions with their counts and ranks."""
    return incident_report_of(incidents(spark, base_dir)).top


INCIDENT_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM incidents),
s AS (SELECT 'category' AS field, category AS value FROM d UNION ALL SELECT 'resolution', resolution FROM d),
c AS (SELECT field, value, count(*) AS n FROM s WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT field, value, n, row_number() OVER (PARTITION BY field ORDER BY n DESC, value) AS rank FROM c)
SELECT field, value, n::BIGINT AS n, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
"""


def sample_stratified(spark: SparkSession, base_dir: str, fractions: dict | None = None,
                      default: float | None = DEFAULT_FRACTION, seed: int = 5) -> DataFrame:
    """Each incident kept with its category's fraction (0.5 for thefts, 0.1 otherwise)."""
    fr = DEFAULT_FRACTIONS if fractions is None else fractions
    s = stratified_sample(incidents(spark, base_dir), "category", fr, default, seed)
    return s.select("incidntnum", "category", "pdid")


def sample_stratified_exact(spark: SparkSession, base_dir: str, fractions: dict | None = None,
                            default: float | None = DEFAULT_FRACTION, seed: int = 5) -> DataFrame:
    """Exactly ceil(n x fraction) distinct incidents (by pdid) per category."""
    fr = DEFAULT_FRACTIONS if fractions is None else fractions
    d = incidents(spark, base_dir).dropDuplicates(["pdid"])
    s = stratified_exact(d, "category", "pdid", fr, default, seed)
    return s.select("incidntnum", "category", "pdid")


def clustered_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents written one district per file, rows sorted by pdid; returns the rows read back."""
    src = incidents(spark, base_dir)
    path = work_path(spark, "incidents-by-district")
    write_clustered(src, path, "pddistrict", "pdid")
    return read_clustered(spark, path, src.schema, "pddistrict")


CLUSTERED_WRITE_SQL = "SELECT * FROM incidents"


CELLS_PER_DEGREE = 128
UNKNOWN_PLACE = (-120.5, 90.0)  # what the records hold when the place is not known


def hotspots_of(rows: DataFrame) -> DataFrame:
    """Incidents per grid cell, in the cell and its eight neighbours, and its top category.

    An incident counts once in a cell, however many records and categories it has there.
    Each cell's count is sent to its neighbours, so no pairs of cells are searched.
    """
    place = rows.where(~((F.col("x") == UNKNOWN_PLACE[0]) & (F.col("y") == UNKNOWN_PLACE[1])))
    found = place.select(F.floor(F.col("x") * CELLS_PER_DEGREE).alias("cell_x"), F.floor(F.col("y") * CELLS_PER_DEGREE).alias("cell_y"),
                         "incidntnum", "category").distinct()
    cells = found.groupBy("cell_x", "cell_y").agg(F.count_distinct("incidntnum").alias("incidents"))
    steps = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    own = F.when((F.col("step.dx") == 0) & (F.col("step.dy") == 0), F.col("incidents"))
    around = (cells.withColumn("step", F.explode(steps))
              .groupBy((F.col("cell_x") + F.col("step.dx")).alias("cell_x"), (F.col("cell_y") + F.col("step.dy")).alias("cell_y"))
              .agg(F.max(own).alias("incidents"), F.sum("incidents").alias("nearby")).where("incidents is not null"))
    top = (found.groupBy("cell_x", "cell_y", "category").agg(F.count(F.lit(1)).alias("n"))
           .groupBy("cell_x", "cell_y").agg(F.min(F.struct(-F.col("n"), "category"))["category"].alias("top_category")))
    return around.join(top, ["cell_x", "cell_y"]).select("cell_x", "cell_y", "incidents", "nearby", "top_category")


def incident_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map of incidents on a grid of 1/128 degree."""
    return hotspots_of(incidents(spark, base_dir))


INCIDENT_HOTSPOTS_SQL = """
WITH d AS (SELECT DISTINCT floor(128 * x)::BIGINT AS cx, floor(128 * y)::BIGINT AS cy, incidntnum, category
           FROM incidents WHERE NOT (x = -120.5 AND y = 90)),
c AS (SELECT cx, cy, count(DISTINCT incidntnum) AS n FROM d GROUP BY 1, 2),
s AS (SELECT a.cx, a.cy, sum(b.n) AS nearby FROM c a JOIN c b ON b.cx BETWEEN a.cx - 1 AND a.cx + 1 AND b.cy BETWEEN a.cy - 1 AND a.cy + 1 GROUP BY 1, 2),
t AS (SELECT cx, cy, category, row_number() OVER (PARTITION BY cx, cy ORDER BY count(*) DESC, category) AS r FROM d GROUP BY 1, 2, 3)
SELECT c.cx AS cell_x, c.cy AS cell_y, c.n::BIGINT AS incidents, s.nearby::BIGINT AS nearby, t.category AS top_category
FROM c JOIN s USING (cx, cy) JOIN t USING (cx, cy) WHERE t.r = 1
"""
