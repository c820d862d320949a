"""Jobs over how an audience rates movies in time: drift of a movie's reception, retention
of raters, and activity profiles from tables stored by viewer."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberflow.plans.movies import CLEAN_TITLES_SQL, PARSE_RELEASE_YEAR_SQL, clean_title_expr, latest_ratings, movies, ratings, title_year_expr, viewers
from emberflow.session import work_path
from emberflow.sources.files import save_bucketed_table


def month_of(epoch_seconds: Column) -> Column:
    """First day of the calendar month (UTC) of a time in epoch seconds."""
    days = F.floor(epoch_seconds / 86400).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")


def rating_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating of each movie per month, and its change from the month before (null when
    the movie had no rating then)."""
    rated = ratings(spark, base_dir).where("rating is not null").distinct()
    monthly = rated.groupBy("movie_id", month_of(F.col("rated_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
    by_month = Window.partitionBy("movie_id").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    changes = monthly.withColumn("change", F.when(follows, F.col("mean_rating") - F.lag("mean_rating").over(by_month)))
    return (changes.join(movies(spark, base_dir).select("movie_id", "title"), "movie_id", "left")
            .select("movie_id", "month", "title", "ratings", "mean_rating", "change"))


RATING_DRIFT_SQL = """
WITH m AS (SELECT movie_id, date_trunc('month', make_timestamp(rated_at * 1000000))::DATE AS month,
                  count(*) AS n, avg(rating) AS mean
           FROM (SELECT DISTINCT * FROM movie_ratings WHERE rating IS NOT NULL) GROUP BY 1, 2)
SELECT a.movie_id, a.month, t.title, a.n::BIGINT AS ratings, a.mean AS mean_rating, a.mean - b.mean AS change
FROM m a LEFT JOIN m b ON b.movie_id = a.movie_id AND b.month + INTERVAL 1 MONTH = a.month
LEFT JOIN movies t ON t.movie_id = a.movie_id
"""


def rating_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewers grouped by the month of their first rating, and how many still rate in each
    later month.

    The ratings are reduced to one row per viewer and month, then to one count per cohort
    and month. Months without activity are filled in on that small table.
    """
    seen = ratings(spark, base_dir).select("user_id", month_of(F.col("rated_at")).alias("month")).distinct()
    cohorts = seen.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    active = cohorts.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active"))
    by_month = (active.groupBy("cohort_month")
                .agg(F.map_from_entries(F.collect_list(F.struct("month", "active"))).alias("active_in"),
                     F.max("month").alias("last"))
                .withColumn("last", F.max("last").over(Window.partitionBy())))  # one row per cohort month
    every = by_month.select("cohort_month", "active_in", F.posexplode(
        F.expr("sequence(cohort_month, last, interval 1 month)")).alias("months_since", "month"))
    viewers_in = F.try_element_at("active_in", F.col("cohort_month"))
    active_now = F.coalesce(F.try_element_at("active_in", F.col("month")), F.lit(0))
    return every.select("cohort_month", "months_since", viewers_in.alias("viewers"), active_now.alias("active"),
                        (active_now / viewers_in).alias("retention"))


RATING_COHORTS_SQL = """
WITH s AS (SELECT DISTINCT user_id, date_trunc('month', make_timestamp(rated_at * 1000000))::DATE AS month FROM movie_ratings),
f AS (SELECT user_id, min(month) AS cohort_month FROM s GROUP BY 1),
c AS (SELECT cohort_month, count(*) AS viewers FROM f GROUP BY 1),
g AS (SELECT cohort_month, viewers, unnest(generate_series(cohort_month, (SELECT max(month) FROM s), INTERVAL 1 MONTH))::DATE AS month FROM c),
a AS (SELECT cohort_month, month, count(*) AS n FROM s JOIN f USING (user_id) GROUP BY 1, 2)
SELECT g.cohort_month, date_diff('month', g.cohort_month, g.month)::INTEGER AS months_since, g.viewers::BIGINT AS viewers,
       coalesce(a.n, 0)::BIGINT AS active, coalesce(a.n, 0) / g.viewers AS retention
FROM g LEFT JOIN a USING (cohort_month, month)
"""


def viewer_activity(spark: SparkSession, base_dir: str, buckets: int | None = None) -> DataFrame:
    """Each viewer's number of ratings and movies, mean rating and last activity.

    Ratings and viewers are first saved as tables in ``buckets`` buckets by user_id (by
    default as many as there are shuffle partitions). Jobs that join or group them by
    viewer, like this profile, then need no shuffle.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    run = uuid.uuid4().hex[:8]
    saved = {}
    for name, rows in (("ratings", ratings(spark, base_dir)), ("viewers", viewers(spark, base_dir))):
        save_bucketed_table(rows, f"{name}_by_viewer_{run}", work_path(spark, f"{name}-by-viewer"), "user_id", buckets)
        saved[name] = spark.table(f"{name}_by_viewer_{run}")
    activity = saved["ratings"].distinct().groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("movie_id").alias("movies"),
        F.avg("rating").alias("mean_rating"), F.max("rated_at").alias("last_rated_at"))
    return (saved["viewers"].select("user_id").join(activity, "user_id", "left").na.fill(0, ["ratings", "movies"])
            .select("user_id", "ratings", "movies", "mean_rating", "last_rated_at"))


VIEWER_ACTIVITY_SQL = """
WITH a AS (SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS movies, avg(rating) AS mean_rating, max(rated_at) AS last
           FROM (SELECT DISTINCT * FROM movie_ratings) GROUP BY 1)
SELECT v.user_id, coalesce(a.n, 0)::BIGINT AS ratings, coalesce(a.movies, 0)::BIGINT AS movies, a.mean_rating,
       a.last AS last_rated_at
FROM viewers v LEFT JOIN a USING (user_id)
"""


def merged_catalogue(catalogue: DataFrame) -> DataFrame:
    """(movie_id, merged_id, clean_title) for each entry of ``catalogue``: entries with the same
    clean title and year are one movie, under the smallest of their ids."""
    title = clean_title_expr(F.col("title"))
    own = F.when(title == "", F.col("movie_id"))  # an entry without a title stands alone
    same = Window.partitionBy(F.lower(title), title_year_expr(F.col("title")), own)
    return catalogue.select("movie_id", F.min("movie_id").over(same).alias("merged_id"), title.alias("clean_title"))


def catalogue_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies merged from the catalogue's repeated entries, with the ratings of all their ids.

    The table from every id to its merged one is saved first, for other jobs to use. A user who
    rated several entries of a movie counts once, with the latest rating."""
    table = f"merged_movies_{uuid.uuid4().hex[:8]}"
    merged_catalogue(movies(spark, base_dir)).write.option("path", work_path(spark, "merged-movies")).saveAsTable(table)
    merged = spark.table(table)
    rated = ratings(spark, base_dir).join(merged, "movie_id").select("user_id", F.col("merged_id").alias("movie_id"), "rating", "rated_at")
    received = latest_ratings(rated).groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
    entries = merged.groupBy(F.col("merged_id").alias("movie_id")).agg(F.sort_array(F.collect_list("movie_id")).alias("movie_ids"),
                                                                       F.min_by("clean_title", "movie_id").alias("title"))
    return entries.join(received, "movie_id", "left").select("movie_id", "movie_ids", "title", F.coalesce("ratings", F.lit(0)).alias("ratings"), "mean_rating")


CATALOGUE_MERGE_SQL = """
WITH c AS (SELECT movie_id, clean_title, title_year FROM (""" + CLEAN_TITLES_SQL + """) JOIN (""" + PARSE_RELEASE_YEAR_SQL + """) USING (movie_id)),
m AS (SELECT *, min(movie_id) OVER (PARTITION BY lower(clean_title), title_year, CASE WHEN clean_title = '' THEN movie_id END) AS merged FROM c),
l AS (SELECT merged, user_id, arg_max(rating, (rated_at, rating)) AS rating FROM movie_ratings JOIN m USING (movie_id)
      WHERE rating IS NOT NULL GROUP BY 1, 2),
r AS (SELECT merged, count(*) AS n, avg(rating) AS mean FROM l GROUP BY 1)
SELECT merged AS movie_id, list(movie_id ORDER BY movie_id) AS movie_ids, arg_min(clean_title, movie_id) AS title,
       coalesce(any_value(n), 0)::BIGINT AS ratings, any_value(mean) AS mean_rating
FROM m LEFT JOIN r USING (merged) GROUP BY merged
"""
