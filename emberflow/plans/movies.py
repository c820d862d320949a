"""Jobs over the movie catalogue, its viewers and their ratings: cardinalities, keyed
means, positional views, joins, cogroup, snapshot merge, profiles and text cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.functions.catalog import genre_names, time_of_day_band
from emberflow.operators.aggregate import side_by_side
from emberflow.operators.join import broadcast_if_small, cogroup_two, sorted_values_with_repeats
from emberflow.operators.order import dense_index, previous_row
from emberflow.sources.tables import load

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "movie_ratings")


def movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "movies")


def viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "viewers")


def latest_ratings(rating_rows: DataFrame) -> DataFrame:
    """The current rating per (user, movie): the latest by rated_at, ties to the larger
    rating; null ratings dropped. A keyed max with map-side combine."""
    best = F.max(F.struct("rated_at", "rating"))
    return (rating_rows.where(F.col("rating").isNotNull())
            .groupBy("user_id", "movie_id").agg(best.alias("b"))
            .select("user_id", "movie_id", F.col("b.rating").alias("rating"), F.col("b.rated_at").alias("rated_at")))


LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id
"""


def count_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct raters, rated movies, rated pairs and rating values."""
    r = ratings(spark, base_dir)
    return r.agg(F.count_distinct("user_id").alias("users"), F.count_distinct("movie_id").alias("movies"),
                 F.count_distinct("user_id", "movie_id").alias("pairs"),
                 F.count_distinct("rating").alias("ratings"))


COUNT_DISTINCT_SQL = """
SELECT count(DISTINCT user_id)::BIGINT AS users, count(DISTINCT movie_id)::BIGINT AS movies,
       count(DISTINCT (user_id, movie_id))::BIGINT AS pairs, count(DISTINCT rating)::BIGINT AS ratings
FROM movie_ratings
"""


def sketch_precision(rsd: float) -> int:
    """HLL sketch size for a relative standard deviation (at least 2^12 buckets, which
    keeps small counts exact)."""
    lg = 4
    while 1.04 / (2 ** (lg / 2)) > rsd:
        lg += 1
    return min(max(lg, 12), 21)


def approx_distinct_count(col, rsd: float = 0.05):
    """Mergeable HLL sketch estimate: list and set modes keep small counts exact. The sketch
    gets hashes, because it would skip empty values."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(col.isNotNull(), F.xxhash64(col)), sketch_precision(rsd)))


def approx_distinct_by_key(spark: SparkSession, base_dir: str, rsd: float = 0.05) -> DataFrame:
    """Approximate distinct raters per movie from per-movie sketches."""
    r = ratings(spark, base_dir)
    return r.groupBy("movie_id").agg(approx_distinct_count(F.col("user_id"), rsd).alias("users_estimate"))


def keyed_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating per movie through (sum, count), null ratings skipped."""
    r = ratings(spark, base_dir).where(F.col("rating").isNotNull())
    return (r.groupBy("movie_id").agg(F.count("rating").alias("n"),
                                      F.sum("rating").cast("bigint").alias("rating_sum"))
            .withColumn("rating_mean", F.col("rating_sum") / F.col("n")))


KEYED_MEAN_SQL = """
SELECT movie_id, count(rating)::BIGINT AS n, sum(rating)::BIGINT AS rating_sum, sum(rating) / count(rating) AS rating_mean
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""


def rating_order():
    return [F.col("rated_at").asc(), F.col("movie_id").asc(), F.col("rating").asc_nulls_first()]


def adjacent_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rating with the same viewer's previous rating in time, and the gap."""
    r = ratings(spark, base_dir).distinct()
    p = previous_row(r, ["user_id"], rating_order(), ["movie_id", "rated_at"])
    return (p.where(F.col("prev_movie_id").isNotNull() | F.col("prev_rated_at").isNotNull())
            .select("user_id", "prev_movie_id", "movie_id", "rated_at",
                    (F.col("rated_at") - F.col("prev_rated_at")).alias("gap_seconds")))


ADJACENT_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT * FROM movie_ratings),
l AS (SELECT user_id, movie_id, rated_at,
             lag(movie_id) OVER w AS prev_movie_id, lag(rated_at) OVER w AS prev_rated_at,
             row_number() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY rated_at, movie_id, rating NULLS FIRST))
SELECT user_id, prev_movie_id, movie_id, rated_at, rated_at - prev_rated_at AS gap_seconds FROM l WHERE rn > 1
"""


def zip_with_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating numbered 0..N-1 in (rated_at, user, movie, rating nulls first) order."""
    r = ratings(spark, base_dir)
    order = [F.col("rated_at").asc(), F.col("user_id").asc(), F.col("movie_id").asc(),
             F.col("rating").asc_nulls_first()]
    return dense_index(r, order, "idx").select("idx", *RATING_COLUMNS)


ZIP_WITH_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY rated_at, user_id, movie_id, rating NULLS FIRST) - 1 AS idx,
       user_id, movie_id, rating, rated_at FROM movie_ratings
"""


def lookup_key(spark: SparkSession, base_dir: str, user_id: int = 1) -> DataFrame:
    """All ratings of one viewer; the equality filter reaches the Parquet scan."""
    return ratings(spark, base_dir).where(F.col("user_id") == F.lit(user_id))


LOOKUP_KEY_SQL = "SELECT * FROM movie_ratings WHERE user_id = 1"


def join_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewers full-outer-joined with their rating counts."""
    counts = ratings(spark, base_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    v = viewers(spark, base_dir).select("user_id", "age", "occupation")
    return v.join(counts, "user_id", "full").select("user_id", "age", "occupation", "n_ratings")


JOIN_FULL_SQL = """
WITH c AS (SELECT user_id, count(*)::BIGINT AS n_ratings FROM movie_ratings GROUP BY user_id)
SELECT coalesce(v.user_id, c.user_id) AS user_id, v.age, v.occupation, c.n_ratings
FROM viewers v FULL OUTER JOIN c ON v.user_id = c.user_id
"""


def join_right(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings right-outer-joined with the catalogue: movies without ratings stay."""
    r = load(spark, base_dir, "movie_ratings")
    m = load(spark, base_dir, "movies").select("movie_id", "title")
    return r.join(m, "movie_id", "right").select("movie_id", "title", "user_id", "rating", "rated_at")


JOIN_RIGHT_SQL = """
SELECT m.movie_id, m.title, r.user_id, r.rating, r.rated_at
FROM movie_ratings r RIGHT JOIN movies m ON r.movie_id = m.movie_id
"""


def join_anti(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings whose user is missing from the viewers table."""
    v = viewers(spark, base_dir).select("user_id")
    return ratings(spark, base_dir).join(v, "user_id", "left_anti").select(*RATING_COLUMNS)


JOIN_ANTI_SQL = """
SELECT * FROM movie_ratings r WHERE NOT EXISTS (SELECT 1 FROM viewers v WHERE v.user_id = r.user_id)
"""


def cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per movie, its rating values (sorted, nulls first, repeats kept) and its titles."""
    r = sorted_values_with_repeats(ratings(spark, base_dir), "movie_id", "rating", "ratings")
    t = movies(spark, base_dir).groupBy("movie_id").agg(F.collect_list("title").alias("titles"))
    return cogroup_two(r, t, "movie_id", "ratings", "titles")


COGROUP_SQL = """
WITH r AS (SELECT movie_id, list(rating ORDER BY rating NULLS FIRST) AS ratings FROM movie_ratings GROUP BY movie_id),
t AS (SELECT movie_id, list(title) AS titles FROM movies GROUP BY movie_id)
SELECT coalesce(r.movie_id, t.movie_id) AS movie_id, coalesce(r.ratings, []::INTEGER[]) AS ratings,
       coalesce(t.titles, []::VARCHAR[]) AS titles
FROM r FULL OUTER JOIN t ON r.movie_id = t.movie_id
"""


def broadcast_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating with its movie title (null when unknown); the catalogue side is
    broadcast only after its size is checked."""
    titles = broadcast_if_small(movies(spark, base_dir).select("movie_id", "title"))
    return ratings(spark, base_dir).join(titles, "movie_id", "left").select(*RATING_COLUMNS, "title")


BROADCAST_LOOKUP_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title FROM movie_ratings r LEFT JOIN movies m USING (movie_id)
"""


def merge_snapshot(snapshot: DataFrame, increments: DataFrame) -> DataFrame:
    """Current table from a snapshot plus later increments: latest row per key wins."""
    return latest_ratings(latest_ratings(snapshot).unionByName(increments.select(*RATING_COLUMNS)))


def snapshot_merge(spark: SparkSession, base_dir: str, cut: int | None = None) -> DataFrame:
    """Rows before ``cut`` (default: the median rated_at) form the snapshot, the rest the
    increments; the merge gives the same table for every cut."""
    r = ratings(spark, base_dir)
    if cut is None:
        cut = r.agg(F.percentile_approx("rated_at", 0.5)).first()[0]
    return merge_snapshot(r.where(F.col("rated_at") < cut), r.where(F.col("rated_at") >= cut))


SNAPSHOT_MERGE_SQL = LATEST_RATINGS_SQL


def rating_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings per UTC hour of day with its time-of-day band."""
    hour = F.hour(F.timestamp_seconds(F.col("rated_at")))
    return (ratings(spark, base_dir).groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("ratings"))
            .select("hour", time_of_day_band(F.col("hour")).alias("band"), "ratings"))


RATING_HOUR_PROFILE_SQL = """
SELECT CAST(h AS INTEGER) AS hour,
       CASE WHEN h BETWEEN 7 AND 11 THEN 'morning' WHEN h BETWEEN 12 AND 13 THEN 'lunch'
            WHEN h BETWEEN 14 AND 17 THEN 'afternoon' WHEN h BETWEEN 18 AND 22 THEN 'evening'
            ELSE 'night' END AS band,
       count(*)::BIGINT AS ratings
FROM (SELECT CAST(floor((rated_at % 86400 + 86400) % 86400 / 3600) AS INTEGER) AS h FROM movie_ratings) GROUP BY h
"""


def rating_data_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cardinalities and statistics of viewers, movies and ratings as (metric, value)."""
    r = ratings(spark, base_dir).distinct()
    v = viewers(spark, base_dir)
    m = movies(spark, base_dir)
    rating = F.col("rating")
    rstats = r.agg(F.count(F.lit(1)).alias("n_ratings"),
                   F.count_distinct("user_id").alias("n_raters"),
                   F.count_distinct("movie_id").alias("n_rated_movies"),
                   F.min(rating).alias("rating_min"), F.max(rating).alias("rating_max"),
                   F.avg(rating).alias("rating_mean"), F.count(rating).alias("_nn"),
                   F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY rating)").alias("rating_median"),
                   *[F.count_if(rating == i).alias(f"_c{i}") for i in range(1, 6)])
    vstats = v.agg(F.count(F.lit(1)).alias("n_viewers"),
                   F.avg(F.when(F.col("age") > 0, F.col("age"))).alias("age_mean"),
                   F.count_distinct(F.lower(F.trim("occupation"))).alias("occupations"))
    mstats = m.agg(F.count(F.lit(1)).alias("n_movies"))
    one = side_by_side(rstats, vstats, mstats)
    metrics = {
        "n_viewers": F.col("n_viewers"), "n_movies": F.col("n_movies"), "n_ratings": F.col("n_ratings"),
        "n_raters": F.col("n_raters"), "n_rated_movies": F.col("n_rated_movies"),
        "rating_min": F.col("rating_min"), "rating_max": F.col("rating_max"),
        "rating_mean": F.col("rating_mean"), "rating_median": F.col("rating_median"),
        "ratings_per_rater_mean": F.col("n_ratings") / F.col("n_raters"),
        "ratings_per_movie_mean": F.col("n_ratings") / F.col("n_rated_movies"),
        "age_mean": F.col("age_mean"),
        **{f"rating_share_{i}": F.col(f"_c{i}") / F.col("_nn") for i in range(1, 6)},
        "occupations": F.col("occupations"),
    }
    rows = F.array(*[F.struct(F.lit(k).alias("metric"), e.cast("double").alias("value")) for k, e in metrics.items()])
    return one.select(F.inline(rows))


RATING_DATA_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT * FROM movie_ratings),
c AS (SELECT rating, count(*) AS n FROM r WHERE rating IS NOT NULL GROUP BY rating),
cc AS (SELECT rating, sum(n) OVER (ORDER BY rating) AS cum, sum(n) OVER () AS tot FROM c),
s AS (SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters, count(DISTINCT movie_id) AS n_rated_movies,
             min(rating) AS rating_min, max(rating) AS rating_max, avg(rating) AS rating_mean, count(rating) AS nn,
             count(*) FILTER (WHERE rating = 1) AS c1, count(*) FILTER (WHERE rating = 2) AS c2,
             count(*) FILTER (WHERE rating = 3) AS c3, count(*) FILTER (WHERE rating = 4) AS c4,
             count(*) FILTER (WHERE rating = 5) AS c5 FROM r),
v AS (SELECT count(*) AS n_viewers, avg(CASE WHEN age > 0 THEN age END) AS age_mean,
             count(DISTINCT lower(trim(occupation))) AS occupations FROM viewers),
m AS (SELECT count(*) AS n_movies FROM movies),
med AS (SELECT min(rating) AS rating_median FROM cc WHERE cum * 2 >= tot)
SELECT metric, CAST(value AS DOUBLE) AS value FROM (
  SELECT 'n_viewers' AS metric, n_viewers::DOUBLE AS value FROM v UNION ALL
  SELECT 'n_movies', n_movies FROM m UNION ALL
  SELECT 'n_ratings', n_ratings FROM s UNION ALL
  SELECT 'n_raters', n_raters FROM s UNION ALL
  SELECT 'n_rated_movies', n_rated_movies FROM s UNION ALL
  SELECT 'rating_min', rating_min FROM s UNION ALL
  SELECT 'rating_max', rating_max FROM s UNION ALL
  SELECT 'rating_mean', rating_mean FROM s UNION ALL
  SELECT 'rating_median', rating_median FROM med UNION ALL
  SELECT 'ratings_per_rater_mean', n_ratings / n_raters FROM s UNION ALL
  SELECT 'ratings_per_movie_mean', n_ratings / n_rated_movies FROM s UNION ALL
  SELECT 'age_mean', age_mean FROM v UNION ALL
  SELECT 'rating_share_1', c1 / nn FROM s UNION ALL
  SELECT 'rating_share_2', c2 / nn FROM s UNION ALL
  SELECT 'rating_share_3', c3 / nn FROM s UNION ALL
  SELECT 'rating_share_4', c4 / nn FROM s UNION ALL
  SELECT 'rating_share_5', c5 / nn FROM s UNION ALL
  SELECT 'occupations', occupations FROM v)
"""


def genre_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's genre flags as the list of genre names and as text."""
    g = genre_names(F.col("genre_flags"))
    return movies(spark, base_dir).select("movie_id", g.alias("genres"),
                                          F.array_join(g, ", ").alias("genre_text"))


GENRE_NAMES_SQL_LIST = ("['unknown', 'Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime', "
                        "'Documentary', 'Drama', 'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', "
                        "'Romance', 'Sci-Fi', 'Thriller', 'War', 'Western']")

GENRE_LABELS_SQL = f"""
WITH g AS (SELECT movie_id,
                  coalesce(list_filter(list_transform(genre_flags, lambda x, i: CASE WHEN x = 1 THEN {GENRE_NAMES_SQL_LIST}[i] END),
                                       lambda y: y IS NOT NULL), []::VARCHAR[]) AS genres FROM movies)
SELECT movie_id, genres, array_to_string(genres, ', ') AS genre_text FROM g
"""


def clean_title_expr(title):
    no_quotes = F.regexp_replace(title, '"', "")
    no_year = F.regexp_replace(no_quotes, r"\(\d{4}\)\s*$", "")
    return F.regexp_replace(F.trim(no_year), " {2,}", " ")


def clean_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles without quotes and trailing year, trimmed, with a display label."""
    ct = clean_title_expr(F.col("title"))
    return movies(spark, base_dir).select(
        "movie_id", ct.alias("clean_title"), F.char_length(ct).alias("title_length"),
        F.concat(ct, F.lit(" | "), F.coalesce(F.col("release_date"), F.lit("n/a"))).alias("label"))


CLEAN_TITLES_SQL = r"""
WITH c AS (SELECT movie_id, release_date,
                  regexp_replace(trim(regexp_replace(regexp_replace(title, '"', '', 'g'), '\(\d{4}\)\s*$', '')), ' {2,}', ' ', 'g') AS clean_title
           FROM movies)
SELECT movie_id, clean_title, CAST(length(clean_title) AS INTEGER) AS title_length,
       clean_title || ' | ' || coalesce(release_date, 'n/a') AS label FROM c
"""


def title_year_expr(title):
    """The year in brackets at the end of a title, else null."""
    year = F.regexp_extract(F.trim(title), r"\((\d{4})\)$", 1)
    return F.when(year != "", year.cast("int"))


def parse_release_year(spark: SparkSession, base_dir: str, ref_year: int = 2026) -> DataFrame:
    """Release year from the date text (null on failure), year in the title, and age."""
    tail = F.right(F.trim(F.col("release_date")), F.lit(4))
    year = F.when(tail.rlike(r"^\d{4}$"), tail.cast("int"))
    return movies(spark, base_dir).select(
        "movie_id", year.alias("release_year"), title_year_expr(F.col("title")).alias("title_year"),
        (F.lit(ref_year) - year).alias("age"))


PARSE_RELEASE_YEAR_SQL = r"""
WITH p AS (SELECT movie_id, right(trim(release_date), 4) AS tail,
                  regexp_extract(trim(title), '\((\d{4})\)$', 1) AS ty FROM movies)
SELECT movie_id, CASE WHEN regexp_full_match(tail, '\d{4}') THEN CAST(tail AS INTEGER) END AS release_year,
       CASE WHEN ty <> '' THEN CAST(ty AS INTEGER) END AS title_year,
       2026 - CASE WHEN regexp_full_match(tail, '\d{4}') THEN CAST(tail AS INTEGER) END AS age FROM p
"""

AGE_SPLITS = [0.0, 18.0, 25.0, 35.0, 45.0, 50.0, 56.0, float("inf")]


def band_of(value, splits: list[float]):
    """0-based band i with splits[i] <= value < splits[i+1]; null outside, and for
    null or non-positive values."""
    expr = None
    for i in range(len(splits) - 1):
        cond = (value >= F.lit(splits[i])) & (value < F.lit(splits[i + 1]))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return F.when(value > 0, expr).cast("int")


def bucketize(spark: SparkSession, base_dir: str, splits: list[float] | None = None) -> DataFrame:
    """Viewer ages as age bands given by split points."""
    return viewers(spark, base_dir).select("user_id", "age", band_of(F.col("age"), splits or AGE_SPLITS).alias("band"))


BUCKETIZE_SQL = """
SELECT user_id, age, CAST(CASE WHEN age > 0 THEN
  CASE WHEN age < 18 THEN 0 WHEN age < 25 THEN 1 WHEN age < 35 THEN 2 WHEN age < 45 THEN 3
       WHEN age < 50 THEN 4 WHEN age < 56 THEN 5 ELSE 6 END END AS INTEGER) AS band FROM viewers
"""


def json_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each viewer as one line of JSON, fields in table order, null fields left out."""
    v = viewers(spark, base_dir)
    return v.select("user_id", F.to_json(F.struct("user_id", "age", "gender", "occupation", "zip_code")).alias("json"))


def viewer_age_distribution(spark: SparkSession, base_dir: str, max_age: int = 30,
                            occupation: str | None = None) -> DataFrame:
    """Viewers per age below a limit, optionally for one occupation, in age order."""
    v = viewers(spark, base_dir).where((F.col("age") > 0) & (F.col("age") < max_age))
    if occupation is not None:
        v = v.where(F.lower(F.trim("occupation")) == occupation.strip().lower())
    return v.groupBy("age").agg(F.count(F.lit(1)).alias("viewers")).orderBy("age")


VIEWER_AGE_DISTRIBUTION_SQL = """
SELECT age, count(*)::BIGINT AS viewers FROM viewers WHERE age > 0 AND age < 30 GROUP BY age ORDER BY age
"""


def zip_by_position(left: DataFrame, left_order: list, right: DataFrame, right_order: list,
                    check_lengths: bool = True) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right`` (each in its order).

    Both sides get a dense index and meet in an equi-join on it; inputs of unequal
    length are rejected rather than padded.
    """
    if check_lengths:
        nl, nr = left.count(), right.count()
        if nl != nr:
            raise ValueError(f"cannot zip tables of unequal length: {nl} and {nr}")
    li = dense_index(left, left_order, "position")
    ri = dense_index(right, right_order, "position")
    return li.join(ri, "position")


def zip_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies (by id) and viewers (by id) paired by position, both cut to the shorter length."""
    m = movies(spark, base_dir).select("movie_id", "title")
    v = viewers(spark, base_dir).select("user_id", "occupation")
    n = min(m.count(), v.count())
    mi = dense_index(m, [F.col("movie_id")], "position").where(F.col("position") < n)
    vi = dense_index(v, [F.col("user_id")], "position").where(F.col("position") < n)
    return mi.join(vi, "position").select("position", "movie_id", "title", "user_id", "occupation")


ZIP_TABLES_SQL = """
WITH m AS (SELECT row_number() OVER (ORDER BY movie_id) - 1 AS position, movie_id, title FROM movies),
v AS (SELECT row_number() OVER (ORDER BY user_id) - 1 AS position, user_id, occupation FROM viewers)
SELECT position, movie_id, title, user_id, occupation FROM m JOIN v USING (position)
"""


def sample_fraction(spark: SparkSession, base_dir: str, fraction: float = 0.1,
                    with_replacement: bool = False, seed: int = 11) -> DataFrame:
    """Seeded Bernoulli (or Poisson, with replacement) sample of ratings."""
    return ratings(spark, base_dir).sample(with_replacement, fraction, seed)


def sample_exact(df: DataFrame, n: int, seed: int = 11, with_replacement: bool = False) -> DataFrame:
    """Exactly n rows (min(n, N) without replacement), every row with the same chance.

    Without replacement: a seeded random key per row and a top-n on it (no full sort).
    With replacement: n seeded draws of a position, joined to a dense row index.
    """
    if not with_replacement:
        return df.withColumn("_r", F.rand(seed)).orderBy("_r").limit(n).drop("_r")
    spark = df.sparkSession
    total = df.count()
    if total == 0:
        return df.limit(0)
    indexed = dense_index(df.withColumn("_r", F.rand(seed)), [F.col("_r")], "_i").drop("_r")
    draws = spark.range(n).select(F.floor(F.rand(seed + 1) * F.lit(total)).cast("long").alias("_i"))
    return draws.join(indexed, "_i").drop("_i")


def sample_n(spark: SparkSession, base_dir: str, n: int = 1000, with_replacement: bool = False,
             seed: int = 11) -> DataFrame:
    """Exactly n random rating rows with a seed."""
    return sample_exact(ratings(spark, base_dir), n, seed, with_replacement)
