"""The typed views every statistic starts from.

* ``scored_ratings``: rating rows that carry a score, as ``(uid, mid, score)``.
* ``catalog_rows``: catalogue rows with name and genres trimmed, identical
  trimmed rows counted once.  ``mid`` is not a key: one id may carry several
  titles or genre strings.
* ``movie_stats``: count, sum and mean of the scores of every rated movie,
  aggregated before any title is joined so the join sees one row per movie.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.text import trim_control


def scored_ratings(rating_log: DataFrame) -> DataFrame:
    """Ratings with a score as ``(uid int, mid int, score double)``; repeats kept."""
    return rating_log.where(F.col("score").isNotNull()).select(
        F.col("uid").cast("int").alias("uid"),
        F.col("mid").cast("int").alias("mid"),
        "score",
    )


def catalog_rows(movie_catalog: DataFrame) -> DataFrame:
    """Distinct trimmed catalogue rows ``(mid int, name, genres)``."""
    return movie_catalog.select(
        F.col("mid").cast("int").alias("mid"),
        trim_control(F.col("name")).alias("name"),
        trim_control(F.col("genres")).alias("genres"),
    ).distinct()


def catalog_names(catalog: DataFrame) -> DataFrame:
    """Distinct ``(mid, name)`` pairs of the catalogue rows."""
    return catalog.select("mid", "name").distinct()


def movie_stats(ratings: DataFrame) -> DataFrame:
    """``(mid, count, score_sum, avg)`` per rated movie.

    A plain hash aggregate: the partial aggregation before the shuffle folds a
    hot movie into one row per map task, so skew on ``mid`` costs nothing.
    Half-star sums are exact, so ``avg`` is the correctly rounded mean.
    """
    return ratings.groupBy("mid").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("score").alias("score_sum"),
    ).withColumn("avg", F.col("score_sum") / F.col("count"))


def with_titles(per_movie: DataFrame, names: DataFrame) -> DataFrame:
    """Pair each movie row with every distinct title of its id; null when none."""
    return per_movie.join(names, "mid", "left")
