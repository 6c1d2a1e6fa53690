"""Bounded-memory approximate statistics for very large rating logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of a distinct-rater sketch, as a power of two; small counts take little room.
DISTINCT_LG_SIZE = 14
# Quantile sketch accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_raters(rating_log: DataFrame, lg_size: int = DISTINCT_LG_SIZE) -> DataFrame:
    """``(mid, raters_estimate)``: estimated distinct users per movie.

    Each task keeps one sketch per movie and sketches merge in the shuffle, so
    a movie with a third of all rows costs one sketch, not its user list.
    Repeated rows never raise the estimate.
    """
    return rating_log.groupBy("mid").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("uid", lg_size)).cast("double").alias("raters_estimate"))


def approx_score_quantiles(rating_log: DataFrame,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(mid, n, p50, p90)`` per rated movie; quantiles are scores that occur."""
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return rating_log.where(F.col("score").isNotNull()).groupBy("mid").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")) \
        .select("mid", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_most_rated_movies(rating_log: DataFrame, n: int = 100) -> DataFrame:
    """``(mid, count_estimate)`` of the ``n`` most-rated movies.

    One pass of a partial aggregate: each task folds its rows to one counter
    per movie before the shuffle (memory bounded by the movies it sees, with
    spilling beyond that), and ``orderBy().limit(n)`` keeps a top-n per task.
    The counts are exact, which is within any error bound.
    """
    counts = rating_log.groupBy("mid").agg(F.count(F.lit(1)).alias("c"))
    return counts.orderBy(F.col("c").desc(), F.col("mid").asc()).limit(n) \
        .select("mid", F.col("c").cast("double").alias("count_estimate"))
