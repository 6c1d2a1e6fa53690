"""Statistics tables: counts, means, genre rankings, top lists and tag lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import stats
from cinerank.plans.inputs import catalog, ratings
from cinerank.sources import raw


def ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.ratings_with_titles(ratings(spark, data_dir), catalog(spark, data_dir))


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_counts(ratings(spark, data_dir), catalog(spark, data_dir))


def average_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.average_scores(ratings(spark, data_dir), catalog(spark, data_dir))


def movies_with_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.movies_with_avg(ratings(spark, data_dir), catalog(spark, data_dir))


def genre_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.genre_matches(ratings(spark, data_dir), catalog(spark, data_dir))


def genre_top_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.genre_top_by_name(ratings(spark, data_dir), catalog(spark, data_dir))


def genre_top_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.genre_top_by_score(ratings(spark, data_dir), catalog(spark, data_dir))


def genre_top_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.genre_top_nested(genre_top_by_name(spark, data_dir))


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.most_rated_movies(ratings(spark, data_dir), catalog(spark, data_dir))


def highest_average_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.highest_average_movies(ratings(spark, data_dir), catalog(spark, data_dir))


def movie_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.movie_tag_lists(raw.tag_log(spark, data_dir))


def movies_with_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.movies_with_tags(catalog(spark, data_dir), raw.tag_log(spark, data_dir))


def list_rating_counts(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The capped listing of the count table, in key order (mid, then name, null first)."""
    counts = rating_counts(spark, data_dir)
    return counts.orderBy(F.col("mid").asc(), F.col("name").asc_nulls_first()).limit(n)


def list_average_scores(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The capped listing of the mean table, in key order (mid, then name, null first)."""
    means = average_scores(spark, data_dir)
    return means.orderBy(F.col("mid").asc(), F.col("name").asc_nulls_first()).limit(n)


def monthly_movie_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.monthly_movie_trends(raw.rating_log(spark, data_dir))
