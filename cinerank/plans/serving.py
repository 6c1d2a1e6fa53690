"""Bulk serving jobs: answer the logged lookup requests from the result tables."""

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import lookups, stats
from cinerank.operators.base import catalog_names, movie_stats, with_titles
from cinerank.plans import factor_model
from cinerank.plans.ingest import open_store
from cinerank.plans.inputs import catalog, ratings
from cinerank.sources import raw


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.api_requests(spark, data_dir)


def requested_ratings(spark: SparkSession, data_dir: str, route: str) -> DataFrame:
    """Ratings of the movies that valid requests of a route name: only these need aggregating."""
    asked = lookups.id_requests(_requests(spark, data_dir), route, "mid").select("mid").distinct()
    return ratings(spark, data_dir).join(asked, "mid", "left_semi")


def lookup_rating_count(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = stats.rating_counts(requested_ratings(spark, data_dir, "rate"), catalog(spark, data_dir))
    return lookups.lookup_by_movie(_requests(spark, data_dir), "rate", counts)


def lookup_average_score(spark: SparkSession, data_dir: str) -> DataFrame:
    means = stats.average_scores(requested_ratings(spark, data_dir, "avg"), catalog(spark, data_dir))
    return lookups.lookup_by_movie(_requests(spark, data_dir), "avg", means)


def lookup_movies_at_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    means = stats.average_scores(ratings(spark, data_dir), catalog(spark, data_dir))
    return lookups.lookup_movies_at_avg(_requests(spark, data_dir), means)


def lookup_genre_top(spark: SparkSession, data_dir: str) -> DataFrame:
    top = stats.genre_top_by_name(ratings(spark, data_dir), catalog(spark, data_dir))
    return lookups.lookup_genre_top(_requests(spark, data_dir), top)


def requested_users(requests: DataFrame) -> DataFrame:
    """Distinct user ids named by valid ``user`` requests: only these need scoring."""
    return lookups.id_requests(requests, "user", "uid").select("uid").distinct()


def lookup_user_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = _requests(spark, data_dir)
    titled = factor_model.titled_top_k(spark, data_dir, only_users=requested_users(requests))
    return lookups.lookup_user_recs(requests, titled)


def lookup_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.lookup_by_movie(_requests(spark, data_dir), "movie", catalog(spark, data_dir))


def result_sizes(spark: SparkSession, data_dir: str,
                 only_users: DataFrame | None = None) -> DataFrame:
    """Rows each route returns per key.

    Counts, means and genre lists come from one per-movie aggregate, which is
    written once; titles of user lists change no size and are not joined.
    With ``only_users`` the user route covers just those ids (all users
    otherwise, as a serving stream needs).
    """
    c = catalog(spark, data_dir)
    per_movie = open_store(spark, "result-sizes").scratch(movie_stats(ratings(spark, data_dir)), "movie-stats")
    both = with_titles(per_movie, catalog_names(c))
    return lookups.result_sizes(
        both.select("mid", "name", "count"), both.select("mid", "name", "avg"),
        stats.genre_top_by_name_of(per_movie, c),
        factor_model.user_top_k_from_factors(spark, data_dir, only_users=only_users), c)


def answer_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = _requests(spark, data_dir)
    sizes = result_sizes(spark, data_dir, only_users=requested_users(requests))
    return lookups.answer_requests(requests, sizes)
