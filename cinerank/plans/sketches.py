"""Approximate per-movie statistics for very large rating logs."""

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import approx
from cinerank.sources import raw


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_raters(raw.rating_log(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_score_quantiles(raw.rating_log(spark, data_dir))


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_most_rated_movies(raw.rating_log(spark, data_dir))
