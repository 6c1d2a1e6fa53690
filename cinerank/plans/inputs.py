"""Typed inputs the jobs share, read from a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import ingest
from cinerank.operators.base import catalog_rows, scored_ratings
from cinerank.schemas import COHORT_UID_BELOW
from cinerank.sources import raw


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows with a score, ``(uid, mid, score)``; dates are not needed."""
    return scored_ratings(raw.rating_log(spark, data_dir))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed catalogue rows ``(mid, name, genres)``."""
    return catalog_rows(raw.movie_catalog(spark, data_dir))


def loaded_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings as loading keeps them: a score and a readable date; repeats kept."""
    loaded, _ = ingest.load_ratings(raw.rating_log(spark, data_dir))
    return loaded


def cohort_log(spark: SparkSession, data_dir: str, uid_below: int = COHORT_UID_BELOW) -> DataFrame:
    """The raw rating rows of the recommendation cohort.

    The bound is applied to the stored 64-bit id, before any cast, so the
    Parquet scan receives it as a pushed filter and skips row groups.
    """
    return raw.rating_log(spark, data_dir).where(F.col("uid") < uid_below)


def cohort_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored cohort ratings ``(uid, mid, score)``."""
    return scored_ratings(cohort_log(spark, data_dir))


def loaded_cohort_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort ratings as loading keeps them (score and readable date)."""
    loaded, _ = ingest.load_ratings(cohort_log(spark, data_dir))
    return loaded
