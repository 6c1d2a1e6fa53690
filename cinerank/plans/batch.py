"""Whole batch runs over a table store: statistics refresh, full refresh, incremental merge."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank import schemas
from cinerank.functions.dates import local_date
from cinerank.operators import incremental, ingest, recommend, stats
from cinerank.operators.base import catalog_rows, movie_stats
from cinerank.operators.ranking import nest_ranked
from cinerank.plans.ingest import CLEAN_UID_AT_MOST, open_store, store_base_tables
from cinerank.sources import raw
from cinerank.sources.csv import read_csv_inferred, write_csv
from cinerank.sources.store import TableStore
from cinerank.workspace import fresh_dir, source_root

# Ratings dated before this day form the stored state of the incremental
# merge example; every other rating is the new batch.
MERGE_SPLIT_DAY = "2010-01-01"


def _counts(spark: SparkSession, store: TableStore, names: list[str]) -> DataFrame:
    rows = [(name, store.read(name).count()) for name in names]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def refresh_statistics(spark: SparkSession, store: TableStore) -> list[str]:
    """Read the stored ratings and movies (schemas checked) and replace the statistics.

    The per-movie aggregate is computed once and cached for the three tables.
    """
    ratings = store.read("ratings_by_mid", schemas.RATINGS).select("uid", "mid", "score")
    movies = store.read("movies", schemas.MOVIES)
    tables = stats.statistics_tables(ratings, catalog_rows(movies))
    per_movie = movie_stats(ratings).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        per_movie.count()
        store.write_all(tables)
    finally:
        per_movie.unpersist()
    return list(tables)


def statistics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the base tables, then rebuild rating_counts, average_scores and genre_top."""
    store = open_store(spark, "statistics-refresh")
    store_base_tables(spark, data_dir, store)
    return _counts(spark, store, refresh_statistics(spark, store))


def full_batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, load, compute statistics, then train and store recommendations.

    Returns ``(step, table_name, rows)`` for everything the run wrote.
    """
    store = open_store(spark, "full-batch-refresh")
    clean_ratings = fresh_dir(spark, "clean-ratings")
    clean_tags = fresh_dir(spark, "clean-tags")
    write_csv(ingest.filter_id_at_most(raw.rating_log(spark, data_dir), CLEAN_UID_AT_MOST, "uid"),
              clean_ratings)
    write_csv(ingest.replace_commas_in(raw.tag_log(spark, data_dir), "tag", " "), clean_tags)
    store_base_tables(spark, data_dir, store)
    written = refresh_statistics(spark, store)
    loaded = store.read("ratings_by_uid", schemas.RATINGS)
    flat = recommend.recommend_for_users(loaded)
    store.write(nest_ranked(flat, "uid", ["mid", "score"]), "user_recs")
    steps = [("clean", "rating_file", read_csv_inferred(spark, clean_ratings).count()),
             ("clean", "tag_file", read_csv_inferred(spark, clean_tags).count())]
    for name in ["movies", "ratings_by_uid", "ratings_by_mid", "ratings_quarantine",
                 "tags_by_uid", "tags_by_mid", "tags_quarantine"]:
        steps.append(("load", name, store.read(name).count()))
    for name in written:
        steps.append(("statistics", name, store.read(name).count()))
    steps.append(("recommend", "user_recs", store.read("user_recs").count()))
    return spark.createDataFrame(steps, "step string, table_name string, rows bigint")


def incremental_statistics_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-movie totals from ratings before 2010, merge the rest as one batch.

    The later batch is offered twice; the ledger makes the second merge a
    no-op, so the result equals totals over all scored ratings.
    """
    store = TableStore(spark, source_root(spark, "incremental-merge", data_dir))
    log = raw.rating_log(spark, data_dir).where(F.col("score").isNotNull())
    early = F.coalesce(local_date(F.col("rated_at")) < F.lit(MERGE_SPLIT_DAY).cast("date"),
                       F.lit(False))
    typed = [F.col("uid").cast("int").alias("uid"), F.col("mid").cast("int").alias("mid"), "score"]
    incremental.merge_batch(store, log.where(early).select(*typed), "before-2010")
    incremental.merge_batch(store, log.where(~early).select(*typed), "from-2010")
    incremental.merge_batch(store, log.where(~early).select(*typed), "from-2010")
    return store.read(incremental.STATE, schemas.MOVIE_STATS)
