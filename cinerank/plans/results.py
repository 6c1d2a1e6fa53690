"""Checks of the stored result tables against what the lookup service can return."""

from pyspark.sql import DataFrame, SparkSession

from cinerank import schemas
from cinerank.operators.quality import validate_records
from cinerank.plans import factor_model, statistics
from cinerank.plans.ingest import open_store
from cinerank.sources import raw
from cinerank.sources.views import sql_over_views

RECORDS = {"rating_counts": schemas.RATING_COUNTS, "average_scores": schemas.AVERAGE_SCORES,
           "genre_top": schemas.GENRE_TOP, "user_recs": schemas.USER_RECS}

# Lists are titled from complete catalogue rows only, so one movie without such
# a row makes a user's whole list unreadable.
FLAG_UNREADABLE = """
WITH listed AS (SELECT uid, explode(recs.mid) AS mid FROM user_recs),
unreadable AS (
  SELECT mid FROM (SELECT DISTINCT mid FROM listed)
  LEFT ANTI JOIN (SELECT mid FROM movie_catalog WHERE genres IS NOT NULL) USING (mid)),
lost AS (SELECT DISTINCT uid FROM listed LEFT SEMI JOIN unreadable USING (mid)),
flagged AS (
  SELECT 'rating_counts' AS table_name, string(mid) AS record, name,
         CASE WHEN NOT is_valid THEN 'missing_name' END AS reason FROM rating_counts
  UNION ALL
  SELECT 'average_scores', string(mid), name, CASE WHEN NOT is_valid THEN 'missing_name' END
  FROM average_scores
  UNION ALL
  SELECT 'genre_top', genres, NULL, NULL FROM genre_top
  UNION ALL
  SELECT 'user_recs', string(r.uid), NULL, CASE WHEN l.uid IS NOT NULL THEN 'unreadable_movie' END
  FROM user_recs r LEFT JOIN lost l ON r.uid = l.uid)
SELECT table_name, record, name, reason IS NULL AS is_valid, reason FROM flagged
"""


def flag_unreadable(spark: SparkSession, tables: dict[str, DataFrame],
                    movie_catalog: DataFrame) -> DataFrame:
    """Every row of the four result tables with ``is_valid`` and the ``reason`` if it is not."""
    checked = {name: validate_records(tables[name], schema) for name, schema in RECORDS.items()}
    return sql_over_views(spark, FLAG_UNREADABLE, movie_catalog=movie_catalog, **checked)


def validate_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the result tables, then flag every row the lookup service could not return.

    Reading fails when a stored table lacks an expected column.
    """
    store = open_store(spark, "validate-results")
    store.write_all({"rating_counts": statistics.rating_counts(spark, data_dir),
                     "average_scores": statistics.average_scores(spark, data_dir),
                     "genre_top": statistics.genre_top_nested(spark, data_dir),
                     "user_recs": factor_model.user_recs_nested(spark, data_dir)})
    stored = {name: store.read(name, schema) for name, schema in RECORDS.items()}
    return flag_unreadable(spark, stored, raw.movie_catalog(spark, data_dir))
