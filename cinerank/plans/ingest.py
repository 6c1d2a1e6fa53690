"""Cleaning and loading jobs.

Loading stores typed tables in a ``TableStore``: movies range-clustered by
``mid``; ratings and tags twice, clustered by ``uid`` and by ``mid`` (each
followed by the other id, so a hot movie's rows still spread over several
files); and the rejected rows in quarantine tables.  Each raw log is parsed
once into a scratch table that every output of it reads.  All tables of one
load are written first and published together, so a failed parse never leaves
a half-replaced store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank import schemas
from cinerank.functions.dates import local_date
from cinerank.operators import ingest, quality
from cinerank.sources import raw
from cinerank.sources.csv import read_csv, write_csv
from cinerank.sources.store import TableStore
from cinerank.workspace import fresh_dir, store_root

# Loaded rating files hold user ids 30000 to 31199.
CLEAN_UID_AT_MOST = 31199

MOVIES_LAYOUT = {"movies": ["mid", "name"]}
RATINGS_LAYOUT = {"ratings_by_uid": ["uid", "mid"], "ratings_by_mid": ["mid", "uid"]}
TAGS_LAYOUT = {"tags_by_uid": ["uid", "mid"], "tags_by_mid": ["mid", "uid"]}


def open_store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, store_root(spark, job))


# -- cleaning ----------------------------------------------------------------

def clean_rating_file(spark: SparkSession, data_dir: str,
                      uid_at_most: int = CLEAN_UID_AT_MOST) -> DataFrame:
    """Keep the loaded user range of the raw ratings and write it as a CSV folder.

    Returns the written folder read back with a quote-aware reader.
    """
    kept = ingest.filter_id_at_most(raw.rating_log(spark, data_dir), uid_at_most, "uid")
    path = fresh_dir(spark, "clean-ratings")
    write_csv(kept, path)
    return read_csv(spark, path, schemas.RAW_RATING_LOG)


def clean_tag_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every comma of the tag text by a space and write a CSV folder."""
    cleaned = ingest.replace_commas_in(raw.tag_log(spark, data_dir), "tag", " ")
    path = fresh_dir(spark, "clean-tags")
    write_csv(cleaned, path)
    return read_csv(spark, path, schemas.RAW_TAG_LOG)


# -- loading -----------------------------------------------------------------

def _copy_of(name: str):
    """Second layout of a table: re-read the staged first copy instead of recomputing."""
    return lambda staged: staged[name]


def rating_tables(rating_log: DataFrame, store: TableStore) -> dict:
    """Stored ratings (two layouts) and quarantine, from one parse of the raw log."""
    parsed = store.scratch(ingest.parse_ratings(rating_log), "ratings")
    return {"ratings_by_uid": ingest.loaded_ratings(parsed),
            "ratings_by_mid": _copy_of("ratings_by_uid"),
            "ratings_quarantine": ingest.quarantined_ratings(parsed)}


def tag_tables(tag_log: DataFrame, store: TableStore) -> dict:
    """Stored tags (two layouts) and quarantine, from one parse of the raw log."""
    parsed = store.scratch(ingest.parse_tags(tag_log), "tags")
    return {"tags_by_uid": ingest.loaded_tags(parsed),
            "tags_by_mid": _copy_of("tags_by_uid"),
            "tags_quarantine": ingest.quarantined_tags(parsed)}


def replace_base_tables(store: TableStore, movie_catalog: DataFrame, rating_log: DataFrame,
                        tag_log: DataFrame) -> None:
    """Parse all three logs, then replace the stored base tables together."""
    try:
        tables = {"movies": ingest.load_movies(movie_catalog),
                  **rating_tables(rating_log, store), **tag_tables(tag_log, store)}
        store.write_all(tables, {**MOVIES_LAYOUT, **RATINGS_LAYOUT, **TAGS_LAYOUT})
    finally:
        store.drop_scratch()


def store_base_tables(spark: SparkSession, data_dir: str, store: TableStore) -> None:
    replace_base_tables(store, raw.movie_catalog(spark, data_dir), raw.rating_log(spark, data_dir),
                        raw.tag_log(spark, data_dir))


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    store = open_store(spark, "load-movies")
    movies = ingest.load_movies(raw.movie_catalog(spark, data_dir))
    store.write_all({"movies": movies}, MOVIES_LAYOUT)
    return store.read("movies", schemas.MOVIES)


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    store = open_store(spark, "load-ratings")
    try:
        store.write_all(rating_tables(raw.rating_log(spark, data_dir), store), RATINGS_LAYOUT)
    finally:
        store.drop_scratch()
    return store.read("ratings_by_uid", schemas.RATINGS)


def load_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    store = open_store(spark, "load-tags")
    try:
        store.write_all(tag_tables(raw.tag_log(spark, data_dir), store), TAGS_LAYOUT)
    finally:
        store.drop_scratch()
    return store.read("tags_by_uid", schemas.TAGS)


def cluster_ratings_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the loaded ratings ordered by uid and by mid; return the uid copy."""
    store = open_store(spark, "cluster-ratings")
    try:
        tables = rating_tables(raw.rating_log(spark, data_dir), store)
        store.write_all({name: tables[name] for name in RATINGS_LAYOUT}, RATINGS_LAYOUT)
    finally:
        store.drop_scratch()
    return store.read("ratings_by_uid", schemas.RATINGS)


def stored_counts(spark: SparkSession, store: TableStore) -> DataFrame:
    """``(table_name, rows, quarantined)`` of the stored base tables."""
    rows = [
        ("movies", store.read("movies").count(), 0),
        ("ratings", store.read("ratings_by_uid").count(),
         store.read("ratings_quarantine").count()),
        ("tags", store.read("tags_by_uid").count(), store.read("tags_quarantine").count()),
    ]
    return spark.createDataFrame(rows, "table_name string, rows bigint, quarantined bigint")


def reload_base_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of movies, ratings and tags; returns stored and quarantined counts."""
    store = open_store(spark, "reload-base-tables")
    store_base_tables(spark, data_dir, store)
    return stored_counts(spark, store)


def write_text_files(movie_catalog: DataFrame, rating_log: DataFrame, tag_log: DataFrame,
                     folder: str) -> None:
    """The three logs as CSV folders: movies without a header, tags without inner commas."""
    write_csv(movie_catalog, f"{folder}/movies", header=False)
    write_csv(rating_log, f"{folder}/ratings")
    write_csv(ingest.replace_commas_in(tag_log, "tag", " "), f"{folder}/tags")


def load_text_folder(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Replace the stored base tables by what the CSV folders of ``folder`` hold.

    Returns every stored record with its ``source``; columns a source lacks are null.
    """
    replace_base_tables(store, read_csv(spark, f"{folder}/movies", schemas.RAW_MOVIE_CATALOG, header=False),
                        read_csv(spark, f"{folder}/ratings", schemas.RAW_RATING_LOG),
                        read_csv(spark, f"{folder}/tags", schemas.RAW_TAG_LOG))
    stored = [store.read(table, schema).withColumn("source", F.lit(source)) for source, table, schema in (
        ("movies", "movies", schemas.MOVIES), ("ratings", "ratings_by_uid", schemas.RATINGS),
        ("tags", "tags_by_uid", schemas.TAGS))]
    records = stored[0].unionByName(stored[1], True).unionByName(stored[2], True)
    return records.select("source", "uid", "mid", "name", "genres", "tag", "score", "timestamp")


def load_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw logs as text, then load the stored tables from that text alone."""
    folder = fresh_dir(spark, "text-files")
    write_text_files(raw.movie_catalog(spark, data_dir), raw.rating_log(spark, data_dir),
                     raw.tag_log(spark, data_dir), folder)
    return load_text_folder(spark, folder, open_store(spark, "load-text-files"))


# -- reports -----------------------------------------------------------------

def validate_rating_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.validate_rating_records(raw.rating_log(spark, data_dir))


def repeated_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_rating_pairs(raw.rating_log(spark, data_dir))


def unknown_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_movie_ratings(
        raw.rating_log(spark, data_dir), raw.tag_log(spark, data_dir),
        raw.movie_catalog(spark, data_dir))


def plain_split_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.plain_split_damage(raw.movie_catalog(spark, data_dir))


# -- versions --------------------------------------------------------------------

def expire_table_versions(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    """Store the ratings year by year as versions of one table, then expire all but the newest.

    Returns ``(version, year, is_kept, is_current, rows)``; ``rows`` counts what can
    be read back.
    """
    store, name = open_store(spark, "expire-versions"), "ratings_of_year"
    parsed = ingest.parse_ratings(raw.rating_log(spark, data_dir)).where("reason is null")
    try:
        dated = store.scratch(parsed.withColumn("year", F.year(local_date(F.col("rated_at")))), "ratings")
        years = [row.year for row in dated.select("year").distinct().orderBy("year").collect()]
        written = [store.write(ingest.loaded_ratings(dated.where(F.col("year") == year)), name) for year in years]
        store.begin(dated.limit(1), name)  # a replacement that was never finished is no version
    finally:
        store.drop_scratch()
    store.expire(name, keep)
    kept, current = store.versions(name), store.current_path(name)
    rows = [(i + 1, year, path in kept, path == current, spark.read.parquet(path).count() if path in kept else None)
            for i, (year, path) in enumerate(zip(years, written))]
    return spark.createDataFrame(rows, "version int, year int, is_kept boolean, is_current boolean, rows bigint")
