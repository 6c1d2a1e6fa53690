"""Cleaning and loading of the raw movie, rating and tag logs.

Loading turns raw rows into the typed ``movies``, ``ratings`` and ``tags``
tables.  Rows that cannot be typed are not dropped silently: they go to a
quarantine table with their original values, so that stored rows plus
quarantined rows always add up to the input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.dates import day_to_epoch_ms
from cinerank.functions.text import replace_commas, tag_text, trim_control
from cinerank.schemas import DATE_ZONE


def filter_id_at_most(df: DataFrame, n: int, column: str | int = 0) -> DataFrame:
    """Rows whose key column (by name or position) is ``<= n``; a value bound, not a limit."""
    name = df.columns[column] if isinstance(column, int) else column
    return df.where(F.col(name) <= n)


def replace_commas_in(df: DataFrame, column: str | int = 2, sep: str = " ") -> DataFrame:
    """Replace every comma of one text column (by name or position) by ``sep``."""
    name = df.columns[column] if isinstance(column, int) else column
    return df.withColumn(name, replace_commas(F.col(name), sep))


def load_movies(movie_catalog: DataFrame) -> DataFrame:
    """Typed movies ``(mid int, name, genres)``: both texts trimmed, no row dropped."""
    return movie_catalog.select(
        F.col("mid").cast("int").alias("mid"),
        trim_control(F.col("name")).alias("name"),
        trim_control(F.col("genres")).alias("genres"),
    )


def rating_reason(score: Column, timestamp: Column) -> Column:
    """Why a rating row cannot be loaded, or null when it can."""
    return (F.when(score.isNull(), F.lit("null_score"))
            .when(timestamp.isNull(), F.lit("bad_date")))


def validate_rating_records(rating_log: DataFrame, tz: str = DATE_ZONE) -> DataFrame:
    """Every raw rating row with ``is_valid`` and the ``reason`` when it is not."""
    reason = rating_reason(F.col("score"), day_to_epoch_ms(F.col("rated_at"), tz))
    return rating_log.select(
        "uid", "mid", "score", "rated_at", reason.alias("reason"),
    ).select("uid", "mid", "score", "rated_at",
             F.col("reason").isNull().alias("is_valid"), "reason")


def parse_ratings(rating_log: DataFrame, tz: str = DATE_ZONE) -> DataFrame:
    """Raw rating rows with their parsed ``timestamp`` and rejection ``reason``."""
    ts = day_to_epoch_ms(F.col("rated_at"), tz)
    return rating_log.select("uid", "mid", "score", "rated_at", ts.alias("timestamp")) \
        .withColumn("reason", rating_reason(F.col("score"), F.col("timestamp")))


def loaded_ratings(parsed: DataFrame) -> DataFrame:
    """The typed ratings ``(uid int, mid int, score, timestamp)`` of a parsed log."""
    return parsed.where(F.col("reason").isNull()).select(
        F.col("uid").cast("int").alias("uid"), F.col("mid").cast("int").alias("mid"),
        "score", "timestamp")


def quarantined_ratings(parsed: DataFrame) -> DataFrame:
    """Rejected raw rating rows, unchanged, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "uid", "mid", "score", "rated_at", "reason")


def load_ratings(rating_log: DataFrame, tz: str = DATE_ZONE) -> tuple[DataFrame, DataFrame]:
    """``(ratings, quarantine)`` of a raw rating log."""
    parsed = parse_ratings(rating_log, tz)
    return loaded_ratings(parsed), quarantined_ratings(parsed)


def parse_tags(tag_log: DataFrame, tz: str = DATE_ZONE) -> DataFrame:
    ts = day_to_epoch_ms(F.col("tagged_at"), tz)
    return tag_log.select("uid", "mid", "tag", "tagged_at", ts.alias("timestamp"))


def loaded_tags(parsed: DataFrame) -> DataFrame:
    """The typed tags of a parsed log: normalised text, readable dates only."""
    return parsed.where(F.col("timestamp").isNotNull()).select(
        F.col("uid").cast("int").alias("uid"), F.col("mid").cast("int").alias("mid"),
        tag_text(F.col("tag")).alias("tag"), "timestamp")


def quarantined_tags(parsed: DataFrame) -> DataFrame:
    """Tag rows with an unreadable date, unchanged, with the reason."""
    return parsed.where(F.col("timestamp").isNull()).select(
        "uid", "mid", "tag", "tagged_at", F.lit("bad_date").alias("reason"))


def load_tags(tag_log: DataFrame, tz: str = DATE_ZONE) -> tuple[DataFrame, DataFrame]:
    """``(tags, quarantine)``: tag text normalised, unreadable dates set aside."""
    parsed = parse_tags(tag_log, tz)
    return loaded_tags(parsed), quarantined_tags(parsed)
