"""Data-quality reports over the raw logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.functions.text import trim_control

# Rows of the rating log that one task groups.
TASK_ROWS = 500_000


def repeated_rating_pairs(rating_log: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """User-movie pairs with two or more rows, splitting exact repeats from changed scores.

    Whole rows are deduplicated first (``groupBy`` treats nulls as equal), then
    folded per pair, so ``n_exact`` = rows minus distinct whole rows.  A task groups
    about ``task_rows`` rows, however long the log is.
    """
    tasks = max(rating_log.sparkSession.sparkContext.defaultParallelism, rating_log.count() // task_rows + 1)
    # dealt out by the pair once, both groupings need no further shuffle
    whole = rating_log.repartition(tasks, "uid", "mid").groupBy("uid", "mid", "score", "rated_at").agg(F.count(F.lit(1)).alias("n"))
    pairs = whole.groupBy("uid", "mid").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct("score").alias("n_scores"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )
    return pairs.where(F.col("n_rows") >= 2).select(
        "uid", "mid", F.col("n_rows").cast("long").alias("n_rows"),
        (F.col("n_rows") - F.col("n_distinct")).cast("long").alias("n_exact"),
        F.col("n_scores").cast("long").alias("n_scores"), "min_score", "max_score")


def unknown_movie_ratings(rating_log: DataFrame, tag_log: DataFrame,
                          movie_catalog: DataFrame) -> DataFrame:
    """Movie ids rated or tagged but absent from the catalogue, with how often.

    Both logs are aggregated per movie before anything is joined; the distinct
    rater count shuffles on ``(mid, uid)`` first, so a hot movie spreads over
    many tasks.  The anti-join then sees one row per movie.
    """
    rated = rating_log.groupBy("mid").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("uid").alias("n_raters"))
    tagged = tag_log.groupBy("mid").agg(F.count(F.lit(1)).alias("n_tags"))
    known = movie_catalog.select("mid").distinct()
    seen = rated.join(tagged, "mid", "full_outer")
    return seen.join(known, "mid", "left_anti").select(
        "mid",
        F.coalesce("n_ratings", F.lit(0)).cast("long").alias("n_ratings"),
        F.coalesce("n_raters", F.lit(0)).cast("long").alias("n_raters"),
        F.coalesce("n_tags", F.lit(0)).cast("long").alias("n_tags"))


def validate_records(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Conform rows to a result record type and flag the ones a reader would reject.

    Scalar fields are required: each is cast with ``try_cast`` and a missing
    or unreadable value makes the row invalid.  A list field that is absent
    or null becomes an empty list.  Every row is kept, with ``is_valid``.
    """
    present = set(df.columns)
    cols, checks = [], []
    for f in schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            c = F.col(f.name) if f.name in present else F.lit(None)
            cols.append(F.coalesce(c.cast(f.dataType), F.array().cast(f.dataType)).alias(f.name))
        else:
            c = F.col(f.name).try_cast(f.dataType) if f.name in present else \
                F.lit(None).cast(f.dataType)
            cols.append(c.alias(f.name))
            checks.append(c.isNotNull())
    valid = F.lit(True)
    for check in checks:
        valid = valid & check
    return df.select(*cols, valid.alias("is_valid"))


def plain_split_damage(movie_catalog: DataFrame) -> DataFrame:
    """What loading the catalogue by splitting lines at every comma stores, next to the right values.

    ``status`` is ``rejected`` for a line of fewer than three fields, ``damaged``
    when a text differs from the right one, else ``ok``.  Empty fields at the end
    of a line count as missing.
    """
    line = F.concat_ws(",", F.col("mid").cast("string"), F.coalesce("name", F.lit("")), F.coalesce("genres", F.lit("")))
    fields = movie_catalog.select(
        F.col("mid").cast("int").alias("mid"), trim_control(F.col("name")).alias("right_name"),
        trim_control(F.col("genres")).alias("right_genres"),
        F.split(F.regexp_replace(line, r",+\z", ""), ",", -1).alias("fields"))
    fits = F.size("fields") >= 3
    split = fields.withColumn("name", F.when(fits, trim_control(F.get("fields", F.lit(1))))) \
        .withColumn("genres", F.when(fits, trim_control(F.get("fields", F.lit(2)))))
    same = F.col("name").eqNullSafe(F.col("right_name")) & F.col("genres").eqNullSafe(F.col("right_genres"))
    return split.select("mid", "name", "genres", "right_name", "right_genres",
                        F.when(~fits, "rejected").when(same, "ok").otherwise("damaged").alias("status"))
