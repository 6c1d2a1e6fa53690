"""Rating statistics: counts, means, title joins, genre rankings and tag lists."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.dates import local_date
from cinerank.functions.text import tag_text
from cinerank.operators.base import catalog_names, movie_stats, with_titles
from cinerank.operators.ranking import top_k_per_group, nest_ranked
from cinerank.schemas import GENRES


def ratings_with_titles(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every rating with its title; ratings of uncatalogued movies keep a null title.

    A left equi-join on ``mid``.  Spark broadcasts the title side when its size
    estimate is under the broadcast threshold and otherwise sort-merge joins;
    adaptive execution splits the partition of a hot movie.
    """
    return ratings.join(catalog_names(catalog), "mid", "left").select(
        "uid", "mid", "score", "name")


def rating_counts(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ratings per ``(mid, name)``: rating rows, not distinct users; unordered."""
    stats = movie_stats(ratings).select("mid", "count")
    return with_titles(stats, catalog_names(catalog)).select("mid", "name", "count")


def average_scores(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mean score per ``(mid, name)``; no rounding and no minimum count."""
    stats = movie_stats(ratings).select("mid", "avg")
    return with_titles(stats, catalog_names(catalog)).select("mid", "name", "avg")


def rating_statistics(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count and mean per ``(mid, name)`` from one aggregate, for jobs needing both."""
    stats = movie_stats(ratings).select("mid", "count", "avg")
    return with_titles(stats, catalog_names(catalog)).select("mid", "name", "count", "avg")


def movies_with_avg(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogue rows of rated movies with the movie's mean score (inner join)."""
    stats = movie_stats(ratings).select("mid", "avg")
    return catalog.join(stats, "mid").select("mid", "name", "genres", "avg")


def matching_labels(genres: Column, labels=GENRES) -> Column:
    """Array of the labels whose lower case is a substring of the lower-cased genres.

    Evaluated per row against a literal list, so matching needs no join at all.
    A null genres string matches nothing.
    """
    lowered = F.lower(genres)
    candidates = F.array(*[F.lit(label) for label in labels])
    return F.filter(candidates, lambda label: F.coalesce(lowered.contains(F.lower(label)), F.lit(False)))


def genre_matches(ratings: DataFrame, catalog: DataFrame, labels=GENRES) -> DataFrame:
    """``(genre, mid, name, avg)`` for each rated catalogued movie and label it matches."""
    return genre_matches_of(movie_stats(ratings), catalog, labels)


def genre_matches_of(per_movie: DataFrame, catalog: DataFrame, labels=GENRES) -> DataFrame:
    """``genre_matches`` from an existing per-movie aggregate (``mid``, ``avg``)."""
    matches = catalog.select(
        "mid", "name", F.explode(matching_labels(F.col("genres"), labels)).alias("genre"),
    ).distinct()
    return matches.join(per_movie.select("mid", "avg"), "mid").select("genre", "mid", "name", "avg")


def genre_top_by_name(ratings: DataFrame, catalog: DataFrame, k: int = 10,
                      labels=GENRES) -> DataFrame:
    """Per label, the ``k`` rated movies with the greatest titles (binary order).

    This is the order of the stored genre table: the ranking reads the
    title, not the score.  Ties go to the smaller ``mid``.
    """
    return genre_top_by_name_of(movie_stats(ratings), catalog, k, labels)


def genre_top_by_name_of(per_movie: DataFrame, catalog: DataFrame, k: int = 10,
                         labels=GENRES) -> DataFrame:
    """``genre_top_by_name`` from an existing per-movie aggregate."""
    matches = genre_matches_of(per_movie, catalog, labels).withColumnRenamed("avg", "score")
    return top_k_per_group(matches, ["genre"], [F.col("name").desc(), F.col("mid").asc()], k) \
        .select("genre", "rank", "mid", "name", "score")


def genre_top_by_score(ratings: DataFrame, catalog: DataFrame, k: int = 10,
                       labels=GENRES) -> DataFrame:
    """Per label, the ``k`` rated movies with the highest mean; ties by mid, then name."""
    return genre_top_by_score_of(movie_stats(ratings), catalog, k, labels)


def genre_top_by_score_of(per_movie: DataFrame, catalog: DataFrame, k: int = 10,
                          labels=GENRES) -> DataFrame:
    """``genre_top_by_score`` from an existing per-movie aggregate."""
    matches = genre_matches_of(per_movie, catalog, labels).withColumnRenamed("avg", "score")
    order = [F.col("score").desc(), F.col("mid").asc(), F.col("name").asc()]
    return top_k_per_group(matches, ["genre"], order, k) \
        .select("genre", "rank", "mid", "name", "score")


def genre_top_nested(ranked: DataFrame) -> DataFrame:
    """The stored genre table: one row per label with its ordered ``recs`` list."""
    return nest_ranked(ranked, "genre", ["mid", "name", "score"]).withColumnRenamed("genre", "genres")


def statistics_tables(ratings: DataFrame, catalog: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """The three stored statistics tables from one per-movie aggregate.

    ``rating_counts`` and ``average_scores`` share the aggregate and the title
    join; ``genre_top`` is the nested title-ordered top list per label.  The
    aggregate (one row per rated movie) is cached by the caller if wanted.
    """
    per_movie = movie_stats(ratings)
    titled = with_titles(per_movie, catalog_names(catalog))
    return {
        "rating_counts": titled.select("mid", "name", "count"),
        "average_scores": titled.select("mid", "name", "avg"),
        "genre_top": genre_top_nested(genre_top_by_name_of(per_movie, catalog, k)),
    }


def top_n(df: DataFrame, order: list[Column], n: int = 100) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by one
    small merge, so no full sort of the table happens.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w))


def most_rated_movies(ratings: DataFrame, catalog: DataFrame, n: int = 100) -> DataFrame:
    counts = rating_counts(ratings, catalog)
    order = [F.col("count").desc(), F.col("mid").asc(), F.col("name").asc_nulls_first()]
    return top_n(counts, order, n).select("rank", "mid", "name", "count")


def highest_average_movies(ratings: DataFrame, catalog: DataFrame, n: int = 100) -> DataFrame:
    averages = average_scores(ratings, catalog)
    order = [F.col("avg").desc(), F.col("mid").asc(), F.col("name").asc_nulls_first()]
    return top_n(averages, order, n).select("rank", "mid", "name", "avg")


def distinct_movie_tags(tag_log: DataFrame) -> DataFrame:
    """Distinct ``(mid, tag)`` with the tag text normalised (commas to spaces, trimmed)."""
    return tag_log.select(
        F.col("mid").cast("int").alias("mid"), tag_text(F.col("tag")).alias("tag"),
    ).distinct()


def join_tag_lists(distinct_tags: DataFrame, sep: str = "|") -> DataFrame:
    """``(mid, tags)``: the distinct tags of each movie, sorted by code point, joined.

    Deduplication happens in a shuffle on ``(mid, tag)`` first, so the list a
    hot movie collects holds each text once however often it was tagged.
    """
    return distinct_tags.groupBy("mid").agg(
        F.concat_ws(sep, F.sort_array(F.collect_list("tag"))).alias("tags"))


def movie_tag_lists(tag_log: DataFrame, sep: str = "|") -> DataFrame:
    return join_tag_lists(distinct_movie_tags(tag_log), sep)


def movies_with_tags(catalog: DataFrame, tag_log: DataFrame, sep: str = "|") -> DataFrame:
    """Every catalogue row with its movie's tag list; null for untagged movies."""
    return catalog.join(movie_tag_lists(tag_log, sep), "mid", "left") \
        .select("mid", "name", "genres", "tags")


def monthly_movie_trends(rating_log: DataFrame) -> DataFrame:
    """Rating count, mean and place of every movie in every month, next to the count of the month before.

    Months are those of the dates as written.  Ratings are counted before any
    window, so a hot movie is one row per month.
    """
    dated = rating_log.select(F.col("mid").cast("int").alias("mid"), "score",
                              F.trunc(local_date(F.col("rated_at")), "month").alias("start"))
    monthly = (dated.where("score is not null and start is not null").groupBy("start", "mid")
               .agg(F.count(F.lit(1)).alias("count"), F.avg("score").alias("avg")))
    of_movie = Window.partitionBy("mid").orderBy("start")
    before = F.when(F.lag("start").over(of_movie) == F.add_months("start", -1), F.lag("count").over(of_movie))
    place = F.row_number().over(Window.partitionBy("start").orderBy(F.desc("count"), "mid"))
    return monthly.select(F.date_format("start", "yyyy-MM").alias("month"), "mid", "count", "avg",
                          F.coalesce(before, F.lit(0)).alias("previous"), place.cast("int").alias("rank"))
