"""Bulk answers to logged lookup requests.

Each route of the result service is a join between the requests of that
route and one result table: ``rate`` and ``avg`` look up a movie's count or
mean, ``avg_score`` finds movies whose mean equals a number, ``gtop`` returns
a genre's top list, ``user`` a user's recommendations with titles, and
``movie`` a catalogue row.  Arguments are checked by the route's rule; a bad
argument gives no rows.  Requests for a hot key are just rows of a skewed
join side, which adaptive execution splits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.args import decimal_arg, int_arg
from cinerank.operators.ranking import flatten_ranked, nest_ranked, top_k_per_group

ROUTES = ("rate", "avg", "avg_score", "gtop", "user", "movie")
INT_ROUTES = ("rate", "avg", "user", "movie")
AT_AVG_LIMIT = 100


def route_key(route: Column, arg: Column) -> Column:
    """The argument of a request in canonical text form, or null when it is bad.

    Id routes keep ``-?digits`` within int range, written back as a plain
    number; ``avg_score`` keeps a trimmed decimal number, written as its double (minus zero as zero);
    ``gtop`` keeps any non-null label as is.
    """
    return (F.when(route.isin(*INT_ROUTES), int_arg(arg).cast("string"))
            .when(route == "avg_score", (decimal_arg(arg) + F.lit(0.0)).cast("string"))
            .when(route == "gtop", arg))


def id_requests(requests: DataFrame, route: str, key: str) -> DataFrame:
    return requests.where(F.col("route") == route).select(
        "req_id", int_arg(F.col("arg")).alias(key)).where(F.col(key).isNotNull())


def lookup_by_movie(requests: DataFrame, route: str, table: DataFrame) -> DataFrame:
    """``(req_id, <table columns>)`` for requests naming a movie id of ``table``."""
    return id_requests(requests, route, "mid").join(table, "mid") \
        .select("req_id", *table.columns)


def lookup_movies_at_avg(requests: DataFrame, averages: DataFrame,
                         limit: int = AT_AVG_LIMIT) -> DataFrame:
    """Movies whose mean equals the requested number exactly, first ``limit`` by key.

    The cut to ``limit`` happens per requested value before requests are
    joined, so many requests for a common mean never multiply into
    requests x matching movies rows: each request joins at most ``limit``.
    """
    req = requests.where(F.col("route") == "avg_score").select(
        "req_id", decimal_arg(F.col("arg")).alias("avg")).where(F.col("avg").isNotNull())
    asked = averages.join(req.select("avg").distinct(), "avg", "left_semi")
    order = [F.col("mid").asc(), F.col("name").asc_nulls_first()]
    first = top_k_per_group(asked, ["avg"], order, limit).select("avg", "mid", "name")
    return req.join(first, "avg").select("req_id", "mid", "name", "avg")


def lookup_genre_top(requests: DataFrame, genre_top: DataFrame) -> DataFrame:
    """Flat genre lists ``(genre, rank, mid, name, score)`` for exact label requests."""
    req = requests.where((F.col("route") == "gtop") & F.col("arg").isNotNull()) \
        .select("req_id", F.col("arg").alias("genre"))
    return req.join(genre_top, "genre").select("req_id", "rank", "mid", "name", "score")


def lookup_user_recs(requests: DataFrame, titled_recs: DataFrame) -> DataFrame:
    """Flat titled lists ``(uid, rank, mid, name, score)`` for user id requests."""
    return id_requests(requests, "user", "uid").join(titled_recs, "uid") \
        .select("req_id", "rank", "mid", "name", "score")


def result_sizes(counts: DataFrame, averages: DataFrame, genre_top: DataFrame,
                 user_recs: DataFrame, catalog: DataFrame,
                 at_avg_limit: int = AT_AVG_LIMIT) -> DataFrame:
    """``(route, key, n)``: how many rows each route returns for each key it can hit.

    Keys are in the canonical text form of ``route_key``.  This table is small
    (one row per movie, user, label and distinct mean), computed once, and
    turns answering a request into one equi-join on ``(route, key)``.
    """
    def sizes(route: str, df: DataFrame, key: Column) -> DataFrame:
        return df.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n")) \
            .select(F.lit(route).alias("route"), "key", "n")

    at_avg = sizes("avg_score", averages, F.col("avg").cast("string")) \
        .withColumn("n", F.least(F.col("n"), F.lit(at_avg_limit)))
    return (sizes("rate", counts, F.col("mid").cast("string"))
            .unionByName(sizes("avg", averages, F.col("mid").cast("string")))
            .unionByName(at_avg)
            .unionByName(sizes("gtop", genre_top, F.col("genre")))
            .unionByName(sizes("user", user_recs, F.col("uid").cast("string")))
            .unionByName(sizes("movie", catalog, F.col("mid").cast("string"))))


def answer_requests(requests: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(req_id, route, status, n_results)`` per request: ok, miss or bad_request.

    Row-wise with one equi-join against the result sizes, so it runs the same
    on a bounded table and on each micro-batch of a stream.
    """
    keyed = requests.select("req_id", "route", route_key(F.col("route"), F.col("arg")).alias("key"))
    joined = keyed.join(sizes, ["route", "key"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    status = (F.when(F.col("key").isNull(), F.lit("bad_request"))
              .when(n == 0, F.lit("miss")).otherwise(F.lit("ok")))
    return joined.select("req_id", "route", status.alias("status"),
                         F.when(F.col("key").isNull(), F.lit(0).cast("long"))
                         .otherwise(n).alias("n_results"))


# -- single-key lookups ------------------------------------------------------------

def count_for_movie(rating_counts: DataFrame, mid: int) -> DataFrame:
    """The count row(s) of one movie; empty on a miss."""
    return rating_counts.where(F.col("mid") == mid)


def avg_for_movie(average_scores: DataFrame, mid: int) -> DataFrame:
    return average_scores.where(F.col("mid") == mid)


def movies_at_avg(average_scores: DataFrame, avg: float | None = None,
                  n: int | None = AT_AVG_LIMIT) -> DataFrame:
    """Movies whose mean equals ``avg`` exactly (all movies when ``avg`` is None)."""
    hits = average_scores if avg is None else average_scores.where(F.col("avg") == F.lit(float(avg)))
    ordered = hits.orderBy(F.col("mid").asc(), F.col("name").asc_nulls_first())
    return ordered.limit(n) if n is not None else ordered


def top_for_genre(genre_top: DataFrame, genre: str) -> DataFrame:
    """One genre's stored list by exact, case-sensitive label."""
    return genre_top.where(F.col("genres") == genre)


def recs_for_user(user_recs: DataFrame, uid: int, titles: DataFrame | None = None) -> DataFrame:
    """One user's stored list; with ``titles`` (mid, name) each element gets its title."""
    row = user_recs.where(F.col("uid") == uid)
    if titles is None:
        return row
    flat = flatten_ranked(row, "uid", ["mid", "score"]).join(titles, "mid", "left")
    return nest_ranked(flat, "uid", ["name", "mid", "score"])


def movie_by_id(movies: DataFrame, mid: int) -> DataFrame:
    return movies.where(F.col("mid") == mid)
