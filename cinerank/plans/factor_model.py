"""Jobs over a stored factor model (the ``user_factors`` / ``movie_factors`` tables).

Users are the ids with a factor and a scored rating; candidate movies are the
ids with a factor and a scored rating.  A user's own rated movies are not
excluded from its recommendations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import als, corated, evaluate, factors
from cinerank.operators.indexed import indexed_top_k
from cinerank.operators.ranking import flatten_ranked, nest_ranked
from cinerank.plans.ingest import open_store
from cinerank.plans.inputs import catalog, loaded_ratings, ratings
from cinerank.sources import raw

TOP_K = 20


def scored_model(spark: SparkSession, data_dir: str,
                 only_users: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(ratings, users, movies)``: the factor tables cut to rated ids.

    ``only_users`` (a one-column DataFrame of user ids) limits the users to
    those ids; it changes no user's list, only which users are scored.
    """
    r = ratings(spark, data_dir)
    users = raw.user_factors(spark, data_dir).join(
        factors.distinct_ids(r, "uid").toDF("id"), "id", "left_semi")
    if only_users is not None:
        users = users.join(only_users.toDF("id").distinct(), "id", "left_semi")
    movies = raw.movie_factors(spark, data_dir).join(
        factors.distinct_ids(r, "mid").toDF("id"), "id", "left_semi")
    return r, users, movies


def predict_from_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    r = ratings(spark, data_dir)
    pairs = r.select("uid", "mid").distinct()
    return factors.predict_pairs(pairs, raw.user_factors(spark, data_dir),
                                 raw.movie_factors(spark, data_dir))


def factor_counts(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """Row counts of the stored factor tables: upper bounds for block sizing.

    A bare count of a Parquet table is answered from file footers, so this
    is far cheaper than counting the rated subsets.
    """
    return raw.user_factors(spark, data_dir).count(), raw.movie_factors(spark, data_dir).count()


def user_top_k_from_factors(spark: SparkSession, data_dir: str, k: int = TOP_K,
                            only_users: DataFrame | None = None) -> DataFrame:
    _, users, movies = scored_model(spark, data_dir, only_users)
    sizes = factor_counts(spark, data_dir) if only_users is None else None
    return factors.top_k_by_dot(users, movies, k, sizes=sizes)


def approx_user_recs(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Most of each user's best movies, found through index lists of similar movies."""
    _, users, movies = scored_model(spark, data_dir)
    return indexed_top_k(users, movies, k)


def unseen_catalogue_recs(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Movies that a user has not rated yet, from the model of the far larger catalogue."""
    return indexed_top_k(raw.user_factors(spark, data_dir, "wide_user_factors"),
                         raw.movie_factors(spark, data_dir, "wide_movie_factors"), k,
                         left_out=raw.rating_log(spark, data_dir).select(F.col("uid").cast("int").alias("uid"),
                                                                         F.col("mid").cast("int").alias("mid")))


def user_recs_nested(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    return nest_ranked(user_top_k_from_factors(spark, data_dir, k), "uid", ["mid", "score"])


def flatten_user_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_ranked(user_recs_nested(spark, data_dir), "uid", ["mid", "score"])


def list_user_recs(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` users by id with their lists.

    Users are scored in id order until ``n`` of them have a list; a user
    without any positive score has none.
    """
    n_users, n_movies = factor_counts(spark, data_dir)
    _, users, movies = scored_model(spark, data_dir)
    scored = n
    while True:
        scored *= 2
        first = users.orderBy("id").limit(scored)
        flat = factors.top_k_by_dot(first, movies, TOP_K, sizes=(scored, n_movies))
        lists = nest_ranked(flat, "uid", ["mid", "score"])
        if scored >= n_users or lists.count() >= n:
            return lists.orderBy("uid").limit(n)


def least_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One title per catalogued movie: the least trimmed name in code-point order."""
    return catalog(spark, data_dir).groupBy("mid").agg(F.min("name").alias("name"))


def titled_top_k(spark: SparkSession, data_dir: str, k: int = TOP_K,
                 only_users: DataFrame | None = None) -> DataFrame:
    """Flat ``(uid, rank, mid, name, score)``: recommendations with titles, null if uncatalogued."""
    flat = user_top_k_from_factors(spark, data_dir, k, only_users)
    return flat.join(least_titles(spark, data_dir), "mid", "left") \
        .select("uid", "rank", "mid", "name", "score")


def user_recs_with_titles(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    return nest_ranked(titled_top_k(spark, data_dir, k), "uid", ["name", "mid", "score"])


# -- hold-out evaluation of the stored model --------------------------------

def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.split_ratings(ratings(spark, data_dir))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    _, test = evaluate.train_test(ratings(spark, data_dir))
    return evaluate.actual_vs_predicted(test, raw.user_factors(spark, data_dir),
                                        raw.movie_factors(spark, data_dir))


def holdout_rmse_from_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.rmse(actual_vs_predicted(spark, data_dir))


def global_mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = evaluate.train_test(ratings(spark, data_dir))
    return evaluate.global_mean_rmse(train, test)


def recommendation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out favourites among the first 5, 10 and 20 recommendations, next to the most-rated movies."""
    train, test = evaluate.train_test(ratings(spark, data_dir))
    return evaluate.list_quality(train, test, raw.user_factors(spark, data_dir), raw.movie_factors(spark, data_dir))


# -- least-squares steps from the stored model ---------------------------------

def user_factor_solve(spark: SparkSession, data_dir: str, reg: float = 0.1) -> DataFrame:
    """Each user's regularised least-squares factor given the stored movie factors."""
    return als.solve_side(ratings(spark, data_dir), raw.movie_factors(spark, data_dir),
                          "uid", "mid", reg)


def als_iterations_from_given(spark: SparkSession, data_dir: str, rounds: int = 5,
                              reg: float = 0.1) -> DataFrame:
    """Five ALS rounds over the loaded ratings, starting from the stored movie factors.

    Each half step is written once under the shared folder.
    """
    return als.refine_factors(loaded_ratings(spark, data_dir),
                              raw.movie_factors(spark, data_dir), rounds, reg)


# -- recommendations for movies and new raters -------------------------------------

def similar_movies(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Replace the stored ``movie_recs`` table by each movie's most similar ones; return it flat."""
    store = open_store(spark, "similar-movies")
    lists = nest_ranked(factors.similar_items(raw.movie_factors(spark, data_dir), k), "uid", ["mid", "score"])
    store.write(lists.withColumnRenamed("uid", "mid"), "movie_recs")
    flat = flatten_ranked(store.read("movie_recs").withColumnRenamed("mid", "movie"), "movie", ["mid", "score"])
    return flat.select(F.col("movie").alias("mid"), "rank", F.col("mid").alias("similar_mid"), "score")


def also_rated_movies(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Each movie's neighbours by shared raters; needs no factors, so new movies have some too."""
    return corated.also_rated(ratings(spark, data_dir), k)


def recommend_new_raters(spark: SparkSession, data_dir: str, k: int = TOP_K, reg: float = 0.1) -> DataFrame:
    """Best-scoring movies for raters without a stored factor.

    Their factors are solved from their ratings and the stored movie factors;
    the model is not trained again.
    """
    rated = ratings(spark, data_dir)
    movies = raw.movie_factors(spark, data_dir)
    new = rated.join(raw.user_factors(spark, data_dir).select(F.col("id").alias("uid")), "uid", "left_anti")
    users = als.settle(als.solve_side(new, movies, "uid", "mid", reg), "new-raters").toDF("id", "features")
    candidates = movies.join(factors.distinct_ids(rated, "mid").toDF("id"), "id", "left_semi")
    return factors.top_k_by_dot(users, candidates, k)
