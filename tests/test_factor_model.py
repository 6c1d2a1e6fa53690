import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.operators import factors
from cinerank.plans import factor_model
from tests.conftest import sf_dir
from tests.oracle import duck_rows

FACTOR_QUERIES = [
    "predict_from_factors", "user_top_k_from_factors", "user_recs_nested",
    "user_recs_with_titles", "flatten_user_recs", "list_user_recs", "split_ratings",
    "actual_vs_predicted", "holdout_rmse_from_factors", "global_mean_baseline_rmse",
]


def test_approx_recall(spark):
    d = sf_dir("sf0.01")
    exact = factor_model.user_top_k_from_factors(spark, d).toPandas()
    approx = factor_model.approx_user_recs(spark, d).toPandas()
    e = exact.groupby("uid")["mid"].apply(set)
    a = approx.groupby("uid")["mid"].apply(set)
    recalls = [len(a.get(u, set()) & s) / len(s) for u, s in e.items()]
    assert np.mean(recalls) >= 0.9
    assert (approx.groupby("uid").size() <= exact.groupby("uid").size().reindex(
        approx.groupby("uid").size().index)).all()
    assert (approx["score"] > 0).all()


def brute_solve(ratings, fixed, reg):
    """Per-id normal equations, written out directly for checking."""
    out = {}
    for key, rows in ratings.items():
        vs = [(np.asarray(fixed[o], dtype=np.float64), s) for o, s in rows if o in fixed]
        if not vs:
            continue
        a = sum(np.outer(v, v) for v, _ in vs) + reg * len(vs) * np.eye(len(vs[0][0]))
        b = sum(v * s for v, s in vs)
        out[key] = np.linalg.solve(a, b)
    return out


def test_user_factor_solve_matches_brute_force(spark):
    d = sf_dir("odd")
    got = {r["uid"]: np.array(r["features"]) for r in factor_model.user_factor_solve(spark, d).collect()}
    _, rows = duck_rows(d, "SELECT uid, mid, score FROM rating_log WHERE score IS NOT NULL")
    _, mf = duck_rows(d, "SELECT mid, features FROM movie_factors")
    fixed = {m: f for m, f in mf}
    by_user = {}
    for u, m, s in rows:
        by_user.setdefault(u, []).append((m, s))
    want = brute_solve(by_user, fixed, 0.1)
    assert set(got) == set(want)
    for u, x in want.items():
        np.testing.assert_allclose(got[u], x, rtol=1e-7, atol=1e-9)


def test_als_iterations_match_brute_force(spark):
    d = sf_dir("sf0.001")
    got = {(r.kind, r.id): np.array(r.features)
           for r in factor_model.als_iterations_from_given(spark, d).collect()}
    loaded = factor_model.loaded_ratings(spark, d).select("uid", "mid", "score").collect()
    _, mf = duck_rows(d, "SELECT mid, features FROM movie_factors")
    movies = {m: np.asarray(f, dtype=np.float64) for m, f in mf}
    by_user, by_movie = {}, {}
    for u, m, s in loaded:
        by_user.setdefault(u, []).append((m, s))
        by_movie.setdefault(m, []).append((u, s))
    users = {}
    for _ in range(5):
        users.update(brute_solve(by_user, movies, 0.1))
        movies.update(brute_solve(by_movie, users, 0.1))
    want = {("user", k): v for k, v in users.items()}
    want.update({("movie", k): v for k, v in movies.items()})
    assert set(got) == set(want)
    for key, x in want.items():
        np.testing.assert_allclose(got[key], x, rtol=1e-6, atol=1e-9)


def test_nested_lists_have_their_record_types(spark):
    from cinerank import schemas

    d = sf_dir("sf0.001")
    for df, schema in ((factor_model.user_recs_with_titles(spark, d), schemas.USER_RECS_WITH_TITLES),
                       (factor_model.user_recs_nested(spark, d), schemas.USER_RECS)):
        assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == \
            [(f.name, f.dataType.simpleString()) for f in schema.fields]


def brute_top(scores, k=20):
    return sorted(scores, key=lambda pair: (-pair[1], pair[0]))[:k]


def test_similar_movies_match_brute_force(spark):
    """Ties, copies of one vector and zero vectors included."""
    from cinerank.operators import factors
    rng = np.random.default_rng(3)
    vectors = {i: rng.integers(-2, 3, 4).astype(float) for i in range(120)} | {200 + i: np.ones(4) * (i + 1) for i in range(30)}
    vectors[300] = np.zeros(4)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "id int, features array<float>")
    found = {}
    for r in factors.similar_items(table).orderBy("uid", "rank").collect():
        found.setdefault(r.uid, []).append((r["rank"], r.mid, r.score))
    units = {i: v / np.linalg.norm(v) for i, v in vectors.items() if v.any()}
    assert set(found) == set(units)
    for i, rows in found.items():
        want = brute_top([(j, units[i] @ v) for j, v in units.items() if j != i])
        assert [rank for rank, _, _ in rows] == list(range(1, 21))
        assert i not in {mid for _, mid, _ in rows} and len({mid for _, mid, _ in rows}) == 20
        np.testing.assert_allclose([s for _, _, s in rows], [s for _, s in want], atol=1e-12)
        np.testing.assert_allclose([units[i] @ units[mid] for _, mid, _ in rows], [s for _, _, s in rows], atol=1e-12)


def test_new_raters_match_brute_force(spark):
    d = sf_dir("sf0.001")
    _, rated = duck_rows(d, "SELECT uid, mid, score FROM rating_log WHERE score IS NOT NULL")
    fixed = {m: np.asarray(f, np.float64) for m, f in duck_rows(d, "SELECT mid, features FROM movie_factors")[1]}
    known = {u for u, in duck_rows(d, "SELECT uid FROM user_factors")[1]}
    by_user = {}
    for u, m, s in rated:
        if u not in known:
            by_user.setdefault(u, []).append((m, s))
    candidates = {m for _, m, _ in rated} & set(fixed)
    want = {}
    for u, x in brute_solve(by_user, fixed, 0.1).items():
        if best := brute_top([(m, x @ fixed[m]) for m in candidates if x @ fixed[m] > 0]):
            want[u] = [s for _, s in best]
    found = {}
    for r in factor_model.recommend_new_raters(spark, d).orderBy("uid", "rank").collect():
        found.setdefault(r.uid, []).append(r.score)
    assert set(found) == set(want)
    for u, scores in want.items():
        np.testing.assert_allclose(found[u], scores, rtol=1e-7)


def test_stored_movie_lists_come_back_in_order(spark):
    rows = factor_model.similar_movies(spark, sf_dir("sf0.001"))
    assert rows.columns == ["mid", "rank", "similar_mid", "score"]
    assert rows.where("rank = 1").count() == rows.select("mid").distinct().count() > 0


def test_users_grouped_by_direction_miss_no_movie(spark):
    rng = np.random.default_rng(3)
    def table(n, extra):
        rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.vstack([rng.normal(size=(n, 4)), extra]))]
        return spark.createDataFrame(rows, "id int, features array<double>")

    # A zero vector, and movies that are exactly alike.
    users, movies = table(9000, np.zeros((1, 4))), table(3000, np.ones((30, 4)))
    for positive_only in (True, False):
        plain, directed = (
            {tuple(row) for row in factors.top_k_by_dot(users, movies, 5, positive_only, directed_pairs=pairs).collect()}
            for pairs in (1 << 62, 0))
        assert directed == plain and len(plain) == 5 * (9000 if positive_only else 9001)
    meeting = factors.meeting_blocks(users, movies, 5, directed_pairs=0, item_block=50)
    assert not meeting.whole
    cut = {tuple(row) for row in factors.top_k_by_dot(users, movies, 5, item_block=50, directed_pairs=0).collect()}
    assert cut == {row for row in plain if row[3] > 0}


def test_lists_of_many_directions_need_few_movies(spark):
    users = spark.range(60_000).selectExpr("cast(id as int) id", "array(randn(1), randn(2), randn(3)) features")
    movies = spark.range(20_000).selectExpr("cast(id as int) id", "array(randn(4), randn(5), randn(6)) features")
    meeting = factors.meeting_blocks(users, movies, 20, directed_pairs=0)
    assert meeting.whole and meeting.users.count() == 60_000
    blocks = meeting.users.select("ub").distinct().count()
    assert meeting.items.count() < 0.6 * blocks * 20_000


def test_movies_of_one_file_are_compared_in_many_tasks(spark, monkeypatch):
    users, movies = (spark.range(60_000).selectExpr("cast(id as int) id", f"array(randn({n}), randn({n + 1})) features")
                     .coalesce(1) for n in (1, 3))
    settle, files = factors.settle, {}

    def settled(df, what):
        out = settle(df, what)
        # Every task that had rows left a file.
        files[what] = out.select(F.input_file_name()).distinct().count()
        return out

    monkeypatch.setattr(factors, "settle", settled)
    factors.meeting_blocks(users, movies, 20, directed_pairs=0)
    assert files["directions"] > 4 and files["possible"] > 4
