"""Invariants of the trained-model jobs, on small inputs."""

import numpy as np
import pytest


@pytest.fixture(scope="module")
def planted(spark):
    # a made-up rank-3 taste matrix with small noise
    rng = np.random.default_rng(5)
    u, m = rng.uniform(0.2, 1.4, size=(120, 3)), rng.uniform(0.2, 1.4, size=(60, 3))
    cells = [(30000 + i, j, float(u[i] @ m[j] + rng.normal(scale=0.1)))
             for i in range(120) for j in range(60) if rng.random() < 0.4]
    return spark.createDataFrame(cells, "uid int, mid int, score double")


def test_hot_movie_is_solved_in_parts(spark, monkeypatch):
    """A movie with a third of all ratings, cut into parts: same optimum, whatever the partitioning."""
    from cinerank.operators import als
    monkeypatch.setattr(als, "PART_RATINGS", 50)
    monkeypatch.setattr(als, "BLOCK_RATINGS", 100)
    monkeypatch.setattr(als, "SMALL_RATINGS", 0)
    monkeypatch.setattr(als, "FAN_IN", 2)
    rng = np.random.default_rng(2)
    cells = [(u, 356 if rng.random() < 0.34 else int(rng.integers(40)), float(rng.integers(1, 11)) / 2)
             for u in rng.integers(300, size=1200).tolist()]
    ratings = spark.createDataFrame(cells, "uid int, mid int, score double")
    model = als.train_als(ratings, rank=8, max_iter=2)
    users = {r.id: np.array(r.features) for r in model.users.collect()}
    movies = {r.id: np.array(r.features) for r in model.movies.collect()}
    assert set(users) == {u for u, _, _ in cells} and set(movies) == {m for _, m, _ in cells}
    for mid, found in movies.items():
        x = np.array([users[u] for u, m, _ in cells if m == mid])
        y = np.array([s for _, m, s in cells if m == mid])
        best = np.linalg.solve(x.T @ x + 0.1 * len(y) * np.eye(8), x.T @ y)
        np.testing.assert_allclose(found, best, rtol=1e-8, atol=1e-10)
    again = als.train_als(ratings.repartition(13).orderBy("score"), rank=8, max_iter=2)
    for r in again.movies.collect():
        np.testing.assert_allclose(r.features, movies[r.id], rtol=1e-9, atol=1e-12)


def test_one_task_per_setting_trains_the_same_model(planted, monkeypatch):
    """Few ratings train whole in a task; in blocks, the factors and errors are the same."""
    from cinerank.operators import als
    grid = [(3, 0.1), (2, 1.0), (3, 0.01)]
    whole = als.train_grid(planted, grid, max_iter=2)
    monkeypatch.setattr(als, "SMALL_RATINGS", 0)
    monkeypatch.setattr(als, "BLOCK_RATINGS", 200)
    blocks = als.train_grid(planted, grid, max_iter=2)
    for one, other in zip(whole, blocks):
        want = {(r.setting, r.id): r.features for r in one.collect()}
        got = {(r.setting, r.id): r.features for r in other.collect()}
        assert set(got) == set(want) and len(got) == other.count()
        for key, features in want.items():
            np.testing.assert_allclose(got[key], features, rtol=1e-7, atol=1e-9)


def test_half_steps_read_the_lists_where_they_lie(planted):
    """Once stored by block, rating lists are not shuffled again, whatever the number of settings."""
    from cinerank.operators import als
    stored = als.StoredLists(planted, "uid", "mid")
    factors = als.starting_factors(planted, [2, 3], seed=1)
    sent = factors.join(stored.needed, "id").select("setting", "to", "id", "features")
    joined = stored.lists.groupBy("block").cogroup(sent.groupBy("to")).applyInPandas(
        als._solve_block([0.1, 0.1]), als._SOLVED)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    lists = plan[:plan.index("rating_lists_")].splitlines()[-3:]
    assert not any("Exchange" in line for line in lists), plan
    stored.drop()


def test_replaced_factors_leave_the_disk(spark, planted, monkeypatch):
    """More rounds leave no more files, and sending factors in turns changes no model."""
    import glob

    from cinerank.operators import als
    from cinerank.workspace import shared_root
    monkeypatch.setattr(als, "SMALL_RATINGS", 0)
    monkeypatch.setattr(als, "BLOCK_RATINGS", 1000)
    folders = shared_root(spark).removeprefix("file:") + "/als-step-*"

    def left(rounds: int) -> tuple[int, dict]:
        before = len(glob.glob(folders))
        model = als.train_als(planted, rank=3, max_iter=rounds)
        return len(glob.glob(folders)) - before, {r.id: r.features for r in model.movies.collect()}

    once, _ = left(1)
    twice, whole = left(2)
    assert once == twice == 2
    monkeypatch.setattr(als, "TURN_BYTES", 2000)
    monkeypatch.setattr(als, "MOST_TURNS", 2)
    _, in_turns = left(2)
    assert set(in_turns) == set(whole)
    for mid, features in whole.items():
        np.testing.assert_allclose(in_turns[mid], features, rtol=1e-7, atol=1e-9)


def test_old_factors_go_before_new_ones_are_written(planted, monkeypatch):
    from cinerank.operators import als
    from cinerank.workspace import StepTables
    monkeypatch.setattr(als, "SMALL_RATINGS", 0)
    write, held = StepTables.write, []

    def counted(self, df, what):
        held.append(len(self.written()))
        return write(self, df, what)

    monkeypatch.setattr(StepTables, "write", counted)
    model = als.train_als(planted, rank=3, max_iter=2)
    assert len(held) == 5 and max(held) == 1
    assert model.users.count() == 120 and model.movies.count() == 60
