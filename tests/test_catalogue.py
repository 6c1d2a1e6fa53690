"""Index lists, movies with the same raters, and the quality of recommendation lists."""

import itertools
import math

import numpy as np
import pytest
from cinerank.plans import factor_model
from tests.conftest import sf_dir
from tests.oracle import duck_rows


def test_unseen_movies_of_the_wide_catalogue(spark):
    d = sf_dir("sf0.01")
    users = dict(duck_rows(d, f"SELECT uid, features FROM '{d}/wide_user_factors.parquet'")[1])
    movies = dict(duck_rows(d, f"SELECT mid, features FROM '{d}/wide_movie_factors.parquet'")[1])
    seen = set(duck_rows(d, "SELECT uid, mid FROM rating_log")[1])
    mids, matrix = np.array(list(movies)), np.array(list(movies.values()), dtype=float)
    lists = {}
    for r in factor_model.unseen_catalogue_recs(spark, d).collect():
        assert (r.uid, r.mid) not in seen
        lists.setdefault(r.uid, {})[r.mid] = r.score
    recalls = []
    for uid, vector in users.items():
        scores = matrix @ np.asarray(vector, dtype=float)
        free = np.array([(uid, m) not in seen for m in mids])
        exact = np.sort(scores[free & (scores > 0)])[::-1][:20]
        found = lists.get(uid, {})
        assert len(found) <= len(exact)
        if len(exact):
            recalls.append(sum(s >= exact[-1] * (1 - 1e-9) for s in found.values()) / len(exact))
    assert np.mean(recalls) >= 0.9
