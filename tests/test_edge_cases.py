"""Small hand-made tables exercising the semantic rules one at a time."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.functions.args import decimal_arg, int_arg
from cinerank.functions.dates import day_to_epoch_ms
from cinerank.functions.text import trim_control
from cinerank.operators import ingest, lookups, stats
from cinerank.operators.als import train_als
from cinerank.operators.base import catalog_rows, scored_ratings
from cinerank.operators.factors import top_k_by_dot


@pytest.fixture(scope="module")
def tables(spark):
    catalog = spark.createDataFrame(
        [(1, "Alpha", "Action|Comedy"), (2, "Zulu", "Action|WAR"), (3, "Mid", "Musical|Sci-Fi"),
         (4, "Unseen", "Drama"), (5, "beta", "Action")],
        "mid bigint, name string, genres string")
    log = spark.createDataFrame(
        [(30000, 1, 5.0, "2001/1/1"), (30001, 1, 4.0, "2001/1/1"), (30000, 2, 1.0, "2001/1/1"),
         (30799, 3, 3.0, "2001/1/1"), (30800, 3, 4.0, "2001/1/1"), (30001, 5, 4.5, "2001/1/1"),
         (30000, 99, 2.0, "2001/1/1")],
        "uid bigint, mid bigint, score double, rated_at string")
    tags = spark.createDataFrame(
        [(30000, 1, "b", "x"), (30001, 1, "a", "x"), (30002, 1, "b", "x"), (30000, 1, "B", "x"),
         (30000, 99, "x", "x")],
        "uid bigint, mid bigint, tag string, tagged_at string")
    return catalog_rows(catalog), scored_ratings(log), tags


def lists(df, key, value):
    out = {}
    for r in df.orderBy(key, "rank").collect():
        out.setdefault(r[key], []).append(r[value])
    return out


def test_counts_and_means_keep_unknown_movies(tables):
    cat, r, _ = tables
    counts = {x.mid: (x.name, x["count"]) for x in stats.rating_counts(r, cat).collect()}
    assert counts == {1: ("Alpha", 2), 2: ("Zulu", 1), 3: ("Mid", 2), 5: ("beta", 1), 99: (None, 1)}
    means = {x.mid: x.avg for x in stats.average_scores(r, cat).collect()}
    assert means == {1: 4.5, 2: 1.0, 3: 3.5, 5: 4.5, 99: 2.0}
    assert sorted(x.mid for x in stats.movies_with_avg(r, cat).collect()) == [1, 2, 3, 5]


def test_genre_top_orders(tables):
    cat, r, _ = tables
    by_name = lists(stats.genre_top_by_name(r, cat), "genre", "mid")
    assert by_name == {"Action": [5, 2, 1], "Comedy": [1], "Music": [3], "War": [2]}
    by_score = lists(stats.genre_top_by_score(r, cat), "genre", "mid")
    assert by_score["Action"] == [1, 5, 2]
    assert set(by_score) == set(by_name)


def test_tag_lists(spark, tables):
    cat, _, tags = tables
    got = {x.mid: x.tags for x in stats.movie_tag_lists(tags).collect()}
    assert got == {1: "B|a|b", 99: "x"}
    joined = {x.mid: x.tags for x in stats.movies_with_tags(cat, tags).collect()}
    assert joined == {1: "B|a|b", 2: None, 3: None, 4: None, 5: None}


def test_empty_tag_text_leads_the_list(spark):
    tags = spark.createDataFrame([(1, 7, " , ", "x"), (1, 7, "z", "x"), (2, 7, "a,b", "x")],
                                 "uid bigint, mid bigint, tag string, tagged_at string")
    assert stats.movie_tag_lists(tags).first().tags == "|a b|z"


def test_movies_at_avg_and_genre_lookup_are_exact(spark, tables):
    cat, r, _ = tables
    req = spark.createDataFrame(
        [(1, "avg_score", "4.5"), (2, "avg_score", "4.49"), (3, "gtop", "War"), (4, "gtop", "war"),
         (5, "avg_score", " 4.5 ")],
        "req_id bigint, route string, arg string")
    at = lookups.lookup_movies_at_avg(req, stats.average_scores(r, cat))
    assert sorted((x.req_id, x.mid) for x in at.collect()) == [(1, 1), (1, 5), (5, 1), (5, 5)]
    top = lookups.lookup_genre_top(req, stats.genre_top_by_name(r, cat))
    assert [(x.req_id, x.mid) for x in top.collect()] == [(3, 2)]


def test_cleaning_keeps_the_bound_and_replaces_every_comma(spark):
    pairs = spark.createDataFrame([(-5, 9), (7, 1), (None, 3), (8, 2), (7, 7)], "uid int, mid int")
    assert sorted(r.uid for r in ingest.filter_id_at_most(pairs, 7).collect()) == [-5, 7, 7]
    text = spark.createDataFrame([(4, 6, ",slow,, but good,")], "uid int, mid int, str string")
    assert ingest.replace_commas_in(text, 2).first().str == " slow   but good "


DATES = [
    ("1996/5/31  12:56:00 AM", 833515200000), ("2009/4/24  6:19:40 PM", 1240545600000),
    ("2013-07-02 18:04:11", 1372737600000), ("2011/09/30", 1317355200000),
    (" 2013/2/12  7:14:24 AM\t", 1360645200000), ("2012/2/29", 1330491600000),
    ("2015/2/30", None), ("2011/2/29", None), ("2014/13/1", None), ("31/12/2009", None),
    ("2009/04-07", None), ("2009/4/7x", None), ("unknown", None), ("", None), (None, None),
    ("2009/4/7\tX", None), (" 2009/4/7 \t", 1239076800000), ("\t2009/4/7  3:00 PM", 1239076800000),
    ("2009/4/7\x01", 1239076800000), ("N/A", None), ("  ", None),
]


def test_day_timestamps(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = [r.ms for r in df.select(day_to_epoch_ms(F.col("t")).alias("ms")).collect()]
    assert got == [ms for _, ms in DATES]


def test_trimming_and_arguments(spark):
    df = spark.createDataFrame([("\t a b \x01",), (" 42",), ("42",), ("-7",), ("99999999999",),
                                ("x12",), ("007",), (" 3.0",), ("4",), ("abc",), ("3.25",)], "s string")
    rows = df.select(trim_control(F.col("s")).alias("t"), int_arg(F.col("s")).alias("i"),
                     decimal_arg(F.col("s")).alias("d")).collect()
    assert rows[0].t == "a b"
    assert [r.i for r in rows[1:7]] == [None, 42, -7, None, None, 7]
    assert [r.d for r in rows[7:]] == [3.0, 4.0, None, 3.25]


def test_blocked_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    users = [(i, rng.normal(size=4).astype(np.float32).tolist()) for i in range(300)]
    items = [(j, rng.normal(size=4).astype(np.float32).tolist()) for j in range(90)]
    items.append((90, items[5][1]))  # an exact tie with movie 5
    u = spark.createDataFrame(users, "id int, features array<float>")
    m = spark.createDataFrame(items, "id int, features array<float>")
    got = top_k_by_dot(u, m, k=7, user_block=64, item_block=16).collect()
    uf = np.array([f for _, f in users], dtype=np.float64)
    mf = np.array([f for _, f in items], dtype=np.float64)
    scores = uf @ mf.T
    want = []
    for i in range(len(users)):
        order = sorted(range(len(items)), key=lambda j: (-scores[i, j], j))
        kept = [j for j in order if scores[i, j] > 0][:7]
        want += [(i, r + 1, j) for r, j in enumerate(kept)]
    assert sorted((x.uid, x["rank"], x.mid) for x in got) == sorted(want)


def test_norm_pruned_scoring_is_exact_across_groups(spark):
    rng = np.random.default_rng(11)
    uf = rng.normal(size=(200, 6)).astype(np.float32)
    mf = (rng.normal(size=(5000, 6)) * rng.uniform(0.1, 3.0, size=(5000, 1))).astype(np.float32)
    mf[4000] = mf[17]  # an exact tie across norm groups
    mids = rng.permutation(5000) + 1000
    u = spark.createDataFrame([(i, f.tolist()) for i, f in enumerate(uf)], "id int, features array<float>")
    m = spark.createDataFrame([(int(j), f.tolist()) for j, f in zip(mids, mf)],
                              "id int, features array<float>")
    got = sorted((x.uid, x["rank"], x.mid, x.score) for x in top_k_by_dot(u, m, k=20).collect())
    scores = np.zeros((200, 5000))
    for j in range(6):
        scores += np.multiply.outer(uf[:, j].astype(np.float64), mf[:, j].astype(np.float64))
    want = []
    for i in range(200):
        order = np.lexsort((mids, -scores[i]))
        kept = [j for j in order if scores[i, j] > 0][:20]
        want += [(i, r + 1, int(mids[j]), scores[i, j]) for r, j in enumerate(kept)]
    assert got == sorted(want)
