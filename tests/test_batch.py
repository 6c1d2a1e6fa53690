import pandas as pd
import pytest

from cinerank.plans import batch, sketches
from cinerank.plans.sql import reference_sql
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["statistics_refresh", "incremental_statistics_merge"])
def test_matches_reference_sql(spark, name, sf):
    d = sf_dir(sf)
    assert_same(getattr(batch, name)(spark, d), d, reference_sql(name))


def test_statistics_refresh_is_repeatable(spark):
    d = sf_dir("sf0.001")
    first = sorted(batch.statistics_refresh(spark, d).collect())
    second = sorted(batch.statistics_refresh(spark, d).collect())
    assert first == second


def exact(d, sql):
    cols, rows = duck_rows(d, sql)
    return pd.DataFrame(rows, columns=cols)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_raters_within_bounds(spark, sf):
    d = sf_dir(sf)
    got = sketches.approx_distinct_raters(spark, d).toPandas().set_index("mid")
    want = exact(d, "SELECT mid, count(DISTINCT uid) AS n FROM rating_log GROUP BY mid").set_index("mid")
    assert set(got.index) == set(want.index)
    j = want.join(got)
    big = j[j.n >= 100]
    assert ((big.raters_estimate - big.n).abs() <= 0.05 * big.n).all()
    small = j[j.n < 100]
    assert ((small.raters_estimate - small.n).abs() <= 2).all()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_score_quantiles_within_bounds(spark, sf):
    d = sf_dir(sf)
    got = sketches.approx_score_quantiles(spark, d).toPandas().set_index("mid")
    scores = exact(d, "SELECT mid, score FROM rating_log WHERE score IS NOT NULL")
    for mid, grp in scores.groupby("mid"):
        s = grp.score.to_numpy()
        n = len(s)
        row = got.loc[mid]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            assert v in set(s)
            assert (s < v).sum() <= q * n + 0.01 * n
            assert (s <= v).sum() >= q * n - 0.01 * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_most_rated_within_bounds(spark, sf):
    d = sf_dir(sf)
    got = sketches.approx_most_rated_movies(spark, d).toPandas()
    counts = exact(d, "SELECT mid, count(*) AS c FROM rating_log GROUP BY mid").set_index("mid").c
    total = counts.sum()
    c100 = counts.sort_values(ascending=False).iloc[min(99, len(counts) - 1)]
    assert len(got) <= 100 and got.mid.is_unique
    assert got.iloc[0].mid == counts.idxmax()
    for _, r in got.iterrows():
        assert abs(r.count_estimate - counts[r.mid]) <= 0.001 * total
        assert counts[r.mid] >= c100 - 0.002 * total
    must = set(counts[counts > c100 + 0.002 * total].index)
    assert must <= set(got.mid)


def test_merging_two_logs_in_one_store_keeps_them_apart(spark, tmp_path):
    spark.conf.set("spark.cinerank.store.root", str(tmp_path))
    try:
        for sf in ("sf0.001", "sf0.01"):
            merged = batch.incremental_statistics_merge(spark, sf_dir(sf)).agg({"count": "sum"}).first()[0]
            log = spark.read.parquet(f"{sf_dir(sf)}/rating_log.parquet")
            assert merged == log.where("score is not null").count()
    finally:
        spark.conf.unset("spark.cinerank.store.root")
