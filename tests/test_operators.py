"""Operators used by several jobs: text loaders, views, validation, lookups, listings."""

import os
import tempfile

from cinerank import schemas
from cinerank.operators import lookups, quality
from cinerank.sources.csv import read_csv_inferred, write_csv
from cinerank.sources.text import read_movie_lines, read_rating_lines, read_tag_lines
from cinerank.sources.views import sql_over_views


def write_text(lines):
    d = tempfile.mkdtemp(prefix="cinerank-text-")
    path = os.path.join(d, "part.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_text_loaders_keep_quoted_commas(spark):
    # made-up catalogue lines for the test
    path = write_text(['1,"Harbor, The (1987)",Comedy|Drama', "2,Plain (1990),Action"])
    rows = read_movie_lines(spark, path).orderBy("mid").collect()
    assert [r.name for r in rows] == ["Harbor, The (1987)", "Plain (1990)"]
    plain = read_movie_lines(spark, path, quoted=False).orderBy("mid").collect()
    assert plain[0].name == '"Harbor' and plain[0].genres == ' The (1987)"'


def test_text_loaders_type_ratings_and_tags(spark):
    r = read_rating_lines(spark, write_text(["41007,77,4.5,2003/11/2  8:15:09 PM", "41008,x,4.0,"]))
    got = r.orderBy("uid").collect()
    assert got[0].asDict() == {"uid": 41007, "mid": 77, "score": 4.5, "rated_at": "2003/11/2  8:15:09 PM"}
    assert got[1].mid is None and got[1].rated_at is None
    t = read_tag_lines(spark, write_text(['52,903,"slow start, great end",2011/7/3  9:02:11 AM']))
    assert t.first().tag == "slow start, great end"
    assert r.schema == schemas.RAW_RATING_LOG


def test_sql_over_views(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 4.0), (2, 5.0)], "mid int, score double")
    out = sql_over_views(spark, "SELECT mid, avg(score) AS a FROM (SELECT * FROM r) t GROUP BY mid",
                         r=df)
    assert sorted((x.mid, x.a) for x in out.collect()) == [(1, 3.0), (2, 5.0)]


def test_validate_records(spark):
    df = spark.createDataFrame([(1, "A", 3.5), (None, "B", 1.0), (3, None, 2.0)],
                               "mid int, name string, avg double")
    got = quality.validate_records(df, schemas.AVERAGE_SCORES).orderBy("name").collect()
    assert [r.is_valid for r in got] == [False, True, False]
    recs = spark.createDataFrame([(1,)], "uid int")
    v = quality.validate_records(recs, schemas.USER_RECS).first()
    assert v.recs == [] and v.is_valid


def test_single_key_lookups_hit_and_miss(spark):
    means = spark.createDataFrame([(1, "A", 4.5), (5, "B", 4.5), (2, None, 3.0)],
                                  "mid int, name string, avg double")
    assert lookups.avg_for_movie(means, 2).count() == 1
    assert lookups.avg_for_movie(means, 9).count() == 0
    assert [r.mid for r in lookups.movies_at_avg(means, 4.5).collect()] == [1, 5]
    assert lookups.movies_at_avg(means, 4.49).count() == 0
    assert lookups.movies_at_avg(means, None, n=None).count() == 3
    recs = spark.createDataFrame([(7, [(1, 2.0), (5, 1.0)])], schemas.USER_RECS)
    titled = lookups.recs_for_user(recs, 7, means.select("mid", "name")).first()
    assert [(e.name, e.mid) for e in titled.recs] == [("A", 1), ("B", 5)]
    assert lookups.recs_for_user(recs, 8).count() == 0


def test_csv_round_trip_with_inferred_types(spark):
    # made-up tag rows with commas, quotes, padding and non-ASCII text
    rows = [(30000, 1, "a, b", "2015-03-15 22:59:30"), (30001, 2, ' "q" ', "x"),
            (30002, 3, "Último,", None)]
    df = spark.createDataFrame(rows, "userId int, movieId int, tag string, timestamp string")
    path = os.path.join(tempfile.mkdtemp(prefix="cinerank-csv-"), "out")
    write_csv(df, path)
    back = read_csv_inferred(spark, path)
    assert dict(back.dtypes)["userId"] == "int"
    assert sorted(tuple(r) for r in back.select("userId", "movieId", "tag").collect()) == \
        sorted((u, m, t) for u, m, t, _ in rows)


def test_few_distinct_raters_are_estimated_within_two(spark):
    from cinerank.operators.approx import approx_distinct_raters
    log = spark.range(20_000 * 95).selectExpr("id div 95 as mid", "xxhash64(id) as uid")
    worst = approx_distinct_raters(log).selectExpr("max(abs(raters_estimate - 95))").first()[0]
    assert worst <= 2


def test_long_logs_are_grouped_in_more_tasks_not_larger_ones(spark):
    log = spark.range(4000).selectExpr("id div 2 uid", "id % 2 * (id % 3) mid", "3.5D score", "'2001/1/1' rated_at")
    few, many = (quality.repeated_rating_pairs(log, rows) for rows in (4000, 40))
    assert many.rdd.getNumPartitions() == 101 > few.rdd.getNumPartitions()
    assert sorted(many.collect()) == sorted(few.collect()) != []
