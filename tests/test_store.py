import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cinerank import schemas
from cinerank.sources.store import TableStore


@pytest.fixture()
def store(spark):
    return TableStore(spark, os.path.join(tempfile.mkdtemp(prefix="cinerank-store-"), "root"))


def test_replace_keeps_old_version_until_commit(spark, store):
    store.write(spark.createDataFrame([(1, "a", "x")], schemas.MOVIES), "movies")
    first = store.current_path("movies")
    store.write(spark.createDataFrame([(2, "b", "y")], schemas.MOVIES), "movies")
    assert store.current_path("movies") != first
    assert [r.mid for r in store.read("movies", schemas.MOVIES).collect()] == [2]


def test_failed_refresh_leaves_every_table_as_it_was(spark, store):
    store.write_all({"movies": spark.createDataFrame([(1, "a", "x")], schemas.MOVIES),
                     "tags": spark.createDataFrame([(1, 1, "t", 0)], schemas.TAGS)})
    before = {n: store.current_path(n) for n in ("movies", "tags")}
    good = spark.createDataFrame([(2, "b", "y")], schemas.MOVIES)
    bad = spark.createDataFrame([(1, 1, "t", 0)], schemas.TAGS) \
        .withColumn("tag", F.raise_error(F.lit("unreadable input")))
    with pytest.raises(Exception):
        store.write_all({"movies": good, "tags": bad})
    assert {n: store.current_path(n) for n in ("movies", "tags")} == before
    # a rerun with good input publishes both
    store.write_all({"movies": good, "tags": spark.createDataFrame([(1, 1, "u", 0)], schemas.TAGS)})
    assert store.read("tags").first().tag == "u" and store.read("movies").first().mid == 2


def test_missing_column_fails_on_read(spark, store):
    store.write(spark.createDataFrame([(1, "a")], "mid int, name string"), "movies")
    with pytest.raises(ValueError):
        store.read("movies", schemas.MOVIES)


def test_scratch_is_removed_and_nothing_else(spark, store):
    store.write(spark.createDataFrame([(1, "a", "x")], schemas.MOVIES), "movies")
    df = store.scratch(spark.range(5), "tmp")
    assert df.count() == 5
    store.drop_scratch()
    assert store.exists("movies")
    assert not any(os.scandir(os.path.join(store.root, "_scratch")))


def test_crash_while_publishing_leaves_every_table_as_it_was(spark, store, monkeypatch):
    store.write_all({"movies": spark.createDataFrame([(1, "a", "x")], schemas.MOVIES),
                     "tags": spark.createDataFrame([(1, 1, "t", 0)], schemas.TAGS)})
    before = {n: store.current_path(n) for n in ("movies", "tags")}
    real_rename = store._rename
    moved = []

    def rename_then_crash(src, dst):
        if moved:
            raise OSError("driver lost while publishing")
        real_rename(src, dst)
        moved.append(dst)

    monkeypatch.setattr(store, "_rename", rename_then_crash)
    with pytest.raises(OSError):
        store.write_all({"movies": spark.createDataFrame([(2, "b", "y")], schemas.MOVIES),
                         "tags": spark.createDataFrame([(2, 2, "u", 0)], schemas.TAGS)})
    assert moved  # one table's new version was already in place
    assert {n: store.current_path(n) for n in ("movies", "tags")} == before
