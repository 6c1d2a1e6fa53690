import pytest

from cinerank.plans import ingest
from tests.conftest import sf_dir

QUERIES = [
    "load_movies", "load_ratings", "load_tags", "validate_rating_records",
    "clean_rating_file", "clean_tag_file", "cluster_ratings_by_key",
    "reload_base_tables", "load_text_files", "repeated_rating_pairs", "unknown_movie_ratings",
    "plain_split_damage",
]


def test_clustered_copies_let_a_key_lookup_skip_files(spark):
    import glob
    import os

    import pyarrow.parquet as pq

    from cinerank.sources.store import TableStore
    from cinerank.workspace import fresh_dir

    store = TableStore(spark, fresh_dir(spark, "cluster-test"))
    ingest.store_base_tables(spark, sf_dir("sf0.01"), store)
    for table, key in (("ratings_by_uid", "uid"), ("ratings_by_mid", "mid")):
        folder = store.current_path(table).removeprefix("file:")
        files = sorted(glob.glob(os.path.join(folder, "*.parquet")))
        assert len(files) > 1
        ranges = []
        for f in files:
            meta = pq.ParquetFile(f).metadata
            col = meta.schema.names.index(key)
            stats = [meta.row_group(i).column(col).statistics for i in range(meta.num_row_groups)]
            ranges.append((min(s.min for s in stats), max(s.max for s in stats)))
        # any single key falls inside few files' min/max ranges
        probe = sorted({lo for lo, _ in ranges} | {hi for _, hi in ranges})
        for k in probe:
            hits = sum(lo <= k <= hi for lo, hi in ranges)
            assert hits <= max(2, len(files) // 2)


def test_reload_twice_into_one_store_gives_the_same_tables(spark):
    import tempfile

    from cinerank.workspace import STORE_ROOT_CONF

    root = tempfile.mkdtemp(prefix="cinerank-fixed-store-")
    spark.conf.set(STORE_ROOT_CONF, root)
    try:
        d = sf_dir("odd")
        first = sorted(ingest.reload_base_tables(spark, d).collect())
        second = sorted(ingest.reload_base_tables(spark, d).collect())
    finally:
        spark.conf.unset(STORE_ROOT_CONF)
    assert first == second


def test_text_files_keep_every_field(spark, tmp_path):
    from cinerank import schemas
    from cinerank.sources.store import TableStore

    # made-up names with everything that text files find hard
    names = ['a "quoted, title"', "back\\slash\\", "line\nbreak", "carriage\r\nreturn", "old\rmac", "",
             None, "Émile Žižek", '"', ",,", "null", "mid"]
    movies = spark.createDataFrame([(i, name, genres) for i, name in enumerate(names)
                                    for genres in (None, "", "Drama|War")], schemas.RAW_MOVIE_CATALOG)
    ratings = spark.createDataFrame([(30001, 1, 0.1 + 0.2, "2013/7/4"), (30001, 1, None, "2013/7/4"),
                                     (30002, 2, 3.5, "2015/2/30")], schemas.RAW_RATING_LOG)
    tags = spark.createDataFrame([(30001, 1, "one,two,,three", "2013/7/4"), (30001, 1, 'say "x\\"', "2013/7/4"),
                                  (30001, 1, "", "2013/7/4"), (30001, 2, "late", None)], schemas.RAW_TAG_LOG)
    ingest.write_text_files(movies, ratings, tags, str(tmp_path / "text"))
    loaded = ingest.load_text_folder(spark, str(tmp_path / "text"), TableStore(spark, str(tmp_path / "store")))
    rows = {source: sorted((tuple(row)[1:] for row in loaded.where(f"source = '{source}'").collect()), key=repr)
            for source in ("movies", "ratings", "tags")}
    assert rows["movies"] == sorted(((None, i, name, genres, None, None, None) for i, name in enumerate(names)
                                     for genres in (None, "", "Drama|War")), key=repr)
    assert [row[:6] for row in rows["ratings"]] == [(30001, 1, None, None, None, 0.1 + 0.2)]
    assert [row[4] for row in rows["tags"]] == ["", "one two  three", 'say "x\\"']


def test_clustering_parses_the_log_once(spark, monkeypatch):
    parsed = []
    scratch = ingest.TableStore.scratch
    monkeypatch.setattr(ingest.TableStore, "scratch", lambda *args: parsed.append(args[2]) or scratch(*args))
    ingest.cluster_ratings_by_key(spark, sf_dir("sf0.001"))
    assert parsed == ["ratings"]


def test_one_large_file_is_read_by_many_tasks(spark, tmp_path):
    """Splits may start inside quotes, inside a record or at its first byte: the rows stay the same."""
    from cinerank import schemas
    from cinerank.sources.csv import read_csv, read_records, write_csv

    # made-up names with line breaks, quotes, and one longer than several splits
    names = ['plain', 'two\nlines', 'a "quoted"\n\n"title",\n', '"', "", None, "\n" * 3, 'x\n"y' * 300, "old\rmac"]
    rows = [(i, names[i % len(names)], "Drama") for i in range(300)]
    for header, size in ((True, "999"), (False, "20000")):
        path = str(tmp_path / f"movies-{header}")
        write_csv(spark.createDataFrame(rows, schemas.RAW_MOVIE_CATALOG).coalesce(1), path, header=header)
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        try:
            back = read_csv(spark, path, schemas.RAW_MOVIE_CATALOG, header=header)
            assert sorted(map(tuple, back.collect())) == rows
            assert read_records(spark, path, header).rdd.getNumPartitions() > 8
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")


def test_old_versions_expire_but_never_the_current_one(spark):
    rows = ingest.expire_table_versions(spark, sf_dir("sf0.001")).orderBy("version").collect()
    loaded = ingest.load_ratings(spark, sf_dir("sf0.001"))
    assert [r.version for r in rows] == list(range(1, len(rows) + 1)) and len(rows) > 3
    assert [r.is_kept for r in rows] == [False] * (len(rows) - 3) + [True] * 3
    assert [r.is_current for r in rows] == [False] * (len(rows) - 1) + [True]
    by_year = {r.year: r.n for r in loaded.selectExpr(
        "year(from_utc_timestamp(timestamp_millis(timestamp), 'America/New_York')) year").groupBy("year")
        .agg({"*": "count"}).toDF("year", "n").collect()}
    assert sorted(by_year) == [r.year for r in rows]
    assert all(r.rows == (by_year[r.year] if r.is_kept else None) for r in rows)
