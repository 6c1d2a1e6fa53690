"""Readers for the raw input tables.

Each raw table is one Parquet file (or folder) named ``<table>.parquet`` in a
data folder.  Reading goes through ``spark.read.parquet`` so column pruning and
filter pushdown reach the scan; the declared record type is checked, and a
missing column is an error rather than a silent null column.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Select the schema's columns, cast to their types; a missing column fails."""
    present = {f.name for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{what}: missing column(s) {missing}; found {sorted(present)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table by name and conform it to its record type."""
    df = spark.read.parquet(table_path(data_dir, name))
    return conform(df, RAW_TABLES[name], name)


def movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "movie_catalog")


def rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "rating_log")


def premiere_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "premiere_ratings")


def tag_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "tag_log")


def api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "api_requests")


def user_factors(spark: SparkSession, data_dir: str, table: str = "user_factors") -> DataFrame:
    """The stored user side of a factor model as ``(id int, features array<float>)``."""
    df = read_raw(spark, data_dir, table)
    return df.select(F.col("uid").cast("int").alias("id"), "features")


def movie_factors(spark: SparkSession, data_dir: str, table: str = "movie_factors") -> DataFrame:
    """The stored movie side of a factor model as ``(id int, features array<float>)``."""
    df = read_raw(spark, data_dir, table)
    return df.select(F.col("mid").cast("int").alias("id"), "features")
