"""Loaders for headerless comma-separated text files (movies, ratings, tags).

Each file has one record per line, fields separated by commas:
``mid,name,genres`` / ``uid,mid,score,date`` / ``uid,mid,tag,date``.  They are
read into the same raw record types as the Parquet tables, so the loading
jobs apply unchanged.  By default the reader is quote-aware, so a quoted title
or tag with commas survives; ``quoted=False`` splits on every comma instead
(fields past the last one are ignored, an empty last field counts as missing).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.schemas import RAW_MOVIE_CATALOG, RAW_RATING_LOG, RAW_TAG_LOG

_CSV = {"header": "false", "escape": '"', "multiLine": "false", "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _split_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    parts = F.split(F.col("value"), ",")
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        raw = F.when(raw != "", raw)
        cols.append((raw.try_cast(field.dataType) if field.dataType != T.StringType() else raw)
                    .alias(field.name))
    return spark.read.text(path).select(*cols)


def read_lines(spark: SparkSession, path: str, schema: T.StructType,
               quoted: bool = True) -> DataFrame:
    """Read a headerless comma-separated file into ``schema``; bad numbers become null."""
    if not quoted:
        return _split_lines(spark, path, schema)
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    df = spark.read.options(**_CSV).schema(text_schema).csv(path)
    return df.select(*[(F.col(f.name).try_cast(f.dataType) if f.dataType != T.StringType()
                        else F.col(f.name)).alias(f.name) for f in schema.fields])


def read_movie_lines(spark: SparkSession, path: str, quoted: bool = True) -> DataFrame:
    return read_lines(spark, path, RAW_MOVIE_CATALOG, quoted)


def read_rating_lines(spark: SparkSession, path: str, quoted: bool = True) -> DataFrame:
    return read_lines(spark, path, RAW_RATING_LOG, quoted)


def read_tag_lines(spark: SparkSession, path: str, quoted: bool = True) -> DataFrame:
    return read_lines(spark, path, RAW_TAG_LOG, quoted)
