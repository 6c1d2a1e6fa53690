"""SQL over named DataFrames."""

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Expose each DataFrame as a temporary view under its keyword, then run ``sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
