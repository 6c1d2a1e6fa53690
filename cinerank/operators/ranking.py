"""Per-group top-k, nesting of ranked rows into lists, and unnesting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    k: int) -> DataFrame:
    """Rows ranked 1..k within each group by ``order``, with an int ``rank`` column.

    ``row_number() <= k`` lets Catalyst insert a partial window group limit
    before the shuffle, so each map task forwards at most ``k`` rows per group
    and a hot group never reaches one task whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .withColumn("rank", F.col("rank").cast("int"))


def nest_ranked(ranked: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Fold ``(key, rank, fields...)`` rows into one ordered ``recs`` array per key.

    Lists are at most ``k`` long because the rows were cut to the top ``k``
    first; the sort is on ``rank`` inside the struct, then ``rank`` is dropped.
    """
    packed = F.struct(F.col("rank").alias("rank"), *[F.col(f) for f in fields])
    ordered = F.array_sort(F.collect_list(packed))
    recs = F.transform(ordered, lambda e: F.struct(*[e[f].alias(f) for f in fields]))
    return ranked.groupBy(key).agg(recs.alias("recs"))


def flatten_ranked(nested: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """One row per list element with its 1-based position as ``rank``."""
    exploded = nested.select(key, F.posexplode("recs").alias("pos", "rec"))
    return exploded.select(
        key, (F.col("pos") + 1).cast("int").alias("rank"),
        *[F.col("rec")[f].alias(f) for f in fields])


def list_results(df: DataFrame, keys: Sequence[str], n: int = 100) -> DataFrame:
    """At most ``n`` rows of a result table in key order (nulls first)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)
