"""Incremental per-movie statistics: merge new ratings into stored totals.

The stored state is ``(mid, count, score_sum, avg)``.  Merging a batch adds
the batch's per-movie totals to the state (an upsert by ``mid`` written as a
full outer join), so the result equals totals over all merged ratings without
rereading history.  A ledger of merged batch ids is published together with
the new state; merging a batch id that is already in the ledger changes
nothing, so a rerun after a failure never counts a batch twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.schemas import MOVIE_STATS
from cinerank.sources.store import TableStore

STATE = "movie_totals"
LEDGER = "merged_batches"


def batch_totals(ratings: DataFrame) -> DataFrame:
    """``(mid, count, score_sum)`` of a batch of scored ratings."""
    return ratings.groupBy("mid").agg(
        F.count(F.lit(1)).alias("count"), F.sum("score").alias("score_sum"))


def merge_totals(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert batch totals into the state by ``mid``; ``avg`` is recomputed."""
    s = state.select("mid", F.col("count").alias("c0"), F.col("score_sum").alias("s0"))
    b = batch.select("mid", F.col("count").alias("c1"), F.col("score_sum").alias("s1"))
    merged = s.join(b, "mid", "full_outer").select(
        F.col("mid").cast("int").alias("mid"),
        (F.coalesce("c0", F.lit(0)) + F.coalesce("c1", F.lit(0))).cast("long").alias("count"),
        (F.coalesce("s0", F.lit(0.0)) + F.coalesce("s1", F.lit(0.0))).alias("score_sum"))
    return merged.withColumn("avg", F.col("score_sum") / F.col("count"))


def merge_batch(store: TableStore, ratings: DataFrame, batch_id: str) -> bool:
    """Merge one batch into the stored state unless its id was merged before.

    Returns whether the batch was merged.  The new state and the extended
    ledger are written as new versions and published together.
    """
    spark = ratings.sparkSession
    if store.exists(LEDGER):
        ledger = store.read(LEDGER)
        if ledger.where(F.col("batch_id") == batch_id).limit(1).count() > 0:
            return False
    else:
        ledger = spark.createDataFrame([], "batch_id string")
    state = store.read(STATE, MOVIE_STATS) if store.exists(STATE) else \
        spark.createDataFrame([], MOVIE_STATS)
    new_state = merge_totals(state, batch_totals(ratings))
    new_ledger = ledger.unionByName(spark.createDataFrame([(batch_id,)], "batch_id string"))
    store.write_all({STATE: new_state, LEDGER: new_ledger})
    return True
