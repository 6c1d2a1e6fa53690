"""Where jobs keep the tables, checkpoints and stream progress they write.

On a cluster the shared folder is the one the session names in
``spark.checkpoint.dir``; it is read from the session and never replaced.
Only a local session without that setting gets a fresh folder of its own,
which keeps tests and single-machine runs self-contained.
"""

import gc
import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_ROOT_CONF = "spark.cinerank.store.root"


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinerank-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def store_root(spark: SparkSession, job: str) -> str:
    """The table store a job writes to: the configured one, else a fresh folder."""
    configured = spark.conf.get(STORE_ROOT_CONF, None)
    return configured.rstrip("/") if configured else fresh_dir(spark, f"store-{job}")


def source_root(spark: SparkSession, job: str, source: str) -> str:
    """A job's store for one source, so that progress over one log never meets another's."""
    return f"{store_root(spark, job)}/source-{hashlib.sha1(source.encode()).hexdigest()[:12]}"


class StepTables:
    """Tables that a job with many steps writes under the shared root and drops once they are replaced.

    Only folders that this object wrote itself are ever removed.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._written: list[str] = []

    def write(self, df: DataFrame, what: str) -> DataFrame:
        path = fresh_dir(self.spark, what)
        df.write.parquet(path)
        self._written.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def written(self) -> list[str]:
        return list(self._written)

    def drop(self, paths: list[str]) -> None:
        for path in [p for p in self._written if p in paths]:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            self._written.remove(path)

    def free_shuffles(self) -> None:
        """Let Spark delete the shuffle files of finished steps; it does so once their plans are collected."""
        gc.collect()
        self.spark._jvm.System.gc()
