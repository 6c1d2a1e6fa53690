"""A versioned table store on any Hadoop-compatible file system.

A stored table is a folder of versions, ``<root>/<name>/v<millis>-<batch>``.
Every write belongs to a batch, and a version becomes current only when its
batch is committed: Spark's writer finished it (the ``_SUCCESS`` marker) and
the batch's marker ``<root>/_commits/<batch>`` exists.  Readers take the
newest committed version.  Replacing a table therefore never deletes the old
contents first: a failed or stopped write leaves an uncommitted folder that
readers ignore, and a rerun simply commits a newer version.  Several tables
are replaced together by writing them to a staging folder, moving each into
place, and only then writing the one batch marker, so a crash at any point
leaves every table on its previous version.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinerank.sources.raw import conform


# Target rows per file of a range-clustered table (tens of MB of Parquet for
# narrow rows); there is at least one file per core.
ROWS_PER_FILE = 2_000_000


def _new_batch() -> str:
    return uuid.uuid4().hex[:12]


def _new_version(batch: str) -> str:
    return f"v{int(time.time() * 1000):013d}-{batch}"


class TableStore:
    """Named tables under one root folder, in one file format."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 options: Mapping[str, str] | None = None,
                 rows_per_file: int = ROWS_PER_FILE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.options = dict(options or {})
        self._scratch: dict[str, str] = {}
        self._written: set[str] = set()
        self.rows_per_file = rows_per_file

    # -- file system helpers (Hadoop FileSystem through the session) --------

    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return fs.exists(p)

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def _rename(self, src: str, dst: str) -> None:
        fs, s = self._fs_path(src)
        _, d = self._fs_path(dst)
        fs.mkdirs(d.getParent())
        if not fs.rename(s, d):
            raise IOError(f"could not publish {src} as {dst}")

    # -- versions ----------------------------------------------------------

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commit(self, batch: str) -> None:
        fs, p = self._fs_path(f"{self.root}/_commits/{batch}")
        fs.create(p, False).close()

    def _committed(self, version: str, path: str) -> bool:
        batch = version.split("-", 1)[-1]
        return self._exists(f"{path}/_SUCCESS") and self._exists(f"{self.root}/_commits/{batch}")

    def current_path(self, name: str) -> str | None:
        """Folder of the newest committed version of a table, or None."""
        return next(self._newest_first(name), None)

    def _newest_first(self, name: str) -> Iterator[str]:
        base = self.table_dir(name)
        for version in reversed(self._children(base)):
            if version.startswith("v") and self._committed(version, f"{base}/{version}"):
                yield f"{base}/{version}"

    def versions(self, name: str) -> list[str]:
        """Folders of all committed versions of a table, oldest first."""
        return [*self._newest_first(name)][::-1]

    def expire(self, name: str, keep: int) -> list[str]:
        """Delete all but the newest ``keep`` committed versions; returns the deleted folders.

        The current version always stays, and so do unfinished ones and those
        that another store object wrote: only folders made by this one go.
        """
        if keep < 1:
            raise ValueError("the version in use can't expire")
        old = [path for path in self.versions(name)[:-keep] if path in self._written]
        for path in old:
            fs, p = self._fs_path(path)
            fs.delete(p, True)
            self._written.remove(path)
        return old

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    # -- writing -----------------------------------------------------------

    def _write_to(self, df: DataFrame, path: str,
                  cluster_by: Sequence[str] | None) -> None:
        if cluster_by:
            # An explicit file count: adaptive execution would otherwise merge
            # small range partitions into one file, leaving nothing to skip.
            cores = self.spark.sparkContext.defaultParallelism
            files = max(cores, math.ceil(df.count() / self.rows_per_file))
            df = df.repartitionByRange(files, *cluster_by).sortWithinPartitions(*cluster_by)
        df.write.format(self.fmt).options(**self.options).mode("errorifexists").save(path)

    def write(self, df: DataFrame, name: str,
              cluster_by: Sequence[str] | None = None) -> str:
        """Replace a table by a new committed version; returns its folder.

        ``cluster_by`` range-partitions and sorts the rows by those columns so
        each file covers a narrow key range and its min/max statistics let a
        key lookup skip the other files.  Put a second column after a key that
        may be hot, so one key's rows can still spread over several files.
        """
        path, batch = self.begin(df, name, cluster_by)
        self._commit(batch)
        return path

    def begin(self, df: DataFrame, name: str, cluster_by: Sequence[str] | None = None) -> tuple[str, str]:
        """Write a new version that readers ignore until its batch is committed."""
        batch = _new_batch()
        path = f"{self.table_dir(name)}/{_new_version(batch)}"
        self._write_to(df, path, cluster_by)
        self._written.add(path)
        return path, batch

    def write_all(self, tables: Mapping[str, DataFrame | Callable[[dict], DataFrame]],
                  cluster_by: Mapping[str, Sequence[str]] | None = None) -> dict[str, str]:
        """Write several tables, then publish them together.

        Nothing becomes current until every table has been written, so a
        failure in any input leaves all stored tables as they were.  A value
        may be a function of the tables staged before it (a dict of name to
        DataFrame read from staging), so a second layout of the same rows is
        derived from the first written copy instead of recomputed.
        """
        cluster_by = dict(cluster_by or {})
        staging = f"{self.root}/_staging/{uuid.uuid4().hex}"
        staged: dict[str, str] = {}
        for name, df in tables.items():
            if callable(df):
                df = df({n: self.spark.read.format(self.fmt).options(**self.options).load(p)
                         for n, p in staged.items()})
            path = f"{staging}/{name}"
            self._write_to(df, path, cluster_by.get(name))
            staged[name] = path
        batch = _new_batch()
        published = {}
        for name, src in staged.items():
            dst = f"{self.table_dir(name)}/{_new_version(batch)}"
            self._rename(src, dst)
            published[name] = dst
            self._written.add(dst)
        self._commit(batch)
        return published

    # -- intermediate tables of one run ---------------------------------------

    def scratch(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate table once and return it read back.

        Used where several outputs derive from one costly step (parsing a raw
        log), and to cut the lineage of iterative jobs.  The folder lives
        under the store root, so it survives a lost executor.
        """
        path = f"{self.root}/_scratch/{uuid.uuid4().hex}/{name}"
        df.write.parquet(path, mode="errorifexists")
        self._scratch[name] = path
        return self.spark.read.parquet(path)

    def drop_scratch(self, keep: Sequence[str] = ()) -> None:
        """Delete the intermediate tables this store object wrote, except ``keep``.

        Only folders created by ``scratch`` on this object are removed.
        """
        for name in [n for n in self._scratch if n not in keep]:
            fs, p = self._fs_path(self._scratch.pop(name))
            fs.delete(p.getParent(), True)

    # -- reading -----------------------------------------------------------

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read the current version; with a schema, check and cast its columns."""
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        df = self.spark.read.format(self.fmt).options(**self.options).load(path)
        return conform(df, schema, name) if schema is not None else df
