"""Text helpers shared by the corpus operators: words, chunks, batches, tables."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.sources.raw import table_path
from cinerank.workspace import fresh_dir

# A space next to further white space: such texts are cut more carefully.
_CROWDED_SPACE = re.compile(r" \s|\s ")
_CLEAN_GAP = re.compile(r"(?<=\S)(?= \S)")


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result once to the shared folder and read it back.

    Later stages then survive lost executors without recomputing it, and it is
    computed once however often it is read.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(batches, rows: int = 500):
    """Record batches cut to a few rows, so that worker memory doesn't follow the batch size."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def utf8(column: pa.Array) -> list[bytes]:
    """A string column's texts as UTF-8 bytes; null becomes empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def ascii_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space (space and U+0009 to U+000D), A-Z lower-cased."""
    return text.lower().split()


def spaced_chunks(text: str) -> list[str]:
    """Cut a text before single spaces between visible characters.

    Joined again the chunks give the text, and no token of a byte-level
    tokenizer spans such a cut, so chunks can be tokenised one by one.
    """
    if _CROWDED_SPACE.search(text):
        return _CLEAN_GAP.split(text)
    first, *rest = text.split(" ")
    chunks = [" " + chunk for chunk in rest]
    if first:
        chunks.insert(0, first)
    if rest and not rest[-1]:  # the text ends with a single space
        chunks.pop()
        if chunks:
            chunks[-1] += " "
        else:
            chunks.append(" ")
    return chunks


class ChunkMemo(dict):
    """Results per chunk, computed on first use and kept in bounded memory.

    Two generations of at most ``limit`` entries: when the young one is full
    it becomes the old one, and entries used again move back.  Long chunks, such
    as a text without spaces, seldom come again and are not kept.
    """

    LONGEST = 48

    def __init__(self, compute, limit: int = 200_000):
        super().__init__()
        self.compute, self.limit, self.old = compute, limit, {}

    def __missing__(self, chunk):
        if len(chunk) > self.LONGEST:
            return self.compute(chunk)
        value = self.old.get(chunk)
        if value is None:
            value = self.compute(chunk)
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        self[chunk] = value
        return value


class Shared:
    """An object broadcast once and unpickled once per worker process.

    Broadcasts alone pickle objects by reference, which needs this package on
    every executor; here the code travels along.
    """

    def __init__(self, spark: SparkSession, made):
        self.held = spark.sparkContext.broadcast([cloudpickle.dumps(made)])

    @property
    def value(self):
        slot = self.held.value
        if isinstance(slot[0], bytes):
            slot[0] = cloudpickle.loads(slot[0])
        return slot[0]


# Bits of a filter on ids: 4 MB, whatever the table's size.
_ID_BITS = 25


def perhaps_in(ids: DataFrame, column: str):
    """A condition on a column that holds for every id of ``ids`` and for few others.

    It keeps most other rows out of a join; the more ids there are, the fewer.
    """
    bit = F.shiftrightunsigned(F.xxhash64(F.col(column).cast("long")), 64 - _ID_BITS)
    found = (ids.select(bit.alias("bit")).groupBy(F.shiftright("bit", 5).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 as int))")).alias("bits")).toArrow())
    words = np.zeros(1 << (_ID_BITS - 5), np.int64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    shared = Shared(ids.sparkSession, words.astype(np.uint32))

    @F.arrow_udf("boolean")
    def known(bits: pa.Array) -> pa.Array:
        bits = bits.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[bits >> 5] >> (bits & 31).astype(np.uint32)) & 1 == 1)

    def condition(of: str | Column) -> Column:
        of = F.col(of) if isinstance(of, str) else of
        return known(F.shiftrightunsigned(F.xxhash64(of.cast("long")), 64 - _ID_BITS))

    return condition


def without_ids(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is not in ``gone``; rows without an id stay.

    Only rows that may be in it are joined, so the other texts aren't shuffled.
    """
    gone = settle(gone.select("doc_id").distinct(), "removed-ids")
    perhaps = perhaps_in(gone, "doc_id")("doc_id")
    return docs.where(~perhaps).unionByName(docs.where(perhaps).join(gone, "doc_id", "left_anti").select(docs.columns))
