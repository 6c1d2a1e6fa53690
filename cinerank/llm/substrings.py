"""Removing passages that already occur in an earlier document.

Repeated passages are found level by level.  A level compares windows of some
number of words, and of each passage-long stretch only the window with the
smallest hash: two equal stretches name the same one, so few windows stand for
all.  Stretches whose window occurs in one document only are dropped; the rest
are compared again at twice the length, until the windows are as long as a
passage or no candidate survives.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.similar import mixed
from cinerank.llm.words import settle, small, utf8

_WORD_AND_GAP = re.compile(rb"[ \t-\r]*[^ \t-\r]+")


def window_hashes(words: list[bytes], length: int) -> np.ndarray:
    """A 64-bit hash of every window of ``length`` words, built by doubling."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    part = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    out, at, span = np.zeros(n, np.uint64), 0, 1
    while True:
        if length & span:
            out = mixed(out * np.uint64(3) + part[at:at + n])
            at += span
        if 2 * span > length:
            return out
        part = mixed(part[:-span] * np.uint64(3) + part[span:])
        span *= 2


def smallest_within(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of each ``reach`` neighbouring values."""
    span = 1
    while 2 * span <= reach:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = reach - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def stretch_marks(words: list[bytes], span: int, length: int) -> np.ndarray:
    """For every stretch of ``length`` words, its smallest window of ``span`` words."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    return smallest_within(window_hashes(words, span), length - span + 1)


def _windows(candidates: DataFrame, span: int, length: int) -> DataFrame:
    """``(doc_id, window)`` of the stretches still alive after the level before.

    ``alive`` holds a document's surviving windows of ``before`` words; null
    means that every stretch is alive.
    """
    def run(batches):
        for batch in small(batches):
            found = []
            for text, alive, before in zip(utf8(batch.column("text")), batch.column("alive"),
                                           batch.column("before").to_pylist()):
                words = text.split()
                marks = stretch_marks(words, span, length)
                if alive.is_valid and len(marks):
                    alive = alive.values.to_numpy().view(np.uint64)
                    marks = marks[np.isin(stretch_marks(words, before, length), alive)]
                found.append(np.unique(marks))
            owner = np.repeat(np.arange(len(found), dtype=np.int32), [len(x) for x in found])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(owner)),
                "window": pa.array(np.concatenate(found).view(np.int64))})

    return candidates.select("doc_id", "text", "alive", "before").mapInArrow(
        run, "doc_id long, window long")


def passage_repeats(docs: DataFrame, length: int = 50, levels: int = 2) -> DataFrame:
    """``(doc_id, version, text, n_removed)`` of the documents that lose words.

    A word goes if a window of ``length`` words covers it whose word sequence
    also starts in a document with a smaller id.  Windows are judged on the
    input, not on what is left.  Words lie between ASCII white space and are
    compared unchanged; what stays keeps its own white space.  ``version`` is
    the 64-bit hash of the input text, which tells rows with equal ids apart.

    Null, empty and short texts and rows without an id lose nothing.  Exact
    copies under one id are one document and give one row.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.xxhash64("text").alias("version")).where(
        "doc_id is not null and text is not null")
    # Of equal texts only the one with the smallest id is searched: the others
    # repeat all of it.
    copies = (rows.groupBy("version", F.length("text").alias("size"))
              .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last"))
    copies = settle(copies, "copies")
    spans = [max(length >> level, 1) for level in reversed(range(levels))]
    candidates = rows.withColumns({"alive": F.lit(None).cast("array<long>"), "before": F.lit(0)})
    over = Window.partitionBy("window")
    for span in spans[:-1]:
        alive = (_windows(candidates, span, length)
                 .withColumns({"first": F.min("doc_id").over(over), "last": F.max("doc_id").over(over)})
                 .where("first < last").groupBy("doc_id").agg(F.collect_set("window").alias("alive")))
        candidates = settle(candidates.drop("alive", "before").join(alive, "doc_id")
                            .withColumn("before", F.lit(span)), "candidates")
    sizes = candidates.withColumn("size", F.length("text")).join(copies, ["version", "size"], "left")
    searched = sizes.where("first is null or first = doc_id")
    repeated = (_windows(searched, length, length)
                .withColumn("first", F.min("doc_id").over(over)).where("first < doc_id")
                .groupBy("doc_id").agg(F.collect_set("window").alias("repeated")))

    def cut(batches):
        for batch in small(batches):
            texts, removed = [], []
            for text, repeated, copy in zip(utf8(batch.column("text")), batch.column("repeated"),
                                            batch.column("copy").to_pylist()):
                words = _WORD_AND_GAP.findall(text)
                if copy:
                    gone = np.full(len(words), len(words) >= length)
                else:
                    windows = window_hashes(text.split(), length).view(np.int64)
                    starts = np.flatnonzero(np.isin(windows, repeated.values.to_numpy()))
                    steps = np.zeros(len(words) + 1, np.int64)
                    steps[starts] += 1
                    steps[starts + length] -= 1
                    gone = np.cumsum(steps[:-1]) > 0
                removed.append(int(gone.sum()))
                texts.append(b"".join(w for w, out in zip(words, gone) if not out).decode())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "version": batch.column("version"),
                "text": pa.array(texts, pa.string()), "n_removed": pa.array(removed, pa.int64())})

    changed = (sizes.withColumn("copy", F.expr("first is not null and first < doc_id"))
               .select("doc_id", "version", "text", "copy").dropDuplicates(["doc_id", "version"])
               .join(repeated, "doc_id", "left").where("copy or repeated is not null"))
    return changed.mapInArrow(
        cut, "doc_id long, version long, text string, n_removed long").where("n_removed > 0")


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """The documents with repeated passages cut out of their texts; every row stays."""
    changed = settle(passage_repeats(docs, length), "repeats").select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("text").alias("_text"))
    joined = docs.join(changed, (docs["doc_id"] == changed["_id"])
                       & (F.xxhash64(docs["text"]) == changed["_version"]), "left")
    return joined.select(*[F.coalesce(changed["_text"], docs["text"]).alias("text") if name == "text"
                           else docs[name] for name in docs.columns])


def removal_digest(docs: DataFrame, length: int = 50) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256)`` of every document.

    The digest is over the kept words joined by one space.  Null counts as empty.
    """
    def digest(frame: DataFrame) -> DataFrame:
        from hashlib import sha256

        def run(batches):
            for batch in small(batches):
                words = [text.split() for text in utf8(batch.column("text"))]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id"), "version": batch.column("version"),
                    "n_removed": batch.column("n_removed"),
                    "n_kept": pa.array(map(len, words), pa.int64()),
                    "sha": pa.array([sha256(b" ".join(w)).hexdigest() for w in words], pa.string())})

        return frame.select("doc_id", "version", "n_removed", "text").mapInArrow(
            run, "doc_id long, version long, n_removed long, n_kept long, sha string")

    whole = digest(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                               F.xxhash64("text").alias("version"),
                               F.lit(0).cast("long").alias("n_removed")))
    changed = digest(passage_repeats(docs, length)).select(
        "doc_id", "version", F.col("n_removed").alias("removed"), F.col("sha").alias("kept"))
    return whole.join(changed, ["doc_id", "version"], "left").select(
        "doc_id", F.col("n_kept").alias("n_words"), F.coalesce("removed", "n_removed").alias("n_removed"),
        F.coalesce("kept", "sha").alias("kept_sha256"))
