"""Exact groups of near-identical documents by word-shingle sets.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold.  Three relations between sets keep the join exact and small:

* **Skipping by position.**  Shingles are ordered by hash and the order is cut
  into half as many position blocks again as two linked sets can differ in
  shingles, so linked sets agree in at least a third of the blocks.  The index
  lists sets by block content.  All lists a set shares nothing with are
  skipped, and so are its most frequent ones, up to that third.
* **Answers from a similar set.**  Members of a list are compared with one
  leader only, the set that shares the most lists with others.  What a member adds to and
  lacks from the leader decides its link with the leader, and two members are
  compared through these small differences instead of their whole sets.
* **Known answers.**  Links with leaders are joined into groups first; a list
  whose members all are in one group needs no more comparisons.  The others
  compare their members' differences in blocks of bounded size.

Sets that are equal are one class from the start, so copies cost one row each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.components import connected_components, local_groups
from cinerank.llm.words import ascii_words, perhaps_in, settle, utf8

# Members of a list on each side of a comparison in one task.
BLOCK = 128

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)

PARTS = pa.list_(pa.struct({"skip": pa.int32(), "keys": pa.list_(pa.int64())}))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a multiply-and-shift finaliser)."""
    x = (x ^ (x >> np.uint64(32))) * _ODD[3]
    x = (x ^ (x >> np.uint64(29))) * _ODD[4]
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles; shorter texts have one."""
    words = ascii_words(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    span = min(size, len(words))
    total = np.full(len(words) - span + 1, span, np.uint64)
    for i in range(span):
        total = mixed(total + hashes[i:len(words) - span + 1 + i])
    return np.unique(total)


class BlockIndex:
    """The index keys of a set: its content in every position block.

    ``percent`` is the threshold; sets of similar size share a block count.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.edges = [1]
        while self.edges[-1] < 1 << 40:
            self.edges.append(max(self.edges[-1] + 1, self.edges[-1] * 3 // 2))

    def most_different(self, size: int) -> int:
        """How many shingles a linked set can differ in from a set not larger than it."""
        return size * (100 - self.percent) // self.percent

    def keys(self, shingles: np.ndarray) -> list[dict]:
        """``{"skip": s, "keys": [...]}`` per block count.

        Linked sets share so many of the keys that they still share one when
        each set leaves out its ``skip`` most frequent keys.
        """
        size = len(shingles)
        if not self.most_different(size):
            return []  # only equal sets can link
        smallest = -(-size * self.percent // 100)
        first = int(np.searchsorted(self.edges, smallest, "right")) - 1
        last = int(np.searchsorted(self.edges, size, "right")) - 1
        out = []
        for level in range(first, last + 1):
            most = self.most_different(self.edges[level + 1] - 1)
            blocks = most + 1 + most // 2
            block = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
            content = np.add.reduceat(mixed(shingles + _ODD[0]), starts)
            keys = mixed(content + (block[starts] + np.uint64(1)) * _ODD[1]) + np.uint64(level)
            out.append({"skip": max(len(starts) - most - 1, 0), "keys": keys.view(np.int64)})
            if len(starts) <= most:
                # So many empty blocks that a linked set might agree in these
                # alone; it then has as many, and both share a rare prefix.
                prefix = mixed(shingles[:size - smallest + 1] ^ _ODD[2]) + np.uint64(level)
                out.append({"skip": 0, "keys": prefix.view(np.int64)})
        return out


def list_column(arrays: list[np.ndarray]) -> pa.Array:
    """Arrays of 64-bit values as one column of signed integers."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))


def sketch(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, set_digest, parts)``; the digest is null for an empty set."""
    index = BlockIndex(percent)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [shingle_set(text, size) for text in utf8(part.column("text"))]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"),
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "set_digest": pa.array([xxhash.xxh3_128_digest(s) if len(s) else None
                                            for s in sets], pa.binary()),
                    "parts": pa.array([index.keys(s) for s in sets], PARTS)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_digest binary, "
             "parts array<struct<skip: int, keys: array<long>>>")


def leaders(keys: DataFrame) -> DataFrame:
    """``(leader, doc)`` for every list of two or more sets, from ``(doc, part, skip, key)`` rows.

    Every set leaves its most frequent lists, such as those of a passage that
    many documents hold; a set alone in most of its lists leaves all others.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy("key"))
    shared = F.sum("n").over(Window.partitionBy("doc"))
    place = F.row_number().over(Window.partitionBy("doc", "part").orderBy(F.desc("n"), "key"))
    kept = (keys.withColumn("n", size).where("n > 1").withColumn("shared", shared)
            .withColumn("place", place).where("place > skip"))
    lists = settle(kept.select("key", "doc", "shared", F.count(F.lit(1)).over(Window.partitionBy("key"))
                               .alias("n")).where("n > 1").drop("n"), "lists")
    best = lists.groupBy("key").agg(F.max_by("doc", F.struct("shared", -F.col("doc"))).alias("leader"))
    return settle(lists.join(best, "key").select("leader", "doc").distinct(), "leaders")


def differences(docs: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """What each member adds to its leader's set and what it lacks.

    ``(leader, doc, n, n_leader, differs)``, from the texts of the documents named
    in ``pairs`` only.
    """
    members = pairs.groupBy("doc").agg(F.collect_set("leader").alias("leaders"))
    named = perhaps_in(pairs, "doc")
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc"), "text").where(named("doc"))
             .join(members, "doc"))

    def sets(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_pydict({
                    "doc": part.column("doc"), "leaders": part.column("leaders"),
                    "shingles": list_column([shingle_set(t, size) for t in utf8(part.column("text"))])})

    full = settle(texts.mapInArrow(sets, "doc long, leaders array<long>, shingles array<long>"), "sets")
    rows = full.select("doc", "shingles", F.explode("leaders").alias("leader"))
    led = (rows.where("leader = doc").select("leader", F.col("shingles").alias("whole"))
           .dropDuplicates(["leader"]))

    def compare(batches):
        for batch in batches:
            differs = [np.setxor1d(own.values.to_numpy(), whole.values.to_numpy(), assume_unique=True)
                       for own, whole in zip(batch.column("shingles"), batch.column("whole"))]
            yield pa.RecordBatch.from_pydict({
                "leader": batch.column("leader"), "doc": batch.column("doc"),
                "n": pa.array([len(x) for x in batch.column("shingles")], pa.int64()),
                "n_leader": pa.array([len(x) for x in batch.column("whole")], pa.int64()),
                "differs": list_column(differs)})

    return settle(rows.where("leader <> doc").join(led, "leader").mapInArrow(
        compare, "leader long, doc long, n long, n_leader long, differs array<long>"), "differences")


def common_entries(a: pa.Array, b: pa.Array) -> np.ndarray:
    """How many values each list of ``a`` has in common with each list of ``b``."""
    values, owners = [x.values.to_numpy() for x in (a, b)], []
    for x in (a, b):
        owners.append(np.repeat(np.arange(len(x)), np.diff(x.offsets.to_numpy())))
    both = np.intersect1d(*values)
    out = np.zeros((len(a), len(b)), np.int64)
    for at in range(0, len(both), 8192):
        some = both[at:at + 8192]
        held = []  # one bit per list and value
        for x, value, owner in zip((a, b), values, owners):
            place = np.minimum(np.searchsorted(some, value), len(some) - 1)
            match = some[place] == value
            bits = np.zeros((len(x), 8192), bool)
            bits[owner[match], place[match]] = True
            held.append(np.packbits(bits, axis=1).view(np.uint64))
        for row, bits in enumerate(held[0]):
            out[row] += np.bitwise_count(bits & held[1]).sum(axis=1, dtype=np.int64)
    return out


def member_links(found: DataFrame, percent: int, block: int = BLOCK) -> DataFrame:
    """``(a, b)`` links that join members of one leader's list, compared through their differences."""
    sizes = found.groupBy("leader").agg(F.expr(f"count(*) div {block} + 1").alias("blocks"))
    placed = found.join(sizes, "leader").withColumn("own", F.pmod(F.xxhash64("doc"), "blocks"))

    def side(across: str, names: str) -> DataFrame:
        return placed.select("leader", "own", F.explode(F.expr(across)), "doc", "n", "differs").toDF(
            "leader", *names, "doc", "n", "differs")

    def compare(some: pa.Table, others: pa.Table) -> pa.Table:
        a = b = np.empty(0, np.int64)
        if some.num_rows and others.num_rows:
            one, two = (t["differs"].combine_chunks() for t in (some, others))
            ids, other_ids = some["doc"].to_numpy(), others["doc"].to_numpy()
            apart = (np.diff(one.offsets)[:, None] + np.diff(two.offsets)[None, :]) - 2 * common_entries(one, two)
            total = some["n"].to_numpy()[:, None] + others["n"].to_numpy()[None, :]
            by_row, by_column = local_groups(apart * (100 + percent) <= (100 - percent) * total)
            met = by_column < len(ids)
            a = np.concatenate((ids[by_row], ids[by_column[met]]))
            b = np.concatenate((ids, other_ids[met]))
        return pa.table({"a": a[a != b], "b": b[a != b]})

    pairs = side("sequence(own, blocks - 1)", "ij").groupBy("leader", "i", "j").cogroup(
        side("sequence(0L, own)", "ji").groupBy("leader", "i", "j"))
    return pairs.applyInArrow(compare, "a long, b long")


def similar_links(docs: DataFrame, keys: DataFrame, size: int, percent: int) -> DataFrame:
    """``(a, b)`` links that connect every group of documents with linked sets."""
    # |A and B| / |A or B| >= t, in terms of the symmetric difference
    linked = F.expr(f"size(differs) * {100 + percent} <= {100 - percent} * (n + n_leader)")
    found = differences(docs, leaders(keys), size)
    direct = found.where(linked).select(F.col("leader").alias("a"), F.col("doc").alias("b"))
    groups = settle(connected_components(direct), "groups")
    open_lists = (found.select("leader", "doc").join(groups, F.col("doc") == F.col("node"), "left")
                  .groupBy("leader").agg(F.min(F.coalesce("component", "doc")).alias("low"),
                                         F.max(F.coalesce("component", "doc")).alias("high"))
                  .where("low < high").select("leader"))
    derived = member_links(found.join(open_lists, "leader", "left_semi"), percent)
    return groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(derived)


def similar_groups(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every document.

    ``component_id`` is the smallest id reachable over links, the document's
    own included.  Words are lower-cased (A-Z) and split at ASCII white space;
    a text of fewer than ``size`` words is one shingle.  Null and empty texts
    have no shingles and link with nothing.  Ids should be unique: rows that
    share an id and their text are copies, and of different texts under one id
    one is compared with other documents.  A null id stays null and links
    nothing; an empty table gives no rows.
    """
    sets = settle(sketch(docs, size, percent), "shingle-sets")
    classes = settle(sets.where("set_digest is not null and doc_id is not null").groupBy("set_digest")
                     .agg(F.min("doc_id").alias("doc"), F.count(F.lit(1)).alias("copies")), "set-classes")
    # Only copies, told by their digests, have to leave all but one of their sets.
    indexed = sets.where("size(parts) > 0 and doc_id is not null").select(
        F.col("doc_id").alias("doc"), "set_digest", "parts")
    copied = classes.where("copies > 1")
    indexed = indexed.withColumn("copied", perhaps_in(copied.select(F.xxhash64("set_digest").alias("mark")), "mark")(
        F.xxhash64("set_digest")))
    keys = (indexed.where("not copied").drop("copied").unionByName(
                indexed.where("copied").drop("copied").join(classes.select("set_digest", "doc"),
                                                            ["set_digest", "doc"], "left_semi"))
            .select("doc", F.posexplode("parts").alias("part", "keys"))
            .select("doc", "part", "keys.skip", F.explode("keys.keys").alias("key")))
    groups = connected_components(similar_links(docs, keys, size, percent))
    known = (classes.join(groups, classes["doc"] == groups["node"], "left")
             .where("copies > 1 or component is not null")
             .select("set_digest", F.coalesce("component", "doc").alias("component")))
    return sets.join(known, "set_digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
