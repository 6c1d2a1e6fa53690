"""Near-identical embedding vectors by cross-polytope hashing.

A vector is rotated at random (sign flips and fast Hadamard transforms, three
times) and hashed to its largest coordinate and that coordinate's sign.  Several
such hashes make one bucket key and several keys one index, so vectors with a
small angle almost surely meet in a bucket.  Each vector also enters the buckets
it missed most narrowly (multiprobe), which saves most of the tables.  The number
of hashes follows the number of vectors, and the number of tables is the smallest
that finds pairs right at the threshold with the asked recall.

Every meeting is verified with the vectors themselves:

* In buckets of a few vectors, pairs are listed, filtered by 64 sign bits, and
  verified.
* Larger buckets that share vectors are joined into one crowd.  Members closer to
  the crowd's mean direction than half the threshold's angle all link with each
  other, so these are only counted.  The others meet all members in blocks of
  bounded size; only counts leave a task, never pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.components import connected_components, local_groups
from cinerank.llm.vectors import directions, vector_width
from cinerank.llm.words import settle

# Buckets of more vectors than this become part of a crowd.
FEW = 16
# Vectors on each side of a block that is compared in one task.
BLOCK = 1024
# Sign bits (of 64) in which linked vectors may differ: ten standard deviations
# above the mean at a cosine of 0.95, whose mean is 6.5.
SPARE_BITS = 24


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row; the width is a power of two."""
    rows, width = x.shape
    step = 1
    while step < width:
        halves = x.reshape(rows, width // (2 * step), 2, step)
        x = np.stack((halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]), 2)
        x = x.reshape(rows, width)
        step *= 2
    return x


class CrossPolytope:
    """Bucket keys of unit vectors: ``tables`` keys of ``hashes`` hashes each, with ``probes`` more."""

    def __init__(self, width: int, hashes: int, tables: int, probes: int = 2, seed: int = 7):
        self.width, self.hashes, self.tables, self.probes = width, hashes, tables, min(probes, hashes)
        self.padded = 1 << max(width - 1, 1).bit_length()
        drawn = np.random.default_rng(seed).integers(0, 2, (tables * hashes, 3, self.padded), np.int8)
        self.signs = drawn * 2 - 1

    def rotate(self, x: np.ndarray, which: int) -> np.ndarray:
        for signs in self.signs[which]:
            x = hadamard(x * signs)
        return x

    def keys(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys (vectors x buckets) and 64 sign bits per vector."""
        x = np.pad(x, ((0, 0), (0, self.padded - self.width)))
        rows = np.arange(len(x))
        base, found, positive = np.uint64(2 * self.padded), [], []
        for table in range(self.tables):
            first, second, gaps = [], [], []
            for i in range(self.hashes):
                turned = self.rotate(x, table * self.hashes + i)
                if len(positive) * self.padded < 64:
                    positive.append(turned > 0)
                size = np.abs(turned)
                best = size.argmax(axis=1)
                top = size[rows, best]
                size[rows, best] = -1
                next_best = size.argmax(axis=1)
                first.append(best * 2 + (turned[rows, best] < 0))
                second.append(next_best * 2 + (turned[rows, next_best] < 0))
                gaps.append(top - size[rows, next_best])
            closest = np.argsort(np.stack(gaps, 1), axis=1, kind="stable")
            for probe in range(self.probes + 1):
                chosen = closest[:, probe - 1] if probe else None
                key = np.full(len(x), table + 1, np.uint64)
                for i in range(self.hashes):
                    value = np.where(chosen == i, second[i], first[i]) if probe else first[i]
                    key = key * base + value.astype(np.uint64)
                found.append(key.view(np.int64))
        bits = np.zeros((len(x), 64), bool)
        signs = np.concatenate(positive, axis=1)[:, :64]
        bits[:, :signs.shape[1]] = signs
        return np.stack(found, 1), np.packbits(bits, axis=1).view(np.int64)[:, 0]


def index_for(rows: int, width: int, cosine: float, recall: float) -> CrossPolytope:
    """The index for a number of vectors: sparse buckets, and the asked recall at the threshold.

    How often two vectors right at the threshold share a bucket of one table is
    measured on drawn pairs.
    """
    padded = 1 << max(width - 1, 1).bit_length()
    hashes = 1
    while (2 * padded) ** hashes < 16 * rows and hashes < 8:
        hashes += 1
    rng = np.random.default_rng(11)
    a, b = (x / np.linalg.norm(x, axis=1)[:, None] for x in rng.normal(size=(2, 2000, max(width, 2))))
    b -= (a * b).sum(axis=1)[:, None] * a
    b /= np.linalg.norm(b, axis=1)[:, None]
    trial = CrossPolytope(max(width, 2), hashes, tables=2)
    one, two = (trial.keys(x)[0].reshape(len(x), 2, -1)
                for x in (a, cosine * a + (1 - cosine * cosine) ** 0.5 * b))
    met = (one[:, :, :, None] == two[:, :, None, :]).any(axis=(2, 3)).mean()
    tables = int(np.ceil(np.log(1 - recall) / np.log(1 - min(max(met, 0.05), 0.999))))
    return CrossPolytope(width, hashes, tables)


def bucket_entries(vectors: DataFrame, index: CrossPolytope) -> DataFrame:
    """``(vec_id, bits, keys)`` of every vector with a direction."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                units, usable = directions(part.column("embedding"), index.width)
                keys, bits = index.keys(units[usable])
                ids = part.column("vec_id").filter(pa.array(usable))
                offsets = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]
                yield pa.RecordBatch.from_pydict({
                    "vec_id": ids, "bits": pa.array(bits),
                    "keys": pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))})

    return vectors.mapInArrow(run, "vec_id long, bits long, keys array<long>")


def crowds(entries: DataFrame) -> DataFrame:
    """``(vec_id, crowd)``: large buckets that share a vector are one crowd."""
    first = entries.groupBy("vec_id").agg(F.min("key").alias("key"))
    shared = (entries.select("vec_id", F.col("key").alias("b")).join(first, "vec_id")
              .select(F.col("key").alias("a"), "b").distinct())
    named = connected_components(shared)
    return first.join(named, F.col("key") == F.col("node"), "left").select(
        "vec_id", F.coalesce("component", "key").alias("crowd"))


def verified(pairs: DataFrame, vectors: DataFrame, width: int, cosine: float) -> DataFrame:
    """The ``(a, b)`` pairs whose vectors reach the cosine."""
    one = vectors.select(F.col("vec_id").alias("a"), F.col("embedding").alias("va"))
    two = vectors.select(F.col("vec_id").alias("b"), F.col("embedding").alias("vb"))

    def check(batches):
        for batch in batches:
            va, vb = (directions(batch.column(name), width)[0] for name in ("va", "vb"))
            yield batch.select(["a", "b"]).filter(pa.array((va * vb).sum(axis=1) >= cosine))

    return pairs.join(one, "a").join(two, "b").mapInArrow(check, "a long, b long").distinct()


def crowd_means(members: DataFrame, width: int) -> DataFrame:
    """``(crowd, mean)``: the summed directions of each crowd, added up inside the tasks first."""
    def add(batches):
        for batch in batches:
            units, _ = directions(batch.column("embedding"), width)
            names, place = np.unique(batch.column("crowd").to_numpy(), return_inverse=True)
            sums = np.zeros((len(names), width))
            np.add.at(sums, place, units)
            yield pa.RecordBatch.from_pydict({"crowd": pa.array(names), "total": pa.array(list(sums))})

    parts = members.mapInArrow(add, "crowd long, total array<double>")
    return (parts.select("crowd", F.posexplode("total")).groupBy("crowd", "pos").agg(F.sum("col").alias("x"))
            .groupBy("crowd").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "x"))),
                                              lambda e: e["x"]).alias("mean")))


def crowd_links(vectors: DataFrame, crowd_of: DataFrame, width: int, cosine: float,
                block: int = BLOCK) -> DataFrame:
    """``(vec_id, n, mate)``: how many members of its crowd a vector links with, and one of its group."""
    members = vectors.join(crowd_of, "vec_id").dropDuplicates(["vec_id"])
    half_angle = np.cos(np.arccos(cosine) / 2) + 1e-12

    def place(batches):
        for batch in batches:
            units, _ = directions(batch.column("embedding"), width)
            means, _ = directions(batch.column("mean"), width)
            core = pa.array((units * means).sum(axis=1) >= half_angle)
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "crowd": batch.column("crowd"),
                                              "core": core, "embedding": batch.column("embedding")})

    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = settle(members.join(crowd_means(members, width), "crowd").mapInArrow(
        place, f"vec_id long, crowd long, core boolean, embedding {kind}"), "crowds")
    cores = placed.where("core").groupBy("crowd").agg(F.min("vec_id").alias("mate"),
                                                      (F.count(F.lit(1)) - 1).alias("n"))
    known = placed.where("core").select("vec_id", "crowd").join(cores, "crowd").select("vec_id", "n", "mate")

    sizes = (placed.groupBy("crowd").agg(F.count_if(~F.col("core")).alias("n_outer"), F.count(F.lit(1)).alias("n_all"))
             .where("n_outer > 0").select("crowd", F.expr(f"n_outer div {block} + 1").alias("outer_blocks"),
                                          F.expr(f"n_all div {block} + 1").alias("all_blocks")))
    open_members = placed.join(sizes, "crowd")

    def blocks(df: DataFrame, own: str, other: str, names: str) -> DataFrame:
        return df.select("crowd", F.pmod(F.xxhash64("vec_id"), own),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)),
                         "vec_id", "core", "embedding").toDF("crowd", *names, "vec_id", "core", "embedding")

    outer = blocks(open_members.where("not core"), "outer_blocks", "all_blocks", "ij")
    everyone = blocks(open_members, "all_blocks", "outer_blocks", "ji")

    def compare(some: pa.Table, others: pa.Table) -> pa.Table:
        out = {"vec_id": np.empty(0, np.int64), "n": np.empty(0, np.int64), "mate": np.empty(0, np.int64)}
        if some.num_rows and others.num_rows:
            a, b = (directions(t["embedding"].combine_chunks(), width)[0] for t in (some, others))
            ids, other_ids = some["vec_id"].to_numpy(), others["vec_id"].to_numpy()
            linked = (a @ b.T >= cosine) & (ids[:, None] != other_ids[None, :])
            core = others["core"].to_numpy()
            by_row, by_column = local_groups(linked)
            n, n_core = linked.sum(axis=1), linked.sum(axis=0)
            keep, keep_core = n > 0, n_core > 0
            # Links between two outer members are counted from both sides already.
            out = {"vec_id": np.concatenate((ids[keep], other_ids[keep_core])),
                   "n": np.concatenate((n[keep], np.where(core, n_core, 0)[keep_core])),
                   "mate": np.concatenate((ids[by_row[keep]], ids[by_column[keep_core]]))}
        return pa.table({name: pa.array(column, pa.int64()) for name, column in out.items()})

    return known.unionByName(outer.groupBy("crowd", "i", "j").cogroup(everyone.groupBy("crowd", "i", "j"))
                             .applyInArrow(compare, "vec_id long, n long, mate long"))


def near_vectors(embeddings: DataFrame, cosine: float = 0.95, recall: float = 0.999,
                 few: int = FEW, block: int = BLOCK) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every row of ``(vec_id, embedding)``.

    Two vectors link when their cosine is at least ``cosine``; pairs right at the
    threshold are found with probability ``recall``, closer ones more often, and no
    pair below it is reported.  ``component_id`` is the smallest id reachable over
    links and ``kept`` marks the rows that have that id.

    Vectors that are null, zero or hold null or non-finite components link with
    nothing; shorter vectors count as ending in zeros.  Ids should be unique: rows
    that share one are one vector.  A null id stays null and links with nothing.
    Other columns are ignored, and an empty table gives no rows.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    named = vectors.where("vec_id is not null")
    width = vector_width(vectors)
    index = index_for(named.count(), width, cosine, recall)
    entries = settle(bucket_entries(named, index), "buckets").select(
        "vec_id", "bits", F.explode(F.array_distinct("keys")).alias("key"))
    sizes = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = settle(entries.join(sizes, "key"), "meetings")

    crowd_of = settle(crowds(met.where(F.col("n") > few).select("vec_id", "key")), "crowd-members")
    listed = (met.where(F.col("n") <= few).groupBy("key")
              .agg(F.array_sort(F.collect_list(F.struct("vec_id", "bits"))).alias("all"))
              .select("all", F.explode("all").alias("a"))
              .select("a", F.explode("all").alias("b")).where("a.vec_id < b.vec_id")
              .where(F.expr(f"bit_count(a.bits ^ b.bits) <= {SPARE_BITS}"))
              .select(F.col("a.vec_id").alias("a"), F.col("b.vec_id").alias("b")).distinct())
    apart = (listed.join(crowd_of.toDF("a", "crowd_a"), "a", "left").join(crowd_of.toDF("b", "crowd_b"), "b", "left")
             .where("crowd_a is null or crowd_b is null or crowd_a <> crowd_b").select("a", "b"))
    pairs = settle(verified(apart, named, width, cosine), "pairs")
    crowded = settle(crowd_links(named, crowd_of, width, cosine, block), "crowd-links")

    counts = (pairs.select(F.explode(F.array("a", "b")).alias("vec_id"), F.lit(1).cast("bigint").alias("n"))
              .unionByName(crowded.select("vec_id", "n")).groupBy("vec_id").agg(F.sum("n").alias("n_links")))
    groups = connected_components(pairs.unionByName(
        crowded.select(F.col("vec_id").alias("a"), F.col("mate").alias("b")))).toDF("vec_id", "component_id")
    return (vectors.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
