"""Vector codes: each part of a vector is replaced by its nearest codebook entry.

Codebooks are fitted by Lloyd's method in exact integers, so the result doesn't
depend on the number of tasks.  Both the vector parts and the entries lie in
trees of bounding boxes, and a round walks the two trees together: an entry
node farther from a node of parts than some other entry can be is dropped.
A node of parts left with one entry is assigned whole through its cached sum;
only in leaves that stay uncertain are single parts compared.

Vectors are put into their trees once, in chunks that are stored and read again
by every round.  A round sends one sum per entry and task; vectors don't move.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.vectors import matrix, vector_width
from cinerank.llm.words import settle

CHUNK = 8192  # vectors per pair of trees
LEAF = 64  # vector parts per leaf
LIMIT = 1 << 28  # larger components count as this, so that squared distances fit 64 bits
EXACT = 1 << 23  # below this, products in doubles are exact

FINITE = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf'))"


class BoxTree:
    """A balanced tree over integer points: nodes of one level are equal ranges of ``order``."""

    def __init__(self, points: np.ndarray, leaf: int, order: np.ndarray | None = None):
        levels = max((len(points) // leaf).bit_length() - 1, 0)
        self.edges = [np.arange(2 ** level + 1) * len(points) // 2 ** level for level in range(levels + 1)]
        if order is None:
            order = np.arange(len(points))
            for edges, halves in zip(self.edges, self.edges[1:]):
                for a, middle, b in zip(edges, halves[1::2], edges[1:]):
                    part = points[order[a:b]]
                    widest = np.ptp(part, axis=0).argmax()
                    order[a:b] = order[a:b][np.argpartition(part[:, widest], middle - a)]
        self.order, self.points = order, points[order]
        starts = self.edges[-1][:-1]
        low, high = np.minimum.reduceat(self.points, starts), np.maximum.reduceat(self.points, starts)
        sums = np.add.reduceat(self.points, starts)
        self.low, self.high, self.sums = [low], [high], [sums]
        for _ in range(levels):
            low, high = np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2])
            sums = sums[::2] + sums[1::2]
            self.low.insert(0, low)
            self.high.insert(0, high)
            self.sums.insert(0, sums)


def entry_tree(codebook: np.ndarray) -> BoxTree:
    """One entry per leaf; a last entry repeated to fill the tree never wins against the first."""
    spare = (1 << (len(codebook) - 1).bit_length()) - len(codebook)
    return BoxTree(np.pad(codebook, ((0, spare), (0, 0)), mode="edge"), 1)


def nearest(parts: BoxTree, entries: BoxTree) -> tuple[list, list]:
    """Walk both trees: ``(level, node, entry)`` of nodes assigned whole, and ``(leaf, entries)`` left open."""
    whole, n_levels, n_entry_levels = [], len(parts.edges), len(entries.edges)
    p, e, level, entry_level = np.zeros(1, np.int64), np.zeros(1, np.int64), 0, 0
    while True:
        a, b = (parts.low[level][p], parts.high[level][p]), (entries.low[entry_level][e], entries.high[entry_level][e])
        gap = np.maximum(np.maximum(a[0] - b[1], b[0] - a[1]), 0)
        reach = np.maximum(a[1] - b[0], b[1] - a[0])
        least, most = (gap * gap).sum(axis=1), (reach * reach).sum(axis=1)
        starts = np.flatnonzero(np.diff(p, prepend=-1))
        sizes = np.diff(starts, append=len(p))
        near = least <= np.repeat(np.minimum.reduceat(most, starts), sizes)
        p, e = p[near], e[near]
        if entry_level == n_entry_levels - 1:
            alone = np.bincount(p, minlength=len(parts.low[level]))[p] == 1
            whole += [(level, int(node), int(entries.order[entry])) for node, entry in zip(p[alone], e[alone])]
            p, e = p[~alone], e[~alone]
            if not len(p) or level == n_levels - 1:
                break
        if level < n_levels - 1 and (entry_level == n_entry_levels - 1 or level < entry_level):
            p, e, level = np.concatenate((p * 2, p * 2 + 1)), np.tile(e, 2), level + 1
        else:
            p, e, entry_level = np.tile(p, 2), np.concatenate((e * 2, e * 2 + 1)), entry_level + 1
        by_node = np.argsort(p, kind="stable")
        p, e = p[by_node], e[by_node]
    starts = np.flatnonzero(np.diff(p, prepend=-1))
    return whole, [(int(p[s]), np.sort(entries.order[x])) for s, x in zip(starts, np.split(e, starts[1:]))]


def assign(parts: BoxTree, codebook: np.ndarray, entries: BoxTree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entry of every part in tree order, and each entry's sum and count."""
    chosen = np.empty(len(parts.points), np.int64)
    sums, counts = np.zeros_like(codebook), np.zeros(len(codebook), np.int64)
    whole, uncertain = nearest(parts, entries)
    for level, node, entry in whole:
        a, b = parts.edges[level][node:node + 2]
        chosen[a:b] = entry
        sums[entry] += parts.sums[level][node]
        counts[entry] += b - a
    if uncertain:
        largest = max(np.abs(parts.points).max(), np.abs(codebook).max())
        kind = np.float64 if largest < EXACT else np.int64
        points, book = parts.points.astype(kind), codebook.astype(kind)
        lengths, open_parts = (book * book).sum(axis=1), []
        for leaf, some in uncertain:
            a, b = parts.edges[-1][leaf:leaf + 2]
            some = some[some < len(codebook)]
            # The part's own length is the same for every entry.
            chosen[a:b] = some[(lengths[some] - 2 * (points[a:b] @ book[some].T)).argmin(axis=1)]
            open_parts.append(np.arange(a, b))
        rows = np.concatenate(open_parts)
        np.add.at(sums, chosen[rows], parts.points[rows])
        counts += np.bincount(chosen[rows], minlength=len(codebook))
    return chosen, sums, counts


def integers(column: pa.Array, width: int, scale: int) -> np.ndarray:
    return np.clip(np.floor(matrix(column, width) * scale), -LIMIT, LIMIT).astype(np.int64)


def plant(vectors: DataFrame, width: int, parts: int, scale: int) -> DataFrame:
    """Chunks of vectors with each part position in the order of its tree."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                cut = np.split(integers(part.column("embedding"), width, scale), parts, axis=1)
                trees = [BoxTree(points, LEAF) for points in cut]
                ends = pa.array([0, part.num_rows], pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "vec_ids": pa.ListArray.from_arrays(ends, part.column("vec_id")),
                    "labels": pa.ListArray.from_arrays(ends, part.column("label")),
                    "orders": pa.array([[t.order.astype(np.int16).tobytes() for t in trees]], pa.list_(pa.binary())),
                    "points": pa.array([[t.points.astype(np.int32).tobytes() for t in trees]],
                                       pa.list_(pa.binary()))})

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(
        run, f"vec_ids array<long>, labels array<{label}>, orders array<binary>, points array<binary>")


def trees_of(chunk: dict, size: int) -> list[BoxTree]:
    """The stored trees of one chunk; their points are in tree order already."""
    out = []
    for points in chunk["points"]:
        points = np.frombuffer(points, np.int32).reshape(-1, size).astype(np.int64)
        out.append(BoxTree(points, LEAF, np.arange(len(points))))
    return out


def refine(chunks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round: the mean of the parts nearest to each entry, rounded down; unused entries stay."""
    parts, entries, size = codebooks.shape

    def run(batches):
        books = [entry_tree(book) for book in codebooks]
        sums, counts = np.zeros_like(codebooks), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for chunk in batch.to_pylist():
                for i, tree in enumerate(trees_of(chunk, size)):
                    _, added, n = assign(tree, codebooks[i], books[i])
                    sums[i] += added
                    counts[i] += n
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(part), "entry": pa.array(entry), "n": pa.array(counts[part, entry]),
            "total": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})

    totals = chunks.select("points").mapInArrow(run, "part long, entry long, n long, total array<long>")
    found = totals.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(size)]).alias("total"))
    out = codebooks.copy()
    for row in found.collect():  # at most one row per entry
        out[row["part"], row["entry"]] = [x // row["n"] for x in row["total"]]
    return out


def encode(chunks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``(vec_id, label, code, error)`` of every vector."""
    size = codebooks.shape[2]

    def run(batches):
        books = [entry_tree(book) for book in codebooks if len(book)]
        for batch in batches:
            for row, chunk in enumerate(batch.to_pylist()):
                n = len(chunk["vec_ids"])
                codes, errors = np.zeros((n, len(codebooks)), np.uint8), np.zeros(n, np.int64)
                for i, tree in enumerate(trees_of(chunk, size)):
                    chosen, _, _ = assign(tree, codebooks[i], books[i])
                    order = np.frombuffer(chunk["orders"][i], np.int16)
                    codes[order, i] = chosen
                    errors[order] += ((tree.points - codebooks[i][chosen]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_ids")[row].values, "label": batch.column("labels")[row].values,
                    "code": pa.array([code.tobytes().hex() for code in codes]), "error": pa.array(errors)})

    label = chunks.schema["labels"].dataType.elementType.simpleString()
    return chunks.mapInArrow(run, f"vec_id long, label {label}, code string, error long")


def first_entries(vectors: DataFrame, width: int, parts: int, entries: int, scale: int) -> np.ndarray:
    """The codebooks to start from: the vectors with the smallest ids."""
    rows = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()
    column = pa.array([row["embedding"] for row in rows], pa.list_(pa.float64()))
    return np.stack(np.split(integers(column, width, scale), parts, axis=1))


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal integers, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(embeddings: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
             scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, label, code, error)`` of all vectors, and the codebooks (part, entry, position).

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``.  A component ``x`` counts
    as the integer below ``scale * x`` (at most 2**28 in size), and vectors are cut
    into ``parts`` equal parts.  ``code`` holds two hex digits per part: the nearest
    entry, the lower one on ties.  ``error`` is the squared distance, summed over parts.

    Vectors that are null or hold null or non-finite components are left out.
    Shorter vectors count as ending in zeros, as do lengths that ``parts`` doesn't
    divide.  Repeated rows are coded each for itself, with fewer vectors than
    ``entries`` the codebooks are that short, and an empty table gives no rows.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte per part, so there can be 1 to 256 entries")
    kept = embeddings.where(FINITE).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    width = -(-vector_width(kept) // parts) * parts
    codebooks = first_entries(kept, width, parts, entries, scale)
    chunks = settle(plant(kept, width, parts, scale), "vector-trees")
    if codebooks.shape[1]:
        for _ in range(rounds):
            codebooks = refine(chunks, codebooks)
    return encode(chunks, codebooks), codebooks


def coded_vectors(embeddings: DataFrame, **settings) -> DataFrame:
    """``(vec_id, code, error, label_error, codebooks_sha256)``; see ``compress``.

    ``label_error`` is the error summed over all vectors of the same label; those
    without a label count as one.
    """
    coded, codebooks = compress(embeddings, **settings)
    coded = settle(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256"))
