"""Scoring with factor models: predictions and per-user top-k recommendations.

A factor model is two tables ``(id int, features array<float|double>)``, one
for users and one for movies; a user-movie score is the dot product of their
vectors.  Scoring every user against every movie is the costly step, so it is
done block-wise: users and movies are hashed into blocks sized from their
counts, each (user block, movie block) pair meets in one task through a
cogroup keyed by the two block numbers, and the task multiplies the two dense
blocks with numpy and keeps only the ``k`` best movies per user.  No task holds
more than one block of each side, no pair is ever emitted as a row, and the
final merge per user sees at most ``k`` rows per movie block.

When there are many pairs of a model with few factors, users whose vectors point
the same way share a block, and only those movies are sent to it that may be
among the best of any of its users.  How far a user's vector lies from the
middle direction of its block bounds each movie's score from both sides, so no
movie of a list is missed, while both the shuffled rows and the scored pairs of
a user hardly grow with the catalogue.

Inside a block, the same bounds are used once more for small groups of users,
which skips most of a large catalogue without changing the result.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.vectors import dot
from cinerank.operators.als import settle
from cinerank.operators.ranking import top_k_per_group

# The functions below run inside Python workers; ship them with the task so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows per block on each side of the blocked product.  A task holds one block
# of each side (16K x 32K ids: a few MB of factors even at rank 150); scores
# are computed a slice of users at a time so the dense score matrix stays near
# ``_SCORE_CELLS`` doubles.  Each user is shuffled once per movie block and each
# movie once per user block, so larger blocks mean less replication.
USER_BLOCK = 16384
ITEM_BLOCK = 32768
_SCORE_CELLS = 1 << 22
# Users of a block handled together, on average, and movies that give them a first bound.
_ALIKE_USERS = 128
_FIRST_MOVIES = 256
# From so many user-movie pairs on, users are grouped by direction, unless vectors
# are so long that directions spread too far to tell movies apart.
DIRECTED_PAIRS = 1 << 32
_DIRECTED_RANK = 16
# Users per direction, and the most directions.
_DIRECTION_USERS = 4096
_DIRECTIONS = 4096
# Short vectors leave room for so many times more movies in a block, which spares merging lists.
_DIRECTED_MOVIES = 8
# Users times directions, or movies times directions, that a task handles at a time: few enough for its cache.
_BOUND_CELLS = 1 << 18
# Users, and movies, that one task compares with all directions, unless there are cores to spare.
_TASK_USERS = 1 << 18
_TASK_MOVIES = 1 << 15

TOP_K_SCHEMA = "uid int, rank int, mid int, score double"


def vector_size(factors: DataFrame) -> int | None:
    """The common length of a factor table's vectors (one small aggregate), or None.

    None when the lengths differ or the table is empty; callers then use the
    general array expression.
    """
    row = factors.agg(F.min(F.size("features")).alias("lo"),
                      F.max(F.size("features")).alias("hi")).first()
    return int(row["lo"]) if row["lo"] is not None and row["lo"] == row["hi"] else None


def predict_pairs(pairs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """``pairs`` (with ``uid``, ``mid``) plus ``prediction``; pairs lacking a factor drop.

    The dot product is summed left to right in double precision from the
    stored values, written out per element so it is compiled with the rest of
    the stage.  Both joins are equi-joins on one id; the movie side is one row
    per movie, which Spark broadcasts when its size estimate allows.
    """
    u = users.select(F.col("id").alias("uid"), F.col("features").alias("uf"))
    i = items.select(F.col("id").alias("mid"), F.col("features").alias("mf"))
    joined = pairs.join(u, "uid").join(i, "mid")
    size = vector_size(items)
    return joined.select(*pairs.columns,
                         dot(F.col("uf"), F.col("mf"), size).alias("prediction"))


def _block_count(n: int, block: int) -> int:
    return max(1, math.ceil(n / block))


def _scores(u: np.ndarray, m: np.ndarray, exact_order: bool) -> np.ndarray:
    """User x movie dot products in double precision.

    ``exact_order`` sums the products dimension by dimension, left to right,
    which rounds exactly like a sequential sum over each pair; otherwise a
    BLAS matrix product is used (same value up to summation order).
    """
    if not exact_order:
        return u @ m.T
    acc = np.zeros((u.shape[0], m.shape[0]))
    for j in range(u.shape[1]):
        acc += np.multiply.outer(u[:, j], m[:, j])
    return acc


def _top_rows(scores: np.ndarray, k: int) -> np.ndarray:
    """Per row, the column indices of the ``k`` best scores, best first.

    Columns are in ascending movie id, so ties break by the smaller index.
    ``argpartition`` picks each row's k best in linear time and only those k
    are sorted; rows where the k-th score is tied with columns left out are
    redone exactly from every column at least that good.
    """
    n = scores.shape[1]
    if n <= k:
        return np.argsort(-scores, axis=1, kind="stable")
    part = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    vals = np.take_along_axis(scores, part, axis=1)
    order = np.lexsort((part, -vals), axis=1)
    out = np.take_along_axis(part, order, axis=1)
    kth = vals.min(axis=1)
    tied = np.flatnonzero((scores >= kth[:, None]).sum(axis=1) > k)
    for r in tied:
        cand = np.flatnonzero(scores[r] >= kth[r])
        out[r] = cand[np.lexsort((cand, -scores[r, cand]))[:k]]
    return out


def _merge_top(best_s, best_m, new_s, new_m, k):
    """Per row, the ``k`` best of two candidate lists, by score then smaller movie id."""
    s = np.concatenate([best_s, new_s], axis=1)
    m = np.concatenate([best_m, new_m], axis=1)
    order = np.lexsort((m, -s), axis=1)[:, :k]
    return np.take_along_axis(s, order, axis=1), np.take_along_axis(m, order, axis=1)


def _alike(users: np.ndarray, reach: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
    """Row numbers of users whose vectors point the same way, with their direction if they have one."""
    usable = np.flatnonzero(np.isfinite(reach) & (reach > 0))
    odd = np.setdiff1d(np.arange(len(users)), usable)
    if len(odd):
        yield odd, None
    if len(usable):
        units = users[usable] / reach[usable, None]
        centres = units[::_ALIKE_USERS]
        near = np.concatenate([(units[at:at + 4096] @ centres.T).argmax(axis=1) for at in range(0, len(units), 4096)])
        order = np.argsort(near, kind="stable")
        for rows in np.split(usable[order], np.flatnonzero(np.diff(near[order])) + 1):
            yield rows, centres[near[np.searchsorted(usable, rows[0])]]


def _best_pairs(users: np.ndarray, items: np.ndarray, mids: np.ndarray, k: int, positive_only: bool,
                exact_order: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(user row, rank, movie id, score)`` of each user's ``k`` best movies, some users at a time.

    Users that point the same way are handled together.  Their ``k``-th best score
    among the movies furthest in that direction bounds what other movies must
    reach, and only movies that may reach it for one of them are scored.  Bounds are
    widened beyond any rounding, which keeps the result exact.
    """
    reach, length = np.linalg.norm(users, axis=1), np.linalg.norm(items, axis=1)
    count = min(len(items), max(_FIRST_MOVIES, 4 * k))
    for alike, centre in _alike(users, reach):
        chosen, least = np.arange(len(items)), np.full(len(alike), 0.0 if positive_only else -np.inf)
        if centre is not None and len(items) > count:
            along = items @ centre
            along[~np.isfinite(length)] = -np.inf
            first = np.argpartition(-along, count - 1)[:count]
            first = first[np.isfinite(length[first])]
            if len(first) >= k:
                scores = users[alike] @ items[first].T
                least = np.maximum(least, np.partition(scores, len(first) - k, axis=1)[:, len(first) - k])
                cosine = np.array([max(-1.0, (users[alike] @ centre / reach[alike]).min() - 1e-12)])
                highest = _score_bounds(items, centre[None], cosine, upper=True)[:, 0]
                # Written so that movies without a finite bound pass, here and below.
                chosen = np.flatnonzero(~(highest < (least / reach[alike]).min()))
        step = max(1, _SCORE_CELLS // max(1, len(chosen)))
        for start in range(0, len(alike), step):
            rows = alike[start:start + step]
            scores = users[rows] @ items[chosen].T
            margin = 1e-12 * reach[rows] * length[chosen].max(initial=0)
            row, column = np.nonzero(~(scores < (least[start:start + step] - margin)[:, None]))
            score, row, column = scores[row, column], rows[row], chosen[column]
            if exact_order:
                score = np.zeros(len(row))
                for j in range(users.shape[1]):
                    score += users[row, j] * items[column, j]
            keep = score > 0 if positive_only else np.isfinite(score)
            row, mid, score = row[keep], mids[column[keep]], score[keep]
            best = np.lexsort((mid, -score, row))
            row, mid, score = row[best], mid[best], score[best]
            rank = np.arange(len(row)) - np.searchsorted(row, row) + 1
            keep = rank <= k
            yield row[keep], rank[keep], mid[keep], score[keep]


def _matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix in double precision."""
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    sizes = np.diff(features.offsets.to_numpy())
    if features.null_count or (sizes != sizes[:1]).any():
        raise ValueError("feature vectors differ in length")
    values = features.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(features), sizes[0] if len(sizes) else 0)


def _block_scorer(k: int, positive_only: bool, exact_order: bool):
    def score_block(_key, users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if users.empty or items.empty:
            return pd.DataFrame({"uid": [], "rank": [], "mid": [], "score": []})
        m64 = np.vstack(items["features"].to_numpy()).astype(np.float64)
        mids = items["id"].to_numpy(dtype=np.int64)
        u64 = np.vstack(users["features"].to_numpy()).astype(np.float64)
        uids = users["id"].to_numpy(dtype=np.int64)
        found = list(_best_pairs(u64, m64, mids, k, positive_only, exact_order))
        if not found:
            return pd.DataFrame({"uid": [], "rank": [], "mid": [], "score": []})
        row, rank, mid, score = (np.concatenate(c) for c in zip(*found))
        return pd.DataFrame({"uid": uids[row].astype(np.int32), "rank": rank.astype(np.int32),
                             "mid": mid.astype(np.int32), "score": score})

    return score_block


class Blocks(NamedTuple):
    """Users and movies with the numbers ``ub`` and ``ib`` of the blocks in which they meet."""

    users: DataFrame
    items: DataFrame
    # Whether every user meets all its movies in one block.
    whole: bool


def cut_groups(users: DataFrame, items: DataFrame, group: str, sizes: list[tuple[int, int, int]],
               user_block: int, item_block: int) -> Blocks:
    """Blocks in which users meet the movies of their group; large groups are cut on either side.

    ``sizes`` holds ``(group, users, movies)``; rows of other groups are dropped.
    """
    rows, first = [], 0
    for number, n_users, n_items in sizes:
        parts = _block_count(n_users, user_block)
        rows.append((number, first, parts, _block_count(n_items, item_block)))
        first += parts
    cuts = F.broadcast(users.sparkSession.createDataFrame(rows, f"{group} int, first int, nu int, ni int"))
    u = users.join(cuts, group).withColumn(
        "ub", (F.col("first") + F.pmod(F.xxhash64("id"), F.col("nu"))).cast("int")).withColumn(
        "ib", F.explode(F.sequence(F.lit(0), F.col("ni") - 1)))
    i = items.join(cuts, group).withColumn(
        "ib", F.pmod(F.xxhash64("id"), F.col("ni")).cast("int")).withColumn(
        "ub", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("nu") - 1)))
    extra = [group, "first", "nu", "ni"]
    return Blocks(u.drop(*extra), i.drop(*extra), all(row[3] == 1 for row in rows))


def _directions(users: DataFrame, n_users: int) -> np.ndarray:
    """Unit vectors of evenly drawn users, about one for every ``_DIRECTION_USERS``."""
    wanted = min(_DIRECTIONS, _block_count(n_users, _DIRECTION_USERS))
    drawn = users.where(F.pmod(F.xxhash64("id"), F.lit(max(1, n_users // wanted))) == 0).limit(2 * wanted)
    vectors = np.array([row.features for row in drawn.select("features").collect()], dtype=np.float64)
    length = np.linalg.norm(vectors, axis=1) if len(vectors) else np.empty(0)
    usable = np.isfinite(length) & (length > 0)
    return vectors[usable] / length[usable, None]


def _with_direction(centres: np.ndarray, positive_only: bool):
    """Adds each user's nearest direction and the cosine to it; vectors without a direction get -1.

    A zero vector has no positive score, so with ``positive_only`` it is left out.
    Single precision tells which direction is nearest; the cosine to it is exact.
    """
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step, rough = max(1, _BOUND_CELLS // len(centres)), centres.T.astype(np.float32)
        for users in batches:
            if not users.num_rows:
                continue
            vectors = _matrix(users["features"])
            length = np.linalg.norm(vectors, axis=1)
            if positive_only:
                users, vectors, length = users.filter(pa.array(length != 0)), vectors[length != 0], length[length != 0]
            usable = np.isfinite(length) & (length > 0)
            units = np.where(usable[:, None], vectors, 0) / np.where(usable, length, 1)[:, None]
            near = np.empty(len(units), dtype=np.int32)
            for at in range(0, len(units), step):
                near[at:at + step] = (units[at:at + step].astype(np.float32) @ rough).argmax(axis=1)
            cosine = np.where(usable, (units * centres[near]).sum(axis=1), -1.0)
            near[~usable] = -1
            yield pa.RecordBatch.from_arrays([*users.columns, pa.array(near), pa.array(cosine)],
                                             [*users.schema.names, "direction", "cosine"])

    return assign


def _score_bounds(vectors: np.ndarray, centres: np.ndarray, cosine: np.ndarray, upper: bool) -> np.ndarray:
    """Movies x directions: bounds of the score for unit vectors at most an angle away from a direction.

    ``cosine`` holds the cosine of that angle.  Bounds are widened beyond any rounding.
    """
    length = np.linalg.norm(vectors, axis=1)[:, None]
    along = vectors @ centres.T
    across = np.sqrt(np.maximum(length ** 2 - along ** 2, 0)) * np.sqrt(np.maximum(1 - cosine ** 2, 0))
    if upper:
        return np.where(along >= length * cosine, length, along * cosine + across) + 1e-7 * length
    return np.where(along <= -length * cosine, -length, along * cosine - across) - 1e-7 * length


def _least_best(centres: np.ndarray, cosine: np.ndarray, k: int):
    """Per direction, the ``k`` highest lower bounds among the movies of a partition."""
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(centres), k), -np.inf)
        step = max(k, _BOUND_CELLS // len(centres))
        for items in batches:
            vectors = _matrix(items["features"])
            length = np.linalg.norm(vectors, axis=1)
            longest = np.argsort(-length, kind="stable")
            longest = longest[np.isfinite(length[longest])]
            for at in range(0, len(longest), step):
                # No bound exceeds the movie's length, so from here on none is among the highest.
                if length[longest[at]] < best.min():
                    break
                lower = _score_bounds(vectors[longest[at:at + step]], centres, cosine, upper=False).T
                best = np.partition(np.concatenate([best, lower], axis=1), -k, axis=1)[:, -k:]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centres), dtype=np.int32)), pa.array(list(best))],
                                         ["direction", "best"])

    return bound


def _possible(centres: np.ndarray, cosine: np.ndarray, least: np.ndarray):
    """Adds to each movie the directions whose users may have it among their best."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, _BOUND_CELLS // len(centres))
        for items in batches:
            vectors = _matrix(items["features"])
            # Written so that movies without a finite bound are kept, here and below.
            long = np.flatnonzero(~(np.linalg.norm(vectors, axis=1) * (1 + 1e-6) < least.min()))
            movies, directions = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for at in range(0, len(long), step):
                upper = _score_bounds(vectors[long[at:at + step]], centres, cosine, upper=True)
                movie, direction = np.nonzero(~(upper < least))
                movies.append(long[at + movie])
                directions.append(direction)
            ends = np.searchsorted(np.concatenate(movies), np.arange(items.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                             pa.array(np.concatenate(directions).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*items.columns, lists], [*items.schema.names, "directions"])

    return choose


def _directed_blocks(users: DataFrame, items: DataFrame, k: int, positive_only: bool, n_users: int,
                     n_items: int, user_block: int, item_block: int) -> Blocks | None:
    """Blocks of users of one direction with the movies that may be among their ``k`` best.

    The steps that compare with every direction take long for few bytes, so rows are
    dealt out by number; files or joined partitions would leave most to a few tasks.
    """
    cores = users.sparkSession.sparkContext.defaultParallelism
    users = settle(users.repartition(max(cores, _block_count(n_users, _TASK_USERS)), "id"), "users")
    centres = _directions(users, n_users)
    if not len(centres) or centres.shape[1] > _DIRECTED_RANK:
        return None

    def fields(df: DataFrame) -> str:
        return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)

    items = settle(items, "movies").repartition(max(cores, _block_count(n_items, _TASK_MOVIES)), "id")
    users = settle(users.mapInArrow(_with_direction(centres, positive_only),
                                    f"{fields(users)}, direction int, cosine double"), "directions")
    groups = {row.direction: row for row in users.groupBy("direction").agg(
        F.count(F.lit(1)).alias("n"), F.min("cosine").alias("cosine")).collect()}
    cosine = np.array([max(-1.0, groups[d].cosine - 1e-12) if d in groups else 1.0 for d in range(len(centres))])
    bounds = items.mapInArrow(_least_best(centres, cosine, k), "direction int, best array<double>")
    best = bounds.groupBy("direction").agg(F.sort_array(F.flatten(F.collect_list("best")), asc=False).alias("best"))
    # No movie goes to a direction without users.
    least = np.array([0.0 if positive_only else -np.inf] * len(centres))
    for direction, bound in best.select("direction", F.get("best", F.lit(k - 1))).collect():
        least[direction] = max(least[direction], -np.inf if bound is None else bound)
    least[[d not in groups for d in range(len(centres))]] = np.inf
    items = settle(items.mapInArrow(_possible(centres, cosine, least), f"{fields(items)}, directions array<int>"),
                   "possible")
    if -1 in groups:
        items = items.withColumn("directions", F.concat("directions", F.array(F.lit(-1))))
    items = items.withColumn("direction", F.explode("directions")).drop("directions")

    moved = {direction: n for direction, n in items.groupBy("direction").count().collect() if direction in groups}
    return cut_groups(users.drop("cosine"), items, "direction",
                      [(d, groups[d].n, n) for d, n in moved.items()], user_block, _DIRECTED_MOVIES * item_block)


def meeting_blocks(users: DataFrame, items: DataFrame, k: int, positive_only: bool = True,
                   user_block: int = USER_BLOCK, item_block: int = ITEM_BLOCK,
                   sizes: tuple[int, int] | None = None, directed_pairs: int = DIRECTED_PAIRS) -> Blocks:
    """Blocks in which every user meets at least the movies that may be among its ``k`` best."""
    n_users, n_items = sizes if sizes is not None else (users.count(), items.count())
    if n_users * n_items >= directed_pairs:
        directed = _directed_blocks(users, items, k, positive_only, n_users, n_items, user_block,
                                    item_block)
        if directed is not None:
            return directed
    # At least one user block per core, as long as blocks keep 256+ users.
    cores = users.sparkSession.sparkContext.defaultParallelism
    nu = max(_block_count(n_users, user_block), min(cores, _block_count(n_users, 256)))
    ni = _block_count(n_items, item_block)
    # Block numbers have one type on both sides: a long hashes to another partition than an equal int.
    u = users.withColumn("ub", F.pmod(F.xxhash64("id"), F.lit(nu)).cast("int")).withColumn(
        "ib", F.explode(F.sequence(F.lit(0), F.lit(ni - 1))))
    i = items.withColumn("ib", F.pmod(F.xxhash64("id"), F.lit(ni)).cast("int")).withColumn(
        "ub", F.explode(F.sequence(F.lit(0), F.lit(nu - 1))))
    return Blocks(u, i, ni == 1)


def top_k_by_dot(users: DataFrame, items: DataFrame, k: int = 20,
                 positive_only: bool = True, exact_order: bool = True,
                 user_block: int = USER_BLOCK, item_block: int = ITEM_BLOCK,
                 sizes: tuple[int, int] | None = None, directed_pairs: int = DIRECTED_PAIRS) -> DataFrame:
    """Per user, the ``k`` movies with the highest dot product, ranked 1..k.

    Ties go to the smaller movie id.  With ``positive_only`` only scores
    ``> 0`` are kept, so a user may get fewer than ``k`` rows or none.
    ``sizes`` gives upper bounds on the user and movie counts for sizing the
    blocks; without it both sides are counted.
    """
    meeting = meeting_blocks(users.select("id", "features"), items.select("id", "features"), k, positive_only,
                             user_block, item_block, sizes, directed_pairs)
    scorer = _block_scorer(k, positive_only, exact_order)
    blocks = meeting.users.groupBy("ub", "ib").cogroup(meeting.items.groupBy("ub", "ib")).applyInPandas(
        scorer, TOP_K_SCHEMA)
    if meeting.whole:
        return blocks
    # Users met their movies in several blocks: keep the overall best k of their lists.
    return top_k_per_group(blocks.drop("rank"), ["uid"],
                           [F.col("score").desc(), F.col("mid").asc()], k) \
        .select("uid", "rank", "mid", "score")


def similar_items(items: DataFrame, k: int = 20) -> DataFrame:
    """``(uid, rank, mid, score)``: the ``k`` items whose vectors point most nearly the same way.

    ``uid`` is the item the list belongs to and ``score`` the cosine.  Items whose
    vector is zero are similar to nothing.
    """
    doubles = items.select("id", F.col("features").cast("array<double>").alias("features"))
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    units = doubles.withColumn("length", length).where("length > 0").select(
        "id", F.transform("features", lambda x: x / F.col("length")).alias("features"))
    # An item is among its own nearest, unless more than k others are exactly as near.
    nearest = top_k_by_dot(units, units.toDF("id", "features"), k + 1, positive_only=False).where("uid <> mid")
    return top_k_per_group(nearest.drop("rank"), ["uid"], [F.desc("score"), F.asc("mid")], k).select(
        "uid", "rank", "mid", "score")


def positive_predictions(pred: DataFrame, column: str = "score", above: float = 0.0) -> DataFrame:
    """Rows whose predicted score is strictly above ``above`` (NaN never passes)."""
    c = F.col(column)
    return pred.where((c > above) & ~F.isnan(c))


def distinct_ids(ratings: DataFrame, column: str) -> DataFrame:
    """The distinct user ids or movie ids among ratings."""
    return ratings.select(column).distinct()
