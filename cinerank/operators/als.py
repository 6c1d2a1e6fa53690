"""Alternating least squares: regularised least-squares solves and model fitting.

One half step finds, for every id on one side, the vector ``x`` minimising
``sum (score - x.v)^2 + reg * n * |x|^2`` over its ``n`` ratings, where ``v`` are the
fixed factors of the other side.  An id with fewer ratings than factors is
solved through its ratings x ratings system, which has the same solution as the
factors x factors one and is far smaller for most ids.

Ratings are collected once into lists per id and lists into blocks of about
equal size, stored as a table bucketed by block, so that no half step shuffles
them again.  A block receives each factor it needs once, so factors travel per
block, not per rating.  The lists of much-rated ids are cut into parts that lie
in different blocks; each part adds up its share of the factors x factors system,
and shares are summed a few at a time, level by level, before the last step solves.

On large inputs the factors sent to the blocks are many times larger than the ratings.
They are sent to some of the blocks at a time, and the factors and shuffle
files of finished steps are removed, so that the disk never holds more than a
part of one half step beside the model.  A new model's user factors are kept in single
precision; every system is summed and solved in double precision.

Several settings (rank and regularisation) can be trained side by side: they
share the lists and the jobs, each block is read once for all of them, and only
their factors differ.  Few ratings train whole in one task per setting, with the
same solver.  Starting factors
depend on the seed and the id alone, and blocks on the ratings alone, so a model
does not depend on the size of the cluster.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.workspace import StepTables, fresh_dir

# The functions below run inside Python workers; ship them with the task so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Ratings of one id that one task solves; more are cut into parts of about this size.
PART_RATINGS = 20_000
# Ratings per block of lists.
BLOCK_RATINGS = 50_000
# Up to so many ratings, all rounds of a setting run in one task.
SMALL_RATINGS = 100_000
# Shares of one id that one task adds up.
FAN_IN = 16
# Bytes of factors sent to blocks at a time, and the most turns this may take.
TURN_BYTES = 4 << 30
MOST_TURNS = 8
# Bytes of user factors that settings trained side by side may take; on the disk, a half step needs several times that.
GRID_BYTES = 1 << 30
# Numbers gathered at once while solving a batch of ids.
_BATCH_CELLS = 1 << 22

FACTORS = "setting int, id int, features array<double>"
_SHARES = "setting int, id int, part int, n long, gram array<double>, moment array<double>"
_SOLVED = FACTORS + ", part int, n long, gram array<double>, moment array<double>"


class Factors(NamedTuple):
    """A model's two tables, ``(id, features array<double>)`` each."""

    users: DataFrame
    movies: DataFrame


def factor_rank(factors: DataFrame) -> int:
    """Length of the factor vectors (a one-number aggregate)."""
    rank = factors.agg(F.max(F.size("features"))).first()[0]
    if rank is None:
        raise ValueError("empty factor table")
    return int(rank)


def rating_lists(ratings: DataFrame, key: str, other: str) -> DataFrame:
    """``(block, id, part, parts, others, scores)``: every id's ratings, long lists in parts."""
    rows = ratings.select(F.col(key).cast("int").alias("id"), F.col(other).cast("int").alias("other"),
                          F.col("score").cast("double").alias("score"))
    sizes = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    blocks = total // BLOCK_RATINGS + 1
    parts = (F.floor(F.col("n") / PART_RATINGS) + 1).cast("int")
    lists = (rows.join(sizes.select("id", parts.alias("parts")), "id")
             .withColumn("part", F.pmod(F.xxhash64("other", "score"), F.col("parts")).cast("int"))
             .groupBy("id", "part", "parts")
             .agg(F.sort_array(F.collect_list(F.struct("other", "score"))).alias("rated")))
    return lists.select(F.pmod(F.xxhash64("id", "part"), F.lit(blocks)).cast("int").alias("block"),
                        "id", "part", "parts", F.col("rated.other").alias("others"),
                        F.col("rated.score").alias("scores"))


def solve_batch(v: np.ndarray, y: np.ndarray, reg: float) -> np.ndarray:
    """Solutions for ids with equally many ratings; ``v`` is ids x ratings x rank."""
    n, rank = v.shape[1:]
    if n < rank:
        system = v @ v.transpose(0, 2, 1)
        system[:, np.arange(n), np.arange(n)] += reg * n
        weights = np.linalg.solve(system, y[:, :, None])
        return (v.transpose(0, 2, 1) @ weights)[:, :, 0]
    system = v.transpose(0, 2, 1) @ v
    system[:, np.arange(rank), np.arange(rank)] += reg * n
    return np.linalg.solve(system, v.transpose(0, 2, 1) @ y[:, :, None])[:, :, 0]


def _solve_block(regs: Sequence[float]):
    def solve_setting(out: dict, lists: pd.DataFrame, factors: pd.DataFrame) -> None:
        def put(*values):
            for column, value in zip(out.values(), values):
                column.append(value)

        setting = int(factors["setting"].iloc[0])
        factors = factors.sort_values("id")
        known = factors["id"].to_numpy()
        fixed = np.stack(factors["features"].to_numpy()).astype(np.float64)
        rank = fixed.shape[1]
        by_length: dict[int, list] = {}
        for row in lists.itertuples():
            places = np.searchsorted(known, row.others)
            usable = places < len(known)
            usable[usable] = known[places[usable]] == np.asarray(row.others)[usable]
            places, scores = places[usable], np.asarray(row.scores)[usable]
            if row.parts > 1:
                v = fixed[places]
                put(setting, row.id, None, row.part, len(places), (v.T @ v).ravel(), v.T @ scores)
            elif len(places):
                by_length.setdefault(len(places), []).append((row.id, places, scores))
        for n, group in by_length.items():
            step = max(1, _BATCH_CELLS // (n * rank + min(n, rank) ** 2))
            for at in range(0, len(group), step):
                ids, places, scores = zip(*group[at:at + step])
                solved = solve_batch(fixed[np.stack(places)], np.stack(scores), regs[setting])
                for one, x in zip(ids, solved):
                    put(setting, one, x, 0, n, None, None)

    def solve(lists: pd.DataFrame, factors: pd.DataFrame) -> pd.DataFrame:
        out: dict[str, list] = {name: [] for name in
                                ("setting", "id", "features", "part", "n", "gram", "moment")}
        if len(lists):
            for _, of_setting in factors.groupby("setting"):
                solve_setting(out, lists, of_setting)
        return pd.DataFrame(out)

    return solve


def _add_shares(shares: pd.DataFrame) -> pd.DataFrame:
    first = shares.iloc[0]
    return pd.DataFrame({"setting": [first["setting"]], "id": [first["id"]], "part": [first["part"]],
                         "n": [shares["n"].sum()], "gram": [shares["gram"].sum()],
                         "moment": [shares["moment"].sum()]})


def _solve_shares(regs: Sequence[float]):
    def solve(shares: pd.DataFrame) -> pd.DataFrame:
        total = _add_shares(shares).iloc[0]
        n, moment = int(total["n"]), total["moment"]
        gram = total["gram"].reshape(len(moment), -1).copy()
        gram[np.diag_indices(len(moment))] += regs[int(total["setting"])] * n
        found = [np.linalg.solve(gram, moment)] if n else []
        return pd.DataFrame({"setting": [total["setting"]] * len(found), "id": [total["id"]] * len(found),
                             "features": found})

    return solve


def sum_and_solve(shares: DataFrame, parts: int, regs: Sequence[float]) -> DataFrame:
    """Solve ids from their shares; no task ever adds more than ``FAN_IN`` shares of one id."""
    while parts > FAN_IN:
        shares = (shares.withColumn("part", F.expr(f"cast(part div {FAN_IN} as int)"))
                  .groupBy("setting", "id", "part").applyInPandas(_add_shares, _SHARES))
        parts = -(-parts // FAN_IN)
    return shares.groupBy("setting", "id").applyInPandas(_solve_shares(regs), FACTORS)


def settle(df: DataFrame, what: str) -> DataFrame:
    """Write a result once to the shared folder, so that a lost executor repeats this step at most."""
    path = fresh_dir(df.sparkSession, f"als-{what}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StoredLists:
    """Rating lists of one side in a table bucketed by block, and the factors each block needs."""

    def __init__(self, ratings: DataFrame, key: str, other: str):
        spark = ratings.sparkSession
        self.table = f"rating_lists_{uuid.uuid4().hex[:12]}"
        lists = rating_lists(ratings, key, other)
        blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        (lists.repartition(blocks, "block").write.bucketBy(blocks, "block").sortBy("block")
         .format("parquet").saveAsTable(self.table))
        self.lists = spark.table(self.table)
        self.parts = self.lists.agg(F.max("parts")).first()[0] or 1
        self.needed = settle(self.lists.select(F.col("block").alias("to"), F.explode("others").alias("id"))
                             .distinct(), "needed")
        self.sent = self.needed.count()

    def turns(self, numbers: int) -> int:
        """In how many turns factors of so many numbers are sent to the blocks."""
        return min(MOST_TURNS, self.sent * numbers * 8 // TURN_BYTES + 1)

    def drop(self) -> None:
        self.lists.sparkSession.sql(f"DROP TABLE {self.table}")


def solve_lists(lists: DataFrame, needed: DataFrame, parts: int, fixed: DataFrame, regs: Sequence[float],
                steps: StepTables, turns: int = 1, numbers: str = "double") -> DataFrame:
    """One half step for every setting: ``(setting, id, features)``, with features of the type ``numbers``.

    ``fixed`` holds the other side's factors, ``(setting, id, features)``; ratings
    whose other side has none are ignored.  Blocks are solved in ``turns``.
    """
    typed = F.col("features").cast(f"array<{numbers}>").alias("features")

    def turn(number: int) -> DataFrame:
        sent = fixed.join(needed.where(F.col("to") % turns == number), "id").select("setting", "to", "id", "features")
        found = lists.where(F.col("block") % turns == number).groupBy("block").cogroup(
            sent.groupBy("to")).applyInPandas(_solve_block(regs), _SOLVED)
        return steps.write(found.withColumn("features", typed), "als-step")

    solved = turn(0)
    for number in range(1, turns):
        steps.free_shuffles()
        solved = solved.unionByName(turn(number))
    whole = solved.where("gram is null").select("setting", "id", "features")
    if parts == 1:
        return whole
    shares = solved.where("gram is not null").select("setting", "id", "part", "n", "gram", "moment")
    return whole.unionByName(steps.write(sum_and_solve(shares, parts, regs).select("setting", "id", typed),
                                         "als-hot-ids"))


def solve_side(ratings: DataFrame, fixed: DataFrame, solve_key: str, other_key: str,
               reg: float) -> DataFrame:
    """``(solve_key, features array<double>)`` for every id with a usable rating.

    ``ratings`` has ``solve_key``, ``other_key`` and ``score``; ``fixed`` is the
    other side's factor table ``(id, features)``.  Ratings whose other side has
    no factor are ignored; repeated ratings count each time.
    """
    lists = settle(rating_lists(ratings, solve_key, other_key), "lists")
    needed = lists.select(F.col("block").alias("to"), F.explode("others").alias("id")).distinct()
    solved = solve_lists(lists, needed, lists.agg(F.max("parts")).first()[0] or 1,
                         fixed.select(F.lit(0).alias("setting"), "id", "features"), [reg],
                         StepTables(ratings.sparkSession))
    return solved.select(F.col("id").alias(solve_key), "features")


def _train_whole(regs: Sequence[float], rounds: int, new: bool):
    """All rounds of one setting in one task: ``(kind, setting, id, features)``."""
    solve = _solve_block(regs)

    def train(ratings: pd.DataFrame, movies: pd.DataFrame) -> pd.DataFrame:
        def lists(key: str, other: str) -> pd.DataFrame:
            rows = ratings.sort_values([key, other, "score"])
            ids, starts = np.unique(rows[key], return_index=True)
            return pd.DataFrame({"id": ids, "part": 0, "parts": 1,
                                 "others": pd.Series(np.split(rows[other].to_numpy(), starts[1:]), dtype=object),
                                 "scores": pd.Series(np.split(rows["score"].to_numpy(), starts[1:]), dtype=object)})

        users = movies.iloc[:0]
        if len(ratings) and len(movies):
            by_user, by_movie = lists("uid", "mid"), lists("mid", "uid")
            for _ in range(rounds):
                solved = solve(by_user, movies)[list(movies)]
                if new:
                    solved["features"] = [x.astype(np.float32).astype(np.float64) for x in solved["features"]]
                users = pd.concat([solved, users[~users["id"].isin(solved["id"])]])
                solved = solve(by_movie, users)[list(movies)]
                movies = pd.concat([solved, movies[~movies["id"].isin(solved["id"])]])
        return pd.concat([users.assign(kind="user"), movies.assign(kind="movie")])

    return train


class TrainingRatings:
    """Typed ratings with the stored lists of both sides, for any number of models."""

    def __init__(self, ratings: DataFrame):
        self.rows = ratings.select(F.col("uid").cast("int").alias("uid"), F.col("mid").cast("int").alias("mid"),
                                   F.col("score").cast("double").alias("score"))
        self.small = self.rows.count() <= SMALL_RATINGS
        if not self.small:
            self.by_user, self.by_movie = StoredLists(self.rows, "uid", "mid"), StoredLists(self.rows, "mid", "uid")

    def drop(self) -> None:
        if not self.small:
            self.by_user.drop()
            self.by_movie.drop()


def alternate(ratings: TrainingRatings, movies: DataFrame, regs: Sequence[float], rounds: int, numbers: int,
              steps: StepTables, new: bool) -> Factors:
    """Alternate half steps from given movie factors ``(setting, id, features)``, users first.

    ``numbers`` is the length of an id's features, summed over all settings.  In a
    ``new`` model every rated movie has starting factors, so that each half step
    solves every id; otherwise an id without a usable rating keeps its previous factor.
    Each step is written once to the shared folder, so the plan does not grow and
    a lost executor repeats one step, not the history.
    """
    if ratings.small:
        every = ratings.rows.withColumn("setting", F.explode(F.lit(list(range(len(regs))))))
        model = steps.write(every.groupBy("setting").cogroup(movies.groupBy("setting")).applyInPandas(
            _train_whole(regs, rounds, new), FACTORS + ", kind string"), "als-model")
        users, trained = (model.where(F.col("kind") == kind).drop("kind") for kind in ("user", "movie"))
        return Factors(users, trained)

    def half(stored: StoredLists, fixed: DataFrame, before: DataFrame | None, kind: str) -> DataFrame:
        solved = solve_lists(stored.lists, stored.needed, stored.parts, fixed, regs, steps, stored.turns(numbers), kind)
        if new or before is None:
            return solved
        unsolved = before.select("setting", "id").join(solved.select("setting", "id"), ["setting", "id"], "left_anti")
        return solved.unionByName(steps.write(before.join(unsolved, ["setting", "id"], "left_semi"), "als-kept"))

    users, of_users = None, []
    of_others = steps.written()
    movies = steps.write(movies, "als-start")
    of_movies = [path for path in steps.written() if path not in of_others]
    for _ in range(rounds):
        # Factors that no id keeps are removed before the new ones are written.
        steps.drop(of_users if new else [])
        users = half(ratings.by_user, movies, users, "float" if new else "double")
        steps.drop(of_users)
        of_users = [path for path in steps.written() if path not in of_others + of_movies]
        steps.free_shuffles()
        steps.drop(of_movies if new else [])
        movies = half(ratings.by_movie, users, movies, "double")
        steps.drop(of_movies)
        of_movies = [path for path in steps.written() if path not in of_others + of_users]
        steps.free_shuffles()
    return Factors((users if users is not None else movies.limit(0)).withColumn(
        "features", F.col("features").cast("array<double>")), movies)


def refine_factors(ratings: DataFrame, movie_factors: DataFrame, rounds: int = 5,
                   reg: float = 0.1) -> DataFrame:
    """Run ALS rounds from given movie factors: users first, then movies.

    Movies without a factor join once a solved user rated them.  Returns
    ``(kind, id, features array<double>)``.
    """
    start = movie_factors.select(F.lit(0).alias("setting"), "id",
                                 F.col("features").cast("array<double>").alias("features"))
    lists = TrainingRatings(ratings)
    model = alternate(lists, start, [reg], rounds, factor_rank(movie_factors), StepTables(ratings.sparkSession), False)
    lists.drop()
    return model.users.select(F.lit("user").alias("kind"), "id", "features").unionByName(
        model.movies.select(F.lit("movie").alias("kind"), "id", "features"))


def starting_factors(ratings: DataFrame, ranks: Sequence[int], seed: int) -> DataFrame:
    """Random unit vectors per setting and movie that depend on the seed and the id only."""
    def draw(batches):
        for batch in batches:
            rows = []
            for one in batch["id"]:
                drawn = np.abs(np.random.default_rng([seed, int(one) & 0xFFFFFFFF]).normal(size=max(ranks)))
                rows += [(s, one, drawn[:rank] / np.linalg.norm(drawn[:rank]))
                         for s, rank in enumerate(ranks)]
            yield pd.DataFrame(rows, columns=["setting", "id", "features"])

    return ratings.select(F.col("mid").cast("int").alias("id")).distinct().mapInPandas(draw, FACTORS)


def train_grid(ratings: DataFrame, settings: Sequence[tuple[int, float]], max_iter: int = 5,
               seed: int = 42) -> Factors:
    """Train every ``(rank, reg)`` setting; the tables have a ``setting`` column with its position."""
    lists = TrainingRatings(ratings)
    model = _train_settings(lists, settings, max_iter, seed, StepTables(ratings.sparkSession))
    lists.drop()
    return model


def _train_settings(lists: TrainingRatings, settings: Sequence[tuple[int, float]], max_iter: int, seed: int,
                    steps: StepTables) -> Factors:
    ranks, regs = zip(*settings)
    return alternate(lists, starting_factors(lists.rows, ranks, seed), regs, max_iter, sum(ranks), steps, True)


def train_in_turn(ratings: DataFrame, settings: Sequence[tuple[int, float]], max_iter: int = 5,
                  seed: int = 42) -> Iterator[tuple[int, Factors]]:
    """Models of all settings like those of ``train_grid``, as many at a time as ``GRID_BYTES`` allow.

    Yields the position of the first setting of each group with the group's tables,
    which are removed when the next group is asked for.  All groups share the rating lists.
    """
    lists, steps = TrainingRatings(ratings), StepTables(ratings.sparkSession)
    room = GRID_BYTES // (4 * max(1, lists.rows.select("uid").distinct().count()))
    first = 0
    while first < len(settings):
        end = first + 1
        while end < len(settings) and sum(rank for rank, _ in settings[first:end + 1]) <= room:
            end += 1
        yield first, _train_settings(lists, settings[first:end], max_iter, seed, steps)
        steps.drop(steps.written())
        first = end
    lists.drop()


def train_als(ratings: DataFrame, rank: int = 150, max_iter: int = 5, reg_param: float = 0.1,
              seed: int = 42) -> Factors:
    """Explicit-feedback ALS on ``(uid, mid, score)``; no biases, no sign constraint."""
    model = train_grid(ratings, [(rank, reg_param)], max_iter, seed)
    return Factors(model.users.drop("setting"), model.movies.drop("setting"))
