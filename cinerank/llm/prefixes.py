"""The prefix tree of conversations: which ones begin with the same turns.

Every turn becomes a 64-bit id, every conversation a list of ids.  The lists are
range-partitioned, so a node of the tree is a run of neighbouring rows.  A task
takes a bounded number of rows at a time as a padded matrix of turn ids, sorts
it with one lexsort, and marks where a column changes; or-ed from left to right,
the marks show where the nodes of every depth start, and reduceat sums over them.

Only nodes on the first and last row of such a shard can continue in its
neighbours.  Their sums so far become two rows of the next, far smaller level,
until one shard holds all that is left.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.words import settle

# Rows and matrix cells of one shard.
ROWS, CELLS = 8192, 1 << 20

_PAD = np.iinfo(np.int64).min  # sorts before every turn id, so that a prefix comes first
_NONE = np.iinfo(np.int64).max  # "no conversation" in a minimum
# Per row and depth: conversations, smallest id, smallest id ending here, words of the
# turn, and what finished nodes below have added: tokens saved, leaves, children.
N, FIRST, END, WORDS, SAVED, LEAVES, CHILDREN = range(7)
_SUMMED = (N, SAVED, LEAVES, CHILDREN)

NODE = ("depth long, conv_id long, parent_conv_id long, parent_key long, node_key long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, end_id long")
ITEM = "path array<long>, sums array<array<long>>"
NAMES = [field.split()[0] for field in NODE.split(", ")]
WORD = r"[^ \t-\r]+"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``(conv_id, path, words)``: turn ids and word counts in order."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turn = F.struct("turn", F.greatest(F.xxhash64(role, text), F.lit(int(_PAD) + 1)).alias("id"),
                    F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"),
                                                     F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    return (rows.where("conv_id is not null").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select("conv_id", F.col("t.id").alias("path"), F.col("t.words").alias("words")))


def prefix_keys(path: np.ndarray) -> np.ndarray:
    """A 64-bit key of every row's prefix at every depth."""
    keys = np.zeros((len(path), path.shape[1] + 1), np.uint64)
    for depth in range(path.shape[1]):
        x = (keys[:, depth] ^ path[:, depth].view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        keys[:, depth + 1] = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(1)
    return keys.view(np.int64)


class Shard:
    """Neighbouring rows of the tree as a padded matrix, with sums per row and depth."""

    def __init__(self, paths: list[np.ndarray], sums: list[np.ndarray]):
        length = np.array([len(p) for p in paths])
        self.path = np.full((len(paths), length.max()), _PAD)
        self.sums = np.zeros((7, len(paths), length.max() + 1), np.int64)
        for row, (path, own) in enumerate(zip(paths, sums)):
            self.path[row, :len(path)] = path
            self.sums[:, row, :len(path) + 1] = own
        if self.path.shape[1]:
            order = np.lexsort(self.path.T[::-1])
            self.path, length, self.sums = self.path[order], length[order], self.sums[:, order]
        self.length, self.keys = length, prefix_keys(self.path)

    def node_starts(self) -> np.ndarray:
        """Where a new node begins: a change in its own column or any before it."""
        starts = np.zeros(self.sums.shape[1:], bool)
        starts[0] = True
        starts[1:, 1:] = np.logical_or.accumulate(self.path[1:] != self.path[:-1], axis=1)
        return starts

    def finish(self, last: bool) -> tuple[list[np.ndarray], list[tuple]]:
        """Finished nodes (one array per column) and the rows left for the next level."""
        depths, rows_in = self.path.shape[1] + 1, len(self.path)
        starts, nodes = self.node_starts(), []
        left = {row: np.zeros((7, self.length[row] + 1), np.int64) for row in {0, rows_in - 1}}
        for own in left.values():
            own[[FIRST, END]] = _NONE
        waiting = None  # finished nodes whose parents come next, with their first rows
        for depth in range(depths - 1, -1, -1):
            rows = np.flatnonzero(self.length >= depth)
            begin = np.flatnonzero(starts[rows, depth])
            first, final = rows[begin], np.append(rows[begin[1:] - 1], rows[-1])
            merged = {c: (np.add if c in _SUMMED else np.maximum if c == WORDS else np.minimum)
                      .reduceat(self.sums[c, rows, depth], begin) for c in range(7)}
            open_node = np.zeros(len(first), bool) if last else (first == 0) | (final == rows_in - 1)
            if waiting is not None:
                columns, at = waiting
                node = np.searchsorted(first, at, "right") - 1
                columns[2] = np.where(open_node[node], _NONE, merged[FIRST][node])
                columns[3] = np.where(open_node[node], self.keys[at, depth], 0)
                nodes.append(columns)
            for node in np.flatnonzero(open_node):
                row = 0 if first[node] == 0 else rows_in - 1
                left[row][:, depth] = [merged[c][node] for c in range(7)]
            done = ~open_node
            m, at = {c: x[done] for c, x in merged.items()}, first[done]
            saved = m[SAVED] + (m[N] - 1) * m[WORDS]
            leaves = np.where(m[CHILDREN] == 0, 1, m[LEAVES])
            waiting = ([np.full(len(at), depth), m[FIRST], None, None, self.keys[at, depth], m[N], m[CHILDREN],
                        leaves, saved, m[END]], at)
            if depth:
                self.sums[SAVED, at, depth - 1] += saved
                self.sums[LEAVES, at, depth - 1] += leaves
                self.sums[CHILDREN, at, depth - 1] += 1
        columns, at = waiting
        columns[2], columns[3] = np.full(len(at), _NONE), np.zeros(len(at), np.int64)
        nodes.append(columns)
        items = [] if last else [(self.path[row, :self.length[row]], own) for row, own in left.items()]
        return [np.concatenate(x) for x in zip(*nodes)], items


def conversation_sums(conv_id: int, words: np.ndarray) -> np.ndarray:
    """The sums of a single conversation: it belongs to the node of each depth and ends at the last."""
    sums = np.zeros((7, len(words) + 1), np.int64)
    sums[N], sums[FIRST], sums[END], sums[WORDS, 1:] = 1, conv_id, _NONE, words
    sums[END, -1] = conv_id
    return sums


def shards(rows, last: bool, limit: int):
    """Cut a stream of ``(path, sums)`` rows into shards of bounded size."""
    paths, sums, widest = [], [], 0
    for path, own in rows:
        widest = max(widest, len(path) + 1)
        if len(paths) > 2 and not last and (len(paths) >= limit or (len(paths) + 1) * widest > CELLS):
            yield Shard(paths, sums)
            paths, sums, widest = [], [], len(path) + 1
        paths.append(path)
        sums.append(own)
    if paths:
        yield Shard(paths, sums)


def climb(rows: DataFrame, last: bool, limit: int) -> DataFrame:
    """One level: ``(node, item)`` rows, either a finished node or a row of the next level."""
    first_level = "words" in rows.columns

    def read(batches):
        for batch in batches:
            paths = batch.column("path")
            for i in range(batch.num_rows):
                path = paths[i].values.to_numpy()
                if first_level:
                    yield path, conversation_sums(batch.column("conv_id")[i].as_py(),
                                                  batch.column("words")[i].values.to_numpy())
                else:
                    yield path, np.stack([x.values.to_numpy() for x in batch.column("sums")[i]])

    def run(batches):
        for shard in shards(read(batches), last, limit):
            columns, items = shard.finish(last)
            n, more = len(columns[0]), len(items)
            node = pa.StructArray.from_arrays(
                [pa.array(np.concatenate((x, np.zeros(more, np.int64))), pa.int64(),
                          mask=np.concatenate((x == _NONE, np.zeros(more, bool)))) for x in columns], NAMES)
            item = pa.array([None] * n + [{"path": path, "sums": list(own)} for path, own in items],
                            pa.struct({"path": pa.list_(pa.int64()), "sums": pa.list_(pa.list_(pa.int64()))}))
            yield pa.RecordBatch.from_pydict({"node": node, "item": item})

    return rows.mapInArrow(run, f"node struct<{NODE.replace(' long', ': long')}>, "
                                "item struct<path: array<long>, sums: array<array<long>>>")


def end_digests(paths: DataFrame) -> DataFrame:
    """``(end_id, ends_sha256)`` for every whole path, named by the smallest id that has it.

    The ids stream through the hash in order, so a path that very many
    conversations share needs no memory.
    """
    keyed = paths.select(F.xxhash64("path").alias("a"), F.xxhash64(F.reverse("path"), F.lit(1)).alias("b"), "conv_id")

    def run(batches):
        current, first, state = None, None, None
        for batch in batches:
            ids, digests = [], []
            for a, b, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if (a, b) == current:
                    state.update(b",%d" % conv_id)
                    continue
                if current is not None:
                    ids.append(first)
                    digests.append(state.hexdigest())
                current, first, state = (a, b), conv_id, hashlib.sha256(b"%d" % conv_id)
            yield pa.RecordBatch.from_pydict({"end_id": pa.array(ids, pa.int64()),
                                              "ends_sha256": pa.array(digests, pa.string())})
        if current is not None:
            yield pa.RecordBatch.from_pydict({"end_id": [first], "ends_sha256": [state.hexdigest()]})

    return keyed.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(
        run, "end_id long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_rows: int = ROWS) -> DataFrame:
    """One row per node: a distinct sequence of first turns.

    ``conv_id`` is the smallest conversation that starts with the node's turns, and
    ``(conv_id, depth)`` names the node.  ``parent_conv_id`` is the parent's ``conv_id``,
    ``n_convs`` counts the conversations, ``n_children`` the nodes right below and
    ``n_leaves`` the childless nodes of the subtree.  ``saved_tokens`` sums, over the
    subtree, the words of each node's last turn times the conversations beyond the
    first: what shared prefixes save.  ``ends_sha256`` digests the ascending ids of
    the conversations that end at the node, joined by commas.

    ``turns`` has ``conv_id, turn, role, text``; a null turn comes first, a null role or
    text is empty, rows of the same turn are ordered by a hash of their content and
    repeated ones stay.  Rows without ``conv_id`` are left out.  ``conversations`` may
    name ids that have no turns: they end at the root.  Other columns are ignored, and without any
    conversation there is no node.  A conversation's turn ids (not its texts) have
    to fit in a task.
    """
    if shard_rows < 8:
        raise ValueError("a shard leaves up to two rows for the next level, so it has to hold 8 or more")
    paths = settle(conversation_paths(turns, conversations), "conversation-paths")
    rows, levels = paths, []
    while True:
        n, widest = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("path")), F.lit(0))).first()
        last = n <= 3 or n <= shard_rows and n * (widest + 1) <= 4 * CELLS
        order = ["path", "conv_id"] if "conv_id" in rows.columns else ["path"]
        dealt = rows.coalesce(1) if last else rows.repartitionByRange(
            n // shard_rows + 1, *order).sortWithinPartitions(*order)
        level = settle(climb(dealt, last, shard_rows), "tree-level")
        levels.append(level.where("item is null").select("node.*"))
        if last:
            break
        rows = level.where("item is not null").select("item.*")
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.unionByName(level)
    parents = nodes if len(levels) == 1 else levels[1]
    for level in levels[2:]:
        parents = parents.unionByName(level)
    parents = parents.select((F.col("depth") + 1).alias("depth"), F.col("node_key").alias("parent_key"),
                             F.col("conv_id").alias("found"))
    waits = "parent_conv_id is null and depth > 0"
    linked = (nodes.where(waits).join(parents, ["depth", "parent_key"])
              .withColumn("parent_conv_id", F.col("found")).drop("found"))
    ended = end_digests(paths)
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return (nodes.where(f"not ({waits})").unionByName(linked).join(ended, "end_id", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", nothing).alias("ends_sha256")))
