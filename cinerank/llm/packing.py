"""Packing token streams into fixed-length sequences with a controlled mixture.

Every document is tokenised once; its tokens then wait in the queue of its
source.  Deficit round-robin fills the sequences: on each visit a queue earns
its share of one sequence, and sends as soon as it has earned a whole slice.
What a source has earned but not sent is its deficit and carries over to the
next sequence, so small sources appear in long enough pieces and every
sequence stays within about a slice per source of the target proportions.

Blocks of sequences are packed in parallel.  The tokens of a source form one
stream, and a schedule says which stretch of it belongs to each block if every
source flows at its target rate.  Documents are cut where a block ends, so each
block holds the target mixture, however many there are.  Stretches end at whole
slices; what a source is ahead or behind by then is the deficit that the next
block starts with, so no block waits for another.
"""

from __future__ import annotations

import json
from array import array
from collections import Counter, deque

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.tokens import PRETOKENS, byte_symbols
from cinerank.llm.words import ChunkMemo, Shared, settle, small, spaced_chunks

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long, source string")


def rank_encoding(spec: dict):
    """A byte-level vocabulary as merge ranks, the id of every rank, and the added tokens."""
    from tiktoken import Encoding
    byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    ranks, ids = {}, []
    merged = ("".join(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"])
    for symbol in (*byte_of, *merged):
        if ranks.setdefault(bytes(byte_of[c] for c in symbol), len(ids)) == len(ids):
            ids.append(spec["model"]["vocab"][symbol])
    return (Encoding("byte-level", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={}), ids,
            [token["content"] for token in spec["added_tokens"]])


class ChunkEncoder:
    """Token ids of a text as packed little-endian integers of ``width`` bytes."""

    # Letters up to here are classed alike by all Unicode versions.
    LATIN = "\u0250"
    # The faster encoder fails on runs of a million spaces.
    PLAIN = 10_000

    def __init__(self, tokenizer_json: str, end_id: int):
        self.tokenizer_json, self.end_id = tokenizer_json, end_id
        self.tokenizer = None
        from tokenizers import Tokenizer
        size = Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True)
        self.code = "H" if size <= 1 << 16 else "I"
        self.width = array(self.code).itemsize

    def encode(self, text: str) -> bytes:
        if self.tokenizer is None:
            from tokenizers import Tokenizer
            self.tokenizer = Tokenizer.from_str(self.tokenizer_json)
            self.tokenizer.no_truncation()
            self.tokenizer.no_padding()
            self.fast, self.ids, self.added = rank_encoding(json.loads(self.tokenizer_json))
            self.memo = ChunkMemo(self.encode_chunk, limit=150_000)
            self.end = array(self.code, [self.end_id]).tobytes()
        return b"".join([*map(self.memo.__getitem__, spaced_chunks(text)), self.end])

    def encode_chunk(self, chunk: str) -> bytes:
        """Plain Latin chunks take the faster encoder of the same vocabulary."""
        if len(chunk) < self.PLAIN and max(chunk, default="") < self.LATIN and not any(token in chunk for token in self.added):
            ids = self.ids
            return array(self.code, [ids[r] for r in self.fast.encode_ordinary(chunk)]).tobytes()
        return array(self.code, self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()


def token_streams(docs: DataFrame, tokenizer_json: str, end_id: int = 0) -> tuple[DataFrame, int]:
    """``(doc_id, source, n_tokens, ids, task, place)`` with the closing id, and the bytes per id.

    ``place`` counts the tokens of the same source that come before in the same task.
    """
    made = ChunkEncoder(tokenizer_json, end_id)
    encoder, width = Shared(docs.sparkSession, made), made.width

    def encode(batches):
        task, so_far = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for part in small([batch]):
                ids = [encoder.value.encode(text or "") for text in part.column("text").to_pylist()]
                places = []
                for source, x in zip(part.column("source").to_pylist(), ids):
                    places.append(so_far[source])
                    so_far[source] += len(x) // width
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "source": part.column("source"),
                    "n_tokens": pa.array([len(x) // width for x in ids], pa.int64()),
                    "ids": pa.array(ids, pa.binary()), "task": pa.array([task] * len(ids), pa.int64()),
                    "place": pa.array(places, pa.int64())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
                       "text").mapInArrow(
        encode, "doc_id long, source string, n_tokens long, ids binary, task long, place long"), width


def schedule(totals: DataFrame, tokens: int, mixture: dict[str, float] | None):
    """``(source, rate, last, weight)`` and a function: when a source's token at ``x`` is due in the output.

    A source with a target weight flows at that rate until it runs out; then the
    others share its place.  Sources without one come last.
    """
    if mixture is None:
        return (totals.select("source", (F.col("n") / tokens).alias("rate"), F.lit(False).alias("last"),
                              F.lit(None).cast("double").alias("weight")), lambda x: x / F.col("rate"))
    weights = {source: weight / sum(mixture.values()) for source, weight in mixture.items() if weight > 0}
    sizes = {row["source"]: row["n"] for row in totals.where(F.col("source").isin(list(weights))).collect()}
    sent, rate = sum(sizes.values()), F.lit(None).cast("double")
    for source in sizes:
        rate = F.when(F.col("source") == source, weights[source]).otherwise(rate)
    rates = totals.withColumn("rate", rate).select(
        "source", F.coalesce("rate", F.col("n") / max(tokens - sent, 1)).alias("rate"),
        F.isnull("rate").alias("last")).withColumn("weight", F.col("rate") * F.when(F.col("last"), 1e-9).otherwise(1.0))

    def due(x: Column) -> Column:
        clock = x / F.col("rate")
        shared = F.lit(0.0)
        for source, n in sizes.items():
            shared += F.least(F.lit(float(n)), clock * weights[source])
        return F.when(F.col("last"), clock + float(sent)).otherwise(shared)

    return rates, due


def cut_into_blocks(streams: DataFrame, mixture: dict[str, float] | None, width: int, piece: int,
                    block_tokens: int) -> DataFrame:
    """Each block's stretches of documents.

    ``(block, source, weight, doc_id, doc_tokens, start, length, ids, late)``, where ``late``
    is how long after the beginning of the block a stretch is due.
    """
    parts = settle(streams.groupBy("source", "task").agg(F.sum("n_tokens").alias("n")), "stream-parts")
    totals = parts.groupBy("source").agg(F.sum("n").alias("n"))
    rates, due = schedule(totals, totals.agg(F.sum("n")).first()[0] or 1, mixture)
    before = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("source", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")) \
        .join(rates, "source")
    if parts.count() <= 100_000:  # a few MB at most; more sources are joined as Spark sees fit
        offsets = F.broadcast(offsets)
    first = F.expr(f"at div {piece}")
    slots = F.transform(F.sequence(first, F.expr(f"(at + n_tokens - 1) div {piece}")),
                        lambda slot: F.floor(due(slot * piece) / block_tokens))
    begin = F.expr(f"(at div {piece} + array_position(slots, block) - 1) * {piece} - at")
    until = F.expr(f"(at div {piece} + array_position(slots, blocks[i + 1]) - 1) * {piece} - at")
    cut = (streams.join(offsets, ["source", "task"]).withColumn("at", F.col("offset") + F.col("place"))
           .withColumn("slots", slots).withColumn("blocks", F.array_distinct("slots"))
           .select("*", F.posexplode("blocks").alias("i", "block"))
           .withColumn("start", F.greatest(begin, F.lit(0)))
           .withColumn("length", F.when(F.expr("i + 1 < size(blocks)"), until).otherwise(F.col("n_tokens"))
                       - F.col("start")))
    return cut.select("block", "source", "weight", "doc_id", F.col("n_tokens").alias("doc_tokens"), "start", "length",
                      F.expr(f"substring(ids, cast(start * {width} + 1 as int), cast(length * {width} as int))")
                      .alias("ids"),
                      (due(F.col("at") + F.col("start")) - F.col("block") * block_tokens).alias("late"))


def fill_sequences(queues: dict, shares: dict, deficits: dict, length: int, piece: int):
    """Deficit round-robin over queues of ``[document, tokens sent, tokens]`` entries.

    Yields ``(source, document, start, length, sequence, offset)``; every token
    of every queue is sent exactly once and only the last sequence may be short.
    """
    sequence = offset = 0
    while queues:
        active = sum(shares[s] for s in queues)
        for source in list(queues):
            queue = queues[source]
            quantum = length * (shares[source] / active if active else 1 / len(queues))
            deficits[source] += quantum
            while queue:
                document, sent, tokens = queue[0]
                left = tokens - sent
                if deficits[source] < min(left, piece):
                    break
                amount = min(left, int(deficits[source]))
                deficits[source] -= amount
                while amount:
                    part = min(amount, length - offset)
                    yield source, document, sent, part, sequence, offset
                    sent, amount, offset = sent + part, amount - part, offset + part
                    if offset == length:
                        sequence, offset = sequence + 1, 0
                if sent == tokens:
                    queue.popleft()
                else:
                    queue[0][1] = sent
            if not queue:
                del queues[source]


def pack(docs: DataFrame, tokenizer_json: str, length: int = 1024, end_id: int = 0,
         mixture: dict[str, float] | None = None, piece: int = 128,
         block_tokens: int = 2_000_000) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens; one row per piece.

    A piece is ``length`` tokens of a document from ``start`` on, placed at
    ``offset`` of sequence ``sequence_id``; ``ids`` holds its token ids as
    little-endian 32-bit integers.  A sequence is the ids of its pieces joined by
    ``offset``.  Sequences have no gaps, and only the last one of a block (about
    ``block_tokens`` tokens) may be short.

    ``mixture`` gives each source's target weight; by default every sequence
    mirrors the corpus.  No token is dropped to reach it: when a source runs
    out, the others share its place, and sources with no weight come last.

    A null text is an empty document (only the closing id), a null source is a
    source of its own, repeated rows are packed each for itself, and an empty
    table gives no sequences.
    """
    encoded, width = token_streams(docs, tokenizer_json, end_id)
    stretches = cut_into_blocks(settle(encoded, "token-streams"), mixture, width, piece, block_tokens)
    code = {2: "H", 4: "I"}[width]

    def fill(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("doc_tokens", "ascending"), ("start", "ascending")])
        doc_ids, sizes, starts = (rows[name].to_pylist() for name in ("doc_id", "doc_tokens", "start"))
        ids, block, total = rows["ids"], rows["block"][0].as_py(), sum(rows["length"].to_pylist())
        queues, shares, late = {}, Counter(), {}
        for row, (source, weight, n, due) in enumerate(zip(*(rows[name].to_pylist() for name in (
                "source", "weight", "length", "late")))):
            queues.setdefault(source, deque()).append([row, 0, n])
            shares[source] = shares[source] + n / total if weight is None else weight
            late[source] = min(due, late.get(source, due))
        # A source is owed its first slice as soon as that is due.
        deficits = {source: piece - due * shares[source] for source, due in late.items()}
        out, wide = [[] for _ in range(8)], {}  # ids of the documents now being sent, as 32-bit integers
        for source, row, sent, n, sequence, offset in fill_sequences(
                dict(sorted(queues.items())), shares, deficits, length, piece):
            if wide.get(source, (None,))[0] != row:
                wide[source] = row, memoryview(array("I", array(code, ids[row].as_py())))
            part = wide[source][1][sent:sent + n].tobytes()
            for column, value in zip(out, (doc_ids[row], starts[row] + sent, n, part, sizes[row],
                                           block << 32 | sequence, offset, source)):
                column.append(value)
        names = [field.split()[0] for field in PIECES.split(", ")]
        types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3 + [pa.string()]
        return pa.table({name: pa.array(column, kind)
                         for name, column, kind in zip(names, out, types)})

    return stretches.groupBy("block").applyInArrow(fill, PIECES)
