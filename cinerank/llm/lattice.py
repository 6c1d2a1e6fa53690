"""Document likelihood from a lattice of subword segmentations.

A document is its words, each after a space, and a closing end token.  A word
can be read in many ways: as one unit known from the training documents, or
as any sequence of pieces of a tokenizer's vocabulary.  Its probability is the
sum over all readings, computed by a forward recursion in log space; the
document's log probability is the sum over its tokens.

Public byte-level vocabularies store merge order, not probabilities, so the
unigram scores of the pieces are estimated here: expected counts over the
distinct training words, each word counting once, since pieces matter for
words that are new.  Each distinct word is scored once, however often it occurs.
"""

from __future__ import annotations

import json
import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.tokens import byte_symbols
from cinerank.llm.words import Shared, ascii_words, settle, small, utf8

# A word with at least this part of all tokens is frequent; there can be no
# more frequent words than its inverse, so their scores fit a broadcast.
FREQUENT = 1 / 400_000
END = b""  # stands for the end token; no word is empty
_FLOOR = -1e300


def subword_pieces(tokenizer_json: str) -> list[str]:
    """Lower-case pieces without inner white space, one Latin-1 character per byte."""
    byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    pieces = set()
    for token in json.loads(tokenizer_json)["model"]["vocab"]:
        piece = bytes(byte_of[c] for c in token if c in byte_of)
        if piece and piece == piece.lower() and b" " + piece.lstrip(b" ") in (piece, b" " + piece) \
                and len((b"." + piece.removeprefix(b" ")).split()) == 1:
            pieces.add(piece.decode("latin-1"))
    return sorted(pieces)


class Lattice:
    """All readings of a word as pieces, with a score (natural log) for each piece."""

    def __init__(self, pieces: list[str], scores: list[float]):
        self.pieces, self.scores, self.automaton = pieces, scores, None

    def matches(self, word: bytes):
        """``(end, (length, score, piece number))`` of every piece in the spaced word."""
        if self.automaton is None:
            import ahocorasick
            self.automaton = ahocorasick.Automaton()
            for number, (piece, score) in enumerate(zip(self.pieces, self.scores)):
                self.automaton.add_word(piece, (len(piece), score, number))
            self.automaton.make_automaton()
        return self.automaton.iter(" " + word.decode("latin-1"))

    def __getstate__(self):
        return {"pieces": self.pieces, "scores": self.scores, "automaton": None}

    def forward(self, word: bytes, found: list | None = None) -> list[float]:
        """Log probability of every prefix, summed over its readings."""
        log1p, exp = math.log1p, math.exp
        ahead = [0.0] + [_FLOOR] * (len(word) + 1)
        for end, (size, score, number) in self.matches(word):
            end += 1
            high, low = ahead[end - size] + score, ahead[end]
            if found is not None:
                found.append((end - size, end, score, number))
            if high < low:
                high, low = low, high
            ahead[end] = high + log1p(exp(low - high)) if low - high > -40.0 else high
        return ahead

    def log_probability(self, word: bytes) -> float:
        return self.forward(word)[-1]

    def add_expected_counts(self, word: bytes, counts: list[float]) -> None:
        """Add each piece's expected number of uses over all readings of the word."""
        log1p, exp = math.log1p, math.exp
        found: list = []
        ahead = self.forward(word, found)
        behind = [_FLOOR] * len(ahead)
        behind[-1] = 0.0
        for start, end, score, number in reversed(found):
            high, low = score + behind[end], behind[start]
            use = ahead[start] + high - ahead[-1]
            if use > -40.0:
                counts[number] += exp(use)
            if high < low:
                high, low = low, high
            behind[start] = high + log1p(exp(low - high)) if low - high > -40.0 else high


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, trained, seen)``: occurrences in training documents and in all.

    Tasks count before the shuffle and hand over their counts whenever they
    hold many words, so memory stays bounded.
    """
    def count(batches):
        trained, seen = Counter(), Counter()

        def flush():
            out = pa.RecordBatch.from_pydict({
                "word": pa.array(list(seen), pa.binary()),
                "trained": pa.array([trained[w] for w in seen], pa.int64()),
                "seen": pa.array(list(seen.values()), pa.int64())})
            trained.clear()
            seen.clear()
            return out

        for batch in batches:
            for text, held in zip(utf8(batch.column("text")), batch.column("held_out").to_pylist()):
                words = ascii_words(text)
                words.append(END)
                seen.update(words)
                if not held:
                    trained.update(words)
                if len(seen) > 400_000:
                    yield flush()
        if seen:
            yield flush()

    return (docs.select("held_out", "text")
            .mapInArrow(count, "word binary, trained long, seen long")
            .groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("seen").alias("seen")))


def fit_pieces(words: DataFrame, pieces: list[str], rounds: int = 1) -> list[float]:
    """Unigram scores of the pieces from the distinct training words.

    Starts from how often a piece occurs, weighted by its length squared, and
    improves by expectation maximisation.  Only one number per piece of the
    vocabulary ever reaches the driver.
    """
    trained = words.where("trained > 0").select("word")

    def gather(add):
        def run(batches):
            counts = [0.0] * len(pieces)
            for batch in batches:
                for word in batch.column("word").to_pylist():
                    add(word, counts)
            used = [i for i, n in enumerate(counts) if n]
            yield pa.RecordBatch.from_pydict({
                "piece": pa.array(used, pa.int32()),
                "n": pa.array([counts[i] for i in used], pa.float64())})

        rows = (trained.mapInArrow(run, "piece int, n double")
                .groupBy("piece").agg(F.sum("n").alias("n")).collect())
        return {row.piece: row.n for row in rows}

    def scores(counts: dict) -> list[float]:
        total = sum(counts.values()) + 0.01 * len(pieces)
        return [math.log((counts.get(i, 0.0) + 0.01) / total) for i in range(len(pieces))]

    spark = words.sparkSession
    plain = Shared(spark, Lattice(pieces, [0.0] * len(pieces)))

    def occurrences(word, counts):
        for _, (size, _, number) in plain.value.matches(word):
            counts[number] += size * size

    current = scores(gather(occurrences))
    for _ in range(rounds):
        shared = Shared(spark, Lattice(pieces, current))
        current = scores(gather(lambda word, counts, shared=shared:
                                shared.value.add_expected_counts(word, counts)))
    return current


def score_documents(docs: DataFrame, tokenizer_json: str, held_out: str) -> DataFrame:
    """Log10 probability of every whole document under the lattice model.

    ``held_out`` is an SQL condition; the model learns from all other rows.
    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``: ``n_known`` tokens occur in the training documents, which hold
    ``train_tokens`` tokens; ``base_score`` is the plain word-unigram score with
    0.1 added to every count.

    A null text is empty (one end token).  Every input row gives one row,
    repeated rows included; an empty table gives none.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    words = settle(count_words(docs), "word-counts")
    total = words.agg(F.sum("trained"), F.count_if(F.expr("trained > 0")), F.count_if(F.expr("trained = 1")),
                      F.count_if(F.expr("trained = 2")), F.sum("seen")).first()
    n, distinct, once, twice, seen = (value or 0 for value in total)
    lattice = Lattice(pieces := subword_pieces(tokenizer_json), fit_pieces(words, pieces))
    # Words give up a part of their count to the pieces, which read new words.
    discount = once / (once + 2 * twice) if once else 0.5
    spared = max(discount * distinct, 0.5) / max(n, 1)
    base_total = math.log10(n + 0.1 * (distinct + 1))
    shared = Shared(spark, lattice)

    def score(batches):
        log_probability, ln10 = shared.value.log_probability, math.log(10)
        for batch in batches:
            counts = batch.column("trained").to_pylist()
            scores = []
            for word, c in zip(batch.column("word").to_pylist(), counts):
                pieces_only = math.log10(spared) + log_probability(word) / ln10
                unit = math.log10((c - discount) / n) if c > discount else -400.0
                high, low = max(unit, pieces_only), min(unit, pieces_only)
                scores.append(high + math.log10(1.0 + 10.0 ** (low - high)))
            yield pa.RecordBatch.from_pydict({
                "word": batch.column("word"), "seen": batch.column("seen"),
                "known": pa.array([int(c > 0) for c in counts], pa.int64()),
                "base": pa.array([math.log10(c + 0.1) - base_total for c in counts], pa.float64()),
                "score": pa.array(scores, pa.float64())})

    scored = settle(words.mapInArrow(
        score, "word binary, seen long, known long, base double, score double"), "word-scores")
    frequent = {bytes(row.word): (row.known, row.base, row.score)
                for row in scored.where(F.col("seen") >= FREQUENT * seen)
                .select("word", "known", "base", "score").toLocalIterator()}
    known = Shared(spark, frequent)

    def look_up(batches):
        """One row per document for its frequent words, and one per rarer word."""
        for batch in small(batches):
            scores = known.value
            out: tuple = [], [], [], [], [], []
            owner = []  # position of the document each row belongs to
            rows = batch.column("row").to_pylist()
            for place, (row, text) in enumerate(zip(rows, utf8(batch.column("text")))):
                words = ascii_words(text)
                words.append(END)
                sums = [0, 0.0, 0.0]
                rows_before = len(owner)
                for word, times in Counter(words).items():
                    if (found := scores.get(word)) is not None:
                        sums[0] += times * found[0]
                        sums[1] += times * found[1]
                        sums[2] += times * found[2]
                    else:
                        for column, value in zip(out, (row, word, times, 0, 0.0, 0.0)):
                            column.append(value)
                # a space is in no word, so this key meets no row of the word table
                for column, value in zip(out, (row, b"%d " % row, len(words), *sums)):
                    column.append(value)
                owner += [place] * (len(out[0]) - rows_before)
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
            owner = pa.array(owner, pa.int32())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(owner),
                "held_out": batch.column("held_out").take(owner),
                **{name: pa.array(column, kind) for name, column, kind in
                   zip(("row", "word", "n", "known", "base", "score"), out, kinds)}})

    parts = docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        look_up, "doc_id long, held_out boolean, row long, word binary, n long, known long, base double, score double")
    rare = scored.where(F.col("seen") < FREQUENT * seen).select(
        "word", F.col("known").alias("k"), F.col("base").alias("b"), F.col("score").alias("s"))
    sums = parts.join(rare, "word", "left").groupBy("row", "doc_id", "held_out").agg(
        F.sum(F.when(F.col("k").isNull(), F.col("n")).otherwise(0)).alias("n_tokens"),
        F.sum(F.coalesce(F.col("n") * F.col("k"), "known")).alias("n_known"),
        F.sum(F.coalesce(F.col("n") * F.col("b"), "base")).alias("base_score"),
        F.sum(F.coalesce(F.col("n") * F.col("s"), "score")).alias("score"))
    return sums.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        "base_score", "score")
