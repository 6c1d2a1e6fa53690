"""Toxicity scores from a weighted lexicon that disguised spellings don't escape.

Texts are folded first: look-alike letters of other scripts, full-width forms
and digits or signs used as letters become plain letters.  One Aho-Corasick pass
then finds all lexicon terms at word starts.  Their weights are summed and
divided by the number of words, so long documents need more than one slip.
Terms inside an exception phrase don't count.

The lexicon is learned from labelled documents: word beginnings that are far
more common in toxic documents than in others, weighted by their log odds.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.words import Shared, small

# Letters of other scripts, and digits and signs, that pass for Latin letters.
LOOKALIKES = dict(zip("аеорсухкмтнвіјѕԁһοανρτικυεηωβ", "aeopcyxkmtnbijsdhoavptikuenwb"))
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
FULL_WIDTH = {chr(0xFEE0 + code): chr(code) for code in range(0x21, 0x7F)}
_FOLD = str.maketrans({**{wide: SUBSTITUTES.get(c, c.lower()) for wide, c in FULL_WIDTH.items()},
                       **LOOKALIKES, **SUBSTITUTES,
                       **dict.fromkeys("­​‌‍⁠")})

# Harmless phrases that hold words a lexicon may list.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "clownfish", "pathetic fallacy",
              "scum line", "pond scum", "sore loser rule", "idiot light", "idiot board")

_LETTERS = re.compile(r"[^\W\d_]+")


def fold(text: str) -> str:
    return text.lower().translate(_FOLD)


def beginnings(folded: str, shortest: int = 3, longest: int = 14) -> set[str]:
    """Beginnings of all words of a folded text, from three letters on."""
    return {word[:n] for word in set(_LETTERS.findall(folded))
            for n in range(shortest, min(len(word), longest) + 1)}


def learn_lexicon(labelled: DataFrame, least_odds: float = 8.0) -> dict[str, float]:
    """Term weights from ``(text, label)`` rows; label 1 is toxic.

    Near-copies count once: of texts with the same smallest shingle hash one is
    used.  A term needs half a percent of the toxic texts and four at least
    (fewer if there are few), and ``least_odds`` times the odds of other texts.
    A longer form of a term stays only if it says clearly more than the term.
    """
    def shrink(batches):
        for batch in small(batches):
            marks, terms = [], []
            for text in batch.column("text").to_pylist():
                folded = fold(text or "")
                words = folded.encode().split()
                marks.append(min((xxhash.xxh3_64_intdigest(b" ".join(words[i:i + 5]))
                                  for i in range(max(len(words) - 4, 1))), default=0) >> 1)
                terms.append(list(beginnings(folded)))
            yield pa.RecordBatch.from_pydict({
                "label": batch.column("label"), "mark": pa.array(marks, pa.int64()),
                "terms": pa.array(terms, pa.list_(pa.string()))})

    texts = (labelled.selectExpr("cast(label as int) label", "text")
             .mapInArrow(shrink, "label int, mark long, terms array<string>")
             .groupBy("label", "mark").agg(F.min("terms").alias("terms")).persist())
    sizes = {row.label: row.n for row in texts.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    least = max(min(4, toxic // 10), toxic // 200, 1)
    counts = (texts.select("label", F.explode("terms").alias("term")).groupBy("term")
              .agg(F.count_if(F.expr("label = 1")).alias("bad"), F.count_if(F.expr("label = 0")).alias("good"))
              .where(F.col("bad") >= least)
              .withColumn("odds", (F.col("bad") + 0.5) / (toxic + 1) / ((F.col("good") + 0.5) / (clean + 1)))
              .where(F.col("odds") >= least_odds).select("term", "odds"))
    lexicon: dict[str, float] = {}
    for row in sorted(counts.collect(), key=lambda row: (len(row.term), row.term)):
        weight = math.log(row.odds)
        shorter = next((lexicon[row.term[:n]] for n in range(len(row.term) - 1, 2, -1)
                        if row.term[:n] in lexicon), None)
        if shorter is None or abs(weight - shorter) > 1.0 and weight > shorter:
            lexicon[row.term] = weight
    texts.unpersist()
    return lexicon


class Matcher:
    """Sum of lexicon weights per word of a text."""

    def __init__(self, lexicon: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS):
        self.lexicon, self.exceptions, self.automaton = lexicon, exceptions, None

    def __getstate__(self):
        return {"lexicon": self.lexicon, "exceptions": self.exceptions, "automaton": None}

    def build(self):
        import ahocorasick
        self.automaton = ahocorasick.Automaton()
        for phrase in self.exceptions:
            self.automaton.add_word(phrase, (len(phrase), 0.0))
        for term, weight in self.lexicon.items():
            # a one may stand for either letter
            for spelling in {term, term.replace("l", "i")}:
                self.automaton.add_word(spelling, (len(spelling), weight))
        self.automaton.make_automaton()

    def density(self, text: str) -> float:
        if not self.lexicon:
            return 0.0
        if self.automaton is None:
            self.build()
        folded = fold(text)
        hits, spared = {}, []
        for end, (size, weight) in self.automaton.iter(folded):
            start = end + 1 - size
            if start and folded[start - 1].isalpha():
                continue
            if weight:
                hits[start] = end, weight  # the longest term of a word comes last
            else:
                spared.append((start, end))
        total = sum(weight for start, (end, weight) in hits.items()
                    if not any(a <= start and end <= b for a, b in spared))
        return total / (len(folded.split()) or 1)


def densities(docs: DataFrame, matcher, columns: str) -> DataFrame:
    """The named columns of ``docs`` and the weighted term density of its texts."""
    names = [column.split()[0] for column in columns.split(", ")]

    def run(batches):
        for batch in small(batches):
            yield pa.RecordBatch.from_pydict({
                **{name: batch.column(name) for name in names},
                "density": pa.array([matcher.value.density(text or "")
                                     for text in batch.column("text").to_pylist()], pa.float64())})

    return docs.select(*names, "text").mapInArrow(run, f"{columns}, density double")


def best_cut(scored: DataFrame, steps: int = 20) -> float:
    """The density that separates the labels with the fewest errors.

    Densities are counted on a logarithmic scale; among equally good cuts the
    middle one is taken.
    """
    rows = (scored.withColumn("step", F.when(F.col("density") > 0, F.round(F.log2("density") * steps))
                              .otherwise(-1_000_000).cast("int"))
            .groupBy("step").agg(F.count_if(F.expr("label = 1")).alias("bad"), F.count_if(F.expr("label = 0")).alias("good"))
            .orderBy("step").collect())
    errors = best = sum(row.good for row in rows)
    cuts: list = [-20 * steps]
    for row, after in zip(rows, [*rows[1:], None]):
        errors += row.bad - row.good
        if errors < best:
            best, cuts = errors, []
        if errors == best:
            cuts += [max(row.step, -20 * steps), after.step if after else row.step + steps]
    return 2.0 ** ((cuts[0] + cuts[-1]) / 2 / steps)


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: str = "false",
                   most_labelled: int = 20_000) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` of every document.

    ``labels`` has ``doc_id`` and ``toxic``; rows for which the SQL condition
    ``held_out`` holds are never learned from.  At most ``most_labelled``
    labelled documents, chosen by a hash of their id, fit the lexicon and the
    cut; every document is scored.  The score is 0.7 at the cut, which is where
    ``predicted`` becomes 1.

    Null and empty texts score 0.  Rows are scored one by one, so repeated rows
    give repeated results.  Without labels of both kinds every score is 0.
    """
    split = F.coalesce(F.expr(held_out), F.lit(False))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("held_out", split)
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").alias("label"))
              .where(~split & F.col("label").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled))
    # the limit bounds this table, whatever the corpus
    labelled = docs.join(F.broadcast(chosen), "doc_id").select("label", "text").persist()
    if labelled.select("label").distinct().count() < 2:
        labelled.unpersist()
        return docs.select("doc_id", "held_out", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    matcher = Shared(docs.sparkSession, Matcher(learn_lexicon(labelled)))
    cut = best_cut(densities(labelled.selectExpr("cast(label as int) label", "text"), matcher, "label int"))
    labelled.unpersist()
    score = F.col("density") / (F.col("density") + cut * 3 / 7)
    return densities(docs, matcher, "doc_id long, held_out boolean").select(
        "doc_id", "held_out", score.alias("score"),
        F.when(F.col("density") >= cut, 1).otherwise(0).alias("predicted"))
