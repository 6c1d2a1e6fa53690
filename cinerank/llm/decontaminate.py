"""Finding benchmark questions in documents, re-parameterised ones included.

Texts become templates: numbers, names and units turn into typed placeholders,
all other words are lower-cased and stripped of punctuation.  Windows of
template words shared with a benchmark item are joined by hash, and windows at
the same distance form one match.  A match counts if enough of it is copied
unchanged.  Otherwise it needs enough real words, and each name and unit of the
item must always have become the same one in the document.  Equal numbers may
part: three boxes and three bags can turn into four boxes and five bags.

A capital that opens a sentence may belong to a name or to any word, and what
comes before a question differs from text to text.  So every text has two
readings, one for each case, and a match in either counts.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.similar import list_column, mixed
from cinerank.llm.words import Shared, settle, small, without_ids

# Units of measure that a question may swap without changing its template.
UNITS = """mm cm m km kilometers kilometres meters metres inch inches foot feet yard yards mile miles
mg g kg gram grams kilograms ton tons ounce ounces pound pounds ml l liter liters litre litres
gallon gallons second seconds minute minutes hour hours day days week weeks month months year years
mph kmh percent dollar dollars euro euros cent cents usd eur gbp""".split()

_NUMBER = re.compile(r"[+\-$€£]?\d[\d.,:/]*%?")
_EDGES = re.compile(r"^[^\w$€£+\-]+|[^\w%]+$")
_NUMBER_SLOT, _NAME_SLOT, _UNIT_SLOT = 1, 2, 3
_FILTER_BITS = 23


class TemplateWords(dict):
    """For every raw word its template hash, with what kind of word it is in the last five bits."""

    units = frozenset(UNITS)

    def __missing__(self, word: str):
        core = _EDGES.sub("", word)
        plain = core.lower()
        kind = (_NUMBER_SLOT if _NUMBER.fullmatch(core) else
                _UNIT_SLOT if plain in self.units else 0)
        name = len(core) > 1 and core[0].isupper() and core[1:].islower() and not kind
        ends = word[-1] in ".!?:" or word[-1] in "\"')" and word[-2:-1] in (".", "!", "?")
        template = 0 if kind else xxhash.xxh3_64_intdigest(plain) >> 5 << 5
        found = template | kind | name << 2 | ends << 3 | (not core) << 4
        if len(self) > 300_000:
            self.clear()
        self[word] = found
        return found


class Templates:
    """Hashes of the windows of template words in a text."""

    def __init__(self, size: int, shorter: tuple[int, ...] = ()):
        self.size, self.sizes, self.words = size, {size, *shorter}, TemplateWords()
        self.weights = np.array([xxhash.xxh3_64_intdigest(str(i)) | 1 for i in range(size)], np.uint64)

    def __getstate__(self):
        return self.__dict__ | {"words": TemplateWords()}

    def windows(self, words: list[str], sizes):
        """``(hashes by window size, slots, flags)``; hashes and slots have a row per reading."""
        n = len(words)
        found = np.fromiter(map(self.words.__getitem__, words), np.uint64, n)
        flags = (found & np.uint64(31)).astype(np.int8)
        names = flags & 4 > 0
        opening = np.concatenate(([True], flags[:-1] & 8 > 0))
        names = np.stack([names & ~opening, names])
        template = np.where(flags & 3, found & np.uint64(3), found & ~np.uint64(31))
        template = np.where(names, np.uint64(_NAME_SLOT), template)
        hashes, total = {}, np.zeros((2, n), np.uint64)
        for i in range(min(max(sizes), n)):
            total[:, :n - i] += template[:, i:] * self.weights[i]
            if i + 1 in sizes:
                hashes[i + 1] = mixed(total[:, :n - i] + np.uint64(i))
        return hashes, names | (flags & 3 > 0), flags

    def slot_values(self, words: list[str], slots: np.ndarray, flags: np.ndarray) -> np.ndarray:
        """What fills each slot, as a hash, odd for numbers; zero for real words, one for bare punctuation."""
        values = np.zeros(len(words), np.uint64)
        for i, word in enumerate(words):
            if flags[i] & 16:
                values[i] = 1
            elif slots[i]:
                value = xxhash.xxh3_64_intdigest(_EDGES.sub("", word).lower())
                values[i] = value | 3 if flags[i] & 3 == _NUMBER_SLOT else value >> 1 << 1 | 2
        return values

    def shared(self, text: str, wanted: np.ndarray | None):
        """``(reading, words, place, window, slots)`` of the windows the filter lets pass.

        Without a filter the text is a benchmark item: if it is shorter than a
        window, all of it is one.  Windows without any real word are hashed with
        their values, so that tables of numbers do not all look alike.
        """
        words = text.split()
        if not words:
            return
        sizes = self.sizes if wanted is not None else {min(self.size, len(words))}
        hashes, slots, flags = self.windows(words, sizes)
        for size, found in hashes.items():
            keep = np.ones(found.shape, bool)
            if wanted is not None:
                keep = wanted[(found >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)]
                keep[1] &= found[1] != found[0]
            for reading, at in np.argwhere(keep).tolist():
                part = slice(at, at + size)
                values = self.slot_values(words[part], slots[reading, part], flags[part])
                window = int(found[reading, at])
                if values.all():
                    if (values == 1).all():
                        continue
                    rest = 64 - _FILTER_BITS
                    window = window >> rest << rest | xxhash.xxh3_64_intdigest(values.tobytes()) >> _FILTER_BITS
                yield reading, len(words), at, window, values


def template_windows(texts: DataFrame, key: str, templates: Templates, wanted=None) -> DataFrame:
    """``(key, reading, words, place, window, slots)``; with ``wanted`` only windows its filter lets pass."""
    maker = Shared(texts.sparkSession, templates)

    def run(batches):
        for batch in small(batches):
            owners, rows = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                for window in maker.value.shared(text or "", wanted and wanted.value):
                    owners.append(row)
                    rows.append(window)
            readings, words, places, windows, slots = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_pydict({
                key: batch.column(key).take(pa.array(owners, pa.int32())),
                "reading": pa.array(readings, pa.int64()),
                "words": pa.array(words, pa.int64()),
                "place": pa.array(places, pa.int64()),
                "window": pa.array(np.array(windows, np.uint64).view(np.int64)),
                "slots": list_column(list(slots))})

    return texts.select(F.col(key).cast("long").alias(key), "text").where(f"{key} is not null").mapInArrow(
        run, f"{key} long, reading long, words long, place long, window long, slots array<long>")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, size: int = 8, literal: int = 5,
                      least_words: int = 13) -> DataFrame:
    """``(doc_id, item_id, matched_words, first_word, exact)`` per document and item found.

    A document holds an item if it copies ``least_words`` of its words unchanged
    (all words of a shorter item), whatever else differs.  It also does if as
    many template words agree, at least ``literal`` of them real words, and names
    and units were replaced consistently.  ``exact`` tells whether every slot
    kept its value, ``first_word`` where the match begins.  An item of a few
    common words is found wherever they stand side by side.

    Null and empty texts match nothing, as do rows without an id; repeated
    rows and items give one match.  With an empty table on either side there
    are no matches.
    """
    text = ["item_id", "reading", "words"]
    items = settle(template_windows(benchmark, "item_id", Templates(size)).distinct(), "benchmark-windows")
    # A fixed-size filter of the items' window hashes, whatever the benchmark's
    # size, keeps other windows out of the join; the join itself is exact.
    bits = np.zeros(1 << _FILTER_BITS, bool)
    prefix = F.shiftrightunsigned("window", 64 - _FILTER_BITS).alias("bit")
    for row in items.select(prefix).distinct().toLocalIterator():
        bits[row.bit] = True
    wanted = Shared(docs.sparkSession, bits)
    shorter = [row.words for row in items.where(F.col("words") < size).select("words").distinct().collect()]
    found = template_windows(docs, "doc_id", Templates(size, tuple(shorter)), wanted).select(
        "doc_id", "place", "window", "slots")
    # Windows without a real word are only found unchanged, so other matches do without them.
    real = F.expr("filter(transform(slots, (x, i) -> if(x = 0, place + i, null)), x -> x is not null)")
    counts = items.groupBy(text).agg(F.count("*").alias("all_windows"),
                                     F.count_if(F.size(real) > 0).alias("real_windows"))
    items = items.join(counts, text).select(
        *text, "all_windows", "real_windows", "window", real.alias("real"),
        F.col("place").alias("item_place"), F.col("slots").alias("item_slots"))
    shared = found.join(items, "window").withColumn("shift", F.expr("place - item_place"))
    fillings = F.array_distinct(F.flatten(F.collect_set(
        F.expr("filter(arrays_zip(item_slots, slots), x -> x.item_slots <> 0)"))))
    matches = shared.groupBy("doc_id", *text, "all_windows", "real_windows", "shift").agg(
        F.size(F.collect_set("place")).alias("windows"), F.min("place").alias("first_word"),
        F.size(F.collect_set(F.expr("if(slots = item_slots, place, null)"))).alias("copied"),
        F.size(F.array_distinct(F.flatten(F.collect_set("real")))).alias("real_words"),
        fillings.alias("filled"))
    least = least_words - size + 1
    return (matches
            .withColumn("matched_words", F.col("windows") + F.least(F.lit(size), "words") - 1)
            .withColumn("exact", F.expr("forall(filled, x -> x.item_slots = x.slots)"))
            .withColumn("renamed", F.expr("filter(filled, x -> x.item_slots % 2 = 0)"))
            .where((F.col("copied") >= F.least(F.lit(least), "all_windows"))
                   | (F.expr("size(array_distinct(renamed.item_slots)) = size(renamed)")
                      & (F.col("real_words") >= literal)
                      & (F.col("windows") >= F.least(F.lit(least), "real_windows"))))
            .groupBy("doc_id", "item_id")
            .agg(F.max("matched_words").cast("long").alias("matched_words"),
                 F.min("first_word").alias("first_word"), F.bool_or("exact").alias("exact")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, least_words: int = 8) -> DataFrame:
    """The documents that hold no benchmark item of ``least_words`` matched words or more.

    Shorter items occur in ordinary prose; ``benchmark_matches`` reports them, but
    they remove nothing.  Rows without an id stay.
    """
    hits = benchmark_matches(docs, benchmark).where(F.col("matched_words") >= least_words).select("doc_id")
    return without_ids(docs, hits)
