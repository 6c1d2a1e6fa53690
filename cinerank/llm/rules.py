"""Line-first quality rules, in Spark SQL expressions only.

A document is cleaned before it is judged.  Every line is checked on its own:
lines of stray punctuation, navigation lines and boilerplate are removed.  A
document is rejected if that takes too much of its text, or if the rest of it
is too short or repeats itself too much.  Nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"

# Phrases of page furniture and legal notices, not of prose.
BOILERPLATE = ("all rights reserved", "licensed under", "terms of use", "terms of service",
               "privacy policy", "cookie policy", "use cookies", "enable javascript", "click here",
               "subscribe to our", "sign up for", "log in to", "powered by", "back to top",
               "skip to content", "copyright ©", "copyright (c)")

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


def line_fails(line: str) -> str:
    """SQL condition: the line is stray punctuation, navigation or boilerplate."""
    words = f"regexp_count({line}, '[^\\\\x20\\\\x09-\\\\x0D]+')"
    # marks no sentence needs: runs of them, or symbols at a word's end
    stray = f"regexp_count({line}, '[!?]{{2,}}|[#*$%&=~^_]+(?![^\\\\x20\\\\x09-\\\\x0D])')"
    # separators between menu entries or table cells
    menu = (f"regexp_count({line}, '(^|[\\\\x20\\\\x09-\\\\x0D])[|<>»«›·•/\\\\\\\\]+"
            "(?=[\\\\x20\\\\x09-\\\\x0D]|$)')")
    phrases = "|".join(p.replace("(", "\\\\(").replace(")", "\\\\)") for p in BOILERPLATE)
    return (f"(4 * {stray} > {words} or 6 * {menu} > {words} or "
            f"{line} rlike '(?i){phrases}')")


def judge(docs: DataFrame, least_words: int = 20, most_repeated: int = 30,
          most_lost: int = 50) -> DataFrame:
    """Word and line statistics of every document, its cleaned text and the verdict.

    Adds to ``doc_id``: ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, cleaned_text``.  ``n_repeat_words`` counts
    the words inside windows of eight words that the text holds twice or more.
    ``base_failed`` means fewer than ``least_words`` words or more than
    ``most_repeated`` percent repeated ones; ``kept`` is false then, and also if
    the failing lines hold more than ``most_lost`` percent of the words.

    A null or empty text has no words and is not kept; rows are judged one by
    one, so repeated rows and ids give repeated results.
    """
    last = REPEAT_WINDOW - 1
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    split = text.select(
        "doc_id", "text",
        F.array_remove(F.split("text", f"{SPACE}+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    hashed = split.select(
        "doc_id", "text", "lines", F.size("words").alias("n"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = hashed.withColumn("windows", F.expr(
        f"if(n > {last}, transform(sequence(1, n - {last}), "
        f"i -> xxhash64(slice(hashes, i, {REPEAT_WINDOW}))), array())")).drop("hashes")
    # Positions of windows equal to a neighbour in hash order; most texts have none.
    ordered = windows.withColumn("ordered", F.expr(
        "if(size(array_distinct(windows)) < size(windows), "
        "sort_array(transform(windows, (h, i) -> struct(h, i))), null)")).drop("windows")
    repeated = ordered.withColumn("places", F.expr(
        "sort_array(transform(filter(ordered, (x, j) -> "
        "x.h <=> get(ordered, j - 1).h or x.h <=> get(ordered, j + 1).h), x -> x.i))")).drop("ordered")
    covered = F.expr(
        "coalesce(aggregate(places, struct(0L as total, 0 as upto), (done, p) -> "
        f"struct(done.total + p + {REPEAT_WINDOW} - greatest(p, done.upto) as total, "
        f"p + {REPEAT_WINDOW} as upto), done -> done.total), 0L)")
    cleaned = repeated.select(
        "doc_id", F.col("n").cast("long").alias("n_words"), F.col("word_chars").cast("long"),
        F.expr(f"cast(regexp_count(text, '{SYMBOLS}') as long)").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        F.array_join(F.expr(f"filter(lines, x -> not {line_fails('x')})"), "\n").alias("cleaned_text"))
    failed = (F.col("n_words") < least_words) | \
             (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    left = F.length(F.regexp_replace("cleaned_text", f"{SPACE}+", ""))
    return cleaned.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (100 * left >= (100 - most_lost) * F.col("word_chars"))).alias("kept"),
        "cleaned_text")
