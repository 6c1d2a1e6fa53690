"""Slow, plain versions of the corpus operators, and documents made up for tests."""

import hashlib
import math
import random
from collections import Counter

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts, sources=("web",)):
    """Documents with the given texts; a pair gives its id too."""
    rows = []
    for i, text in enumerate(texts):
        doc_id, text = text if isinstance(text, tuple) else (i, text)
        rows.append((doc_id, text, "en", sources[i % len(sources)], len(text or "")))
    return spark.createDataFrame(rows, DOCUMENT)


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
    return " ".join(words)


def words_of(text):
    return (text or "").encode().split()


def shingles(text, size=3):
    words = [w.lower() for w in words_of(text)]
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1)))


def similar_groups(rows, size=3, percent=90):
    """``{doc_id: (n_shingles, smallest linked id)}`` by comparing all pairs."""
    sets = {doc_id: shingles(text, size) for doc_id, text in rows}
    label = {doc_id: doc_id for doc_id in sets}
    ids = sorted(sets)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return {doc_id: (len(sets[doc_id]), label[doc_id]) for doc_id in sets}


def removal(rows, length=50):
    """``{(doc_id, text): (n_words, n_removed, digest)}`` from the first document of each window."""
    first = {}
    for doc_id, text in rows:
        words = words_of(text)
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            first[window] = min(first.get(window, doc_id), doc_id)
    out = {}
    for doc_id, text in rows:
        words = words_of(text)
        gone = set()
        for i in range(len(words) - length + 1):
            if first[tuple(words[i:i + length])] < doc_id:
                gone.update(range(i, i + length))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out[doc_id, text] = len(words), len(gone), hashlib.sha256(kept).hexdigest()
    return out


def line_statistics(text, window=8):
    """Word characters, symbols, repeated lines and words in repeated windows."""
    words = [w.decode() for w in words_of(text)]
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    found = Counter(tuple(words[i:i + window]) for i in range(len(words) - window + 1))
    inside = {i + k for i in range(len(words) - window + 1)
              if found[tuple(words[i:i + window])] > 1 for k in range(window)}
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(inside))


def word_base(rows, held):
    """Word-unigram scores and counts with a tenth added to every count."""
    tokens = {doc_id: [w.lower() for w in words_of(text)] + [None] for doc_id, text in rows}
    counts = Counter(w for doc_id, words in tokens.items() if not held(doc_id) for w in words)
    n, total = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    return {doc_id: (len(words), sum(w in counts for w in words), n,
                     sum(math.log10((counts[w] + 0.1) / total) for w in words))
            for doc_id, words in tokens.items()}


def corpus(seed, n=120):
    """Made-up texts with exact copies, edited copies, shared passages and odd cases."""
    rng = random.Random(seed)
    texts = [None, "", "  \n", "one", "One two", "one two three", "word " * 500]
    shared = prose(rng, 70)
    for _ in range(n):
        kind = rng.random()
        old = [t for t in texts if t and len(t) > 200]
        if kind < 0.15 and old:
            texts.append(rng.choice(old))
        elif kind < 0.5 and old:
            texts.append(edited(rng, rng.choice(old), rng.randrange(1, 8)))
        elif kind < 0.65:
            texts.append(prose(rng, rng.randrange(60)) + "\n" + shared + " " + prose(rng, 30))
        else:
            texts.append(prose(rng, rng.randrange(1, 400), 5000))
    return list(enumerate(texts))
