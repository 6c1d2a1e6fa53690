import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.llm import similar, substrings
from cinerank.llm.components import connected_components
from tests.llm import brute


@pytest.mark.parametrize("seed, size, percent", [(1, 3, 90), (2, 3, 90), (3, 5, 80)])
def test_similar_groups_equal_comparing_all_pairs(spark, seed, size, percent):
    rows = brute.corpus(seed)
    found = similar.similar_groups(brute.table(spark, rows), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == \
        brute.similar_groups(rows, size, percent)


def test_large_group_of_edited_copies(spark):
    """Copies with one to four edits of one text: only some of them link."""
    rng = random.Random(5)
    origin = brute.prose(rng, 150, 10 ** 6)
    rows = list(enumerate([brute.edited(rng, origin, rng.randrange(1, 5)) for _ in range(200)] + [origin]))
    found = similar.similar_groups(brute.table(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute.similar_groups(rows)


def left_over(parts, frequency):
    """Keys of a set without its most frequent ones, under any common order."""
    return {key for part in parts
            for key in sorted(part["keys"].tolist(), key=frequency, reverse=True)[part["skip"]:]}


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_meet_without_their_most_frequent_keys(percent):
    rng, index, linked = random.Random(9), similar.BlockIndex(percent), 0
    for n in (5, 9, 11, 20, 60, 150, 700, 3000):
        for trial in range(30):
            text = brute.prose(rng, n + 2, 10 ** 6)
            near = brute.edited(rng, text, rng.randrange(1, max(2, n // 30)))
            one, two = (similar.shingle_set(t.encode(), 3) for t in (text, near))
            both = len(set(one) & set(two))
            if 100 * both >= percent * (len(one) + len(two) - both) and list(one) != list(two):
                linked += 1
                for salt in range(5):
                    left = [left_over(index.keys(x), lambda key: hash((key, salt))) for x in (one, two)]
                    assert left[0] & left[1]
    assert linked > 50


def test_common_entries_equal_set_intersections():
    rng = random.Random(4)
    lists = [[rng.sample(range(60), rng.randrange(40)) for _ in range(n)] for n in (7, 5)]
    found = similar.common_entries(*(similar.list_column([np.array(x, np.int64) for x in some]) for some in lists))
    assert found.tolist() == [[len(set(a) & set(b)) for b in lists[1]] for a in lists[0]]


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain).collect()
    assert sorted((r.node, r.component) for r in found) == [(i, 0) for i in range(61)]
    assert connected_components(chain.limit(0)).count() == 0


def test_odd_rows_and_other_columns(spark):
    docs = brute.table(spark, [(7, "a b c d"), (None, "a b c d"), (7, "a b c d"), (9, None)]) \
        .withColumn("leader", F.lit(1)).withColumn("key", F.lit(2)).withColumn("version", F.lit(3))
    found = similar.similar_groups(docs).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found), key=str) == \
        [(7, 2, 7), (7, 2, 7), (9, 0, 9), (None, 2, 7)]
    assert similar.similar_groups(docs.limit(0)).count() == 0
    assert substrings.removal_digest(docs.limit(0)).count() == 0
    assert substrings.removal_digest(docs).count() == 4
    assert substrings.without_repeats(docs).columns == docs.columns


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("length", [50, 13])
def test_removed_passages_equal_searching_all_windows(spark, seed, length):
    rows = brute.corpus(seed)
    rows.append((3, rows[20][1]))  # another text under an id in use
    docs = brute.table(spark, rows)
    expected = brute.removal(rows, length)
    found = substrings.removal_digest(docs, length).collect()
    assert len(found) == len(rows)
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in found) == \
        sorted((doc_id, *value) for (doc_id, _), value in expected.items())


def test_three_levels_find_the_same_passages(spark):
    docs = brute.table(spark, brute.corpus(4))
    two, three = (substrings.passage_repeats(docs, 48, levels).collect() for levels in (2, 3))
    assert sorted(two) == sorted(three)


def test_cut_texts_keep_their_white_space(spark):
    rng = random.Random(3)
    passage = brute.prose(rng, 55)
    docs = brute.table(spark, [passage, "First line\n\n" + passage + "\nlast\tline"])
    texts = {r.doc_id: r.text for r in substrings.without_repeats(docs).collect()}
    assert texts == {0: passage, 1: "First line\nlast\tline"}
