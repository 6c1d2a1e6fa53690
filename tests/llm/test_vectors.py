import hashlib
import math

import numpy as np
import pytest

from cinerank.llm import codebooks, polytope

ROW = "vec_id long, embedding array<float>, label int, extra string"
ODD = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [math.nan] * 8, [math.inf] + [0.0] * 7]


def near(rng, origin, angle):
    """A unit vector at ``angle`` from a unit vector."""
    side = rng.normal(size=len(origin))
    side -= side @ origin * origin
    return math.cos(angle) * origin + math.sin(angle) * side / np.linalg.norm(side)


def embeddings(spark, vectors, labels=(0, 1, None)):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v],
                                   labels[i % len(labels)], "x") for i, v in enumerate(vectors)], ROW)


def made_vectors(seed, width=8):
    """Lone vectors, small groups, one dense crowd and one whose members only partly link."""
    rng = np.random.default_rng(seed)
    units = [v / np.linalg.norm(v) for v in rng.normal(size=(150, width))]
    units += [near(rng, units[i % 20], 0.2) for i in range(40)]
    units += [near(rng, units[30], rng.uniform(0, 0.1)) for _ in range(60)]
    units += [near(rng, units[40], rng.uniform(0, 0.45)) for _ in range(120)]
    units += [units[50] * 3] * 2
    return units + ODD


def brute_links(vectors, cosine):
    usable = [v is not None and len(v) and None not in list(v) and np.isfinite(v).all() and any(v) for v in vectors]
    units = {i: np.float32(v).astype(float) for i, v in enumerate(vectors) if usable[i]}
    units = {i: v / np.linalg.norm(v) for i, v in units.items()}
    links = {i: {j for j in units if i in units and j != i and units[i] @ units[j] >= cosine}
             for i in range(len(vectors))}
    component = {}
    for i in links:
        stack = [i]
        while stack:
            j = stack.pop()
            if j not in component:
                component[j] = component[i] if i in component else i
                stack += links[j]
    return {i: (len(links[i]), component[i], component[i] == i) for i in links}


@pytest.mark.parametrize("seed, few, block", [(1, 16, 1024), (2, 4, 10), (3, 2, 7)])
def test_near_vectors_equal_comparing_all_pairs(spark, seed, few, block):
    vectors = made_vectors(seed)
    found = polytope.near_vectors(embeddings(spark, vectors), recall=0.999999, few=few, block=block).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == brute_links(vectors, 0.95)


def test_pairs_at_the_threshold_are_found(spark):
    rng = np.random.default_rng(4)
    origins = [v / np.linalg.norm(v) for v in rng.normal(size=(1500, 32))]
    vectors = origins + [near(rng, v, math.acos(0.951)) for v in origins]
    found = polytope.near_vectors(embeddings(spark, vectors)).where("n_links > 0").count()
    assert found >= 0.99 * len(vectors)


def test_near_vectors_odd_tables(spark):
    table = embeddings(spark, [[1.0, 0.0], [1.0, 0.0]])
    assert polytope.near_vectors(table.limit(0)).count() == 0
    twice = polytope.near_vectors(table.union(table)).collect()
    assert sorted(map(tuple, twice)) == [(0, 1, 0, True)] * 2 + [(1, 1, 0, False)] * 2
    unnamed = polytope.near_vectors(table.selectExpr("cast(null as long) vec_id", "embedding")).collect()
    assert [tuple(r)[:3] for r in unnamed] == [(None, 0, None)] * 2


def brute_codes(vectors, parts, entries, rounds, scale):
    rows = {i: [math.floor(scale * float(np.float32(x))) for x in v] for i, v in enumerate(vectors)
            if v is not None and None not in list(v) and np.isfinite(v).all()}
    width = max(map(len, rows.values()))
    rows = {i: v + [0] * (width - len(v)) for i, v in rows.items()}
    size = width // parts
    cut = {i: [v[p * size:(p + 1) * size] for p in range(parts)] for i, v in rows.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        chosen = {i: [nearest(p, part)[1] for p, part in enumerate(v)] for i, v in cut.items()}
        for p in range(parts):
            for k in {c[p] for c in chosen.values()}:
                own = [cut[i][p] for i, c in chosen.items() if c[p] == k]
                books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    out = {i: [nearest(p, part) for p, part in enumerate(v)] for i, v in cut.items()}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return ({i: ("".join(f"{k:02x}" for _, k in v), sum(d for d, _ in v)) for i, v in out.items()},
            hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("entries, scale", [(16, 1024), (5, 3), (256, 1), (7, 1 << 24)])
def test_codes_equal_plain_rounds(spark, entries, scale):
    """Few distinct components make many ties; the last scale leaves the exact range of doubles."""
    vectors = made_vectors(6)
    found = codebooks.coded_vectors(embeddings(spark, vectors).repartition(3), parts=2, entries=entries,
                                    scale=scale).collect()
    codes, digest = brute_codes(vectors, 2, entries, 4, scale)
    assert {r.vec_id: (r.code, r.error) for r in found} == codes
    assert {r.codebooks_sha256 for r in found} == {digest}
    by_label = {}
    for i, (_, error) in codes.items():
        by_label[i % 3] = by_label.get(i % 3, 0) + error
    assert all(r.label_error == by_label[r.vec_id % 3] for r in found)


def test_codes_odd_tables(spark):
    table = embeddings(spark, [[1.0, 2.0, 3.0], None])
    assert codebooks.coded_vectors(table.limit(0)).count() == 0
    one = codebooks.coded_vectors(table).first()
    assert (one.vec_id, one.code, one.error) == (0, "00000000", 0)
    huge = codebooks.coded_vectors(embeddings(spark, [[3e38, 1.0], [-3e38, 1.0]]), parts=2, entries=1, rounds=0)
    assert huge.where("vec_id = 1").first().error == (2 * codebooks.LIMIT) ** 2


def test_trees_settle_tight_groups_whole():
    """Groups far apart are assigned by their cached sums, without comparing parts."""
    rng = np.random.default_rng(8)
    entries = np.arange(16)[:, None] * np.array([[1000, 1000]])
    points = np.repeat(entries, 64, axis=0) + rng.integers(0, 5, (1024, 2))
    whole, uncertain = codebooks.nearest(codebooks.BoxTree(points, 64), codebooks.entry_tree(entries))
    assert len(whole) == 16 and not uncertain
