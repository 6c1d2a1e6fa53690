"""A quality classifier: boosted trees over document statistics.

Statistics of every document are computed once.  Spark's gradient-boosted trees,
which split on histograms of the features, learn from all labelled rows; the
fitted trees are then flattened into arrays, and whole batches of documents
walk down all trees at once in numpy.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.words import Shared, settle, utf8

FEATURES = ("log_words", "word_length", "distinct_words", "top_word", "distinct_pairs", "line_words",
            "distinct_lines", "upper", "digits", "symbols", "stops", "exclaims", "bars", "spaces")

_UPPER, _DIGITS, _SYMBOLS = (bytes(range(65, 91)), b"0123456789", b"#*$%&<>=~^_{}[]\\@")


def statistics(text: bytes) -> tuple[float, ...]:
    """The features of one text, in the order of ``FEATURES``."""
    words = text.split()
    n, size = len(words) or 1, len(text) or 1
    counts = Counter(words)
    lines = text.split(b"\n")

    def share(characters: bytes) -> float:
        return (len(text) - len(text.translate(None, characters))) / size

    return (np.log1p(len(words)), sum(map(len, words)) / n, len(counts) / n,
            max(counts.values(), default=0) / n, len(set(zip(words, words[1:]))) / n,
            n / len(lines), len(set(lines)) / len(lines), share(_UPPER), share(_DIGITS),
            share(_SYMBOLS), share(b".,;:"), share(b"!?"), share(b"|"), share(b" \t\n\r"))


class FlatTrees:
    """Decision trees as arrays: feature, threshold, children and value of every node."""

    def __init__(self, model: GBTClassificationModel):
        nodes: list[list] = []

        def add(node) -> int:
            place = len(nodes)
            nodes.append([0, np.inf, place, place, node.prediction()])
            if node.subtreeDepth():
                split = node.split()
                nodes[place][:2] = split.featureIndex(), split.threshold()
                nodes[place][2] = add(node.leftChild())
                nodes[place][3] = add(node.rightChild())
            return place

        self.roots = np.array([add(tree._call_java("rootNode")) for tree in model.trees])
        self.weights = np.array(model.treeWeights)
        self.depth = max(tree.depth for tree in model.trees)
        feature, threshold, left, right, value = zip(*nodes)
        self.feature, self.left, self.right = map(np.array, (feature, left, right))
        self.threshold, self.value = np.array(threshold), np.array(value)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row; a leaf leads to itself."""
        at = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        rows = np.arange(len(features))[:, None]
        for _ in range(self.depth):
            goes_left = features[rows, self.feature[at]] <= self.threshold[at]
            at = np.where(goes_left, self.left[at], self.right[at])
        return 1 / (1 + np.exp(-2 * (self.value[at] @ self.weights)))


def document_statistics(docs: DataFrame) -> DataFrame:
    """``(doc_id, features)``; a null text counts as empty."""
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "features": pa.array([statistics(text) for text in utf8(batch.column("text"))],
                                     pa.list_(pa.float64()))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, features array<double>")


def score_quality(docs: DataFrame, labels: DataFrame, held_out: str = "false",
                  trees: int = 12, depth: int = 3, seed: int = 7) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``; the score is the probability of label 1.

    ``labels`` has ``doc_id`` and ``quality``; rows for which the SQL condition
    ``held_out`` holds are never learned from.  ``predicted`` is 1 from a score
    of 0.7 on.

    Null and empty texts are scored by their statistics like any other; rows
    are scored one by one, so repeated rows give repeated results.  Without
    labels of both kinds there is nothing to learn and every score is the
    share of label 1 (0.5 without any label).
    """
    split = F.coalesce(F.expr(held_out), F.lit(False))
    stats = settle(document_statistics(docs), "document-statistics").withColumn("held_out", split)
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"),
                           F.col("quality").cast("double").alias("label"))
             .where("label is not null").groupBy("doc_id").agg(F.max("label").alias("label")))
    training = (stats.where("not held_out").join(known, "doc_id")
                .select("label", array_to_vector("features").alias("features")))
    share, kinds = training.agg(F.avg("label"), F.count_distinct("label")).first()
    if kinds < 2:
        constant = 0.5 if share is None else share
        return stats.select("doc_id", "held_out", F.lit(constant).alias("score"),
                            F.lit(int(constant >= 0.7)).alias("predicted"))
    model = GBTClassifier(featuresCol="features", labelCol="label", maxIter=trees, maxDepth=depth,
                          maxBins=64, stepSize=0.3, seed=seed).fit(training)
    flat = Shared(docs.sparkSession, FlatTrees(model))

    def run(batches):
        for batch in batches:
            column = batch.column("features")
            features = column.flatten().to_numpy().reshape(len(column), len(FEATURES))
            score = flat.value.probability(features)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                "score": pa.array(score), "predicted": pa.array((score >= 0.7).astype(np.int32))})

    return stats.select("doc_id", "held_out", "features").mapInArrow(
        run, "doc_id long, held_out boolean, score double, predicted int")
