"""A quality score for texts: gradient-boosted trees over statistics of each document.

Spark ML grows the trees from histograms of the labelled documents' statistics.
They are then laid out as flat arrays, so that a task takes all its documents
through all trees at once, a level at a time.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

from feedlens.llm.words import Words, find_words, runs_of, slices
from feedlens.sources.lake import save_table

#: Bytes by class; all others belong to letters beyond ASCII.
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:?'\"()-", b"!", b"|",
            b"#$%&*+/<=>@[\\]^_`{}~", b" \t\r\v\f", b"\n"]


def _distinct(hashes: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """How many different hashes each group has."""
    order = np.lexsort((hashes, group))
    hashes, group = hashes[order], group[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (group[1:] != group[:-1])] if len(order) else np.empty(0, bool)
    return np.bincount(group[new], minlength=groups)


def statistics(texts: pa.Array) -> np.ndarray:
    """A row for each text: sizes, shares of character classes, and how much repeats; all 0 without words."""
    words: Words = find_words(texts)
    n = len(texts)
    kind = np.full(256, len(_CLASSES), np.int64)
    for i, members in enumerate(_CLASSES):
        kind[list(members)] = i
    size = np.diff(words.offsets)
    classes = np.bincount(np.repeat(np.arange(n) * (len(_CLASSES) + 1), size) + kind[words.data],
                          minlength=n * (len(_CLASSES) + 1)).reshape(n, -1)
    count = np.diff(words.first)
    text = np.repeat(np.arange(n), count)
    length = (words.ends - words.starts).astype(float)
    mean = np.bincount(text, length, n) / np.maximum(count, 1)
    spread = np.sqrt(np.maximum(np.bincount(text, length ** 2, n) / np.maximum(count, 1) - mean ** 2, 0))
    marked = np.bincount(text, kind[words.data[words.ends - 1]] > 2, n)
    runs, begin = runs_of(words, 3) if len(text) else (words.hashes, text)
    of_run = text[begin]
    per_word = np.maximum(count, 1)
    return np.column_stack([
        np.log1p(count), mean, spread, classes / np.maximum(size, 1)[:, None], marked / per_word,
        classes[:, -2] / per_word, _distinct(words.hashes, text, n) / per_word,
        _distinct(runs, of_run, n) / np.maximum(np.bincount(of_run, minlength=n), 1)])


@dataclass(frozen=True)
class Trees:
    """Nodes of all trees end to end; a leaf leads to itself. ``roots`` says where each tree begins."""
    roots: np.ndarray
    depth: int
    feature: np.ndarray
    bound: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float = 0.0

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The likelihood of label 1 for each row of statistics."""
        at = np.tile(self.roots, (len(rows), 1))
        row = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = np.where(rows[row, self.feature[at]] <= self.bound[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-2 * (self.base + self.value[at].sum(1))))


def flattened(nodes: list, weights: list[float], depth: int) -> Trees:
    """Trees from the nodes that Spark ML saves: (treeID, nodeData) rows."""
    nodes = sorted(nodes, key=lambda r: (r["treeID"], r["nodeData"]["id"]))
    tree = np.array([r["treeID"] for r in nodes])
    data = [r["nodeData"] for r in nodes]
    roots = np.searchsorted(tree, np.arange(len(weights)))
    own, first = np.arange(len(nodes)), roots[tree]
    inner = np.array([d["leftChild"] >= 0 for d in data])
    return Trees(
        roots, depth, np.array([max(d["split"]["featureIndex"], 0) for d in data]),
        np.array([d["split"]["leftCategoriesOrThreshold"][0] if i else 0.0 for d, i in zip(data, inner)]),
        np.where(inner, first + [d["leftChild"] for d in data], own),
        np.where(inner, first + [d["rightChild"] for d in data], own),
        np.where(inner, 0.0, [d["prediction"] for d in data]) * np.array(weights)[tree])


def in_holdout(doc_id: Column) -> Column:
    """A fifth of all ids, by a checksum, is never learnt from; a NULL id is not in it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, stage: str, trees: int = 20, depth: int = 4) -> Trees:
    """Learn ``labels.quality`` from all labelled documents outside the holdout.

    NULL labels are left out; repeated rows count as often as they occur. With
    labels of one kind only, or none, every text gets the same score.
    """
    @F.arrow_udf("array<double>")
    def describe(text: pa.Array) -> pa.Array:
        rows = np.concatenate([statistics(p["text"]) for p in slices(pa.RecordBatch.from_arrays([text], ["text"]))])
        return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())

    described = save_table(docs.where(~in_holdout(F.col("doc_id"))).select("doc_id", describe("text").alias("x")),
                           f"{stage}/statistics")
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("double").alias("label"))
    examples = save_table(described.join(known, "doc_id").select(array_to_vector("x").alias("features"), "label"),
                          f"{stage}/examples")
    kinds = {r["label"]: r["n"] for r in examples.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(kinds) < 2:
        leaf = np.zeros(1, np.int64)
        return Trees(leaf, 0, leaf, leaf, leaf, leaf, leaf.astype(float),
                     3.0 * (1.0 in kinds) - 3.0 * (0.0 in kinds))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, maxBins=64, seed=1).fit(examples)
    model.write().save(f"{stage}/model")
    nodes = docs.sparkSession.read.parquet(f"{stage}/model/data").collect()  # at most 2^(depth + 1) for each tree
    return flattened(nodes, model.treeWeights, depth)


def scorer(model: Trees):
    """A column function that scores whole texts; NULL counts as empty."""
    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([text], ["text"]))
        return pa.array(np.concatenate([model.scores(statistics(p["text"])) for p in parts]))

    return score


cloudpickle.register_pickle_by_value(sys.modules[__name__])
