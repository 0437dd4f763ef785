"""Hard negatives: for an anchor and each of its positives, the rows of other labels that score a little lower.

Vectors are packed into tiles, whole matrices in a row. Every tile of anchors
meets every tile of candidates once, in a join on the split that the candidates
belong to, and a tile's scores come from Strassen's recursive multiplication in
64-bit integers. Of each product only the first few of every anchor leave the
task. Such short lists merge: the first of all are among the first of each.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, functions as F

from feedlens.llm.key_ranges import range_count
from feedlens.sources.lake import save_table

#: Rows of a tile: scores of one product take 8 MB.
CANDIDATES, ANCHORS = 4096, 256
SCALE = 256.0
_SMALL = 32  # matrices that are not cut further

TILE = "width int, ids binary, labels binary, cells binary, goals binary"


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product modulo 2^64, by Strassen's seven products of halves; odd sizes are padded with zeros."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= _SMALL:
        return a @ b
    if m % 2 or k % 2:
        a = np.pad(a, ((0, m % 2), (0, k % 2)))
    if k % 2 or n % 2:
        b = np.pad(b, ((0, k % 2), (0, n % 2)))
    h, i, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:h, :i], a[:h, i:], a[h:, :i], a[h:, i:]
    b11, b12, b21, b22 = b[:i, :j], b[:i, j:], b[i:, :j], b[i:, j:]
    out = np.empty((2 * h, 2 * j), np.int64)
    both = product(a11 + a22, b11 + b22)
    low, right = product(a21 + a22, b11), product(a11, b12 - b22)
    left, high = product(a22, b21 - b11), product(a11 + a12, b22)
    out[:h, :j] = both + left - high + product(a12 - a22, b21 + b22)
    out[:h, j:] = right + high
    out[h:, :j] = low + left
    out[h:, j:] = both - low + right + product(a21 - a11, b11 + b12)
    return out[:m, :n]


def first(scores: np.ndarray, count: int) -> np.ndarray:
    """Where the ``count`` highest scores stand, highest first; of equal ones the earlier come first."""
    if len(scores) > count:
        at = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    else:
        at = np.arange(len(scores))
    return at[np.argsort(-scores[at], kind="stable")][:count]


def whole_numbers(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``floor(256 * x)`` of all components as a matrix, short vectors ending in zeros, and which vectors are sound."""
    sizes = pa.compute.fill_null(pa.compute.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    start = np.r_[0, np.cumsum(sizes)]
    odd = np.r_[0, np.cumsum(~np.isfinite(flat))]
    sound = (odd[start[1:]] == odd[start[:-1]]) & vectors.is_valid().to_numpy(zero_copy_only=False)
    cells = np.zeros((len(sizes), max(sizes, default=0)), np.int64)
    place = np.arange(len(flat)) - np.repeat(start[:-1], sizes)
    whole = np.clip(np.floor(SCALE * np.nan_to_num(flat)), -2.0**62, 2.0**62)
    cells[np.repeat(np.arange(len(sizes)), sizes), place] = whole.astype(np.int64)
    return cells, sound


def tiles(rows: DataFrame, most: int) -> DataFrame:
    """Rows (``id``, ``label``, ``vector``, ``goals``) as matrices of up to ``most``, each in the order of its ids."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, most) for whole in batches for at in range(0, whole.num_rows, most)):
            cells, sound = whole_numbers(batch["vector"])
            ids, labels = (pa.compute.fill_null(batch[c], 0).to_numpy() for c in ("id", "label"))
            keep = np.flatnonzero(sound & batch["id"].is_valid().to_numpy(zero_copy_only=False)
                                  & batch["label"].is_valid().to_numpy(zero_copy_only=False))
            keep = keep[np.argsort(ids[keep], kind="stable")]
            if len(keep):
                goals = [batch["goals"][int(i)].as_py() for i in keep]
                wide = max(map(len, goals))
                goals = np.array([g + [-1] * (wide - len(g)) for g in goals], np.int64)
                columns = [[cells.shape[1]], *([x.tobytes()] for x in (ids[keep], labels[keep], cells[keep], goals))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(columns)],
                    ["width", "ids", "labels", "cells", "goals"])

    return rows.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                       "vector", "goals").mapInArrow(pack, TILE)


def _matrix(row: dict, width: int) -> tuple[np.ndarray, ...]:
    ids, labels, goals = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels", "goals"))
    cells = np.frombuffer(row["cells"], np.int64).reshape(len(ids), -1)
    return ids, labels, np.pad(cells, ((0, 0), (0, width - cells.shape[1]))), goals.reshape(len(ids), -1)


def scored(anchors: DataFrame, candidates: DataFrame, count: int, low: int, high: int) -> DataFrame:
    """``(anchor_id, goal, id, score)``: the first candidates of each anchor, in every pair of tiles.

    An anchor with goals gets ``count`` rows of other labels for each goal, those from ``low`` to ``high``
    percent of it. One without gets ``count`` rows of its own label, itself left out; their goal is NULL.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            one, other = pair["anchors"], pair["candidates"]
            width = max(one["width"], other["width"])
            own, own_labels, a, goals = _matrix(one, width)
            ids, labels, b, _ = _matrix(other, width)
            out = []
            for i, scores in enumerate(product(a, b.T)):
                alike = labels == own_labels[i]
                if not goals.shape[1]:
                    found = [(None, np.flatnonzero(alike & (ids != own[i])))]
                else:
                    found = [(g, np.flatnonzero(~alike & (scores >= -(-low * g // 100)) & (scores <= high * g // 100)))
                             for g in goals[i].tolist() if g >= 0]
                for goal, at in found:
                    at = at[first(scores[at], count)]
                    out += [(own[i], goal, x, s) for x, s in zip(ids[at].tolist(), scores[at].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)] if out else
                                             [pa.array([], pa.int64())] * 4, ["anchor_id", "goal", "id", "score"])

    # Anchors go to every split, candidates to one. The tasks are long for their few bytes: as many as there are splits.
    splits = max(1, min(range_count(candidates), candidates.count()))
    left = anchors.select(F.struct(*anchors.columns).alias("anchors"),
                          F.explode(F.sequence(F.lit(0), F.lit(splits - 1))).alias("split")).repartition(splits, "split")
    right = candidates.select(F.struct(*candidates.columns).alias("candidates"),
                              F.pmod(F.xxhash64("ids"), F.lit(splits)).cast("int").alias("split")).repartition(splits, "split")
    return right.join(left, "split").select("anchors", "candidates") \
        .mapInArrow(compare, "anchor_id long, goal long, id long, score long")


def _ranked(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The first ``count`` rows for each of ``keys`` over all tiles, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(vectors: DataFrame, is_anchor, stage: str, positives: int = 5, negatives: int = 10, low: int = 30,
         high: int = 90) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for rows ``(id, label, vector)``.

    A score is the inner product of two vectors, each component first becoming
    ``floor(256 * x)``; it is exact where it fits 64 bits. Higher scores come
    first, then smaller ids. Anchors are the rows where ``is_anchor`` holds;
    the first ``positives`` rows of the same label are an anchor's positives, and for
    each the first ``negatives`` rows of other labels count that score from ``low``
    to ``high`` percent of it. An anchor or positive without any has no row.

    Rows without an id, a label or a vector take no part, nor do vectors with a
    NULL or non-finite component; a short vector ends in zeros. Repeated rows
    count each, but an id is never its own positive and is an anchor once: with
    its least label and vector.
    """
    rows = vectors.select("id", "label", "vector", F.array().cast("array<long>").alias("goals"))
    candidates = save_table(tiles(rows, CANDIDATES), f"{stage}/candidates")
    # Only sound rows compete to be an id's anchor.
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    anchors = save_table(rows.where(is_anchor & F.col("label").isNotNull() & sound).groupBy("id").agg(
        F.min(F.struct("label", "vector", "goals")).alias("row")).select("id", "row.*"), f"{stage}/anchors")

    near = _ranked(scored(tiles(anchors, ANCHORS), candidates, positives, low, high), ["anchor_id"], positives)
    near = save_table(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("goal")),
                      f"{stage}/positives")
    goals = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("goal").alias("goals"))
    aimed = tiles(anchors.drop("goals").join(goals, "id"), ANCHORS)
    far = _ranked(scored(aimed, candidates, negatives, low, high), ["anchor_id", "goal"], negatives)
    return far.join(near, ["anchor_id", "goal"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), F.col("goal").alias("positive_score"),
        F.col("score").alias("negative_score"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
