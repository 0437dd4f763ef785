"""Fingerprints of texts that add up from those of their paragraphs.

A fingerprint is a sum of wide vectors, one hashed from each paragraph, modulo
powers of two. So it does not depend on the order of paragraphs, and it follows
an insertion or deletion by adding or subtracting one vector. Four lanes of 64
bits tell different texts apart; 128 lanes of 32 bits count the paragraph's
three-word runs with random signs, so that the angle between two fingerprints
tells how much text they share.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, functions as F

from feedlens.llm.key_ranges import deal_out, with_range
from feedlens.llm.words import find_words, mixed, runs_of, slices, span_hashes

IDENTITY_LANES = 4
COUNT_LANES = 128


def vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The identity lanes (modulo 2^64) and the signed counting lanes (modulo 2^32) of each text."""
    words = find_words(pa.array(texts, pa.large_string()))
    breaks = np.flatnonzero(words.data == 10)
    starts = np.sort(np.r_[words.offsets[:-1], breaks + 1])
    ends = np.sort(np.r_[words.offsets[1:], breaks])
    text_of = np.repeat(np.arange(len(texts)), 1 + np.diff(np.searchsorted(breaks, words.offsets)))
    paragraphs = span_hashes(mixed(np.arange(256, dtype=np.uint64), 4)[words.data], starts, ends)
    opening = np.searchsorted(text_of, np.arange(len(texts)))
    identity = np.stack([np.add.reduceat(mixed(paragraphs, 10 + i), opening) for i in range(IDENTITY_LANES)], axis=1)
    if not len(words.hashes):
        return identity, np.zeros((len(texts), COUNT_LANES), np.int32)
    runs, begin = runs_of(words, 3, np.r_[np.searchsorted(words.starts, starts), len(words.starts)])
    text = np.searchsorted(words.first, begin, "right") - 1
    lane = text * COUNT_LANES + (runs % np.uint64(COUNT_LANES)).astype(np.int64)
    sign = np.where(runs >> np.uint64(63), 1.0, -1.0)
    counts = np.bincount(lane, sign, len(texts) * COUNT_LANES).reshape(-1, COUNT_LANES)
    return identity, counts.astype(np.int64).astype(np.int32)


def written(identity: np.ndarray, counts: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal text."""
    return [a.tobytes().hex() + b.tobytes().hex() for a, b in zip(identity.astype(">u8"), counts.astype(">i4"))]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """0 to 1 for each pair: the cosine of the counting lanes, 1 for equal fingerprints."""
    x, y = a[1].astype(np.float64), b[1].astype(np.float64)
    size = np.sqrt((x * x).sum(1) * (y * y).sum(1))
    cosine = np.clip((x * y).sum(1) / np.where(size > 0, size, 1), 0, 1)
    return np.where((a[0] == b[0]).all(1) & (a[1] == b[1]).all(1), 1.0, cosine)


def spliced(text: str, other: str) -> str:
    """``text`` with its last half replaced by the beginning of ``other``."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its splice with the next one, and how like they are.

    The next text is that of the next ``doc_id``, after the last the first.
    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next. NULL texts count as empty, NULL ids come last, and
    rows of one id are in the order of their texts. A lone text follows itself.
    """
    ranged = with_range(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                    F.coalesce("text", F.lit("")).alias("text")), "doc_id", "range")
    # The text that follows a range is the first of the next: one row for each range, however many texts there are.
    firsts = ranged.groupBy("range").agg(F.min("doc_id").alias("first_id"))
    order = Window.partitionBy(F.lit(0)).orderBy("range")
    before = firsts.select("first_id", F.col("range").alias("own"), F.coalesce(
        F.lag("range").over(order), F.last("range").over(order.rowsBetween(0, Window.unboundedFollowing))).alias("to"))
    heads = ranged.join(F.broadcast(before), (F.col("range") == F.col("own"))
                        & F.col("doc_id").eqNullSafe(F.col("first_id"))).groupBy("to").agg(F.min("text").alias("text"))
    rows = ranged.withColumn("follows", F.lit(False)).unionByName(
        heads.select(F.lit(None).cast("long").alias("doc_id"), "text", F.col("to").alias("range"),
                     F.lit(True).alias("follows")))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = [], []  # the last row stays until the next one is there
        for batch in batches:
            for part in slices(batch):
                ids += part["doc_id"].to_pylist()
                texts += part["text"].to_pylist()
                if len(texts) > 1:
                    own = vectors(texts)
                    this, following = [x[:-1] for x in own], [x[1:] for x in own]
                    edits = [spliced(a, b) for a, b in zip(texts, texts[1:])]
                    edited = vectors(edits)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(ids[:-1], pa.int64()), "n_chars": pa.array(map(len, texts[:-1]), pa.int64()),
                        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edits],
                        "fingerprint": written(*this), "edited_fingerprint": written(*edited),
                        "near_edited": likeness(this, edited), "near_next": likeness(this, following)})
                    ids, texts = ids[-1:], texts[-1:]

    return deal_out(rows, "range", "follows", F.col("doc_id").asc_nulls_last(), "text") \
        .select("doc_id", "text").mapInArrow(pairs, "doc_id long, n_chars long, edited_sha256 string, "
                                             "fingerprint string, edited_fingerprint string, near_edited double, "
                                             "near_next double")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
