"""Removal of passages that stand earlier in the corpus.

Of every run of 20 words, the five-word run with the smallest hash is an anchor.
Equal runs have equal anchors, so anchors alone, an eighth of the words, tell
which runs may occur twice: those whose anchor does. These are hashed whole and
grouped by their hashes, which tells where each stands first. Overlapping
repeated runs make up the maximal repeat, and all of it goes except where it
stands first.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from feedlens.llm.words import Words, find_words, mixed, runs_of, slices, span_hashes
from feedlens.sources.lake import save_table

SEED = 5


class Windows:
    """All runs of ``width`` words of some texts: their text, first word, hash and anchor."""

    def __init__(self, words: Words, width: int):
        self.hashes, self.begin = runs_of(words, width, short=False) if len(words.hashes) else (
            np.empty(0, np.uint64), np.empty(0, np.int64))
        self.text = np.searchsorted(words.first, self.begin, "right") - 1
        every = np.arange(len(words.hashes))
        seeds = span_hashes(mixed(words.hashes, 7), every, np.minimum(every + SEED, len(every)))
        # The leftmost smallest of ever longer stretches of seeds, as long as a window has.
        place, held = every, 1
        while held < width - SEED + 1:
            step = min(held, width - SEED + 1 - held)
            later = place[step:]
            place = np.where(seeds[later] < seeds[place[:-step]], later, place[:-step])
            held += step
        at = place[self.begin] if len(self.begin) else self.begin
        self.anchors, self.anchor_of = np.unique(at, return_inverse=True)  # by place; windows share them
        self.anchor_text = np.searchsorted(words.first, self.anchors, "right") - 1
        self.anchor_hashes = seeds[self.anchors]

    def seeded(self, lists: pa.Array) -> np.ndarray:
        """Which windows have an anchor that is in their text's list."""
        return _in_lists(self.anchor_hashes, self.anchor_text, lists)[self.anchor_of] if len(self.begin) \
            else np.empty(0, bool)

    def again(self) -> np.ndarray:
        """Which windows stand earlier in their own text."""
        own = _of_text(self.hashes, self.text)
        order = np.argsort(own, kind="stable")
        out = np.zeros(len(own), bool)
        out[order[1:]] = own[order[1:]] == own[order[:-1]]
        return out


def _of_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    return hashes ^ mixed(text.astype(np.uint64), 8)


def _in_lists(hashes: np.ndarray, text: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each hash is in the list of its text; ``lists`` has one for each text, or NULL."""
    owner = pa.compute.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    listed = pa.compute.list_flatten(lists).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return np.isin(_of_text(hashes, text), _of_text(listed, owner))


def without_repeats(docs: DataFrame, stage: str, width: int = 20) -> DataFrame:
    """The documents with ``__n_words``, ``__n_removed`` and ``__kept``, the words that stay, joined by blanks.

    A word goes if it lies in a run of ``width`` words that also starts earlier:
    in a document of smaller ``doc_id``, or further up in the same one. Runs are
    judged on the input, not on what is left of it. A NULL or empty text has no
    words. Rows that share a ``doc_id``, or have none, lose nothing to each
    other; a NULL id comes before all others. Other columns may have any names.
    """
    keyed = docs.withColumn("__doc", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)))

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = Windows(find_words(part["text"]), width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.anchor_hashes.view(np.int64)), part["__doc"].take(pa.array(found.anchor_text))],
                    ["anchor", "__doc"])

    def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = Windows(find_words(part["text"]), width)
                wanted = found.seeded(part["__anchors"]) & ~found.again()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.hashes[wanted].view(np.int64)), part["__doc"].take(pa.array(found.text[wanted]))],
                    ["window", "__doc"])

    @F.arrow_udf("struct<n_words: long, n_removed: long, kept: string>")
    def clean(text: pa.Array, anchors: pa.Array, firsts: pa.Array) -> pa.Array:
        n_words, n_removed, kept = [], [], []
        for part in slices(pa.RecordBatch.from_arrays([text, anchors, firsts], ["text", "anchors", "firsts"])):
            words = find_words(part["text"])
            found = Windows(words, width)
            gone = found.again() | found.seeded(part["anchors"]) & ~_in_lists(found.hashes, found.text, part["firsts"])
            begin = found.begin[gone]
            cover = np.bincount(begin, minlength=len(words.hashes) + 1) \
                - np.bincount(begin + width, minlength=len(words.hashes) + 1)
            stays = np.cumsum(cover)[:-1] == 0
            for i, held in enumerate(part["text"]):
                own = stays[words.first[i]:words.first[i + 1]]
                n_words.append(len(own))
                n_removed.append(len(own) - int(own.sum()))
                kept.append(b" ".join(compress((held.as_py() or "").encode().split(), own.tolist())))
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                           pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "kept"])

    anchors = save_table(keyed.select("__doc", "text").mapInArrow(find_anchors, "anchor long, __doc long"),
                         f"{stage}/anchors")
    shared = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    seeds = save_table(anchors.join(shared, "anchor").groupBy("__doc").agg(F.collect_set("anchor").alias("__anchors")),
                       f"{stage}/seeds")
    # Both joins below read the texts from one shuffle.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = keyed.repartition(partitions, "__doc")
    windows = dealt.join(seeds, "__doc").mapInArrow(find_windows, "window long, __doc long")
    firsts = windows.groupBy("window").agg(F.min("__doc").alias("__doc")) \
        .groupBy("__doc").agg(F.collect_list("window").alias("__firsts"))
    # Not to be repeated: a filter on the outcome would otherwise be moved below it and clean every text once more.
    once = clean.asNondeterministic()
    cleaned = dealt.join(seeds, "__doc", "left").join(firsts, "__doc", "left") \
        .withColumn("__clean", once("text", "__anchors", "__firsts"))
    return cleaned.select(*docs.columns, F.col("__clean.n_words").alias("__n_words"),
                          F.col("__clean.n_removed").alias("__n_removed"), F.col("__clean.kept").alias("__kept"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
