"""Token counts by greedy longest match, without making the tokens.

A trie of the vocabulary gets failure links as in the linear-time WordPiece
method: where no entry continues a match, the link leads to the state that is
left once its longest tokens are taken off, and the number of these is known
beforehand. Links and trie together are one table of (state, byte) to (next
state, tokens taken off), so a byte costs one look-up. All words of a slice of
texts go through it side by side.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from feedlens.llm.words import find_words, kept_in_worker, slices

#: Stands for the end of a word; words hold no blanks.
END = 32


def vocabulary_bytes(definition: str) -> list[bytes]:
    """Entries of a byte-level vocabulary with word ends, as bytes with a blank for the end of a word."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that are written as themselves
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    out = []
    for token in json.loads(definition)["model"]["vocab"]:
        stem = token.removesuffix("</w>")
        out.append(bytes(byte[c] for c in stem) + bytes([END]) * (stem != token))
    return out


class Automaton:
    """``step[state, byte]`` is the next state and ``off[state, byte]`` how many tokens were taken off on the way."""

    def __init__(self, vocabulary: list[bytes]):
        children: list[dict[int, int]] = [{}]
        whole = [False]
        for token in vocabulary:
            at = 0
            for b in token:
                if b not in children[at]:
                    children[at][b] = len(children)
                    children.append({})
                    whole.append(False)
                at = children[at][b]
            whole[at] = bool(at)
        self.step = np.zeros((len(children), 256), np.int32)
        self.off = np.zeros((len(children), 256), np.uint16)
        self.off[0] = 1  # a byte that no entry starts with is a token of its own
        fail = np.zeros(len(children), np.int32)
        taken = np.zeros(len(children), np.int64)
        rest = [0]  # states by depth, the root first
        for state in rest:
            if state:
                self.step[state] = self.step[fail[state]]
                self.off[state] = self.off[fail[state]] + taken[state]
            for b, child in children[state].items():
                if whole[child]:
                    taken[child] = 1
                elif state:
                    fail[child] = self.step[fail[state], b]
                    taken[child] = taken[state] + self.off[fail[state], b]
                else:
                    taken[child] = 1  # the start of entries, but none itself
            for b, child in children[state].items():
                self.step[state, b], self.off[state, b] = child, 0
            rest.extend(children[state].values())
        self.left = taken.copy()  # tokens in what a state has matched
        for state in rest:
            if state and fail[state]:
                self.left[state] += self.left[fail[state]]

    def counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens in each word ``data[s:e]`` with its end."""
        order = np.argsort(starts - ends, kind="stable")  # the longest first, so that those still going on lead
        starts, sizes = starts[order], (ends - starts)[order]
        state, taken = np.zeros(len(order), np.int32), np.zeros(len(order), np.int64)
        going = len(order)
        for i in range(int(sizes[0]) if going else 0):
            going = np.searchsorted(-sizes[:going], -i, "left")
            byte = data[starts[:going] + i]
            taken[:going] += self.off[state[:going], byte]
            state[:going] = self.step[state[:going], byte]
        taken += self.off[state, END] + self.left[self.step[state, END]]
        out = np.empty_like(taken)
        out[order] = taken
        return out


def token_counts(docs: DataFrame, definition: str) -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` of each whole text, its words in lower case A-Z.

    NULL and empty texts have none. Every input row gives one row, repeated or not.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = kept_in_worker(("piece_counts", hash(definition)), lambda: Automaton(vocabulary_bytes(definition)))
        lower = np.arange(256, dtype=np.uint8)
        lower[65:91] += 32
        for batch in batches:
            for part in slices(batch):
                words = find_words(part["text"])
                each = automaton.counts(lower[words.data], words.starts, words.ends)
                total = np.r_[0, np.cumsum(each)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(words.first)), pa.array(np.diff(total[words.first]))],
                    ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(count, "doc_id long, n_words long, n_tokens long")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
