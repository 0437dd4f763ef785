"""Byte-pair encoding of whole texts by a table of ranks, and decoding.

A pre-token is read as Latin-1 text, one character for each byte, so that an
Aho-Corasick automaton finds every vocabulary entry in it in one pass. From the
longest match at each place the encoder goes forward, and back to a shorter
one where two neighbours could not stand side by side after merging. Whether
two tokens can is worked out once for each pair. The result equals repeated
merging of the lowest-ranked pair, in time linear in the pre-token's length.
"""

from __future__ import annotations

import base64
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from feedlens.llm.words import kept_in_worker

#: How texts are cut into pre-tokens, as published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries kept in a worker; all are forgotten when there are more, which bounds its memory.
MOST_KEPT = 700_000

_NEVER = 1 << 62
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ž]+)([!-&(-/:-@[-`{-~]*)")  # letters, then ASCII marks but no apostrophe
_DOUBLE = re.compile(r"\s\s").search


class Merges:
    """The vocabulary, how each token came about, and which tokens can be neighbours."""

    def __init__(self, ranks: str):
        import ahocorasick
        self.rank = {base64.b64decode(a).decode("latin-1"): int(b) for a, b in map(str.split, ranks.splitlines())}
        self.text = {v: k for k, v in self.rank.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.shorter: dict[int, int | None] = {}
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        usable = set()
        for token in sorted(self.rank, key=len):
            own = self.rank[token]
            if len(token) > 1:
                halves = self._merged(token, own)
                if len(halves) != 2:
                    continue  # merging never makes it out of a longer text
                self.parts[own] = (self.rank[halves[0]], self.rank[halves[1]])
            usable.add(token)
            self.automaton.add_word(token, own)
            self.shorter[own] = next((self.rank[token[:n]] for n in range(len(token) - 1, 0, -1)
                                      if token[:n] in usable), None)
        self.automaton.make_automaton()

    def _merged(self, text: str, below: int) -> list[str]:
        """``text`` after all merges that make tokens of a rank under ``below``."""
        parts = list(text)
        while len(parts) > 1:
            rank, at = min((self.rank.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def can_follow(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens ends with just these two.

        Goes back through the merges that made them, latest first. At each point
        the pieces that touch must not have had a merge of their own due
        before the merge that was undone last; of equal ones the leftmost is due.
        """
        known = self.neighbours.get((left, right))
        if known is None:
            a, b, due, known = left, right, _NEVER, True
            while True:
                if self.rank.get(self.text[a] + self.text[b], _NEVER) < due:
                    known = False
                    break
                made_a, made_b = a if a in self.parts else -1, b if b in self.parts else -1
                if made_a < 0 and made_b < 0:
                    break
                if made_a > made_b:
                    due, a = made_a, self.parts[a][1]
                else:
                    due, b = made_b + 1, self.parts[b][0]
            self.neighbours[left, right] = known
        return known

    def encode(self, piece: str) -> list[int]:
        """The tokens of one pre-token, whose bytes are given as Latin-1 text."""
        whole = self.rank.get(piece)
        if whole is not None:
            return [whole]
        text, shorter = self.text, self.shorter
        longest = {}
        for end, token in self.automaton.iter(piece):  # by end, so the longest from each start comes last
            longest[end + 1 - len(text[token])] = token
        path: list[int] = []
        dead: set[int] = set()
        at, token = 0, longest[0]
        while at < len(piece):
            while token is not None and (at + len(text[token]) in dead
                                         or path and not self.can_follow(path[-1], token)):
                token = shorter[token]
            if token is None:
                dead.add(at)
                at -= len(text[path[-1]])
                token = shorter[path.pop()]
            else:
                path.append(token)
                at += len(text[token])
                token = longest.get(at)
        return path


class ChunkTokens(dict):
    """Tokens of a blank-separated chunk with the blank before it, as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: str):
        import regex
        self.merges = Merges(ranks)
        self.cut = regex.compile(PATTERN).findall
        self.pieces: dict[str, bytes] = {}
        self.bytes = {k: v.encode("latin-1") for k, v in self.merges.text.items()}

    def __missing__(self, chunk: str) -> bytes:
        if len(self) > MOST_KEPT:
            self.clear()
            self.pieces.clear()
            self.merges.neighbours.clear()
        plain = _PLAIN.fullmatch(chunk)
        if plain:
            ids = self.piece(" " + plain[1]) + (self.piece(plain[2]) if plain[2] else b"")
        else:
            ids = self.exactly(chunk if chunk[:1] == "\n" else " " + chunk)
        self[chunk] = ids
        return ids

    def piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            tokens = self.merges.encode(piece.encode().decode("latin-1"))
            ids = self.pieces[piece] = b"".join(t.to_bytes(4, "little") for t in tokens)
        return ids

    def exactly(self, text: str) -> bytes:
        return b"".join(map(self.piece, self.cut(text)))

    def of(self, text: str) -> bytes:
        """The tokens of a whole text.

        Where white space never comes twice in a row, each blank or line feed
        opens a pre-token, so the chunks between them can be encoded apart.
        """
        if _DOUBLE(text):
            return self.exactly(text)
        first, *rest = text.replace("\n", " \n").split(" ")
        return self.exactly(first) + b"".join(map(self.__getitem__, rest))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes.__getitem__, memoryview(ids).cast("I")))


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: the tokens of each whole text as binary and the bytes that they decode to.

    ``ids`` holds little-endian unsigned 32-bit integers. NULL and empty texts
    have none. Every input row gives one row, repeated or not.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = kept_in_worker(("byte_bpe", hash(ranks)), lambda: ChunkTokens(ranks))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [memory.of(t.as_py() or "") for t in part["text"]]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(ids, pa.binary()), pa.array(map(memory.decode, ids), pa.binary())],
                    ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(encode, "doc_id long, ids binary, decoded binary")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
