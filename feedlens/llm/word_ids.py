"""Token ids of whole texts by a ``tokenizers`` vocabulary that drops white space.

Such a tokenizer never lets a token cross a blank, so the ids of a text are
those of its blank-separated chunks, one after another. Many texts are encoded
at once: each different chunk is looked up once for all of them, as a word and
the marks after it. Each Python worker keeps the ids of the short words and
other chunks it has met; new ones go through the library.
"""

from __future__ import annotations

import re
import sys
from codecs import charmap_decode
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from feedlens.llm.words import kept_in_worker

#: Texts are best encoded in slices of about so many bytes: the more at once, the more often a chunk comes again.
ENCODED_BYTES = 8 << 20
#: Bytes that the chunks kept in a worker may take. At half of them the chunks become the older ones, and those that were
#: older before and have not come again are forgotten.
MOST_BYTES = 80 << 20
#: Longer chunks are not kept: they hardly ever come again.
LONGEST_KEPT = 64
_ENTRY = 220  # what an entry takes besides its text and ids: two objects and their place in the table

# Composed Latin letters that are one letter in lower case too, and the ASCII marks but the apostrophe.
_LATIN = "".join(c for c in map(chr, range(0x41, 0x17F)) if c.isalpha() and c not in "ªµºİ")
_MARKS = "".join(c for c in map(chr, range(0x21, 0x7F)) if not c.isalnum() and c != "'")
_WORD = f"^(?P<word>[{_LATIN}]+)(?P<marks>[{re.escape(_MARKS)}]*)$"


class ChunkIds(dict):
    """The ids of marks and odd chunks as little-endian unsigned 32-bit integers, computed at first use.

    ``stems`` has those of words of Latin letters in lower case.
    """

    def __init__(self, definition: str):
        import os
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers
        self.whole = Tokenizer.from_str(definition)
        self.whole.encode_special_tokens = True
        self.words = Tokenizer(self.whole.model)
        self.words.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        vocabulary = self.whole.get_vocab(with_added_tokens=False)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(self.whole.model.end_of_word_suffix)]] = True
        visible = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # How the vocabulary spells each byte of a letter of two bytes: found from the library itself.
        spelling = {b: v for c in map(chr, range(0x80, 0x180)) for b, v in zip(c.encode(), visible.pre_tokenize_str(c)[0][0])}
        self.spelling = "".join(spelling.get(b, chr(b)) for b in range(256))
        self.stems: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.bytes = 0

    def keep(self, where: dict, found: dict[str, bytes]) -> None:
        """Remember the ids of a few short texts, within the limit."""
        if self.bytes > MOST_BYTES // 2:
            self.older = self.stems | self
            self.clear()
            self.stems.clear()
            self.bytes = 0
        if max(map(len, found)) > LONGEST_KEPT:
            found = {text: ids for text, ids in found.items() if len(text) <= LONGEST_KEPT}
        where.update(found)
        self.bytes += _ENTRY * len(found) + sum(map(len, found)) + sum(map(len, found.values()))

    def __missing__(self, chunk: str) -> bytes:
        ids = self.older.get(chunk)
        if ids is None:
            ids = self.ids(np.array(self.whole.encode(chunk, add_special_tokens=False).ids, "<u4"))
        self.keep(self, {chunk: ids})
        return ids

    def of_words(self, words: list[str]) -> list[bytes]:
        """The ids of different words of Latin letters in lower case."""
        found = dict(zip(words, map(self.stems.get, words)))
        missing = [word for word, ids in found.items() if ids is None]
        again = dict(zip(missing, map(self.older.get, missing)))
        new = [word for word, ids in again.items() if ids is None]
        again.update(zip(new, self.merged(new)))
        for some in batched(again.items(), 1000):
            self.keep(self.stems, dict(some))
        found.update(again)
        return list(found.values())

    def merged(self, words: list[str]) -> Iterator[bytes]:
        """New words, all at once and straight through the library's merge model."""
        spelt = charmap_decode(" ".join(words).encode(), "strict", self.spelling)[0]
        values = np.array(self.words.encode_batch_fast([spelt], add_special_tokens=False)[0].ids, "<u4")
        ends = (np.flatnonzero(self.ends_word[values]) + 1).tolist()
        held = memoryview(values)
        return (self.ids(held[start:end]) for start, end in zip([0, *ends], ends))

    @staticmethod
    def ids(values: np.ndarray | memoryview) -> bytes:
        return values.tobytes()

    def of_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each whole text; NULL counts as empty."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        chunks = split.values.dictionary_encode()
        word, marks = pc.extract_regex(chunks.dictionary, _WORD).flatten()
        word, rest = pc.utf8_lower(word).dictionary_encode(), pc.coalesce(marks, chunks.dictionary).dictionary_encode()
        stems = self.of_words(word.dictionary.to_numpy(zero_copy_only=False).tolist())
        others = [self[chunk] if chunk else b"" for chunk in rest.dictionary.to_numpy(zero_copy_only=False)]
        ids = pc.binary_join_element_wise(
            pa.array(stems, pa.large_binary()).take(word.indices), pa.array(others, pa.large_binary()).take(rest.indices),
            pa.scalar(b"", pa.large_binary()), null_handling="replace", null_replacement="")
        _, where, held = ids.take(chunks.indices).buffers()
        edges = np.frombuffer(where, np.int64)[split.offsets].tolist() if len(chunks) else [0] * (len(texts) + 1)
        return (held[a:b].to_pybytes() for a, b in zip(edges, edges[1:]))

    def of(self, text: str | None) -> bytes:
        """The ids of one whole text."""
        return next(self.of_all(pa.array([text], pa.string())))


def chunk_ids(definition: str) -> ChunkIds:
    """The worker's memory for the tokenizer that the JSON text ``definition`` describes."""
    return kept_in_worker(("word_ids", hash(definition)), lambda: ChunkIds(definition))


def read_definition(path: str) -> str:
    """A tokenizer's JSON file, read where the job starts and sent along with its tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


cloudpickle.register_pickle_by_value(sys.modules[__name__])
