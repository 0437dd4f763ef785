"""Token ids in compressed files, in the order of their documents.

Ids are written in a canonical Huffman code of limited length, made from the
counts of the whole corpus. Files hold independent blocks of whole documents,
and a block notes the bit at which every 128th id begins: from these points on,
a table look-up for each id decodes all stretches of a block side by side.

A folder of such files has ``code``, the length of each id's code, and
``blocks``, in a folder for each range of documents, in ascending order.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlens.llm.key_ranges import deal_out, with_range
from feedlens.llm.word_ids import ENCODED_BYTES, chunk_ids
from feedlens.llm.words import slices

LONGEST_CODE = 18
BLOCK_IDS = 1 << 18
STRETCH = 128

BLOCK = ("range int, doc_ids array<long>, starts array<long>, sizes array<long>, n_ids long, stretches binary, "
         "bits binary")


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """The length of each id's code in the best prefix code of at most ``longest`` bits; 0 for ids that never occur.

    By package-merge: ``longest`` times, neighbours are packed in pairs and
    merged with the single ids again; an id's length is how often it is among
    the first of these lists.
    """
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    single = counts[used].astype(np.int64)
    lists = [np.ones(len(used), bool)]  # whether each entry is a single id, least first
    weights = single
    for _ in range(longest - 1):
        packed = weights[:len(weights) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.r_[single, packed]
        order = np.argsort(both, kind="stable")
        weights = both[order]
        lists.append(order < len(single))
    take = 2 * len(used) - 2
    for alone in reversed(lists):
        singles = int(alone[:take].sum())
        lengths[used[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


class Code:
    """Canonical codes: by length, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.longest = int(self.lengths.max(initial=1))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[self.lengths[order] > 0]
        span = np.int64(1) << (self.longest - self.lengths[order])  # entries of the table that begin with the code
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = ((np.cumsum(span) - span) >> (self.longest - self.lengths[order])).astype(np.uint64)
        self.id_at = np.zeros(1 << self.longest, np.uint32)
        self.id_at[:span.sum()] = np.repeat(order, span)
        self.length_at = self.lengths[self.id_at]

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The bits of all codes in a row, and the position of every 128th."""
        size = self.lengths[ids]
        at = np.cumsum(size) - size
        word = at >> 5
        placed = self.codes[ids] << (64 - (at & 31) - size).astype(np.uint64)
        opens = np.flatnonzero(np.r_[True, np.diff(word) > 0])
        out = np.zeros(int(word[-1]) + 3, np.uint64)
        out[word[opens]] += np.add.reduceat(placed >> np.uint64(32), opens)
        out[word[opens] + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), opens)
        return out.astype(">u4").tobytes(), at[::STRETCH].astype("<u4").tobytes()

    def decode(self, bits: bytes, stretches: bytes, n_ids: int) -> np.ndarray:
        byte = np.frombuffer(bits, np.uint8).astype(np.uint32)
        four = byte[:-3] << 24 | byte[1:-2] << 16 | byte[2:-1] << 8 | byte[3:]  # the 32 bits from each byte on
        at = np.frombuffer(stretches, "<u4").astype(np.int64)
        out = np.empty((STRETCH, len(at)), np.uint32)
        last = 8 * (len(four) - 1)
        for i in range(STRETCH):
            entry = (four[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.longest)
            out[i] = self.id_at[entry]
            at = np.minimum(at + self.length_at[entry], last)  # the last stretch may end early
        return out.T.ravel()[:n_ids]


def _ids_in_order(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``(range, doc_id, before, ids)`` in ascending order of ``doc_id``; ``before`` counts the range's earlier ids."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, end, before = chunk_ids(tokenizer), end_id.to_bytes(4, "little"), 0
        for batch in batches:
            for part in slices(batch, most=ENCODED_BYTES):
                ids = [np.frombuffer(own + end, "<u4") for own in memory.of_all(part["text"])]
                total = np.cumsum([before, *map(len, ids)])
                before = int(total[-1])
                yield pa.RecordBatch.from_arrays(
                    [part["range"], part["doc_id"], pa.array(total[:-1]),
                     pa.array([x.astype("<u2" if x.max() < 1 << 16 else "<u4").tobytes() for x in ids], pa.binary()),
                     pa.array(map(len, ids), pa.int64())], ["range", "doc_id", "before", "ids", "n"])

    ranged = with_range(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id", "range")
    return deal_out(ranged, "range", F.col("doc_id").asc_nulls_last(), "text") \
        .mapInArrow(encode, "range int, doc_id long, before long, ids binary, n long")


def _numbers(ids: bytes, n: int) -> np.ndarray:
    return np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4")


def write_id_files(docs: DataFrame, tokenizer: str, end_id: int, path: str, stage: str) -> None:
    """Write the ids of each whole text and ``end_id`` under ``path``, in ascending order of ``doc_id``.

    NULL texts count as empty, so they are an end id alone. NULL ids come last,
    and rows of one id are in the order of their texts. The ids are stored under
    ``stage`` until their counts over the whole corpus are known.
    """
    spark = docs.sparkSession
    _ids_in_order(docs, tokenizer, end_id).write.option("compression", "zstd").parquet(f"{stage}/ids")
    stored = spark.read.parquet(f"{stage}/ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for ids, n in zip(batch["ids"], batch["n"].to_pylist()):
                own = np.bincount(_numbers(ids.as_py(), n), minlength=len(total))
                own[:len(total)] += total
                total = own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    # At most one row for each vocabulary entry, and one for each range.
    counted = stored.select("ids", "n").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = counted.toPandas()
    every = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    every[counts["id"]] = counts["n"]
    lengths = code_lengths(every)
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "id long, bits int").coalesce(1) \
        .write.parquet(f"{path}/code")
    sizes = {r["range"]: r["n"] for r in stored.groupBy("range").agg(F.sum("n").alias("n")).collect()}
    opens, total = {}, 0
    for r in sorted(sizes):
        opens[r], total = total, total + sizes[r]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, rows, held = Code(lengths), [], 0

        def block() -> pa.RecordBatch:
            bits, stretches = code.encode(np.concatenate([r[3] for r in rows]))
            return pa.RecordBatch.from_pylist([{
                "range": rows[0][0], "doc_ids": [r[1] for r in rows], "starts": [r[2] for r in rows],
                "sizes": [len(r[3]) for r in rows], "n_ids": held, "stretches": stretches, "bits": bits}], _SCHEMA)

        for batch in batches:
            for where, doc, before, ids, n in zip(*(batch[c] for c in ("range", "doc_id", "before", "ids", "n"))):
                if rows and (held >= BLOCK_IDS or rows[0][0] != where.as_py()):
                    yield block()
                    rows, held = [], 0
                numbers = _numbers(ids.as_py(), n.as_py())
                rows.append((where.as_py(), doc.as_py(), opens[where.as_py()] + before.as_py(), numbers))
                held += len(numbers)
        if rows:
            yield block()

    stored.mapInArrow(pack, BLOCK).write.partitionBy("range").parquet(f"{path}/blocks")


_SCHEMA = pa.schema([("range", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())),
                     ("sizes", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("stretches", pa.binary()),
                     ("bits", pa.binary())])


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` from files of :func:`write_id_files`.

    ``ids`` holds little-endian unsigned 32-bit integers; ``start`` counts the ids of all documents before.
    """
    table = spark.read.parquet(f"{path}/code").toPandas()
    lengths = np.zeros(len(table), np.uint8)
    lengths[table["id"]] = table["bits"]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                doc, starts, sizes, n, stretches, bits = (batch[c][row].as_py() for c in (
                    "doc_ids", "starts", "sizes", "n_ids", "stretches", "bits"))
                ids = code.decode(bits, stretches, n)
                edges = np.r_[0, np.cumsum(sizes)].astype(np.int32) * 4
                held = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(edges),
                                                                    pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(starts, pa.int64()),
                                                  pa.array(sizes, pa.int64()), held],
                                                 ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks")
    return blocks.drop("range").mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
