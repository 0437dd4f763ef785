"""Packing documents into token sequences of one length with as little padding as possible.

Only how many pieces have each length matters for the plan, and there are at
most ``capacity`` lengths, so the plan is made once from that small histogram
whatever the size of the corpus. It first fixes sets of pieces that dominate
every alternative (the reduction of Martello and Toth), then places the rest by
best fit, longest first. Pieces take their places by their number among those
of equal length, which Spark counts in parallel.
"""

from __future__ import annotations

import sys
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, functions as F

from feedlens.llm.word_ids import ENCODED_BYTES, chunk_ids
from feedlens.llm.words import slices
from feedlens.sources.lake import save_table

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
SLOT = ["__length", "first", "upto", "copies", "sequence", "at"]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's ids and ``end_id``, cut only where too long.

    A NULL text counts as empty, so it is one piece that holds the end id.
    Repeated rows and rows without an id give pieces like any others.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, end = chunk_ids(tokenizer), end_id.to_bytes(4, "little")
        for batch in (part for whole in batches for part in slices(whole, most=ENCODED_BYTES)):
            rows = []
            for doc, own in zip(batch["doc_id"].to_pylist(), memory.of_all(batch["text"])):
                ids = own + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    held = ids[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(held) // 4, zlib.crc32(held)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else
                                             [pa.array([], k) for k in kinds],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECE)


def dominating_sets(counts: dict[int, int], capacity: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Sets that some best packing contains, as ``([(length, copies)], times)``; removes them from ``counts``.

    For a piece of length j let k be the longest other piece that fits beside
    it. {j} dominates when there is none. {j, k} dominates when no two or more
    pieces that fit beside j are longer together than k: whatever else stood
    there could take the place that k leaves.
    """
    fixed = []

    def fix(lengths: list[int], times: int) -> None:
        fixed.append(([(x, lengths.count(x)) for x in dict.fromkeys(lengths)], times))
        for x in lengths:
            counts[x] -= times
            if not counts[x]:
                del counts[x]

    changed = True
    while changed:
        changed = False
        for j in sorted(counts, reverse=True):
            while j in counts:
                room = capacity - j
                others = sorted(x for x in counts if x != j or counts[x] > 1)
                place = bisect_right(others, room)
                if not place:
                    fix([j], counts[j] if 2 * j > capacity else 1)
                else:
                    k = others[place - 1]
                    if k < room and _longest_group(others[:place], counts, room) > k:
                        break
                    fix([j, k], counts[j] // 2 if j == k else min(counts[j], counts[k]))
                changed = True
    return fixed


def _longest_group(lengths: list[int], counts: dict[int, int], room: int) -> int:
    """The length of the longest two pieces that fit in ``room``; ``room`` itself where three could fit."""
    least = lengths[0]
    if 3 * least <= room:
        return room
    best, low, high = 0, 0, len(lengths) - 1
    while low <= high:
        both = lengths[low] + lengths[high]
        if both > room:
            high -= 1
        else:
            if low < high or counts[lengths[low]] > 1:
                best = max(best, both)
            low += 1
    return best


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[list[tuple[int, int]], int]]:
    """The remaining pieces, longest first, each in the fullest open sequence that can take it."""
    open_sets: dict[int, list] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in open_sets if r >= length), default=capacity)
            held, times = open_sets[room].pop() if room in open_sets else ([], left)
            if room in open_sets and not open_sets[room]:
                del open_sets[room]
            each = min(room // length, left)
            filled = min(times, left // each)
            if held and filled < times:
                open_sets.setdefault(room, []).append((held, times - filled))
            open_sets.setdefault(room - each * length, []).append(([*held, (length, each)], filled))
            left -= each * filled
    return [x for sets in open_sets.values() for x in sets]


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces go: the ``first`` to ``upto`` of a length fill ``copies`` places each from ``at`` on.

    There are a few rows for each length at most, however many pieces there are.
    """
    counts = {k: v for k, v in counts.items() if v}
    sets = dominating_sets(counts, capacity)
    sets += best_fit(counts, capacity)
    slots, used, sequence = [], {}, 0
    for members, times in sets:
        at = 0
        for length, copies in members:
            first = used.get(length, 0)
            used[length] = first + copies * times
            slots.append((length, first, used[length], copies, sequence, at))
            at += length * copies
        sequence += times
    return slots


def pack(pieces: DataFrame, capacity: int, stage: str) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` ids.

    ``pieces`` has at least ``doc_id``, ``piece`` and ``length``; it is stored
    once under ``stage``, since it is both counted and placed. Pieces of equal
    length are numbered within hashed buckets, so a length that many share
    spreads over all of them. No pieces give no rows.
    """
    spark = pieces.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = save_table(pieces.withColumn("__bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets))),
                        f"{stage}/pieces")
    counted = stored.groupBy("length", "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    sizes = {r["length"]: r["n"] for r in counted.groupBy("length").agg(F.sum("__n").alias("n")).collect()}
    # As an Arrow table, which needs no Python workers to be read.
    columns = zip(*plan_slots(sizes, capacity)) if sizes else [[]] * len(SLOT)
    slots = spark.createDataFrame(pa.table([pa.array(c, pa.int64()) for c in columns], SLOT))
    before = Window.partitionBy("length").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counted.select("length", "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy("length", "__bucket").orderBy("doc_id", "piece")
    numbered = stored.withColumn("__own", F.row_number().over(within) - 1).join(earlier, ["length", "__bucket"]) \
        .withColumn("__number", F.col("__own") + F.col("__before"))
    # The slots are a few for each possible length: bounded by the capacity, not by the corpus.
    placed = numbered.join(F.broadcast(slots), (F.col("length") == F.col("__length"))
                           & (F.col("__number") >= F.col("first")) & (F.col("__number") < F.col("upto")))
    place = F.col("__number") - F.col("first")
    return placed.select(*pieces.columns, (F.col("sequence") + F.floor(place / F.col("copies"))).alias("sequence_id"),
                         (F.col("at") + F.pmod(place, F.col("copies")) * F.col("length")).alias("offset"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
