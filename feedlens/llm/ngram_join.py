"""Documents whose sets of word runs are alike, joined through a matrix of tokens and groups.

Documents with one set are one node. Nodes that meet a common, central leader often
enough form a group, linked with it or not, and the matrix holds the tokens of each
group's union. A node meets a group only at a token of both, and opens it only if
the tokens that are known to differ there leave room for the wanted overlap; then it
is compared with the members. Members and those who open their group are compared in
blocks, so near copies that don't link, of which there may be many, make few rows. Tokens are ordered by how common they are, rarest first: of two
sets that are alike enough, the first few tokens of each have several in common, so
only these are stored, and unlike texts that meet at one token by chance open
nothing. Every pair that reaches the threshold is found.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F

from feedlens.operators.components import connected
from feedlens.llm.words import find_words, mixed, runs_of, slices
from feedlens.sources.lake import save_table

#: Counters that tell common tokens from others, whatever the size of the corpus.
COUNTERS = 1 << 22
_CHUNKS = 64
_MEETINGS = 3  # tokens that two texts have in common among their first ones, if the threshold ensures as many
_PARITY = 8  # 64-bit numbers in the short form of a parity sketch
_BLOCK = 256  # nodes that are compared with as many others at once


def token_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct hashed runs of ``width`` words of each text, in order."""
    words = find_words(texts, lower=True)
    runs, begin = runs_of(words, width) if len(words.hashes) else (np.empty(0, np.uint64), np.empty(0, np.int64))
    edges = np.searchsorted(begin, words.first)
    for a, b in zip(edges, edges[1:]):
        yield np.unique(runs[a:b])


def _counter(tokens: np.ndarray) -> np.ndarray:
    return (tokens & np.uint64(COUNTERS - 1)).astype(np.int64)


def commonness(docs: DataFrame, width: int) -> np.ndarray:
    """For each counter, by how many powers of two its tokens are more frequent than most; 0 for most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch):
                tokens = np.concatenate([*token_sets(part["text"], width), np.empty(0, np.uint64)])
                total += np.bincount(_counter(tokens), minlength=COUNTERS)
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(_CHUNKS, dtype=np.int32)), pa.array(
                [x.tobytes() for x in total.astype("<u4").reshape(_CHUNKS, -1)], pa.binary())], ["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"].to_pylist(), batch["counts"]):
                totals[chunk] = totals.get(chunk, 0) + np.frombuffer(counts.as_py(), "<u4").astype("<i8")
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(
            [x.tobytes() for x in totals.values()], pa.binary())], ["chunk", "counts"])

    schema = "chunk int, counts binary"
    parts = docs.select("text").mapInArrow(count, schema).repartitionById(_CHUNKS, F.col("chunk")).mapInArrow(add, schema)
    total = np.zeros((_CHUNKS, COUNTERS // _CHUNKS))
    for row in parts.collect():  # one number for each counter
        total[row["chunk"]] = np.frombuffer(row["counts"], "<i8")
    usual = np.median(total)
    return np.ceil(np.log2(np.maximum((total.ravel() - usual) / (4 * np.sqrt(usual) + 1), 1))).astype(np.uint8)


def parity_sketch(tokens: np.ndarray) -> np.ndarray:
    """One bit for each token or a little more: whether an odd number of tokens falls on it.

    Two sets differ in at least as many tokens as their sketches do in bits.
    """
    bits = max(64 * _PARITY, 1 << (len(tokens) - 1).bit_length())
    place = (mixed(tokens, 6) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(place, minlength=bits) & 1).astype(bool))


def folded(sketch: np.ndarray, size: int) -> np.ndarray:
    """The sketch that the same set has in ``size`` bytes, a power of two."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, size), axis=0)


def _pair(one: str, other: str, threshold: int) -> tuple[Column, Column]:
    """Whether two rows' sizes allow the threshold; how many more tokens than they may hold in one set only (x 100)."""
    n, m = F.col(f"{one}.n"), F.col(f"{other}.n")
    alike = 100 * F.least(n, m) >= threshold * F.greatest(n, m)
    differ = sum((F.bit_count(F.col(f"{one}.p{i}").bitwiseXOR(F.col(f"{other}.p{i}"))) for i in range(_PARITY)), F.lit(0))
    return alike, (100 + threshold) * differ - (100 - threshold) * (n + m)


def _blocks(rows: DataFrame, group: str, name: str) -> DataFrame:
    """``(group, name)``: the rows of each group as lists of about ``_BLOCK`` nodes at most."""
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("size"))
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / _BLOCK)).alias("block")
    return rows.join(sizes, group).groupBy(F.col(group).alias("group"), block) \
        .agg(F.collect_list(F.struct("node", "linked", "n", "parity")).alias(name)).drop("block")


def _close_in_blocks(members: DataFrame, seekers: DataFrame, threshold: int) -> DataFrame:
    """Pairs (``a``, ``b``) of members of a group and nodes that opened it whose sketches leave room for the threshold.

    Pairs that are ``linked`` through others already are left out.
    """
    def columns(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
        cells = lists.flatten()
        ends = np.cumsum(pa.compute.list_value_length(lists).to_numpy())
        parity = cells.field("parity").flatten().to_numpy().view(np.uint64).reshape(-1, _PARITY)  # unsigned, to count bits
        return np.r_[0, ends], *(cells.field(c).to_numpy() for c in ("node", "linked", "n")), parity

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (at, *own), (to, *other) = columns(batch["members"]), columns(batch["seekers"])
            one, two = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for i in range(batch.num_rows):
                node, linked, n, parity = (x[at[i]:at[i + 1], None] for x in own)
                seeker, its, m, sketch = (x[None, to[i]:to[i + 1]] for x in other)
                room = (linked != its) & (100 * np.minimum(n, m) >= threshold * np.maximum(n, m))
                if room.any():
                    differ = np.bitwise_count(parity ^ sketch).sum(2, dtype=np.int64)
                    x, y = np.nonzero(room & ((100 + threshold) * differ <= (100 - threshold) * (n + m)))
                    one.append(node[x, 0])
                    two.append(seeker[0, y])
            a, b = np.concatenate(one), np.concatenate(two)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return _blocks(members, "group", "members").join(_blocks(seekers, "other", "seekers"), "group") \
        .select("members", "seekers").mapInArrow(compare, "a long, b long").distinct()


def _possible(pairs: DataFrame, nodes: DataFrame, threshold: int) -> DataFrame:
    """The node pairs that their whole sketches leave room for: short ones tell nothing of long texts."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            room = []
            for n, m, x, y in zip(*(batch[c] for c in ("n", "m", "x", "y"))):
                s, t = (np.frombuffer(v.as_py(), np.uint8) for v in (x, y))
                size = min(len(s), len(t))
                differ = int(np.bitwise_count(folded(s, size) ^ folded(t, size)).sum())
                room.append((100 + threshold) * differ <= (100 - threshold) * (n.as_py() + m.as_py()))
            yield batch.select(["a", "b"]).filter(pa.array(room, pa.bool_()))

    return pairs.join(nodes.select(F.col("node").alias("a"), "n", F.col("sketch").alias("x")), "a") \
        .join(nodes.select(F.col("node").alias("b"), F.col("n").alias("m"), F.col("sketch").alias("y")), "b") \
        .select("a", "b", "n", "m", "x", "y").mapInArrow(compare, "a long, b long")


def _verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, width: int, threshold: int,
              stage: str) -> DataFrame:
    """Those of the node pairs (``a``, ``b``) whose whole sets reach the threshold, compared token by token."""
    pairs = save_table(_possible(pairs, nodes, threshold), f"{stage}/pairs")
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    holders = nodes.join(wanted, "node").select("node", "row")

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = [x.tobytes() for x in token_sets(part["text"], width)]
                yield pa.RecordBatch.from_arrays([part["node"], pa.array(sets, pa.binary())], ["node", "tokens"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch["x"], batch["y"]):
                s, t = (np.frombuffer(v.as_py(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(s, t, assume_unique=True))
                linked.append(100 * both >= threshold * (len(s) + len(t) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    # Stored, since both sides of the pairs read it. Of equal rows one is enough.
    sets = save_table(docs.join(holders, "row").dropDuplicates(["row"]).select("node", "text")
                      .mapInArrow(tokens, "node long, tokens binary"), f"{stage}/tokens")
    return pairs.join(sets.select(F.col("node").alias("a"), F.col("tokens").alias("x")), "a") \
        .join(sets.select(F.col("node").alias("b"), F.col("tokens").alias("y")), "b") \
        .select("a", "b", "x", "y").mapInArrow(compare, "a long, b long").distinct()


def row_key() -> Column:
    """A number for each ``doc_id`` and ``text``, also where they are NULL; rows equal in both share it."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def linked_documents(docs: DataFrame, stage: str, width: int = 4, threshold: int = 85) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: who is linked, directly or through others, with whom.

    Words are compared without regard to A-Z case. A text's set holds its
    distinct runs of ``width`` words, or all its words as one run if there are
    fewer; two texts link when 100 times the common part is at least
    ``threshold`` times the union. ``component_id`` is the smallest ``doc_id``
    that links reach. NULL texts and texts without words are linked with
    nothing. Every row of a repeated id has a row; a NULL id is the last choice.
    """
    return linked_rows(docs, stage, width, threshold).select("doc_id", "n_shingles", "component_id")


def one_of_each(docs: DataFrame, stage: str, width: int = 4, threshold: int = 85) -> DataFrame:
    """The rows of ``docs`` without those linked with another one of smaller ``doc_id``; of equal rows one stays.

    Links are those of ``linked_documents``. Rows that share an id are judged
    each by its own text, and a row without an id stays only if no other has one.
    """
    linked = save_table(linked_rows(docs, stage, width, threshold).where("first_row is not null")
                        .select("row", "first_row"), f"{stage}/rows")
    repeated = linked.where("row = first_row").groupBy("row").agg(F.count(F.lit(1)).alias("n")).where("n > 1") \
        .select(F.col("row").alias("__row"))
    other = linked.where("row <> first_row").select(F.col("row").alias("__row"))
    rows = docs.withColumn("__row", row_key())
    return rows.join(other.union(repeated), "__row", "left_anti") \
        .unionByName(rows.join(repeated, "__row", "left_semi").dropDuplicates(["__row"])).select(*docs.columns)


def linked_rows(docs: DataFrame, stage: str, width: int, threshold: int) -> DataFrame:
    """``linked_documents`` with each row's key, ``row``, and that of the first row it is linked with, ``first_row``.

    The first is one of the smallest ``doc_id``; rows without words have none.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", row_key().alias("row"))
    common = commonness(rows, width)
    # Sets that link but differ have threshold / (100 - threshold) tokens in common at least, rounded up.
    meetings = min(_MEETINGS, -(-threshold // max(100 - threshold, 1)))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                out = []
                for doc, row, tokens in zip(part["doc_id"].to_pylist(), part["row"].to_pylist(),
                                            token_sets(part["text"], width)):
                    n = len(tokens)
                    if not n:
                        out.append((doc, row, 0, None, None, None, None))
                        continue
                    rarity = common[_counter(tokens)]
                    first = tokens[np.argsort(rarity, kind="stable")][:n + threshold * n // -100 + meetings]
                    # Least for the texts with most common tokens: they lead the groups of their near copies.
                    lead = min(int((rarity == 0).sum() * 127 // n), 127) << 56
                    with np.errstate(over="ignore"):
                        name = lead | int(mixed(tokens, 5).sum() >> np.uint64(8))
                    sketch = parity_sketch(tokens)
                    short = folded(sketch, 8 * _PARITY).view("<i8").tolist()
                    out.append((doc, row, n, name, short, sketch.tobytes(), first.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out), (
                        *[pa.int64()] * 4, pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64())))],
                    ["doc_id", "row", "n", "node", "parity", "sketch", "first"])

    stored = save_table(rows.mapInArrow(summarise, "doc_id long, row long, n long, node long, parity array<long>, "
                                                   "sketch binary, first array<long>"), f"{stage}/sets")
    nodes = save_table(stored.where("node is not null").groupBy("node").agg(
        F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row")).alias("first"), F.max("n").alias("n"),
        F.max("sketch").alias("sketch"), *[F.max(F.col("parity")[i]).alias(f"p{i}") for i in range(_PARITY)])
        .withColumn("row", F.col("first.row")), f"{stage}/nodes")

    # Tokens that two nodes or more have among their first ones, and the node that leads at each.
    # Smaller sets than these link with no set but their own.
    listed = stored.where(F.col("node").isNotNull() & ((100 - threshold) * F.col("n") >= threshold)) \
        .select("node", "n", F.posexplode("first").alias("at", "token"))
    leaders = listed.groupBy("token").agg(F.min("node").alias("leader"), F.max("node").alias("last")) \
        .where("leader <> last").select("token", "leader")
    slack = (100 + threshold) * F.col("at") - (100 - threshold) * F.col("n")
    shared = save_table(listed.join(leaders, "token").select("token", "node", "n", slack.alias("slack"), "leader")
                        .distinct(), f"{stage}/shared")

    def close(pairs: DataFrame) -> DataFrame:
        alike, excess = _pair("x", "y", threshold)
        return pairs.join(nodes.alias("x"), F.col("a") == F.col("x.node")) \
            .join(nodes.alias("y"), (F.col("b") == F.col("y.node")) & alike & (excess <= 0)).select("a", "b")

    def often(met: DataFrame, *pair: Column) -> DataFrame:
        return met.groupBy(*pair).agg(F.count(F.lit(1)).alias("times")).where(F.col("times") >= meetings).drop("times")

    led = save_table(often(shared.where("node <> leader"), F.col("node").alias("a"), F.col("leader").alias("b")),
                     f"{stage}/leaders")
    edges = save_table(_verified(close(led), rows, nodes, width, threshold, f"{stage}/led"),
                       f"{stage}/first")
    linked = connected(edges, f"{stage}/groups")
    # The first leader that a node meets often gives its group; one that meets none is a group of its own.
    first = led.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("leader"))
    members = save_table(nodes.join(linked, "node", "left").join(first, "node", "left").select(
        "node", F.coalesce("leader", "node").alias("group"), F.coalesce("component", "node").alias("linked"), "n",
        F.array(*[f"p{i}" for i in range(_PARITY)]).alias("parity")), f"{stage}/members")

    # The matrix: for each token and group the least that its members are known to differ by, and their sizes.
    placed = shared.join(members.select("node", "group"), "node")
    matrix = placed.groupBy("token", F.col("group").alias("other")).agg(
        F.min("slack").alias("least"), F.min("n").alias("smallest"), F.max("n").alias("largest"),
        F.count(F.lit(1)).alias("holders"))
    # Of the tokens before a pair's last counted meeting, all but the earlier meetings differ.
    room = F.col("slack") + F.col("least") <= 2 * (meetings - 1) * (100 + threshold)
    fits = (100 * F.col("n") >= threshold * F.col("smallest")) & (100 * F.col("largest") >= threshold * F.col("n"))
    others = (F.col("group") != F.col("other")) | (F.col("holders") > 1)  # a node is no one to meet for itself
    opened = often(placed.join(matrix, "token").where(others & room & fits), F.col("node"), F.col("other"))
    met = _close_in_blocks(members, opened.join(members, "node"), threshold)
    more = _verified(met, rows, nodes, width, threshold, f"{stage}/met")
    final = connected(edges.union(more), f"{stage}/components")

    least = nodes.join(final, "node").groupBy("component").agg(F.min("first").alias("least"))
    smallest = nodes.join(final.join(least, "component"), "node", "left") \
        .select("node", F.coalesce("least", "first").alias("least"))
    return stored.select("doc_id", "row", F.col("n").alias("n_shingles"), "node").join(smallest, "node", "left") \
        .select("doc_id", "n_shingles", F.coalesce("least.doc_id", "doc_id").alias("component_id"), "row",
                F.col("least.row").alias("first_row"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
