"""Near-duplicate text detection: word shingles, MinHash signatures, LSH banding
and exact Jaccard verification, all as Spark expressions and joins.

Signatures come from one row per (set, shingle) with seeded 64-bit hashes and a
grouped minimum per hash, all in generated code (no UDF).
Banding turns the signature into ``bands`` bucket keys per row; rows sharing a
bucket become candidate pairs through an equi-join on (band, key), and every
candidate is verified against its exact shingle sets, so each returned pair
carries its exact similarity. With ``rows_per_band`` r and ``bands`` b, a
pair of similarity s is a candidate with probability 1 - (1 - s^r)^b.
"""

from __future__ import annotations

from pyspark.ml.feature import NGram
from pyspark.sql import Column, DataFrame, Window, functions as F

from feedlens.operators.components import connected
from feedlens.sources.lake import save_table

# Unicode-aware white space, so words split as a reader would split them.
_SPACE = r"(?U)\s+"
_EDGES = r"(?U)^\s+|\s+$"


def words(text: Column) -> Column:
    """Lower-cased words of the text, split on any white space ([] for blank or NULL text)."""
    trimmed = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _EDGES, "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE))


def shingle_sets(df: DataFrame, id_col: str, text_col: str, width: int = 3) -> DataFrame:
    """``(id, sh)``: the sorted distinct runs of ``width`` consecutive words of each non-NULL text.

    Runs are built by Spark ML's n-gram transformer on the JVM; texts shorter
    than ``width`` words get an empty array.
    """
    tokens = df.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("w"))
    grams = NGram(n=width, inputCol="w", outputCol="g").transform(tokens)
    return grams.select("id", F.array_sort(F.array_distinct("g")).alias("sh"))


def jaccard(a: Column, b: Column) -> Column:
    return (F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))).cast("double")


def lsh_buckets(sets: DataFrame, bands: int, rows_per_band: int, seed: int) -> DataFrame:
    """``(set, band, key)``: the buckets that each shingle set falls into."""
    # Signatures: one row per (set, shingle), seeded hashes in generated code,
    # then a grouped minimum per hash with map-side partial aggregation.
    n = bands * rows_per_band
    per_shingle = sets.select("set", F.explode("sh").alias("s"))
    sig = per_shingle.groupBy("set").agg(*[F.min(F.xxhash64("s", F.lit(seed + j))).alias(f"m{j}") for j in range(n)])
    keys = [F.xxhash64(F.lit(b), *[F.col(f"m{j}") for j in range(b * rows_per_band, (b + 1) * rows_per_band)])
            for b in range(bands)]
    return sig.select("set", F.posexplode(F.array(*keys)).alias("band", "key"))


def verified(candidates: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those of the pairs (``set_a``, ``set_b``) whose shingle sets are as similar as ``threshold``."""
    left = sets.select(F.col("set").alias("set_a"), F.col("sh").alias("sh_a"))
    right = sets.select(F.col("set").alias("set_b"), F.col("sh").alias("sh_b"))
    return candidates.join(left, "set_a").join(right, "set_b") \
        .select("set_a", "set_b", jaccard(F.col("sh_a"), F.col("sh_b")).alias("similarity")) \
        .where(F.col("similarity") >= threshold)


def near_duplicate_pairs(df: DataFrame, id_col: str, text_col: str, threshold: float = 0.8, width: int = 3,
                         bands: int = 12, rows_per_band: int = 4, seed: int = 17,
                         stage: str | None = None) -> DataFrame:
    """Pairs ``id_a < id_b`` whose texts' shingle sets have Jaccard similarity >= ``threshold``.

    Texts with fewer than ``width`` words have no shingles and are skipped.
    Texts with identical shingle sets are collapsed first: LSH and
    verification run once per distinct set, so copies of one text neither
    multiply the candidates nor the verification work. Members of one set pair
    with similarity 1.0, and a verified pair of sets pairs all their members.
    With ``stage`` (a folder) the shingle sets are stored there once and read
    back, since several branches of the plan use them.
    """
    docs = shingle_sets(df, id_col, text_col, width).where(F.size("sh") > 0) \
        .withColumn("set", F.sha2(F.concat_ws("\n", "sh"), 256))
    if stage:
        docs = save_table(docs, f"{stage.rstrip('/')}/shingle_sets")
    members = docs.select("set", "id")
    sets = docs.groupBy("set").agg(F.any_value("sh").alias("sh"))

    buckets = lsh_buckets(sets, bands, rows_per_band, seed)
    a, b = buckets.alias("a"), buckets.alias("b")
    candidates = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key"))
                        & (F.col("a.set") < F.col("b.set"))) \
        .select(F.col("a.set").alias("set_a"), F.col("b.set").alias("set_b")).distinct()
    similar = verified(candidates, sets, threshold)

    ma = members.select(F.col("set").alias("set_a"), F.col("id").alias("x"))
    mb = members.select(F.col("set").alias("set_b"), F.col("id").alias("y"))
    across = similar.join(ma, "set_a").join(mb, "set_b").select(
        F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "similarity")
    same = ma.join(mb, (F.col("set_a") == F.col("set_b")) & (F.col("x") < F.col("y"))) \
        .select(F.col("x").alias("id_a"), F.col("y").alias("id_b"), F.lit(1.0).alias("similarity"))
    return across.unionByName(same)


def near_duplicate_groups(df: DataFrame, id_col: str, text_col: str, stage: str, threshold: float = 0.8, width: int = 3,
                          bands: int = 12, rows_per_band: int = 4, seed: int = 17, near: int = 8) -> DataFrame:
    """``(id, group, size)``: texts that chains of near copies link, by the smallest id (an integer) of their group.

    Near copies are those of :func:`near_duplicate_pairs`, but pairs are never
    listed: equal sets are one node, and in each bucket a set is compared with the
    bucket's first one and the ``near`` before it. So work grows with the texts, not with
    the square of a group. Sets in one bucket are mostly alike, so chains hold them together, and each
    band orders them anew. Texts without a near copy are left out.
    """
    docs = save_table(shingle_sets(df, id_col, text_col, width).where(F.size("sh") > 0)
                      .withColumn("set", F.sha2(F.concat_ws("\n", "sh"), 256)), f"{stage}/shingle_sets")
    nodes = save_table(docs.groupBy("set").agg(F.min("id").cast("long").alias("node"), F.count(F.lit(1)).alias("members"),
                                               F.any_value("sh").alias("sh")), f"{stage}/nodes")
    buckets = lsh_buckets(nodes, bands, rows_per_band, seed)
    first = buckets.groupBy("band", "key").agg(F.min("set").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # A bucket of very many sets is dealt out; its first set still meets all of them.
    share = F.when(F.col("n") > 10_000, F.pmod(F.xxhash64("set"), F.floor(F.col("n") / 5_000))).otherwise(F.lit(0))
    shared = buckets.join(first, ["band", "key"]).withColumn("share", share)
    order = Window.partitionBy("band", "key", "share").orderBy(F.xxhash64("set", "band"), "set")
    others = F.array(F.col("first"), *[F.lag("set", i).over(order) for i in range(1, near + 1)])
    candidates = shared.select("set", others.alias("others")).select("set", F.explode("others").alias("other")) \
        .where("other is not null and other <> set") \
        .select(F.least("set", "other").alias("set_a"), F.greatest("set", "other").alias("set_b")).distinct()
    numbers = nodes.select("set", "node")
    edges = verified(candidates, nodes, threshold) \
        .join(numbers.select(F.col("set").alias("set_a"), F.col("node").alias("a")), "set_a") \
        .join(numbers.select(F.col("set").alias("set_b"), F.col("node").alias("b")), "set_b").select("a", "b")
    linked = nodes.join(connected(edges, f"{stage}/components"), "node", "left") \
        .select("set", "members", F.coalesce("component", "node").alias("group"))
    sizes = linked.groupBy("group").agg(F.sum("members").alias("size")).where("size > 1")
    return docs.select("set", "id").join(linked.join(sizes, "group").select("set", "group", "size"), "set") \
        .select("id", "group", "size")
