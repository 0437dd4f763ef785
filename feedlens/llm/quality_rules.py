"""Rules that keep ordinary prose, in built-in DataFrame functions only.

Base rules fail texts of very few words and texts that repeat themselves. The
others are compared with their language: how their characters divide into
classes, and how often the language's commonest words occur, must not be
further from the language's own distribution than a Jensen-Shannon distance.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

#: The commonest function words of each language; their shares tell prose from lists and noise.
COMMON_WORDS = {
    "de": ["das", "der", "die", "ein", "eine", "für", "in", "ist", "mit", "nicht", "und", "von", "zu"],
    "en": ["a", "and", "are", "as", "by", "for", "in", "is", "it", "of", "that", "the", "this", "to", "was", "with"],
    "es": ["de", "del", "el", "en", "es", "la", "las", "los", "no", "para", "por", "que", "un", "una", "y"],
    "fr": ["dans", "de", "des", "du", "en", "est", "et", "la", "le", "les", "par", "pour", "que", "un", "une"],
}
#: ASCII characters by class; all others form one more.
CLASSES = {
    "A": string.ascii_uppercase,
    "a": string.ascii_lowercase,
    "0": string.digits,
    "!": string.punctuation,
    " ": " \t\n\v\f\r",
}

BLANK = "[\\x20\\x09-\\x0D]+"
WINDOW = 5


def words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANK), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of five that the text has twice or more, its first occurrence included."""
    def runs(w: Column) -> Column:
        last = F.size(w) - WINDOW
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])))

    def count(r: Column) -> Column:
        return F.when(F.size(F.array_distinct(r)) < F.size(r), _covered(r))

    return F.coalesce(_once(_once(words, runs), count), F.lit(0)).cast("long")


def _covered(runs: Column) -> Column:
    """Words in the repeated ones of ``runs``: equal runs are neighbours once sorted, so no two are compared twice."""
    placed = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))

    def starts(s: Column) -> Column:
        twice = F.transform(s, lambda x, i: F.when(
            F.coalesce(x["run"] == F.get(s, i - 1)["run"], F.lit(False))
            | F.coalesce(x["run"] == F.get(s, i + 1)["run"], F.lit(False)), x["at"]))
        return F.array_sort(F.filter(twice, lambda at: at.isNotNull()))

    def covered(at: Column) -> Column:
        own = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    return _once(_once(placed, starts), covered)


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, wherever the optimizer moves the expression."""
    return F.transform(F.array(value), use)[0]


def shares(counts: Column) -> Column:
    """Counts as shares of their sum; NULL when they are all 0."""
    return _once(counts, lambda c: _once(F.aggregate(c, F.lit(0.0), lambda t, n: t + n),
                                         lambda t: F.when(t > 0, F.transform(c, lambda n: n / t))))


def class_counts(text: Column) -> Column:
    """Characters of each class, and those of none."""
    # Each character becomes its class's sign; what is missing without a sign is how often it stood there.
    signs = F.translate(text, "".join(CLASSES.values()), "".join(k * len(v) for k, v in CLASSES.items()))

    def count(s: Column) -> Column:
        own = F.array(*[(F.length(s) - F.length(F.replace(s, F.lit(k), F.lit("")))).cast("double") for k in CLASSES])
        return _once(own, lambda a: F.concat(a, F.array(F.length(s) - F.aggregate(a, F.lit(0.0), lambda t, n: t + n))))

    return _once(signs, count)


def common_counts(words: Column, lang: Column) -> Column:
    """Occurrences of each common word of ``lang``, and of all other words; NULL for a language without a list."""
    def count(common: list[str]) -> Column:
        return _once(F.filter(F.transform(words, F.lower), lambda w: w.isin(common)), lambda f: split(f, common))

    def split(found: Column, common: list[str]) -> Column:
        listed = F.concat(F.lit(" "), F.array_join(found, "  "), F.lit(" "))
        own = _once(listed, lambda s: F.array(*[
            ((F.length(s) - F.length(F.replace(s, F.lit(f" {c} "), F.lit("")))) / (len(c) + 2)).cast("double")
            for c in common]))
        return F.concat(own, F.array((F.size(words) - F.size(found)).cast("double")))

    out = F.lit(None).cast("array<double>")
    for code, common in COMMON_WORDS.items():
        out = F.when(lang == code, count(common)).otherwise(out)
    return out


def distance(a: Column, b: Column) -> Column:
    """The Jensen-Shannon distance of two distributions: 0 for equal ones, 1 for ones that share nothing."""
    part = F.zip_with(a, b, lambda p, q: _once((p + q) / 2, lambda m: (
        F.when(p > 0, p * F.log2(p / m)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / m)).otherwise(0.0)) / 2))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(part, F.lit(0.0), lambda t, x: t + x)))


def _histograms(docs: DataFrame) -> DataFrame:
    return docs.select("lang", F.coalesce("text", F.lit("")).alias("text"), words(F.col("text")).alias("words")) \
        .select("lang", F.size("words").alias("n"), shares(class_counts(F.col("text"))).alias("classes"),
                shares(common_counts(F.col("words"), F.col("lang"))).alias("common"))


def language_references(docs: DataFrame, least_words: int = 50) -> list:
    """The mean distributions of each language with a word list, over all its texts of at least ``least_words``.

    One row for each list above at most, so they are collected.
    """
    sized = _histograms(docs.where(F.col("lang").isin(*COMMON_WORDS))).where(F.col("n") >= least_words)
    bins = {k: max(map(len, COMMON_WORDS.values())) + 1 if k == "common" else len(CLASSES) + 1
            for k in ("classes", "common")}
    means = [F.array(*[F.avg(F.get(k, F.lit(i))) for i in range(n)]).alias(k) for k, n in bins.items()]
    return sized.groupBy("lang").agg(*means).collect()


def judged(docs: DataFrame, references: list, most_classes: float = 0.3, most_common: float = 0.3,
           least_words: int = 50) -> DataFrame:
    """Each document as ``row``, with its counts, its distances and whether it is ``kept``.

    ``docs`` has ``text`` and ``lang``; other columns may have any names. A NULL
    or empty text has no words, so it fails the base rules. Texts of fewer than
    ``least_words`` and languages without a reference are too thin to compare:
    there the distances are NULL and the base rules alone decide.
    """
    text, own = F.coalesce("row.text", F.lit("")), F.col("words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))

    def reference(name: str) -> Column:
        out = F.lit(None).cast("array<double>")
        for known in references:
            mean = F.array(*[F.lit(x) for x in known[name] if x is not None])
            out = F.when(F.col("row.lang") == known["lang"], mean).otherwise(out)
        return out

    enough = F.size(own) >= least_words
    measured = docs.select(F.struct("*").alias("row")).select("row", words(F.col("row.text")).alias("words")).select(
        "row", F.size(own).cast("long").alias("n_words"),
        F.length(F.array_join(own, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(own).alias("n_repeat_words"),
        F.when(enough, distance(shares(class_counts(text)), reference("classes"))).alias("class_distance"),
        F.when(enough, distance(shares(common_counts(own, F.col("row.lang"))), reference("common")))
        .alias("common_distance"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    close = (F.coalesce("class_distance", F.lit(0.0)) <= most_classes) \
        & (F.coalesce("common_distance", F.lit(0.0)) <= most_common)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & close)


def passing(docs: DataFrame, references: list) -> DataFrame:
    """The documents that are kept, as they came."""
    # Rows are left out by a generator: a filter would be moved down and work out every count again.
    return judged(docs, references).select(F.inline(F.when(F.col("kept"), F.array("row"))))
