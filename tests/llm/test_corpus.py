"""Corpus operators against brute force, library results and exact round trips.

All texts here are made up for the tests: random words, copies with edits, and odd rows.
"""

import base64
import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedlens.llm import (byte_bpe, chat_perspectives, fingerprints, id_files, ngram_join, packing,
                          piece_counts, quality_model, quality_rules, substring_dedup, word_ids)
from feedlens.operators import components
from feedlens.workspace import run_folder

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, n_words string, node string"


def made_up_texts() -> list:
    rnd = random.Random(7)
    words = ["the", "of", "and", "Éa", "in,", "x1.", "it's", "ΣΑΣ", "İs", "'s", "$$$"] + [
        "".join(rnd.choices("abcdeth", k=rnd.randint(2, 8))) for _ in range(300)]
    base = [" ".join(rnd.choices(words, k=rnd.randint(25, 90))) for _ in range(25)]
    texts = base + base[:5]
    for text in base[:10]:  # near copies, and passages of others
        w = text.split(" ")
        w[3] = "changed"
        texts.append(" ".join(w))
        texts.append("own words first\n" + " ".join(w[5:40]) + "  \tand last")
    same = "one two three four five six"
    return texts + [None, "", " \n\t", "short", "Short", "a" * 3000, f"{same}\n{same}\n{same}\n\n日本語 \x0b\x85x", base[0] * 30]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, "en", "clash", "clash") for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def odd(spark, rows):
    """Repeated rows, a repeated id and rows without an id."""
    return spark.createDataFrame(rows[:30] + rows[:3] + [(1, "another text", None, None, None),
                                                         (None, rows[2][1], "xx", "", ""), (None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return word_ids.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def library_ids(tokenizer, texts):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_str(tokenizer)
    whole.encode_special_tokens = True
    return [e.ids for e in whole.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def packed_ids(ids):
    return b"".join(i.to_bytes(4, "little") for i in ids)


def test_substrings_equal_brute_force(spark, docs, rows):
    split = [(i, WORD.findall(t or "")) for i, t, *_ in rows]
    first, want = {}, {}
    for i, w in split:
        for s in range(len(w) - 19):
            first.setdefault(tuple(w[s:s + 20]), (i, s))
    for i, w in split:
        gone = {k for s in range(len(w) - 19) if first[tuple(w[s:s + 20])] < (i, s) for k in range(s, s + 20)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    out = substring_dedup.without_repeats(docs, run_folder(spark, "test"))
    assert out.columns[:5] == docs.columns
    assert {r["doc_id"]: (r["__n_words"], r["__n_removed"], r["__kept"]) for r in out.collect()} == want
    assert sum(w[1] > 0 for w in want.values()) > 10


@pytest.mark.parametrize("width,threshold", [(4, 85), (5, 80)])
def test_ngram_join_equals_brute_force(spark, docs, rows, width, threshold):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, t, *_ in rows:
        w = WORD.findall((t or "").translate(lower))
        sets.append({tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set())
    component = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= threshold * len(x | y) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    got = ngram_join.linked_documents(docs, run_folder(spark, "test"), width, threshold).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
        i: (len(s), component[i]) for i, s in enumerate(sets)}
    assert len(set(component)) < len(sets) - 8


def test_near_copies_that_do_not_link_form_few_groups(spark):
    """Copies of a text with three words changed in each: few reach the threshold, all meet one leader."""
    rnd = random.Random(4)
    text = [f"w{rnd.randrange(10**6)}" for _ in range(200)]
    texts = []
    for i in range(300):
        own = list(text)
        for at in rnd.sample(range(200), 3 if i % 3 else 1):
            own[at] = f"c{i}-{at}"
        texts.append(" ".join(own))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folder = run_folder(spark, "test")
    got = {r["doc_id"]: r["component_id"] for r in ngram_join.linked_documents(df, folder, 4, 90).collect()}
    sets = [{t[i:i + 4] for i in range(197)} for t in (tuple(x.split(" ")) for x in texts)]
    least = list(range(300))
    for _ in range(20):
        for i in range(300):
            for j in range(i):
                if 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                    least[i] = least[j] = min(least[i], least[j])
        if all(least[least[i]] == least[i] for i in range(300)):
            break
    assert got == dict(enumerate(least)) and len(set(least)) > 10
    assert spark.read.parquet(f"{folder}/members").select("group").distinct().count() < 10


def test_chains_are_one_component(spark):
    shuffled = [random.Random(seed).sample(range(n), n) for seed, n in ((1, 10), (2, 10), (3, 100))]
    for path in ([0, 1, 2, 3], *shuffled):
        edges = spark.createDataFrame(list(zip(path, path[1:])), "a long, b long")
        got = components.connected(edges, run_folder(spark, "test")).collect()
        assert sorted(map(tuple, got)) == [(node, 0) for node in range(len(path))]


def test_texts_without_an_id_link_others(spark):
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join(words[k:k + 45]) for k in (0, 3, 6)]  # only neighbours share four fifths of their runs
    other = " ".join(f"x{k}" for k in range(45))
    docs = spark.createDataFrame([(1, texts[0]), (None, texts[1]), (None, texts[1]), (2, texts[2]), (2, other)],
                                 "doc_id long, text string")
    got = ngram_join.linked_documents(docs, run_folder(spark, "test"), 4, 80).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 42, 1), (2, 42, 1), (2, 42, 2), (None, 42, 1), (None, 42, 1)]


def test_one_row_of_each_group_stays(spark):
    one, two, three = (" ".join(f"{c}{k}" for k in range(45)) for c in "xyz")
    docs = spark.createDataFrame([(1, one), (1, one), (2, one + " more"), (2, two), (None, two), (None, three),
                                  (None, three), (3, None)], "doc_id long, text string")
    got = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted(map(tuple, got.collect()), key=str) == [(1, one), (2, two), (3, None), (None, three)]


def test_sketches_never_differ_by_more_than_their_sets():
    rng = np.random.default_rng(7)
    for size in (1, 512, 513, 5000):
        one = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        for changed in (0, 1, size // 20, size):
            other = np.unique(np.r_[one[changed:], rng.integers(0, 2**63, changed + 3).astype(np.uint64)])
            s, t = ngram_join.parity_sketch(one), ngram_join.parity_sketch(other)
            least = min(len(s), len(t))
            bits = np.bitwise_count(ngram_join.folded(s, least) ^ ngram_join.folded(t, least)).sum()
            assert bits <= len(np.setxor1d(one, other))
    assert bits > size / 2  # sets that share nothing are told apart


def test_packing_places_every_piece_once(docs, rows, tokenizer, spark):
    pieces = packing.token_pieces(docs, tokenizer, 64)
    got = packing.pack(pieces, 64, run_folder(spark, "test")).collect()
    by_doc = collections.defaultdict(list)
    sequences = collections.defaultdict(list)
    for r in got:
        by_doc[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for (i, *_), ids in zip(rows, library_ids(tokenizer, [r[1] for r in rows])):
        ids = [*ids, 0]
        assert sorted(by_doc[i]) == [(k, at, len(ids[at:at + 64]), zlib.crc32(packed_ids(ids[at:at + 64])))
                                     for k, at in enumerate(range(0, len(ids), 64))]
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(r["length"] for r in got)
    assert len(sequences) <= -(-total // 64) + 2


def test_token_memory_stays_within_its_limit(tokenizer, monkeypatch):
    monkeypatch.setattr(word_ids, "MOST_BYTES", 50_000)
    memory = word_ids.ChunkIds(tokenizer)
    texts = [f"word{i} {'long' * 40}{i} x{i}!" for i in range(500)]
    assert [memory.of(t) for t in texts] == [packed_ids(ids) for ids in library_ids(tokenizer, texts)]
    assert len(memory) + len(memory.stems) < 300 and max(map(len, memory)) <= word_ids.LONGEST_KEPT


def test_words_that_keep_coming_are_encoded_once(tokenizer, monkeypatch):
    """However many words come a single time in between, in whatever spelling."""
    monkeypatch.setattr(word_ids, "MOST_BYTES", 50_000)
    encoded = []

    class Counted(word_ids.ChunkIds):
        def ids(self, values):
            encoded.append(values)
            return word_ids.ChunkIds.ids(values)

    memory = Counted(tokenizer)
    letters = "abcdefghij"
    words = [a + b + c for a in letters for b in letters for c in letters]
    texts = [f"éternel {w.title()}" for w in words]
    assert [memory.of(t) for t in texts] == [packed_ids(ids) for ids in library_ids(tokenizer, texts)]
    assert len(encoded) == len(words) + 1


def test_texts_encoded_together_look_up_each_word_once(tokenizer, rows):
    """In whatever spelling and however often it comes."""
    looked_up = []

    class Counted(word_ids.ChunkIds):
        def of_words(self, words):
            looked_up.extend(words)
            return super().of_words(words)

    texts = [r[1] for r in rows] + ["Éa\x0bTwice twice,\ttwice.\r\nTWICE!?", "H\u0331 h\u0331 J\u030c"] * 100
    got = list(Counted(tokenizer).of_all(pa.array(texts)))
    assert got == [packed_ids(ids) for ids in library_ids(tokenizer, texts)]
    assert looked_up.count("twice") == 1 and len(looked_up) == len(set(looked_up))


def test_plans_fix_perfect_pairs_first():
    slots = packing.plan_slots({60: 3, 40: 2, 39: 1, 100: 1, 1: 1}, 100)
    assert sum(s[2] - s[1] for s in slots) == 8
    assert 1 + max(s[4] + (s[2] - s[1]) // s[3] - 1 for s in slots) == 4


def test_byte_bpe_equals_tiktoken(docs, rows):
    import tiktoken
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), encoding="ascii") as f:
        table = f.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, table.splitlines())}
    own = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r["doc_id"]: (bytes(r["ids"]), bytes(r["decoded"])) for r in byte_bpe.encode_texts(docs, table).collect()}
    assert got == {i: (packed_ids(own.encode_ordinary(t or "")), (t or "").encode()) for i, t, *_ in rows}


def test_fingerprints_add_up_and_compare(docs, rows):
    got = {r["doc_id"]: r for r in fingerprints.compare_with_next(docs).collect()}
    texts = [t or "" for _, t, *_ in rows]
    for i, text in enumerate(texts):
        edited = fingerprints.spliced(text, texts[(i + 1) % len(texts)])
        assert (got[i]["n_chars"], got[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i]["near_next"] <= 1 and 0 <= got[i]["near_edited"] <= 1
    assert (got[0]["fingerprint"] == got[25]["fingerprint"]) and len({r["fingerprint"] for r in got.values()}) == len(set(texts))
    parts, whole = fingerprints.vectors(["a b c d", "e f g"]), fingerprints.vectors(["e f g\na b c d"])
    assert all((p.sum(0, dtype=p.dtype) == w[0]).all() for p, w in zip(parts, whole))
    assert sum(r["near_edited"] for r in got.values()) > sum(r["near_next"] for r in got.values()) + 10


def test_fingerprints_count_long_repeats():
    identity, counts = fingerprints.vectors(["x " * 40000, "x " * 20000])
    assert fingerprints.likeness((identity[:1], counts[:1]), (identity[1:], counts[1:]))[0] > 0.99


def test_id_files_round_trip(spark, docs, rows, tokenizer):
    folder = run_folder(spark, "test")
    id_files.write_id_files(docs, tokenizer, 2, f"{folder}/files", f"{folder}/stage")
    got = {r["doc_id"]: (r["start"], r["n_tokens"], bytes(r["ids"]))
           for r in id_files.read_id_files(spark, f"{folder}/files").collect()}
    start = 0
    for (i, *_), ids in zip(rows, library_ids(tokenizer, [r[1] for r in rows])):
        assert got[i] == (start, len(ids) + 1, packed_ids([*ids, 2]))
        start += len(ids) + 1


def test_code_lengths_are_limited_and_complete():
    import numpy as np
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89])
    best, short = id_files.code_lengths(counts, 18), id_files.code_lengths(counts, 5)
    assert best[11] == 1 and best.max() == 10 and short.max() <= 5
    assert all(sum(2.0 ** -int(n) for n in x if n) == 1 for x in (best, short))


def test_word_pieces_equal_greedy_matching(docs, rows, tokenizer):
    vocabulary = set(piece_counts.vocabulary_bytes(tokenizer))

    def count(word: str) -> int:
        text, n = re.sub("[A-Z]", lambda m: m[0].lower(), word).encode() + b" ", 0
        while text:
            text = text[next(k for k in range(min(len(text), 120), 0, -1) if text[:k] in vocabulary):]
            n += 1
        return n

    got = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in piece_counts.token_counts(docs, tokenizer).collect()}
    assert got == {i: (len(w := WORD.findall(t or "")), sum(map(count, w))) for i, t, *_ in rows}


def test_quality_counts_equal_brute_force(docs, rows):
    references = quality_rules.language_references(docs)
    for r in quality_rules.judged(docs, references).collect():
        text = r["row"]["text"] or ""
        w = WORD.findall(text)
        runs = collections.Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        repeated = {j for k in range(len(w) - 4) if runs[tuple(w[k:k + 5])] > 1 for j in range(k, k + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(w) < 10 or 100 * len(repeated) > 20 * len(w)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == (
            len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (r["kept"] and failed)
    kept = quality_rules.passing(docs, references)
    assert kept.columns == docs.columns and 0 < kept.count() < len(rows)


def test_quality_model_tells_lists_from_prose(spark):
    rnd = random.Random(2)
    words = ["".join(rnd.choices("abcdeth", k=rnd.randint(2, 8))) for _ in range(300)]
    texts = [(i, (" | " if i % 3 == 0 else " ").join(rnd.choices(words, k=rnd.randint(20, 60)))) for i in range(400)]
    docs = spark.createDataFrame([*texts, (400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(400, None)], "doc_id long, quality int")
    model = quality_model.train(docs, labels, run_folder(spark, "test"), trees=3, depth=2)
    scored = docs.withColumn("score", quality_model.scorer(model)("text")).where(quality_model.in_holdout(F.col("doc_id")))
    got = [(r["doc_id"] % 3 > 0) == (r["score"] >= 0.3) for r in scored.where("doc_id < 400").collect()]
    assert len(got) > 50 and all(got)
    one_kind = quality_model.train(docs, labels.where("quality = 1"), run_folder(spark, "test"))
    assert docs.select(quality_model.scorer(one_kind)("text").alias("s")).where("s < 0.5").count() == 0


def test_every_participant_is_the_assistant_once(spark):
    turns = spark.createDataFrame([(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, None, "?"),
                                   (None, 0, "ann", "x")], "conv_id long, turn int, role string, text string")
    got = chat_perspectives.perspectives(turns).orderBy("conv_id", "assistant", "turn").collect()
    ann = [r for r in got if (r["conv_id"], r["assistant"]) == (1, "ann")]
    assert "".join(r["segment"] for r in ann) == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=bob\n<|im_end|>\n<|im_start|>user\n?<|im_end|>\n")
    assert [r["segment"][r["learn_from"]:r["learn_to"]] for r in ann if r["learn"]] == ["Hi<|im_end|>"]
    assert len(got) == 9


def test_odd_and_empty_tables(spark, odd, tokenizer):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), encoding="ascii") as f:
        ranks = f.read()

    def through_files(df):
        folder = run_folder(spark, "test")
        id_files.write_id_files(df, tokenizer, 2, f"{folder}/files", f"{folder}/stage")
        return id_files.read_id_files(spark, f"{folder}/files")

    for df, n in ((odd, odd.count()), (odd.where("false"), 0)):
        assert substring_dedup.without_repeats(df, run_folder(spark, "test")).count() == n
        assert ngram_join.linked_documents(df, run_folder(spark, "test")).count() == n
        assert packing.pack(packing.token_pieces(df, tokenizer, 2048), 2048, run_folder(spark, "test")).count() == n
        assert byte_bpe.encode_texts(df, ranks).count() == n
        assert fingerprints.compare_with_next(df).count() == n
        assert through_files(df).count() == n
        assert piece_counts.token_counts(df, tokenizer).count() == n
        assert quality_rules.judged(df, quality_rules.language_references(df)).count() == n
