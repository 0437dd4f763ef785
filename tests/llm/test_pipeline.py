"""The corpus pipeline on planted cases. All texts are made up for the tests: random words, lists and copies."""

import collections
import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from feedlens.llm import substring_dedup, word_ids
from feedlens.workspace import run_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rnd: random.Random, words: list[str], n: int) -> str:
    return " ".join(rnd.choices(words, k=n))


def test_planted_cases_through_all_stages(spark, tmp_path):
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdeth", k=rnd.randint(2, 8))) for _ in range(300)]
    texts = {i: prose(rnd, words, rnd.randint(40, 80)) for i in range(200)}
    lists = {i: " | ".join(rnd.choices(words, k=rnd.randint(40, 80))) for i in range(200, 300)}
    passage = texts[3].split(" ")[5:35]
    own = prose(rnd, words, 60).split(" ")
    planted = {
        300: texts[0],                                      # an exact copy
        301: texts[1] + " changed",                         # a near copy
        302: " ".join(own[:30] + passage + own[30:]),       # a passage of another document
        303: "too few words",
        304: " ".join(["again and again it says"] * 20),    # repeats itself
        305: None,
        306: "",
        307: texts[2].replace(" ", "  \n", 3) + " " + prose(rnd, words, 200),  # begins with a whole document
    }
    rows = texts | lists | planted
    spark.createDataFrame([(i, t, "xx", None, None if t is None else len(t)) for i, t in rows.items()], SCHEMA) \
        .repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i in range(300)], "doc_id long, quality int") \
        .write.parquet(f"{tmp_path}/labels.parquet")

    lengths, places = collections.Counter(), collections.defaultdict(list)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        lengths[r["doc_id"]] += r["length"]
        places[r["sequence_id"]].append((r["offset"], r["length"]))

    kept = texts | {302: " ".join(own), 307: " ".join(planted[307].split()[len(texts[2].split(" ")):])}
    definition = word_ids.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    from tokenizers import Tokenizer
    encoded = Tokenizer.from_str(definition).encode_batch(list(kept.values()), add_special_tokens=False)
    assert lengths == {i: len(e.ids) + 1 for i, e in zip(kept, encoded)}
    for held in places.values():
        ends = [0]
        for offset, length in sorted(held):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048


def test_a_filter_does_not_clean_texts_again(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    cleaned = substring_dedup.without_repeats(docs, run_folder(spark, "test")).where(F.col("__n_removed") == 0)
    assert cleaned._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert {(r["doc_id"], r["__kept"]) for r in cleaned.collect()} == {(1, "a b"), (2, "")}
