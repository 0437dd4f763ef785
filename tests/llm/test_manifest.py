"""The dataset manifest against hashing by hand. All rows are made up for the tests."""

import collections
import hashlib
import zlib

import pytest

from feedlens.llm import dataset_manifest, jobs
from feedlens.workspace import run_folder


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def levels(leaves, run):
    """All levels of a tree, leaves first."""
    out = [leaves]
    while len(out[-1]) > 1:
        out.append([h(*out[-1][i:i + run]) for i in range(0, len(out[-1]), run)])
    return out


def path_of(tree, at, run):
    path = []
    for level in tree[:-1]:
        start = at // run * run
        path.append((level[start:at], level[at + 1:start + run]))
        at //= run
    return path


def by_hand(rows, run):
    """``{(group, key, leaf): (path, subroot, root)}`` of rows ``(group, key, leaf)``."""
    groups = collections.defaultdict(list)
    for group, key, leaf in rows:
        groups[group].append((key is not None, key, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([leaf for *_, leaf in sorted(groups[g])], run) for g in names}
    crown = levels([trees[g][-1][0] for g in names], run)
    out = {}
    for i, g in enumerate(names):
        for at, (_, key, leaf) in enumerate(sorted(groups[g])):
            path = path_of(trees[g], at, run) + path_of(crown, i, run)
            out.setdefault((g, key, leaf), []).append(
                (tuple(("".join(a), "".join(b)) for a, b in path), trees[g][-1][0], crown[-1][0]))
    return out


@pytest.mark.parametrize("run", [2, 3])
def test_every_path_is_as_by_hand(spark, monkeypatch, run):
    monkeypatch.setattr(dataset_manifest, "BLOCK_ROWS", 9)  # several levels of blocks
    rows = [("big", i, h(str(i))) for i in range(101)] + [(f"g{i}", i, h(str(i))) for i in range(12)]
    rows += [(None, 5, h("x")), (None, 5, h("x")), (None, None, h("y")), ("", 1, h("z")), ("é", 7, h("w")), ("two", 1, h("a")),
             ("two", 2, h("b"))]
    df = spark.createDataFrame([(*r, "own", "own") for r in rows],
                               "group string, key long, node string, position string, path_ string").repartition(7)
    got = collections.defaultdict(list)
    for r in dataset_manifest.prove(df, "group", "key", "node", run_folder(spark, "t"), run).collect():
        assert r["position"] == "own"
        got[r["group"], r["key"], r["node"]].append((tuple((s["before"], s["after"]) for s in r["path"]),
                                                     r["subroot"], r["root"]))
    want = by_hand(rows, run)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def check_job(spark, rows):
    folder = run_folder(spark, "documents")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    got = jobs.manifest_proofs(spark, folder).collect()
    assert len(got) == len(rows)
    leaf = {}
    for i, text, lang, source, n in rows:
        leaf.setdefault(i, []).append((lang, n, h(*map(field, (i, source, lang, n, text))),
                                       h(*map(field, (i, source, lang, None if n is None else n + 1, text)))))
    want = by_hand([(lang, i, own) for i, all_ in leaf.items() for lang, _, own, _ in all_], 2)
    for r in got:
        (lang, n, own, other), = [x for x in leaf[r["doc_id"]] if x[2] == r["leaf"]][:1]
        proofs = {h(*[a + b for a, b in path]): (sub, root) for path, sub, root in want[lang, r["doc_id"], own]}
        assert proofs[r["proof_sha256"]] == (r["subroot"], r["root"])
        changed = r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 7 == 0 and n is not None
        assert r["verified"] == (not changed) == (r["folded_root"] == r["root"])


def test_job_on_odd_rows(spark):
    rows = [(i, f"text {i} é", "en" if i % 3 else "de", "web", i) for i in range(60)]
    check_job(spark, rows + [(3, "text 3 é", "de", "web", 3), (1000, None, None, None, None), (None, "", "xx", "", 0),
                             (1001, "long " * 200_000, "en", "web", 1)])


def test_no_rows(spark):
    folder = run_folder(spark, "documents")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{folder}/documents.parquet")
    df = jobs.manifest_proofs(spark, folder)
    assert df.columns[-1] == "verified" and df.count() == 0


def test_one_row_is_its_own_root(spark):
    df = spark.createDataFrame([("a", 1, h("1"))], "g string, k long, leaf string")
    r = dataset_manifest.prove(df, "g", "k", "leaf", run_folder(spark, "t")).first()
    assert (r["path"], r["subroot"], r["root"]) == ([], h("1"), h("1"))
