"""Secrets, hard negatives and manifests on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from immogrid.llm.hard_negatives import exact_products, mine_hard_negatives
from immogrid.llm.merkle import build_manifest, fold_witness, row_digest, witness_digest
from immogrid.llm.queries import document_secrets
from immogrid.llm.secrets import find_secrets, infer_automaton, learn_formats, likelihoods


def _made_up(r, letters, size):
    """A credential invented for the test."""
    return "".join(r.choices(letters, k=size))


def test_secrets(spark, tmp_path):
    r = random.Random(3)
    words = ["".join(r.choices("etaoinshrdlu", k=r.randint(3, 16))) for _ in range(3000)]
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    own = lambda: "zq_" + _made_up(r, upper, 24)
    texts = [" ".join(r.choices(words, k=30) + [f"api_key = '{own()}'"]) for _ in range(300)]
    key, hidden = "AKIA" + _made_up(r, upper, 16), own()
    odd = [None, "", "é " + key, f"see {hidden}.", "password=short token = abcdefghijklmnop", "SECRET: 'AbCdEfGhIjKl' ſecret=abcdefghijklmnop",
           "0123456789abcdef0 ninetheeinsteadhours", "x" * 300_000 + " token=" + "f" * 5000, "AKIAAKIA" + "Z" * 12]
    docs = spark.createDataFrame([(k, t, "s") for k, t in enumerate(odd + texts)], "doc_id long, text string, spans string")
    docs = docs.union(docs.where("doc_id = 2"))
    rows = find_secrets(docs, learn_formats(docs)).collect()
    found = {x["doc_id"]: [tuple(s) for s in x["spans"]] for x in rows}
    assert len(rows) == len(odd) + len(texts) + 1
    assert found[0] == found[1] == []
    assert found[2] == [("access", 2, 22, True)]
    assert found[3] == [("assign", 4, 4 + len(hidden), False)]
    assert found[4] == [("assign", 15, 39, True)]
    assert found[5] == [("assign", 0, 21, True)]
    assert found[6] == [("hex", 0, 17, True)]
    assert found[7] == [("assign", 300_001, 305_007, True), ("hex", 300_007, 305_007, True)]
    assert found[8] == [("access", 0, 20, True)]
    assert all([s[0] for s in found[k]] == ["assign"] for k in range(len(odd), len(found)))
    assert find_secrets(docs.limit(0), learn_formats(docs.limit(0))).count() == 0

    docs.where("doc_id in (0, 7)").write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    listed = "assign:300001:305007,hex:300007:305007"
    assert sorted(map(tuple, document_secrets(spark, str(tmp_path)).collect())) == [(0, 0, 0, 0, digest(""), ""), (7, 1, 0, 1, digest(listed), listed)]


def test_long_secrets_are_found_by_their_format(spark):
    r = random.Random(8)
    own = lambda size: "zq_" + _made_up(r, "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", size)
    hidden = own(900)
    texts = [f"see {hidden} there"] + [f"some-ordinary-{_made_up(r, 'etaoinshrdlu', 20)} api_key = '{own(r.choice((600, 1200)))}'" for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x["doc_id"]: [tuple(s) for s in x["spans"]] for x in find_secrets(docs, learn_formats(docs)).collect()}
    assert found[0] == [("assign", 4, 4 + len(hidden), False)]
    assert all([s[0] for s in found[k]] == ["assign"] for k in range(1, len(texts)))


def test_automaton_learns_a_format():
    r = random.Random(4)
    made = lambda: ("k-" + _made_up(r, "0123456789", 8)).encode()
    automaton = infer_automaton([made() for _ in range(1000)])
    like, unlike = likelihoods([made() for _ in range(100)], automaton), likelihoods([b"k8-0123456", b"0123456789", b"k-abcdefgh"], automaton)
    assert len(automaton.step) < 20 and like.min() > unlike.max() + 5


def test_products_are_exact():
    r = np.random.default_rng(5)
    left, right = r.integers(-2**20, 2**20, (7, 150)), r.integers(-2**20, 2**20, (9, 150))
    assert (exact_products(left, right) == left @ right.T).all()


def _best(rows, anchor, positives, negatives):
    """Brute force over all rows."""
    score = lambda a, b: sum(x * y for x, y in zip(rows[a][1], rows[b][1]))
    order = lambda ids: sorted(ids, key=lambda k: (-score(anchor, k), k))
    own = order(k for k in rows if k != anchor and rows[k][0] == rows[anchor][0])[:positives]
    other = order(k for k in rows if rows[k][0] != rows[anchor][0])
    for p in own:
        s = score(anchor, p)
        near = [k for k in other if 50 * s <= 100 * score(anchor, k) <= 95 * s][:negatives]
        yield from ((anchor, p, n, k, s, score(anchor, k)) for n, k in enumerate(near, 1))


def test_hard_negatives(spark):
    r = random.Random(6)
    rows = {k: (r.choice("abc"), [r.randint(-4, 4) for _ in range(r.choice((5, 5, 5, 3, 0)))]) for k in range(400)}
    rows |= {k: ("a" if k % 2 else "b", [1, 1, 1, 1, 1]) for k in range(400, 600)}  # ties
    odd = [(1000, None, [1.0] * 5), (1001, "a", None), (1002, "a", [1.0, None]), (1003, "a", [float("nan")] * 5), (1004, "b", [float("inf")] * 5),
           (None, "a", [9.0] * 5), (0, "z", [9.0] * 5)]
    table = spark.createDataFrame([(k, label, [float(x) for x in v]) for k, (label, v) in rows.items()] + odd,
                                  "vec_id long, rank string, embedding array<float>").withColumn("label", F.col("rank"))
    mined = mine_hard_negatives(table, F.col("vec_id") % 9 == 0, positives=3, negatives=4, scale=1)
    want = sorted(x for k in rows if k % 9 == 0 for x in _best(rows, k, 3, 4))
    assert want and sorted(map(tuple, mined.collect())) == want
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(table, F.lit(None).cast("boolean")).count() == 0
    with pytest.raises(ValueError):
        mine_hard_negatives(table, F.lit(True), scale=1 << 30)


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """Root, and siblings by leaf, of nodes (digest, leaves below it), level by level."""
    siblings = {leaf: [] for _, below in nodes for leaf in below}
    while len(nodes) > 1:
        runs = [nodes[k:k + 2] for k in range(0, len(nodes), 2)]
        for run in runs:
            for n, (_, below) in enumerate(run):
                for leaf in below:
                    siblings[leaf] += [digest for m, (digest, _) in enumerate(run) if m != n]
        nodes = [(_hash(*[digest for digest, _ in run]), sum([below for _, below in run], [])) for run in runs]
    return nodes[0][0], siblings


@pytest.mark.parametrize("height", [1, 3, 12])
def test_manifest(spark, height):
    r = random.Random(7)
    rows = [(k, r.choice([None, "", "de", "é", "en", "en", "en"]), r.choice([None, "a:1", "ü"])) for k in r.sample(range(1000), 90)] + [(2000, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, root string")
    made = build_manifest(docs.withColumn("leaf", row_digest(F.col("doc_id"), F.col("root"))), height=height)
    got = {x[0]: tuple(x)[1:] for x in made.select("doc_id", "leaf", "subroot", "root", witness_digest(F.col("witness")),
                                                    fold_witness(F.col("leaf"), F.col("witness")), fold_witness(F.lit("0" * 64), F.col("witness"))).collect()}
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {k: _hash(text(k), text(t)) for k, _, t in rows}
    groups = [sorted(k for k, lang, _ in rows if lang == own) for own in sorted({x[1] for x in rows}, key=lambda x: (x is not None, (x or "").encode()))]
    trees = [_tree([(leaves[k], [k]) for k in own]) for own in groups]
    root, above = _tree([(tree[0], own) for tree, own in zip(trees, groups)])
    for (subroot, siblings), own in zip(trees, groups):
        for k in own:
            assert got[k][:5] == (leaves[k], subroot, root, _hash(*siblings[k], *above[k]), root)
            assert got[k][5] != root
    assert len(got) == len(rows)


def test_manifest_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (None, None), (1, None), (1, None)], "doc_id long, lang string").withColumn("leaf", row_digest(F.col("doc_id")))
    made = build_manifest(docs).select(fold_witness(F.col("leaf"), F.col("witness")) == F.col("root")).collect()
    assert [x[0] for x in made] == [True] * 4
    assert build_manifest(docs.limit(0)).count() == 0
    assert build_manifest(docs.withColumn("leaf", F.lit(None).cast("string"))).count() == 0
