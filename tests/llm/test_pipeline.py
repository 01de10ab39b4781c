"""Each stage of the corpus pipeline on made-up rows whose ids are missing or repeated."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, source string, n_chars long"


def prose(seed, n=60):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=5)) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(k, t, "s", len(t or "")) for k, t in rows], DOCS)


def held(df):
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A benchmark of one item, and labels by which texts with the word zonk are toxic."""
    path = str(tmp_path_factory.mktemp("corpus"))
    known = [(k, prose(k) + " zonk zonk" * (k % 5 == 0)) for k in range(600)]
    table(spark, known).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k % 5 == 0)) for k, _ in known], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(7000, 20))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_toxic_rows(spark, folder):
    clean = [(None, prose(1001)), (None, prose(1002)), (5, prose(1003)), (5, prose(1003)), (6, None)]
    toxic = [(None, prose(1004) + " zonk zonk"), (5, prose(1005) + " zonk zonk")]
    assert held(corpus_pipeline.remove_toxic(spark, table(spark, clean + toxic), folder)) == Counter(clean)


def test_common_lines_of_rows(spark, folder):
    rows = [(k, f"own {k}\nshared") for k in range(10)] + [(None, "a\nshared"), (None, "b"), (3, "c\nshared"), (3, "c\nshared")]
    want = Counter((k, t.replace("\nshared", "")) for k, t in rows)
    assert held(corpus_pipeline.remove_common_lines(spark, table(spark, rows), folder)) == want


def test_near_copies_of_rows(spark, folder):
    a, b, c, d = (prose(k) for k in range(2001, 2005))
    rows = [(None, a), (None, a + " more"), (None, b), (9, b + " more"), (4, c), (4, c), (4, d), (2, d + " more"), (None, None), (None, None)]
    got = held(corpus_pipeline.remove_near_duplicates(spark, table(spark, rows), folder))
    first = (None, a) if (None, a) in got else (None, a + " more")
    assert got == Counter([first, (9, b + " more"), (4, c), (2, d + " more"), (None, None), (None, None)])


def test_leaks_of_rows(spark, folder):
    clean = [(None, prose(3001)), (8, prose(3002)), (8, prose(3002)), (None, None)]
    leaks = [(None, prose(3003) + " " + prose(7000, 20)), (8, prose(7000, 20))]
    assert held(corpus_pipeline.remove_leaks(spark, table(spark, clean + leaks), folder)) == Counter(clean)


def test_mix_of_rows(spark, folder):
    rows = [(None, prose(4001)), (None, prose(4002)), (7, prose(4003)), (7, prose(4003)), (7, prose(4004)), (8, None)]
    mixed = corpus_pipeline.mix(spark, table(spark, rows), folder)
    assert held(mixed) == Counter(rows)
    assert mixed.select("slot", "at").distinct().count() == len(rows)


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_stages_of_no_rows(spark, folder, stage):
    assert stage(spark, table(spark, []), folder).count() == 0


def test_whole_pipeline(spark, folder, tmp_path):
    clean = [(k, prose(5000 + k) + f"\nline {k}") for k in range(40)]
    copies = [(100 + k, t + " more") for k, t in clean[:10]]
    bad = [(200, prose(6000) + " zonk zonk"), (201, prose(6001) + " " + prose(7000, 20))]
    table(spark, [(k, t + "\nshared line") for k, t in clean + copies + bad]).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    known = spark.read.parquet(f"{folder}/documents.parquet").withColumns({"doc_id": F.col("doc_id") + 1000})
    known.write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumns({"doc_id": F.col("doc_id") + 1000})
    labels.write.mode("overwrite").parquet(f"{tmp_path}/labels.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert held(got.where("doc_id < 1000")) == Counter(clean)
    assert got.where("doc_id >= 1000").count() == 480
