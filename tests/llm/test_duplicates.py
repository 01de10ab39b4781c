"""Copies, shared lines, near copies and leaks against brute-force versions on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from immogrid.llm.components import connected_components
from immogrid.llm.decontamination import find_leaks
from immogrid.llm.exact_dedup import exact_duplicates
from immogrid.llm.line_dedup import drop_common_lines
from immogrid.llm.near_dedup import near_duplicates

DOCS = "doc_id long, text string, keep_id string, size string, id string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def table(spark, texts):
    """Documents 0, 1, ... with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "x", "y", "z") for k, t in enumerate(texts)], DOCS)


def words(seed, n):
    r = random.Random(seed)
    return ["".join(r.choices("abcdefghij", k=4)) for _ in range(n)]


def test_exact_duplicates(spark):
    texts = ["Same", "same", "SAME", "É", "é", None, "", "other", "same "]
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(table(spark, texts)).collect()}
    groups = defaultdict(list)
    for k, t in enumerate(texts):
        groups[lower(t)].append(k)
    assert got == {k: (max(g), len(g), k == max(g)) for g in groups.values() for k in g}
    assert exact_duplicates(table(spark, texts).limit(0)).count() == 0


def test_common_lines(spark):
    texts = [f"own {k}\n \tShared LINE\x0b\nown {k}\n\n" for k in range(4)] + ["shared line", None, "", "x\n" * 200 + "shared line\nend", "É\né"]
    got = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"])
           for r in drop_common_lines(table(spark, texts), min_documents=4).collect()}
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    held = Counter(x for t in texts for x in {key(line) for line in (t or "").split("\n")} if x)
    want = {}
    for k, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [line for line in lines if held[key(line)] < 4]
        want[k] = len(lines), len(lines) - len(kept), "\n".join(kept)
    assert got == want
    assert drop_common_lines(table(spark, texts).limit(0)).count() == 0


def test_components(spark):
    r = random.Random(3)
    links = [(r.randrange(300), r.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(400, 440)] + [(5, 5), (None, 1)]
    root = {}
    find = lambda x: x if root.setdefault(x, x) == x else find(root[x])
    for a, b in links:
        if a is not None and a != b:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    got = {x["node"]: x["component"] for x in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {x: find(x) for x in root}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def near_by_force(texts, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    part = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a & b and 100 * len(a & b) >= percent * len(a | b) and part[i] != part[j]:
                old, new = max(part[i], part[j]), min(part[i], part[j])
                part = [new if p == old else p for p in part]
    return {k: (len(s), part[k]) for k, s in enumerate(sets)}


def test_near_duplicates(spark):
    texts = [None, "", " \t", "one two", "One  TWO", "one two three"]
    for seed in range(3):
        base = words(seed, 120)
        for k in range(40):  # one and two replaced words, so that members of a bucket are linked to some others only
            own = list(base)
            for n in range(k % 3):
                own[(7 * k + 31 * n) % 120] = f"new{k}"
            texts.append(" ".join(own))
    texts.append(" ".join(words(99, 150_000)))  # longer than a piece that is hashed at once
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(table(spark, texts), percent=90).collect()}
    assert got == near_by_force(texts, 90)
    assert near_duplicates(table(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("edits, least", [(0, 40), (3, 37)])
def test_leaks(spark, edits, least):
    items = [words(1000 + k, 20 + k) for k in range(40)]
    texts = [None, "", "clean " * 50]
    for k, item in enumerate(items):
        own = list(item)
        for n in range(edits):
            own[(5 * n + k) % len(own)] = f"edit{n}"
        texts.append(" ".join(words(k, 60) + own + words(k + 500, 30)).upper())
    benchmark = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)] + [(90, None), (91, ""), (92, "clean")],
                                      "item_id long, text string")
    found = find_leaks(table(spark, texts), benchmark).collect()
    assert [tuple(r) for r in found if r["item_id"] == 92] == [(2, 92, 1, 0, 1)]
    found = [r for r in found if r["item_id"] != 92]
    assert all(r["doc_id"] == r["item_id"] + 3 and r["edits"] == edits for r in found)
    assert len(found) >= least
    assert find_leaks(table(spark, texts), benchmark.limit(0)).count() == 0


def test_short_leaks(spark):
    items = {1: "Who wrote it", 2: "who wrote it", 3: "it", 4: "what is the tallest hill here", 5: "one two three four five six seven", 6: " "}
    texts = ["so who  WROTE\nit and who wrote it", "who wrote", "it is", "what is the tallest hill there", None,
             "zero one two three four five six seven eight", "what is the tallest hill here"]
    texts += ["one two odd three four five six seven", "one two four five six seven", "one two three four 5 six seven", "one two 3 four 5 six seven",
              "what is the tallest hill\nhere"]

    def edits(asked, own):
        """Least edits between ``asked`` and any part of ``own``."""
        row = [0] * (len(own) + 1)
        for n, word in enumerate(asked, 1):
            new = [n]
            for k, other in enumerate(own):
                new.append(min(row[k] + (word != other), row[k + 1] + 1, new[k] + 1))
            row = new
        return min(row)

    want = set()
    for k, text in enumerate(texts):
        for item, asked in items.items():
            asked = lower(asked).split()
            least = edits(asked, lower(text).split())
            if asked and least <= len(asked) // 5:
                want.add((k, item, len(asked), least))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = [tuple(r)[:4] for r in find_leaks(table(spark, texts).coalesce(1), benchmark).collect()]
    assert len(found) == len(want) and set(found) == want
    assert (3, 4, 6, 1) in want
