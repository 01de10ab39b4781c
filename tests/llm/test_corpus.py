"""Archives, chats, mixing, languages, addresses and toxicity on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import random
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from immogrid.llm import warc
from immogrid.llm.chat import canonical_turns, format_chat, read_chat, trained_text
from immogrid.llm.language_id import identify_language, learn_profiles
from immogrid.llm.mixing import earliest_deadline_first, mix_sources
from immogrid.llm.toxicity import fit_toxicity, toxicity
from immogrid.llm.url_filter import Rule, judge_urls


def test_archives_read_back(spark, tmp_path):
    big = "é" * 1_500_000
    pages = {1: "same", 2: "same", 3: None, 4: "", 5: big, 6: "other\r\n\r\nWARC/1.1\r\n", 7: "same"}
    rows = spark.createDataFrame([(k, f"http://a.b/{k}\r\nX: y", v) for k, v in pages.items()], "page_id long, url string, html string")
    chunks = warc.read_archives(warc.write_archives(rows, f"file://{tmp_path}/archives")).collect()
    data = defaultdict(bytes)
    for r in sorted(chunks, key=lambda r: (r["id"], r["chunk"])):
        data[r["id"]] += r["data"]
    last = {int(r["id"]): r for r in chunks if r["last"]}
    assert {k: r["refers_to"] for k, r in last.items()} == {1: "7", 2: "7", 3: "4", 4: None, 5: None, 6: None, 7: None}
    for k, body in pages.items():
        body = (body or "").encode()
        assert last[k]["bytes"] == len(body)
        assert last[k]["digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert data[str(k)] == (b"" if last[k]["type"] == "revisit" else body)
    assert sum(r["id"] == "5" for r in chunks) == 3
    assert warc.read_archives(warc.write_archives(rows.limit(0), f"file://{tmp_path}/none")).count() == 0


def test_payloads_are_written_without_copies(tmp_path):
    size = 64 << 20
    batch = pa.RecordBatch.from_pydict({"id": ["1"], "url": [None], "payload": pa.array([bytes(size)], pa.binary()), "refers_to": pa.array([None], pa.string())})
    tracemalloc.start()
    (files,) = warc._write(iter([batch]), f"file://{tmp_path}")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert files.column("records").to_pylist() == [1] and peak < size / 8


def test_chats_read_back(spark):
    # made-up texts full of control strings and backslashes
    hard = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\n", "\\", "<\\|im_end|>", "[\\INST]", "<\\\\|x|>", "a\\\\<s>\\", "", None, "<<SYS>>[[INST]"]
    rows = [(k, [("user", hard[k - 1]), ("assistant", t), ("odd\nrole", t)]) for k, t in enumerate(hard)]
    chats = spark.createDataFrame(rows + [(99, [])], "id long, messages array<struct<role:string,content:string>>")
    text, mask = format_chat(F.col("turns"))
    out = chats.withColumn("turns", canonical_turns(chats)).select("id", text.alias("text"), mask.alias("mask")) \
        .select("id", read_chat(F.col("text")).alias("turns"), trained_text(F.col("text"), F.col("mask")).alias("trained")).collect()
    got = {r["id"]: ([tuple(t) for t in r["turns"]], r["trained"]) for r in out}
    assert got == {k: ([(role, t or "") for role, t in turns], "".join(t or "" for role, t in turns if role == "assistant"))
                   for k, turns in rows + [(99, [])]}


def test_chat_layouts(spark):
    rows = spark.createDataFrame([
        (None, "q", "a", None, None, None), (None, None, None, "do", "this", "done"), (None, None, None, "do", None, "done"),
        ([("human", "hi"), ("gpt", None)], None, None, None, None, None), (None, "q", None, None, None, None), (None, None, None, "do", "", "done")],
        "conversations array<struct<from:string,value:string>>, prompt string, response string, instruction string, input string, output string")
    got = [r[0] and [tuple(t) for t in r[0]] for r in rows.select(canonical_turns(rows)).collect()]
    assert got == [[("user", "q"), ("assistant", "a")], [("user", "do"), ("user", "this"), ("assistant", "done")],
                   [("user", "do"), ("assistant", "done")], [("user", "hi"), ("assistant", "")], None, [("user", "do"), ("assistant", "done")]]


def test_mix_keeps_to_weights(spark):
    rows = [(k, "abc"[k % 3 if k % 2 else 0], "x" * 100, "r") for k in range(3000)] + [(3000, None, None, "r"), (3001, "a", "y" * 1000, "r")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, round string")
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    placed = mix_sources(docs, weights=weights, slots=10, block_chars=500).collect()
    assert sorted(r["doc_id"] for r in placed) == list(range(3002))
    slots = {r["slot"]: r["source"] for r in placed}
    full = [slots[k] for k in range(200)]
    for n in range(1, len(full) + 1):
        for source, weight in weights.items():
            assert abs(full[:n].count(source) - weight * n) < 1
    assert mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("weights", [[0.6663, 0.3337], [0.66, 0.3398, 0.0002], [1.0]])
def test_long_mix_stays_within_a_block(weights):
    blocks, held = [int(50_000 * w) for w in weights], [0] * len(weights)
    for slot, (source, block) in enumerate(earliest_deadline_first(blocks, weights), 1):
        assert block == held[source]
        held[source] += 1
        if slot < 0.999 * sum(blocks):
            assert all(abs(n - slot * w) < 1 + 1e-6 for n, w in zip(held, weights))
    assert held == blocks


def test_small_mix_keeps_to_weights(spark):
    docs = spark.createDataFrame([(k, "abc"[k % 3], "x" * 500) for k in range(6000)], "doc_id long, source string, text string")
    weights = {"a": 0.8, "b": 0.15, "c": 0.05}
    placed = mix_sources(docs, weights=weights).orderBy("slot", "at").collect()
    assert sorted(r["doc_id"] for r in placed) == list(range(6000))
    want, held = dict.fromkeys(weights, 0.0), dict.fromkeys(weights, 0)
    for r in placed:  # each has 2000 documents; those not used up share every place by weight
        room = 1.0
        while room > 1e-9:
            left = {s: w for s, w in weights.items() if want[s] < 2000 - 1e-6}
            if not left:
                break
            step = min(room, *((2000 - want[s]) * sum(left.values()) / w for s, w in left.items()))
            for s, w in left.items():
                want[s] += step * w / sum(left.values())
            room -= step
        held[r["source"]] += 1
        assert all(abs(held[s] - want[s]) <= 12 for s in weights)  # a block has 6 documents


def test_languages(spark):
    r = random.Random(1)
    known = {"en": ["the", "and", "with", "this", "that", "house"], "fr": ["les", "des", "être", "avec", "maison", "où"]}
    say = lambda lang, n: " ".join(r.choices(known[lang], k=n))
    docs = spark.createDataFrame([(k, say(x, 40), x, "s") for k in range(20) for x in known] + [(50, None, "en", "s"), (51, "la", None, "s")],
                                 "doc_id long, text string, lang string, score string")
    profiles = learn_profiles(docs)
    asked = [(0, say("en", 30)), (1, say("fr", 30).upper()), (2, None), (3, "12 ..."), (4, say("fr", 250_000))]
    found = {x["doc_id"]: x for x in identify_language(spark.createDataFrame(asked, "doc_id long, text string"), profiles).collect()}
    assert [found[k]["lang_pred"] for k in range(5)] == ["en", "fr", "und", "und", "fr"]
    assert all(0 <= x["score"] <= 1 for x in found.values())
    assert learn_profiles(docs.limit(0)) == {}
    assert identify_language(docs, {}).where("lang_pred != 'und'").count() == 0


def test_languages_as_by_plain_counting(spark):
    """Profiles, predictions and scores as from counting each word's n-grams one by one; ties and repeated rows included."""
    r = random.Random(6)
    letters = {"en": "etaoin shr", "fr": "esaitn réç", "xx": "abcabc dé"}
    say = lambda lang: "".join(r.choices(letters[lang] + " .7", k=r.randrange(1, 80)))
    docs = [(k, say(lang), lang) for k in range(60) for lang in letters]
    docs += docs[:5] + [(900, "a b", "en"), (901, "", "fr"), (902, "ab ab", "xx")]
    ranks = 40

    def grams(text):
        words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
        return Counter(g for w in words for n in (1, 2, 3) for k in range(len(w) + 3 - n) for g in [f" {w} "[k:k + n]] if g != " ")

    ranked = lambda counts: sorted(counts, key=lambda g: (-counts[g], len(g), g))[:ranks]
    total = {lang: Counter() for lang in letters}
    for _, text, lang in docs:
        own = grams(text)
        total[lang].update({g: round(1e6 * n / own.total()) for g, n in own.items()})
    profiles = {lang: ranked(counts) for lang, counts in total.items()}
    want = []
    for k, text, _ in docs:
        top = ranked(grams(text))
        away = {lang: sum(abs(own.index(g) - at) if g in own else ranks for at, g in enumerate(top)) for lang, own in profiles.items()}
        best = min(away, key=lambda lang: (away[lang], lang))
        want.append((k, best, round(max(0, 1 - away[best] / (ranks * len(top))), 9)) if top else (k, "und", 0.0))
    rows = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    found = identify_language(rows, learn_profiles(rows, ranks=ranks), ranks=ranks).collect()
    assert sorted((x["doc_id"], x["lang_pred"], round(x["score"], 9)) for x in found) == sorted(want)


def test_addresses(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "bad.org", "/x"), Rule("block", "com", "/ads/")]
    urls = ["http://A.org/x", "http://bad.org/xy?q", "http://www.bad.org/", "http://notbad.org", "no scheme", None, "http://s.com/ads/1#f",
            "http://new.net/ads/7"] + [f"http://s{k}.com/ads/{k}" for k in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert [got[k] for k in range(8)] == [
        ("a.org", "/x", "org/", "allow"), ("bad.org", "/xy", "bad.org/x", "block"), ("www.bad.org", "/", "org/", "allow"),
        ("notbad.org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("s.com", "/ads/1", "com/ads/", "block"),
        ("new.net", "/ads/7", None, "block")]
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_mined_address_rules(spark):
    """Verdicts as by every combination of parts with enough support and confidence, tried one by one."""
    r = random.Random(8)
    rules = [Rule("allow", "good.org", "/"), Rule("block", "bad.org", "/")]
    # thirty names that never occur apart, as a form would send them
    form = [f"f{k}" for k in range(30)]
    def address(listed):
        host = r.choice(["good.org", "bad.org"]) if listed else "other.net"
        odds = 0.8 if host == "bad.org" else 0.3
        names = [n for n in "abcd" if r.random() < odds] + (form if r.random() < odds / 2 else [])
        return f"http://{host}/?" + "&".join(f"{n}={r.random()}" for n in names)
    urls = [address(k % 3 > 0) for k in range(600)] + ["http://other.net/?f7=1&a", "http://other.net/?f1&f2&x"] * 2
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {x["page_id"]: x["verdict"] for x in judge_urls(pages, rules, min_support=0.05, min_confidence=0.7).collect()}

    def parts(url):
        host, query = url[7:].split("/?")
        names = {n.split("=")[0] for n in query.split("&")} - {""}
        # any one name of the form stands for the form
        return frozenset({f"host:{h}" for h in host.split(".")} | {"form" if n in form else n for n in names})

    labelled = [(parts(u), "allow" if "good.org" in u else "block") for u in urls if "other.net" not in u]
    every = sorted({p for own, _ in labelled for p in own})
    found = []
    for size in range(1, len(every) + 1):
        for combination in map(frozenset, combinations(every, size)):
            verdicts = [v for own, v in labelled if combination <= own]
            found += [(verdicts.count(v) / len(verdicts), v, combination) for v in set(verdicts)
                      if verdicts.count(v) >= 0.05 * len(labelled) and verdicts.count(v) >= 0.7 * len(verdicts)]
    for k, url in enumerate(urls):
        if "other.net" in url:
            assert got[k] == max(((c, v) for c, v, own in found if own <= parts(url)), default=(0, "allow"))[1], url
    assert {got[k] for k, u in enumerate(urls) if "other.net" in u} == {"allow", "block"}


def test_toxicity(spark):
    r = random.Random(2)
    plain = ["".join(r.choices("abcdefg", k=5)) for _ in range(300)]
    say = lambda toxic: " ".join(r.choices(plain, k=60) + (["zonk" + r.choice("abcd"), "zonk"] if toxic else []))
    rows = [(k, say(k % 5 == 0), "x") for k in range(1500)]
    docs = spark.createDataFrame(rows + [(9000, None, "x"), (9001, "", "x")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(0, 1000)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    score = {x[0]: x[1] for x in docs.select("doc_id", toxicity(F.col("text"), fit_toxicity(docs, labels))).collect()}
    assert all((score[k] >= 0.7) == (k % 5 == 0) for k in range(1000, 1500))
    assert score[9000] == score[9001] < 0.5
    assert docs.where(toxicity(F.col("text"), fit_toxicity(docs, labels.limit(0))) > 0.1).count() == 0
