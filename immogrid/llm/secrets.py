"""Secrets in texts: known patterns, and strings that look like the credentials found by them.

The patterns find most credentials. What formats these have is learned by grammar inference: the
credentials of a kind become a tree of prefixes, and states of the tree whose continuations are
statistically alike are merged into a probabilistic automaton (the ALERGIA method). Every long
string of every text is then scored by how much likelier a credential automaton makes it than an
automaton of the ordinary long strings does, so a key is found without its telling keyword too.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session_ship import ensure_shipped
from .tables import documents_of, stored

#: Patterns by kind, the group that holds the credential, and its least length. A match is as long
#: as possible first and is dropped afterwards if its credential is too short.
PATTERNS = {
    "assign": (re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}"), 0, 16),
}
KINDS = list(PATTERNS)
#: What a text has at least if a pattern can match in it.
_MAYBE = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA|[0-9a-f]{16}"""
#: Strings that are scored: long runs of the characters of keys, without full stops at their end.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{11,}[A-Za-z0-9+/_-]={0,2}")
#: Most different credentials of a kind, and most ordinary strings, that automata are learned from.
SAMPLE = 2000
#: Automata are learned from so many characters of a string at most; strings of any length are scored, and whole.
LONGEST = 512
#: How many times likelier a credential must be than an ordinary string, as a power of two.
LEAST_BITS = 20.0

SPANS = "array<struct<kind:string,start:int,end:int,matched:boolean>>"


class Automaton(NamedTuple):
    """``step[state, byte]`` is the next state, ``log[state, byte]`` its log-likelihood, ``stop[state]`` that of the end."""

    step: np.ndarray
    log: np.ndarray
    stop: np.ndarray
    shortest: int
    longest: int


def _alike(count: list[int], ends: list[int], edges: list[dict], a: int, b: int, alpha: float) -> bool:
    """Whether two states, and those that equal strings lead to from them, continue alike (Hoeffding's bound)."""
    width = (0.5 * np.log(2 / alpha)) ** 0.5
    waiting = [(a, b)]
    while waiting:
        a, b = waiting.pop()
        bound = width * (count[a] ** -0.5 + count[b] ** -0.5)
        if bound >= 1:
            continue
        if abs(ends[a] / count[a] - ends[b] / count[b]) >= bound:
            return False
        for byte in edges[a].keys() | edges[b].keys():
            x, y = edges[a].get(byte), edges[b].get(byte)
            if abs((x[1] if x else 0) / count[a] - (y[1] if y else 0) / count[b]) >= bound:
                return False
            if x and y:
                waiting.append((x[0], y[0]))
    return True


def infer_automaton(strings: list[bytes], alpha: float = 0.05) -> Automaton:
    """The automaton of ``strings``: their prefix tree with compatible states merged, likeliest paths first.

    Of a string longer than ``LONGEST`` only that much is learned, and nothing about its end.
    """
    count, ends, edges = [0], [0], [{}]  # how many strings reach a state, and end there; byte: [next state, strings]
    for string in strings:
        state = 0
        count[0] += 1
        for byte in string[:LONGEST]:
            edge = edges[state].get(byte)
            if edge is None:
                edge = edges[state][byte] = [len(count), 0]
                count.append(0), ends.append(0), edges.append({})
            edge[1] += 1
            state = edge[0]
            count[state] += 1
        ends[state] += len(string) <= LONGEST
    settled, red, waiting = [0], {0}, []

    def await_turn(edge: list[int]) -> None:
        heapq.heappush(waiting, (-count[edge[0]], edge[0], edge))

    for edge in edges[0].values():
        await_turn(edge)
    while waiting:
        edge = heapq.heappop(waiting)[2]
        new = edge[0]
        same = next((old for old in settled if _alike(count, ends, edges, old, new, alpha)), None)
        if same is None:
            settled.append(new)
            red.add(new)
            for after in edges[new].values():
                await_turn(after)
            continue
        edge[0] = same
        folding = [(same, new)]
        while folding:
            a, b = folding.pop()
            count[a] += count[b]
            ends[a] += ends[b]
            for byte, (after, n) in edges[b].items():
                if byte in edges[a]:
                    edges[a][byte][1] += n
                    folding.append((edges[a][byte][0], after))
                else:
                    edges[a][byte] = [after, n]
                    if a in red:
                        await_turn(edges[a][byte])
    number = {state: k for k, state in enumerate(settled)}
    counts, step = np.full((len(settled), 129), 0.05), np.repeat(np.arange(len(settled))[:, None], 128, axis=1)
    for state, k in number.items():
        counts[k, 128] += ends[state]
        for byte, (after, n) in edges[state].items():
            counts[k, byte] += n
            step[k, byte] = number[after]
    logs = np.log2(counts / counts.sum(axis=1, keepdims=True))
    sizes = [len(x) for x in strings] or [0]
    return Automaton(step, logs[:, :128], logs[:, 128], min(sizes), max(sizes))


def likelihoods(strings: list[bytes], automaton: Automaton) -> np.ndarray:
    """Base-2 logarithm of the likelihood of each string; all strings advance by a byte at a time."""
    sizes = np.array([len(x) for x in strings], np.int64)
    order = np.argsort(-sizes, kind="stable")
    data, starts = np.frombuffer(b"".join(strings), np.uint8), (np.cumsum(sizes) - sizes)[order]
    state, total = np.zeros(len(strings), np.int64), np.zeros(len(strings))
    for k in range(min(int(sizes.max(initial=0)), LONGEST)):
        left = np.searchsorted(-sizes[order], -k, "left")
        byte = data[starts[:left] + k]
        total[:left] += automaton.log[state[:left], byte]
        state[:left] = automaton.step[state[:left], byte]
    longer = np.count_nonzero(sizes > LONGEST)
    if longer:  # too few to advance together
        step, log = automaton.step.tolist(), automaton.log.tolist()
        for row in range(longer):
            at, gained = int(state[row]), float(total[row])
            for byte in strings[order[row]][LONGEST:]:
                gained += log[at][byte]
                at = step[at][byte]
            state[row], total[row] = at, gained
    out = np.empty(len(strings))
    out[order] = total + automaton.stop[state]
    return out


def _matches(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and credential of every pattern match that is long enough, in order."""
    found = [(kind, m.start(), m.end(), m[group]) for kind, (pattern, group, least) in PATTERNS.items()
             for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _rest(text: str, matches: list[tuple[str, int, int, str]]) -> Iterator[tuple[int, int, str]]:
    """Start, end and text of the candidates that no match overlaps."""
    k, reach = 0, 0
    for m in CANDIDATE.finditer(text):
        while k < len(matches) and matches[k][1] < m.end():
            reach = max(reach, matches[k][2])
            k += 1
        if reach <= m.start():
            yield m.start(), m.end(), m[0]


def _texts(column: pa.Array) -> Iterator[tuple[str, list]]:
    """Each text with its pattern matches; most texts can't have any, which one fast pass tells."""
    maybe = pc.match_substring_regex(column, _MAYBE)
    for text, has in zip(column, maybe.to_pylist()):
        text = text.as_py()
        yield text, _matches(text) if has else []


def _credentials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different credentials of each kind, and different other candidates (kind: empty), with their sizes.

    Of long ones there is as much as shows that they are longer than what is learned.
    """
    for batch in batches:
        found = set()
        for text, matches in _texts(batch.column(0)):
            found.update((kind, value[:LONGEST + 1], len(value)) for kind, _, _, value in matches)
            found.update(("", value[:LONGEST + 1], len(value)) for _, _, value in _rest(text, matches))
        kinds, values, sizes = zip(*sorted(found)) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(values, pa.string()), pa.array(sizes, pa.int64())],
                                         names=["kind", "value", "size"])


def learn_formats(docs: DataFrame, text_col: str = "text", sample: int = SAMPLE) -> dict[str, Automaton]:
    """An automaton for each kind of credential in ``docs``, and under the empty name one of all other long strings.

    The patterns label the credentials. About ``sample`` different strings of each kind are drawn
    by hash; their least and greatest size are those of all. A kind without credentials is left out.
    """
    ensure_shipped(docs.sparkSession)
    texts = docs.select(F.coalesce(docs[text_col], F.lit("")).alias("text"))
    found = stored(texts.mapInArrow(_credentials, "kind string, value string, size long").distinct(), "credentials")
    sizes = {r["kind"]: r for r in found.groupBy("kind").agg(F.count("value").alias("n"), F.min("size").alias("least"), F.max("size").alias("most")).collect()}
    strings = {}
    for kind, size in sizes.items():
        drawn = F.pmod(F.xxhash64("value"), F.lit(1 << 40)) < int((1 << 40) * min(1, sample / size["n"]))
        strings[kind] = sorted(r[0].encode() for r in found.where((F.col("kind") == kind) & drawn).select("value").collect())
    return {kind: infer_automaton(own)._replace(shortest=sizes[kind]["least"], longest=sizes[kind]["most"]) for kind, own in strings.items() if own}


def _score(strings: list[str], formats: dict[str, Automaton]) -> list[str | None]:
    """The kind of credential that each string looks like, if any."""
    data = [x.encode() for x in strings]
    sizes = np.array([len(x) for x in data])
    usual = likelihoods(data, formats[""]) if "" in formats else -7.0 * (sizes + 1)
    kinds = [k for k in KINDS if k in formats]
    gain = np.array([np.where((sizes >= formats[k].shortest) & (sizes <= formats[k].longest), likelihoods(data, formats[k]) - usual, -np.inf)
                     for k in kinds])
    best = gain.argmax(axis=0)
    return [kinds[k] if gain[k, n] >= LEAST_BITS else None for n, k in enumerate(best)]


def _find(batches: Iterator[pa.RecordBatch], formats: dict[str, Automaton], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    longest = max((own.longest for kind, own in formats.items() if kind), default=0)
    for batch in batches:
        spans, others = [], {}
        for row, (text, matches) in enumerate(_texts(batch.column(1))):
            spans.append([(kind, start, end, True) for kind, start, end, _ in matches])
            if formats.keys() - {""}:
                for start, end, value in _rest(text, matches):
                    if end - start > longest:  # no credential has this size, whatever its likelihood
                        continue
                    others.setdefault(value, []).append((row, start, end))
        for kind, places in zip(_score(list(others), formats) if others else (), others.values()):
            for row, start, end in places if kind else ():
                spans[row].append((kind, start, end, False))
        rows = [[dict(zip(("kind", "start", "end", "matched"), x)) for x in sorted(own, key=lambda x: (x[1], KINDS.index(x[0])))] for own in spans]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, schema.field(1).type)], schema=schema)


def find_secrets(docs: DataFrame, formats: dict[str, Automaton], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id and spans (kind, start, end, matched), by start and then kind.

    Spans count characters; the end is exclusive. ``matched`` spans are those of the patterns,
    whose matches of one kind don't overlap; the others look like a learned format and overlap no
    pattern match. Null and empty texts have no spans, and each row is judged on its own, so
    repeated rows and null ids are no special case. Other columns of ``docs`` are ignored.
    """
    from pyspark.sql import types as T
    from pyspark.sql.pandas.types import to_arrow_schema
    ensure_shipped(docs.sparkSession)
    docs = documents_of(docs, id_col, text_col)
    kind = T.StructType([T.StructField(id_col, docs.schema["id"].dataType), *T.StructType.fromDDL(f"spans {SPANS}").fields])
    return docs.mapInArrow(partial(_find, formats=formats, schema=to_arrow_schema(kind)), kind)
