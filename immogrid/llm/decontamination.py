"""Documents that hold benchmark items, found despite small edits.

The CGK embedding walks over a window's words: each step writes the current word and then stays
or moves on, as a random bit of that word says. Windows a few edits apart fall into step again,
so their edit distance becomes a Hamming distance between walks. Hashes of a few sampled steps
(bit-sampling LSH) then find windows of a document that look like a window of an item, and the
edit distance between the whole item and that place decides. Items too short for windows are cut
into one piece more than they may have edits, so that one piece is always found word for word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session_ship import ensure_shipped
from .tables import documents_of
from .words import BASE, Words, hashed_words, mix

#: Independent walks, hashes taken from each, and steps sampled for a hash. These find at least 95 %
#: of the items of which a fifth of the words differ, and 99 % of those with a tenth.
WALKS, HASHES, SAMPLED = 2, 5, 4
#: Windows have a power of two of words up to this, so that at least half of an item is in one.
WIDEST = 32
#: Bytes of benchmark text searched for in one pass over the documents.
BLOCK_BYTES = 8 << 20
_FILTER_BITS = 20


class Items(NamedTuple):
    words: list[np.ndarray]
    widths: list[int]
    hashes: np.ndarray  # sorted, of all windows
    places: np.ndarray  # item and window start of each hash
    short: dict[int, dict[int, list[tuple[int, int]]]]  # by number of words and hash of a piece, short items and where in them it begins


def _hashes(words: np.ndarray, widths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each width in turn, several hashes of the window that begins at each word."""
    padded = np.concatenate([words, np.arange(1, 2 * WIDEST, dtype=np.uint64)])
    for walk in range(WALKS):
        bits = mix(padded + np.uint64(BASE * (walk + 1) & (1 << 64) - 1))
        steps = {w: np.sort(np.random.default_rng([walk, w]).integers(0, max(1, 3 * w // 2), (HASHES, SAMPLED)), axis=1) for w in widths}
        needed = {int(s) for x in steps.values() for s in x.flat}
        at, seen, moves = np.arange(len(words)), {}, np.empty_like(bits)
        for step in range(max(needed) + 1):
            if step in needed:
                seen[step] = padded[at]
            np.bitwise_and(bits, np.uint64(1 << step), out=moves)
            at += moves.astype(bool).take(at)
        for w in widths:
            for k, sampled in enumerate(steps[w]):
                total = np.full(len(words), (w * WALKS + walk) * HASHES + k, np.uint64)
                for step in sampled:
                    total += seen[int(step)]
                    total *= np.uint64(BASE)
                yield w, total


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that begin at each word, as long as there are so many."""
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        total *= np.uint64(BASE)
        total += words[k: k + len(total)]
    return total


def _prepare(texts: list[str], min_words: int, max_edits: float) -> Items:
    """Cover each item with windows of its width, the last one ending with it."""
    words: list[np.ndarray] = []
    for found in hashed_words(pa.array(texts, pa.large_string())):
        words += [found.hashes[i:j] for i, j in zip(found.offsets, found.offsets[1:])]
    width = [min(WIDEST, 1 << len(x).bit_length() - 1) if len(x) >= max(1, min_words) else 0 for x in words]
    hashes, places = [np.empty(0, np.uint64)], [np.empty((0, 2), np.int64)]
    for item, (own, w) in enumerate(zip(words, width)):
        if w:
            starts = np.unique([*range(0, len(own) - w + 1, w // 2 or 1), len(own) - w])
            for _, found in _hashes(own, [w]):
                hashes.append(found[starts])
                places.append(np.stack([np.full(len(starts), item), starts], axis=1))
    hashes, places = np.concatenate(hashes), np.concatenate(places)
    order = np.argsort(hashes, kind="stable")
    short = defaultdict(lambda: defaultdict(list))
    for item, (own, w) in enumerate(zip(words, width)):
        if len(own) and not w:
            cuts = np.linspace(0, len(own), int(max_edits * len(own)) + 2).astype(int).tolist()
            for start, end in zip(cuts, cuts[1:]):
                short[end - start][int(_runs(own[start:end], end - start)[0])].append((item, start))
    return Items(words, sorted({w for w in width if w}), hashes[order], places[order], short)


def _word_for_word(found: Words, short: dict[int, dict[int, list[tuple[int, int]]]]) -> Iterator[tuple[int, int, int]]:
    """Document, item, and where the item would begin, for each place that holds a piece of a short item."""
    for size, pieces in short.items():
        known, runs = np.array(sorted(pieces), np.uint64), _runs(found.hashes, size)
        which = np.minimum(np.searchsorted(known, runs), len(known) - 1)
        starts = np.flatnonzero(known[which] == runs)
        docs = np.searchsorted(found.offsets, starts, "right") - 1
        inside = starts + size <= found.offsets[docs + 1]
        for start, doc in zip(starts[inside].tolist(), docs[inside].tolist()):
            for item, before in pieces[int(runs[start])]:
                yield doc, item, start - before


def edits_within(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Least edit distance, in words, between ``item`` and any run of ``text``, and where that run ends."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for k, word in enumerate(item, 1):
        new = row + 1
        new[1:] = np.minimum(new[1:], row[:-1] + (text != word))
        new[0] = k
        row = np.minimum.accumulate(new - steps) + steps
    end = int(np.argmin(row))
    return int(row[end]), end


def _search(batches: Iterator[pa.RecordBatch], ids: list[str], texts: list[str], max_edits: float, min_words: int,
            schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    items = _prepare(texts, min_words, max_edits)
    maybe = np.zeros(1 << _FILTER_BITS, bool)
    maybe[items.hashes >> np.uint64(64 - _FILTER_BITS)] = True
    for batch in batches:
        out = []
        for found in hashed_words(batch.column(1)) if items.widths or items.short else ():
            near = defaultdict(set)
            for doc, item, start in _word_for_word(found, items.short):
                near[doc, item].add(start)
            for _, hashes in _hashes(found.hashes, items.widths) if items.widths else ():
                at = np.flatnonzero(maybe.take((hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)))
                low, high = (np.searchsorted(items.hashes, hashes[at], side) for side in ("left", "right"))
                hit = high > low
                docs = np.searchsorted(found.offsets, at[hit], "right") - 1
                for place, doc, i, j in zip(at[hit].tolist(), docs.tolist(), low[hit].tolist(), high[hit].tolist()):
                    for item, start in items.places[i:j].tolist():
                        near[doc, item].add(place - start)
            for (doc, item), starts in near.items():
                own, allowed, last, best = items.words[item], int(max_edits * len(items.words[item])), None, None
                for start in sorted(starts):
                    if last is not None and start - last <= allowed:
                        continue
                    last = start
                    begin = max(start - 2 * allowed, int(found.offsets[doc]))
                    text = found.hashes[begin: min(start + len(own) + 3 * allowed, int(found.offsets[doc + 1]))]
                    edits, end = edits_within(own, text)
                    if edits <= allowed and (best is None or edits < best[0]):
                        best = edits, begin + end - int(found.offsets[doc])
                    if best and not best[0]:
                        break
                if best:
                    out.append((found.first + doc, ids[item], len(own), *best))
        if out:
            rows, *rest = zip(*out)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *(pa.array(c, f.type) for c, f in zip(rest, list(schema)[1:]))],
                                             schema=schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", max_edits: float = 0.2, min_words: int = 8) -> DataFrame:
    """One row per document and item it holds: id, item, n_words, edits, end (word at which the place ends).

    A place counts if at most ``max_edits`` of the item's words must be inserted, removed or
    replaced, with ``A-Z`` lower-cased; with the usual fifth, an item of under five words counts only
    word for word. A single common word is an item too. Items from ``min_words`` words on are found
    by windows, shorter ones by their pieces. Null
    and empty items are left out. A benchmark of over BLOCK_BYTES is searched for in several
    passes, so what is sent to the tasks stays bounded.
    """
    ensure_shipped(docs.sparkSession)
    from pyspark.sql import types as T
    from pyspark.sql.pandas.types import to_arrow_schema
    docs = documents_of(docs, id_col, text_col)
    items = documents_of(benchmark, item_col, item_text_col)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    kind = T.StructType([T.StructField(id_col, docs.schema["id"].dataType), T.StructField(item_col, items.schema["id"].dataType),
                         *(T.StructField(n, T.LongType()) for n in ("n_words", "edits", "end"))])
    out = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).dropDuplicates(["id", "text"]).collect()
        found = docs.mapInArrow(partial(_search, ids=[r["id"] for r in own], texts=[r["text"] for r in own], max_edits=max_edits,
                                        min_words=min_words, schema=to_arrow_schema(kind)), kind)
        out = found if out is None else out.union(found)
    return out
