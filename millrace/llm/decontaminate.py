"""Finding benchmark passages in documents, small edits allowed.

The q-gram lemma: where a passage of n characters occurs with at most e edits,
it shares at least n - q + 1 - e q of its q-grams with the text, and their
diagonals (place in the text minus place in the passage) lie within e of each
other. Shared q-grams are counted per passage in diagonal bands that overlap by
half; only bands that reach the bound are aligned. Passages too short to have
q-grams are searched for word by word, without edits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.vectors import stored

Q = 12
EDIT_SHARE = 0.05
_FACTOR = 0x9E3779B97F4A7C15
_FILTER_BITS = 22
_PIECE = 1 << 20  # characters looked at together
_HITS = 1 << 21   # shared q-grams counted together


def normalise(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").replace("\0", " ").lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")


def _grams(codes: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash of every q-gram, by doubling the length hashed."""
    if codes.size < q:
        return np.empty(0, dtype=np.uint64)
    have, length = codes.astype(np.uint64) + np.uint64(1), 1
    while length < q:
        step = min(length, q - length)
        have = have[:-step] * np.uint64(pow(_FACTOR, step, 1 << 64)) + have[step:]
        length += step
    return have ^ (have << np.uint64(32))


@dataclass
class PassageIndex:
    """The q-grams of a bounded block of passages, sorted by hash."""

    ids: list
    codes: list[np.ndarray]
    budget: np.ndarray   # edits allowed
    needed: np.ndarray   # q-grams shared at least
    grams: np.ndarray
    owner: np.ndarray    # passage and place of each q-gram
    place: np.ndarray
    q: int

    @classmethod
    def build(cls, passages, q: int, edit_share: float) -> PassageIndex | None:
        """Index (id, text) pairs. Those under ``q`` characters have no q-gram."""
        kept = [(i, c) for i, t in passages if (c := _codes(normalise(t))).size >= q]
        if not kept:
            return None
        ids, codes = [i for i, _ in kept], [c for _, c in kept]
        size = np.array([c.size for c in codes])
        # An edit destroys q q-grams; one at least must be left to be found.
        budget = np.minimum((size * edit_share).astype(int), (size - q) // q)
        hashes = [_grams(c, q) for c in codes]
        grams = np.concatenate(hashes)
        order = np.argsort(grams, kind="stable")
        return cls(ids, codes, budget, size - q + 1 - budget * q, grams[order],
                   np.repeat(np.arange(len(codes)), [h.size for h in hashes])[order],
                   np.concatenate([np.arange(h.size) for h in hashes])[order], q)

    def __post_init__(self):
        self.known = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.known[self.grams >> np.uint64(64 - _FILTER_BITS)] = True
        self.overlap = int(max(c.size for c in self.codes) + self.budget.max() + self.q)

    def bands(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Passage and diagonals (first, end) of each band reaching its bound."""
        grams = _grams(codes, self.q)
        at = np.flatnonzero(self.known[grams >> np.uint64(64 - _FILTER_BITS)])
        lo = np.searchsorted(self.grams, grams[at], "left")
        count = np.searchsorted(self.grams, grams[at], "right") - lo
        at, lo, count = at[count > 0], lo[count > 0], count[count > 0]
        if not at.size:
            return
        width = self.budget + 1
        span = codes.size + self.overlap + 2
        keys, sums = [], []
        cuts = np.flatnonzero(np.diff(np.cumsum(count) // _HITS)) + 1
        for a, l, n in zip(*(np.split(x, cuts) for x in (at, lo, count)), strict=True):
            entry = np.repeat(l - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
            owner = self.owner[entry]
            diagonal = np.repeat(a, n) - self.place[entry] + self.overlap
            band = diagonal // width[owner] + 1
            key, total = np.unique(np.r_[owner * span + band, owner * span + band - 1],
                                   return_counts=True)
            keys.append(key)
            sums.append(total)
        key, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(inverse, np.concatenate(sums))
        for k in key[total >= self.needed[key // span]]:
            owner, band = divmod(int(k), span)
            first = (band - 1) * int(width[owner]) - self.overlap
            yield owner, first, first + 2 * int(width[owner])

    def align(self, codes: np.ndarray, owner: int, first: int, end: int):
        """Fewest edits that turn the passage into text on these diagonals.

        Returns (edits, start, end) in the text, or None over the budget. For
        each number of edits it keeps how far along the passage every diagonal
        gets; a run of equal characters costs one comparison of slices.
        """
        passage = self.codes[owner]
        n, diagonals = passage.size, range(first, end)

        def slide(i, d):
            if i + d < 0:
                return -1
            text = codes[i + d:n + d]
            differ = passage[i:i + text.size] != text
            return i + (int(differ.argmax()) if differ.any() else text.size)

        reach = {d: (slide(0, d), d) for d in diagonals}
        for edits in range(int(self.budget[owner]) + 1):
            done = [(abs(d - s), s, d) for d, (i, s) in reach.items() if i >= n]
            if done:
                _, start, d = min(done)
                return edits, max(start, 0), n + d
            step = {}
            for d in diagonals:
                options = [(i + more, s) for near, more in ((d, 1), (d - 1, 0), (d + 1, 1))
                           if near in reach for i, s in [reach[near]] if i >= 0]
                if options:
                    i, s = max(options)
                    step[d] = (slide(min(i, n), d) if i + d <= codes.size else -1, s)
            reach = step
        return None

    def find(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """Text number, passage number, start, end and edits of every match."""
        found: dict = {}
        for pieces in _pieces(texts, self.overlap):
            starts = np.cumsum([0] + [len(p) + 1 for _, _, p in pieces])
            codes = _codes("\0".join(p for _, _, p in pieces))
            for owner, first, end in self.bands(codes):
                if hit := self.align(codes, owner, first, end):
                    edits, lo, hi = hit
                    number, offset, _ = pieces[int(np.searchsorted(starts, lo, "right")) - 1]
                    shift = offset - int(starts[np.searchsorted(starts, lo, "right") - 1])
                    found.setdefault((number, owner), []).append((edits, lo + shift, hi + shift))
        for (number, owner), hits in found.items():
            kept: list = []
            for edits, lo, hi in sorted(hits):  # neighbouring bands see the same match
                if all(hi <= a or lo >= b for _, a, b in kept):
                    kept.append((edits, lo, hi))
                    yield number, owner, lo, hi, edits


class ShortPassages:
    """Passages without q-grams, found where they stand as whole words."""

    def __init__(self, passages):
        self.ids, self.finder = [], ahocorasick.Automaton()
        for i, text in passages:
            if text := normalise(text):
                self.finder.add_word(text, (len(text), [*self.finder.get(text, (0, []))[1], len(self.ids)]))
                self.ids.append(i)
        self.finder.make_automaton()

    def find(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """Text number, passage number, start, end and edits (none) of every match."""
        for number, text in enumerate(texts if self.ids else ()):
            for last, (length, owners) in self.finder.iter(text):
                start, end = last + 1 - length, last + 1
                if not (text[start - 1:start].isalnum() or text[end:end + 1].isalnum()):
                    for owner in owners:
                        yield number, owner, start, end, 0


def _pieces(texts: list[str], overlap: int) -> Iterator[list[tuple[int, int, str]]]:
    """Texts gathered, and very long ones cut with an overlap, to bounded size."""
    held, size = [], 0
    for number, text in enumerate(texts):
        for offset in range(0, max(1, len(text) - overlap), _PIECE):
            piece = text[offset:offset + _PIECE + overlap]
            held.append((number, offset, piece))
            size += len(piece)
            if size >= _PIECE:
                yield held
                held, size = [], 0
    if held:
        yield held


def find_passages(docs: DataFrame, passages: DataFrame, q: int = Q,
                  edit_share: float = EDIT_SHARE, block_chars: int = 8_000_000) -> DataFrame:
    """Every place where a text of ``docs`` repeats a passage.

    ``docs`` has ``doc_id`` and ``text``, ``passages`` has ``item_id`` and
    ``text``. Case and white space are levelled on both sides, and up to
    ``edit_share`` of a passage's characters may be inserted, deleted or
    changed. Passages are taken in blocks of about ``block_chars``; each block
    is indexed and sent to the executors, which scan all documents with it and
    write what they find before the next block is read. Passages shorter than
    ``q`` characters match where they stand unchanged as whole words, so common
    words do not belong among them.

    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` in the levelled
    text, ``edits`` and the ``passage`` as found. Repeated rows match each for
    itself. Null and empty texts and passages match nothing. Other columns are
    ignored, and an empty table on either side gives no rows.
    """
    chars = passages.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    schema = "doc_id long, item_id long, start long, end long, edits int, passage string"
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    result = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        mine = [(i, t) for i, t in passages.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
            .select(F.col("item_id").cast("long"), "text").toLocalIterator()]
        short = ShortPassages((i, t) for i, t in mine if len(normalise(t)) < q)
        indexes = [i for i in (PassageIndex.build(mine, q, edit_share), short) if i and i.ids]
        if indexes:
            found = rows.mapInArrow(_scanner(indexes), schema)
            result = result.union(stored(found, "passages") if blocks > 1 else found)
    return result


def _scanner(indexes: list[PassageIndex | ShortPassages]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            texts = [normalise(t.as_py()) for t in batch.column("text")]
            hits = [(ids[t], index.ids[p], lo, hi, edits, texts[t][lo:hi])
                    for index in indexes for t, p, lo, hi, edits in index.find(texts)]
            if hits:
                yield pa.record_batch(
                    [pa.array(c, k) for c, k in zip(zip(*hits, strict=True), (
                        pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.string()),
                        strict=True)],
                    names=["doc_id", "item_id", "start", "end", "edits", "passage"])
    return scan
