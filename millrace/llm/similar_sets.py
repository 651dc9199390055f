"""Linking documents whose word shingles largely agree, by parity sketches.

A document is the set of its distinct shingles. Each shingle flips one bit of a
sketch, so two sketches differ in at most as many bits as the sets differ in
shingles. Sets that are similar enough differ in few shingles for their size.
Sketches of one size band have one word more than that number, so those of
similar sets agree in a whole word, by the pigeonhole principle. Of the sets that
share a word, those whose sketches differ in few enough bits are compared exactly.

Near copies of one text share words by the thousand. In each crowd they are
compared with one member first, which mostly links them all; only members that
stay apart are compared with each other, by folded sketches that grow with the sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import connected_components
from millrace.llm.vectors import stored

_MIX = np.uint64(0x9E3779B97F4A7C15)
# Bands end a fifth above their start: wider ones need more words than their
# small sets do, narrower ones put more sets into two bands.
_BAND = 1.2
# Words of a sketch that are folded into one, and the most words of a folded one.
_FOLD, _FOLDED = 8, 32
_SKETCHES = pa.list_(pa.struct([("band", pa.int32()), ("words", pa.list_(pa.int64())),
                                ("folded", pa.list_(pa.int64()))]))


def shingle_hashes(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a UTF-8 text.

    A-Z are lower-cased and words end at ASCII white space. Fewer words than
    ``width`` make one shingle; no words make none. Words are hashed once, and
    the hashes of neighbours combined.
    """
    words = (text or b"").lower().split()
    width = min(width, len(words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    found = np.full(len(words) - width + 1 if words else 0, width, dtype=np.uint64)
    for place in range(width):
        found = found * _MIX + hashes[place:place + found.size]
    return np.unique(found)


class Bands:
    """Size bands, and the sketch words by which similar sets meet in them."""

    def __init__(self, percent: int):
        if not 0 < percent <= 100:
            raise ValueError("the similarity is a percentage")
        self.percent = percent
        self.starts = [1]

    def of(self, size: int) -> Iterator[tuple[int, int]]:
        """Each band in which a set of ``size`` may meet a similar one at least
        as large, or a smaller one: its start, and the words of its sketches."""
        while self.starts[-1] * self.percent <= size * 100:
            self.starts.append(int(self.starts[-1] * _BAND) + 1)
        for start, after in zip(self.starts, self.starts[1:], strict=False):
            if after > size and start * self.percent <= size * 100:
                apart = 2 * (after - 1) * (100 - self.percent) // (100 + self.percent)
                yield start, apart + 1

    def sketches(self, hashes: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """The sketch of a set for every band it is in, with the band's start.

        Where sketches are a single word only equal sets are similar, and need
        none.
        """
        found = []
        for start, words in self.of(hashes.size):
            if words > 1:
                sketch = np.zeros(words, dtype=np.uint64)
                place = (hashes >> np.uint64(6)) % np.uint64(words)
                np.bitwise_xor.at(sketch, place.astype(np.int64),
                                  np.uint64(1) << (hashes & np.uint64(63)))
                found.append((start, sketch.view(np.int64)))
        return found


def folded(sketch: np.ndarray) -> np.ndarray:
    """A sketch in fewer words. Two of them, too, differ in at most as many bits as
    the sets differ in shingles."""
    words = min(_FOLDED, -(-sketch.size // _FOLD))
    return np.bitwise_xor.reduceat(sketch, np.arange(words) * sketch.size // words)


def _parities(hashes: np.ndarray) -> np.ndarray:
    """A sketch of 128 bits, as two numbers."""
    bits = np.bincount((hashes >> np.uint64(57)).astype(np.int64), minlength=128) % 2
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _identity(hashes: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63)


def sketch_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, the ``size`` and identity (``node``) of the set of every row,
    its ``sketches`` by band, and a short one (``low``, ``high``)."""
    bands = Bands(percent)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                hashes = shingle_hashes(text.as_py(), width)
                found = [{"band": b, "words": w, "folded": folded(w)}
                         for b, w in bands.sketches(hashes)]
                rows.append((hashes.size, _identity(hashes), found,
                             *_parities(hashes).tolist()))
            if rows:
                size, node, sketches, low, high = zip(*rows, strict=True)
                yield pa.record_batch(
                    [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(node, pa.int64()),
                     pa.array(sketches, _SKETCHES), pa.array(low, pa.int64()),
                     pa.array(high, pa.int64())],
                    names=["doc_id", "size", "node", "sketches", "low", "high"])
    return docs.mapInArrow(scan, "doc_id long, size long, node long, sketches array<struct<"
                                 "band: int, words: array<long>, folded: array<long>>>, "
                                 "low long, high long")


def _may_link(percent: int, size_a: Column, size_b: Column, apart: Column) -> Column:
    """Whether two sets whose sketches have ``apart`` bits that differ may be similar."""
    return ((F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent)
            & (apart * (100 + percent) <= (size_a + size_b) * (100 - percent)))


def _short_sketches_may_link(percent: int) -> Column:
    """:func:`_may_link` for the short sketches of ``x`` and ``y``."""
    bits = sum(F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in ("low", "high"))
    return _may_link(percent, F.col("x.size"), F.col("y.size"), bits)


def _bits_apart(one: Column, two: Column) -> Column:
    """In how many bits two sketches of equally many words differ."""
    bits = F.zip_with(one, two, lambda v, w: F.bit_count(v.bitwiseXOR(w)))
    return F.aggregate(bits, F.lit(0), lambda total, n: total + n)


def close_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``, ``band``) that their whole sketches let be
    similar."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.struct("size", "sketches").alias(f"set_{name}"))

    words = lambda name: F.filter(f"set_{name}.sketches", lambda s: s["band"] == F.col("band"))[0]["words"]
    bits = _bits_apart(words("a"), words("b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(_may_link(percent, F.col("set_a.size"), F.col("set_b.size"), bits))
            .select("a", "b"))


def verify_pairs(pairs: DataFrame, rows: DataFrame, docs: DataFrame, width: int,
                 percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets are similar.

    Only texts of sets in question are read again.
    """
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    chosen = stored(rows.join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("chosen"))
                    .select("chosen").distinct(), "chosen_texts")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_hashes(t.as_py(), width) for t in batch.column("text")]
            yield pa.record_batch([pa.array([_identity(h) for h in found], pa.int64()),
                                   pa.array([h.tobytes() for h in found], pa.binary())],
                                  names=["node", "hashes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for one, two in zip(batch.column("one"), batch.column("two"), strict=True):
                one, two = (np.frombuffer(s.as_py(), dtype=np.uint64) for s in (one, two))
                both = np.intersect1d(one, two, assume_unique=True).size
                similar.append(100 * both >= percent * (one.size + two.size - both))
            yield pa.record_batch([batch.column("a"), batch.column("b")],
                                  names=["a", "b"]).filter(pa.array(similar, pa.bool_()))

    sets = stored(docs.join(chosen, docs.doc_id.eqNullSafe(chosen.chosen), "left_semi")
                  .mapInArrow(scan, "node long, hashes binary")
                  .join(nodes, "node", "left_semi").dropDuplicates(["node"]), "sets_in_question")
    return stored(pairs.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "two"), "b")
                  .select("a", "b", "one", "two").mapInArrow(compare, "a long, b long"), "set_links")


def _with_centres(crowds: DataFrame) -> DataFrame:
    """Each member of each crowd (``x``) with the centre of the crowd (``y``): the
    one that is in the largest crowds elsewhere, as the origin of copies is."""
    weight = crowds.groupBy("x.node").agg(F.sum("crowd").alias("weight"))
    centres = (crowds.join(weight, crowds.x.node == weight.node).groupBy("key")
               .agg(F.max(F.struct("weight", "x")).alias("y")).select("key", "y.x").toDF("key", "y"))
    return crowds.join(centres, "key")


def pairs_across(crowds: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``x``, ``y`` of a crowd that are not connected yet and may be similar.

    The short sketch says little about large sets, so their folded sketches are
    compared too.
    """
    placed = (crowds.join(roots, crowds.x.node == roots.node, "left")
              .select("key", "band", "x", F.coalesce("root", "x.node").alias("root")))
    split = (placed.groupBy("key").agg(F.min("root").alias("__least"), F.max("root").alias("__most"))
             .where("__least < __most").select("key"))
    sketches = sets.select("node", F.inline("sketches")).select("node", "band", "folded")
    apart = placed.join(split, "key")
    apart = stored(apart.join(sketches, (apart.x.node == sketches.node) & (apart.band == sketches.band))
                   .select("key", apart.band, "x", "root", "folded"), "split_crowds")
    others = apart.select("key", F.col("x").alias("y"), F.col("root").alias("other"),
                          F.col("folded").alias("other_folded"))
    near = _may_link(percent, F.col("x.size"), F.col("y.size"), _bits_apart("folded", "other_folded"))
    return apart.join(others, (apart.key == others.key) & (apart.root < others.other)
                      & _short_sketches_may_link(percent) & near)


def link_similar_sets(rows: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar sets of :func:`sketch_sets`."""
    may_link = _short_sketches_may_link(percent)
    sets = stored(rows.where(F.size("sketches") > 0).dropDuplicates(["node"]).drop("doc_id"), "sets")
    postings = (sets.select(F.struct("node", "size", "low", "high").alias("x"), F.inline("sketches"))
                .select("x", "band", F.posexplode("words").alias("place", "word"))
                .select(F.xxhash64("band", "place", "word").alias("key"), "band", "x"))
    shared = stored(postings.groupBy("key").agg(F.count("*").alias("crowd")).where("crowd > 1"),
                    "shared_words")
    crowds = stored(postings.join(shared, "key"), "crowds")

    def compare(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        pairs = stored(pairs, "set_pairs")
        close = stored(close_pairs(pairs, sets, percent), "close_pairs")
        return pairs, verify_pairs(close, rows, docs, width, percent)

    def named(pairs: DataFrame) -> DataFrame:
        return (pairs.groupBy(F.least("x.node", "y.node").alias("a"),
                              F.greatest("x.node", "y.node").alias("b")).agg(F.min("band").alias("band")))

    done, links = compare(named(_with_centres(crowds).where("x.node <> y.node").where(may_link)))
    roots = connected_components(links)
    more = pairs_across(crowds, roots, sets, percent)
    return links.union(compare(named(more).join(done, ["a", "b"], "left_anti"))[1])


def similar_documents(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) that share most shingles.

    Documents link when their sets of distinct shingles of ``width`` words have
    at least ``percent`` hundredths of their union in common. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that can be
    reached over links, itself included.

    Texts without words, null ones included, have no shingles and link with
    nothing. Texts of fewer words than ``width`` are one shingle. Repeated rows
    get the same result each. Rows without a ``doc_id`` connect others but never
    name a group; a group of only such rows has a null ``component_id``. Other
    columns are ignored; no rows give none. Sets and shingles are told apart by
    64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("binary").alias("text"))
    rows = stored(sketch_sets(docs, width, percent), "set_sketches")
    roots = connected_components(link_similar_sets(rows, docs, width, percent))
    full = rows.where("size > 0").select("node", "doc_id")
    names = (full.groupBy("node").agg(F.min("doc_id").alias("first")).join(roots, "node", "left")
             .select("node", "first", F.coalesce("root", "node").alias("root")))
    names = stored(names, "set_names")
    least = names.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(names.join(least, "root").select("node", "component_id"), "set_groups")
    return (rows.join(named, "node", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))
