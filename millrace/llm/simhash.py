"""Near-duplicates by SimHash fingerprints.

Fingerprints of 64 bits that differ in at most four bits differ in at most
four of their eight bytes, so at least four bytes match in place. An inverted
index from bytes and their positions to fingerprints therefore finds every
pair; the bytes a pair shares are counted, pairs below the guaranteed four are
dropped, and the others are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import connected_components
from millrace.llm.large_groups import join_groups
from millrace.session import materialize

BYTES = 8
MAX_DISTANCE = 4
HASH_SEED = 42
_PART = 1 << 16


def index_positions() -> list[tuple[int, int, int]]:
    """Triples of byte positions of which any four positions contain one.

    One byte is shared by a 256th of all fingerprints, three together by one
    in 16 million. Turan's construction needs 20 triples: positions form a ring
    of three groups, and a triple lies in one group or has two positions in a
    group and one in the next.
    """
    return [t for t in combinations(range(BYTES), 3)
            if (g := [p % 3 for p in t]) and
            (len(set(g)) == 1 or len(set(g)) == 2 and
             (max(g, key=g.count) + 1) % 3 == min(g, key=g.count))]


def fingerprint(text: bytes | None, width: int = 4) -> int:
    """SimHash of the word shingles of a UTF-8 text, as a signed 64-bit number.

    A-Z are lower-cased and words end at ASCII white space. Fewer words than
    ``width`` make one shingle; no words give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - width + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, _PART):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i:i + width]), HASH_SEED)
             for i in range(start, min(count, start + _PART))), dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """``doc_id`` and ``fp`` of every row of ``docs``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), width) for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.int64())],
                                  names=["doc_id", "fp"])
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("binary").alias("text"))
            .mapInArrow(scan, "doc_id long, fp long"))


def _near(one: np.ndarray, others: np.ndarray, distance: int) -> np.ndarray:
    differ = one ^ others
    shared = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
    near = shared >= BYTES - distance
    near[near] = np.bitwise_count(differ[near].view(np.uint64)) <= distance
    return near


def spanning_links(group: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect what is connected within ``group``, one per member.

    Each fingerprint looks only at those not reached yet, so a dense group of
    near copies takes few comparisons and never yields all its pairs.
    """
    left = group
    while left.size > 1:
        reached, left = [left[:1]], left[1:]
        while reached and left.size:
            front = reached.pop()
            for i in range(front.size):
                near = _near(front[i:i + 1], left, distance)
                if near.any():
                    yield front[i], left[near]
                    reached.append(left[near])
                    left = left[~near]


def link_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` joining all distinct ``fp`` within ``distance`` bits."""
    if distance > MAX_DISTANCE:
        raise ValueError(f"the index finds pairs up to {MAX_DISTANCE} bits apart")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = fps = np.empty(0, dtype=np.int64)

        def links(keys, fps):
            edges = np.flatnonzero(np.diff(keys)) + 1
            starts, ends = np.r_[0, edges], np.r_[edges, keys.size]
            several = ends - starts > 1
            for lo, hi in zip(starts[several], ends[several], strict=True):
                for one, others in spanning_links(fps[lo:hi], distance):
                    yield pa.record_batch([pa.array(np.full(others.size, one)),
                                           pa.array(others)], names=["a", "b"])

        for batch in batches:  # a group may go on in the next batch
            keys = np.r_[keys, batch.column("key").to_numpy()]
            fps = np.r_[fps, batch.column("fp").to_numpy()]
            done = int(np.searchsorted(keys, keys[-1])) if keys.size else 0
            yield from links(keys[:done], fps[:done])
            keys, fps = keys[done:], fps[done:]
        if keys.size:
            yield from links(keys, fps)

    byte = lambda p: F.shiftright("fp", 8 * p).bitwiseAND(F.lit(255))
    postings = F.array(*[
        F.lit(i << 24) + byte(a) * 65536 + byte(b) * 256 + byte(c)
        for i, (a, b, c) in enumerate(index_positions())])
    return (prints.select("fp", F.explode(postings).alias("key"))
            .repartition("key").sortWithinPartitions("key")
            .mapInArrow(search, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 4, distance: int = MAX_DISTANCE) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) whose texts nearly agree.

    Fingerprints are taken over shingles of ``width`` words and link at
    ``distance`` or fewer differing bits. Returns ``doc_id``, ``fingerprint``
    (16 hexadecimal digits) and ``component_id``, the smallest ``doc_id`` that
    can be reached over links.

    Texts without words, null ones included, have fingerprint 0 and link like
    any other. Repeated rows get the same result each. Rows without a
    ``doc_id`` connect others but never name a group; a group of only such rows
    has a null ``component_id``. Other columns are ignored; no rows give none.
    """
    rows = materialize(add_fingerprints(docs, width))
    prints = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("first"),
                                                F.count("*").alias("times")))
    roots = connected_components(link_fingerprints(prints, distance))
    placed = materialize(prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
                         .select("fp", "first", "times", F.coalesce("root", "fp").alias("root")))
    named = materialize(placed.groupBy("root").agg(F.min("first").alias("component_id"),
                                                   F.count("*").alias("members")))
    groups = materialize(join_groups(placed, named, "root", "members")
                         .select("fp", "component_id", "times"))
    return (join_groups(rows, groups, "fp", "times")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    "component_id"))
