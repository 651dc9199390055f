"""Compressing vectors to codes, with adaptive distance bounds.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry of its codebook. Codebooks are refined in rounds. Between rounds
every part keeps its closest entries with a lower bound on the distance to each
and one outer bound on that to all others. When entries move, the bounds shrink
by as much. Only where they no longer single out the nearest entry are exact
distances worked out: first to the kept entries, then to all.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.vectors import lists, matrix, stored, sum_arrays, whole_vectors

# A smaller bound is still a bound.
_HIGHEST = np.iinfo(np.int16).max
_LEAST_KEPT = 2


def _ranked(distances: np.ndarray, entries: np.ndarray, keep: int):
    """Entries and squared distances of the ``keep`` closest, ties by number."""
    keys = distances * 256 + entries
    if keep < keys.shape[1]:
        keys = np.partition(keys, keep - 1, axis=1)[:, :keep]
    keys.sort(axis=1)
    return keys & 255, keys >> 8


def _root(squares: np.ndarray) -> np.ndarray:
    """Distances rounded down."""
    return np.minimum(np.sqrt(squares), _HIGHEST).astype(np.int64)


def search_all(part: np.ndarray, book: np.ndarray, keep: int):
    """Exact search: the ``keep`` closest entries, a bound for each and the outer
    bound (last), and the squared distance to the closest."""
    far = ((part ** 2).sum(axis=1)[:, None] - 2 * part @ book.T + (book ** 2).sum(axis=1))
    near, squares = _ranked(far, np.arange(len(book)), keep + 1)
    bounds = np.full((len(part), keep + 1), _HIGHEST, dtype=np.int64)
    bounds[:, :squares.shape[1]] = _root(squares)
    return near[:, :keep], bounds, squares[:, 0]


def search_bounded(part: np.ndarray, book: np.ndarray, moved: np.ndarray,
                   near: np.ndarray, bounds: np.ndarray):
    """As :func:`search_all`, from the entries and bounds before entries ``moved``.

    Also returns how many entries the bounds left in question for each part,
    one more than are kept where all had to be searched.
    """
    keep = near.shape[1]
    bounds = bounds - np.c_[moved[near], np.full(len(part), moved.max())]
    # A bound holds for its entry and all after it.
    bounds = np.maximum(np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1], 0)
    least = ((part - book[near[:, 0]]) ** 2).sum(axis=1)
    bounds[:, 0] = np.minimum(_root(least), bounds[:, 1])
    depth = 1 + (bounds[:, 1:] ** 2 <= least[:, None]).sum(axis=1)
    unsure = np.flatnonzero(depth > 1)
    if unsure.size:
        mine = part[unsure]
        far = ((mine[:, None] - book[near[unsure]]) ** 2).sum(axis=2)
        near = near.copy()
        near[unsure], squares = _ranked(far, near[unsure], keep)
        bounds[unsure, :-1] = np.minimum(_root(squares), bounds[unsure, -1:])
        least[unsure] = squares[:, 0]
        unsure = unsure[squares[:, 0] >= bounds[unsure, -1] ** 2]
        depth = np.minimum(depth, keep)
        if unsure.size:
            depth[unsure] = keep + 1
            near[unsure], bounds[unsure], least[unsure] = search_all(part[unsure], book, keep)
    return near, bounds, least, depth


def _sums(batch: pa.RecordBatch, shape: tuple[int, int, int], depths: int) -> np.ndarray:
    """Per part and entry, the sum and number of the parts nearest to it; then
    how many parts had each depth."""
    parts, size, width = shape
    vectors = matrix(batch.column("v")).reshape(-1, parts, width)
    cell = matrix(batch.column("near")).reshape(len(vectors), parts, -1)[:, :, 0].astype(
        np.int64) + np.arange(parts) * size
    order = np.argsort(cell.ravel(), kind="stable")
    cells, first = np.unique(cell.ravel()[order], return_index=True)
    rows = vectors.reshape(-1, width).astype(np.int64)[order]
    sums = np.zeros((parts * size, width + 1), dtype=np.int64)
    if cells.size:
        sums[cells, :-1] = np.add.reduceat(rows, first)
        sums[cells, -1] = np.diff(np.r_[first, len(rows)])
    depth = np.bincount(matrix(batch.column("depth")).ravel(), minlength=depths)
    return np.r_[sums.ravel(), depth]


def _adapted(kept: int, depths: np.ndarray, share: float = 0.95) -> int:
    """How many entries to keep, so that ``share`` of the parts that bounds and
    kept entries decided needed no more."""
    decided = np.cumsum(depths[:kept + 1])
    return max(_LEAST_KEPT, int(np.searchsorted(decided, share * decided[-1])))


def compress_vectors(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
                     scale: int = 256, length: int = 64, kept: int | None = None) -> DataFrame:
    """Replace the vectors of ``rows`` (``vec_id``, ``embedding``, ``label``) by codes.

    Vectors become whole numbers, floor(``scale`` * x), and those that are null,
    of another ``length`` or hold null or non-finite components are left out.
    Codebooks start with the parts of the ``entries`` (256 at most) smallest
    ``vec_id``. Each round moves every entry to the rounded-down mean of the
    parts nearest to it, ties going to the smaller number; unused entries stay.
    Parts keep ``kept`` closest entries at first, an eighth of all unless given,
    and later as many as their bounds leave in question.

    Returns ``vec_id``, ``code`` (two hexadecimal digits for each part),
    ``error`` (squared distance to what the code stands for), ``label_error``
    (summed over equal labels, null being one) and ``codebooks_sha256``.
    Repeated rows count each time. Rows without a ``vec_id`` get codes, but start
    an entry only where others are too few. Fewer vectors than ``entries`` give
    smaller codebooks; no rows give no rows, and other columns are ignored.
    """
    if length % parts or entries > 256:
        raise ValueError("parts must divide the length, and codes hold 256 entries at most")
    width = length // parts
    table = whole_vectors(rows, scale, length).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", "v")
    first = table.select("vec_id", "v").orderBy(F.asc_nulls_last("vec_id"), "v").limit(entries)
    books = np.array([r.v for r in first.collect()], dtype=np.int64).reshape(-1, parts, width)
    books = books.transpose(1, 0, 2)
    size = books.shape[1]
    kept = min(size, kept or max(_LEAST_KEPT, entries // 8))
    moved = None

    def assign(batch: pa.RecordBatch, books, moved, kept):
        """Kept entries, bounds, error and depth of every part of a batch."""
        vectors = matrix(batch.column("v")).reshape(-1, parts, width).astype(np.int64)
        if moved is None:
            found = [(*search_all(vectors[:, p], books[p], kept),
                      np.zeros(len(vectors), dtype=np.int64)) for p in range(parts)]
        else:
            near, bounds = (matrix(batch.column(c)).reshape(len(vectors), parts, -1).astype(
                np.int64) for c in ("near", "bounds"))
            # The first bound not kept becomes the outer one.
            found = [search_bounded(vectors[:, p], books[p], moved[p], near[:, p, :kept],
                                    bounds[:, p, :kept + 1]) for p in range(parts)]
        return [np.stack(x, axis=1) for x in zip(*found, strict=True)]

    def refine(books, moved, kept):
        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                near, bounds, _, depth = (x.reshape(batch.num_rows, -1).astype(np.int16)
                                          for x in assign(batch, books, moved, kept))
                yield pa.record_batch(
                    [*(batch.column(c) for c in ("vec_id", "label", "v")),
                     *map(lists, (near, bounds, depth))],
                    names=["vec_id", "label", "v", "near", "bounds", "depth"])
        return step

    kind = table.schema["label"].dataType.simpleString()
    for _ in range(rounds if size else 0):
        table = stored(table.mapInArrow(refine(books, moved, kept), (
            f"vec_id long, label {kind}, v array<int>, near array<short>, "
            "bounds array<short>, depth array<short>")), "codes")
        sums = sum_arrays(table.select("v", "near", "depth"), lambda batch, depths=kept + 2: _sums(
            batch, (parts, size, width), depths))
        cells = sums[:parts * size * (width + 1)].reshape(parts, size, width + 1)
        count = cells[:, :, -1:]
        old, books = books, np.where(count > 0, cells[:, :, :-1] // np.maximum(count, 1), books)
        if moved is not None:
            kept = min(kept, _adapted(kept, sums[cells.size:]))
        moved = np.ceil(np.sqrt(((books - old) ** 2).sum(axis=2))).astype(np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near, _, squares, _ = assign(batch, books, moved, kept)
            codes = [bytes(c) for c in near[:, :, 0].astype(np.uint8)]
            yield pa.record_batch(
                [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.binary()),
                 pa.array(squares.sum(axis=1))], names=["vec_id", "label", "code", "error"])

    coded = stored(table.mapInArrow(
        encode, f"vec_id long, label {kind}, code binary, error long"), "coded")
    by_label = stored(coded.groupBy(F.col("label").alias("__label")).agg(
        F.sum("error").alias("label_error")), "label_errors")
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("__label")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))
