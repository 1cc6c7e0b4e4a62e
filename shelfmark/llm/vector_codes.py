"""Short codes for vectors: each vector is cut into parts, and each part becomes a codebook entry.

Components are taken as integers, ``floor(256 * x)``, so that all distances are exact and results do
not depend on the order of additions. A codebook starts as the parts of the first vectors and is
moved to the means of its parts in a fixed number of rounds.

Finding the nearest entry of a part uses pivots: a few fixed points, to which every part's distance
is computed once and stored. In each round the distances from the pivots to the entries give a lower
bound for every part and entry, as no side of a triangle is shorter than the difference of the others.
Entries are tried in the order of these bounds until the next bound exceeds the best distance found.

Vectors that are null or hold null, NaN or infinite components are left out. All others must have the
same length, a multiple of the number of parts, and components below 2**20 in size. Rows with equal
keys count as vectors of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.joins import bounded
from shelfmark.llm.storage import stored

LARGEST = 1 << 28  # integer components stay below, so that squared distances fit 64 bits
ROWS = 4096  # vectors compared at once


class Codebooks(NamedTuple):
    """``entries[p, e]`` is entry ``e`` of part ``p``; ``pivots[p]`` are the fixed points of part ``p``."""

    entries: np.ndarray
    pivots: np.ndarray

    def digest(self) -> str:
        """A checksum of all entries, written as decimal numbers."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer arrays."""
    total = np.zeros((len(points), len(others)), np.int64)
    for c in range(points.shape[1]):
        total += np.square(points[:, c, None] - others[None, :, c])
    return total


def choose_pivots(entries: np.ndarray, number: int) -> np.ndarray:
    """Entries far from each other: each next pivot is the one farthest from all before."""
    chosen = [0]
    nearest = squared_distances(entries, entries[:1])[:, 0]
    while len(chosen) < min(number, len(entries)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared_distances(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen]


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equally near ones, and its squared distance.

    ``to_pivots`` has the squared distance of each part to each pivot.
    """
    part_to, entry_to = np.sqrt(to_pivots.astype(float)), np.sqrt(squared_distances(entries, pivots).astype(float))
    bound = np.zeros((len(parts), len(entries)))
    for k in range(len(pivots)):
        np.maximum(bound, np.abs(part_to[:, k, None] - entry_to[None, :, k]), out=bound)
    # Roots are rounded, so the bounds are lowered by more than the rounding can be.
    reach = (part_to.max(axis=1) + entry_to.max()) * 1e-12
    bound = np.square(np.maximum(bound - reach[:, None], 0)) * (1 - 1e-12)
    order = np.argsort(bound, axis=1)
    best = np.full(len(parts), np.iinfo(np.int64).max)
    index = np.full(len(parts), len(entries))
    active = np.arange(len(parts))
    for turn in range(len(entries)):
        entry = order[active, turn]
        open_ = bound[active, entry] <= best[active]
        active, entry = active[open_], entry[open_]
        if not len(active):
            break
        distance = np.square(parts[active] - entries[entry]).sum(axis=1)
        better = (distance < best[active]) | ((distance == best[active]) & (entry < index[active]))
        best[active[better]], index[active[better]] = distance[better], entry[better]
    return index, best


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long lists as rows of integers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)


class _Assigned(NamedTuple):
    """Vectors of a batch by part, with the nearest entry and squared distance of each part."""

    parts: np.ndarray
    index: np.ndarray
    distance: np.ndarray


def _assign(batch: pa.RecordBatch, books: Codebooks) -> _Assigned:
    n_parts, _, width = books.entries.shape
    n_pivots = books.pivots.shape[1]
    parts = _matrix(batch["vector"], n_parts * width).reshape(-1, n_parts, width)
    to_pivots = _matrix(batch["to_pivots"], n_parts * n_pivots).reshape(-1, n_parts, n_pivots)
    found = [nearest_entries(parts[:, p], to_pivots[:, p], books.entries[p], books.pivots[p]) for p in range(n_parts)]
    return _Assigned(parts, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1))


def _small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` with the squared distance of each part to each pivot, part by part."""
    n_parts, n_pivots, width = pivots.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small_batches(batches):
            parts = _matrix(batch["vector"], n_parts * width).reshape(-1, n_parts, width)
            distances = np.stack([squared_distances(parts[:, p], pivots[p]) for p in range(n_parts)], 1)
            rows = pa.array(list(distances.reshape(len(parts), -1)), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, rows], names=[*batch.schema.names, "to_pivots"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(run, f"{fields}, to_pivots ARRAY<BIGINT>")


def _moved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks whose entries are the rounded-down means of their parts; unused ones stay.

    Each task adds up its own parts, so that one row per entry and component leaves it.
    """
    n_parts, size, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((n_parts * size, width), np.int64), np.zeros(n_parts * size, np.int64)
        for batch in _small_batches(batches):
            found = _assign(batch, books)
            slots = (found.index + np.arange(n_parts) * size).ravel()
            counts += np.bincount(slots, minlength=len(counts))
            np.add.at(sums, slots, found.parts.reshape(-1, width))
        used = np.flatnonzero(counts)
        columns = [pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["slot", "n", "sums"])

    partial = vectors.select("vector", "to_pivots").mapInArrow(run, "slot BIGINT, n BIGINT, sums ARRAY<BIGINT>")
    totals = partial.groupBy("slot").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[c]).alias(f"c{c}") for c in range(width)])
    entries = books.entries.reshape(-1, width).copy()
    for slot, n, *sums in totals.collect():  # one row per entry at most
        entries[slot] = [total // n for total in sums]
    return books._replace(entries=entries.reshape(books.entries.shape))


def _coded(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vectors`` with their ``code`` in hexadecimal digits and the squared ``error`` of the code."""
    kept = [c for c in vectors.columns if c not in ("vector", "to_pivots")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small_batches(batches):
            found = _assign(batch, books)
            codes = pa.array([row.tobytes().hex() for row in found.index.astype(np.uint8)])
            errors = pa.array(found.distance.sum(axis=1))
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], codes, errors], names=[*kept, "code", "error"])

    fields = ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in kept)
    return vectors.mapInArrow(run, f"{fields}, code STRING, error BIGINT")


def vector_codes(
    table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    parts: int = 16, entries: int = 64, rounds: int = 2, pivots: int = 4,
) -> DataFrame:
    """``key, code, error, label_error, codebooks_sha256`` for every usable vector of ``table``.

    ``code`` has two hexadecimal digits per part. ``error`` is the squared distance between the vector and
    its code in integer components, and ``label_error`` its sum over all vectors with the same
    ``label``; null labels count as equal.
    """
    if entries > 256:
        raise ValueError("an entry must fit two hexadecimal digits")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    integers = F.transform(vector, lambda x: F.floor(x.cast("double") * 256))
    vectors = table.where(F.col(vector).isNotNull() & usable).select(
        F.col(key).alias("key"), F.col(label).alias("label"), integers.alias("vector")
    )
    first = [r[0] for r in vectors.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).select("vector").collect()]
    kind = table.schema[key].dataType.simpleString()
    if not first:
        return table.sparkSession.createDataFrame(
            [], f"`{key}` {kind}, code STRING, error BIGINT, label_error BIGINT, codebooks_sha256 STRING"
        )
    width = len(first[0])
    size = F.size("vector") == width
    fits = F.forall("vector", lambda x: F.abs(x) < LARGEST)
    if width % parts or not vectors.where(~(size & fits)).isEmpty():
        raise ValueError(f"vectors must have one length, a multiple of {parts}, and components below 2**20")
    start = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    books = Codebooks(start, np.stack([choose_pivots(part, pivots) for part in start]))
    vectors = stored(_with_pivot_distances(vectors, books.pivots), "pivot-distances")
    for _ in range(rounds):
        books = _moved(vectors, books)
    coded = stored(_coded(vectors, books), "vector-codes")
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(bounded(sums), F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("key").alias(key), "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
