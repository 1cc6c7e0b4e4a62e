"""Exact nearest neighbours of binary codes by multi-index hashing.

A 64-bit code is cut into segments. If two codes differ in at most ``m * (r + 1) - 1`` bits, at
least one of their ``m`` segments differs in at most ``r`` bits. So a search first looks up the
segments of the query as they are, then those with one changed bit, with two and so on, and
verifies the full distance of all codes found. It ends when the k-th best distance is within
what the radius reached so far provably covers.

The codes are spread evenly over all tasks, at most one index of bounded size for each. Every task
answers all queries of a block with its k best, which are then merged. Queries come in
blocks as well. Equal codes are one entry in the index with their k smallest ids, so a code that
is very frequent costs no more than any other.

Ties in distance go to the smaller id. A row is not its own neighbour. Rows with a null id or
vector are neither queries nor neighbours. With fewer than k other rows, all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.storage import stored

PIECE = 1 << 18  # codes indexed at once
QUERIES = 20_000  # queries sent to the workers at once
_FOUND = "query long, neighbour long, distance int"


def sign_code(vector: str | Column) -> Column:
    """A 64-bit code with the signs of a vector of up to 64 numbers; null for null, an error for wider ones."""
    indexed = F.transform(vector, lambda x, i: F.when(x > 0, F.expr("1L")).otherwise(F.expr("0L")))
    code = F.aggregate(indexed, F.lit(0).cast("long"), lambda code, bit: F.shiftleft(code, 1).bitwiseOR(bit))
    return F.when(F.size(vector) > 64, F.raise_error(F.lit("A vector has more than 64 numbers"))).otherwise(code)


def _changes(bits: int, radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << i for i in places) for places in combinations(range(bits), radius)], np.int64)


class SegmentIndex:
    """Look-up tables for the segments of distinct codes."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, k: int) -> None:
        order = np.lexsort((ids, codes))
        ids, codes = ids[order], codes[order]
        self.codes, first, counts = np.unique(codes, return_index=True, return_counts=True)
        # One more than k, as a query is among the ids of its own code.
        self.ids = [ids[a : a + min(n, k + 1)] for a, n in zip(first, counts, strict=True)]
        self.bits = int(np.clip(np.log2(max(len(self.codes), 2)), 4, 16))
        self.shifts = list(range(0, 64, self.bits))
        self.tables = []
        for shift in self.shifts:
            segment = self._segment(self.codes, shift)
            rows = np.argsort(segment, kind="stable")
            self.tables.append((rows, np.searchsorted(segment[rows], np.arange((1 << self.bits) + 1))))
        self.changes = [_changes(self.bits, 0)]

    def _segment(self, codes, shift: int):
        return (codes >> np.uint64(shift)).astype(np.int64) & ((1 << self.bits) - 1)

    def nearest(self, query: int, code: np.uint64, k: int) -> list[tuple[int, int]]:
        """The k nearest (distance, id) of ``code`` other than the query itself."""
        seen = np.zeros(0, np.int64)
        for radius in range(self.bits + 1):
            if len(self.changes) <= radius:
                self.changes.append(_changes(self.bits, radius))
            rows = [seen]
            for shift, (order, edges) in zip(self.shifts, self.tables, strict=True):
                value = self._segment(code, shift) ^ self.changes[radius]
                low, sizes = edges[value], edges[value + 1] - edges[value]
                ends = np.cumsum(sizes)
                rows.append(order[np.arange(ends[-1]) + np.repeat(low - ends + sizes, sizes)])
            seen = np.unique(np.concatenate(rows))
            distance = np.bitwise_count(self.codes[seen] ^ code)
            covered = len(self.shifts) * (radius + 1) - 1
            near = [
                (int(d), int(i))
                for d, row in sorted(zip(distance[distance <= covered].tolist(), seen[distance <= covered].tolist(), strict=True))
                for i in self.ids[row] if i != query
            ]
            if len(near) >= k or len(seen) == len(self.codes):
                if len(near) < k:
                    near = [(int(d), int(i)) for d, row in zip(distance, seen, strict=True) for i in self.ids[row] if i != query]
                return sorted(near)[:k]
        return []


def _search(codes: DataFrame, queries: list[tuple[int, int]], k: int) -> DataFrame:
    asked = [(q, np.uint64(code & (2**64 - 1))) for q, code in queries]

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in _pieces(batches):
            index = SegmentIndex(ids, values.view(np.uint64), k)
            found = [(q, i, d) for q, code in asked for d, i in index.nearest(q, code, k)]
            columns = zip(*found, strict=True) if found else [[]] * 3
            kinds = (pa.int64(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["query", "neighbour", "distance"]
            )

    return codes.mapInArrow(answers, _FOUND)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ids and codes of a partition in pieces of about PIECE rows."""
    ids, codes, size = [], [], 0
    for batch in batches:
        ids.append(np.asarray(batch["id"]))
        codes.append(np.asarray(batch["code"]))
        size += len(batch)
        if size >= PIECE:
            yield np.concatenate(ids), np.concatenate(codes)
            ids, codes, size = [], [], 0
    if size:
        yield np.concatenate(ids), np.concatenate(codes)


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each row of ``queries`` (id, code) its k nearest rows of ``codes`` (id, code).

    Returns (query, neighbour, distance, place) with places from 1.
    """
    # Stored, as every block of queries reads all codes.
    codes = stored(codes.select(F.col("id").cast("long"), F.col("code").cast("long")).dropna().distinct(), "codes")
    tasks = max(codes.sparkSession.sparkContext.defaultParallelism, -(-codes.count() // PIECE))
    rows = queries.select(F.col("id").cast("long"), F.col("code").cast("long")).dropna().distinct().toLocalIterator()
    blocks = []
    while part := [(r[0], r[1]) for r in islice(rows, QUERIES)]:
        found = _search(codes.repartition(tasks), part, k)
        blocks.append(stored(found, "neighbours") if blocks else found)
    if not blocks:
        blocks = [codes.selectExpr("id as query", "id as neighbour", "0 as distance").limit(0)]
    best = Window.partitionBy("query").orderBy("distance", "neighbour")
    return reduce(DataFrame.union, blocks).withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
