"""Finding passages of benchmark items in texts.

For an item of n words, every stretch of n words of a text is a candidate. Its SimHash, the
majority of the bits of its word runs' hashes, is compared with the item's: both are cut into
blocks, and a table for each block lists the items whose block differs in few enough bits. Two
fingerprints within ``RADIUS`` must be that near in at least one block, so no such candidate is
missed. What remains is verified exactly: the runs of ``SHINGLE`` words that stretch and item
share, each weighing as often as it occurs, over all runs of either.

Only stretches that share a run with the item are fingerprinted, as all others have similarity
0. Texts shorter than the item are compared as a whole. Items with fewer words than a run are
not searched. Null texts count as empty. Items are searched in blocks of bounded size, each in
one pass over the texts, which are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.llm.words import mix, shingles, split_words, text_chunks

SHINGLE = 5
RADIUS = 23
BLOCKS = 8  # of eight bits: one of eight blocks has at most 23 // 8 = 2 different bits
_BITS = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def _fingerprints(totals: np.ndarray) -> np.ndarray:
    """Rows of eight bytes from the sums of 64 signed bits."""
    return np.packbits(totals > 0, axis=-1)


def _signs(values: np.ndarray) -> np.ndarray:
    """The 64 bits of each hash as +1 and -1."""
    scrambled = np.ascontiguousarray(mix(values)).view(np.uint8).reshape(len(values), 8)
    return np.unpackbits(scrambled, axis=1).astype(np.int32) * 2 - 1


class ItemIndex:
    """The items of one block by word runs and by blocks of their fingerprints."""

    def __init__(self, items: list[str]) -> None:
        runs = []
        for chunk in text_chunks(pa.array(items, pa.string())):
            found = shingles(split_words(chunk), SHINGLE)
            runs += [found.values[a:b] for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
        self.runs = [np.unique(r, return_counts=True) for r in runs]
        self.sizes = np.array([len(r) for r in runs])
        values = np.concatenate([r[0] for r in self.runs])
        item = np.repeat(np.arange(len(runs)), [len(r[0]) for r in self.runs])
        order = np.lexsort((item, values))
        self.values, self.item = values[order], item[order]
        self.seen = np.zeros(1 << 20, bool)  # a first, coarse look at whether a run is known
        self.seen[(values >> np.uint64(44)).astype(np.int64)] = True
        prints = np.array([_fingerprints(_signs(r).sum(axis=0)) if len(r) else np.zeros(8, np.uint8) for r in runs])
        self.prints = prints.reshape(len(runs), BLOCKS)
        # near[item, block, byte]: whether the byte is near enough to that block of the item.
        self.near = _BITS[self.prints[:, :, None] ^ np.arange(256, dtype=np.uint8)] <= RADIUS // BLOCKS

    def similarity(self, item: int, runs: np.ndarray) -> float:
        """Weighted similarity of ``runs`` with those of an item."""
        values, counts = np.unique(runs, return_counts=True)
        own, own_counts = self.runs[item]
        _, left, right = np.intersect1d(values, own, assume_unique=True, return_indices=True)
        shared = np.minimum(counts[left], own_counts[right]).sum()
        return float(shared / (len(runs) + self.sizes[item] - shared))

    def search(self, runs: np.ndarray, known: np.ndarray, least: float) -> list[tuple[int, int, float]]:
        """(item, first word, similarity) of the best stretch for each item found in a text.

        ``known`` has the places of runs that some item has.
        """
        low = np.searchsorted(self.values, runs[known], "left")
        high = np.searchsorted(self.values, runs[known], "right")
        place = np.repeat(known, high - low)
        item = self.item[np.concatenate([np.arange(a, b) for a, b in zip(low, high, strict=True)] or [low])]
        found: dict[int, tuple[float, int]] = {}
        for n in np.unique(self.sizes[item]):
            at, size = place[self.sizes[item] == n], min(int(n), len(runs))
            edge = np.zeros(len(runs) + 1, np.int64)
            np.add.at(edge, np.maximum(at - size + 1, 0), 1)
            np.add.at(edge, at + 1, -1)
            starts = np.flatnonzero(np.cumsum(edge)[: len(runs) - size + 1])
            # Neighbouring stretches are summed up together.
            for part in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                if len(part):
                    sums = np.zeros((part[-1] - part[0] + size + 1, 64), np.int32)
                    np.cumsum(_signs(runs[part[0] : part[-1] + size]), axis=0, out=sums[1:])
                    prints = _fingerprints(sums[size:] - sums[:-size])
                    for k, w in self.candidates(np.flatnonzero(self.sizes == n), prints):
                        start = int(part[w])
                        match = (self.similarity(k, runs[start : start + size]), -start)
                        found[k] = max(found.get(k, match), match)
        return [(k, -start, similarity) for k, (similarity, start) in sorted(found.items()) if similarity >= least]

    def candidates(self, items: np.ndarray, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, row of ``prints``) for all fingerprints within the radius of one of ``items``.

        The tables of the blocks give the pairs that are near in at least one block.
        """
        step = max(1, (1 << 20) // len(items))
        for at in range(0, len(prints), step):
            some = prints[at : at + step]
            near = np.zeros((len(items), len(some)), bool)
            for block in range(BLOCKS):
                near |= self.near[items, block][:, some[:, block]]
            i, w = np.nonzero(near)
            close = _BITS[self.prints[items[i]] ^ some[w]].sum(axis=1) <= RADIUS
            yield from zip(items[i[close]].tolist(), (at + w[close]).tolist(), strict=True)


def _matches(text: Column, index: ItemIndex, keys: pa.Array, kind: T.DataType, least: float) -> Column:
    result = T.ArrayType(
        T.StructType(
            [T.StructField("item", kind), T.StructField("word", T.LongType()), T.StructField("similarity", T.DoubleType())]
        )
    )
    stored = pa.list_(pa.struct([("item", keys.type), ("word", pa.int64()), ("similarity", pa.float64())]))
    names = keys.to_pylist()

    @F.arrow_udf(result)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows: list[list[dict]] = []
            for chunk in text_chunks(batch):
                runs, first = shingles(split_words(chunk), SHINGLE)
                found: list[list[dict]] = [[] for _ in range(len(first) - 1)]
                known = np.flatnonzero(index.seen[(runs >> np.uint64(44)).astype(np.int64)])
                known = known[np.isin(runs[known], index.values)]
                doc = np.searchsorted(first, known, "right") - 1
                for d in np.unique(doc):
                    places = known[doc == d] - first[d]
                    found[d] = [
                        {"item": names[k], "word": word, "similarity": similarity}
                        for k, word, similarity in index.search(runs[first[d] : first[d + 1]], places, least)
                    ]
                rows += found
            yield pa.array(rows, stored)

    return search(text)


def with_benchmark_matches(
    docs: DataFrame, items: DataFrame, item_key: str = "item_id", item_text: str = "text",
    text: str = "text", similarity: float = 0.8, block: int = 20_000, column: str = "matches",
) -> DataFrame:
    """``docs`` with an array of (item, word, similarity) for the items found in each text.

    ``word`` is the first word of the best matching stretch, counted from 0. Items come to the
    driver ``block`` at a time, and go to the workers as an index. ``column`` replaces a column
    of that name.
    """
    kind = items.schema[item_key].dataType
    rows = items.select(item_key, item_text).where(F.col(item_text).isNotNull()).toLocalIterator()
    found = F.array().cast(
        T.ArrayType(T.StructType([T.StructField("item", kind), T.StructField("word", T.LongType()), T.StructField("similarity", T.DoubleType())]))
    )
    while part := list(islice(rows, block)):
        keys = pa.array([r[0] for r in part])
        found = F.concat(found, _matches(F.col(text), ItemIndex([r[1] for r in part]), keys, kind, similarity))
    return docs.withColumn(column, found)
