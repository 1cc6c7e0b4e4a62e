"""Counting the tokens of texts under a byte-level byte-pair vocabulary, without the tokens.

A text is cut into word-like pieces, and the bytes of each piece form a linked list. A heap
holds the adjacent pairs that the vocabulary can merge; the pair of lowest rank is merged
first, the leftmost on ties. A piece has as many tokens as bytes less merges, so no token
identifier is ever made. Counts of pieces are kept within a bounded table per Python worker,
as words repeat.

Null and empty texts have 0 tokens. The vocabulary's special strings count as one token.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Pieces never reach across the start of a run of white space, so a run and what follows it
# form a unit that is counted once. Texts with other white space than this are not cut.
_UNITS = re.compile(r"[ \t\n\r]+[^ \t\n\r]*|[^ \t\n\r]+")
_OTHER_SPACE = re.compile(r"[\x0b\x0c\x1c-\x1f\x85\xa0  -     　]")

KEPT = 300_000  # units whose counts a worker keeps; twice as many for a while
KEPT_LENGTH = 64  # longer units are not kept


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    letters = {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [letters[b] for b in range(256)]


class PairMerger:
    """Token counts under the merge rules and special strings of one vocabulary."""

    def __init__(self, merges: list[list[str]], specials: list[str]) -> None:
        symbols = {letter: b for b, letter in enumerate(_byte_letters())}
        self._ranks: dict[int, int] = {}  # left symbol, right symbol -> rank
        self._merged: list[int] = []  # rank -> the symbol it makes
        for rank, (left, right) in enumerate(merges):
            self._merged.append(symbols.setdefault(left + right, len(symbols)))
            self._ranks.setdefault(symbols[left] << 20 | symbols[right], rank)
        longest_first = sorted(specials, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, longest_first))) if specials else None
        self._kept: dict[str, int] = {}
        self._older: dict[str, int] = {}

    def count_piece(self, piece: bytes) -> int:
        """Tokens of one piece: its bytes less the merges made."""
        rank_of, merged, n = self._ranks.get, self._merged, len(piece)
        symbol = list(piece)
        # The rank of the pair that begins at each position; what differs in the heap is stale.
        waiting = [rank_of(a << 20 | b, -1) for a, b in zip(piece, piece[1:])]
        heap = [rank * n + i for i, rank in enumerate(waiting) if rank >= 0]
        if not heap:
            return n
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        merges = 0
        while heap:
            rank, at = divmod(heappop(heap), n)
            if waiting[at] != rank:
                continue
            merges += 1
            made = symbol[at] = merged[rank]
            gone = after[at]
            after[at] = following = after[gone]
            if following < n:
                waiting[gone] = -1
                before[following] = at
                waiting[at] = rank = rank_of(made << 20 | symbol[following], -1)
                if rank >= 0:
                    heappush(heap, rank * n + at)
            else:
                waiting[at] = -1
            previous = before[at]
            if previous >= 0:
                waiting[previous] = rank = rank_of(symbol[previous] << 20 | made, -1)
                if rank >= 0:
                    heappush(heap, rank * n + previous)
        return n - merges

    def _count_unit(self, unit: str) -> int:
        """Tokens of a unit that is not among the kept ones; units not used for long are dropped."""
        n = self._older.get(unit)
        if n is None:
            n = sum(self.count_piece(piece.encode()) for piece in PIECES.findall(unit))
        if len(unit) <= KEPT_LENGTH:
            if len(self._kept) >= KEPT:
                self._older, self._kept = self._kept, {}
            self._kept[unit] = n
        return n

    def _count_plain(self, text: str) -> int:
        if _OTHER_SPACE.search(text):
            return sum(self.count_piece(p.group().encode()) for p in PIECES.finditer(text))
        total = 0
        for unit in _UNITS.findall(text):
            n = self._kept.get(unit)
            total += self._count_unit(unit) if n is None else n
        return total

    def count(self, text: str | None) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        if self._specials is None:
            return self._count_plain(text)
        parts = self._specials.split(text)
        return len(parts) - 1 + sum(map(self._count_plain, parts))


_mergers: dict[int, PairMerger] = {}


def _merger(vocabulary: Broadcast) -> PairMerger:
    """One merger per Python worker, as workers serve many tasks."""
    key = vocabulary._jbroadcast.id() if vocabulary._jbroadcast is not None else id(vocabulary)
    if key not in _mergers:
        _mergers.clear()
        _mergers[key] = PairMerger(*vocabulary.value)
    return _mergers[key]


def read_vocabulary(path: str) -> tuple[list[list[str]], list[str]]:
    """Merge rules in rank order and special strings of a ``tokenizers`` JSON file."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
    return merges, [t["content"] for t in stored["added_tokens"]]


def token_counter(spark: SparkSession, path: str):
    """A column function that counts the tokens of a text column.

    ``path`` names the vocabulary on the machine that starts the job; its rules, one to two
    megabytes, are sent to the workers.
    """
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(path))

    @F.arrow_udf(T.LongType())
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merger = _merger(vocabulary)
        for batch in batches:
            yield pa.array((merger.count(text.as_py()) for text in batch), pa.int64())

    return count


def with_token_counts(
    df: DataFrame, path: str, text: str | Column = "text", limit: int = 512
) -> DataFrame:
    """``df`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` of each whole text.

    Columns of these names are replaced; all others stay, and so does every row.
    """
    source = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    counted = df.withColumns(
        {"n_bytes": F.octet_length(source).cast("long"), "n_tokens": token_counter(df.sparkSession, path)(source)}
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
