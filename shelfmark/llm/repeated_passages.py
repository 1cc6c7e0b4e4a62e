"""Removing long passages that occur earlier in a collection of texts.

Every byte covered by a string of ``length`` bytes that also starts earlier (in a document with
a smaller key, or earlier in the same one) is removed. Strings are judged on the whole input.

This is a radix sort of all suffixes that stops at depth ``length``: suffixes that are still
equal there are the repeated strings. Each pass puts the next digit of every suffix into
buckets, most significant first, and goes on only with groups that have not been told apart.

1. The first digit of a suffix is the piece of ``GRAM`` bytes with the lowest hash among those
   in its first ``length`` bytes. Neighbouring suffixes mostly share this piece, so a whole run
   of them is one record.
2. The second digit is the text that the run covers. Where it is equal, all suffixes of the
   run are equal, and all but the earliest are settled.
3. Suffixes of runs that share the first digit but not the second are sorted one by one on all
   their ``length`` bytes.

Digits are 64-bit hashes; a false match needs a whole first digit in common and equal hashes
besides. Map tasks settle what repeats within their own input, so the bucket of a passage that
stands in most documents gets one record from each task and not one from each document.

Null counts as empty. Texts shorter than ``length`` lose nothing. Rows that repeat a key count
as one document and must agree in their text. Rows with a null key lose nothing and are not
compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.llm.storage import stored
from shelfmark.llm.words import TextChunk, mix, power_tables, text_chunks

GRAM = 32
FLUSH = 32 << 20  # bytes of text whose records a task gathers before it deals them out
_BYTES = np.random.default_rng(5).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = np.uint64((1 << 28) - 1)

# A run of ``count`` suffixes from byte ``start`` of document ``doc``, with two digits.
RUN = np.dtype([("first", "<u8"), ("second", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("count", "<u4")])
_BUCKETS = "bucket int, digits binary"
_FOUND = "doc long, start long, count long, settled boolean"


class _Hashes:
    """Hashes of all strings within a chunk of text."""

    def __init__(self, data: np.ndarray) -> None:
        power, self._inverse = power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * power[: len(data)], out=self._sums[1:])

    def all_of(self, size: int) -> np.ndarray:
        """The hash of the string of ``size`` bytes at each position."""
        n = len(self._sums) - size
        return mix((self._sums[size:] - self._sums[:n]) * self._inverse[:n])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each string from ``start`` to before ``end``."""
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start] + (end - start).astype(np.uint64))


def suffix_runs(chunk: TextChunk, keys: np.ndarray, length: int) -> np.ndarray:
    """Runs of neighbouring suffixes with the same first digit, for documents of ``chunk``."""
    data, offsets = chunk
    if len(data) < length:
        return np.zeros(0, RUN)
    hashes = _Hashes(data)
    grams = hashes.all_of(GRAM)
    # The lowest gram of each window, the leftmost on ties, by doubling the width.
    lowest, width, wanted = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), 1, length - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    sizes = np.diff(offsets)
    counts = np.maximum(sizes - length + 1, 0)
    begins = np.zeros(len(lowest) + 1, bool)
    begins[1:-1] = lowest[1:] != lowest[:-1]
    inside = np.zeros(len(lowest) + 1, np.int8)  # whether a suffix has its bytes in one document
    full = counts > 0
    np.add.at(inside, offsets[:-1][full], 1)
    np.add.at(inside, (offsets[:-1] + counts)[full], -1)
    inside = np.cumsum(inside, dtype=np.int8)[:-1].astype(bool)
    begins[offsets[:-1][full]] = True
    begins[:-1] &= inside
    start = np.flatnonzero(begins[:-1])
    doc = np.searchsorted(offsets, start, "right") - 1
    end = np.minimum(np.append(start[1:], len(lowest)), (offsets[:-1] + counts)[doc])
    anchor = (lowest[start] & _PLACE).astype(np.int64)
    runs = np.empty(len(start), RUN)
    runs["first"] = grams[anchor]
    runs["second"] = hashes.between(start, end + length - 1) + mix((anchor - start).astype(np.uint64))
    runs["doc"], runs["start"], runs["count"] = keys[doc], start - offsets[doc], end - start
    return runs


def single_suffixes(chunk: TextChunk, keys: np.ndarray, spans: list, length: int) -> np.ndarray:
    """The suffixes within ``spans`` of each document, hashed over ``length`` bytes."""
    data, offsets = chunk
    starts, docs = [], []
    for i, found in enumerate(spans):
        most = int(offsets[i + 1] - offsets[i]) - length + 1
        for span in found or ():
            at = np.arange(span["start"], min(span["start"] + span["count"], most))
            starts.append(at + offsets[i])
            docs.append(np.full(len(at), i))
    if not starts:
        return np.zeros(0, RUN)
    start, doc = np.concatenate(starts), np.concatenate(docs)
    runs = np.ones(len(start), RUN)
    runs["first"] = _Hashes(data).between(start, start + length)
    runs["second"] = 0
    runs["doc"], runs["start"] = keys[doc], start - offsets[doc]
    return runs


def _grouped(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``runs`` in order of digits, then place; and for each whether an equal one is earlier."""
    runs = runs[np.lexsort((runs["start"], runs["doc"], runs["second"], runs["first"]))]
    equal = np.zeros(len(runs), bool)
    equal[1:] = (runs["first"][1:] == runs["first"][:-1]) & (runs["second"][1:] == runs["second"][:-1])
    head = np.maximum.accumulate(np.where(equal, 0, np.arange(len(runs))))
    elsewhere = (runs["doc"] != runs["doc"][head]) | (runs["start"] != runs["start"][head])
    return runs, elsewhere


def _deal_out(gathered: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """Packs records by the bucket of their first digit; locally settled ones go to any other."""
    runs, repeated = _grouped(np.concatenate(gathered))
    bucket = (runs["first"] % np.uint64(buckets)).astype(np.int64)
    bucket[repeated] = -1 - bucket[repeated][:1]
    order = np.lexsort((runs["start"], runs["doc"], bucket))
    runs, bucket = runs[order], bucket[order]
    edges = np.flatnonzero(np.diff(bucket, prepend=bucket[:1] - 1, append=bucket[-1:] + 1))
    # Column after column, as like values next to each other are written in less space.
    packed = [b"".join(runs[name][a:b].tobytes() for name in RUN.names) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[edges[:-1]], pa.int32()), pa.array(packed, pa.binary())], names=["bucket", "digits"]
    )


def _unpacked(packed: bytes) -> np.ndarray:
    n, at = len(packed) // RUN.itemsize, 0
    runs = np.empty(n, RUN)
    for name in RUN.names:
        kind = RUN[name]
        runs[name] = np.frombuffer(packed, kind, n, at)
        at += n * kind.itemsize
    return runs


def _sorted_bucket(key: tuple, table: pa.Table) -> pa.Table:
    """Tells the suffixes of one bucket apart: settled runs, and runs that need another pass."""
    runs = np.concatenate([_unpacked(packed.as_buffer()) for packed in table["digits"]])
    if key[0].as_py() < 0:
        settled = np.ones(len(runs), bool)
    else:
        runs, settled = _grouped(runs)
        # Runs that alone have their first digit are unique; of the others, different ones
        # may still share some of their suffixes.
        new = np.diff(runs["first"], prepend=~runs["first"][:1]) != 0
        group = np.cumsum(new) - 1
        differs = np.zeros(len(runs), bool)
        differs[1:] = ~new[1:] & (runs["second"][1:] != runs["second"][:-1])
        mixed = np.bincount(group, weights=differs) > 0
        keep = settled | mixed[group]
        runs, settled = runs[keep], settled[keep]
    columns = [pa.array(runs[name].astype(np.int64)) for name in ("doc", "start", "count")]
    return pa.Table.from_arrays([*columns, pa.array(settled)], names=["doc", "start", "count", "settled"])


def _sort_pass(texts: DataFrame, length: int) -> DataFrame:
    """One pass over ``texts`` (id, text and, after the first pass, the spans left to sort)."""
    buckets = 2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    again = "spans" in texts.columns

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            keys, at = np.asarray(batch["id"]), 0
            for chunk in text_chunks(batch["text"]):
                to = at + len(chunk.offsets) - 1
                if again:
                    found = single_suffixes(chunk, keys[at:to], batch["spans"][at:to].to_pylist(), length)
                else:
                    found = suffix_runs(chunk, keys[at:to], length)
                at = to
                gathered.append(found)
                size += found.nbytes
                if size > FLUSH:
                    yield _deal_out(gathered, buckets)
                    gathered, size = [], 0
        if size:
            yield _deal_out(gathered, buckets)

    return texts.mapInArrow(records, _BUCKETS).groupBy("bucket").applyInArrow(_sorted_bucket, _FOUND)


def repeated_strings(docs: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """Runs (doc, start, count) of positions at which a string begins that also begins earlier."""
    texts = docs.where(F.col(key).isNotNull() & (F.octet_length(text) >= length)).select(
        F.col(key).cast("long").alias("id"), F.col(text).alias("text")
    )
    runs = stored(_sort_pass(texts, length), "suffix-runs")
    left = runs.where("not settled").groupBy("doc").agg(F.collect_list(F.struct("start", "count")).alias("spans"))
    left = texts.join(left.hint("shuffle_hash"), F.col("id") == F.col("doc")).select("id", "text", "spans")
    return runs.where("settled").union(_sort_pass(left, length).where("settled")).drop("settled")


_KEPT = T.StructType(
    [
        T.StructField("text", T.BinaryType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("n_spans", T.LongType()),
        T.StructField("kept_sha256", T.StringType()),
    ]
)


def _remaining(length: int, with_text: bool):
    @F.arrow_udf(_KEPT)
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows, at = [], 0
        for data, offsets in text_chunks(texts):
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                whole, found = data[a:b], spans[at].as_py()
                at += 1
                removed = n_spans = 0
                if found:
                    edge = np.zeros(len(whole) + 1, np.int64)
                    start = np.array([s["start"] for s in found])
                    end = start + np.array([s["count"] for s in found]) + length - 1
                    np.add.at(edge, np.minimum(start, len(whole)), 1)
                    np.add.at(edge, np.minimum(end, len(whole)), -1)
                    gone = np.cumsum(edge[:-1]) > 0
                    removed, n_spans = int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
                    whole = whole[~gone]
                rest = whole.tobytes()
                rows.append((rest if with_text else None, removed, n_spans, hashlib.sha256(rest).hexdigest()))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.string())
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[f.name for f in _KEPT]
        )

    return cut


def without_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100, with_text: bool = True
) -> DataFrame:
    """For each row of ``docs``: ``key``, the remaining bytes and what was removed.

    ``text`` holds the remaining bytes, which need not be valid UTF-8 at the cuts, or null
    without ``with_text``. ``n_bytes``, ``n_removed`` and ``n_spans`` count the bytes before,
    those removed and the runs they form; ``kept_sha256`` is the digest of what remains.
    """
    found = repeated_strings(docs, key, text, length).groupBy("doc").agg(
        F.collect_list(F.struct("start", "count")).alias("spans")
    )
    content = F.coalesce(F.col(text), F.lit(""))
    joined = docs.select(F.col(key).alias("id"), content.alias("text")).join(
        found.hint("shuffle_hash"), F.col("id") == F.col("doc"), "left"
    )
    return joined.select(
        F.col("id").alias(key), F.octet_length("text").cast("long").alias("n_bytes"),
        _remaining(length, with_text)("text", "spans").alias("kept"),
    ).select(key, "n_bytes", "kept.*")
