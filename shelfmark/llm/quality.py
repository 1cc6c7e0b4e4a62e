"""A text quality classifier: learned subword vectors, averaged, under a softmax.

Words, pairs of words and runs of three and four bytes are hashed into a fixed number of
buckets. Each bucket has a learned vector; a document is the mean of the vectors of all its
features, and a linear layer with softmax gives the chance of label 1. A word equal to the
one before it counts as a ditto mark, so that repetition is learned once for all words.

Training is stochastic gradient descent in numpy on a bounded sample of labelled rows
(``max_rows``). Scoring covers every row and whole texts. As mean and linear layer commute,
each bucket is reduced to one number before the model goes to the workers.

Null and empty texts get the score of the bias alone. Rows with a null label are not learned
from; without any labelled row every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.llm.words import BYTE_VALUES, TextChunk, mix, split_words, text_chunks

BUCKETS = 1 << 16
PIECE_BYTES = 1 << 17  # text whose features are held at once
DITTO = np.uint64(0x5BD1E995)


class Piece(NamedTuple):
    """Whole documents from number ``doc`` on, or a part of that one document.

    A part begins with the two words before it, or at least three bytes; these ``seen_words`` and
    ``seen_bytes`` don't count again.
    """

    doc: int
    chunk: TextChunk
    seen_words: int = 0
    seen_bytes: int = 0


def pieces(column: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[Piece]:
    """The texts of ``column`` in pieces of about ``max_bytes``, cut in front of words.

    Only a text whose words are longer than a piece is cut within them; their parts are words of their own.
    """
    doc = 0
    for chunk in text_chunks(column, max_bytes):
        data = chunk.data
        if len(data) <= max_bytes:
            yield Piece(doc, chunk)
        else:
            at = start = seen = 0
            while at < len(data):
                end = min(at + max_bytes, len(data))
                inside = BYTE_VALUES[data[start : end + 1]] != 0
                starts = start + np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
                if end < len(data) and len(starts) and starts[-1] > at:
                    end = int(starts[-1])
                yield Piece(doc, TextChunk(data[start:end], np.array([0, end - start])), seen, at - start)
                before = starts[starts < end][-2:]
                if end in starts and len(before) == 2:
                    start, seen = int(before[0]), 2
                else:
                    start, seen = end - 3, 0
                at = end
        doc += len(chunk.offsets) - 1


def _features(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of a piece and, for each, the position of its document."""
    data, offsets = piece.chunk
    n_docs = len(offsets) - 1
    words = split_words(piece.chunk)
    doc = np.repeat(np.arange(n_docs), np.diff(words.first))
    values = words.values.copy()
    if len(values) > 1:
        same = (words.values[1:] == words.values[:-1]) & (doc[1:] == doc[:-1])
        values[1:][same] = DITTO
    found, owner = [values[piece.seen_words :]], [doc[piece.seen_words :]]
    together = doc[1:] == doc[:-1]
    together[: max(piece.seen_words - 1, 0)] = False
    found.append((mix(values[:-1]) + values[1:])[together])
    owner.append(doc[1:][together])
    byte_doc = np.repeat(np.arange(n_docs), np.diff(offsets))
    wide = data.astype(np.uint64)
    for size in (3, 4):
        n = len(data) - size + 1
        if n <= 0:
            continue
        gram = np.full(n, size, np.uint64)
        for j in range(size):
            gram = (gram << np.uint64(8)) | wide[j : j + n]
        inside = byte_doc[:n] == byte_doc[size - 1 :]
        inside[: max(piece.seen_bytes - size + 1, 0)] = False
        found.append(gram[inside])
        owner.append(byte_doc[:n][inside])
    buckets = mix(np.concatenate(found)) >> np.uint64(48)
    return buckets.astype(np.int64), np.concatenate(owner)


@F.arrow_udf(T.BinaryType())
def _feature_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Distinct buckets of each text with their shares, packed as 16-bit buckets and float32."""

    def packed(buckets: np.ndarray, counts: np.ndarray) -> bytes:
        share = counts / max(counts.sum(), 1)
        return buckets.astype("<u2").tobytes() + share.astype("<f4").tobytes()

    for batch in batches:
        rows = [b""] * len(batch)
        long_doc, total = -1, np.zeros(0)
        for piece in pieces(batch):
            buckets, owner = _features(piece)
            n = len(piece.chunk.offsets) - 1
            if n == 1:  # perhaps a part of a long text
                if piece.doc != long_doc:
                    long_doc, total = piece.doc, np.zeros(BUCKETS, np.int64)
                total += np.bincount(buckets, minlength=BUCKETS)
                used = np.flatnonzero(total)
                rows[piece.doc] = packed(used, total[used])
                continue
            keys, counts = np.unique(owner * BUCKETS + buckets, return_counts=True)
            edges = np.searchsorted(keys, np.arange(n + 1) * BUCKETS)
            for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                rows[piece.doc + i] = packed(keys[a:b] % BUCKETS, counts[a:b])
        yield pa.array(rows, pa.binary())


@dataclass(frozen=True)
class QualityModel:
    """One weight per bucket, and the bias, for the log odds of label 1."""

    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        """The chance of label 1 for each text of an Arrow column."""
        total, features = np.zeros(len(column)), np.zeros(len(column))
        for piece in pieces(column):
            buckets, owner = _features(piece)
            n = len(piece.chunk.offsets) - 1
            total[piece.doc : piece.doc + n] += np.bincount(owner, weights=self.weights[buckets], minlength=n)
            features[piece.doc : piece.doc + n] += np.bincount(owner, minlength=n)
        odds = total / np.maximum(features, 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(
    rows: list[tuple[bytes, int]], dim: int = 8, epochs: int = 6, rate: float = 8.0, seed: int = 7
) -> QualityModel:
    """Gradient descent over packed feature shares and labels 0 or 1."""
    if not rows:
        return QualityModel(np.zeros(BUCKETS), 0.0)
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, dim)).astype(np.float32)
    output = random.normal(0, 0.1, (dim, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    unpacked = []
    for packed, label in rows:
        n = len(packed) // 6
        unpacked.append((np.frombuffer(packed, "<u2", n), np.frombuffer(packed, "<f4", n, 2 * n), label))
    steps, done = epochs * len(unpacked), 0
    for _ in range(epochs):
        for i in random.permutation(len(unpacked)):
            ids, share, label = unpacked[i]
            mean = share @ vectors[ids]
            odds = mean @ output + bias
            chance = np.exp(odds - odds.max())
            error = chance / chance.sum()
            error[label] -= 1
            step = rate * (1 - done / steps)
            back = output @ error
            output -= 0.02 * step * np.outer(mean, error)
            bias -= 0.002 * step * error
            vectors[ids] -= step * np.outer(share, back)
            done += 1
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def train_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
    text: str = "text", max_rows: int = 4000, max_bytes: int = 200 << 20,
) -> QualityModel:
    """Fits a model to the texts of ``docs`` whose ``key`` has a 0 or 1 in ``labels``.

    At most ``max_rows`` labelled rows are used, picked by a hash of their key, and at most ``max_bytes``
    of their feature shares, which alone come to the driver.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
        .groupBy(F.col(key).alias("__key")).agg(F.max(label).cast("int").alias("__label"))
        .orderBy(F.xxhash64("__key"), "__key").limit(max_rows)
    )
    rows = (
        docs.select(F.col(key).alias("__key"), F.col(text).alias("__text"))
        .join(F.broadcast(chosen), "__key")
        .select("__key", _feature_counts("__text").alias("features"), "__label")
        .orderBy(F.xxhash64("__key"), "__key", "features")
    )
    found, size = [], 0
    # One partition at a time, so that the driver never holds the rows twice.
    for _, features, label_ in rows.toLocalIterator():
        size += len(features)
        if size > max_bytes:
            break
        found.append((features, label_))
    return fit(found)


def quality_score(model: QualityModel, text: str | Column = "text") -> Column:
    """The chance of label 1 for a text column."""

    @F.arrow_udf(T.DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(model.scores(batch), pa.float64())

    return score(text)
