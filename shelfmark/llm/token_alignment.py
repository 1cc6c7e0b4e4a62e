"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers split the same bytes: a space and the text. Where a token of each ends at the same
byte, the text can be cut, and the tokens between two such cuts form a group. Every pair of an A
and a B token in one group is a link. A pair of ids is weighed by the number of documents in the
collection that link it, so that each link tells how usual it is.

No token goes on beyond a single space in front of a word, so these spaces split a text into windows
of a word or two, which come back all the time. A window is encoded and aligned once, and found by
its text afterwards.

The weights are gathered in three steps. Every task writes the distinct links of its documents;
these are counted for the whole collection; then the counts go to all tasks in slices of bounded
size, as there can be more pairs than a machine holds.

Null and empty texts have no tokens, and neither have texts that a tokenizer alters. Rows with
equal or null keys are documents of their own. Texts are read whole: long ones are encoded in
pieces, cut between words, where no token of either vocabulary can lie.
"""

from __future__ import annotations

import gc
import hashlib
import itertools
import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.storage import stored

PIECE = 1 << 18  # characters aligned at once
KNOWN_WINDOWS = 500_000  # windows remembered by a task before it starts anew
WINDOW_LINKS = 16  # links remembered for each of these windows, on average
SLICE_PAIRS = 4_000_000  # counted pairs sent to the tasks at once: 64 MB
FEW_BYTES = 1 << 20  # text per batch of results
FEW_LINKS = 64  # links of a group listed one by one; beyond, equal ones are counted
# The pattern by which byte-level vocabularies split a text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_BLANK = re.compile(r"\s{5000}")
BETWEEN_WORDS = re.compile(r" (?<=\S )(?=\w)")


def _printable_bytes() -> dict[str, int]:
    """The character that a byte-level vocabulary writes for each byte."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """The bytes and sizes of all tokens by id."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)


class ByteTokenizer:
    """A byte-level tokenizer from the content of its JSON file.

    Its merges must be in the order of their ids, as then a merge's rank is the id of its result.
    Special tokens are plain text. Two libraries give the same ids here: one is five times as fast, but
    fails on very long runs of white space, which the other encodes.
    """

    def __init__(self, content: bytes):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        model = json.loads(content)["model"]
        ids, merges = model["vocab"], model["merges"]
        results = [ids["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in merges]
        if results != sorted(results):
            raise ValueError("the merges are not in the order of their ids")
        values, merged = _printable_bytes(), set(results)
        ranks = {bytes(map(values.get, token)): i for token, i in ids.items() if i in merged or len(token) == 1}
        tokens = [b""] * (max(ids.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.encoding = Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.encode_special_tokens = True
        self.vocabulary = Vocabulary(tokens)
        self.cuttable = True

    def encode(self, text: str) -> list[int]:
        if LONG_BLANK.search(text):
            return self.tokenizer.encode(" " + text, add_special_tokens=False).ids
        return self.encoding.encode_ordinary(" " + text)


class PieceTokenizer:
    """A tokenizer of marked word pieces from the content of its model file."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=content)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.vocab_size())]
        self.vocabulary = Vocabulary([
            bytes([int(p[3:5], 16)]) if self.processor.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ])
        self.cuttable = not any("▁" in p.lstrip("▁") for p in pieces)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


class Aligned(NamedTuple):
    """The tokens, groups and distinct links of a text; ``times`` counts the links of each pair."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    n_links: int = 0
    groups_sha256: str = ""
    pairs: bytes = b""
    times: bytes = b""


class Aligner:
    """Aligns texts under two tokenizers and remembers the windows it has seen."""

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer):
        self.a, self.b = a, b
        self.base = len(b.vocabulary.tokens)
        self.n_ids = max(self.base, len(a.vocabulary.tokens))
        # Every id behind a comma, then behind each of the other marks.
        self.names = np.array([b"%c%d" % (mark, i) for mark in b",|;\n" for i in range(self.n_ids)])
        self.forget()

    def forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(itertools.count().__next__)  # numbers new windows in turn
        self.texts: list[bytes] = []
        # The numbers of A tokens, B tokens and groups of each window: 0 if a tokenizer alters it.
        self.sizes = array("q")
        # The links of window i are those from ``ends[i]`` to ``ends[i + 1]``.
        self.ends, self.pairs, self.times = array("q", [0]), array("q"), array("q")

    def _learn(self) -> None:
        """Encodes and aligns all windows that have a number but no results yet."""
        windows = list(itertools.islice(reversed(self.numbers), len(self.numbers) - len(self.texts)))[::-1]
        a_lists, b_lists = [self.a.encode(w) for w in windows], self.b.encode(windows)
        a_token, b_token = self.a.vocabulary.tokens.__getitem__, self.b.vocabulary.tokens.__getitem__
        n_bytes = []
        for i, window in enumerate(windows):
            whole = b" " + window.encode()
            if b"".join(map(a_token, a_lists[i])) != whole or b"".join(map(b_token, b_lists[i])) != whole:
                a_lists[i], b_lists[i], whole = [], [], b""
            n_bytes.append(len(whole))
        a_sizes, b_sizes = list(map(len, a_lists)), list(map(len, b_lists))
        a_ids = np.fromiter(itertools.chain.from_iterable(a_lists), np.int64, sum(a_sizes))
        b_ids = np.fromiter(itertools.chain.from_iterable(b_lists), np.int64, sum(b_sizes))

        # The tokens of all windows in a row; where one of each ends, a group ends.
        a_ends, b_ends = np.cumsum(self.a.vocabulary.lengths[a_ids]), np.cumsum(self.b.vocabulary.lengths[b_ids])
        ending = np.zeros(sum(n_bytes) + 1, np.int8)
        ending[a_ends] = 1
        ending[b_ends] += 1
        a_last, b_last = np.flatnonzero(ending[a_ends] == 2), np.flatnonzero(ending[b_ends] == 2)
        a_count, b_count = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
        a_first, b_first = a_last + 1 - a_count, b_last + 1 - b_count
        groups_before = np.searchsorted(a_ends[a_last], np.cumsum([0, *n_bytes]), side="right")
        n_groups = np.diff(groups_before)

        shown = np.empty(len(a_ids) + len(b_ids), np.int64)
        shown[np.arange(len(a_ids)) + np.repeat(b_first, a_count)] = a_ids
        shown[np.arange(len(b_ids)) + np.repeat(a_last + 1, b_count)] = b_ids
        shown[a_last + 1 + b_first] += self.n_ids
        shown[a_first + b_first] += 2 * self.n_ids
        shown[(a_first + b_first)[groups_before[:-1][n_groups > 0]]] += self.n_ids
        texts = iter(self.names[shown].tobytes().translate(None, b"\0").split(b"\n")[1:])
        self.texts += [next(texts) if n else b"" for n in a_sizes]
        self.sizes.frombytes(np.column_stack([a_sizes, b_sizes, n_groups]).astype(np.int64).tobytes())

        owner = np.repeat(np.arange(len(windows)), n_groups)
        many = a_count * b_count > FEW_LINKS
        partners = np.repeat(np.where(many, 0, b_count), a_count)  # links of each A token
        partner = np.repeat(np.repeat(b_first, a_count) - np.cumsum(partners) + partners, partners)
        partner += np.arange(len(partner))
        pairs = np.repeat(a_ids, partners) * self.base + b_ids[partner]
        times, owners = np.ones(len(pairs), np.int64), np.repeat(owner, np.where(many, 0, a_count * b_count))
        if many.any():
            found = [(pairs, times, owners)]
            for g in np.flatnonzero(many).tolist():
                a, a_times = np.unique(a_ids[a_first[g] : a_last[g] + 1], return_counts=True)
                b, b_times = np.unique(b_ids[b_first[g] : b_last[g] + 1], return_counts=True)
                links = np.add.outer(a * self.base, b).ravel()
                found.append((links, np.outer(a_times, b_times).ravel(), np.full(len(links), owner[g])))
            pairs, times, owners = map(np.concatenate, zip(*found, strict=True))
            order = np.argsort(owners, kind="stable")
            pairs, times = pairs[order], times[order]
        self.ends.frombytes((self.ends[-1] + np.cumsum(np.bincount(owners, minlength=len(windows)))).tobytes())
        self.pairs.frombytes(pairs.tobytes())
        self.times.frombytes(times.tobytes())

    def _links(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of all windows in ``numbers`` and how often each is linked, unsorted."""
        ends = np.frombuffer(self.ends, np.int64)
        first, count = ends[numbers], ends[numbers + 1] - ends[numbers]
        before = np.cumsum(count) - count
        at = np.arange(count.sum()) + np.repeat(first - before, count)
        return np.frombuffer(self.pairs, np.int64)[at], np.frombuffer(self.times, np.int64)[at]

    def align(self, text: str | None) -> Aligned:
        return next(self.align_all([text]))

    def align_all(self, texts: Iterable[str | None]) -> Iterator[Aligned]:
        """Aligns one text after the other; the new windows of several are learned at once."""
        parts, digest = [], hashlib.sha256()
        for pieces in self._pieces(texts):
            if len(self.numbers) > KNOWN_WINDOWS or len(self.pairs) > KNOWN_WINDOWS * WINDOW_LINKS:
                self.forget()
            found = [list(map(self.numbers.__getitem__, self._windows(piece))) for piece, _ in pieces]
            if len(self.numbers) > len(self.texts):
                self._learn()
            for windows, (_, last) in zip(found, pieces, strict=True):
                numbers = np.array(windows)
                sizes = np.frombuffer(self.sizes, np.int64).reshape(-1, 3)[numbers]
                digest.update((b";" if parts else b"") + b";".join([self.texts[w] for w in windows]))
                parts.append((sizes.all(), sizes.sum(axis=0), *_summed(*self._links(numbers))))
                if last:
                    yield _joined(parts, digest.hexdigest())
                    parts, digest = [], hashlib.sha256()

    def _windows(self, piece: str) -> list[str]:
        return BETWEEN_WORDS.split(piece) if self.a.cuttable and self.b.cuttable else [piece]

    def _pieces(self, texts: Iterable[str | None]) -> Iterator[list[tuple[str, bool]]]:
        """Lists of about ``PIECE`` characters: pieces of ``texts``, and whether each ends its text.

        Texts are cut at single spaces between words; each piece stands for a space and itself.
        """
        pieces, size = [], 0
        for text in texts:
            text, at = text or "", 0
            while at is not None:
                cuttable = self.a.cuttable and self.b.cuttable and len(text) - at > PIECE
                space = BETWEEN_WORDS.search(text, at + PIECE) if cuttable else None
                pieces.append((text[at : space.start()] if space else text[at:], space is None))
                size += len(pieces[-1][0])
                at = space.end() if space else None
                if size > PIECE:
                    yield pieces
                    pieces, size = [], 0
        if pieces:
            yield pieces


def _joined(parts: list[tuple], digest: str) -> Aligned:
    """The results of a text from those of its pieces."""
    intact, sizes, pairs, times = zip(*parts, strict=True)
    if not all(intact):
        return Aligned()
    pairs, times = (pairs[0], times[0]) if len(parts) == 1 else _summed(np.concatenate(pairs), np.concatenate(times))
    return Aligned(*sum(sizes).tolist(), int(times.sum()), digest, pairs.astype("<u4").tobytes(), times.astype("<u4").tobytes())


def _summed(keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys`` in ascending order, each with the sum of its ``numbers``."""
    if not len(keys):
        return keys, numbers
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(numbers[order], first)


ALIGNED = (
    "n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, groups_sha256 STRING, pairs BINARY, times BINARY"
)


def _aligned_texts(docs: DataFrame, key: str, text: str, a_file: bytes, b_file: bytes) -> DataFrame:
    context = docs.sparkSession.sparkContext
    files = context.broadcast((a_file, b_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Nothing here refers to itself, and looking for such garbage takes a sixth of the time.
        gc.disable()
        try:
            yield from aligned(batches)
        finally:
            gc.enable()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            aligner = aligner or Aligner(ByteTokenizer(files.value[0]), PieceTokenizer(files.value[1]))
            start, rows, size = 0, [], 0
            for i, row in enumerate(aligner.align_all(value.as_py() for value in batch.column(1))):
                rows.append(row)
                size += len(rows[-1].pairs)
                if size > FEW_BYTES or i == batch.num_rows - 1:
                    columns = [pa.array(c) for c in zip(*rows, strict=True)]
                    columns = [batch.column(0).slice(start, len(rows)), *columns]
                    yield pa.RecordBatch.from_arrays(columns, names=["key", *Aligned._fields])
                    start, rows, size = i + 1, [], 0

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, f"key {kind}, {ALIGNED}")


def _document_counts(aligned: DataFrame, base: int) -> DataFrame:
    """``pair, documents, best``: how many documents link a pair, and whether no B token does better."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting, size = (np.zeros(0, np.int64), np.zeros(0, np.int64)), [], 0
        for batch in batches:
            waiting += [np.frombuffer(p.as_buffer(), "<u4") for p in batch.column(0)]
            size += sum(map(len, waiting[-batch.num_rows :]))
            if size > 1 << 21:
                found, waiting, size = _merged(found, waiting), [], 0
        pairs, documents = _merged(found, waiting)
        for at in range(0, len(pairs), 1 << 16):
            part = slice(at, at + (1 << 16))
            yield pa.RecordBatch.from_arrays([pa.array(pairs[part]), pa.array(documents[part])], names=["pair", "documents"])

    partial = aligned.where("n_links > 0").select("pairs").mapInArrow(count, "pair BIGINT, documents BIGINT")
    counts = partial.groupBy("pair").agg(F.sum("documents").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.floor(F.col("pair") / base)))
    return counts.select("pair", "documents", (F.col("documents") == most).alias("best"))


def _merged(found: tuple[np.ndarray, np.ndarray], waiting: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if not waiting:
        return found
    pairs, counts = np.unique(np.concatenate(waiting), return_counts=True)
    return _summed(np.concatenate([found[0], pairs.astype(np.int64)]), np.concatenate([found[1], counts]))


def _with_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with the counts of one slice of pairs added to ``n_best`` and ``count_sum``."""
    slice_ = counts.toArrow()
    pairs = slice_["pair"].to_numpy()
    order = np.argsort(pairs)
    table = aligned.sparkSession.sparkContext.broadcast(
        (pairs[order].astype("<u4"), slice_["documents"].to_numpy()[order], slice_["best"].to_numpy()[order])
    )
    names = aligned.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, best = table.value
        for batch in batches:
            sums = []
            for pair, times in zip(batch["pairs"], batch["times"], strict=True):
                pair, times = np.frombuffer(pair.as_buffer(), "<u4"), np.frombuffer(times.as_buffer(), "<u4").astype(np.int64)
                if not len(known) or not len(pair):
                    sums.append((0, 0))
                    continue
                at = np.minimum(np.searchsorted(known, pair), len(known) - 1)
                times = times * (known[at] == pair)
                sums.append((int(times @ best[at]), int(times @ documents[at])))
            added = dict(zip(("n_best", "count_sum"), np.array(sums).reshape(-1, 2).T, strict=True))
            columns = [pa.array(batch[c].to_numpy() + added[c]) if c in added else batch[c] for c in names]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return aligned.mapInArrow(run, aligned.schema)


def with_token_links(
    docs: DataFrame, a_path: str, b_path: str, key: str = "doc_id", text: str = "text", slice_pairs: int = SLICE_PAIRS
) -> DataFrame:
    """How the tokens of two tokenizers match in every text of ``docs``.

    ``a_path`` is a byte-level vocabulary (.json) and ``b_path`` a model of word pieces (.model), both
    read on the driver. The result has ``key`` and the numbers of tokens (``n_a``, ``n_b``), groups and
    links, ``n_best`` (links to the most usual partner of their A token), ``count_sum`` (documents
    that link a pair, summed over all links) and ``groups_sha256``.
    """
    files = []
    for path in (a_path, b_path):
        with open(path, "rb") as file:
            files.append(file.read())
    base = len(PieceTokenizer(files[1]).vocabulary.tokens)
    if len(ByteTokenizer(files[0]).vocabulary.tokens) * base > 1 << 32:
        raise ValueError("the vocabularies have too many pairs of tokens for 32 bits")
    aligned = stored(_aligned_texts(docs, key, text, *files), "aligned-texts")
    counts = stored(_document_counts(aligned, base), "linked-tokens")
    slices = max(1, -(-counts.count() // slice_pairs))
    result = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for n in range(slices):
        if n:
            result = stored(result, "counted-links")
        result = _with_counts(result, counts.where(F.pmod("pair", F.lit(slices)) == n))
    return result.select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )

