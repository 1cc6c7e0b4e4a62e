"""The language of texts, by the character model that expects them best.

For each language, counts of four characters in a row give an interpolated Kneser-Ney model: what is
seen is discounted, and the rest goes to models of shorter runs, which count in how many
surroundings a run occurs instead of how often. A text has the language whose model needs the
fewest bits per character.

Spark adds up the counts, and one row per run and language comes to the driver. All runs are kept,
however many texts there are. Their number is bounded by the alphabets: scripts with thousands of letters,
as Chinese and Korean, are modelled by two characters in a row. The models lie in sorted arrays of
hashes, with one column of log-probabilities per language.

Every 16th text is not counted but used for calibration, in languages of any size. It sets how
differences in bits become a ``score``, and how many bits per character a text of the language may
need: beyond that limit, ``accepted`` is false, as for noise or a language that was never learned.

Only letters and their marks count, in either case; everything between words is one blank. Texts
without letters, null texts included, are ``und`` with score 0. Texts are read whole, in pieces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.words import mix

ORDER = 4
SYMBOL = np.uint64(16)  # bits of a symbol in a packed run
PIECE = 1 << 19  # characters handled at once
UNKNOWN = "und"
SHARPNESS = 2.0 ** np.arange(-2, 8)  # what calibration chooses from
USUAL_TEXTS = 16  # texts that the spread of all languages counts for in each
PREDICTION = "lang STRING, score DOUBLE, bits DOUBLE, accepted BOOLEAN"


@lru_cache(1)
def _symbols() -> tuple[np.ndarray, np.ndarray]:
    """The symbol of every code point, 0 for all but letters and marks, and which are letters."""
    symbols, letters = np.zeros(0x110000, np.uint64), np.zeros(0x110000, bool)
    for code in range(0x110000):
        kind = category(chr(code))[0]
        if kind in "LM":
            low = ord(chr(code).lower()[0])
            symbols[code] = (low ^ (low >> 16) * 0x9E37) & 0xFFFF or 1
            letters[code] = kind == "L"
    return symbols, letters


def _of_large_alphabet(symbols: np.ndarray) -> np.ndarray:
    """Which symbols are Chinese characters, Yi or Korean syllables."""
    return (symbols >= 0x3400) & (symbols < 0xA4D0) | (symbols >= 0xAC00) & (symbols < 0xD7B0)


@dataclass
class Runs:
    """Packed runs of four symbols, the last one in the lowest bits, one after another for each text.

    Runs with a symbol of a large alphabet end before it or have two symbols; the others are 0.

    Those of text i are ``values[first[i]:first[i + 1]]``; ``letters`` counts its letters.
    """

    values: np.ndarray
    first: np.ndarray
    letters: np.ndarray


def runs_of(texts: list[str], before: int = 0) -> Runs:
    """The runs that end in each symbol of ``texts``. The first text goes on after the run ``before``."""
    symbol_of, letter = _symbols()
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    edges = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    symbols = symbol_of[codes]
    previous = np.concatenate([[np.uint64(before & 0xFFFF)], symbols[:-1]])[: len(symbols)]
    later = edges[1:-1][edges[1:-1] < len(symbols)]
    previous[later] = 0
    kept = (symbols != 0) | (previous != 0)
    symbols = symbols[kept]
    first = np.concatenate([[0], np.cumsum(kept)])[edges]
    values = symbols.copy()
    large = _of_large_alphabet(symbols)
    for back in range(1, ORDER):
        earlier = np.array([before >> 16 * (back - 1 - i) & 0xFFFF for i in range(back)], np.uint64)
        shifted = np.concatenate([earlier, symbols])[: len(symbols)]
        for i in range(back):
            at = first[1:-1] + i
            shifted[at[at < len(symbols)]] = 0
        large |= _of_large_alphabet(shifted)
        if back > 1:
            shifted[large] = 0
        values |= shifted << (SYMBOL * np.uint64(back))
    letters = np.concatenate([[0], np.cumsum(letter[codes])])
    return Runs(values, first, np.diff(letters[edges]))


def text_runs(texts: list[str | None]) -> Iterator[tuple[int, Runs]]:
    """All runs of ``texts``, with the position of the first text in each part; long texts take several."""
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end] or "") <= PIECE):
            size += len(texts[end] or "")
            end += 1
        if size <= PIECE:
            yield start, runs_of([t or "" for t in texts[start:end]])
        else:
            before = 0
            for at in range(0, size, PIECE):
                runs = runs_of([texts[start][at : at + PIECE]], before)
                before = int(runs.values[-1]) if len(runs.values) else before
                yield start, runs
        start = end


def _count_runs(rows: DataFrame) -> DataFrame:
    """``lang, run, n`` of ``rows`` with ``lang`` and ``text``, added up within each task only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: dict[str, tuple] = {}
        waiting: dict[str, list] = defaultdict(list)
        size = 0

        def add_up() -> None:
            for lang, found in waiting.items():
                keys, counts = np.unique(np.concatenate(found), return_counts=True)
                if lang in done:
                    keys = np.concatenate([done[lang][0], keys])
                    keys, at = np.unique(keys, return_inverse=True)
                    counts = np.bincount(at, np.concatenate([done[lang][1], counts])).astype(np.int64)
                done[lang] = keys, counts
            waiting.clear()

        for batch in batches:
            texts = defaultdict(list)
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                texts[lang].append(text)
            for lang, found in texts.items():
                for _, runs in text_runs(found):
                    waiting[lang].append(runs.values)
                    size += len(runs.values)
                    if size > 1 << 22:
                        add_up()
                        size = 0
        add_up()
        for lang, (keys, counts) in done.items():
            for at in range(0, len(keys), 1 << 16):
                part = slice(at, at + (1 << 16))
                columns = [pa.array([lang] * len(keys[part])), pa.array(keys[part].view(np.int64)), pa.array(counts[part])]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "run", "n"])

    return rows.select("lang", "text").mapInArrow(run, "lang STRING, run BIGINT, n BIGINT")


class KneserNey:
    """The model of one language from distinct runs and their counts."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray, n_symbols: int):
        self.n_symbols = n_symbols
        self.orders = {}
        for order in range(ORDER, 0, -1):
            at = np.argsort(runs)
            runs, counts = runs[at], counts[at]
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once else 0.5
            discount = min(max(discount, 0.1), 0.9)
            contexts, place, kinds = np.unique(runs >> SYMBOL, return_inverse=True, return_counts=True)
            total = np.bincount(place, counts)
            self.orders[order] = runs, (counts - discount) / total[place], contexts, discount * kinds / total
            runs, counts = np.unique(runs & _low_bits(order - 1), return_counts=True)

    def rest(self, contexts: np.ndarray, order: int) -> np.ndarray:
        """The share that the model of ``order`` leaves to shorter runs after each context."""
        _, _, known, share = self.orders[order]
        at, found = _find(known, contexts)
        return np.where(found, share[at], 1.0)

    def chance(self, runs: np.ndarray, order: int) -> np.ndarray:
        """The probability of the last symbol of each run after the others."""
        if not order:
            return np.full(len(runs), 1 / self.n_symbols)
        known, own, _, _ = self.orders[order]
        at, found = _find(known, runs)
        shorter = self.chance(runs & _low_bits(order - 1), order - 1)
        return np.where(found, own[at], 0.0) + self.rest(runs >> SYMBOL, order) * shorter


def _low_bits(order: int) -> np.uint64:
    return np.uint64((1 << 16 * order) - 1)


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each wanted value its place in the sorted ``known``, and whether it is there."""
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


def _hashed(runs: np.ndarray) -> np.ndarray:
    return (mix(runs + np.uint64(1)) >> np.uint64(32)).astype(np.uint32)


def _table(runs: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes, at = np.unique(_hashed(runs), return_index=True)
    return hashes, values[at]


@dataclass(frozen=True)
class LanguageModel:
    """Sorted hashes of runs and of contexts by order, each with log-probabilities per language."""

    languages: list[str]
    runs: dict[int, tuple[np.ndarray, np.ndarray]]
    contexts: dict[int, tuple[np.ndarray, np.ndarray]]
    unseen: np.ndarray
    sharpness: float = 10.0
    limits: np.ndarray | None = None

    def log_chances(self, runs: np.ndarray, order: int = ORDER) -> np.ndarray:
        """The log-probability of each run's last symbol, one column per language."""
        if not order:
            return np.broadcast_to(self.unseen, (len(runs), len(self.languages)))
        hashes, values = self.runs[order]
        at, found = _find(hashes, _hashed(runs))
        result = values[at]
        missing = np.flatnonzero(~found)
        if len(missing):
            left = runs[missing]
            hashes, values = self.contexts[order]
            at, found = _find(hashes, _hashed(left >> SYMBOL))
            result[missing] = self.log_chances(left & _low_bits(order - 1), order - 1) + values[at] * found[:, None]
        return result

    def bits(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per symbol of each text under each language, and the number of its letters."""
        total = np.zeros((len(texts), len(self.languages)))
        n, letters = np.zeros(len(texts)), np.zeros(len(texts))
        for start, runs in text_runs(texts):
            counts = np.diff(runs.first)
            filled = np.flatnonzero(counts)
            if len(filled):
                sums = np.add.reduceat(self.log_chances(runs.values), runs.first[:-1][filled], axis=0, dtype=float)
                total[start + filled] -= sums / np.log(2)
            n[start : start + len(counts)] += counts
            letters[start : start + len(counts)] += runs.letters
        return total / np.maximum(n, 1)[:, None], letters

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, float | None, bool]]:
        if not self.languages:
            return [(UNKNOWN, 0.0, None, False)] * len(texts)
        bits, letters = self.bits(texts)
        best = bits.argmin(axis=1)
        least = bits.min(axis=1)
        score = 1 / np.exp(-self.sharpness * (bits - least[:, None])).sum(axis=1)
        accepted = least <= (np.inf if self.limits is None else self.limits[best])
        return [
            (self.languages[b], float(s), float(x), bool(a)) if n else (UNKNOWN, 0.0, None, False)
            for b, s, x, a, n in zip(best, score, least, accepted, letters, strict=True)
        ]

    def measured(self, langs: list[str], texts: list[str]) -> dict[str, np.ndarray]:
        """For each learned language of ``texts``: their number, bits, squared bits and losses by ``SHARPNESS``, added up."""
        bits, letters = self.bits(texts)
        places = {name: i for i, name in enumerate(self.languages)}
        own = np.array([places.get(name, -1) for name in langs], int)
        sums = {}
        for i in np.unique(own[(own >= 0) & (letters > 0)]):
            mine = bits[(own == i) & (letters > 0)]
            beyond = mine - mine[:, [i]]
            losses = [np.logaddexp.reduce(-sharpness * beyond, axis=1).sum() for sharpness in SHARPNESS]
            sums[self.languages[i]] = np.array([len(mine), mine[:, i].sum(), (mine[:, i] ** 2).sum(), *losses])
        return sums

    def calibrated(self, sums: dict[str, np.ndarray]) -> LanguageModel:
        """This model with a fitted ``sharpness`` and ``limits`` from what ``measured`` found in all texts.

        The sharpness makes the true languages likeliest; the limit is five standard deviations above the mean
        bits of a language. The fewer texts a language has, the more its deviation follows that of all.
        """
        if not sums:
            return self
        n, total, squares = np.array([sums[name][:3] for name in sums]).T
        apart = np.maximum(squares - total**2 / n, 0)
        variance = (apart + USUAL_TEXTS * apart.sum() / n.sum()) / (n + USUAL_TEXTS) * (1 + 1 / n)
        limits = np.full(len(self.languages), np.inf)
        limits[[self.languages.index(name) for name in sums]] = total / n + 5 * np.maximum(np.sqrt(variance), 0.05)
        sharpness = float(SHARPNESS[np.sum([x[3:] for x in sums.values()], axis=0).argmin()])
        return LanguageModel(self.languages, self.runs, self.contexts, self.unseen, sharpness, limits)


def build_model(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
    """The model of all languages from the distinct runs of each and their counts."""
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros(0))
    n_symbols = len(np.unique(np.concatenate([runs & _low_bits(1) for runs, _ in counts.values()]))) + 1
    models = [KneserNey(*counts[lang], n_symbols) for lang in languages]
    runs, contexts = {}, {}
    for order in range(1, ORDER + 1):
        known = np.unique(np.concatenate([m.orders[order][0] for m in models]))
        runs[order] = _table(known, np.log(np.stack([m.chance(known, order) for m in models], 1)).astype(np.float32))
        known = np.unique(np.concatenate([m.orders[order][2] for m in models]))
        contexts[order] = _table(known, np.log(np.stack([m.rest(known, order) for m in models], 1)).astype(np.float32))
    return LanguageModel(languages, runs, contexts, np.full(len(languages), -np.log(n_symbols), np.float32))


def train_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learns the languages of all rows of ``docs`` with a ``lang`` and a letter in their text.

    A hash of ``key`` tells which texts are for calibration; the first text of a language by that hash is always counted.
    """
    rows = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(F.col(key).cast("string")).alias("order")
    )
    firsts = rows.groupBy("lang").agg(F.min("order")).collect()
    if not firsts:
        return build_model({})
    first = F.create_map(*[F.lit(value) for row in firsts for value in row])[F.col("lang")]
    apart = (F.pmod("order", F.lit(16)) == 0) & (F.col("order") > first)
    found = _count_runs(rows.where(~apart)).groupBy("lang", "run").agg(F.sum("n").alias("n")).toArrow()
    names, runs, n = (found[c].to_numpy() for c in ("lang", "run", "n"))
    model = build_model({name: (runs[names == name].view(np.uint64), n[names == name]) for name in np.unique(names)})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, found in model.measured(batch["lang"].to_pylist(), batch["text"].to_pylist()).items():
                sums[name] = sums.get(name, 0) + found
        columns = [pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "sums"])

    sums: dict[str, np.ndarray] = {}
    for name, part in rows.where(apart).select("lang", "text").mapInArrow(measure, "lang STRING, sums ARRAY<DOUBLE>").collect():
        sums[name] = sums.get(name, 0) + np.array(part)
    return model.calibrated(sums)


def predicted_language(model: LanguageModel, text: str | Column = "text") -> Column:
    """``lang, score, bits, accepted`` of a text column: the likeliest language and how sure it is."""

    @F.arrow_udf(PREDICTION)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = zip(*model.predict(batch.to_pylist()), strict=True)
            kinds = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
            yield pa.StructArray.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["lang", "score", "bits", "accepted"]
            )

    return predict(text)
