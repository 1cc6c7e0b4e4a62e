"""Language models against the textbook formula, and accuracy on texts that were held out."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from shelfmark.llm import languages
from shelfmark.llm.languages import build_model, predicted_language, text_runs, train_languages

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, score STRING"


def symbols(text: str) -> list[str]:
    cleaned = "".join(c if c.isalpha() else " " for c in text.lower())
    return list(" ".join(cleaned.split()) + (" " if cleaned[-1:] == " " and cleaned.strip() else ""))


def plain_model(texts: list[str]):
    """Interpolated Kneser-Ney straight from its definition."""
    counts = {4: Counter()}
    for text in texts:
        found = [" "] * 3 + symbols(text)
        counts[4].update(tuple(found[i - 3 : i + 1]) for i in range(3, len(found)))
    for order in (3, 2, 1):
        counts[order] = Counter(run[1:] for run in counts[order + 1])
    discounts = {}
    for order, found in counts.items():
        once, twice = (sum(n == k for n in found.values()) for k in (1, 2))
        discounts[order] = min(max(once / (once + 2 * twice) if once else 0.5, 0.1), 0.9)

    def chance(run: tuple) -> float:
        if not run:
            return 1 / (len(counts[1]) + 1)
        after = {r: n for r, n in counts[len(run)].items() if r[:-1] == run[:-1]}
        if not after:
            return chance(run[1:])
        discount, total = discounts[len(run)], sum(after.values())
        return max(after.get(run, 0) - discount, 0) / total + discount * len(after) / total * chance(run[1:])

    return chance


def test_bits_match_the_definition():
    learned, other = ["Ana bana, ana nab!", "banana nab  anna", "x"], ["Banana; zanna 12 nab", "...ab", "nab."]
    runs = np.concatenate([r.values for _, r in text_runs(learned)])
    model = build_model({"x": np.unique(runs, return_counts=True)})
    chance = plain_model(learned)
    for text, (bits,) in zip(other, model.bits(other)[0], strict=True):
        found = [" "] * 3 + symbols(text)
        logs = [-math.log2(chance(tuple(found[i - 3 : i + 1]))) for i in range(3, len(found))]
        assert bits == pytest.approx(sum(logs) / len(logs), rel=1e-5)


def test_pieces_of_long_texts_change_nothing(monkeypatch):
    texts = ["ein Wort,  und noch eins. " * 9, "", None, "kurz", "--", "Größe 12 über alles"]
    model = build_model({"x": np.unique(np.concatenate([r.values for _, r in text_runs(texts)]), return_counts=True)})
    whole = model.bits(texts)
    for size in (1, 3, 7, 50):
        monkeypatch.setattr(languages, "PIECE", size)
        for found, expected in zip(model.bits(texts), whole, strict=True):
            assert np.allclose(found, expected)


def rows(n: int) -> list[tuple]:
    """Made-up texts of two invented languages, with syllables of their own and some in common."""
    rng = random.Random(2)
    syllables = {"aa": ["ka", "no", "ri", "tus", "el"], "bb": ["ka", "no", "schi", "wop", "ünd"]}
    found = []
    for i in range(n):
        lang = rng.choice(["aa", "bb"])
        text = " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(8, 60)))
        found.append((i, text, lang, None))
    return found


def test_held_out_texts_are_recognised(spark):
    found = rows(1200)
    train = spark.createDataFrame([r for r in found if r[0] % 4], SCHEMA).repartition(5)
    odd = [(5000, None, None, None), (5001, "", "aa", None), (5002, "12 -- 34", "bb", None), (5003, "qqq xyzzy qvvx zzq " * 3, None, None)]
    model = train_languages(train.union(spark.createDataFrame(odd[:3], SCHEMA)))
    test = spark.createDataFrame([r for r in found if r[0] % 4 == 0] + odd, SCHEMA)
    predicted = test.select("doc_id", "lang", predicted_language(model).alias("found")).select("doc_id", "lang", "found.*").toDF("doc_id", "own", "lang", "score", "bits", "accepted").collect()
    normal = [r for r in predicted if r["doc_id"] < 5000]
    assert sum(r["own"] == r["lang"] for r in normal) / len(normal) > 0.98
    assert all(0 <= r["score"] <= 1 for r in predicted) and sum(r["accepted"] for r in normal) / len(normal) > 0.97
    special = {r["doc_id"]: (r["lang"], r["score"], r["accepted"]) for r in predicted if r["doc_id"] >= 5000}
    assert [special[i] for i in (5000, 5001, 5002)] == [("und", 0.0, False)] * 3
    assert special[5003][0] in ("aa", "bb") and not special[5003][2]


def test_small_models_and_missing_labels(spark):
    docs = spark.createDataFrame(rows(300), SCHEMA)
    small = train_languages(docs)
    runs = np.unique(np.concatenate([r.values for _, r in text_runs([r["text"] for r in docs.collect()])]))
    assert len(small.runs[4][0]) == len(runs)
    right = docs.select("lang", predicted_language(small).alias("found")).where("lang = found.lang").count()
    assert right > 270
    nothing = train_languages(docs.where("lang is null"))
    assert docs.select(predicted_language(nothing).alias("found")).select("found.lang").distinct().collect()[0][0] == "und"


def test_small_languages_are_calibrated_too(spark):
    model = train_languages(spark.createDataFrame([*rows(150), (900, "only one text", "cc", None)], SCHEMA))
    assert model.languages == ["aa", "bb", "cc"]
    assert np.isfinite(model.limits[:2]).all()
    model = train_languages(spark.createDataFrame(rows(150), SCHEMA))
    assert not model.predict(["qqq xyzzy qvvx zzq " * 3])[0][3]


def test_runs_of_large_alphabets_have_two_symbols(monkeypatch):
    """The texts are random characters, made up for the test."""
    rng = random.Random(4)
    han = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(500))
    values = next(text_runs([han]))[1].values
    assert not (values >> np.uint64(32)).any() and len(np.unique(values)) > 490
    mixed = "abcd" + han[:3] + "efgh"
    whole = next(text_runs([mixed]))[1].values
    assert [sum(bool(int(v) >> 16 * i & 0xFFFF) for i in range(4)) for v in whole] == [1, 2, 3, 4, 2, 2, 2, 2, 2, 3, 4]
    monkeypatch.setattr(languages, "PIECE", 3)
    assert np.array_equal(np.concatenate([r.values for _, r in text_runs([mixed])]), whole)
