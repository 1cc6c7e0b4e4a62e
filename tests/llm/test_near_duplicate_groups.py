"""Near-duplicates among texts that mix common passages, against comparing all. Texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfmark.llm import near_duplicates
from shelfmark.llm.near_duplicates import SHINGLE, near_duplicate_classes, without_near_duplicates

SCHEMA = "doc_id BIGINT, text STRING, component STRING"


def passages(seed: int, texts: int, known: int, chosen: int, words: int = 12) -> list[str]:
    """Texts of some passages each, in a fixed order, with a few words of their own."""
    rng = random.Random(seed)
    pool = [" ".join(f"p{i}w{j}" for j in range(words)) for i in range(known)]
    return [" ".join([pool[i] for i in sorted(rng.sample(range(known), chosen))] + [f"own{n}"] * rng.randint(0, 3)) for n in range(texts)]


def classes_by_brute_force(texts: list[str], similarity: float = 0.8) -> list[int]:
    runs = []
    for text in texts:
        words = text.split()
        runs.append({tuple(words[i : i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)})
    names = {run: i for i, run in enumerate(set().union(*runs))}
    table = np.zeros((len(texts), len(names)), np.float32)
    for i, found in enumerate(runs):
        table[i, [names[r] for r in found]] = 1
    common = table @ table.T
    sizes = table.sum(1)
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    first = np.arange(len(texts))
    while True:
        lower = np.array([first[linked[i]].min() for i in range(len(texts))])
        if (lower == first).all():
            return first.tolist()
        first = lower


@pytest.mark.parametrize("splits", [5, 0])
@pytest.mark.parametrize(("known", "chosen"), [(14, 9), (40, 11)])
def test_texts_of_common_passages(spark, monkeypatch, known, chosen, splits):
    monkeypatch.setattr(near_duplicates, "SPLITS", splits)
    texts = passages(known, 500, known, chosen)
    # One passage of eleven more or less leaves a similarity above 0.8.
    texts += [" ".join(t.split()[12:]) for t in texts[:60]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    found = {r[0]: r[1] for r in near_duplicate_classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == classes_by_brute_force(texts)


def test_texts_with_one_key_are_judged_on_their_own(spark):
    one, two = passages(1, 1, 30, 20)[0], passages(2, 1, 30, 20)[0].replace("p", "q")
    rows = [(1, one), (1, two), (2, one + " end"), (3, None), (4, None), (None, one), (5, ""), (6, ""), (7, two), (7, two), (1, one)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    kept = without_near_duplicates(docs).collect()
    assert sorted(((r[0], r[1]) for r in kept), key=str) == sorted([(1, one), (1, two), (3, None), (4, None), (None, one), (5, "")], key=str)
