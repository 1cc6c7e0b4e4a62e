"""Altered benchmark items against the similarity of all stretches. Texts are made up."""

from __future__ import annotations

import random
from collections import Counter

from shelfmark.llm.decontamination import SHINGLE, with_benchmark_matches


def runs(words: list[str]) -> Counter:
    return Counter(tuple(words[i : i + SHINGLE]) for i in range(len(words) - SHINGLE + 1))


def best_stretch(text: list[str], item: list[str]) -> float:
    own, best = runs(item), 0.0
    for start in range(max(len(text) - len(item), 0) + 1):
        found = runs(text[start : start + len(item)])
        shared = (own & found).total()
        best = max(best, shared / (own.total() + found.total() - shared))
    return best


def test_altered_items_match_as_by_comparing_all_stretches(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [rng.choices(vocabulary, k=rng.choice([30, 30, 45, 60, 80])) for _ in range(40)]
    items.append(items[0][:-1] + ["other"])  # nearly the same item
    texts = []
    for item in items * 4:
        altered = list(item)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(altered))
            altered[at : at + 1] = rng.choice([["new"], [], [altered[at], "more"]])
        texts.append(rng.choices(vocabulary, k=rng.randint(0, 40)) + altered + rng.choices(vocabulary, k=rng.randint(0, 40)))
    exact = {(t, i): best_stretch(text, item) for t, text in enumerate(texts) for i, item in enumerate(items)}
    expected = {pair: s for pair, s in exact.items() if s >= 0.8}
    table = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id INT, text STRING")
    docs = spark.createDataFrame([(t, " ".join(text)) for t, text in enumerate(texts)], "doc_id INT, text STRING")
    found = {(r[0], m["item"]): m["similarity"] for r in with_benchmark_matches(docs, table).select("doc_id", "matches").collect() for m in r[1]}
    assert set(found) <= set(expected) and len(expected) > 60
    assert len(found) >= 0.99 * len(expected)
    assert sum(abs(found[p] - expected[p]) < 1e-9 for p in found) >= 0.99 * len(found)
