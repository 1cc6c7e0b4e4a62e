"""Scores of long texts don't depend on how they are cut, and take bounded memory. Texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.llm import quality


def texts() -> list[str | None]:
    rng = random.Random(4)
    words = ["a", "no", "no", "word", "Größe", "x" * 50, "--", "\n", "12"]
    return [" ".join(rng.choices(words, k=n)) for n in (900, 3, 40, 2000, 1)] + [None, "", "- " * 300, "end"]


@pytest.mark.parametrize("size", [150, 400, 1000])
def test_pieces_have_the_features_of_the_whole(size):
    column = pa.array(texts())

    def features(max_bytes):
        total = np.zeros((len(column), quality.BUCKETS), int)
        for piece in quality.pieces(column, max_bytes):
            buckets, owner = quality._features(piece)
            np.add.at(total, (owner + piece.doc, buckets), 1)
        return total

    assert (features(size) == features(1 << 30)).all()


def test_memory_of_a_very_long_text_is_bounded():
    import tracemalloc

    model = quality.QualityModel(np.random.default_rng(1).normal(size=quality.BUCKETS), 0.1)
    column = pa.array(["some words of a long text " * 400_000, "unbroken" * 100_000, "short"])
    tracemalloc.start()
    scores = model.scores(column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(scores) == 3 and peak < 60 << 20
