"""Vector codes against plain loops over all entries."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from shelfmark.llm.vector_codes import choose_pivots, nearest_entries, squared_distances, vector_codes

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, extra STRING"


def expected(rows, n_parts=16, size=64, rounds=2):
    kept = sorted(
        (i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    )
    width = len(kept[0][1]) // n_parts
    parts = [[v[p * width : (p + 1) * width] for p in range(n_parts)] for _, v, _ in kept]
    books = [[parts[e][p] for e in range(min(size, len(kept)))] for p in range(n_parts)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry, strict=True)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for row in parts:
                members.setdefault(nearest(row[p], book)[1], []).append(row[p])
            for e, found in members.items():
                book[e] = [sum(c) // len(found) for c in zip(*found, strict=True)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    coded = [(i, label, [nearest(row[p], books[p]) for p in range(n_parts)]) for (i, _, label), row in zip(kept, parts, strict=True)]
    errors, sums = [], {}
    for _, label, found in coded:
        errors.append(sum(d for d, _ in found))
        sums[label] = sums.get(label, 0) + errors[-1]
    return [
        (i, "".join(f"{e:02x}" for _, e in found), error, sums[label], digest)
        for (i, label, found), error in zip(coded, errors, strict=True)
    ]


def test_codes_match_plain_loops(spark):
    rng = random.Random(5)
    rows = [(i, [float(np.float32(rng.choice([rng.gauss(0, 0.2), 0.25]))) for _ in range(32)], rng.choice([1, 2, None]), "x") for i in range(300)]
    rows += [(300 + i, rows[i][1], 1, None) for i in range(20)]  # repeated vectors
    rows += [(-1, None, 1, None), (-2, [None] * 32, 1, None), (-3, [float("nan")] * 32, 2, None), (-4, [float("inf")] * 32, 2, None)]
    found = vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(tuple(r) for r in found.collect()) == expected(rows)


def test_fewer_vectors_than_entries_and_none_at_all(spark):
    rows = [(i, [0.1 * i] * 16, None, None) for i in range(3)]
    rows = [(i, [float(np.float32(x)) for x in v], *rest) for i, v, *rest in rows]
    assert sorted(tuple(r) for r in vector_codes(spark.createDataFrame(rows, SCHEMA)).collect()) == expected(rows)
    empty = vector_codes(spark.createDataFrame([], SCHEMA))
    assert empty.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"] and empty.isEmpty()


def test_pruning_never_changes_the_nearest_entry():
    rng = np.random.default_rng(3)
    for reach in (2, 300, 1 << 27):  # few values make many ties
        parts, entries = rng.integers(-reach, reach, (500, 4)), rng.integers(-reach, reach, (64, 4))
        pivots = choose_pivots(entries, 4)
        index, distance = nearest_entries(parts, squared_distances(parts, pivots), entries, pivots)
        exact = squared_distances(parts, entries)
        assert (index == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
