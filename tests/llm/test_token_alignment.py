"""Token links against both libraries and plain loops over all bytes. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from shelfmark.llm import token_alignment
from shelfmark.llm.token_alignment import with_token_links

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts() -> list[str | None]:
    rng = random.Random(11)
    words = ["tokenisation", "don't", "x=3;", "Übergröße", "façade", "naïve", "日本語", "🙂🙂", "a\tb", "\n\n", "  ", "12345", "<|endoftext|>", "</s>", "é"]
    mixed = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(40)]
    return [*mixed, mixed[0], None, "", " ", "▁ marked", "\x00", "no" * 300, "long words " * 900]


def expected(rows: list[str | None]) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    value = token_alignment._printable_bytes()
    documents, links = [], Counter()
    for text in rows:
        found = {"a": [], "b": [], "groups": []}
        if text:
            a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            a_bytes = [bytes(value[c] for c in a.id_to_token(i)) for i in a_ids]
            b_bytes = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
            if b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
                ends = []
                for tokens in (a_bytes, b_bytes):
                    at, found_ends = 0, []
                    for token in tokens:
                        at += len(token)
                        found_ends.append(at)
                    ends.append(found_ends)
                start = 0
                for end in sorted(set(ends[0]) & set(ends[1])):
                    found["groups"].append(tuple([i for i, e in zip(ids, side, strict=True) if start < e <= end]
                                                 for ids, side in ((a_ids, ends[0]), (b_ids, ends[1]))))
                    start = end
                found["a"], found["b"] = a_ids, b_ids
        found["links"] = [(x, y) for one, two in found["groups"] for x in one for y in two]
        links.update(set(found["links"]))
        documents.append(found)
    most = {}
    for (x, _), n in links.items():
        most[x] = max(n, most.get(x, 0))
    return [
        (len(d["a"]), len(d["b"]), len(d["groups"]), len(d["links"]), sum(links[k] == most[k[0]] for k in d["links"]),
         sum(links[k] for k in d["links"]),
         hashlib.sha256(";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in d["groups"]).encode()).hexdigest() if d["a"] else "")
        for d in documents
    ]


@pytest.mark.parametrize("slice_pairs", [4_000_000, 100])
def test_links_match_plain_loops(spark, slice_pairs):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(rows)], "doc_id BIGINT, text STRING, pairs STRING, n_a INT").repartition(3)
    found = sorted(with_token_links(docs, A, B, slice_pairs=slice_pairs).collect())
    assert [tuple(r[1:]) for r in found] == expected(rows)


def test_pieces_and_forgotten_windows_change_nothing(monkeypatch):
    with open(A, "rb") as a, open(B, "rb") as b:
        aligner = token_alignment.Aligner(token_alignment.ByteTokenizer(a.read()), token_alignment.PieceTokenizer(b.read()))
    whole = [aligner.align(t) for t in texts()]
    monkeypatch.setattr(token_alignment, "PIECE", 20)
    monkeypatch.setattr(token_alignment, "KNOWN_WINDOWS", 5)
    monkeypatch.setattr(token_alignment, "FEW_LINKS", 1)
    assert [aligner.align(t) for t in texts()] == whole
    blank = "a" + " " * 6000 + "b"
    assert aligner.align(blank).n_a == len(aligner.a.encoding.encode_ordinary(" " + blank))


def new_aligner() -> token_alignment.Aligner:
    with open(A, "rb") as a, open(B, "rb") as b:
        return token_alignment.Aligner(token_alignment.ByteTokenizer(a.read()), token_alignment.PieceTokenizer(b.read()))


def test_known_words_are_not_encoded_again(monkeypatch):
    aligner, encoded = new_aligner(), []
    for tokenizer in (aligner.a, aligner.b):
        def encode(texts, usual=tokenizer.encode):
            encoded.extend([texts] if isinstance(texts, str) else texts)
            return usual(texts)

        monkeypatch.setattr(tokenizer, "encode", encode)
    first = aligner.align("the river, the bank")
    assert sorted(encoded) == ["bank", "bank", "river,", "river,", "the", "the"]
    assert aligner.align("the bank the river,").n_links == first.n_links
    assert len(encoded) == 6


def test_cuts_beside_unusual_characters_change_nothing():
    rng = random.Random(5)
    signs = [*"aSé_1½中-('.,", "'s", "\n", "\t", "\x1c", "\x85", "\xa0", "\u200b", "\u0301", "\u00ad", "\u3000", "▁", "🙂", "<s>", "ﬁ", "٣", "ा"]
    words = ["".join(rng.choices(signs, k=rng.randint(1, 3))) for _ in range(300)]
    rows = [" ".join(rng.choices(words, k=rng.randint(1, 4))) + rng.choice(["", "", "", " "]) for _ in range(3000)]
    found = [(r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) for r in new_aligner().align_all(rows)]
    assert found == [(*e[:4], e[6]) for e in expected(rows)]
    assert sum(r[0] > 0 for r in found) > 500


def test_empty_table_and_null_keys(spark):
    schema = "doc_id BIGINT, text STRING"
    assert with_token_links(spark.createDataFrame([], schema), A, B).isEmpty()
    found = with_token_links(spark.createDataFrame([(None, "two words"), (None, "two words")], schema), A, B).collect()
    assert len(found) == 2 and found[0] == found[1] and found[0]["count_sum"] == 2 * found[0]["n_links"]
