"""Every licence template: its wording matches whole, and no mandatory word can be another one."""

from __future__ import annotations

import re

import numpy as np
import pytest

from shelfmark.llm.licenses import TEMPLATES, compile_template
from shelfmark.llm.words import TextChunk, split_words


def words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return split_words(TextChunk(data, np.array([0, len(data)]))).values


def mandatory(markup: str) -> str:
    depth, kept = 0, []
    for part in re.split("(<<|>>)", re.sub(r"<\*\d+>", " ", markup)):
        depth += {"<<": 1, ">>": -1}.get(part, 0)
        if not depth and part != ">>":
            kept.append(part)
    return " ".join(kept)


@pytest.mark.parametrize(("label", "markup"), TEMPLATES)
def test_wording(label, markup):
    template = compile_template(label, markup)
    whole = words(re.sub(r"<<|>>", " ", re.sub(r"<\*\d+>", "the Holder, Inc.", markup)))
    assert template.match(whole, 0) == len(whole)
    least = words(mandatory(markup))
    assert template.match(least, 0) == len(least)
    for i in range(len(least)):
        changed = least.copy()
        changed[i] = words("otherwise-worded")[0] + np.uint64(1)
        assert template.match(changed, 0) is None


def test_mit_license_as_published():
    text = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
    ends = {label: compile_template(label, markup).match(words(text), 0) for label, markup in TEMPLATES}
    assert {label for label, end in ends.items() if end} == {"mit"} and ends["mit"] == len(words(text))
