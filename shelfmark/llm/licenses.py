"""Recognising licences in texts by their wording, from templates with markup.

A template is the wording of a licence or notice. ``<<`` and ``>>`` enclose words that may be
missing, and ``<*n>`` stands for up to n words of free choice, such as a holder's name. Each
template is compiled into an automaton over words. A text holds the licence where the
automaton accepts consecutive words, so all other wording must match exactly; punctuation,
line breaks and the case of A-Z don't count.

The words of all texts are hashed and counted as arrays. The automata only run where the
first two words of a template occur. Null and empty texts have no words and no places.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.llm.words import split_words, text_chunks, word_value

# Short phrases that name a licence.
PHRASES = (
    ("mit", "under the MIT license"),
    ("apache-2", "Apache License version 2"),
    ("cc-by-nc", "CC BY NC"),
)

# Notices and whole licences, each under its usual short name.
TEMPLATES = (
    ("gpl-3", "GNU General Public License <<as published by the Free Software Foundation either>> version 3"),
    ("gpl-2", "GNU General Public License <<as published by the Free Software Foundation either>> version 2"),
    ("all-rights-reserved", "All rights reserved"),
    ("cc0", "CC0 1.0 <<Universal>>"),
    ("mpl-2", "Mozilla Public License <<v>> <<version>> 2.0"),
    ("apache-2", """Licensed under the Apache License Version 2.0 the License you may not use this
        file except in compliance with the License <<You may obtain a copy of the License at <<http>> <<https>>
        www apache org licenses LICENSE 2.0 Unless required by applicable law or agreed to in writing software
        distributed under the License is distributed on an AS IS BASIS WITHOUT WARRANTIES OR CONDITIONS OF ANY
        KIND either express or implied See the License for the specific language governing permissions and
        limitations under the License>>"""),
    ("isc", """Permission to use copy modify and or distribute this software for any purpose with or
        without fee is hereby granted provided that the above copyright notice and this permission
        notice appear in all copies <<THE SOFTWARE IS PROVIDED AS IS AND <*12> DISCLAIMS ALL WARRANTIES
        WITH REGARD TO THIS SOFTWARE <<INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS IN NO
        EVENT SHALL <*12> BE LIABLE FOR ANY SPECIAL DIRECT INDIRECT OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
        WHATSOEVER RESULTING FROM LOSS OF USE DATA OR PROFITS WHETHER IN AN ACTION OF CONTRACT NEGLIGENCE OR
        OTHER TORTIOUS ACTION ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE>>>>"""),
    ("mit", """Permission is hereby granted free of charge to any person obtaining a copy of this
        software and associated documentation files the Software to deal in the Software without
        restriction including without limitation the rights to use copy modify merge publish
        distribute sublicense and or sell copies of the Software and to permit persons to whom the
        Software is furnished to do so subject to the following conditions The above copyright notice
        and this permission notice <<including the next paragraph>> shall be included in all copies or
        substantial portions of the Software <<THE SOFTWARE IS PROVIDED AS IS WITHOUT WARRANTY OF ANY
        KIND EXPRESS OR IMPLIED <<INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT IN NO EVENT SHALL <*12> BE LIABLE FOR ANY CLAIM DAMAGES OR OTHER
        LIABILITY WHETHER IN AN ACTION OF CONTRACT TORT OR OTHERWISE ARISING FROM OUT OF OR IN CONNECTION WITH
        THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE>>>>"""),
    ("bsd", """Redistribution and use in source and binary forms with or without modification are
        permitted provided that the following conditions are met <<1>> Redistributions of source code
        must retain the above copyright notice this list of conditions and the following disclaimer
        <<2>> Redistributions in binary form must reproduce the above copyright notice this list of
        conditions and the following disclaimer in the documentation and or other materials provided
        with the distribution <<<<3>> Neither the name of <*12> nor the names of its contributors may
        be used to endorse or promote products derived from this software without specific prior
        written permission>> <<THIS SOFTWARE IS PROVIDED BY <*12> AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES
        INCLUDING BUT NOT LIMITED TO THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
        PURPOSE ARE DISCLAIMED IN NO EVENT SHALL <*12> BE LIABLE FOR ANY DIRECT INDIRECT INCIDENTAL SPECIAL
        EXEMPLARY OR CONSEQUENTIAL DAMAGES INCLUDING BUT NOT LIMITED TO PROCUREMENT OF SUBSTITUTE GOODS OR
        SERVICES LOSS OF USE DATA OR PROFITS OR BUSINESS INTERRUPTION HOWEVER CAUSED AND ON ANY THEORY OF
        LIABILITY WHETHER IN CONTRACT STRICT LIABILITY OR TORT INCLUDING NEGLIGENCE OR OTHERWISE ARISING IN ANY
        WAY OUT OF THE USE OF THIS SOFTWARE EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE>>"""),
)

_MARKUP = re.compile(r"<<|>>|<\*\d+>|[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_ANY = None  # a step that any word takes


@dataclass
class Automaton:
    """States 0 to ``final``; ``steps`` has (word, next) pairs, ``skips`` moves without a word."""

    label: str
    steps: dict[int, list[tuple[int | None, int]]] = field(default_factory=dict)
    skips: dict[int, list[int]] = field(default_factory=dict)
    final: int = 0

    def _closed(self, states: set[int]) -> set[int]:
        todo, found = list(states), set(states)
        while todo:
            for state in self.skips.get(todo.pop(), ()):
                if state not in found:
                    found.add(state)
                    todo.append(state)
        return found

    def match(self, words: np.ndarray, at: int) -> int | None:
        """The end of the longest accepted run of words from ``at``, if there is one."""
        states, end = self._closed({0}), None
        for i in range(at, len(words)):
            word = int(words[i])
            states = self._closed(
                {to for s in states for wanted, to in self.steps.get(s, ()) if wanted is _ANY or wanted == word}
            )
            if not states:
                break
            if self.final in states:
                end = i + 1
        return end


def compile_template(label: str, markup: str) -> Automaton:
    """The automaton of a template; it must begin with two mandatory words."""
    automaton, opened = Automaton(label), []
    for part in _MARKUP.findall(markup):
        state = automaton.final
        if part == "<<":
            opened.append(state)
        elif part == ">>":
            automaton.skips.setdefault(opened.pop(), []).append(state)
        elif part.startswith("<*"):
            last = state + int(part[2:-1])
            for s in range(state, last):
                automaton.steps.setdefault(s, []).append((_ANY, s + 1))
                automaton.skips.setdefault(s, []).append(last)
            automaton.final = last
        else:
            automaton.steps.setdefault(state, []).append((word_value(part), state + 1))
            automaton.final = state + 1
    return automaton


def _openings(automata: list[Automaton], words: np.ndarray) -> list[tuple[int, int]]:
    """Where the first two words of an automaton occur, with the automaton's number."""
    found = []
    for k, automaton in enumerate(automata):
        first, second = automaton.steps[0][0][0], automaton.steps[1][0][0]
        starts = np.flatnonzero((words[:-1] == np.uint64(first)) & (words[1:] == np.uint64(second)))
        found += [(int(at), k) for at in starts]
    return found


_SCAN = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField(
            "places",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("label", T.StringType()),
                        T.StructField("phrase", T.BooleanType()),
                        T.StructField("start", T.LongType()),
                        T.StructField("end", T.LongType()),
                    ]
                )
            ),
        ),
    ]
)


def license_scan(
    text: str | Column = "text", phrases: tuple = PHRASES, templates: tuple = TEMPLATES
) -> Column:
    """``n_words`` of a text and the ``places`` where a phrase or template matches.

    Places have the licence's label, whether a phrase (or else a template) matched, and the
    words from ``start`` to before ``end``, counted from 0.
    """
    automata = [compile_template(*t) for t in (*phrases, *templates)]

    @F.arrow_udf(_SCAN)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts, places = [], []
            for chunk in text_chunks(batch):
                words, first = split_words(chunk)
                counts += np.diff(first).tolist()
                found: list[list[dict]] = [[] for _ in range(len(first) - 1)]
                for at, k in _openings(automata, words):
                    doc = int(np.searchsorted(first, at, "right")) - 1
                    end = automata[k].match(words[first[doc] : first[doc + 1]], at - int(first[doc]))
                    if end is not None:
                        start = at - int(first[doc])
                        found[doc].append(
                            {"label": automata[k].label, "phrase": k < len(phrases), "start": start, "end": end}
                        )
                places += found
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(places, _PLACES)], names=["n_words", "places"]
            )

    return scan(text)


_PLACES = pa.list_(
    pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("end", pa.int64())])
)
