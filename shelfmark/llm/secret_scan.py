"""Finding credentials in texts with regular expressions behind a trigram index.

Most rules can only match where certain runs of three characters occur. From each rule's
pattern follows a Boolean query over trigrams: every alternative asks for all trigrams of a
word that it must contain. An inverted index lists, for each trigram that any rule asks for,
the documents that contain it; intersecting these lists leaves few candidates, and only those
are searched with the rule's pattern. Rules without a mandatory trigram, such as long runs of
hex digits, search every document. The list of candidates goes to the texts while it is small
enough for a broadcast; the texts are only shuffled to meet a longer one.

Everything runs as DataFrame functions. Matches are found left to right without overlap, on
code points, end exclusive. Null and empty texts have no matches. Each row gets its own
result; rows that share a key share candidates, which changes no result, and rows with a null
key are searched with every rule. Columns of ``docs`` other than key and text are not used.
"""

from __future__ import annotations

import re
import re._parser as pattern_parser
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.joins import bounded
from shelfmark.llm.storage import stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of one group of a match."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Assignments to telling names, cloud access keys and long runs of hex digits come first, as
# ties in position go by this order.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published token formats of common services, private key headers and signed web tokens.
TOKEN_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = BASE_RULES + TOKEN_RULES


def _texts(kind: str, value) -> set[str] | None:
    """All texts, in lower case, that a part of a parsed pattern matches, if these are few."""
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN" and len(value) <= 8 and all(str(part[0]) == "LITERAL" for part in value):
        return {chr(code).lower() for _, code in value}
    if kind == "SUBPATTERN":
        return _sequence_texts(value[3])
    if kind == "BRANCH":
        ways = [_sequence_texts(way) for way in value[1]]
        return None if None in ways else set().union(*ways)
    if kind == "MAX_REPEAT" and value[:2] == (0, 1):
        once = _sequence_texts(value[2])
        return None if once is None else once | {""}
    return None


def _sequence_texts(items) -> set[str] | None:
    texts = {""}
    for kind, value in items:
        more = _texts(str(kind), value)
        if more is None or len(texts) * len(more) > 64:
            return None
        texts = {a + b for a in texts for b in more}
    return texts


def trigram_query(pattern: str) -> list[list[str]]:
    """Trigrams in lower case; any match of ``pattern`` has all those of one inner list nearby.

    Of the stretches of the pattern that match few texts, the one whose shortest text is
    longest gives the query. An empty result means that no trigram is mandatory.
    """
    best, current = {""}, {""}
    for kind, value in [*pattern_parser.parse(pattern), ("END", None)]:
        more = _texts(str(kind), value)
        current = {""} if more is None else {a + b for a in current for b in more}
        best = max(best, current, key=lambda texts: min(map(len, texts)))
    if min(map(len, best)) < 3:
        return []
    return [sorted({text[i : i + 3] for i in range(len(text) - 2)}) for text in sorted(best)]


def any_trigram(trigrams: list[str]) -> str:
    """A pattern that finds, at each position of a text, the one of ``trigrams`` that begins there."""
    ways = [
        re.escape(first) + "(?:" + "|".join(re.escape(t[1:]) for t in found) + ")"
        for first, found in groupby(sorted(trigrams), key=lambda t: t[0])
    ]
    return f"(?=({'|'.join(ways)}))"


def trigram_postings(docs: DataFrame, trigrams: list[str], key: str, text: str) -> DataFrame:
    """The inverted index of the given trigrams: a row (trigram, key) for each that a document has.

    The set of trigrams comes from the rules, so the index has a bounded number of rows for
    each document, however long.
    """
    found = F.array_distinct(F.regexp_extract_all("low", F.lit(any_trigram(trigrams)), F.lit(1)))
    return (
        docs.select(F.col(key).alias("__key"), F.lower(F.col(text)).alias("low"))
        .select("__key", found.alias("found"))
        .select("__key", F.explode("found").alias("trigram"))
    )


def candidates(postings: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Keys of documents with the kinds of rules whose trigram queries they satisfy."""
    held = postings.groupBy("__key").agg(F.collect_set("trigram").alias("held"))
    kinds = []
    for rule in rules:
        ways = [
            F.forall(F.array(*map(F.lit, way)), lambda t: F.array_contains(F.col("held"), t))
            for way in trigram_query(rule.pattern)
        ]
        if ways:
            kinds.append(F.when(reduce(or_, ways), F.lit(rule.kind)))
    return held.select("__key", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def rule_spans(text: Column, rule: Rule) -> Column:
    """Matches of ``rule`` in ``text`` as an array of (start, end), in text order."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    judged = whole if rule.group == 0 else F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    # The text between matches gives their positions.
    between = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    steps = F.zip_with(
        F.arrays_zip(whole.alias("whole"), judged.alias("judged")), between,
        lambda match, gap: F.struct(
            gap.alias("gap"), F.char_length(match["whole"]).alias("length"),
            (F.char_length(match["judged"]) >= rule.least).alias("kept"),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        end = begin + step["length"]
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(
            F.coalesce(end, state["at"]).alias("at"),
            F.when(step["kept"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    return F.aggregate(steps, start, add, lambda state: state["spans"])


def _named(spans: Column, place: int, kind: str) -> Column:
    return F.transform(
        spans,
        lambda span: F.struct(
            span["start"].alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), span["end"].alias("end")
        ),
    )


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key`` and ``matches`` for each row of ``docs``.

    ``matches`` is an array of (start, place, kind, end), in order of start, then of the rules.
    """
    trigrams = sorted({t for rule in rules for way in trigram_query(rule.pattern) for t in way})
    searched = docs.select(F.col(key).alias("__doc"), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    if trigrams:
        found = candidates(trigram_postings(docs.where(F.col(key).isNotNull()), trigrams, key, text), rules)
        found = stored(found, "candidates")
        small = bounded(found)
        # Hashing the short candidate lists spares the texts a sort.
        lists = found.hint("shuffle_hash") if small is found else small
        searched = searched.join(lists, F.col("__doc") == F.col("__key"), "left")
    else:
        searched = searched.withColumn("kinds", F.lit(None).cast("array<string>"))
    content, spans = F.col("__text"), []
    for place, rule in enumerate(rules):
        due = F.rlike(content, F.lit(rule.pattern))
        if trigram_query(rule.pattern):
            due = (F.array_contains("kinds", rule.kind) | F.col("__doc").isNull()) & due
        spans.append(F.when(due, _named(rule_spans(content, rule), place, rule.kind)))
    none = F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")
    matches = F.array_sort(F.concat(*[F.coalesce(s, none) for s in spans]))
    return searched.select(F.col("__doc").alias(key), matches.alias("matches"))


def span_list(matches: Column) -> Column:
    """Matches as text: kind:start:end, joined by commas."""
    return F.array_join(
        F.transform(matches, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ","
    )
