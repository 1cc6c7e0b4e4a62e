"""Finding near-duplicate texts with order min-hashing and banded alignment.

Texts are near-duplicates if their runs of ``SHINGLE`` words agree to at least
``similarity``: runs that an alignment of both texts finds in the same order, over all runs of
either. Candidates come from order min-hashing. Each run is labelled with its number of
occurrence in the text; a sketch holds the few labelled runs that a hash function puts first,
in text order, so two texts agree in it the likelier the fewer edits lie between them. Two
sketches make a band, and texts that agree in any of ``BANDS`` bands are candidates. At a
similarity of 0.8 fewer than one pair in ten thousand is missed.

Classes are the connected components of verified pairs. Equal texts are one class from the
start and count as one text. In bands shared by few texts, each is compared with each. Where
many texts share a band, all are first compared with its most typical ones, those that share most
bands with others. That joins large groups of copies at little cost.

What is left are links between the classes found so far, among texts in crowded bands. These are
found without loss by the rarest runs: of two near-duplicates, one can lack only few runs of the
other, so they share one of those few runs that are rarest in each. Texts that share such a run are
compared if all but a few are of one class already. Other groups are split again by the next run that
their members share, counted within the group (``crowded_pairs``).

Texts with fewer words than a run only match equal texts; null counts as empty, and all empty
texts are equal. Rows with the same key share one class. Empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.llm.components import connected_components
from shelfmark.llm.storage import stored
from shelfmark.llm.words import Words, mix, owners, shingles, split_words, text_chunks

SHINGLE = 5
BANDS = 20
FEW = 16  # texts sharing a band up to which all are compared with each other
LEADERS = 3  # typical texts of larger bands
SPLITS = 5  # times that a group is split before all its texts are compared
_SEEDS = np.random.default_rng(11).integers(1, 2**63, 2 * BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_NONE = np.uint64(2**64 - 1)


def labelled(runs: Words) -> np.ndarray:
    """Hashes of ``runs`` together with their number of occurrence within the document."""
    values, first = runs
    order = np.lexsort((values, owners(first)))
    sorted_values, doc = values[order], owners(first)[order]
    new = np.ones(len(values), bool)
    new[1:] = (sorted_values[1:] != sorted_values[:-1]) | (doc[1:] != doc[:-1])
    begins = np.flatnonzero(new)
    number = np.arange(len(values)) - np.repeat(begins, np.diff(np.append(begins, len(values))))
    label = np.empty(len(values), np.uint64)
    label[order] = number.astype(np.uint64)
    return mix(values + label * np.uint64(0x9E3779B97F4A7C15))


def band_keys(runs: Words) -> np.ndarray:
    """A (documents, BANDS) array of band hashes; rows of documents without runs are 0."""
    values, first = labelled(runs), runs.first
    filled = np.flatnonzero(np.diff(first))
    keys = np.zeros((len(first) - 1, BANDS), np.uint64)
    if not len(filled):
        return keys
    starts, sizes = first[filled], np.diff(first)[filled]
    for i, seed in enumerate(_SEEDS):
        rank = values * seed
        rank ^= rank >> np.uint64(29)
        lowest = np.minimum.reduceat(rank, starts)
        at = np.flatnonzero(rank == np.repeat(lowest, sizes))
        rank[at] = _NONE
        second = np.minimum.reduceat(rank, starts)
        # Labelled runs are distinct within a text, and so are their ranks but for rare chance:
        # then the first place counts.
        doc = np.searchsorted(starts, at, "right") - 1
        place = np.full(len(starts), -1)
        place[doc[::-1]] = at[::-1]
        at = np.flatnonzero((rank == np.repeat(second, sizes)) & (rank != _NONE))
        doc = np.searchsorted(starts, at, "right") - 1
        after = np.full(len(starts), -1)
        after[doc[::-1]] = at[::-1]
        in_order = place < after
        sketch = mix(np.where(in_order, lowest, second)) + np.where(in_order, second, lowest)
        keys[filled, i // 2] = mix(keys[filled, i // 2] + sketch)
    return keys


@F.arrow_udf(T.ArrayType(T.LongType()))
def _bands(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Band hashes of each text; an empty array for texts without runs."""
    for batch in batches:
        rows: list = []
        for chunk in text_chunks(batch):
            runs = shingles(split_words(chunk), SHINGLE)
            keys = band_keys(runs).view(np.int64)
            rows += [k if n else [] for k, n in zip(keys, np.diff(runs.first), strict=True)]
        yield pa.array(rows, pa.list_(pa.int64()))


@F.arrow_udf(T.BinaryType())
def _word_hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The words of each text as packed 32-bit hashes."""
    for batch in batches:
        rows = []
        for chunk in text_chunks(batch):
            values, first = split_words(chunk)
            short = (values >> np.uint64(32)).astype("<u4")
            rows += [short[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
        yield pa.array(rows, pa.binary())


def shared_runs(a: np.ndarray, b: np.ndarray, least: int) -> int:
    """Runs of SHINGLE words that a shortest alignment of ``a`` and ``b`` finds in both.

    The alignment follows the furthest reaching path on each diagonal, one more edit at a time.
    Paths that have lost too many runs to reach ``least`` end, which keeps the alignment within
    a narrow band; 0 if no path is left.
    """
    n, m = len(a), len(b)
    may_lose_a, may_lose_b = n - least + 1, m - least + 1  # with the words of one unfinished run

    def slide(x: int, k: int) -> int:
        """The first difference from position ``x`` of ``a``, compared with ``x - k`` of ``b``."""
        size, end = 8, min(n, m + k)
        while x < end:
            differs = a[x : min(x + size, end)] != b[x - k : min(x + size, end) - k]
            at = int(differs.argmax())
            if differs[at]:
                return x + at
            x, size = x + len(differs), 4 * size
        return end

    end = slide(0, 0)
    reach = {0: (end, max(end - SHINGLE + 1, 0))}  # by diagonal: position in a, runs shared so far
    while reach:
        if (found := reach.get(n - m)) and found[0] >= n:
            return found[1]
        further: dict[int, tuple[int, int]] = {}
        for k in range(min(reach) - 1, max(reach) + 2):
            # A word replaced, left out or added; the furthest of these is followed.
            options = [(reach[j][0] + step, reach[j][1]) for j, step in ((k, 1), (k - 1, 1), (k + 1, 0)) if j in reach]
            options = [o for o in options if o[0] <= n and 0 <= o[0] - k <= m]
            if options:
                x, runs = max(options)
                if x - runs <= may_lose_a and x - k - runs <= may_lose_b:
                    end = slide(x, k)
                    further[k] = (end, runs + max(end - x - SHINGLE + 1, 0))
        reach = further
    return 0


def common_runs(a: np.ndarray, b: np.ndarray) -> int:
    """Runs of SHINGLE words in both arrays wherever they stand; no alignment shares more."""
    found = []
    for words in (a, b):
        runs = np.zeros(max(len(words) - SHINGLE + 1, 0), np.uint64)
        for j in range(SHINGLE):
            runs = mix(runs + words[j : j + len(runs)])
        found.append(np.unique(runs, return_counts=True))
    (left, left_counts), (right, right_counts) = found
    _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    return int(np.minimum(left_counts[i], right_counts[j]).sum())


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shared runs over all runs of two word arrays; 0 where it is below ``least``."""
    runs = max(len(a) - SHINGLE + 1, 0) + max(len(b) - SHINGLE + 1, 0)
    if not runs:
        return 0.0
    wanted = int(np.ceil(runs * least / (1 + least) - 1e-9))
    # The alignment is slow where texts differ much; most of these pairs end here.
    if common_runs(a, b) < wanted:
        return 0.0
    shared = shared_runs(a, b, wanted)
    return shared / (runs - shared) if shared / (runs - shared) >= least else 0.0


def shared_bands(texts: DataFrame) -> DataFrame:
    """``id``, ``bucket`` and ``n``, the number of texts in it, of bands in several ``texts``."""
    members = texts.select("id", F.posexplode("bands").alias("band", "key")).select(
        "id", F.xxhash64("band", "key").alias("bucket")
    )
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return members.join(shared, "bucket").select("id", "bucket", "n")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of the ids in ``members`` that are to be compared, a < b."""
    typical = members.groupBy("id").agg(F.sum("n").alias("weight"))
    few = members.where(F.col("n") <= FEW).select("bucket", F.col("id").alias("a"))
    many = members.where(F.col("n") > FEW)
    leaders = (
        many.join(typical, "id")
        .groupBy("bucket", F.pmod(F.xxhash64("id"), F.lit(LEADERS)).alias("part"))
        .agg(F.max(F.struct("weight", F.xxhash64("id"), "id"))["id"].alias("a"))
    )
    pairs = few.join(few.withColumnRenamed("a", "b"), "bucket").where("a < b").select("a", "b")
    led = many.select("bucket", F.col("id").alias("b")).join(leaders.select("bucket", "a"), "bucket").where("a <> b")
    return pairs.union(led.select(F.least("a", "b"), F.greatest("a", "b"))).distinct()


@F.arrow_udf(T.ArrayType(T.LongType()))
def _runs(words: pa.Array) -> pa.Array:
    """The labelled runs of texts given as packed word hashes."""
    texts = [np.frombuffer(text.as_buffer(), "<u4") for text in words]
    first = np.concatenate([[0], np.cumsum([len(text) for text in texts])]).astype(np.int64)
    runs = shingles(Words(np.concatenate([*texts, np.zeros(0, "<u4")]).astype(np.uint64), first), SHINGLE)
    return pa.LargeListArray.from_arrays(runs.first, labelled(runs).view(np.int64)).cast(pa.list_(pa.int64()))


def crowded_pairs(words: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of texts of different classes that may be near-duplicates.

    ``words`` has ``id``, ``words`` and ``class`` of each text. Runs that occur in the same texts of a
    group are one part of it, weighted by their number. A text's parts are sorted by how many texts
    have them; pairs are grouped by the first part that they share, so only later parts can be shared
    besides. Two texts that share no more than what the whole group has are near-duplicates only if each is one of
    the group's shortest text as well, so it is enough to compare all with that one.
    """
    size = (F.length("words") / 4 - SHINGLE + 1).cast("long")
    every = F.array(F.lit(0).cast("long"))  # stands for what all texts of a group share
    parts = words.select(
        F.lit(0).cast("long").alias("group"), "id", "class", size.alias("size"), F.lit(0).cast("long").alias("shared"),
        F.explode(F.concat(every, _runs("words"))).alias("part"),
    ).withColumn("weight", F.when(F.col("part") == 0, 0).otherwise(1).cast("long"))
    text, found = ["group", "id", "class", "size", "shared"], []
    for split in range(SPLITS + 1):
        texts = parts.groupBy("group", "part").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id", "group")).alias("members"))
        merged = (
            parts.join(texts, ["group", "part"]).groupBy(*text, "n", "members").agg(F.sum("weight").alias("weight"))
        )
        inside = Window.partitionBy("group", "id")
        ordered = inside.orderBy("n", "members")
        merged = stored(
            merged.withColumn("left", F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("rest", F.count("*").over(ordered.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("all", F.max("n").over(inside)),
            "parts",
        )
        # A near-duplicate shares at least this much of a text, and finds it from here on.
        first = merged.where((F.col("n") > 1) & (F.col("shared") + F.col("left") >= F.ceil(F.col("size") * similarity - 1e-9)))
        # Nor can a text have a near-duplicate here if it shares too little even for the shortest one.
        reach, rate = F.col("shared") + F.col("left"), similarity / (1 + similarity)
        shortest = first.groupBy("group", "members").agg(F.min("size").alias("shortest"))
        other_size = F.greatest("shortest", F.col("size") * similarity)
        first = (
            first.join(shortest, ["group", "members"]).withColumn("reach", reach)
            .where(F.col("reach") >= (F.col("size") + other_size) * rate - 1e-6)
        )
        groups = (
            first.groupBy("group", "members", "class")
            .agg(F.count("*").alias("texts"), F.sum("rest").alias("rest"), F.min(F.struct("size", "id", "class")).alias("least"))
            .groupBy("group", "members")
            .agg(
                F.sum("texts").alias("texts"), F.max(F.struct("texts", "class")).alias("main"),
                F.min("least").alias("least"), (F.sum("rest") / F.sum("texts")).alias("parts"),
            )
            .where("main.texts < texts")
        )
        first = stored(first.join(groups, ["group", "members"]), "groups")
        # Comparing all texts outside the group's main class with the others takes fewer rows than a split.
        few = F.col("texts") - F.col("main.texts") <= F.greatest(F.lit(FEW), F.col("parts"))
        common = F.col("n") == F.col("all")
        small = first.where(few | ~common if split == SPLITS else few)
        small = small.select(
            "group", "members", "id", "class", "size", "reach",
            (F.col("class") == F.col("main.class")).alias("main"),
        )
        others = small.drop("main").toDF("group", "members", "other", "other_class", "other_size", "other_reach")
        enough = (F.col("size") + F.col("other_size")) * rate - 1e-6
        found.append(
            small.where("not main").join(others, ["group", "members"])
            .where((F.col("class") != F.col("other_class")) & (F.least("reach", "other_reach") >= enough))
            .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))
        )
        found.append(
            first.where(~few & common & (F.col("class") != F.col("least.class")))
            .select(F.least("id", "least.id").alias("a"), F.greatest("id", "least.id").alias("b"))
        )
        crowded = first.where(~few & ~common)
        if split == SPLITS or crowded.isEmpty():
            return reduce(DataFrame.union, found).distinct()
        crowded = crowded.select(
            "group", "id", F.xxhash64("group", "members").alias("next"), F.col("n").alias("after"), "members",
            (F.col("shared") + F.col("weight")).alias("so_far"),
        )
        later = merged.withColumnRenamed("members", "part").join(crowded, ["group", "id"])
        later = later.where("n > after or (n = after and part > members)")
        parts = stored(
            later.select(F.col("next").alias("group"), "id", "class", "size", F.col("so_far").alias("shared"), "part", "weight"), "split"
        )


def _verified(similarity: float):
    @F.arrow_udf(T.BooleanType())
    def verify(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left, right, strict=True)
        words = ((np.frombuffer(a.as_buffer(), "<u4"), np.frombuffer(b.as_buffer(), "<u4")) for a, b in pairs)
        return pa.array([aligned_similarity(a, b, similarity) > 0 for a, b in words], pa.bool_())

    return verify


def near_duplicate_classes(
    docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8
) -> DataFrame:
    """One row (``key``, ``class_id``) for each row of ``docs``.

    ``class_id`` is the smallest key of the texts in the class. Rows with a null key have none.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    given = docs.select(F.col(key).alias("id"), content.alias("text"))
    texts = stored(
        given.select("id", F.unhex(F.md5("text")).alias("digest"), _bands("text").alias("bands")), "sketches"
    )
    different = stored(
        texts.where("id is not null").groupBy("digest")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("bands").alias("bands")),
        "texts",
    )
    members = stored(shared_bands(different), "bands")
    wanted = members.select("id").distinct()
    words = stored(
        given.join(wanted.hint("shuffle_hash"), "id", "left_semi")
        .select("id", _word_hashes("text").alias("words")).groupBy("id").agg(F.min("words").alias("words")),
        "words",
    )

    def verified(pairs: DataFrame) -> DataFrame:
        return (
            stored(pairs, "pairs").join(words.select(F.col("id").alias("a"), F.col("words").alias("left")), "a")
            .join(words.select(F.col("id").alias("b"), F.col("words").alias("right")), "b")
            .where(_verified(similarity)("left", "right")).select("a", "b")
        )

    groups = stored(connected_components(verified(candidate_pairs(members))), "groups")
    crowded = members.where(F.col("n") > FEW).select("id").distinct()
    crowded = stored(
        words.join(crowded, "id", "left_semi").join(groups, F.col("id") == F.col("node"), "left")
        .select("id", "words", F.coalesce("component", "id").alias("class")),
        "crowded",
    )
    class_of = crowded.select("id", "class")
    links = (
        verified(crowded_pairs(crowded, similarity))
        .join(class_of.toDF("a", "a_class"), "a").join(class_of.toDF("b", "b_class"), "b")
        .select(F.col("a_class").alias("a"), F.col("b_class").alias("b"))
    )
    joined = connected_components(links).toDF("joined", "first")
    # Texts that were alone before can be the ends of the new links.
    groups = groups.join(joined, F.col("component") == F.col("joined"), "left").select(
        "node", F.coalesce("first", "component").alias("component")
    ).union(joined.join(groups, F.col("joined") == F.col("node"), "left_anti"))
    classes = stored(
        different.join(groups, F.col("id") == F.col("node"), "left")
        .where("copies > 1 or node is not null")
        .select("digest", F.coalesce("component", "id").alias("class_id")),
        "classes",
    )
    return texts.join(classes, "digest", "left").select(
        F.col("id").alias(key), F.when(F.col("id").isNotNull(), F.coalesce("class_id", "id")).alias("class_id")
    )


def without_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8
) -> DataFrame:
    """The rows of ``docs`` less all but one text of each class, that with the smallest key.

    Rows with a null key or text stay. Texts are told apart by key and content, so different texts with
    one key are judged on their own. Of equal rows, one stays.
    """
    node = F.struct(F.col(key).alias("key"), F.unhex(F.md5(F.col(text))).alias("digest"))
    known = F.col(key).isNotNull() & F.col(text).isNotNull()
    judged = docs.where(known).withColumn("__node", node)
    classes = near_duplicate_classes(judged.select("__node", F.col(text).alias("text")), "__node", "text", similarity)
    others = classes.where("__node <> class_id").select("__node").distinct()
    kept = judged.join(others.hint("shuffle_hash"), "__node", "left_anti")
    again = F.row_number().over(Window.partitionBy("__node").orderBy(F.lit(0)))
    return kept.withColumn("__again", again).where("__again = 1").select(*docs.columns).union(docs.where(~known))
