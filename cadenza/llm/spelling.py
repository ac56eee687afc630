"""Spelling variants of words, found by walking a trie that is stored as a table.

The trie's edges lead from each beginning of a word to the beginnings that are one letter longer.  States
(word, position, node, edited) are joined with the edges level by level.  A state that was not edited yet
sits on its own word's path; it may leave out a letter or take an edge with another letter, and from then on only
matching edges lead on.  An edited state that has used up its word on the last node of another one
has found a neighbour.

Near the root nearly every letter has an edge.  So words are also stored backwards, and edits are made only in
the second half of either form, where the trie has few branches.
"""

from __future__ import annotations

from functools import reduce
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.common import materialise

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column) -> Column:
    """The longest runs of Latin letters in ``text``, with A-Z in lower case; null has none."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def _node(text: Column | str, size: Column | int) -> Column:
    """The trie node of the first ``size`` letters.  Found neighbours are compared letter by letter, so equal hashes do no harm."""
    return F.xxhash64("backwards", F.substring(text, F.lit(1), size))


def _edges(forms: DataFrame, lowest: int) -> DataFrame:
    """The trie's edges below depth ``lowest``: (``depth``, ``node``, ``letter``, ``next``)."""
    at = forms.select("text", "backwards", F.explode(F.sequence(F.lit(lowest), F.char_length("text") - 1)).alias("depth"))
    return at.select("depth", _node("text", F.col("depth")).alias("node"), F.substring("text", F.col("depth") + 1, F.lit(1)).alias("letter"),
                     _node("text", F.col("depth") + 1).alias("next")).distinct()


def _trie_neighbours(words: DataFrame, shortest: int, longest: int) -> DataFrame:
    """Pairs (``word``, ``n``, ``near``, ``near_n``) found by edits that leave out or replace a letter of ``word``."""
    forms = words.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
    forms = materialise(forms.withColumn("text", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word"))), "spelling")
    lowest = shortest // 2
    edges = materialise(_edges(forms, lowest).repartition("node").sortWithinPartitions("depth"), "spelling")
    size = F.char_length("text")
    # Forwards the edit is at or after the middle, backwards before it.
    middle = F.when(F.col("backwards"), F.ceil(size / 2)).otherwise(F.floor(size / 2))
    frontier, found = None, []
    for level in range(lowest, longest):
        own = forms.where((middle <= level) & (size > level)).select("text", "n", "backwards", _node("text", F.lit(level)).alias("node"), F.lit(False).alias("edited"))
        states = own if frontier is None else own.unionByName(frontier)
        letter = F.substring("text", level + 1, 1)
        near = edges.where(F.col("depth").between(level - 1, level)).drop("depth")
        moved = (states.withColumn("wanted", letter).join(near, "node").where(F.col("edited") == (F.col("wanted") == F.col("letter")))
                 .select("text", "n", "backwards", F.col("next").alias("node")))
        left_out = own.select("text", "n", "backwards", "node")
        reached = materialise(moved.unionByName(left_out).withColumn("edited", F.lit(True)), "spelling")
        found.append(reached.where(size == level + 1))
        frontier = reached.where(size > level + 1)
    last = forms.select(_node("text", F.char_length("text")).alias("node"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    ended = reduce(DataFrame.unionByName, found).withColumn("word", F.when(F.col("backwards"), F.reverse("text")).otherwise(F.col("text")))
    return ended.join(last, "node").select("word", "n", "near", "near_n").where(F.levenshtein("word", "near", 1) == 1)


@F.arrow_udf(T.BooleanType())
def _one_apart(longer: pa.Array, other: pa.Array) -> pa.Array:
    """Whether deleting or replacing one letter of the first word gives the second, in time proportional to their length."""
    found = []
    for a, b in zip(longer.to_pylist(), other.to_pylist()):
        same = len(commonprefix((a, b)))
        found.append(a != b and a[same + 1:] == b[same + (len(a) == len(b)):])
    return pa.array(found, pa.bool_())


def _half_neighbours(words: DataFrame, longest: int) -> DataFrame:
    """Pairs like those of the trie, of which the longer word has over ``longest`` letters: one of its halves is part of both."""
    size = F.char_length("word")
    half = F.floor(F.col("size") / 2).cast("int")
    longer = words.where(size > longest).select("word", "n", size.alias("size"))
    longer = longer.select("word", "n", "size", F.posexplode(F.array(F.xxhash64(F.substring("word", F.lit(1), half)), F.xxhash64(F.substring("word", half + 1, F.col("size"))))).alias("side", "half"))
    other = words.where(size >= longest).select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.array(size, size + 1)).alias("size"))
    start = half + 1 - (F.col("size") - F.char_length("near"))
    other = other.select("near", "near_n", "size", F.posexplode(F.array(F.xxhash64(F.substring("near", F.lit(1), half)), F.xxhash64(F.substring("near", start, F.col("size"))))).alias("side", "half"))
    pairs = longer.join(other, ["size", "side", "half"]).select("word", "n", "near", "near_n")
    return pairs.where(_one_apart("word", "near"))


def near_words(words: DataFrame, *, deepest: int = 48) -> DataFrame:
    """All pairs (``word``, ``n``, ``near``, ``near_n``) of words that differ by one inserted, deleted or replaced letter.

    ``words`` holds each ``word`` once, with ``n``.  The trie is ``deepest`` levels deep; longer words are
    looked up by their halves.  Every pair comes in both orders.
    """
    size = F.char_length("word")
    shortest, deep, longest = words.agg(F.min(size), F.max(F.when(size <= deepest, size)), F.max(size)).first()
    none = words.limit(0).select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n"))
    if not longest:
        return none
    pairs = none
    if deep:
        pairs = _trie_neighbours(words.where(size.between(1, deepest)), max(1, shortest), deep)
    if longest > deepest:
        pairs = pairs.unionByName(_half_neighbours(words, deepest))
    turned = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.unionByName(turned).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's ``form`` to the last one: (``word``, ``root``).  Every step at least doubles what is known of the way."""
    ways = materialise(forms.where("form is not null").select("word", F.col("form").alias("root")), "spelling")
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        on = materialise(ways.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("on")), "spelling")
        ways = on.drop("on")
        if on.where("on").isEmpty():
            return ways


def spelling_variants(words: DataFrame, *, shortest: int = 5, least: int = 3, ratio: int = 2, deepest: int = 48) -> DataFrame:
    """Group the spellings of words: (``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``).

    ``words`` has one row for each occurrence, in column ``word``; those under ``shortest`` letters or ``least`` occurrences are
    left out, and so are nulls.  A word's ``form`` is its most frequent near word (of equal ones the first by code points)
    if that has at least ``ratio`` times the word's occurrences; ``root`` is the end of the chain of forms.
    """
    counts = words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    counts = materialise(counts, "spelling")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(counts, deepest=deepest).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    taken = -F.col("best.rank") >= ratio * F.col("n")
    forms = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(taken, F.col("best.form")).alias("form"), F.when(taken, -F.col("best.rank")).alias("form_n"))
    forms = materialise(forms, "spelling")
    return forms.join(_roots(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
