"""Benchmark decontamination: test items found in training text by a generalised suffix automaton.

Words are runs of letters and digits: ``A``-``Z`` count as lower case, every other ASCII character
separates words and characters beyond ASCII belong to them.  The automaton holds every word
sequence that lies inside one item.  Each document is streamed through it once, tracking the
length of the longest item passage that ends at the current word; a passage counts when it reaches
the length limit, or the coverage limit of an item too short for that.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.common import materialise
from cadenza.sources.tables import load

#: Byte translation that lower-cases A-Z and turns every separator into a blank.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
              for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Size of the table of adjacent word pairs; a power of two.
_PAIRS = 1 << 20

MATCH_TYPE = "struct<n_words:bigint,hits:array<int>,items:array<string>>"
_ARROW_MATCH = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])


def words_of(text: str) -> list[bytes]:
    """The normalised words of a text, as UTF-8."""
    return text.encode().translate(_FOLD).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of test items.

    ``windows`` lists, for a state, the passages that count when they end there: their length and
    item.  ``above`` links a state to the nearest one with windows among itself and its suffixes.
    """

    def __init__(self, items: list[tuple[str, str]], length: int, coverage: float):
        self.vocabulary: dict[bytes, int] = {}
        self.moves: dict[int, int] = {}
        self.span, self.link = [0], [-1]
        self.windows: dict[int, dict[tuple[int, str], None]] = {}
        texts = []
        for name, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)]
            if words:
                texts.append((name, words, min(length, max(1, math.ceil(coverage * len(words))))))
        self.radix = max(1, len(self.vocabulary))
        self.shortest = min((need for _, _, need in texts), default=0)
        edges: list[dict[int, int]] = [{}]
        for _, words, _ in texts:
            self._insert(edges, words)
        for state, out in enumerate(edges):
            for word, target in out.items():
                self.moves[state * self.radix + word] = target
        self.pairs = np.zeros(_PAIRS, bool)
        for name, words, need in texts:
            ids = np.array(words, np.int64)
            self.pairs[self._pair(ids)] = True
            self._mark(name, words, need)
        self.above = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.span.__getitem__):
            self.above[state] = state if state in self.windows else self.above[self.link[state]]

    def _insert(self, edges: list[dict[int, int]], words: list[int]) -> None:
        last = 0
        for word in words:
            if word in edges[last]:
                last = self._suffix(edges, last, word)
                continue
            state, walk = self._state(edges, self.span[last] + 1, {}), last
            while walk >= 0 and word not in edges[walk]:
                edges[walk][word] = state
                walk = self.link[walk]
            self.link[state] = self._suffix(edges, walk, word) if walk >= 0 else 0
            last = state

    def _suffix(self, edges: list[dict[int, int]], state: int, word: int) -> int:
        """The state of exactly ``state``'s longest passage plus ``word``, split off if it shares one."""
        target = edges[state][word]
        if self.span[target] == self.span[state] + 1:
            return target
        own = self._state(edges, self.span[state] + 1, dict(edges[target]))
        self.link[own], self.link[target] = self.link[target], own
        while state >= 0 and edges[state].get(word) == target:
            edges[state][word] = own
            state = self.link[state]
        return own

    def _state(self, edges: list[dict[int, int]], span: int, out: dict[int, int]) -> int:
        edges.append(out)
        self.span.append(span)
        self.link.append(0)
        return len(edges) - 1

    def _mark(self, name: str, words: list[int], need: int) -> None:
        state = 0
        for end, word in enumerate(words, 1):
            state = self.moves[state * self.radix + word]
            if end >= need:
                holder = state
                while self.span[self.link[holder]] >= need:
                    holder = self.link[holder]
                self.windows.setdefault(holder, {})[need, name] = None

    def _pair(self, ids: np.ndarray) -> np.ndarray:
        return (ids[:-1] * 0x9E3779B1 + ids[1:]) & (_PAIRS - 1)

    def _stretches(self, ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches of words long enough to hold a counted passage, all of whose pairs occur in items."""
        good = ids >= 0
        if self.shortest > 1:
            good = good[:-1] & good[1:] & self.pairs[self._pair(ids)]
        breaks = np.flatnonzero(np.concatenate(([True], ~good, [True])))
        lengths = np.diff(breaks) - 1
        extra = int(self.shortest > 1)
        for k in np.flatnonzero(lengths >= max(1, self.shortest - extra)):
            yield int(breaks[k]), int(breaks[k] + lengths[k] + extra)

    def match(self, words: list[bytes], hit: np.ndarray, names: set[str]) -> None:
        """Mark in ``hit`` the words inside counted passages and add their items to ``names``."""
        if not self.shortest or len(words) < self.shortest:
            return
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        moves, link, span, radix = self.moves, self.link, self.span, self.radix
        for start, end in self._stretches(ids):
            state = length = 0
            for at, word in enumerate(ids[start:end].tolist(), start):
                while state and state * radix + word not in moves:
                    state = link[state]
                    length = span[state]
                state = moves.get(state * radix + word, 0)
                length = length + 1 if state else 0
                if length >= self.shortest:
                    self._count(state, length, at, hit, names)

    def _count(self, state: int, length: int, at: int, hit: np.ndarray, names: set[str]) -> None:
        state = self.above[state]
        while state:
            for need, name in self.windows[state]:
                if need <= length:
                    hit[at - need + 1:at + 1] = True
                    names.add(name)
            state = self.above[self.link[state]]


def _runs(hit: np.ndarray) -> np.ndarray:
    """Start and end (exclusive) of each run of marked words, flattened."""
    return np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))


def _matcher(shared):
    @F.arrow_udf(MATCH_TYPE)
    def match(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = shared.value
        for texts, earlier in batches:
            rows = []
            for text, before in zip(texts, earlier):
                words = words_of(text.as_py() or "")
                hit, names = np.zeros(len(words), bool), set()
                if before.is_valid:
                    before = before.as_py()
                    names.update(before["items"])
                    for start, end in zip(before["hits"][::2], before["hits"][1::2]):
                        hit[start:end] = True
                automaton.match(words, hit, names)
                rows.append((len(words), _runs(hit) if names else (), sorted(names)))
            yield pa.array([dict(zip(("n_words", "hits", "items"), r)) for r in rows], _ARROW_MATCH)

    return match


def find_items(docs: DataFrame, items: DataFrame, *, column: str = "match", length: int = 10, coverage: float = 1.0,
               text: str = "text", item_id: str = "item_id", item_text: str = "text",
               words_at_once: int = 100_000) -> DataFrame:
    """Add ``column``: a document's word count, hit word runs and the ids of the items found.

    A passage counts when it has ``length`` words, or ``coverage`` of the words of an item for which
    that is fewer.  Item sets beyond ``words_at_once`` words are matched in blocks, one pass over the
    documents each, so the automaton's memory is bounded.  Null and empty texts have no words; null
    and empty items match nothing; a null item id is reported as the empty string.
    """
    spark = docs.sparkSession
    items = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("name"),
                         F.col(item_text).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / (4 * words_at_once)))
    docs = docs.withColumn(column, F.lit(None).cast(MATCH_TYPE))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(ItemAutomaton([tuple(r) for r in part], length, coverage))
        docs = docs.withColumn(column, _matcher(shared)(F.col(text), F.col(column)))
        if block + 1 < blocks:
            docs = materialise(docs, "decontaminate")
    return docs


@F.arrow_udf(T.StringType())
def _cut(texts: pa.Array, hits: pa.Array) -> pa.Array:
    """Each text without its hit word runs; the text between kept words stays as it is."""
    out = []
    for text, runs in zip(texts.to_pylist(), hits.to_pylist()):
        if text is None:
            out.append(None)
            continue
        spans = [m.span() for m in _WORD.finditer(text)]
        kept, at = [], 0
        for start, end in zip(runs[::2], runs[1::2]):
            kept.append(text[at:spans[start][0]])
            at = spans[end - 1][1]
        out.append("".join([*kept, text[at:]]))
    return pa.array(out, pa.string())


def remove_items(docs: DataFrame, items: DataFrame, *, text: str = "text", **options) -> DataFrame:
    """The documents with every counted item passage cut from ``text``; the columns stay the same.

    Documents without such passages, null texts included, are returned unchanged.  A document that
    held nothing else than test items is dropped.  ``options`` are those of :func:`find_items`.
    """
    column = "_cadenza_match"
    found = find_items(docs, items, column=column, text=text, **options)
    hits = F.col(f"{column}.hits")
    clean = _cut(F.when(F.size(hits) > 0, F.col(text)), hits)
    emptied = (F.size(hits) == 2) & (F.get(hits, F.lit(1)) - F.get(hits, F.lit(0)) == F.col(f"{column}.n_words"))
    return found.where(~emptied).withColumn(text, F.coalesce(clean, F.col(text))).select(*docs.columns)


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and a digest of the items found."""
    docs = load(spark, base_dir, "documents").select("doc_id", "text")
    found = find_items(docs, load(spark, base_dir, "benchmark"))
    hits = F.col("match.hits")
    ends = F.transform(hits, lambda at, k: F.when(k % 2 == 0, -at).otherwise(at))
    n_hit = F.aggregate(ends, F.lit(0).cast("bigint"), lambda total, at: total + at)
    return found.select(
        "doc_id", F.col("match.n_words").alias("n_words"), n_hit.alias("n_hit"),
        F.size("match.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("match.items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))
