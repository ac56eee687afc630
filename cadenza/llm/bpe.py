"""Byte-pair encoding with a tokenization automaton, and decoding.

Byte-pair merging cuts a word in exactly one way.  The automaton has tokens as arcs and accepts just
that way.  It starts as a single state that every base symbol leads back to.  Then each merge
``left + right``, by rank, puts in a gadget: after ``left``, the arc ``right`` is barred, and the new
token gets an arc that starts wherever ``left`` may start and leads to a copy of the state behind ``right``.
A copy refers to its original as it stood at that rank, so that each gadget adds one entry to the tables
and the automaton stays as small as the vocabulary.  A word is encoded by following the arcs that
spell it, and decoded by writing out their labels.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadenza.llm.common import in_slices
from cadenza.sources.tables import load

VOCABULARY = "word_bpe_49k.json"
#: Runs of anything but Unicode white space.
_CHUNK = re.compile(r"[^\t-\r \x85\xa0  -     　]+")
#: What is in no text whose letters stand for themselves in any Unicode version and form, and how the vocabulary's makers cut such a text into words.
_NOT_LATIN = re.compile(r"[^\t-\r -~À-ÖØ-öø-įı-ſ]")
_LATIN_WORD = re.compile(r"[a-zß-öø-ſ]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^\t-\r a-z0-9ß-öø-ſ]+")
#: The vocabulary writes bytes as letters: visible Latin-1 characters as themselves, the other bytes by order from U+0100 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SYMBOLS = {byte: 256 + k for k, byte in enumerate(sorted({*range(256)} - {*_SHOWN}))}


class Recent(dict):
    """What ``make`` gives for the keys met most recently: up to ``keep`` new ones and as many older ones."""

    def __init__(self, make: Callable, keep: int):
        super().__init__()
        self.make, self.keep, self.old = make, keep, {}

    def __missing__(self, key):
        found = self.old.get(key)
        if found is None:
            found = self.make(key)
        if len(self) >= self.keep:
            self.old = dict(self)
            self.clear()
        self[key] = found
        return found


class MergeAutomaton:
    """The automaton of a list of merges over the tokens ``ids``; ``suffix`` ends a word's last token."""

    def __init__(self, ids: dict[str, int], merges: list[tuple[str, str]], suffix: str = ""):
        self.suffix = suffix
        #: The tokens that have an arc: base symbols first, then what the gadgets add.
        self.ids = {token: k for token, k in ids.items() if len(token.removesuffix(suffix)) < 2}
        size = 1 + max(ids.values())
        #: Barred arcs: the rank from which on a token may not follow another one.
        self.barred: dict[tuple[int, int], int] = {}
        #: For each token the rank of its gadget (0: base symbol), the token whose state it copies and the one whose start it shares.
        self.made, self.state, self.start = [0] * size, [0] * size, [0] * size
        for rank, (left, right) in enumerate(merges, 1):
            if left in self.ids and right in self.ids:
                self._put_gadget(rank, ids[left], ids[right], left + right, ids[left + right])
        #: What is read where a word ends, so that a word's last token differs from others as in the vocabulary.
        self.end = "\0" if suffix else ""
        labels = {token.removesuffix(suffix) + self.end if suffix and token.endswith(suffix) else token: k for token, k in self.ids.items()}
        #: The label of every arc with its token, and -1 for what only begins a label: a word is read up to where no label goes on.
        self.arcs = dict.fromkeys((label[:k] for label in labels for k in range(1, len(label))), -1) | labels
        self.open = Recent(lambda step: self.follows(*step), 1 << 18)

    def _put_gadget(self, rank: int, left: int, right: int, label: str, merged: int) -> None:
        """Add one merge.  Where ``right`` cannot follow ``left``, the merge never happens and adds nothing."""
        if self.follows(left, right):
            self.barred[left, right] = rank
            self.made[merged], self.state[merged], self.start[merged] = rank, right, left
            self.ids[label] = merged

    def follows(self, token: int, after: int) -> bool:
        """Whether the state behind ``token`` has the arc ``after``.

        Looks through the originals of both, each as it stood when it was copied.  Of overlapping equal pairs
        the left one merges first, so a gadget also bars the start that its own token takes.
        """
        made, until = self.made, math.inf
        while self.barred.get((token, after), until) >= until:
            if made[token] > made[after]:
                until = min(until, made[token])
                token = self.state[token]
            elif made[after]:
                until = min(until, made[after] + 1)
                after = self.start[after]
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        """The tokens of one word.

        Tries long arcs first and steps back where none goes on.  Only one path leads to any place in the word, so
        a place that was left once is never tried again, and the time is proportional to the word's length.
        """
        word += self.end
        arcs, open_, size = self.arcs, self.open, len(word)
        if (whole := arcs.get(word, -1)) >= 0:
            return [whole]
        #: Nothing starts at the end mark, so no token may stop before it.
        mark = size - 1 if self.end else -1
        #: The tokens, and where each of them starts.
        path: list[int] = []
        starts: list[int] = []
        closed: set[int] = set()
        at = to = 0
        while at < size:
            if not to:
                to = at + 1
                while to <= size and word[at:to] in arcs:
                    to += 1
            while (to := to - 1) > at:
                token = arcs[word[at:to]]
                if token >= 0 and to != mark and to not in closed and (not path or open_[path[-1], token]):
                    path.append(token)
                    starts.append(at)
                    at, to = to, 0
                    break
            else:
                if not path:
                    raise ValueError("the vocabulary lacks a base symbol of this word")
                closed.add(at)
                path.pop()
                at, to = starts.pop(), at
        return path


class WordEncoder:
    """Cuts texts into words as a vocabulary file says, and encodes them; up to ``keep`` words and runs of text are remembered."""

    def __init__(self, content: str, keep: int = 1 << 17):
        model = (parts := json.loads(content))["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.apart = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        tokenizer = Tokenizer.from_str(json.dumps(parts | {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": []}))
        self.normalize, self.cut = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.words = Recent(lambda word: tuple(self.automaton.encode(word)), keep)
        self.latin = Recent(self._latin, keep)
        self.chunks = Recent(self._chunk, keep)

    def _latin(self, word: str) -> tuple[int, ...]:
        return tuple(self.automaton.encode(word if word.isascii() else word.encode().decode("latin-1").translate(_SYMBOLS)))

    def _chunk(self, chunk: str) -> tuple[int, ...]:
        words = [word for word, _ in self.cut(self.normalize(chunk))]
        return self.words[words[0]] if len(words) == 1 else tuple(chain.from_iterable(map(self.words.__getitem__, words)))

    def _pieces(self, part: str) -> Iterator[tuple[int, ...]]:
        """The tokens of text without special tokens, by word or by run of text."""
        if _NOT_LATIN.search(part):
            return map(self.chunks.__getitem__, _CHUNK.findall(part))
        return map(self.latin.__getitem__, _LATIN_WORD.findall(part.lower()))

    def encode(self, text: str) -> np.ndarray:
        """The tokens of a whole text; strings of special tokens in it are those tokens."""
        parts = self.apart.split(text) if self.apart else [text]
        found = [[(self.special[part],)] if k % 2 else self._pieces(part) for k, part in enumerate(parts)]
        return np.fromiter(chain.from_iterable(chain.from_iterable(found)), np.int32)


@lru_cache(1)
def _encoder(content: str) -> WordEncoder:
    return WordEncoder(content)


@lru_cache(1)
def _labels(content: str) -> list[str | None]:
    parts = json.loads(content)
    ids = parts["model"]["vocab"] | {token["content"]: token["id"] for token in parts["added_tokens"]}
    labels = [None] * (1 + max(ids.values()))
    for label, k in ids.items():
        labels[k] = label
    return labels


def share_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """A vocabulary file, read where the job is planned and sent to all tasks; its size depends on no data.

    Without ``path`` the file is taken from the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column, vocabulary: Broadcast) -> Column:
    """The token ids of each whole text, as an array; a null or empty text, or one of blanks, has none."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(vocabulary.value)
        for texts in in_slices(batches):
            found = [encoder.encode(t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found) if found else [], pa.int32()))

    return ids.asNondeterministic()(text)


def decode(ids: Column, vocabulary: Broadcast) -> Column:
    """The labels of each array's tokens, joined by blanks; a null array gives an empty text.  Null and unknown ids add nothing."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = _labels(vocabulary.value)
        for arrays in in_slices(batches):
            found = []
            for tokens in arrays:
                at = tokens.values.drop_null().to_numpy() if tokens.is_valid else np.zeros(0, np.int64)
                found.append(" ".join(filter(None, map(labels.__getitem__, at[(at >= 0) & (at < len(labels))].tolist()))))
            yield pa.array(found, pa.string())

    return text(ids)


def word_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's number of word-piece tokens, with digests of the tokens and of the text they decode to."""
    vocabulary = share_vocabulary(spark)
    found = load(spark, base_dir, "documents").select("doc_id", encode(F.col("text"), vocabulary).alias("ids"))
    found = found.select("doc_id", "ids", decode(F.col("ids"), vocabulary).alias("decoded"))
    return found.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
