"""Token counts by section, from one encoding of the whole document.

Encoding sections one by one gives other tokens than the document has in training.  Here each
document is encoded once; the tokens' spans are then joined to the sections' spans, and a token that
crosses a boundary goes to one section by a stated rule.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources.tables import load

RANKS = "byte_bpe_50k.tiktoken"
#: How the vocabulary's makers split text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The pattern steps back once for each blank of a run, which a run of a million does not survive.
_LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}+")
RULES = ("first", "last", "largest")


class TextEncoder:
    """Encodes whole texts, whatever runs of white space they hold."""

    def __init__(self, merges: dict[bytes, int]):
        make = lambda pattern: tiktoken.Encoding("cadenza", pat_str=pattern, mergeable_ranks=merges, special_tokens={}).encode_ordinary
        self.words, self.blanks = make(PATTERN), make(r"\s+")

    def encode(self, text: str) -> list[int]:
        """The tokens of a text.  Of a run of blanks before a word, all but the last one make a piece by themselves."""
        found, done = [], 0
        for run in _LONG_BLANKS.finditer(text):
            end = run.end() - (run.end() < len(text))
            found += self.words(text[done:run.start()]) + self.blanks(text[run.start():end])
            done = end
        return found + self.words(text[done:])


def encoding(ranks: bytes) -> tuple[TextEncoder, np.ndarray]:
    """An encoder for a rank file's content, and the bytes of each of its tokens."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(merges.values()) + 1, np.int64)
    sizes[list(merges.values())] = [len(token) for token in merges]
    return TextEncoder(merges), sizes


def line_starts(raw: np.ndarray) -> np.ndarray:
    """Byte offsets at which the lines of a UTF-8 text start; a line keeps its line break."""
    starts = np.concatenate(([0], np.flatnonzero(raw == 10) + 1))
    return starts[starts < len(raw)]


def attribute(ends: np.ndarray, starts: np.ndarray, rule: str) -> tuple[np.ndarray, int]:
    """Tokens per section and the number of crossing tokens.

    ``ends`` are the tokens' ends and ``starts`` the sections' ascending starts, from 0 on.  A crossing token
    belongs to the section of its first or last byte, or to the one that holds most of it (of equal
    ones the first).
    """
    first = np.searchsorted(starts, np.concatenate(([0], ends[:-1])), "right") - 1
    last = np.searchsorted(starts, ends - 1, "right") - 1
    crossing = np.flatnonzero(first != last)
    owner = last if rule == "last" else first
    if rule == "largest":
        for k in crossing:
            cuts = np.concatenate(([ends[k - 1] if k else 0], starts[first[k] + 1:last[k] + 1], [ends[k]]))
            owner[k] = first[k] + int(np.diff(cuts).argmax())
    return np.bincount(owner, minlength=len(starts)), len(crossing)


def section_tokens(docs: DataFrame, *, text: str = "text", starts: Column | None = None, rule: str = "largest",
                   ranks: str | None = None, column: str = "tokens") -> DataFrame:
    """Add ``column``: struct of ``n_tokens``, ``n_crossing`` and ``by_section``, the tokens of each section.

    ``starts`` holds the code points at which sections start, in ascending order from 0 on; without it (or where it is null)
    each line is a section.  Starts beyond the text give sections without tokens.  ``ranks`` is the path of a rank file on the machine that plans the
    job, by default in the folder that TOKENIZER_DIR names.  Null and empty texts have no tokens.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("struct<n_tokens:bigint,n_crossing:bigint,by_section:array<bigint>>")
    def count(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder, sizes = encoding(shared.value)
        for texts, bounds in batches:
            totals, crossings, parts = [], [], []
            for text, bound in zip(texts, bounds):
                text = text.as_py() or ""
                raw = np.frombuffer(text.encode(), np.uint8)
                if bound.is_valid:
                    at = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
                    sections = at[np.minimum(np.array(bound.as_py(), np.int64), len(at) - 1)]
                else:
                    sections = line_starts(raw)
                ends = np.cumsum(sizes[np.array(encoder.encode(text), np.int64)])
                own, crossing = attribute(ends, sections, rule) if len(ends) else (np.zeros(len(sections), np.int64), 0)
                totals.append(len(ends))
                crossings.append(crossing)
                parts.append(own)
            yield pa.StructArray.from_arrays(
                [pa.array(totals, pa.int64()), pa.array(crossings, pa.int64()), pa.array(parts, pa.list_(pa.int64()))],
                names=["n_tokens", "n_crossing", "by_section"])

    return docs.withColumn(column, count(F.col(text), F.lit(None).cast("array<int>") if starts is None else starts))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, in all and for each of its lines."""
    found = section_tokens(load(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "tokens.n_tokens", "tokens.n_crossing", F.size("tokens.by_section").alias("n_lines"),
                        F.col("tokens.by_section").alias("line_tokens"))
