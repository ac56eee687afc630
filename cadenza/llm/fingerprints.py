"""Document fingerprints by locally consistent parsing.

A text is cut into phrases by deterministic coin tossing: each symbol is labelled by how it differs from
the one before, the labels are shortened the same way until few remain, and a phrase starts at each
local maximum.  Phrases get names from their content and are parsed again as symbols.  Where a phrase
starts depends on a few neighbours only, so equal passages get equal phrases, but for their ends, wherever
they stand.  A fingerprint keeps the smallest phrase name of each of 64 classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLASSES = 64
#: Phrases of this level and above are kept: two rounds of parsing give phrases of about ten characters.
LEVEL = 2


def _toss(before: np.ndarray, own: np.ndarray) -> np.ndarray:
    """One coin toss: twice the lowest bit place where two symbols differ, plus that bit, plus 1; equal ones 0."""
    differ = before ^ own
    lowest = differ & (~differ + own.dtype.type(1))
    label = 1 + 2 * np.bitwise_count(lowest - own.dtype.type(1)).astype(np.uint8) + ((own & lowest) != 0)
    return np.where(differ == 0, 0, label).astype(np.uint8)


_BYTE_TOSS = _toss(np.repeat(np.arange(256, dtype=np.uint64), 256), np.tile(np.arange(256, dtype=np.uint64), 256))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _phrase_starts(symbols: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Where phrases start; ``heads`` are the places at which texts start."""
    if symbols.dtype == np.uint8:
        labels = symbols
        tosses = 4
    else:
        labels = np.concatenate(([np.uint8(255)], _toss(symbols[:-1], symbols[1:])))
        tosses = 3
    labels[heads] = 255
    for _ in range(tosses):
        pairs = labels[:-1].astype(np.uint16) << 8
        pairs |= labels[1:]
        labels = np.concatenate((labels[:1], _BYTE_TOSS[pairs]))
        labels[heads] = 255
    peak = np.ones(len(labels), bool)
    peak[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    peak[-1] = len(labels) == 1
    peak[np.minimum(heads + 1, len(peak) - 1)] = False
    peak[heads] = True
    return np.flatnonzero(peak)


def fingerprints_of(texts: list[str]) -> np.ndarray:
    """Fingerprints of several texts at once: one row of 64 16-bit values each, 0 where a class is empty."""
    raw = [t.encode() for t in texts]
    sizes = np.array([len(r) for r in raw])
    kept = np.full((len(texts), CLASSES), np.iinfo(np.uint64).max)
    owners = np.flatnonzero(sizes)
    heads = np.concatenate(([0], np.cumsum(sizes[owners])[:-1])).astype(np.int64)
    symbols = np.frombuffer(b"".join(raw), np.uint8).copy()
    level = 0
    while len(owners):
        starts = _phrase_starts(symbols.copy(), heads)
        place = np.arange(len(symbols), dtype=np.uint64)
        lengths = np.diff(np.append(starts, len(symbols)))
        place -= np.repeat(starts.astype(np.uint64), lengths)
        symbols = _mixed(np.add.reduceat(_mixed(symbols + (place + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)), starts))
        heads = np.searchsorted(starts, heads)
        counts = np.diff(np.append(heads, len(symbols)))
        level += 1
        whole = counts == 1
        rows = np.repeat(owners, counts)
        keep = np.repeat(whole | (level >= LEVEL), counts)
        np.minimum.at(kept, (rows[keep], (symbols[keep] % np.uint64(CLASSES)).astype(np.int64)), symbols[keep] >> np.uint64(6))
        symbols = symbols[np.repeat(~whole, counts)]
        owners, counts = owners[~whole], counts[~whole]
        heads = np.concatenate(([0], np.cumsum(counts)[:-1])).astype(np.int64)
    return np.where(kept == np.iinfo(np.uint64).max, 0, 1 + kept % np.uint64(65535)).astype(np.uint16)


@F.arrow_udf(T.StringType())
def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A text's fingerprint as 256 hexadecimal digits.  A null text counts as empty: all digits are 0."""
    for texts in batches:
        out, group, held = [], [], 0
        for k, text in enumerate(texts, 1):
            group.append(text.as_py() or "")
            held += len(group[-1])
            if held > 1 << 20 or k == len(texts):
                out += [row.tobytes().hex() for row in fingerprints_of(group)]
                group, held = [], 0
        yield pa.array(out, pa.string())


@F.arrow_udf(T.DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of phrases that two fingerprinted texts have in common, 0 to 1; 1 for two empty texts, null for a null."""
    both = [np.frombuffer(bytes.fromhex("".join(x or "0" * 4 * CLASSES for x in side.to_pylist())), np.uint16).reshape(-1, CLASSES)
            for side in (a, b)]
    filled = ((both[0] > 0) | (both[1] > 0)).sum(1)
    shared = ((both[0] == both[1]) & (both[0] > 0)).sum(1)
    values = np.where(filled > 0, shared / np.maximum(filled, 1), 1.0)
    missing = np.array([x is None or y is None for x, y in zip(a.to_pylist(), b.to_pylist())], bool)
    return pa.array(values, pa.float64(), mask=missing)
