"""Neighbours and roots of words against brute force; all words are made up."""

import random
from collections import Counter

import pytest

from cadenza.llm.spelling import letter_runs, near_words, spelling_variants


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def variants(counts, ratio=2):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= ratio * counts[w] else None for w, v in best.items()}
    found = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        found[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return found


@pytest.mark.parametrize("deepest", [48, 6])
def test_variants_as_by_brute_force(spark, deepest):
    """With a trie of six levels most words are looked up by their halves."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abé") for _ in range(rng.randrange(1, 10))) for _ in range(1500)]
    words += ["x" * n for n in range(1, 12) for _ in range(n)]
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 3 and n >= 2}
    rows = spark.createDataFrame([(w,) for w in words] + [(None,)], "word string")
    found = spelling_variants(rows, shortest=3, least=2, deepest=deepest).collect()
    assert {r.word: tuple(r)[1:] for r in found} == variants(counts)


def test_very_long_words(spark):
    long = "ab" * 20_000
    words = [(long, 9), (long[1:], 4), (long[:500] + "x" + long[501:], 1), (long[:-3], 5), ("c", 1), ("cd", 2)]
    pairs = near_words(spark.createDataFrame(words, "word string, n long")).select("n", "near_n").collect()
    assert {tuple(r) for r in pairs} == {(9, 4), (4, 9), (9, 1), (1, 9), (1, 2), (2, 1)}


def test_runs_and_no_words(spark):
    texts = spark.createDataFrame([("Ünder-the_ÉTÉ 1a",), (None,), ("",)], "text string")
    assert [r[0] for r in texts.select(letter_runs(texts.text)).collect()] == [["Ünder", "the", "ÉtÉ", "a"], None, []]
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
