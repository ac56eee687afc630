"""Word-piece tokens against the tokenizers library, and decoding; all texts are made up."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadenza.llm import bpe
from cadenza.llm.bpe import MergeAutomaton


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


def odd_texts():
    rng = random.Random(1)
    texts = ["".join(rng.choice("aaabbeinthsro01 '.,-\tABCXÀéßİΣςñü日本語́\x1c\x85​　½<|>") for _ in range(rng.randrange(40))) for _ in range(3000)]
    texts += [letter * n for letter in "ahox!=-" for n in range(1, 40)]
    return texts + ["a<|endoftext|>b <|STARTOFTEXT|> <|startoftext|>é", "can't 'tis I'LL", "", " \n", "x" * 100_000, " " * 100_000 + "a"]


def test_tokens_and_text_as_the_library_gives(spark, library):
    texts = odd_texts()
    vocabulary = bpe.share_vocabulary(spark)
    docs = spark.createDataFrame([*enumerate(texts), (len(texts), None)], "id long, text string").repartition(4)
    found = docs.withColumn("ids", bpe.encode(F.col("text"), vocabulary)).withColumn("decoded", bpe.decode(F.col("ids"), vocabulary))
    got = {r.id: (r.ids, r.decoded) for r in found.collect()}
    wanted = [e.ids for e in library.encode_batch(texts + [""], add_special_tokens=False)]
    assert got == {k: (ids, library.decode(ids, skip_special_tokens=False)) for k, ids in enumerate(wanted)}
    assert docs.limit(0).select(bpe.encode(F.col("text"), vocabulary)).count() == 0


def test_odd_ids_decode_to_nothing(spark):
    rows = spark.createDataFrame([(None,), ([],), ([-1, 10**9, None],)], "ids array<int>")
    assert [r[0] for r in rows.select(bpe.decode(F.col("ids"), bpe.share_vocabulary(spark))).collect()] == ["", "", ""]


def test_automaton_cuts_words_as_merging_does():
    """Random merges, among them overlapping equal pairs, against merging by rank."""
    rng = random.Random(2)
    for _ in range(60):
        tokens, merges = ["a", "b", "c"], []
        while len(merges) < 12:
            pair = (rng.choice(tokens), rng.choice(tokens))
            if "".join(pair) not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
        automaton = MergeAutomaton({t: k for k, t in enumerate(tokens)}, merges)
        for _ in range(60):
            word = "".join(rng.choice("aab" if rng.random() < 0.5 else "abc") for _ in range(rng.randrange(1, 14)))
            parts = list(word)
            for left, right in merges:
                k = 0
                while k < len(parts) - 1:
                    if (parts[k], parts[k + 1]) == (left, right):
                        parts[k:k + 2] = [left + right]
                    k += 1
            assert [tokens[t] for t in automaton.encode(word)] == parts
