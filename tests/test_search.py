"""Searches without a SQL twin, checked against brute-force Python over the same files."""

import json
import os

import pyarrow.parquet as pq
import pytest
import regex

from cadenza.functions.text import porter_stem
from cadenza.plans import search
from tests.conftest import data_dir

# Word and stem pairs from the examples of Porter's 1980 paper, plus the query terms.
STEMS = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat", "feed": "feed",
    "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor", "sing": "sing",
    "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop", "tanned": "tan",
    "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail", "filing": "file",
    "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit", "rational": "ration",
    "digitizer": "digit", "operator": "oper", "hopefulness": "hope", "goodness": "good",
    "adjustable": "adjust", "replacement": "replac", "adoption": "adopt", "effective": "effect",
    "generalization": "gener", "amazing": "amaz", "tracks": "track", "tracking": "track", "track": "track",
    "controll": "control", "roll": "roll", "probate": "probat", "rate": "rate", "cease": "ceas",
}


def test_porter_examples():
    assert {w: porter_stem(w) for w in STEMS} == STEMS


def _read(base, table, cols):
    return pq.read_table(os.path.join(base, f"{table}.parquet"), columns=cols).to_pylist()


def _pair(text, key, value):
    if text is None:
        return False
    try:
        doc = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return False
    return isinstance(doc, dict) and key in doc and type(doc[key]) is type(value) and doc[key] == value


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_json_pair_searches(spark, name):
    base = data_dir(name)
    want = {r["track_id"] for r in _read(base, "tracks", ["track_id", "metadata"]) if _pair(r["metadata"], "explicit", True)}
    got = {r.track_id for r in search.json_contains_search(spark, base).collect()}
    assert got == want and want
    want = {r["user_id"] for r in _read(base, "listeners", ["user_id", "preferences"]) if _pair(r["preferences"], "lang", "ja")}
    got = {r.user_id for r in search.listeners_by_language(spark, base).collect()}
    assert got == want and want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_full_text_search(spark, name):
    base = data_dir(name)
    terms = {porter_stem("amazing"), porter_stem("track")}
    want = set()
    for r in _read(base, "tracks", ["track_id", "title", "lyrics"]):
        text = " ".join(x for x in (r["title"], r["lyrics"]) if x is not None).lower()
        stems = {porter_stem(w) for w in regex.findall(r"\p{L}+", text)}
        if terms <= stems:
            want.add(r["track_id"])
    got = {r.track_id for r in search.full_text_track_search(spark, base).collect()}
    assert got == want and want


def test_search_vectors_cover_every_row(spark):
    base = data_dir("sf0.001")
    vec = search.build_search_vectors(spark, base)
    rows = {(r.table_name, r.row_id): r.search_vector for r in vec.collect()}
    tracks = _read(base, "tracks", ["track_id", "title", "lyrics"])
    assert sum(1 for k in rows if k[0] == "tracks") == len(tracks)
    t0 = tracks[0]
    text = " ".join(x for x in (t0["title"], t0["lyrics"]) if x is not None).lower()
    from cadenza.functions.text import STOP_WORDS
    expect = sorted({porter_stem(w) for w in regex.findall(r"\p{L}+", text) if w not in STOP_WORDS})
    assert rows[("tracks", t0["track_id"])] == expect
