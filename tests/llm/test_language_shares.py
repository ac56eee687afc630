"""Language shares by source, against the documents' own labels."""

import pytest
from pyspark.sql import functions as F

from cadenza.llm.language import document_languages_by_source, language_shares
from cadenza.sources.tables import load
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_shares_are_close_to_the_labels(spark, name):
    docs = load(spark, data_dir(name), "documents")
    found = {(r.source, r.language): (r.documents, r.share) for r in document_languages_by_source(spark, data_dir(name)).collect()}
    labelled = {(r[0], r[1]): r[2] for r in docs.groupBy("source", "lang").count().collect()}
    sizes = {r[0]: r[1] for r in docs.groupBy("source").count().collect()}
    off = sum(abs(found.get(key, (0, 0))[0] - labelled.get(key, 0)) for key in found.keys() | labelled.keys())
    unsure = docs.where(F.col("lang").isNull() | ~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).count()
    assert off <= sum(sizes.values()) / 10 + 2 * unsure
    assert all(share == documents / sizes[source] for (source, _), (documents, share) in found.items())
    assert {s: sum(d for (source, _), (d, _) in found.items() if source == s) for s in sizes} == sizes


def test_no_documents(spark):
    assert language_shares(spark.createDataFrame([], "source string, text string, lang string")).collect() == []
