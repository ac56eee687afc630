"""Which of many names does a text contain?

Comparing every text with every name would cost their product.  A text can contain a name only if it
contains each run of three characters of it, so texts and names meet on such pieces: every name is
filed under the one of its pieces that the fewest texts have, and only texts with that piece are compared
with the name in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 3


def pieces(text: Column, length: int) -> Column:
    """The distinct runs of ``length`` characters, found in one pass over the text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=({'.' * length}))"), 1))


def containing(texts: DataFrame, names: DataFrame) -> DataFrame:
    """All (``id``, ``name``) where the text of that ``id`` contains the name.

    ``texts`` holds (``id``, ``text``) with unique ids, ``names`` distinct (``name``); both are read several times, so keep
    them in storage.  Names shorter than a piece are filed under themselves.  Null texts contain nothing, and null or
    empty names are nowhere.
    """
    names = names.where(F.char_length("name") > 0)
    length = F.least(F.char_length("name"), F.lit(PIECE))
    lengths = sorted(r[0] for r in names.select(length).distinct().collect())
    if not lengths:
        return texts.select("id", F.lit("").alias("name")).limit(0)
    found = texts.where(F.col("text").isNotNull()).select("id", F.explode(F.concat(*[pieces(F.col("text"), n) for n in lengths])).alias("piece"))
    spread = found.groupBy("piece").agg(F.count("*").alias("texts"))
    own = names.select("name", F.explode(F.when(F.char_length("name") < PIECE, F.array("name")).otherwise(pieces(F.col("name"), PIECE))).alias("piece"))
    # A piece that no text has counts 0: its name is filed there and so compared with nothing.
    filed = (own.join(spread, "piece", "left").groupBy("name")
             .agg(F.min(F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "piece")).alias("rarest")).select("name", "rarest.piece"))
    return found.join(filed, "piece").select("id", "name").join(texts, "id").where(F.contains("text", "name")).select("id", "name")
