"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.session import run_dir


def materialise(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared storage and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and values that
    later steps must agree on are fixed once.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """Hint a broadcast of ``df``, a stored table, only when it has at most ``rows`` rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def hash_axis(*values: Column) -> Column:
    """A position in [0, 2**62) that depends only on ``values``, spread evenly."""
    return F.shiftrightunsigned(F.xxhash64(*values), 2)


def in_slices(batches: Iterable[pa.Array], rows: int = 500) -> Iterator[pa.Array]:
    """The same rows in smaller arrays, so that what a task builds from one of them stays small."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
