"""Relational building blocks: child counts, quantified comparisons, scalar subqueries.

Aggregates always run before joins, so the shuffle carries one partial row per key and map
task rather than every child row, and a key that holds a third of all rows costs no more than
any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def child_counts(child: DataFrame, key: str, name: str, distinct: str | None = None,
                 as_key: str | None = None) -> DataFrame:
    """Rows (or distinct values of ``distinct``) per non-null ``key`` of a child table."""
    counted = F.count_distinct(distinct) if distinct else F.count(F.lit(1))
    out = child.where(F.col(key).isNotNull()).groupBy(key).agg(counted.alias(name))
    if as_key and as_key != key:
        out = out.withColumnRenamed(key, as_key)
    return out


def with_child_counts(parent: DataFrame, key: str, counts: list[DataFrame], names: list[str]) -> DataFrame:
    """Left-join pre-aggregated counts onto every parent row, 0 where a parent has no child."""
    out = parent
    for frame in counts:
        out = out.join(frame, key, "left")
    return out.fillna(0, subset=names)


def compare_all(value: Column, n: Column, n_nonnull: Column, extreme: Column, op: str) -> Column:
    """``value <op> ALL (S)`` from the set's size, non-null size and extreme value.

    ``extreme`` is ``max(S)`` for ``>``/``>=`` and ``min(S)`` for ``<``/``<=``.  The comparison
    holds for an empty set, is unknown (so the row is dropped) when S holds a null and no
    element disproves it, and otherwise compares with the extreme.
    """
    cmp = {">": value > extreme, ">=": value >= extreme, "<": value < extreme, "<=": value <= extreme}[op]
    return F.when(F.coalesce(n, F.lit(0)) == 0, F.lit(True)).otherwise(
        F.when(value.isNull(), F.lit(None)).otherwise(
            F.when(~cmp, F.lit(False)).otherwise(F.when(n == n_nonnull, F.lit(True)))))


def compare_any(value: Column, extreme: Column, op: str) -> Column:
    """``value <op> ANY (S)``: ``extreme`` is ``min(S)`` for ``>``/``>=`` and ``max(S)`` for ``<``/``<=``.

    An empty or all-null set gives null, which a filter treats as false.
    """
    return {">": value > extreme, ">=": value >= extreme, "<": value < extreme, "<=": value <= extreme}[op]


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """``ORDER BY ... LIMIT k``: each task keeps its own k best rows, then one merge of k x tasks."""
    return df.orderBy(*order).limit(k)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null equals null, keeping one copy of each key column."""
    r = right
    renamed = {}
    for k in keys:
        renamed[k] = f"__r_{k}"
        r = r.withColumnRenamed(k, renamed[k])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[renamed[k]])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    return out.drop(*renamed.values())
