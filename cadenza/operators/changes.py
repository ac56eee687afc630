"""Row changes on immutable tables: upserts, inserts that ignore conflicts, new keys.

Parquet tables are never updated in place.  Each operator takes a snapshot and returns the
next one; the caller writes it to a new location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.operators.ordinal import global_ordinal


def append_with_new_ids(target: DataFrame, new_rows: DataFrame, key: str, order: list[str | Column]) -> DataFrame:
    """Number ``new_rows`` max(target.key) + 1, + 2, ... in ``order`` (a serial key).

    The numbering is a distributed global ordinal, so a large batch of new rows is never
    numbered in one task.
    """
    top = target.select(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()
    numbered = global_ordinal(new_rows, order, name="__n")
    return numbered.withColumn(key, top + F.col("__n")).drop("__n")


def insert_ignore(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: stored rows win; the source is deduplicated by key."""
    fresh = source.dropDuplicates(keys).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def upsert(target: DataFrame, source: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """``INSERT ... ON CONFLICT DO UPDATE``: source rows replace stored rows with the same key.

    Only ``columns`` (default: every source column) are overwritten, and a supplied null does
    overwrite.  The source must not repeat a key.
    """
    columns = columns or [c for c in source.columns if c not in keys]
    src = source.select(*keys, *columns).withColumn("__src", F.lit(True))
    tgt = target.withColumn("__tgt", F.lit(True))
    renamed = src.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in columns], "__src")
    j = tgt.join(renamed, keys, "full")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in columns:
            out.append(F.when(F.col("__src"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is true; an unknown predicate keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on matching rows; every right-hand side sees the old row."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def change_state(changes: DataFrame, key: str, seq: str = "change_seq", op: str = "op",
                 after: str = "after") -> DataFrame:
    """Reduce a change feed to what decides the final table, per key.

    Sequential application per key reduces to three facts: the latest insert-or-delete (it
    decides whether the key exists), the latest update (it applies when it follows that event),
    and, for the whole table, the latest truncate (held under a null key).  All three are
    maxima, so the state is the same whatever the arrival order, re-deliveries are harmless,
    and one partial aggregate per key collapses the feed however hot the key.
    """
    k = F.when(F.col(op) == "truncate", F.lit(None)).otherwise(F.col(key))
    is_pd = F.col(op).isin("insert", "delete")
    return changes.groupBy(k.alias(key)).agg(
        F.max(F.when(is_pd, F.struct(F.col(seq).alias("s"), (F.col(op) == "insert").alias("ins"),
                                     F.col(after).alias("img")))).alias("__pd"),
        F.max(F.when(F.col(op) == "update", F.struct(F.col(seq).alias("s"), F.col(after).alias("img")))).alias("__up"),
        F.max(F.when(F.col(op) == "truncate", F.col(seq))).alias("__trunc"))


def resolve_changes(snapshot: DataFrame, state: DataFrame, key: str, image_cols: list[str]) -> DataFrame:
    """The table that results from applying a change state (see ``change_state``) to a snapshot.

    A truncate discards the snapshot and every change before it.
    """
    trunc = state.where(F.col(key).isNull()).select(F.max("__trunc")).scalar()
    per_key = state.where(F.col(key).isNotNull()).select(key, "__pd", "__up")
    base = snapshot.where(trunc.isNull()).select(key, F.struct(*image_cols).alias("__base"))
    j = base.join(per_key, key, "full")

    def after_trunc(s):
        return trunc.isNull() | (s > trunc)

    pd_ok = F.col("__pd").isNotNull() & after_trunc(F.col("__pd.s"))
    up_ok = (F.col("__up").isNotNull() & after_trunc(F.col("__up.s"))
             & (~pd_ok | (F.col("__up.s") > F.col("__pd.s"))))
    present = F.when(pd_ok, F.col("__pd.ins")).otherwise(F.col("__base").isNotNull())
    image = F.when(up_ok, F.col("__up.img")).when(pd_ok, F.col("__pd.img")).otherwise(F.col("__base"))
    return j.where(present).select(key, *[image[c].alias(c) for c in image_cols])


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str, image_cols: list[str],
                  seq: str = "change_seq", op: str = "op", after: str = "after") -> DataFrame:
    """Apply an insert/update/delete/truncate feed to a snapshot, in ``seq`` order."""
    return resolve_changes(snapshot, change_state(changes, key, seq, op, after), key, image_cols)


def diff_snapshots(old: DataFrame, new: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """The change set turning ``old`` into ``new``: (key, op, before, after).

    Rows equal in every column (nulls equal) give nothing.
    """
    o = old.select(key, F.struct(*cols).alias("before"))
    n = new.select(key, F.struct(*cols).alias("after"))
    j = o.join(n, key, "full")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}"))
    op_ = (F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete")
           .when(~same, "update"))
    return j.select(key, op_.alias("op"), "before", "after").where(F.col("op").isNotNull())


def delete_by_keys(df: DataFrame, keys: DataFrame, cols: list[str]) -> DataFrame:
    """Remove every row whose ``cols`` match a row of ``keys`` (a bulk ``DELETE ... WHERE (a, b) IN``)."""
    return df.join(keys.select(*cols), cols, "left_anti")


def delete_set_null(child: DataFrame, deleted: DataFrame, fk: str, parent_key: str) -> DataFrame:
    """``ON DELETE SET NULL``: clear ``fk`` on child rows whose parent was deleted."""
    gone = deleted.select(F.col(parent_key).alias("__gone")).distinct().withColumn("__hit", F.lit(True))
    j = child.join(gone, child[fk] == gone["__gone"], "left")
    return j.withColumn(fk, F.when(F.col("__hit"), F.lit(None).cast(child.schema[fk].dataType)).otherwise(F.col(fk))) \
        .drop("__gone", "__hit")
