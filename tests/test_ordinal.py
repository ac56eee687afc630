"""The distributed ordinals equal plain window numbering, hot groups and null keys included."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from cadenza.operators.ordinal import PID, descending, global_ordinal, ordinal_within, with_buckets


def _data(spark, n=30000):
    # Half of the rows share group 1; every seventh of the rest has a null group.
    return spark.range(0, n).select(
        "id",
        F.when(F.col("id") % 2 == 0, F.lit(1)).when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.col("id") % 13).alias("g"),
        ((F.col("id") * 7919) % 1000).alias("t"))


def test_ordinal_within_matches_window(spark):
    df = _data(spark)
    got = ordinal_within(df, ["g"], ["t", "id"], parts=16).select("id", "position")
    want = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy("t", "id")).alias("position"))
    assert got.exceptAll(want).count() == 0 and got.count() == df.count()


def test_global_ordinal_matches_window(spark):
    df = _data(spark)
    got = global_ordinal(df, ["t", "id"], parts=16).select("id", "row_num")
    want = df.select("id", F.row_number().over(Window.orderBy("t", "id")).alias("row_num"))
    assert got.exceptAll(want).count() == 0


def test_ordinal_with_empty_and_single_partitions(spark):
    df = spark.createDataFrame([(1, 5, 1), (1, 3, 2), (2, 1, 3)], "g int, t int, id int")
    got = {r.id: r.position for r in ordinal_within(df, ["g"], ["t", "id"], parts=8).collect()}
    assert got == {2: 1, 1: 2, 3: 1}
    assert ordinal_within(df.where("false"), ["g"], ["t"], parts=4).count() == 0


def test_last_before_within_matches_window(spark):
    from cadenza.operators.ordinal import last_before_within
    df = _data(spark).withColumn("v", F.when(F.col("id") % 5 == 0, F.col("id")))
    got = last_before_within(df, ["g"], ["t", "id"], F.col("v"), "prev_v", parts=16).select("id", "prev_v")
    w = Window.partitionBy("g").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("id", F.last("v", ignorenulls=True).over(w).alias("prev_v"))
    assert got.exceptAll(want).count() == 0 and got.count() == df.count()


def test_running_sums_within_matches_window(spark):
    from cadenza.operators.ordinal import running_sums_within
    df = _data(spark).withColumn("v", F.when(F.col("id") % 5 != 0, F.col("id") % 97))
    got = running_sums_within(df, ["g"], ["t", "id"], {"cnt": F.lit(1), "total": F.col("v")}, parts=16)
    w = Window.partitionBy("g").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("id", F.count(F.lit(1)).over(w).alias("cnt"),
                     F.coalesce(F.sum("v").over(w), F.lit(0)).alias("total"))
    got = got.select("id", "cnt", "total")
    assert got.exceptAll(want).count() == 0 and got.count() == df.count()
    assert running_sums_within(df.where("false"), ["g"], ["t"], {"cnt": F.lit(1)}, parts=4).count() == 0


def test_ordinals_survive_a_narrow_projection(spark):
    # Selecting only the id and the result prunes the plan below the range exchange; the
    # correction must still reach the rows of groups that continue from earlier tasks.
    from cadenza.operators.ordinal import last_before_within, running_sums_within
    df = _data(spark).withColumn("v", F.col("id") % 97)
    w = Window.partitionBy("g").orderBy("t", "id")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    got = (running_sums_within(df, ["g"], ["t", "id"], {"total": F.col("v")}, parts=16).select("id", "total")
           .join(ordinal_within(df, ["g"], ["t", "id"], parts=16).select("id", "position"), "id")
           .join(last_before_within(df, ["g"], ["t", "id"], F.col("v"), "prev_v", parts=16).select("id", "prev_v"), "id"))
    want = df.select("id", F.sum("v").over(upto).alias("total"), F.row_number().over(w).alias("position"),
                     F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prev_v"))
    assert got.exceptAll(want).count() == 0 and got.count() == df.count()


def test_descending_order_with_nulls_last(spark):
    from cadenza.operators.ordinal import descending
    df = _data(spark).withColumn("s", F.when(F.col("id") % 11 != 0, (F.col("id") % 50).cast("string")))
    got = ordinal_within(df, ["g"], [descending("s"), descending("id")], parts=16).select("id", "position")
    w = Window.partitionBy("g").orderBy(F.desc("s"), F.desc("id"))
    want = df.select("id", F.row_number().over(w).alias("position"))
    assert got.exceptAll(want).count() == 0 and got.count() == df.count()
    ranked = global_ordinal(df, [descending("s"), "id"], parts=16).select("id", "row_num")
    want = df.select("id", F.row_number().over(Window.orderBy(F.desc("s"), "id")).alias("row_num"))
    assert ranked.exceptAll(want).count() == 0


def test_more_than_256_buckets_match_a_plain_window(spark):
    df = spark.range(5000).select(F.col("id"), F.when(F.col("id") % 9 > 0, F.col("id") * 7919 % 5003).alias("v"))
    buckets = with_buckets(df, [(F.col("v"), True), (F.col("id"), False)], 400)
    assert buckets.select(PID).distinct().count() > 256
    got = global_ordinal(df, [descending("v"), "id"], "n", parts=400)
    want = df.withColumn("w", F.row_number().over(Window.orderBy(F.desc_nulls_last("v"), "id")))
    assert got.select("id", "n").join(want, "id").where("n <> w").count() == 0
