"""What listening adds up to: weekly charts, artists' payouts, shared accounts and recommendations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.dates import week_start
from cadenza.operators.ordinal import running_sums_within
from cadenza.operators.similarity import most_similar
from cadenza.session import run_dir
from cadenza.sources.tables import Tables, distinct_listens


def weekly_track_chart(spark: SparkSession, base: str, places: int = 100) -> DataFrame:
    """The most played tracks of every week, with last week's place, the best place so far and the weeks on the chart."""
    t = Tables(spark, base)
    heard = distinct_listens(t.listens.where("listened_at is not null and track_id is not null"), ["track_id", "listened_at"])
    counts = heard.groupBy(week_start("listened_at").alias("week_start"), "track_id").agg(F.count("*").alias("listens"))
    # The rank's limit is applied in every task before the exchange, so a week's tasks get only possible chart entries.
    place = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc("listens"), "track_id"))
    chart = counts.join(t.tracks.select("track_id"), "track_id", "left_semi").withColumn("position", place).where(F.col("position") <= places)
    career = Window.partitionBy("track_id").orderBy("week_start")
    last_week = F.lag("week_start").over(career) == F.date_sub("week_start", 7)
    return chart.select("week_start", "position", "track_id", "listens", F.when(last_week, F.lag("position").over(career)).alias("previous_position"),
                        F.min("position").over(career).alias("best_position"), F.count("*").over(career).alias("weeks_on_chart"))


WEEKLY_TRACK_CHART_SQL = """
WITH l AS (SELECT DISTINCT listen_id, track_id, listened_at FROM listens WHERE listened_at IS NOT NULL AND track_id IN (SELECT track_id FROM tracks)),
     c AS (SELECT date_trunc('week', listened_at)::DATE AS week_start, track_id, count(*) AS listens FROM l GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY listens DESC, track_id)::INTEGER AS position FROM c QUALIFY position <= 100)
SELECT a.week_start, a.position, a.track_id, a.listens, (SELECT p.position FROM r p WHERE p.track_id = a.track_id AND p.week_start = a.week_start - 7) AS previous_position,
       min(b.position) AS best_position, count(*) AS weeks_on_chart
FROM r a JOIN r b ON b.track_id = a.track_id AND b.week_start <= a.week_start GROUP BY a.week_start, a.position, a.track_id, a.listens
"""


def peak_concurrent_listens(spark: SparkSession, base: str) -> DataFrame:
    """The most listens that each listener had under way at one moment, and the first such moment.

    Every start counts one up and every end one down.  What begins and ends at the same moment is summed first,
    so a listen that ends as another begins does not overlap it.
    """
    runs = "user_id is not null and listened_at is not null and listen_duration.lo < listen_duration.hi"
    heard = distinct_listens(Tables(spark, base).listens.where(runs), ["user_id", "listened_at", "listen_duration"])
    seconds = F.col("listen_duration.hi").cast("bigint") - F.col("listen_duration.lo")
    edges = F.explode(F.array(F.struct(F.col("listened_at").alias("at"), F.lit(1).alias("change")),
                              F.struct((F.col("listened_at") + F.make_dt_interval(secs=seconds)).alias("at"), F.lit(-1).alias("change"))))
    moments = heard.select("user_id", edges.alias("edge")).groupBy("user_id", "edge.at").agg(F.sum("edge.change").alias("change"))
    under_way = running_sums_within(moments, ["user_id"], ["at"], {"under_way": F.col("change")})
    most = F.max(F.struct("under_way", (-F.unix_micros(F.col("at").cast("timestamp"))).alias("before"), "at"))
    return under_way.groupBy("user_id").agg(most.alias("most")).select(
        "user_id", F.col("most.under_way").alias("peak_listens"), F.col("most.at").alias("reached_at"))


PEAK_CONCURRENT_LISTENS_SQL = """
WITH l AS (SELECT DISTINCT listen_id, user_id, listened_at AS a, listened_at + to_seconds(listen_duration.hi - listen_duration.lo) AS z FROM listens
           WHERE user_id IS NOT NULL AND listened_at IS NOT NULL AND listen_duration.lo < listen_duration.hi),
     n AS (SELECT x.user_id, x.a, count(DISTINCT y.listen_id) AS peak_listens FROM l x JOIN l y ON y.user_id = x.user_id AND y.a <= x.a AND x.a < y.z GROUP BY ALL)
SELECT user_id, peak_listens, a AS reached_at FROM n QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY peak_listens DESC, a) = 1
"""


class UnbalancedPayouts(ValueError):
    """Raised when payouts do not add up to the fees they were made from."""


def subscription_fees(listeners: DataFrame, plans: DataFrame) -> DataFrame:
    """(``user_id``, ``lo``, ``hi``, ``fee``) of everyone who pays for a subscription that is not empty."""
    prices = plans.where("price <> 0").select("plan_id", F.col("price").cast("double").alias("fee"))
    return (listeners.where("subscription_period.lo < subscription_period.hi").join(prices, "plan_id")
            .select("user_id", "subscription_period.lo", "subscription_period.hi", "fee"))


def share_fees(fees: DataFrame, listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Split every fee evenly over the payer's listens in the paid period, and total the parts by artist.

    Fees of payers who heard no artist go to the row without one.  ``fees`` and ``listens`` are read once each; a busy
    listener's listens are counted by track before they meet the tracks.
    """
    at = F.to_date("listened_at")
    heard = distinct_listens(listens.where("user_id is not null and track_id is not null and listened_at is not null"),
                             ["user_id", "track_id", "listened_at"])
    by_track = (heard.join(fees, "user_id").where((at >= F.col("lo")) & (at < F.col("hi")))
                .groupBy("user_id", "track_id").agg(F.count("*").alias("n")))
    artists = tracks.where("artist_id is not null").select("track_id", "artist_id")
    by_artist = by_track.join(artists, "track_id").groupBy("user_id", "artist_id").agg(F.sum("n").alias("n"))
    totals = by_artist.groupBy("user_id").agg(F.sum("n").alias("all_n"))
    shares = fees.join(totals, "user_id", "left").join(by_artist, "user_id", "left")
    part = F.col("fee") * F.coalesce(F.col("n") / F.col("all_n"), F.lit(1.0))
    return shares.groupBy("artist_id").agg(F.count("*").alias("payers"), F.coalesce(F.sum("n"), F.lit(0)).alias("listens"), F.sum(part).alias("payout"))


def artist_payouts(spark: SparkSession, base: str) -> DataFrame:
    """Share the subscription fees among the artists heard, and check that nothing is lost or paid twice."""
    t, path = Tables(spark, base), run_dir(spark, "payouts")
    fees = subscription_fees(t.listeners, t.plans)
    share_fees(fees, t.listens, t.tracks).write.parquet(path)
    payouts = spark.read.parquet(path)
    paid, due = payouts.agg(F.sum("payout")).first()[0] or 0.0, fees.agg(F.sum("fee")).first()[0] or 0.0
    if not math.isclose(paid, due, rel_tol=1e-9):
        raise UnbalancedPayouts(f"payouts of {paid} were made from fees of {due}")
    return payouts


ARTIST_PAYOUTS_SQL = """
WITH f AS (SELECT user_id, subscription_period.lo AS lo, subscription_period.hi AS hi, price::DOUBLE AS fee FROM listeners JOIN plans USING (plan_id)
           WHERE price <> 0 AND subscription_period.lo < subscription_period.hi),
     h AS (SELECT DISTINCT l.listen_id, f.user_id, t.artist_id FROM f JOIN listens l ON l.user_id = f.user_id AND l.listened_at >= f.lo AND l.listened_at < f.hi
           JOIN tracks t ON t.track_id = l.track_id WHERE t.artist_id IS NOT NULL),
     p AS (SELECT f.user_id, h.artist_id, h.listen_id, fee / count(*) OVER (PARTITION BY f.user_id) AS part FROM f LEFT JOIN h ON h.user_id = f.user_id)
SELECT artist_id, count(DISTINCT user_id) AS payers, count(listen_id) AS listens, sum(part) AS payout FROM p GROUP BY artist_id
"""


def recommendations(choices: DataFrame, similar: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """The ``k`` items most like those each user chose, without the ones in ``known``.

    ``choices`` and ``known`` hold (``user``, ``item``); ``similar`` holds (``item``, ``similar``, ``similarity``).  Scores are
    rounded to nine places, so that the order in which they are summed decides nothing.
    """
    scored = (choices.join(similar, "item").groupBy("user", F.col("similar").alias("item"))
              .agg(F.round(F.sum("similarity"), 9).alias("score")))
    place = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    return scored.join(known, ["user", "item"], "left_anti").withColumn("position", place).where(F.col("position") <= k)


def recommend_tracks(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ten tracks most like those each listener liked, without what they already liked or heard."""
    t, path = Tables(spark, base), run_dir(spark, "recommendations")
    pair = [F.col("user_id").alias("user"), F.col("track_id").alias("item")]
    t.likes.where("user_id is not null and track_id is not null").select(*pair).distinct().write.parquet(f"{path}/choices")
    choices = spark.read.parquet(f"{path}/choices")
    most_similar(choices, k).select("item", "similar", "similarity").write.parquet(f"{path}/similar")
    known = choices.unionByName(t.listens.where("user_id is not null and track_id is not null").select(*pair).distinct())
    found = recommendations(choices, spark.read.parquet(f"{path}/similar"), known, k)
    return found.select(F.col("user").alias("user_id"), "position", F.col("item").alias("track_id"), "score")


RECOMMEND_TRACKS_SQL = """
WITH p AS (SELECT DISTINCT user_id, track_id FROM likes WHERE user_id IS NOT NULL AND track_id IS NOT NULL),
     n AS (SELECT track_id, count(*) AS liked FROM p GROUP BY track_id),
     c AS (SELECT a.track_id, b.track_id AS other, count(*) AS both_liked FROM p a JOIN p b ON a.user_id = b.user_id AND a.track_id <> b.track_id GROUP BY ALL),
     s AS (SELECT c.track_id, other, both_liked / (n.liked + m.liked - both_liked) AS similarity FROM c JOIN n ON n.track_id = c.track_id JOIN n m ON m.track_id = other
           QUALIFY row_number() OVER (PARTITION BY c.track_id ORDER BY similarity DESC, other) <= 10),
     r AS (SELECT p.user_id, other AS track_id, round(sum(similarity), 9) AS score FROM p JOIN s ON s.track_id = p.track_id GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, track_id)::INTEGER AS position, track_id, score FROM r
WHERE (user_id, track_id) NOT IN (SELECT (user_id, track_id) FROM p)
  AND NOT EXISTS (SELECT 1 FROM listens l WHERE l.user_id = r.user_id AND l.track_id = r.track_id) QUALIFY position <= 10
"""
