"""Forecasts of post engagement, learned from how posts grew in earlier rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from signalmill.operators.posts import engagement

# Steps are alike when a post's age grows by a similar factor: four classes for each doubling, up to 64 times.
CLASSES_PER_DOUBLING, MOST_DOUBLINGS = 4, 6


def growth_steps(round_posts: DataFrame) -> DataFrame:
    """Every post's step from one round to its next: engagement before and after, and what to expect.

    A post's first round has no ``previous``. ``basis`` is what the post would gain at the pace of its step before. A post without such a pace, new
    or not rising, has its engagement so far as ``basis``. Only ``actual`` holds counts of the later round.
    """
    seen = F.struct("fetched_at", "created_at", engagement().alias("engagement"))
    rounds = round_posts.groupBy("id", "cycle_id").agg(F.min_by(seen, F.col("seq")).alias("now"))
    by_round = Window.partitionBy("id").orderBy("cycle_id")
    steps = rounds.select(
        "id", "cycle_id", "now", F.lag("now", 1).over(by_round).alias("last"), F.lag("now", 2).over(by_round).alias("before")
    )

    def hours(start: str, end: str, least: float):
        passed = (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(3.6e9)
        return F.greatest(passed, F.lit(least))

    gap, age = hours("last.fetched_at", "now.fetched_at", 0.0), hours("last.created_at", "last.fetched_at", 0.1)
    pace = (F.col("last.engagement") - F.col("before.engagement")) / hours("before.fetched_at", "last.fetched_at", 0.25)
    rising = F.coalesce(pace > 0, F.lit(False))
    doublings = F.least(F.log2((age + gap) / age), F.lit(float(MOST_DOUBLINGS)))
    return steps.select(
        "id", "cycle_id", F.col("last.engagement").alias("previous"), F.col("now.engagement").alias("actual"), rising.alias("rising"),
        F.floor(doublings * CLASSES_PER_DOUBLING).alias("ageing"),
        F.when(rising, pace * gap).otherwise(F.greatest(F.col("last.engagement"), F.lit(0))).cast("double").alias("basis"),
    )


def engagement_forecast(steps: DataFrame) -> DataFrame:
    """A forecast for every post of the latest round that an earlier round held too.

    Each class of steps has one factor: what its posts gained in all earlier rounds, divided by their
    ``basis``. There are at most 50 classes, so the factors are a small table at any size. A class without
    earlier steps forecasts no change.
    """
    latest = steps.agg(F.max("cycle_id")).scalar()
    steps = steps.where("previous IS NOT NULL")
    learned = steps.where(F.col("cycle_id") < latest).groupBy("rising", "ageing").agg(
        F.try_divide(F.sum(F.col("actual") - F.col("previous")), F.sum("basis")).alias("factor")
    )
    due = steps.where(F.col("cycle_id") == latest).join(learned, ["rising", "ageing"], "left")
    gain = F.coalesce(F.col("factor"), F.lit(0.0)) * F.col("basis")
    return due.select(
        "id", "cycle_id", F.col("previous").alias("previous_engagement"), F.col("actual").alias("actual_engagement"),
        (F.col("previous") + gain).alias("forecast"),
    )
