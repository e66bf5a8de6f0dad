"""Patterns over time: causes that occur together, lasting shifts of a route's delays, how long vehicles last."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylens.functions import spelling_normal_form
from delaylens.operators.storing import stored

#: Costs this close count as equal.
SAME_COST = 1e-9


def cause_itemsets(road: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Sets of causes that at least ``min_support`` of all place-days hold together.

    A place-day is a place and day with incidents and holds their distinct
    causes.  ``confidence`` is the share of the place-days with the set's most
    frequent cause that hold the whole set.
    """
    known = road.where("day is not null and location is not null and cause is not null")
    baskets = stored(known.groupBy(spelling_normal_form(F.col("location")).alias("place"), "day")
                     .agg(F.collect_set(spelling_normal_form(F.col("cause"))).alias("items")).select("items"), "place-days")
    total = baskets.count()
    if not total:
        return road.sparkSession.createDataFrame(
            [], "causes array<string>, place_days bigint, support double, confidence double")
    # the miner rounds its threshold up, so it gets a little less and the exact one follows
    model = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9)).fit(baskets)
    sets = model.freqItemsets.select(F.array_sort("items").alias("causes"), F.col("freq").alias("place_days"),
                                     (F.col("freq") / F.lit(total)).alias("support")).where(F.col("support") >= min_support)
    sets = stored(sets, "cause-sets")
    single = sets.where(F.size("causes") == 1).select(F.col("causes")[0].alias("cause"), F.col("place_days").alias("alone"))
    most = (sets.select("causes", F.explode("causes").alias("cause")).join(single, "cause")
            .groupBy("causes").agg(F.max("alone").alias("alone")))
    return sets.join(most, "causes").select("causes", "place_days", "support",
                                            (F.col("place_days") / F.col("alone")).alias("confidence"))


def periods(values: np.ndarray) -> list[int]:
    """Where to start the periods that cut a series at the least cost.

    A period costs the squared deviations from its mean; each after the first
    also costs ln(n) times the mean squared difference of successive values.
    Of equal costs fewer periods win, then earlier cuts.
    """
    n = len(values)
    price = np.log(n) * np.mean(np.diff(values) ** 2) if n > 1 else 0.0
    centred = values - values.mean()
    sums, squares = (np.r_[0, np.cumsum(centred ** p)] for p in (1, 2))
    # from the back: the least cost of the values from i on, its periods, and where the second of them starts
    cost, count, then = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    for i in reversed(range(n)):
        ends = np.arange(i + 1, n + 1)
        deviation = np.maximum(squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i), 0)
        costs = deviation + cost[ends] + np.where(ends < n, price, 0)
        near = np.flatnonzero(costs <= costs.min() + SAME_COST)
        best = near[np.argmin(count[ends[near]])]
        cost[i], count[i], then[i] = costs[best], count[ends[best]] + 1, ends[best]
    starts = [0] if n else []
    while starts and then[starts[-1]] < n:
        starts.append(int(then[starts[-1]]))
    return starts


def route_change_points(bus: DataFrame) -> DataFrame:
    """Periods in which a bus route's share of long delays stayed at one level.

    A delay is long if it exceeds the route's median.  Each day with incidents
    gives one value, the share of its incidents with a long delay, so a
    route's series is as long as the calendar, however many incidents it has.
    """
    counts = stored(bus.where("day is not null and min_delay is not null").groupBy("route", "day", "min_delay")
                    .agg(F.count(F.lit(1)).alias("rows")), "delay-counts")
    median = counts.groupBy(F.col("route").alias("of")).agg(F.percentile("min_delay", 0.5, F.col("rows")).alias("median"))
    long_rows = F.sum(F.when(F.col("min_delay") > F.col("median"), F.col("rows")).otherwise(0))
    series = (counts.join(median, F.col("route").eqNullSafe(F.col("of")))
              .groupBy("route", "day").agg((long_rows / F.sum("rows")).alias("share")))

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        starts = periods(days["share"].to_numpy())
        parts = [days.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(days)])]
        return pd.DataFrame({"route": days["route"].astype("Int32")[0], "first_day": [p["day"].iloc[0] for p in parts],
                             "last_day": [p["day"].iloc[-1] for p in parts], "days": [len(p) for p in parts],
                             "long_share": [p["share"].mean() for p in parts]})

    return series.groupBy("route").applyInPandas(
        cut, "route int, first_day date, last_day date, days bigint, long_share double")


def vehicle_failure_survival(incidents: DataFrame) -> DataFrame:
    """Share of vehicles still without a new incident so many days after the last one, per service.

    Kaplan-Meier estimate: a wait between two of a vehicle's days with
    incidents has ended; the one after its last such day is only known to last
    until the service's latest day.
    """
    known = incidents.where("day is not null and vehicle is not null and vehicle != 0")
    days = stored(known.select("service_type", "vehicle", "day").distinct(), "vehicle-days")
    latest = days.groupBy("service_type").agg(F.max("day").alias("latest"))
    following = F.lead("day").over(Window.partitionBy("service_type", "vehicle").orderBy("day"))
    waits = days.withColumn("next", following).join(latest, "service_type")
    lengths = (waits.groupBy("service_type", F.datediff(F.coalesce("next", "latest"), "day").alias("days"))
               .agg(F.count(F.lit(1)).alias("waits"), F.count("next").alias("ended")))
    # one row per length in days
    longer = Window.partitionBy("service_type").orderBy(F.desc("days"))
    shorter = Window.partitionBy("service_type").orderBy("days")
    return (lengths.withColumn("at_risk", F.sum("waits").over(longer)).where("ended > 0")
            .withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter))
            .select("service_type", "days", "at_risk", "ended", "survival"))
