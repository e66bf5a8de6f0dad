"""Which delays follow which: subway trouble before road delays, and places whose delays spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylens.functions import spelling_normal_form
from delaylens.operators.asof import latest_before
from delaylens.operators.storing import stored
from delaylens.operators.walks import walk_shares
from delaylens.plans.incidents import moment


def _at(time: str) -> Column:
    return moment(F.col("day"), F.col("minute")).alias(time)


def preceding_subway_incidents(road: DataFrame, subway: DataFrame) -> DataFrame:
    """Each road incident with the latest subway incident strictly before it.

    Both tables come from ``stored_incidents``.  Of subway incidents at one
    minute the one with the longest delay counts, then the first station and
    code; missing values come last.
    """
    def last_if_null(name: str, key: Column) -> list[Column]:
        return [F.col(name).isNull().alias(f"no_{name}"), key.alias(f"by_{name}")]

    worst = F.min(F.struct(*last_if_null("min_delay", -F.col("min_delay")), *last_if_null("location", F.col("location")),
                           *last_if_null("cause", F.col("cause")), "min_delay")).alias("worst")
    events = (subway.select(_at("time"), "min_delay", "location", "cause").where("time is not null")
              .groupBy("time").agg(worst)
              .select("time", F.col("worst.by_location").alias("station"), F.col("worst.by_cause").alias("code"),
                      F.col("worst.min_delay").alias("subway_delay")))
    road = road.select("service_type", _at("incident_time"), "location", "min_delay")
    found = latest_before(road.select(F.col("incident_time").alias("time")), events, "time")
    return (road.join(found, F.col("incident_time") == F.col("time"), "left")
            .select("service_type", "incident_time", "location", "min_delay", F.col("event.time").alias("subway_time"),
                    "event.station", "event.code", "event.subway_delay"))


def delay_spread_rank(road: DataFrame) -> DataFrame:
    """Places of road incidents, ranked by how much delay elsewhere on their routes follows theirs.

    An incident points to the place of the incident before it on the same
    route and day; a place ranks high if many and themselves high-ranked
    places point to it.  Incidents at one minute and place stand together in
    that order, so one of them is enough to find all links, and a route's day
    holds at most one row per minute and place.
    """
    timed = (road.where("day is not null and minute is not null and location is not null")
             .withColumn("place", spelling_normal_form(F.col("location"))))
    counted = stored(timed.groupBy("service_type", "route", "day", "minute", "place")
                     .agg(F.count(F.lit(1)).alias("incidents")), "route-days")
    before = F.lag("place").over(Window.partitionBy("service_type", "route", "day").orderBy("minute", "place"))
    links = (counted.select(F.col("place").alias("src"), before.alias("dst")).where("src != dst")
             .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight")))
    places = counted.groupBy("place").agg(F.sum("incidents").alias("incidents"))
    ranks = walk_shares(places.select(F.col("place").alias("node")), links)
    return places.join(ranks, F.col("place") == F.col("node")).select(
        "place", "incidents", F.col("share").alias("spread_rank"))
