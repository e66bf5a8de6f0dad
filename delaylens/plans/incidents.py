"""Stored incidents of several services under shared names, with the moment each happened."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.functions import minute_of_day, narrow_to_int
from delaylens.sources.lake import stored_rows
from delaylens.sources.raw import FEEDS


def moment(day: Column, minute: Column) -> Column:
    """The time without a zone that lies ``minute`` minutes into ``day``; NULL if either is."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(mins=minute)


def stored_incidents(raws: Mapping[str, DataFrame]) -> DataFrame:
    """The rows that the lake keeps of each service's sheet, repeats included.

    ``route`` is the route or line cut to a whole number; ``location`` and
    ``cause`` are a subway row's station and code.
    """
    def rows(service: str, raw: DataFrame) -> DataFrame:
        spec = FEEDS[service]
        subway = spec.route_column is None
        route = F.lit(None).cast("int") if subway else narrow_to_int(F.col(spec.route_column), from_text=True)
        return stored_rows(raw, spec).select(
            F.lit(service).alias("service_type"), route.alias("route"), F.to_date("date").alias("day"),
            minute_of_day(F.col("time")).alias("minute"), F.col("station" if subway else "location").alias("location"),
            F.col("code" if subway else "incident").alias("cause"), "min_delay", "vehicle")

    return reduce(DataFrame.unionByName, [rows(*feed) for feed in raws.items()])
