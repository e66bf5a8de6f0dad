"""Daily delay summaries: stored once, merged to answer any range of days.

A summary holds a day's incident count, a sketch of its delays (KLL, for
quantiles) and one of its locations (HyperLogLog, for distinct counts).  Both
sketches have a bounded size, however many incidents a day has, and merged
ones are as accurate as one made of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A quantile is off by about 0.4% of the values, a distinct count by about 0.8%.
DELAY_SKETCH_K = 800
LOCATION_SKETCH_LG_K = 14


def daily_summaries(incidents: DataFrame) -> DataFrame:
    """One summary per service and day of ``incidents`` (``service_type``, ``day``, ``min_delay``, ``location``)."""
    return (incidents.where("day is not null").groupBy("service_type", "day")
            .agg(F.count(F.lit(1)).alias("incidents"), F.count("min_delay").alias("delays"),
                 F.kll_sketch_agg_bigint("min_delay", DELAY_SKETCH_K).alias("delay_sketch"),
                 F.hll_sketch_agg("location", LOCATION_SKETCH_LG_K).alias("location_sketch")))


def calendar_ranges(summaries: DataFrame) -> DataFrame:
    """Every calendar month, quarter and year with a summary, as (``first_day``, ``last_day``)."""
    spans = [F.struct(F.trunc("day", unit).alias("first_day"),
                      F.date_sub(F.add_months(F.trunc("day", unit), months), 1).alias("last_day"))
             for unit, months in (("month", 1), ("quarter", 3), ("year", 12))]
    return summaries.select("day").distinct().select(F.explode(F.array(*spans)).alias("range")).select("range.*").distinct()


def summarise_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Incidents, median and 90th percentile delay and distinct locations per service and range.

    ``ranges`` has ``first_day`` and ``last_day``, both included.  Only the
    summaries are read.  Ranges without incidents have no row.
    """
    days = ranges.distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = (summaries.join(days, "day").groupBy("service_type", "first_day", "last_day")
              .agg(F.sum("incidents").alias("incidents"), F.sum("delays").alias("delays"),
                   F.kll_merge_agg_bigint(F.when(F.col("delays") > 0, F.col("delay_sketch"))).alias("delay_sketch"),
                   F.hll_sketch_estimate(F.hll_union_agg("location_sketch")).alias("distinct_locations")))
    quantiles = [F.when(F.col("delays") > 0, F.kll_sketch_get_quantile_bigint("delay_sketch", F.lit(q))).alias(name)
                 for name, q in (("p50", 0.5), ("p90", 0.9))]
    return merged.select("service_type", "first_day", "last_day", "incidents", *quantiles, "distinct_locations")
