"""Approximate summaries: quantiles, distinct counts and frequent locations.

Quantiles and distinct counts use Spark's mergeable sketches
(Greenwald-Khanna summaries and Apache DataSketches HLL), built per task and
merged, so their memory does not grow with the data.  Their accuracy
settings sit well inside the required error: quantile rank error 1/10,000
of n, and a distinct-count relative standard error of about 0.4%
(2^16 registers).  The HLL sketch is one binary buffer per group, which
keeps the generated aggregation code small whatever its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.plans.reports import fleet_rows

QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000


def delay_percentiles_approx(all_delays: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per service."""
    q = F.percentile_approx("Min Delay", QUANTILES, QUANTILE_ACCURACY)
    per = (all_delays.where(F.col("Min Delay").isNotNull())
           .groupBy("service_type").agg(q.alias("q")))
    return per.select("service_type", *[F.col("q")[i].cast("int").alias(name)
                                        for i, name in enumerate(["p50", "p90", "p99"])])


HLL_LG_K = 16


def approx_distinct(col: str, lg_k: int = HLL_LG_K) -> F.Column:
    """Estimated number of distinct non-NULL values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def distinct_locations_approx(road: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct non-NULL location spellings per road service."""
    return road.groupBy("service_type").agg(
        approx_distinct("Location", lg_k).alias("distinct_locations"))


def distinct_vehicles_approx(bus: DataFrame, streetcar: DataFrame, subway_undecoded: DataFrame,
                             lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct known vehicles (not NULL, not 0) per service."""
    # unknown numbers become NULL, so that a service with no others still has its row
    rows = fleet_rows(bus, streetcar, subway_undecoded).withColumn("vehicle", F.nullif("vehicle", F.lit(0)))
    return (rows.groupBy("service_type")
            .agg(approx_distinct("vehicle", lg_k).alias("distinct_vehicles")))


def frequent_locations(road: DataFrame, share: float = 0.01) -> DataFrame:
    """Road locations holding at least ``share`` of all road incidents, with their counts.

    The per-location counts are a partial (map-side) aggregate whose size
    is the number of distinct places, not the number of incidents, so the
    counts are exact and the list has no false members or misses.  The
    total is a scalar subquery over the same counts, whose shuffle is reused,
    and no task ever holds all locations (as a global window over the counts
    would).
    """
    counts = road.groupBy("Location").agg(F.count(F.lit(1)).alias("est_incidents"))
    total = counts.agg(F.sum("est_incidents")).scalar()
    return (counts.where(F.col("Location").isNotNull()
                         & (F.col("est_incidents") >= F.lit(share) * total))
            .select("Location", "est_incidents"))
