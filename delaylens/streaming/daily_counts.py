"""Daily incident counts per service, finalised once a lateness allowance has passed.

The event time is the incident's date, as the instant of its midnight in
UTC, so day windows line up with dates whatever the session time zone.  The watermark trails the latest
date seen by the allowance; a day's count is emitted once, when the
watermark passes the end of that day, and rows arriving for a day already
behind the watermark are dropped.  State is kept only for days not yet
finalised, so it stays bounded however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.plans import tables
from delaylens.streaming.feeds import run_to_end


def daily_counts_stream(bus: DataFrame, streetcar: DataFrame, subway: DataFrame,
                        allowed_lateness: str = "7 days") -> DataFrame:
    """Finalised (service_type, day, incidents) rows of the combined feeds."""
    combined = tables.all_delays(tables.bus_delays(bus), tables.streetcar_delays(streetcar),
                                 tables.subway_delays_undecoded(subway))
    midnight = F.timestamp_seconds(F.unix_date("Date").cast("bigint") * 86_400)
    timed = (combined.where(F.col("Date").isNotNull())
             .withColumn("event_time", midnight)
             .withWatermark("event_time", allowed_lateness))
    day = F.date_from_unix_date((F.unix_seconds(F.col("day_window.start")) / 86_400).cast("int"))
    return (timed.groupBy("service_type", F.window("event_time", "1 day").alias("day_window"))
            .agg(F.count(F.lit(1)).alias("incidents"))
            .select("service_type", day.alias("day"), "incidents"))


def run_daily_counts(spark: SparkSession, streams: dict[str, DataFrame], out_path: str,
                     checkpoint: str, allowed_lateness: str = "7 days") -> DataFrame:
    """Process all available input into an append-only Parquet table and read it."""
    counts = daily_counts_stream(streams["bus"], streams["streetcar"], streams["subway"],
                                 allowed_lateness)
    run_to_end(counts.writeStream.outputMode("append").format("parquet").option("path", out_path),
               checkpoint)
    return spark.read.parquet(out_path)
