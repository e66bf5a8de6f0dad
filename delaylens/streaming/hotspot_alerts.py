"""Alerts for road locations that reach a number of incidents on one day.

Per (Location, Date) counts live in the streaming aggregation state in the
checkpoint.  Each batch sees the pairs whose count changed; pairs at or
above the threshold are published with their current count.  A pair's
alert is raised in the first batch that publishes it: the alert log for a
batch holds the published pairs absent from the earlier batches' alert
logs (which hold each alerted pair once), so each alert is raised exactly
once even when a batch is retried.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.plans import tables
from delaylens.sources.paths import is_folder
from delaylens.streaming.feeds import run_to_end

KEYS = ["Location", "Date"]


def pair_counts_stream(bus: DataFrame, streetcar: DataFrame) -> DataFrame:
    """Running incident counts per road location and day."""
    road = tables.road_delays(tables.bus_delays(bus), tables.streetcar_delays(streetcar))
    return (road.where(F.col("Location").isNotNull() & F.col("Date").isNotNull())
            .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("incidents")))


def publish_alerts(spark: SparkSession, out_path: str, threshold: int) -> Callable[[DataFrame, int], None]:
    counts_path, alerts_path = f"{out_path}/counts", f"{out_path}/alerts"

    def write(batch: DataFrame, epoch_id: int) -> None:
        hot = batch.where(F.col("incidents") >= threshold)
        hot.write.mode("overwrite").parquet(f"{counts_path}/epoch={epoch_id}")
        fresh = spark.read.parquet(f"{counts_path}/epoch={epoch_id}")
        if is_folder(spark, alerts_path):
            alerted = spark.read.parquet(alerts_path).where(F.col("epoch") < epoch_id).select(*KEYS)
            fresh = fresh.join(alerted, KEYS, "left_anti")
        (fresh.withColumn("alert_batch", F.lit(epoch_id))
         .write.mode("overwrite").parquet(f"{alerts_path}/epoch={epoch_id}"))
    return write


def run_hotspot_alerts(spark: SparkSession, streams: dict[str, DataFrame], out_path: str,
                       checkpoint: str, threshold: int = 10) -> DataFrame:
    """Process all available input; return every alerted pair with its final count."""
    counts = pair_counts_stream(streams["bus"], streams["streetcar"])
    run_to_end(counts.writeStream.outputMode("update")
               .foreachBatch(publish_alerts(spark, out_path, threshold)), checkpoint)
    return alerted_pairs(spark, out_path)


def alert_log(spark: SparkSession, out_path: str) -> DataFrame:
    """Every raised alert: the pair, its count when raised, and the batch."""
    return spark.read.parquet(f"{out_path}/alerts")


def alerted_pairs(spark: SparkSession, out_path: str) -> DataFrame:
    """Each alerted pair with its latest count."""
    if not is_folder(spark, f"{out_path}/counts"):
        return spark.createDataFrame([], "Location string, Date date, incidents bigint")
    published = spark.read.parquet(f"{out_path}/counts")
    return published.groupBy(*KEYS).agg(F.max("incidents").alias("incidents"))
