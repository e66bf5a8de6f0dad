"""Per-service monthly incident and delay totals, kept current as incidents stream in.

The streaming aggregation keeps one state row per service and month in
the checkpoint.  In update mode each batch emits only the months it
changed; those rows are published per batch, and the current table is
the latest published row of every month.  No watermark is set, so a row
dated in an old month still updates that month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaylens.plans import reports, tables
from delaylens.streaming.feeds import latest_per_key, publish_epochs, run_to_end

KEYS = ["service_type", "month"]


def monthly_totals_stream(bus: DataFrame, streetcar: DataFrame, subway: DataFrame,
                          lookup: DataFrame) -> DataFrame:
    """The streaming aggregate over raw feed streams and the fixed code lookup."""
    combined = tables.all_delays(tables.bus_delays(bus), tables.streetcar_delays(streetcar),
                                 tables.subway_delays(subway, lookup))
    return reports.delay_by_month(combined)


def run_monthly_totals(spark: SparkSession, streams: dict[str, DataFrame], lookup: DataFrame,
                       out_path: str, checkpoint: str) -> DataFrame:
    """Process all available input and return the current totals table."""
    agg = monthly_totals_stream(streams["bus"], streams["streetcar"], streams["subway"], lookup)
    run_to_end(agg.writeStream.outputMode("update").foreachBatch(publish_epochs(out_path)),
               checkpoint)
    return current_totals(spark, out_path)


def current_totals(spark: SparkSession, out_path: str) -> DataFrame:
    return latest_per_key(spark.read.parquet(out_path), KEYS).select(
        "service_type", "month", "incidents", "total_delay", "mean_delay")
