"""Incident feeds read as streams, and the idempotent per-batch publisher.

New sheet files arriving in a folder become micro-batches.  Cleaning and
combining reuse the batch table plans unchanged, since every step before
an aggregation is a per-row projection, filter, union or a join to the
fixed code lookup (a stream-static join).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.sources.paths import is_folder
from delaylens.sources.raw import FEEDS


def stream_feed(spark: SparkSession, folder: str, service: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one feed's sheet files from ``folder`` with its declared schema."""
    reader = spark.readStream.schema(FEEDS[service].schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_landed_tables(spark: SparkSession, tables_dir: str, services: list[str],
                         max_files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """Stream the landed ``<table>.parquet`` of the given services, each one file or a folder of parts."""
    def stream(service: str) -> DataFrame:
        name = f"{FEEDS[service].raw_table}.parquet"
        if is_folder(spark, f"{tables_dir}/{name}"):
            return stream_feed(spark, f"{tables_dir}/{name}", service, None, max_files_per_trigger)
        return stream_feed(spark, tables_dir, service, name, max_files_per_trigger)

    return {s: stream(s) for s in services}


def publish_epochs(out_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer putting each batch in its own ``epoch=<id>`` folder.

    A batch that is retried after a failure has the same id and replaces
    its own folder, so every batch is published exactly once.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/epoch={epoch_id}")
    return write


def latest_per_key(published: DataFrame, keys: list[str]) -> DataFrame:
    """The most recently published row of every key (NULL keys included)."""
    values = [c for c in published.columns if c not in keys and c != "epoch"]
    newest = F.max_by(F.struct(*values), F.col("epoch")).alias("row")
    return published.groupBy(*keys).agg(newest).select(*keys, *[f"row.{c}" for c in values])


def run_to_end(query_builder, checkpoint: str) -> None:
    """Start a stream that processes all available input, then wait for it."""
    query = (query_builder.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
