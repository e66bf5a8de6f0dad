"""Bus and streetcar incidents at one place within minutes of each other, matched as they stream in.

Each batch of new incidents is condensed to counts per place and minute, so
that busy places and repeated rows don't multiply.  The new counts of either
service are joined with the new ones of the other and with those kept from
earlier batches.  Only counts that incidents still to come may match are kept.
They are kept as files, so that a batch may be of any size; a stream goes on
where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.functions import spelling_normal_form
from delaylens.plans.incidents import stored_incidents
from delaylens.streaming.feeds import run_to_end

COUNTS_SCHEMA = "service_type string, place string, at timestamp, incidents bigint, batch bigint"
PAIRS_SCHEMA = ("place string, bus_at timestamp, bus_batch bigint, bus_incidents bigint, streetcar_batch bigint, "
                "streetcar_incidents bigint")


def minute_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per service, place and minute; ``at`` is the UTC instant of the same clock reading."""
    instant = F.timestamp_seconds(F.unix_date("day").cast("bigint") * 86_400 + F.col("minute") * 60)
    return (incidents.where("day is not null and minute is not null and location is not null")
            .groupBy("service_type", spelling_normal_form(F.col("location")).alias("place"), instant.alias("at"))
            .agg(F.count(F.lit(1)).alias("incidents")))


def joint_counts(counts: DataFrame, within: int = 30) -> DataFrame:
    """Each bus count with the streetcar incidents at its place at most ``within`` minutes away, per pair of batches."""
    bus, streetcar = [counts.where(F.col("service_type") == service).withColumnsRenamed(
        {c: f"{service}_{c}" for c in counts.columns}) for service in ("bus", "streetcar")]
    apart = F.expr(f"interval {int(within)} minutes")

    def slot(time: Column) -> Column:
        return F.floor(F.unix_seconds(time) / (120 * max(1, int(within))))

    # the time slot is part of the key, so that a place's counts are not compared with those of all its days
    bus = bus.withColumn("slot", slot(F.col("bus_at")))
    streetcar = streetcar.withColumn("streetcar_slot", F.explode(F.sequence(
        slot(F.col("streetcar_at") - apart), slot(F.col("streetcar_at") + apart))))
    near = F.col("streetcar_at").between(F.col("bus_at") - apart, F.col("bus_at") + apart)
    same = (F.col("bus_place") == F.col("streetcar_place")) & (F.col("slot") == F.col("streetcar_slot"))
    # grouped by the join's keys too, so that rows stay where the join put them
    return (bus.join(streetcar, same & near)
            .groupBy("bus_place", "slot", "bus_at", "bus_batch", "bus_incidents", "streetcar_batch")
            .agg(F.sum("streetcar_incidents").alias("streetcar_incidents"))
            .select(F.col("bus_place").alias("place"), "bus_at", "bus_batch", "bus_incidents", "streetcar_batch",
                    "streetcar_incidents"))


def _still_matchable(counts: DataFrame, within: int, allowed_lateness: str) -> DataFrame:
    """The counts that incidents still to come may match; all, while one of the services has not begun."""
    latest = [r["latest"] for r in counts.groupBy("service_type").agg(F.max("at").alias("latest")).collect()]
    if len(latest) < 2:
        return counts
    oldest = F.lit(min(latest)) - F.expr(f"interval {allowed_lateness}") - F.expr(f"interval {int(within)} minutes")
    return counts.where(F.col("at") >= oldest)


def _match_batch(path: str, within: int, allowed_lateness: str) -> Callable[[DataFrame, int], None]:
    def match(batch: DataFrame, number: int) -> None:
        # a batch that is repeated after a failure replaces what it had written
        def written(rows: DataFrame, name: str) -> DataFrame:
            rows.write.mode("overwrite").parquet(f"{path}/{name}/batch-{number}")
            return batch.sparkSession.read.schema(rows.schema).parquet(f"{path}/{name}/batch-{number}")

        counts = written(minute_counts(batch).withColumn("batch", F.lit(number).cast("bigint")), "counts")
        if number:
            counts = counts.unionByName(
                batch.sparkSession.read.schema(COUNTS_SCHEMA).parquet(f"{path}/kept/batch-{number - 1}"))
        written(joint_counts(counts, within).where(F.greatest("bus_batch", "streetcar_batch") == number), "pairs")
        written(_still_matchable(counts, within, allowed_lateness), "kept")

    return match


def joint_disruptions(pairs: DataFrame) -> DataFrame:
    """Bus incidents per place and time, and the streetcar incidents joint with them."""
    # the counts of one minute that came in several batches each meet all streetcar counts
    per_batch = pairs.repartition("place", "bus_at").groupBy("place", "bus_at", "bus_batch").agg(
        F.first("bus_incidents").alias("bus"), F.sum("streetcar_incidents").alias("streetcar"))
    time = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds("bus_at"))
    return per_batch.groupBy("place", "bus_at").agg(
        F.sum("bus").alias("bus_incidents"), F.max("streetcar").alias("streetcar_incidents")).select(
        "place", time.alias("bus_time"), "bus_incidents", "streetcar_incidents")


def run_joint_disruptions(spark: SparkSession, streams: dict[str, DataFrame], out_path: str, checkpoint: str,
                          within: int = 30, allowed_lateness: str = "1 day") -> DataFrame:
    """Process all available input; return what is joint so far.

    Incidents may come ``allowed_lateness`` after later ones of either feed,
    and one feed may run ahead of the other.  Feeds in order of day need an
    allowance of one day.
    """
    run_to_end(stored_incidents(streams).writeStream.foreachBatch(_match_batch(out_path, within, allowed_lateness)),
               checkpoint)
    return joint_disruptions(spark.read.schema(PAIRS_SCHEMA).parquet(f"{out_path}/pairs/batch-*"))
