"""As-of join: the latest event before each moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylens.operators.storing import stored


def latest_before(moments: DataFrame, events: DataFrame, time: str) -> DataFrame:
    """(``time``, ``event``) for each distinct ``time`` of ``moments``.

    ``event`` is the row of ``events`` with the latest ``time`` strictly before,
    however long ago, or NULL.  ``events`` must hold a time once at most.
    Moments and events are merged in order within each day, and a day's last
    event is handed on to the days after it.  As equal moments are asked for
    once, a day holds as many rows as the clock has values, however many rows
    ask.
    """
    asked = moments.select(time).where(F.col(time).isNotNull()).distinct()
    event = events.select(time, F.struct(*events.columns).alias("event"))
    merged = stored(event.unionByName(asked, allowMissingColumns=True).withColumn("_day", F.to_date(time)), "merged-times")
    # at equal times the moment comes first, as an event must be earlier
    so_far = (Window.partitionBy("_day").orderBy(time, F.col("event").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_day = merged.withColumn("_latest", F.last("event", ignorenulls=True).over(so_far)).where("event is null")
    # one row per day of the calendar
    days = merged.groupBy("_day").agg(F.max_by("event", F.when(F.col("event").isNotNull(), F.col(time))).alias("_last"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_day", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    return in_day.join(carried, "_day").select(time, F.coalesce("_latest", "_carried").alias("event"))
