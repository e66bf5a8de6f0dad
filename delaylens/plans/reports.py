"""Dashboard reports over the published delay tables.

Each report is one lazy plan: aggregations run as partial (map-side)
aggregates followed by one shuffle on the grouping keys, so a hot key such
as a busy route is combined inside each task before it moves.  Rankings
aggregate first and rank the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylens.functions import hour_of_day, minute_of_day, month_start, unified_direction

DELAY = "Min Delay"


def incidents() -> Column:
    return F.count(F.lit(1)).alias("incidents")


def total_delay(col: str = DELAY) -> Column:
    return F.sum(F.col(col)).cast("bigint").alias("total_delay")


def mean_delay(col: str = DELAY) -> Column:
    return F.avg(F.col(col)).alias("mean_delay")


def delay_measures() -> list[Column]:
    """Row count, sum and mean of non-NULL delay minutes (NULL when none)."""
    return [incidents(), total_delay(), mean_delay()]


def _ranked(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """Global top-k: each task keeps its own top k, then k rows are ranked."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _ranked_within(df: DataFrame, part: list[str], order: list[Column], k: int) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(*order)
    return (df.withColumn("rank", F.row_number().over(w).cast("int"))
              .where(F.col("rank") <= k))


# --- counts and profiles -----------------------------------------------------

def count_by_service(road: DataFrame) -> DataFrame:
    """Road incidents per service after bus and streetcar are combined."""
    return road.groupBy("service_type").count()


def delay_by_month(all_delays: DataFrame) -> DataFrame:
    """Incidents and delay per service and month (NULL dates form a NULL month)."""
    return (all_delays.groupBy("service_type", month_start(F.col("Date")).alias("month"))
            .agg(*delay_measures()))


def day_of_week_profile(all_delays: DataFrame) -> DataFrame:
    """Incidents and delay per service and weekday name as typed in the sheet."""
    return all_delays.groupBy("service_type", "Day").agg(*delay_measures())


def hour_of_day_profile(all_delays: DataFrame) -> DataFrame:
    """Incidents and delay per service and hour, reading 12- and 24-hour clocks."""
    return (all_delays.groupBy("service_type", hour_of_day(F.col("Time")).alias("hour"))
            .agg(*delay_measures()))


def weekday_weekend_split(all_delays: DataFrame) -> DataFrame:
    """Weekday vs weekend incidents and delay, judged from the date."""
    day_type = F.when(F.dayofweek("Date").isin(1, 7), "weekend").otherwise("weekday")
    return (all_delays.where(F.col("Date").isNotNull())
            .groupBy("service_type", day_type.alias("day_type")).agg(*delay_measures()))


def yearly_summary(all_delays: DataFrame) -> DataFrame:
    """Incidents, delay and active days per service and calendar year of occurrence."""
    return (all_delays.groupBy("service_type", F.year("Date").alias("year"))
            .agg(*delay_measures(), F.count_distinct("Date").alias("active_days")))


def service_share(all_delays: DataFrame) -> DataFrame:
    """Each service's share of all incidents and of all delay minutes."""
    per = all_delays.groupBy("service_type").agg(incidents(), total_delay())
    everything = Window.partitionBy()
    all_rows = F.sum("incidents").over(everything)
    all_delay = F.sum("total_delay").over(everything)
    return per.select(
        "service_type", "incidents",
        (F.col("incidents") / all_rows).alias("incident_share"),
        "total_delay",
        F.when(all_delay != 0, F.col("total_delay") / all_delay).alias("delay_share"))


def direction_spellings(all_delays: DataFrame) -> DataFrame:
    """Rows per service and direction spelling exactly as stored."""
    return (all_delays.groupBy("service_type", "Direction")
            .agg(F.count(F.lit(1)).alias("rows")))


def direction_normalised(all_delays: DataFrame) -> DataFrame:
    """Incidents and delay per service and direction folded to N/S/E/W/B."""
    return (all_delays.groupBy("service_type", unified_direction(F.col("Direction")).alias("direction"))
            .agg(incidents(), total_delay()))


def service_month_pivot(all_delays: DataFrame,
                        services: tuple[str, ...] = ("bus", "streetcar", "subway")) -> DataFrame:
    """One row per month with each service's incident count side by side."""
    pivoted = (all_delays.where(F.col("Date").isNotNull())
               .groupBy(month_start(F.col("Date")).alias("month"))
               .pivot("service_type", list(services)).count())
    return pivoted.select("month", *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s)
                                     for s in services])


def delay_rollup(all_delays: DataFrame) -> DataFrame:
    """Per service and month, per service, and overall totals in one table.

    The overall row is there even without incidents.
    """
    rows = all_delays.select("service_type", "Date", DELAY, F.lit(1).alias("counted"))
    # a row that counts nothing, as a rollup of no rows has no total
    blank = all_delays.sparkSession.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields])
    rolled = (rows.unionByName(blank).rollup("service_type", month_start(F.col("Date")).alias("month"))
              .agg(F.count("counted").alias("incidents"), total_delay(), F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, "service_month")
             .when(F.col("gid") == 1, "service").otherwise("all"))
    return (rolled.where((F.col("incidents") > 0) | (F.col("gid") == 3))
            .select(level.alias("level"), "service_type", "month", "incidents", "total_delay"))


# --- time series -------------------------------------------------------------

def monthly_counts(all_delays: DataFrame) -> DataFrame:
    return (all_delays.where(F.col("Date").isNotNull())
            .groupBy("service_type", month_start(F.col("Date")).alias("month"))
            .agg(incidents()))


def month_coverage_gaps(all_delays: DataFrame) -> DataFrame:
    """Months with no incidents between a service's first and last month."""
    following = F.lead("month").over(Window.partitionBy("service_type").orderBy("month"))
    month = F.expr("INTERVAL 1 MONTH")
    return (monthly_counts(all_delays).withColumn("next", following)
            .where(F.col("next") > F.add_months("month", 1))
            .select("service_type", F.explode(F.sequence(
                F.add_months("month", 1), F.add_months("next", -1), month)).alias("month")))


def monthly_change_vs_prior_year(all_delays: DataFrame) -> DataFrame:
    """Monthly incidents next to the same month one year earlier."""
    year_before = (Window.partitionBy("service_type").orderBy(F.year("month") * 12 + F.month("month"))
                   .rangeBetween(-12, -12))
    change = F.col("incidents") - F.col("prior_incidents")
    return (monthly_counts(all_delays).withColumn("prior_incidents", F.max("incidents").over(year_before))
            .select("service_type", "month", "incidents", "prior_incidents", change.alias("change"),
                    (change / F.col("prior_incidents")).alias("change_ratio")))


def daily_running_delay(all_delays: DataFrame) -> DataFrame:
    """Daily delay per service with a running total restarting each year."""
    daily = (all_delays.where(F.col("Date").isNotNull())
             .groupBy("service_type", "Date")
             .agg(F.coalesce(F.sum(DELAY), F.lit(0)).cast("bigint").alias("day_delay")))
    w = (Window.partitionBy("service_type", F.year("Date")).orderBy("Date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_delay", F.sum("day_delay").over(w).cast("bigint"))


# --- places, causes, routes and vehicles ---------------------------------------

def _place_order(place: str) -> list[Column]:
    return [F.col("total_delay").desc_nulls_last(), F.col("incidents").desc(), F.col(place).asc()]


def delay_hotspots(road: DataFrame, k: int = 20) -> DataFrame:
    """Top-k road locations by total delay, both services pooled."""
    per = road.where(F.col("Location").isNotNull()).groupBy("Location").agg(*delay_measures())
    ranked = _ranked(per, _place_order("Location"), k)
    return ranked.select("rank", "Location", "incidents", "total_delay", "mean_delay")


def station_delay_ranking(subway: DataFrame, k: int = 10) -> DataFrame:
    """Top-k subway stations by total delay."""
    per = (subway.where(F.col("Station").isNotNull()).groupBy("Station")
           .agg(incidents(), total_delay()))
    ranked = _ranked(per, _place_order("Station"), k)
    return ranked.select("rank", "Station", "incidents", "total_delay")


def hotspot_geocode_points(road: DataFrame) -> DataFrame:
    """Every suffixed road location with totals per service, for the map layer."""
    svc = F.col("service_type")
    return (road.where(F.col("Location").isNotNull()).groupBy("Location")
            .agg(incidents(),
                 F.count_if(svc == "bus").alias("bus_incidents"),
                 F.count_if(svc == "streetcar").alias("streetcar_incidents"),
                 total_delay(), mean_delay()))


def location_first_last_seen(road: DataFrame) -> DataFrame:
    """First and last report date and active days of each road location."""
    return (road.where(F.col("Location").isNotNull()).groupBy("Location")
            .agg(incidents(), F.min("Date").alias("first_date"), F.max("Date").alias("last_date"),
                 F.count_distinct("Date").alias("active_days")))


def incident_type_monthly_trend(road: DataFrame) -> DataFrame:
    """Monthly incidents and delay per road service and incident type."""
    return (road.groupBy("service_type", month_start(F.col("Date")).alias("month"), "Incident")
            .agg(incidents(), total_delay()))


def delay_root_causes(road: DataFrame, subway: DataFrame) -> DataFrame:
    """Delay per service and cause: incident type on the road, code text underground."""
    causes = road.select("service_type", F.col("Incident").alias("cause"), DELAY).unionByName(
        subway.select(F.lit("subway").alias("service_type"),
                      F.col("Code_Description").alias("cause"), DELAY))
    return causes.groupBy("service_type", "cause").agg(*delay_measures())


def top_causes_per_service(road: DataFrame, subway: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent non-NULL causes per service."""
    causes = delay_root_causes(road, subway).where(F.col("cause").isNotNull())
    order = [F.col("incidents").desc(), F.col("total_delay").desc_nulls_last(), F.col("cause").asc()]
    return (_ranked_within(causes, ["service_type"], order, k)
            .select("service_type", "rank", "cause", "incidents", "total_delay"))


def subway_cause_monthly_trend(subway: DataFrame) -> DataFrame:
    """Monthly subway incidents, delay and codes per decoded cause."""
    return (subway.groupBy(month_start(F.col("Date")).alias("month"), "Code_Description")
            .agg(incidents(), total_delay(), F.count_distinct("Delay_Code").alias("codes")))


def _known_vehicle(c: str) -> Column:
    return F.when(F.col(c) != 0, F.col(c))


def route_delay_summary(bus: DataFrame) -> DataFrame:
    """Incidents, delay and distinct buses per bus route."""
    return (bus.groupBy("Bus_Route")
            .agg(*delay_measures(), F.count_distinct(_known_vehicle("Bus_Number")).alias("vehicles")))


def streetcar_line_summary(streetcar: DataFrame) -> DataFrame:
    """Incidents, delay and distinct streetcars per streetcar line."""
    return (streetcar.groupBy("Strcar_Route")
            .agg(*delay_measures(),
                 F.count_distinct(_known_vehicle("Strcar_Number")).alias("vehicles")))


def subway_line_summary(subway: DataFrame) -> DataFrame:
    """Incidents, delay and affected stations per published line name."""
    return (subway.groupBy("Line")
            .agg(*delay_measures(), F.count_distinct("Station").alias("stations")))


def top_routes_per_month(bus: DataFrame, k: int = 3) -> DataFrame:
    """The k bus routes with the most delay minutes in each month."""
    per = (bus.where(F.col("Date").isNotNull() & F.col("Bus_Route").isNotNull())
           .groupBy(month_start(F.col("Date")).alias("month"), "Bus_Route")
           .agg(incidents(), total_delay()))
    order = [F.col("total_delay").desc_nulls_last(), F.col("incidents").desc(),
             F.col("Bus_Route").asc()]
    return (_ranked_within(per, ["month"], order, k)
            .select("month", "rank", "Bus_Route", "incidents", "total_delay"))


def fleet_rows(bus: DataFrame, streetcar: DataFrame, subway_undecoded: DataFrame) -> DataFrame:
    """(service_type, vehicle, Date, Min Delay) of all three fleets."""
    parts = [(bus, "Bus_Number", "bus"), (streetcar, "Strcar_Number", "streetcar"),
             (subway_undecoded, "Train_Num", "subway")]
    frames = [df.select(F.lit(tag).alias("service_type"), F.col(v).alias("vehicle"), "Date", DELAY)
              for df, v, tag in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def vehicle_incident_counts(bus: DataFrame, streetcar: DataFrame,
                            subway_undecoded: DataFrame) -> DataFrame:
    """Incidents, delay and first/last dates per known vehicle of each service."""
    rows = fleet_rows(bus, streetcar, subway_undecoded)
    return (rows.where(F.col("vehicle").isNotNull() & (F.col("vehicle") != 0))
            .groupBy("service_type", "vehicle")
            .agg(incidents(), total_delay(), F.min("Date").alias("first_date"),
                 F.max("Date").alias("last_date")))


def vehicle_repeat_incidents(bus: DataFrame) -> DataFrame:
    """Per bus and day: that day's incidents and the trailing seven days' incidents."""
    daily = (bus.where(F.col("Bus_Number").isNotNull() & (F.col("Bus_Number") != 0)
                       & F.col("Date").isNotNull())
             .groupBy("Bus_Number", "Date").agg(F.count(F.lit(1)).alias("day_incidents")))
    w = Window.partitionBy("Bus_Number").orderBy(F.unix_date("Date")).rangeBetween(-6, 0)
    return daily.withColumn("incidents_7d", F.sum("day_incidents").over(w).cast("bigint"))


def delay_cascades(bus: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Runs of a route's incidents on one day, each within ``gap_minutes`` of the last.

    Rows are first combined per route, date and minute (at most 1,440 per
    route and day), so the ordered scan that finds the runs never holds
    more than one day of minutes for a route, however hot the route is.
    """
    minute = minute_of_day(F.col("Time"))
    per_minute = (bus.where(F.col("Bus_Route").isNotNull() & F.col("Date").isNotNull()
                            & minute.isNotNull())
                  .groupBy("Bus_Route", "Date", minute.alias("minute"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sum(DELAY).alias("delay")))
    w = Window.partitionBy("Bus_Route", "Date").orderBy("minute")
    starts = F.when(F.col("minute") - F.lag("minute").over(w) <= gap_minutes, 0).otherwise(1)
    numbered = (per_minute.withColumn("is_start", starts)
                .withColumn("cascade", F.sum("is_start").over(
                    w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (numbered.groupBy("Bus_Route", "Date", "cascade")
            .agg(F.min("minute").cast("int").alias("start_minute"),
                 F.max("minute").cast("int").alias("end_minute"),
                 F.sum("n").cast("bigint").alias("incidents"),
                 F.sum("delay").cast("bigint").alias("total_delay"))
            .drop("cascade"))


# --- further dashboard views ------------------------------------------------------------

def station_hour_heatmap(subway: DataFrame) -> DataFrame:
    """Incidents and delay per subway station and hour of day (the station heat map)."""
    return (subway.groupBy("Station", hour_of_day(F.col("Time")).alias("hour"))
            .agg(*delay_measures()))


def code_usage_trend(subway_undecoded: DataFrame, lookup: DataFrame) -> DataFrame:
    """Incidents per raw delay code and month, and whether the lookup decodes the code.

    The lookup is reduced to its distinct codes before the join, so the
    join never multiplies incident rows.
    """
    known = lookup.select(F.col("Delay_Code").alias("Code")).distinct().withColumn("decoded", F.lit(True))
    per = (subway_undecoded.groupBy(month_start(F.col("Date")).alias("month"), "Code")
           .agg(incidents(), total_delay()))
    return (per.join(known, "Code", "left")
            .select("month", "Code", F.coalesce("decoded", F.lit(False)).alias("decoded"),
                    "incidents", "total_delay"))


def route_direction_balance(bus: DataFrame) -> DataFrame:
    """Per bus route and folded direction: incidents, delay and the share of the route's incidents."""
    per = (bus.groupBy("Bus_Route", unified_direction(F.col("Direction")).alias("direction"))
           .agg(incidents(), total_delay()))
    route_total = F.sum("incidents").over(Window.partitionBy("Bus_Route"))
    return per.withColumn("route_share", F.col("incidents") / route_total)


# Upper bounds (minutes, inclusive) and names of the delay bands.
DELAY_BANDS = [(0, "0"), (10, "1-10"), (30, "11-30"), (60, "31-60")]
LONGEST_BAND = "over 60"


def delay_severity_bands(all_delays: DataFrame) -> DataFrame:
    """Incidents, delay and incident share per service and delay band.

    The "0" band also holds the rare negative delays; rows without a delay
    form a NULL band; a service's shares sum to 1.
    """
    d = F.col(DELAY)
    band = None
    for upper, name in DELAY_BANDS:
        band = F.when(d <= upper, name) if band is None else band.when(d <= upper, name)
    band = band.when(d.isNotNull(), LONGEST_BAND)
    per = all_delays.groupBy("service_type", band.alias("band")).agg(incidents(), total_delay())
    share = F.col("incidents") / F.sum("incidents").over(Window.partitionBy("service_type"))
    return per.withColumn("incident_share", share)


def route_hour_heatmap(bus: DataFrame) -> DataFrame:
    """Incidents and delay per bus route and hour of day (NULL hour for unreadable times)."""
    return (bus.groupBy("Bus_Route", hour_of_day(F.col("Time")).alias("hour"))
            .agg(*delay_measures()))
