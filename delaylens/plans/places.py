"""Road incidents on the map: delay at listed places, and areas of neighbouring places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylens.functions.text import spelling_normal_form
from delaylens.operators.components import connected_components
from delaylens.operators.storing import stored

#: Mean radius of the earth in metres.
EARTH_RADIUS = 6_371_000.0


def listed_places(points: DataFrame) -> DataFrame:
    """(form, point): of places with coordinates that differ only in case and white space, the one with the lowest id."""
    return (points.where("place is not null and latitude is not null and longitude is not null")
            .groupBy(spelling_normal_form(F.col("place")).alias("form"))
            .agg(F.min(F.struct("place_id", "place", "latitude", "longitude")).alias("point")))


def delay_map_layer(incidents: DataFrame, points: DataFrame) -> DataFrame:
    """Incidents and delay per listed place, and one row for incidents that no place matches.

    ``incidents`` has ``location`` and ``min_delay``.  Locations and places
    match when they differ only in case and white space; of places that are
    listed twice the lowest id counts, and those without coordinates don't.
    Incidents are combined per spelling before they meet the places.
    """
    counted = (incidents.groupBy(spelling_normal_form(F.col("location")).alias("form"))
               .agg(F.count(F.lit(1)).alias("incidents"), F.sum("min_delay").alias("total_delay")))
    return (counted.join(listed_places(points), "form", "left").groupBy("point")
            .agg(F.sum("incidents").alias("incidents"), F.sum("total_delay").alias("total_delay"))
            .select("point.place_id", "point.place", "point.latitude", "point.longitude", "incidents", "total_delay"))


def great_circle_metres(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance on the sphere between two points given in degrees."""
    north = F.sin((F.radians(lat_b) - F.radians(lat_a)) / 2)
    east = F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2)
    part = north * north + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * east * east
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def _links(places: DataFrame, metres: float) -> DataFrame:
    """(src, dst): enough links between places at most ``metres`` apart to join all that chain together.

    Places are put into cubes of the space around the earth's centre, so that
    neighbours are in nearby cubes wherever on earth they are.  A cube is so
    small that all its places belong together; each is linked to the first.
    Two cubes need one link, if any of their places are near enough.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    # the diagonal of a cube is a little shorter than the distance
    cubes = places.select("place_id", "latitude", "longitude", *[
        F.floor(at * EARTH_RADIUS * 1.74 / metres).alias(axis) for axis, at in axes.items()])
    cubes = stored(cubes, "place-cubes")
    first = cubes.groupBy(*axes).agg(F.min("place_id").alias("dst"))
    within = cubes.join(first, list(axes)).where("place_id != dst").select(F.col("place_id").alias("src"), "dst")

    # places on one point are compared once
    points = cubes.groupBy(*axes, "latitude", "longitude").agg(F.min("place_id").alias("place_id"))
    around = points
    for axis in axes:
        around = around.withColumn(f"to_{axis}", F.explode(F.sequence(F.col(axis) - 2, F.col(axis) + 2)))
    other = F.struct(*[F.col(f"b.{axis}") for axis in axes])
    apart = great_circle_metres(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    between = (points.alias("a").join(around.alias("b"), [F.col(f"a.{axis}") == F.col(f"b.to_{axis}") for axis in axes])
               .where((F.struct(*[F.col(f"a.{axis}") for axis in axes]) < other) & (apart <= metres))
               .groupBy(*[F.col(f"a.{axis}") for axis in axes], other)
               .agg(F.min(F.struct(F.col("a.place_id").alias("src"), F.col("b.place_id").alias("dst"))).alias("link"))
               .select("link.*"))
    return within.unionByName(between)


def hotspot_areas(layer: DataFrame, metres: float = 200.0) -> DataFrame:
    """Incidents and delay per area of the map layer.

    Places at most ``metres`` apart belong to one area, and such links
    chain, so that a junction's stops and corners count together.
    """
    places = stored(layer.where("place_id is not null"), "map-places")
    areas = connected_components(places.select(F.col("place_id").alias("node")).distinct(),
                                 _links(places, metres))
    return (places.join(areas, F.col("place_id") == F.col("node"))
            .groupBy(F.col("component").alias("area_id"))
            .agg(F.count(F.lit(1)).alias("places"), F.avg("latitude").alias("latitude"),
                 F.avg("longitude").alias("longitude"), F.sum("incidents").alias("incidents"),
                 F.sum("total_delay").alias("total_delay")))


#: Pairs of a location and a place that a task compares, at most.
TASK_PAIRS = 500_000


def _grams(text: Column) -> Column:
    """The distinct runs of three characters in a text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(.{3}))"), F.lit(1)))


def unplaced_location_candidates(incidents: DataFrame, points: DataFrame, least: float = 0.6,
                                 top: int = 3) -> DataFrame:
    """The ``top`` listed places most similar to each location that the map layer cannot place.

    A place's similarity is the weight of its three-character runs that the
    location has too, as a share of the weight of all its runs; rare runs
    weigh more.  Only those of at least ``least`` are returned.

    A place that is similar enough shares many of its rare runs, as its common
    ones do not weigh enough.  Locations meet places through the rare runs only,
    so that common ones pair nothing.
    """
    entries = listed_places(points).select("form", "point.place_id", "point.place", _grams(F.col("form")).alias("grams"))
    entries = stored(entries, "listed-places")
    unplaced = (incidents.where("location is not null").groupBy(spelling_normal_form(F.col("location")).alias("location"))
                .agg(F.count(F.lit(1)).alias("incidents")).join(entries, F.col("location") == F.col("form"), "left_anti"))
    unplaced = stored(unplaced.withColumn("has", _grams(F.col("location"))), "unplaced-locations")

    total = entries.count()
    runs = entries.select("place_id", F.explode("grams").alias("gram"))
    weights = runs.groupBy("gram").agg(F.log(F.lit(total) / F.count(F.lit(1))).alias("weight"))
    weighed = runs.join(weights, "gram").groupBy("place_id").agg(
        F.sort_array(F.collect_list(F.struct("weight", "gram")), asc=False).alias("runs"), F.sum("weight").alias("all"))
    weighed = stored(weighed.where(F.col("all") > 0), "weighed-places")
    # small tables make many pairs, so tasks are planned by the number of pairs, not by bytes
    tasks = unplaced.count() * total // TASK_PAIRS + 1
    # rarest first; the most common runs, which weigh half of what is needed at most, are left for the exact check
    onward = Window.partitionBy("place_id").orderBy("at").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    enough = (least - 1e-6) * F.col("all")
    telling = (weighed.repartition(tasks, "place_id").select("place_id", "all", F.posexplode("runs").alias("at", "run"))
               .withColumn("onward", F.sum("run.weight").over(onward)).where(F.col("onward") >= enough / 2)
               .select("place_id", "all", "run.gram", "run.weight"))
    pairs = (unplaced.repartition(tasks, "location").select("location", F.explode("has").alias("gram")).join(telling, "gram")
             .groupBy("location", "place_id", "all").agg(F.sum("weight").alias("shared"))
             .where(F.col("shared") >= enough / 2).select("location", "place_id"))

    shared = F.filter("runs", lambda run: F.array_contains("has", run["gram"]))
    similarity = F.round(F.aggregate(shared, F.lit(0.0), lambda sum_, run: sum_ + run["weight"]) / F.col("all"), 6)
    found = (pairs.join(unplaced, "location").join(weighed, "place_id")
             .select("location", "place_id", "incidents", similarity.alias("similarity"))
             .where(F.col("similarity") >= least))
    best = Window.partitionBy("location").orderBy(F.desc("similarity"), "place_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(entries.select("place_id", "place"), "place_id")
            .select("location", "rank", "place_id", "place", "similarity", "incidents"))
