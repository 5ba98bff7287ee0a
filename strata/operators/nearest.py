"""The nearest other listings of every listing, on the sphere.

Positions are points of the unit sphere in space, so the date line and the poles are places like
any other. Space is cut into cubes. All points within one cube's side of a point lie in its own
cube or one touching it, so a search there is complete up to that distance. Points that don't
find enough neighbours search again with larger cubes. The first cubes are chosen so small that
even the fullest holds few points.

Listings at the same place are one point with its first few ids: they share their neighbours.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import work_dir

EARTH_RADIUS_M = 6_371_000
#: Sides of the search cubes on the unit sphere, from about 100 m to the whole sphere.
SIDES = [2.0 / 4 ** level for level in range(8, -1, -1)]
#: Points that the fullest cube of the first search may hold.
FULLEST_CUBE = 256

PLACE = ["longitude", "latitude"]


def usable(longitude: Column, latitude: Column) -> Column:
    """Coordinates on the globe other than 0, 0; not for null and NaN."""
    return F.coalesce(longitude.between(-180, 180) & latitude.between(-90, 90) & ~((longitude == 0) & (latitude == 0)), F.lit(False))


def positions(records: DataFrame) -> DataFrame:
    """(id, longitude, latitude) from each id's newest record with usable coordinates."""
    newest = F.max(F.struct("snapshot_date", "ingested_at", *PLACE)).alias("n")
    return (records.filter(F.col("id").isNotNull() & usable(F.col("longitude"), F.col("latitude")))
            .groupBy("id").agg(newest).select("id", "n.longitude", "n.latitude"))


def distance_m(a: list[Column], b: list[Column]) -> Column:
    """Great-circle distance between (longitude, latitude) pairs in whole metres."""
    half = lambda x, y: F.pow(F.sin(F.radians(y - x) / 2), 2)
    part = half(a[1], b[1]) + F.cos(F.radians(a[1])) * F.cos(F.radians(b[1])) * half(a[0], b[0])
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(part, F.lit(1.0))))).cast("long")


def cube(side: float) -> list[Column]:
    """The cube of the given side that a place lies in, as three numbers."""
    lon, lat = F.radians("longitude"), F.radians("latitude")
    return [F.floor(axis / side) for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _first_search(points: DataFrame) -> int:
    """The largest cubes of which none holds more than ``FULLEST_CUBE`` points (or the smallest of all)."""
    sides = F.explode(F.array(*[F.struct(F.lit(i).alias("level"), F.array(*cube(side)).alias("cube")) for i, side in enumerate(SIDES)]))
    fullest = (points.select(sides.alias("s")).groupBy("s.level", "s.cube").count().groupBy("level").agg(F.max("count").alias("most")))
    return fullest.filter(F.col("most") <= FULLEST_CUBE).agg(F.max("level")).head()[0] or 0


def _search(seekers: DataFrame, points: DataFrame, side: float, count: int) -> DataFrame:
    """Per seeker place, the ``count`` nearest (distance_m, id) within ``side``, in order, its own ids included."""
    axes = ["x", "y", "z"]
    around = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    asked = seekers.select(F.col("longitude").alias("lon"), F.col("latitude").alias("lat"),
                           *[c.alias(axis) for axis, c in zip(axes, cube(side))])
    for axis in axes:
        asked = asked.withColumn("step", F.explode(around)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    placed = points.select("*", *[c.alias(axis) for axis, c in zip(axes, cube(side))])
    apart = distance_m([F.col("lon"), F.col("lat")], [F.col("longitude"), F.col("latitude")])
    near = (asked.join(placed, axes).withColumn("distance_m", apart).filter(F.col("distance_m") <= reach_m(side))
            .select("lon", "lat", "distance_m", F.explode("ids").alias("id")))
    order = F.row_number().over(Window.partitionBy("lon", "lat").orderBy("distance_m", "id"))
    return (near.withColumn("n", order).filter(F.col("n") <= count)
            .groupBy("lon", "lat").agg(F.array_sort(F.collect_list(F.struct("distance_m", "id"))).alias("near"))
            .select(F.col("lon").alias("longitude"), F.col("lat").alias("latitude"), "near"))


def reach_m(side: float) -> int:
    """Whole metres up to which a search in cubes of this side is complete, also after rounding."""
    return math.ceil(2 * EARTH_RADIUS_M * math.asin(side / 2)) + (1 if side >= 2 else -2)


def nearest_listings(listings: DataFrame, k: int = 5) -> DataFrame:
    """For each of ``listings`` (id, longitude, latitude; ids unique) the ``k`` nearest others.

    The result has (id, rank, neighbour_id, distance_m). Of equally distant neighbours the smaller
    id comes first. With fewer than ``k`` others, all of them appear; an empty table gives no rows.
    """
    listings = _stored(listings, "listing-places")
    # A place needs no more of its ids than a listing has neighbours, and one for the listing itself.
    first = F.row_number().over(Window.partitionBy(*PLACE).orderBy("id"))
    points = _stored(listings.withColumn("n", first).filter(F.col("n") <= k + 1)
                     .groupBy(*PLACE).agg(F.array_sort(F.collect_list("id")).alias("ids")), "listing-points")
    seekers, settled = points.select(*PLACE), None
    for side in SIDES[_first_search(points):]:
        found = _stored(_search(seekers, points, side, k + 1), "listing-search")
        complete = (F.size("near") > k) | F.lit(side >= SIDES[-1])
        settled = found.filter(complete) if settled is None else settled.unionByName(found.filter(complete))
        seekers = found.filter(~complete).select(*PLACE)
        if seekers.isEmpty():
            break
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("self")), 1, k)
    return (listings.withColumnRenamed("id", "self").join(settled, PLACE).select(F.col("self").alias("id"), F.posexplode(others).alias("place", "n"))
            .select("id", (F.col("place") + 1).alias("rank"), F.col("n.id").alias("neighbour_id"), "n.distance_m"))
