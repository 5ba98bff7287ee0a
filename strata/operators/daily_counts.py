"""Listings per day, type and place, from arrivals and departures instead of a row per listing and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["brewery_type", "country", "state"]


def daily_listings(silver: DataFrame) -> DataFrame:
    """(snapshot_date, brewery_type, country, state, listings) for every day and group with a listing.

    An id counts from its first to its last snapshot, also on days in between that left it out, in
    the group of its newest record so far: by date, then by load time, then by the greatest group.
    Each newest record is an arrival in its group, and a departure on the day that the next record
    replaces it or that follows the id's last. The running sum of both is the count.
    """
    # One row per snapshot: as many as days, however many records there are.
    days = silver.select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(Window.orderBy("snapshot_date")).alias("day"))
    group = F.struct(*GROUP)
    newest = (silver.filter(F.col("id").isNotNull()).groupBy("id", "snapshot_date")
              .agg(F.max(F.struct("ingested_at", group.alias("group"))).alias("r")).select("id", "snapshot_date", "r.group")
              .join(F.broadcast(days), "snapshot_date"))
    replaced = F.coalesce(F.lead("day").over(Window.partitionBy("id").orderBy("day")), F.col("day") + 1)
    moves = newest.withColumn("replaced", replaced).select("group", F.explode(F.array(F.struct("day", F.lit(1).alias("change")),
                                                     F.struct(F.col("replaced").alias("day"), F.lit(-1).alias("change")))).alias("m"))
    changes = (moves.groupBy(*[F.col(f"group.{c}").alias(c) for c in GROUP], "m.day").agg(F.sum("m.change").alias("change"))
               .filter("change != 0"))
    in_order = Window.partitionBy(*GROUP).orderBy("day")
    spells = changes.select(*GROUP, "day", F.sum("change").over(in_order).alias("listings"), F.lead("day").over(in_order).alias("until"))
    each_day = spells.filter("listings > 0").select(*GROUP, "listings", F.explode(F.sequence("day", F.col("until") - 1)).alias("day"))
    return each_day.join(F.broadcast(days), "day").select("snapshot_date", *GROUP, "listings")
