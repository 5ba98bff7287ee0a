"""Gold marts: grouped row counts at several grains, and reports built on them.

Counts are of rows, not distinct ids; null is a group of its own. The three grains are built
from one pass: the finest grain (type, country, state) is aggregated from silver with a partial
(map-side) aggregate, and the coarser grains are rolled up from that small result by summing,
so silver is scanned and shuffled once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.schema import MART_GRAINS

FINEST = MART_GRAINS["type_location"]

# The brewery type codes the directory documents, as the column names of the type pivot.
KNOWN_TYPES = ["micro", "nano", "regional", "brewpub", "large", "planning", "bar", "contract",
               "proprietor", "closed"]


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Row count per distinct key combination, as ``count``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def count_by_type(silver: DataFrame) -> DataFrame:
    return count_by(silver, "brewery_type")


def count_by_location(silver: DataFrame) -> DataFrame:
    return count_by(silver, "country", "state")


def count_by_type_location(silver: DataFrame) -> DataFrame:
    return count_by(silver, *FINEST)


def roll_up(finest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Coarser counts from finer counts (null keys stay groups of their own)."""
    return finest.groupBy(*keys).agg(F.sum("count").cast("long").alias("count"))


def tag_grain(df: DataFrame, grain: str) -> DataFrame:
    """One mart in the combined (grain, brewery_type, country, state, count) layout."""
    cols = [F.lit(grain).alias("grain")]
    for c in FINEST:
        cols.append(F.col(c) if c in MART_GRAINS[grain] else F.lit(None).cast("string").alias(c))
    return df.select(*cols, F.col("count"))


def marts_from_finest(finest: DataFrame) -> dict[str, DataFrame]:
    return {
        "type": roll_up(finest, MART_GRAINS["type"]),
        "location": roll_up(finest, MART_GRAINS["location"]),
        "type_location": finest,
    }


# grouping_id() of each grain over the keys (brewery_type, country, state): a set bit marks a
# key rolled up, with brewery_type as the highest bit.
GRAIN_IDS = {"type": 3, "location": 4, "type_location": 0}


def gold_marts(silver: DataFrame) -> DataFrame:
    """All three marts as one result with a ``grain`` column; columns outside a grain are null.

    One grouping-sets aggregate: each row is counted into the three grains in the partial
    (map-side) aggregate, so silver is scanned and shuffled once. Grains are told apart by
    ``grouping_id()``, never by null keys, because a null key is a real group.
    """
    sets = [MART_GRAINS["type"], MART_GRAINS["location"], MART_GRAINS["type_location"]]
    agg = silver.groupingSets(sets, *FINEST).agg(F.count(F.lit(1)).alias("count"),
                                                 F.grouping_id().alias("_gid"))
    grain = F.lit(None).cast("string")
    for name, gid in GRAIN_IDS.items():
        grain = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(grain)
    return agg.select(grain.alias("grain"), *FINEST, F.col("count").cast("long").alias("count"))


def type_share_by_country(silver: DataFrame) -> DataFrame:
    """Each brewery type's share of the rows of its country."""
    per = count_by(silver, "country", "brewery_type").withColumnRenamed("count", "row_count")
    totals = per.groupBy("country").agg(F.sum("row_count").alias("_total"))
    return (per.join(totals.withColumnRenamed("country", "_c"), per["country"].eqNullSafe(F.col("_c")))
            .select("country", "brewery_type", "row_count",
                    (F.col("row_count") / F.col("_total")).cast("double").alias("share")))


def type_pivot_by_location(silver: DataFrame, types: Sequence[str] = KNOWN_TYPES) -> DataFrame:
    """One row per (country, state) with a row count per known type, other, missing and total."""
    t = F.col("brewery_type")
    known = F.lit(False)
    aggs = []
    for code in types:
        aggs.append(F.count(F.when(t == code, 1)).alias(code))
        known = known | (t == code)
    aggs += [
        F.count(F.when(t.isNotNull() & ~known, 1)).alias("other_type"),
        F.count(F.when(t.isNull(), 1)).alias("no_type"),
        F.count(F.lit(1)).alias("total"),
    ]
    return silver.groupBy("country", "state").agg(*aggs)


def reconcile(silver_rows: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Checks of the marts against silver and against each other; one row per check.

    Totals: each mart must sum to the silver row count. Roll-ups: the number of type groups and
    of location groups whose count differs from the sum of the matching finest-grain counts
    (a group missing on one side counts as differing) must be 0.
    """
    n_rows = silver_rows.agg(F.count(F.lit(1)).cast("long").alias("n"))
    null = F.lit(None).cast("long")

    def total_check(name: str, grain: str) -> DataFrame:
        # Expected and actual are separate one-row aggregates, merged by check name below.
        summed = marts[grain].agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("a"))
        return (n_rows.select(F.lit(name).alias("check_name"), F.col("n").alias("expected"), null.alias("actual"))
                .unionByName(summed.select(F.lit(name).alias("check_name"), null.alias("expected"),
                                           F.col("a").alias("actual"))))

    def rollup_check(name: str, grain: str) -> DataFrame:
        keys = MART_GRAINS[grain]
        rolled = roll_up(marts["type_location"], keys).withColumnRenamed("count", "_rolled")
        mart = marts[grain].select(*[F.col(k).alias(f"_m_{k}") for k in keys], "count")
        joined = rolled.join(mart, [rolled[k].eqNullSafe(mart[f"_m_{k}"]) for k in keys], "full_outer")
        bad = ~F.coalesce(F.col("_rolled") == F.col("count"), F.lit(False))
        return joined.agg(F.count(F.when(bad, 1)).alias("actual")).select(
            F.lit(name).alias("check_name"), F.lit(0).cast("long").alias("expected"),
            F.col("actual").cast("long").alias("actual"))

    checks = [
        total_check("by_type_total", "type"),
        total_check("by_location_total", "location"),
        total_check("by_type_location_total", "type_location"),
        rollup_check("type_rollup", "type"),
        rollup_check("location_rollup", "location"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return (out.groupBy("check_name")
            .agg(F.max("expected").alias("expected"), F.max("actual").alias("actual"))
            .withColumn("ok", F.col("expected") == F.col("actual")))
