"""Jobs on the directory as a whole: rebuilding it from old folders, its history, its places and neighbours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import cleanse, daily_counts, nearest, places, salvage
from strata.plans.cleansing import SILVER_CLEAN_SQL
from strata.plans.inputs import brewery_records, landed_files
from strata.schema import PARTITION_COLUMNS, SILVER_SCHEMA, silver_schema
from strata.session import work_dir
from strata.sources import parts, storage

REBUILT_SCHEMA = T.StructType([T.StructField("folder", T.StringType()), *silver_schema([T.StructField("path", T.StringType())]).fields])


def rebuild_directories(files: DataFrame, root: str, version: str) -> tuple[DataFrame, DataFrame]:
    """Publish the directory of each folder of page files as silver; returns it and the damaged files.

    Both are published under ``version``: the records in ``root/silver``, and in ``root/damaged``
    the path of every damaged file with the number of records saved from it.
    """
    spark = files.sparkSession
    staged = work_dir(spark, "salvaged")
    salvaged = salvage.salvage_files(files)
    salvaged.write.parquet(staged)
    salvaged = spark.read.schema(salvaged.schema).parquet(staged)
    damaged = salvaged.filter("damaged").select("path", F.size("records").alias("saved"))
    storage.publish(spark, f"{root}/damaged", version, lambda out: damaged.write.mode("overwrite").parquet(out))
    rebuilt = salvage.rebuilt_directory(salvaged).select(*REBUILT_SCHEMA.fieldNames())
    storage.publish(spark, f"{root}/silver", version, lambda out: storage.sized_partitioned_write(rebuilt, out))
    return storage.read_current(spark, f"{root}/silver", REBUILT_SCHEMA), storage.read_current(spark, f"{root}/damaged", damaged.schema)


def site_directory_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Each deployment's directory from every record its page files still hold whole."""
    silver, _ = rebuild_directories(landed_files(spark, folder), work_dir(spark, "rebuilt"), "rebuild")
    last = [*PARTITION_COLUMNS, "path"]
    names = [f.name for f in T.StructType(silver_schema([]).fields) if f.name not in PARTITION_COLUMNS]
    names.insert(names.index("postal_code") + 1, "country")
    return silver.select("folder", *names, *[c for c in last if c not in names])


def nearest_listings(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest other listings of every listing with usable coordinates."""
    return nearest.nearest_listings(nearest.positions(brewery_records(spark, folder)), k)


def gold_daily_history(spark: SparkSession, folder: str) -> DataFrame:
    """Listings per day, type and place, without gaps on days that served part of the directory."""
    return daily_counts.daily_listings(cleanse.cleaned_for_silver(brewery_records(spark, folder)))


def republish_places(silver: DataFrame, root: str, version: str) -> DataFrame:
    """Publish cleaned rows with one spelling per place; returns the places (see ``places.repaired_places``)."""
    spark = silver.sparkSession
    staged = work_dir(spark, "spellings")
    pairs = places.spellings(silver)
    pairs.write.parquet(staged)
    pairs = spark.read.schema(pairs.schema).parquet(staged)
    repaired = places.respelled(silver, pairs)
    storage.publish(spark, root, version, lambda out: storage.sized_partitioned_write(repaired, out))
    return places.repaired_places(pairs)


def place_spelling_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Republish silver with one spelling per country and state, and list the places."""
    silver = cleanse.silver_clean(brewery_records(spark, folder)).select(*SILVER_SCHEMA.fieldNames())
    return republish_places(silver, work_dir(spark, "respelled"), "repair")


def compact_silver(silver: DataFrame, root: str, target_bytes: int) -> DataFrame:
    """Store cleaned rows as one append a day would, compact them, and compare each partition's files."""
    spark, schema = silver.sparkSession, silver.schema
    parts.append(silver, root, "days", batch=F.col("snapshot_date").cast("string"))
    before = parts.partition_sizes(parts.listed_parts(spark, root)).withColumnRenamed("files", "files_before")
    before_path = work_dir(spark, "files-before")
    before.write.parquet(before_path)
    before = spark.read.schema(before.schema).parquet(before_path)
    parts.compact(spark, root, "compacted", schema, target_bytes)
    after = parts.partition_sizes(parts.listed_parts(spark, root))
    same = [before[c].eqNullSafe(after[c]) for c in PARTITION_COLUMNS]
    return before.join(after, same).select(before["country"], before["state"], after["row_count"], "files_before",
                                           after["files"].alias("files_after"), after["bytes"].alias("bytes_after"))


def silver_compaction(spark: SparkSession, folder: str, target_bytes: int = storage.DEFAULT_TARGET_BYTES) -> DataFrame:
    """Compact a silver table that daily appends left in many small files."""
    silver = cleanse.silver_clean(brewery_records(spark, folder)).select(*SILVER_SCHEMA.fieldNames())
    return compact_silver(silver, work_dir(spark, "appended"), target_bytes)


# DuckDB statements over a view named brewery_records. They compare every day and every pair.
GOLD_DAILY_HISTORY_SQL = """
WITH silver_rows AS (
  SELECT id, snapshot_date, ingested_at, brewery_type, nullif(country, '') AS country, nullif(state, '') AS state
  FROM (""" + SILVER_CLEAN_SQL + """) WHERE id IS NOT NULL),
newest AS (
  SELECT * FROM silver_rows QUALIFY row_number() OVER (PARTITION BY id, snapshot_date ORDER BY ingested_at DESC,
    brewery_type DESC NULLS LAST, country DESC NULLS LAST, state DESC NULLS LAST) = 1),
spans AS (SELECT *, lead(snapshot_date) OVER (PARTITION BY id ORDER BY snapshot_date) AS until FROM newest),
days AS (SELECT DISTINCT snapshot_date FROM brewery_records)
SELECT d.snapshot_date, brewery_type, country, state, count(*) AS listings
FROM spans s JOIN days d ON d.snapshot_date = s.snapshot_date OR (d.snapshot_date > s.snapshot_date AND d.snapshot_date < s.until)
GROUP BY ALL
"""

NEAREST_LISTINGS_SQL = """
WITH places AS (
  SELECT id, longitude, latitude FROM brewery_records
  WHERE id IS NOT NULL AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90 AND NOT (longitude = 0 AND latitude = 0)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, ingested_at DESC, longitude DESC, latitude DESC) = 1),
pairs AS (
  SELECT a.id, b.id AS neighbour_id, CAST(round(2 * 6371000 * asin(sqrt(least(1.0,
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))) AS BIGINT) AS distance_m
  FROM places a JOIN places b ON a.id <> b.id)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY distance_m, neighbour_id) AS INTEGER) AS rank, neighbour_id, distance_m
FROM pairs QUALIFY rank <= 5
"""
