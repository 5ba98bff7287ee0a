"""Jobs that write the lake's layers and return what they read back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import cleanse, marts
from strata.plans import layers
from strata.plans.cleansing import SILVER_CLEAN_SQL
from strata.plans.fetching import WALK_SQL
from strata.plans.inputs import api_pages, brewery_records, fetch_runs
from strata.schema import MART_GRAINS, MART_TABLES, PARTITION_COLUMNS, RECORDS_SCHEMA, SILVER_SCHEMA
from strata.session import work_dir
from strata.sources import storage

RAW_PARTITIONED_SCHEMA = storage.T.StructType(
    [f for f in RECORDS_SCHEMA.fields if f.name not in PARTITION_COLUMNS]
    + [f for f in RECORDS_SCHEMA.fields if f.name in PARTITION_COLUMNS])


def silver_refresh(spark: SparkSession, folder: str, target_bytes: int = storage.DEFAULT_TARGET_BYTES) -> DataFrame:
    """Clean the whole record feed, publish it as silver and return silver as read back."""
    root = work_dir(spark, "silver")
    layers.publish_silver(brewery_records(spark, folder), root, "snapshot", target_bytes)
    return layers.read_silver(spark, root)


def gold_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish silver, build the three marts from it in one job and return them combined."""
    silver_root, gold_root = work_dir(spark, "silver"), work_dir(spark, "gold")
    layers.publish_silver(brewery_records(spark, folder), silver_root, "snapshot")
    layers.publish_gold(layers.read_silver(spark, silver_root), gold_root, "snapshot")
    return layers.combined_gold(spark, gold_root)


def mart_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three marts as plain Parquet tables under one root and read them back combined.

    Each table is replaced on its own (no version switch); ``layers.publish_gold`` is the variant
    that switches all three together.
    """
    root = work_dir(spark, "marts")
    silver = cleanse.cleaned_for_silver(brewery_records(spark, folder))
    # The finest mart is built from silver; the others are rolled up from its small stored table.
    path = storage.write_mart(marts.count_by_type_location(silver), root, MART_TABLES["type_location"])
    finest = storage.read_table(spark, path, layers.MART_SCHEMAS["type_location"])
    out = marts.tag_grain(finest, "type_location")
    for grain in ("type", "location"):
        path = storage.write_mart(marts.roll_up(finest, MART_GRAINS[grain]), root, MART_TABLES[grain])
        out = out.unionByName(marts.tag_grain(storage.read_table(spark, path, layers.MART_SCHEMAS[grain]), grain))
    return out


def sized_write(spark: SparkSession, folder: str, target_bytes: int = storage.DEFAULT_TARGET_BYTES) -> DataFrame:
    """Write cleaned records with files sized toward ``target_bytes``; report rows, files, bytes per partition."""
    path = work_dir(spark, "sized")
    storage.sized_partitioned_write(cleanse.silver_clean(brewery_records(spark, folder)), path,
                                    PARTITION_COLUMNS, target_bytes)
    return storage.partition_file_stats(spark, path, SILVER_SCHEMA).select(
        "country", "state", F.col("row_count").cast("long"), "files", F.col("bytes").cast("long"))


def partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the raw feed partitioned by its dirty country and state values and read it back."""
    path = work_dir(spark, "partitioned")
    storage.partitioned_write(brewery_records(spark, folder), path)
    return storage.read_table(spark, path, RAW_PARTITIONED_SCHEMA)


def country_slice(silver: DataFrame, country: str) -> DataFrame:
    """Silver rows of one cleaned country; a filter on the partition column prunes folders."""
    return silver.filter(F.col("country") == F.lit(country))


def partitioned_scan(spark: SparkSession, folder: str, country: str = "aldoria") -> DataFrame:
    """Publish silver, then read only the partitions of one country."""
    root = work_dir(spark, "silver")
    layers.publish_silver(brewery_records(spark, folder), root, "snapshot")
    return country_slice(layers.read_silver(spark, root), country)


def medallion_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh from the logged fetch runs into a fresh lake; returns the by_type_location mart."""
    paths = layers.lake_paths(work_dir(spark, "lake"))
    return layers.refresh(spark, fetch_runs(spark, folder), api_pages(spark, folder), paths, "refresh")


class StopRequested(RuntimeError):
    """Raised by a progress hook to stop a refresh part-way."""


def refresh_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a full refresh after silver, start it again with the same arguments, return its gold.

    The second attempt finds bronze and silver recorded as done, redoes only gold, and leaves the
    same layers one uninterrupted refresh would.
    """
    paths = layers.lake_paths(work_dir(spark, "lake"))
    runs, responses = fetch_runs(spark, folder), api_pages(spark, folder)

    def stop_after_silver(stage: str) -> None:
        if stage == "silver":
            raise StopRequested("stopped after silver")

    try:
        layers.refresh(spark, runs, responses, paths, "refresh", after_stage=stop_after_silver)
    except StopRequested:
        pass
    return layers.refresh(spark, runs, responses, paths, "refresh")


# DuckDB statements of what the publishing jobs read back, over views of the input tables.
_SILVER_COLUMNS = ("id, name, brewery_type, address_1, address_2, address_3, city, postal_code, longitude, "
                   "latitude, phone, website_url, snapshot_date, source_file, ingested_at")

SILVER_REFRESH_SQL = (f"SELECT {_SILVER_COLUMNS}, nullif(country, '') AS country, nullif(state, '') AS state "
                      f"FROM ({SILVER_CLEAN_SQL})")

PARTITIONED_SCAN_SQL = f"SELECT * FROM ({SILVER_REFRESH_SQL}) WHERE country = 'aldoria'"

PARTITIONED_WRITE_SQL = """
SELECT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, longitude,
  latitude, phone, website_url, street, snapshot_date, source_file, ingested_at,
  nullif(country, '') AS country, nullif(state, '') AS state
FROM brewery_records
"""

SIZED_WRITE_ROWS_SQL = f"SELECT country, state, count(*) AS row_count FROM ({SILVER_REFRESH_SQL}) GROUP BY ALL"

# The refresh end to end: snapshot pages per source, their records as the line-based reader
# yields them (a page holding a null or non-object element gives one all-null record), cleaned,
# counted by type and location.
MEDALLION_REFRESH_SQL = WALK_SQL + r"""
, summary AS (
  SELECT o.run_id, o.source_id, o.started_at, o.fail_page,
    count(w.page) FILTER (WHERE w.kind = 'ok' AND w.page < coalesce(o.fail_page, o.end_page, 2147483647)) AS kept
  FROM outcome o LEFT JOIN walked w USING (run_id) GROUP BY ALL),
snap AS (SELECT source_id, arg_max(run_id, (started_at, run_id)) AS run_id FROM summary
         WHERE fail_page IS NULL AND kept > 0 GROUP BY source_id),
pages AS (SELECT w.run_id, w.page, w.body, w.n FROM walked w JOIN snap USING (run_id) JOIN outcome o USING (run_id)
          WHERE o.end_page IS NULL OR w.page < o.end_page),
els AS (SELECT p.run_id, p.page, p.n, unnest(range(CAST(p.n AS BIGINT))) AS pos, p.body FROM pages p),
typed AS (SELECT run_id, page, n, json_extract(body, '$[' || pos || ']') AS e FROM els),
bad_pages AS (SELECT run_id, page FROM typed GROUP BY ALL HAVING bool_or(json_type(e) <> 'OBJECT')),
recs AS (
  SELECT json_extract_string(e, '$.brewery_type') AS brewery_type, json_extract_string(e, '$.country') AS country,
    json_extract_string(e, '$.state') AS state, json_extract_string(e, '$.state_province') AS state_province
  FROM typed WHERE (run_id, page) NOT IN (SELECT (run_id, page) FROM bad_pages)
  UNION ALL SELECT NULL, NULL, NULL, NULL FROM bad_pages),
silver AS (
  SELECT lower(brewery_type) AS brewery_type,
    nullif(trim(regexp_replace(lower(country), '[^\p{L}\p{Z}]', '', 'g'), ' '), '') AS country,
    nullif(trim(regexp_replace(coalesce(lower(state), state_province), '[^\p{L}\p{Z}\p{Pd}\p{Pi}]', '', 'g'), ' '), '')
      AS state
  FROM recs)
SELECT brewery_type, country, state, count(*) AS count FROM silver GROUP BY ALL
"""
