"""Feed quality jobs over the raw record feed."""

from pyspark.sql import DataFrame, SparkSession

from strata.operators import cleanse, quality
from strata.plans import layers
from strata.plans.cleansing import SILVER_CLEAN_SQL, SILVER_SQL_EXPRS
from strata.plans.inputs import brewery_records
from strata.session import work_dir
from strata.sources import storage


QUARANTINE_COLUMNS = ["id", "snapshot_date", "source_file", "ingested_at", "reason"]


def publish_with_quarantine(raw: DataFrame, silver_root: str, quarantine_root: str, version: str) -> DataFrame:
    """Publish valid rows as silver and broken rows, with their reason, as a separate table.

    Both come from one tagging projection; the quarantine table is published under the same
    version name as silver. Returns the quarantine table as stored.
    """
    valid, bad = quality.split_valid(raw)
    layers.publish_silver(valid, silver_root, version)
    storage.publish(raw.sparkSession, quarantine_root, version,
                    lambda out: bad.write.mode("overwrite").parquet(out))
    stored = storage.read_current(raw.sparkSession, quarantine_root, bad.schema)
    return stored


def quarantine_invalid_records(spark: SparkSession, folder: str) -> DataFrame:
    """Split the feed: valid rows on to silver, broken rows with their first reason to quarantine."""
    root = work_dir(spark, "quarantine")
    stored = publish_with_quarantine(brewery_records(spark, folder), f"{root}/silver", f"{root}/quarantine",
                                     "snapshot")
    return stored.select(*QUARANTINE_COLUMNS)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, empties, distinct values and longest value of every raw column."""
    return quality.column_profile(brewery_records(spark, folder))


def cleansing_impact_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much the cleansing rules change each cleaned column."""
    return quality.cleansing_impact(brewery_records(spark, folder))


def null_partition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Why rows land in the null country or state partition."""
    return quality.null_partition_causes(brewery_records(spark, folder))


def case_split_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Locations split over several silver partitions only by letter case."""
    return quality.case_split_locations(cleanse.silver_clean(brewery_records(spark, folder)))


def location_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spellings behind each cleaned (country, state)."""
    return quality.location_spelling_variants(brewery_records(spark, folder))


# DuckDB statements over a view named brewery_records.
QUARANTINE_INVALID_RECORDS_SQL = """
SELECT id, snapshot_date, source_file, ingested_at,
  CASE WHEN id IS NULL AND name IS NULL AND brewery_type IS NULL AND address_1 IS NULL AND address_2 IS NULL
         AND address_3 IS NULL AND city IS NULL AND state_province IS NULL AND postal_code IS NULL
         AND country IS NULL AND longitude IS NULL AND latitude IS NULL AND phone IS NULL
         AND website_url IS NULL AND state IS NULL AND street IS NULL THEN 'empty_record'
       WHEN id IS NULL OR trim(id, ' ') = '' THEN 'null_id'
       WHEN longitude < -180 OR longitude > 180 OR latitude < -90 OR latitude > 90
         OR (longitude = 0.0 AND latitude = 0.0) THEN 'bad_coordinates' END AS reason
FROM brewery_records WHERE reason IS NOT NULL
"""

_PROFILE_TEXT = ["id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
                 "state_province", "postal_code", "country", "phone", "website_url", "state", "street",
                 "source_file"]
_PROFILE_ALL = ["id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
                "state_province", "postal_code", "country", "longitude", "latitude", "phone",
                "website_url", "state", "street", "snapshot_date", "source_file", "ingested_at"]

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE {c} = '')" if c in _PROFILE_TEXT else "0") + " AS empties, "
    + f"count(DISTINCT {c}) AS distinct_values, "
    + (f"CAST(max(length({c})) AS INTEGER)" if c in _PROFILE_TEXT else "CAST(NULL AS INTEGER)")
    + " AS max_length FROM brewery_records"
    for c in _PROFILE_ALL)

_INPUT_SQL = {c: c for c in quality.IMPACT_COLUMNS}
_INPUT_SQL["state"] = "coalesce(state, state_province)"
_INPUT_SQL["address_1"] = "coalesce(street, address_1)"

_RAW_AND_CLEAN = "WITH both_sides AS (SELECT " + ", ".join(
    f"{_INPUT_SQL[c]} AS in_{c}, {SILVER_SQL_EXPRS[c]} AS out_{c}" for c in quality.IMPACT_COLUMNS
) + " FROM brewery_records)\n"

CLEANSING_IMPACT_REPORT_SQL = _RAW_AND_CLEAN + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE out_{c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE in_{c} IS NOT NULL AND out_{c} <> in_{c}) AS changed, "
    f"count(*) FILTER (WHERE in_{c} <> '' AND out_{c} = '') AS emptied FROM both_sides"
    for c in quality.IMPACT_COLUMNS)

NULL_PARTITION_REPORT_SQL = _RAW_AND_CLEAN + """
SELECT column_name, cause, count(*) AS row_count FROM (
  SELECT 'country' AS column_name, CASE WHEN in_country IS NULL THEN 'null_input' WHEN in_country = ''
    THEN 'empty_input' ELSE 'emptied_by_cleansing' END AS cause
  FROM both_sides WHERE out_country IS NULL OR out_country = ''
  UNION ALL
  SELECT 'state', CASE WHEN in_state IS NULL THEN 'null_input' WHEN in_state = '' THEN 'empty_input'
    ELSE 'emptied_by_cleansing' END
  FROM both_sides WHERE out_state IS NULL OR out_state = '') GROUP BY ALL
"""

CASE_SPLIT_LOCATIONS_SQL = """
SELECT lower(replace(country, 'İ', 'i' || chr(775))) AS country_fold,
  lower(replace(state, 'İ', 'i' || chr(775))) AS state_fold,
  CAST(count(*) AS INTEGER) AS spellings, sum(n) AS row_count
FROM (SELECT country, state, count(*) AS n FROM (""" + SILVER_CLEAN_SQL + """)
      WHERE country <> '' AND state <> '' GROUP BY ALL)
GROUP BY ALL HAVING count(*) >= 2
"""

LOCATION_SPELLING_VARIANTS_SQL = _RAW_AND_CLEAN + """
SELECT nullif(out_country, '') AS country, nullif(out_state, '') AS state, in_country AS raw_country,
  in_state AS raw_state, count(*) AS row_count
FROM both_sides GROUP BY ALL
"""
