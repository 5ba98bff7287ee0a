"""Audit jobs: decisions of incremental page loads, snapshot coverage and coordinate quality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import cleanse, fetch, incremental
from strata.plans.cleansing import SILVER_SQL_EXPRS
from strata.plans.inputs import api_pages, brewery_records, fetch_runs

# Days compared when judging whether a snapshot listed the whole directory.
COVERAGE_WINDOW_DAYS = 7
PARTIAL_BELOW = 0.9


def run_load_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """What an incremental page load does with every run: applied (pages written), or why not.

    decision is 'applied', 'failed', 'page_size_changed' or 'no_pages' (a run that kept no page
    changes nothing); pages_written counts the pages the run owns in the final bronze index.
    """
    runs = fetch_runs(spark, folder)
    kept, outcomes = fetch.fetch(runs, api_pages(spark, folder))
    index, _, rejected = incremental.plan_page_load(outcomes, kept)
    owned = index.groupBy("run_id").agg(F.count(F.lit(1)).cast("int").alias("pages_written"))
    decided = (outcomes.select("run_id", "source_id", "started_at", "per_page", "pages_kept")
               .join(rejected.select("run_id", "reason"), "run_id", "left")
               .join(owned, "run_id", "left"))
    decision = (F.when(F.col("reason").isNotNull(), F.col("reason"))
                .when(F.col("pages_kept") == 0, F.lit("no_pages"))
                .otherwise(F.lit("applied")))
    return decided.select("source_id", "run_id", "started_at", "per_page", decision.alias("decision"),
                          F.coalesce("pages_written", F.lit(0)).alias("pages_written"))


def snapshot_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot date: ids listed against the most listed on the preceding days.

    A day listing less than 90% of the most ids listed on any of the 7 dates before it is
    flagged partial (for example a fetch that stopped early and listed only a prefix).
    """
    per_day = (brewery_records(spark, folder).filter(F.col("id").isNotNull())
               .groupBy("snapshot_date").agg(F.count_distinct("id").alias("listed")))
    # One row per calendar day: the ordered window is over a small, bounded set.
    w = Window.orderBy("snapshot_date").rowsBetween(-COVERAGE_WINDOW_DAYS, -1)
    best = F.max("listed").over(w)
    return per_day.select(
        "snapshot_date", F.col("listed").cast("long").alias("listed"), best.cast("long").alias("recent_max"),
        F.coalesce(F.col("listed") < F.lit(PARTIAL_BELOW) * best, F.lit(False)).alias("partial"))


def coordinate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaned country: rows, and rows with missing, zero or out-of-range coordinates."""
    clean = cleanse.cleaned_for_silver(brewery_records(spark, folder))
    lon, lat = F.col("longitude"), F.col("latitude")
    missing = lon.isNull() | lat.isNull()
    zero = (lon == 0.0) & (lat == 0.0)
    out = (lon < -180) | (lon > 180) | (lat < -90) | (lat > 90)
    return clean.groupBy("country").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(missing, 1)).alias("missing"),
        F.count(F.when(~missing & zero, 1)).alias("zero"),
        F.count(F.when(~missing & out, 1)).alias("out_of_range"))


def record_first_last_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per brewery id: the first and last landed file that listed it, with their snapshot dates.

    First and last are by (snapshot_date, ingested_at, source_file); both are per-id minima and
    maxima of one struct, combined map-side before the shuffle.
    """
    order = F.struct("snapshot_date", "ingested_at", "source_file")
    per_id = (brewery_records(spark, folder).filter(F.col("id").isNotNull())
              .groupBy("id").agg(F.min(order).alias("_f"), F.max(order).alias("_l"),
                                 F.count(F.lit(1)).alias("rows")))
    return per_id.select(
        "id", F.col("_f.snapshot_date").alias("first_date"), F.col("_f.source_file").alias("first_file"),
        F.col("_l.snapshot_date").alias("last_date"), F.col("_l.source_file").alias("last_file"),
        F.col("rows").cast("long").alias("rows"))


# DuckDB statements over a view named brewery_records.
SNAPSHOT_COVERAGE_SQL = """
SELECT snapshot_date, listed, recent_max, coalesce(listed < 0.9 * recent_max, false) AS partial
FROM (SELECT snapshot_date, listed,
        max(listed) OVER (ORDER BY snapshot_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS recent_max
      FROM (SELECT snapshot_date, count(DISTINCT id) AS listed FROM brewery_records
            WHERE id IS NOT NULL GROUP BY snapshot_date))
"""

COORDINATE_QUALITY_SQL = """
SELECT nullif(country, '') AS country, count(*) AS row_count,
  count(*) FILTER (WHERE longitude IS NULL OR latitude IS NULL) AS missing,
  count(*) FILTER (WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND longitude = 0 AND latitude = 0) AS zero,
  count(*) FILTER (WHERE longitude IS NOT NULL AND latitude IS NOT NULL
                   AND (longitude < -180 OR longitude > 180 OR latitude < -90 OR latitude > 90)) AS out_of_range
FROM (SELECT """ + SILVER_SQL_EXPRS["country"] + """ AS country, longitude, latitude FROM brewery_records)
GROUP BY 1
"""

RECORD_FIRST_LAST_FILES_SQL = """
SELECT id, min(snapshot_date) AS first_date,
  arg_min(source_file, (snapshot_date, ingested_at, source_file)) AS first_file,
  max(snapshot_date) AS last_date,
  arg_max(source_file, (snapshot_date, ingested_at, source_file)) AS last_file,
  count(*) AS rows
FROM brewery_records WHERE id IS NOT NULL GROUP BY id
"""
