"""Snapshot history jobs over the daily record feed."""

from pyspark.sql import DataFrame, SparkSession

from strata.operators import history
from strata.plans.inputs import brewery_records


def dedup_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per brewery per snapshot date, removing copies, reloads and paging repeats."""
    return history.dedup_snapshot(brewery_records(spark, folder))


def record_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Version history of every brewery with the date range each version was listed."""
    return history.record_history(brewery_records(spark, folder))


def new_and_vanished(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot date: records listed, new, back after a gap, and gone."""
    return history.new_and_vanished(brewery_records(spark, folder))


def field_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot date and field: records that changed the field since their previous listing."""
    return history.field_change_counts(brewery_records(spark, folder))


def id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids listed with different contents within one snapshot."""
    return history.id_conflicts(brewery_records(spark, folder))


def load_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files loaded more than once or holding exact copies of rows."""
    return history.load_duplicates(brewery_records(spark, folder))


def late_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that first arrived more than a day after their snapshot day."""
    return history.late_files(brewery_records(spark, folder))


# DuckDB statements over a view named brewery_records.
_CONTENT = ("name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code, "
            "country, longitude, latitude, phone, website_url, state, street")

ID_CONFLICTS_SQL = f"""
SELECT id, snapshot_date, count(DISTINCT ({_CONTENT})) AS versions, count(*) AS row_count,
  count(DISTINCT source_file) AS files
FROM brewery_records WHERE id IS NOT NULL GROUP BY id, snapshot_date
HAVING count(DISTINCT ({_CONTENT})) >= 2
"""

LOAD_DUPLICATES_REPORT_SQL = """
SELECT snapshot_date, source_file, count(DISTINCT ingested_at) AS loads, count(*) AS row_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM brewery_records b
              WHERE b.snapshot_date = r.snapshot_date AND b.source_file = r.source_file)) AS copies
FROM brewery_records r GROUP BY snapshot_date, source_file
HAVING count(DISTINCT ingested_at) > 1 OR copies > 0
"""

LATE_FILE_REPORT_SQL = """
SELECT snapshot_date, source_file, first_ingested_at,
  CAST(floor(epoch_us(first_ingested_at) - epoch_us(CAST(snapshot_date + 2 AS TIMESTAMP))) // 86400000000 + 1 AS INTEGER)
    AS days_late,
  row_count
FROM (SELECT snapshot_date, source_file, min(ingested_at) AS first_ingested_at, count(*) AS row_count
      FROM brewery_records GROUP BY ALL)
WHERE first_ingested_at >= CAST(snapshot_date + 2 AS TIMESTAMP)
"""

NEW_AND_VANISHED_SQL = """
WITH pairs AS (SELECT DISTINCT id, snapshot_date FROM brewery_records WHERE id IS NOT NULL),
dates AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS idx
          FROM (SELECT DISTINCT snapshot_date FROM brewery_records)),
ix AS (SELECT p.id, d.idx FROM pairs p JOIN dates d USING (snapshot_date)),
fl AS (SELECT id, idx, lag(idx) OVER (PARTITION BY id ORDER BY idx) AS prev,
              lead(idx) OVER (PARTITION BY id ORDER BY idx) AS nxt FROM ix),
here AS (SELECT idx, count(*) AS present, count(*) FILTER (WHERE prev IS NULL) AS new_ids,
                count(*) FILTER (WHERE prev < idx - 1) AS returned FROM fl GROUP BY idx),
gone AS (SELECT idx + 1 AS idx, count(*) AS vanished FROM fl WHERE nxt IS NULL OR nxt > idx + 1 GROUP BY 1)
SELECT d.snapshot_date, coalesce(present, 0) AS present, coalesce(new_ids, 0) AS new_ids,
  coalesce(returned, 0) AS returned, coalesce(vanished, 0) AS vanished
FROM dates d LEFT JOIN here USING (idx) LEFT JOIN gone USING (idx)
"""
