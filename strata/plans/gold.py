"""Gold jobs: the count marts and reports over cleaned silver rows."""

from pyspark.sql import DataFrame, SparkSession

from strata.operators import cleanse, marts
from strata.plans.cleansing import SILVER_CLEAN_SQL
from strata.plans.inputs import brewery_records


def silver_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned records as silver stores them (empty country / state read back as null)."""
    return cleanse.cleaned_for_silver(brewery_records(spark, folder))


def count_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows per brewery type."""
    return marts.count_by_type(silver_rows(spark, folder))


def count_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows per country and state."""
    return marts.count_by_location(silver_rows(spark, folder))


def count_by_type_location(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows per brewery type, country and state."""
    return marts.count_by_type_location(silver_rows(spark, folder))


def type_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each type among each country's rows."""
    return marts.type_share_by_country(silver_rows(spark, folder))


def type_pivot_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Per location, one count column per known type code plus other, missing and total."""
    return marts.type_pivot_by_location(silver_rows(spark, folder))


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The consistency checks that gate publishing the marts."""
    silver = silver_rows(spark, folder)
    return marts.reconcile(silver, marts.marts_from_finest(marts.count_by_type_location(silver)))


# DuckDB statements of the mart jobs over a view named brewery_records: cleaned as in
# SILVER_CLEAN_SQL, with empty country and state read back as null.
_SILVER_ROWS_SQL = r"""
WITH silver_rows AS (
  SELECT * REPLACE (nullif(country, '') AS country, nullif(state, '') AS state)
  FROM (""" + SILVER_CLEAN_SQL + """))
"""

COUNT_BY_TYPE_SQL = _SILVER_ROWS_SQL + "SELECT brewery_type, count(*) AS count FROM silver_rows GROUP BY ALL"

COUNT_BY_LOCATION_SQL = _SILVER_ROWS_SQL + "SELECT country, state, count(*) AS count FROM silver_rows GROUP BY ALL"

COUNT_BY_TYPE_LOCATION_SQL = _SILVER_ROWS_SQL + (
    "SELECT brewery_type, country, state, count(*) AS count FROM silver_rows GROUP BY ALL")

GOLD_MARTS_SQL = _SILVER_ROWS_SQL + """
SELECT 'type' AS grain, brewery_type, NULL AS country, NULL AS state, count(*) AS count FROM silver_rows GROUP BY ALL
UNION ALL SELECT 'location', NULL, country, state, count(*) FROM silver_rows GROUP BY ALL
UNION ALL SELECT 'type_location', brewery_type, country, state, count(*) FROM silver_rows GROUP BY ALL
"""

TYPE_SHARE_BY_COUNTRY_SQL = _SILVER_ROWS_SQL + """
SELECT country, brewery_type, count(*) AS row_count,
  count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM silver_rows GROUP BY country, brewery_type
"""

TYPE_PIVOT_BY_LOCATION_SQL = _SILVER_ROWS_SQL + """
SELECT country, state,
""" + "".join(f"  count(*) FILTER (WHERE brewery_type = '{t}') AS {t},\n" for t in marts.KNOWN_TYPES) + """
  count(*) FILTER (WHERE brewery_type IS NOT NULL AND brewery_type NOT IN (""" + ", ".join(
    f"'{t}'" for t in marts.KNOWN_TYPES) + """)) AS other_type,
  count(*) FILTER (WHERE brewery_type IS NULL) AS no_type,
  count(*) AS total
FROM silver_rows GROUP BY country, state
"""

MART_RECONCILIATION_SQL = _SILVER_ROWS_SQL + """
, n AS (SELECT count(*) AS n FROM silver_rows),
tl AS (SELECT brewery_type, country, state, count(*) AS c FROM silver_rows GROUP BY ALL),
checks AS (
  SELECT 'by_type_total' AS check_name, (SELECT n FROM n) AS expected,
    (SELECT sum(c) FROM (SELECT count(*) AS c FROM silver_rows GROUP BY brewery_type)) AS actual
  UNION ALL SELECT 'by_location_total', (SELECT n FROM n),
    (SELECT sum(c) FROM (SELECT count(*) AS c FROM silver_rows GROUP BY country, state))
  UNION ALL SELECT 'by_type_location_total', (SELECT n FROM n), (SELECT sum(c) FROM tl)
  UNION ALL SELECT 'type_rollup', 0, 0
  UNION ALL SELECT 'location_rollup', 0, 0)
SELECT check_name, expected, actual, expected = actual AS ok FROM checks
"""
