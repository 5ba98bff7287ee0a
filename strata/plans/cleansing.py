"""Cleansing jobs over the raw record feed: the full silver projection and each rule alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import text
from strata.operators import cleanse
from strata.plans.inputs import brewery_records

ADDRESS_LINES = ["address_1", "address_2", "address_3"]


def silver_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw record through the ordered cleansing rules (one projection, no shuffle)."""
    return cleanse.silver_clean(brewery_records(spark, folder))


def normalize_case(spark: SparkSession, folder: str) -> DataFrame:
    """Type, country and state lower-cased (full Unicode mapping), nothing else changed."""
    r = brewery_records(spark, folder)
    return r.select("id", *[text.lower_full(c).alias(c) for c in ("brewery_type", "country", "state")])


def clean_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Phone numbers reduced to their numeric characters."""
    r = brewery_records(spark, folder)
    return r.select("id", text.clean_phone("phone").alias("phone"))


def clean_country(spark: SparkSession, folder: str) -> DataFrame:
    """Country with only letters and space separators kept (case kept, not trimmed)."""
    r = brewery_records(spark, folder)
    return r.select("id", text.clean_country("country").alias("country"))


def clean_place(spark: SparkSession, folder: str) -> DataFrame:
    """State and city with only place-name characters kept."""
    r = brewery_records(spark, folder)
    return r.select("id", text.clean_place("state").alias("state"), text.clean_place("city").alias("city"))


def clean_address(spark: SparkSession, folder: str) -> DataFrame:
    """The three raw address lines with only address characters kept."""
    r = brewery_records(spark, folder)
    return r.select("id", *[text.clean_address(c).alias(c) for c in ADDRESS_LINES])


def collapse_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of space separators in the raw address lines collapsed to one space."""
    r = brewery_records(spark, folder)
    return r.select("id", *[text.collapse_spaces(c).alias(c) for c in ADDRESS_LINES])


def trim_fields(spark: SparkSession, folder: str) -> DataFrame:
    """City, address lines, country and state with U+0020 trimmed from both ends."""
    r = brewery_records(spark, folder)
    cols = ["city", *ADDRESS_LINES, "country", "state"]
    return r.select("id", *[text.trim_spaces(c).alias(c) for c in cols])


def unify_state(spark: SparkSession, folder: str) -> DataFrame:
    """State merged with its fallback column."""
    return cleanse.unify_state(brewery_records(spark, folder)).select("id", "state")


def unify_address(spark: SparkSession, folder: str) -> DataFrame:
    """Street merged into address_1."""
    return cleanse.unify_address(brewery_records(spark, folder)).select("id", "address_1")


def drop_redundant(spark: SparkSession, folder: str) -> DataFrame:
    """All columns but street and state_province, unchanged."""
    return cleanse.drop_redundant(brewery_records(spark, folder))


def documents_place_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The place-name filter over long multilingual document text."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet").select("doc_id", "text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.clean_place("text").alias("text"))


# DuckDB statements of what each cleansing job returns, over a view named brewery_records
# (documents for the document filter). DuckDB's regexp_replace needs 'g' to replace every match
# and trim(x, ' ') removes only U+0020, as Spark's trim does. DuckDB's lower maps İ to a plain i,
# so the case statement spells out Spark's full mapping (i + U+0307) where no filter follows.
_ADDR = r"[^\p{L}\p{Z}\p{Pd}\p{Pi}\p{N}&'',]"
_PLACE = r"[^\p{L}\p{Z}\p{Pd}\p{Pi}]"
_COUNTRY = r"[^\p{L}\p{Z}]"


def _addr_sql(c: str) -> str:
    return rf"trim(regexp_replace(regexp_replace({c}, '{_ADDR}', '', 'g'), '\p{{Z}}+', ' ', 'g'), ' ')"


# Each silver column as a DuckDB expression over the raw columns.
SILVER_SQL_EXPRS = {
    "brewery_type": "lower(brewery_type)",
    "address_1": _addr_sql("coalesce(street, address_1)"),
    "address_2": _addr_sql("address_2"),
    "address_3": _addr_sql("address_3"),
    "city": f"trim(regexp_replace(city, '{_PLACE}', '', 'g'), ' ')",
    "country": f"trim(regexp_replace(lower(country), '{_COUNTRY}', '', 'g'), ' ')",
    "phone": r"regexp_replace(phone, '[^\p{N}]', '', 'g')",
    "state": f"trim(regexp_replace(coalesce(lower(state), state_province), '{_PLACE}', '', 'g'), ' ')",
}
_SILVER_ORDER = ["id", "name", "brewery_type", "address_1", "address_2", "address_3", "city", "postal_code",
                 "country", "longitude", "latitude", "phone", "website_url", "state", "snapshot_date",
                 "source_file", "ingested_at"]

SILVER_CLEAN_SQL = ("SELECT " + ",\n  ".join(f"{SILVER_SQL_EXPRS.get(c, c)} AS {c}" for c in _SILVER_ORDER)
                    + "\nFROM brewery_records")

NORMALIZE_CASE_SQL = r"""
SELECT id, lower(replace(brewery_type, 'İ', 'i' || chr(775))) AS brewery_type,
  lower(replace(country, 'İ', 'i' || chr(775))) AS country,
  lower(replace(state, 'İ', 'i' || chr(775))) AS state
FROM brewery_records
"""

CLEAN_PHONE_SQL = r"SELECT id, regexp_replace(phone, '[^\p{N}]', '', 'g') AS phone FROM brewery_records"

CLEAN_COUNTRY_SQL = rf"SELECT id, regexp_replace(country, '{_COUNTRY}', '', 'g') AS country FROM brewery_records"

CLEAN_PLACE_SQL = rf"""
SELECT id, regexp_replace(state, '{_PLACE}', '', 'g') AS state,
  regexp_replace(city, '{_PLACE}', '', 'g') AS city
FROM brewery_records
"""

CLEAN_ADDRESS_SQL = rf"""
SELECT id, regexp_replace(address_1, '{_ADDR}', '', 'g') AS address_1,
  regexp_replace(address_2, '{_ADDR}', '', 'g') AS address_2,
  regexp_replace(address_3, '{_ADDR}', '', 'g') AS address_3
FROM brewery_records
"""

COLLAPSE_SPACES_SQL = r"""
SELECT id, regexp_replace(address_1, '\p{Z}+', ' ', 'g') AS address_1,
  regexp_replace(address_2, '\p{Z}+', ' ', 'g') AS address_2,
  regexp_replace(address_3, '\p{Z}+', ' ', 'g') AS address_3
FROM brewery_records
"""

TRIM_FIELDS_SQL = r"""
SELECT id, trim(city, ' ') AS city, trim(address_1, ' ') AS address_1, trim(address_2, ' ') AS address_2,
  trim(address_3, ' ') AS address_3, trim(country, ' ') AS country, trim(state, ' ') AS state
FROM brewery_records
"""

UNIFY_STATE_SQL = "SELECT id, coalesce(state, state_province) AS state FROM brewery_records"

UNIFY_ADDRESS_SQL = "SELECT id, coalesce(street, address_1) AS address_1 FROM brewery_records"

DROP_REDUNDANT_SQL = """
SELECT id, name, brewery_type, address_1, address_2, address_3, city, postal_code, country,
  longitude, latitude, phone, website_url, state, snapshot_date, source_file, ingested_at
FROM brewery_records
"""

DOCUMENTS_PLACE_CLEAN_SQL = rf"SELECT doc_id, regexp_replace(text, '{_PLACE}', '', 'g') AS text FROM documents"
